"""A current list of logins that no logout followed in time, kept as log rows arrive.

Every micro-batch stores its logins and logouts and which logins, its own or earlier
ones, are closed now.  A login that is closed stays closed, so neither late rows nor
the size of the batches change the result.  Of what earlier batches stored, only rows
whose times can meet those of the batch are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubjay.functions.rules import lower_trim
from scrubjay.sources.store import Entry, Store, new_attempt

NAME = "login_state"
SCHEMAS = {"logins": "id bigint, user_id bigint, created_at timestamp_ntz",
           "logouts": "user_id bigint, created_at timestamp_ntz", "closed": "id bigint"}


def closed_by(logins: DataFrame, logouts: DataFrame, hours: int) -> DataFrame:
    """``id`` of the logins with a logout of their user from their own time to ``hours`` later.

    Both are dealt out by user and stretch of time, so a user with a large share of
    the log is many small groups; a logout also stands in the stretch before its own.
    """
    part = lambda at: F.floor(F.unix_micros(F.col(at).cast("timestamp")) / (hours * 3_600_000_000))
    ends = logouts.select(F.col("user_id").alias("__user"), F.col("created_at").alias("__end")).distinct() \
        .withColumn("__part", F.explode(F.array(part("__end"), part("__end") - 1)))
    return logins.join(ends, (F.col("user_id") == F.col("__user")) & (part("created_at") == F.col("__part"))
                       & F.col("__end").between(F.col("created_at"), F.col("created_at") + F.expr(f"interval {hours} hours")), "left_semi").select("id")


def _stored(store: Store, table: str) -> DataFrame:
    paths = [p for _, entry in store.history(NAME) if entry.table_name == table for p in entry.paths]
    schema = SCHEMAS[table]
    return store.spark.read.schema(schema).parquet(*paths) if paths else store.spark.createDataFrame([], schema)


def start_unclosed_logins(logs: DataFrame, store_root: str, checkpoint: str, hours: int = 24,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the job; :func:`unclosed_logins` reads the list.  A replayed batch is skipped."""
    spark = logs.sparkSession

    def write_batch(batch: DataFrame, epoch: int) -> None:
        store, version, attempt = Store(spark, store_root), epoch + 1, new_attempt()
        latest = store.latest(NAME)
        if latest is not None and latest.number >= version:
            return
        timed = batch.where("user_id is not null and created_at is not null").withColumn("action", lower_trim("action"))
        write = lambda table, rows: Entry(table, (e := store.write(rows, f"{NAME}/{table}", version, attempt)).paths, e.rows)
        entries = [write("logins", timed.where("action = 'login'").select("id", "user_id", "created_at")),
                   write("logouts", timed.where("action = 'logout'").select("user_id", "created_at").distinct())]
        logins, logouts = (store.read(e, spark.createDataFrame([], SCHEMAS[e.table_name]).schema) for e in entries)
        span = lambda df: df.agg(F.min("created_at"), F.max("created_at")).first()
        limit = F.expr(f"interval {hours} hours")
        (first_in, last_in), (first_out, last_out) = span(logins), span(logouts)
        closed = closed_by(logins, logouts, hours)
        if first_in is not None:
            earlier = _stored(store, "logouts").where(F.col("created_at").between(F.lit(first_in), F.lit(last_in) + limit))
            closed = closed.unionByName(closed_by(logins, earlier, hours))
        if first_out is not None:
            earlier = _stored(store, "logins").where(F.col("created_at").between(F.lit(first_out) - limit, F.lit(last_out)))
            closed = closed.unionByName(closed_by(earlier, logouts, hours))
        store.commit(NAME, version, attempt, [*entries, write("closed", closed.distinct())])

    writer = logs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def unclosed_logins(spark: SparkSession, store_root: str) -> DataFrame:
    """The logins that nothing has closed so far: ``id``, ``user_id``, ``created_at``."""
    store = Store(spark, store_root)
    return _stored(store, "logins").join(_stored(store, "closed"), "id", "left_anti").select("id", "user_id", "created_at")
