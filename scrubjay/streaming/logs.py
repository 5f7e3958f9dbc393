"""Streaming jobs over the activity log.

* ``start_clean_logs``: cleans arriving log rows against the cleaned users
  and appends the kept rows to the clean log table (Parquet file sink, whose
  commit log makes the output exactly-once).
* ``start_user_log_counts``: keeps a running count of log rows per user in
  the state store and writes each micro-batch's changed counts to a
  change table; ``current_user_log_counts`` reads the latest count per user.
* ``start_append_logs``: inserts arriving waiting rows into ``user_logs``
  with ids after the maximum taken when the stream first started.

Late rows (by ``created_at``) are never dropped: none of these jobs is
windowed by event time, so no watermark applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubjay.functions.rules import blank, lower_trim
from scrubjay.operators.ids import assign_ids
from scrubjay.plans.ingest import LOG_COLUMNS, next_id
from scrubjay.sources.store import Entry, Store, new_attempt


def bucketed_ids(ids: DataFrame, path: str, table: str, buckets: int | None = None) -> DataFrame:
    """Stores ids as a table bucketed and sorted on ``id`` and returns it.

    A stream-static join re-reads its static side in every micro-batch.
    Bucketed on the join key, that side is read bucket by bucket without a
    shuffle, and only the (small) micro-batch is shuffled to meet it.
    """
    spark = ids.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ids.select("id").write.bucketBy(n, "id").sortBy("id").option("path", path)
     .mode("errorifexists").saveAsTable(table))
    return spark.table(table)


def clean_log_stream(logs: DataFrame, clean_user_ids: DataFrame, has_users: bool) -> DataFrame:
    """Arriving log rows kept by the log clean, with ``action`` normalised.

    A stream-static left join flags rows whose ``user_id`` is a clean user;
    rows with a NULL ``user_id`` stay when there is any clean user.
    """
    ids = clean_user_ids.select(F.col("id").alias("__uid")).distinct().withColumn(
        "__known", F.lit(True))
    joined = logs.join(ids, logs["user_id"] == ids["__uid"], "left")
    dangling = (F.col("user_id").isNotNull() & F.col("__known").isNull()) | (
        F.col("user_id").isNull() & F.lit(not has_users))
    return (joined.where(~dangling & ~blank("action"))
            .select("id", "user_id", lower_trim("action").alias("action"), "created_at"))


def start_clean_logs(logs: DataFrame, clean_user_ids: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Starts the log clean; kept rows are appended to Parquet files at ``sink``."""
    has_users = not clean_user_ids.isEmpty()
    writer = (clean_log_stream(logs, clean_user_ids, has_users).writeStream
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_user_log_counts(logs: DataFrame, store_root: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the running per-user log count.

    The state store holds the count of each user; each micro-batch emits the
    users whose count changed (update mode), and ``foreachBatch`` commits
    them as one version of the ``user_log_counts`` change table.  A replayed
    micro-batch whose version is already committed is skipped.
    """
    counts = (logs.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("log_count")))
    spark = logs.sparkSession

    def write_batch(batch: DataFrame, epoch: int) -> None:
        store = Store(spark, store_root)
        latest = store.latest("user_log_counts")
        if latest is not None and latest.number >= epoch + 1:
            return
        attempt = new_attempt()
        entry = store.write(batch.withColumn("epoch", F.lit(epoch).cast("bigint")),
                            "user_log_counts", epoch + 1, attempt)
        store.commit("user_log_counts", epoch + 1, attempt, [entry])

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


_COUNT_SCHEMA = "user_id bigint, log_count bigint, epoch bigint"


def _count_changes(spark: SparkSession, store: Store) -> tuple[DataFrame | None, int]:
    """The latest snapshot (if any) and every change committed after it."""
    snapshot = store.latest("user_log_counts_snapshot")
    folded = snapshot.number if snapshot is not None else 0
    paths = [p for v, e in store.history("user_log_counts") if v > folded for p in e.paths]
    if snapshot is not None:
        paths = snapshot.entries["user_log_counts_snapshot"].paths + paths
    if not paths:
        return None, folded
    return spark.read.schema(_COUNT_SCHEMA).parquet(*paths), folded


def current_user_log_counts(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest count of every user: the snapshot plus later changes."""
    changes, _ = _count_changes(spark, Store(spark, store_root))
    if changes is None:
        return spark.createDataFrame([], "user_id bigint, log_count bigint")
    return changes.groupBy("user_id").agg(
        F.max_by("log_count", "epoch").cast("bigint").alias("log_count"))


def compact_user_log_counts(spark: SparkSession, store_root: str) -> None:
    """Folds the change table into a snapshot, so reads stay proportional to
    the number of users rather than to the number of micro-batches."""
    store = Store(spark, store_root)
    latest = store.latest("user_log_counts")
    changes, folded = _count_changes(spark, store)
    if latest is None or changes is None or latest.number <= folded:
        return
    current = changes.where(F.col("epoch") <= latest.number - 1).groupBy("user_id").agg(
        F.max_by("log_count", "epoch").cast("bigint").alias("log_count"),
        F.max("epoch").alias("epoch"))
    attempt = new_attempt()
    entry = store.write(current, "user_log_counts_snapshot", latest.number, attempt)
    store.commit("user_log_counts_snapshot", latest.number, attempt, [entry])


def start_append_logs(incoming: DataFrame, user_logs: DataFrame, store_root: str,
                      checkpoint: str, base_paths: list[str],
                      available_now: bool = True) -> StreamingQuery:
    """Starts inserting arriving rows into ``user_logs`` as new versions.

    The first id is max(user_logs.id) + 1, taken once when the stream first
    starts and committed with version 1 of the table, so a restart continues
    the same sequence.  Each micro-batch writes its rows with the next ids
    and commits version ``batch + 2``: the previous data folders plus its
    own.  A replayed batch whose version is committed is skipped.
    """
    spark = incoming.sparkSession
    store = Store(spark, store_root)
    if store.latest("user_logs") is None:
        store.commit("user_logs", 1, new_attempt(), [
            Entry("user_logs", base_paths, user_logs.count()),
            Entry(_FIRST_ID, [], next_id(user_logs)),
            Entry(_BASE, base_paths, 0),
        ])

    def write_batch(batch: DataFrame, epoch: int) -> None:
        st = Store(spark, store_root)
        version = epoch + 2
        latest = st.latest("user_logs")
        if latest.number >= version:
            return
        current = latest.entries["user_logs"]
        first_id, base = latest.entries[_FIRST_ID].rows, latest.entries[_BASE]
        appended_before = latest.entries[_APPENDED].rows if _APPENDED in latest.entries else 0
        rows = batch.select("user_id", "action", F.coalesce(
            F.col("created_at"), F.current_timestamp().cast("timestamp_ntz")).alias("created_at"))
        with_ids = assign_ids(rows, first_id + appended_before).select(*LOG_COLUMNS)
        attempt = new_attempt()
        added = st.write(with_ids, "user_logs_appended", version, attempt)
        st.commit("user_logs", version, attempt, [
            Entry("user_logs", current.paths + added.paths, current.rows + added.rows),
            latest.entries[_FIRST_ID], base,
            Entry(_APPENDED, [], appended_before + added.rows),
        ])

    writer = (incoming.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


_FIRST_ID, _BASE, _APPENDED = "__first_id", "__base", "__appended_rows"


def appended_logs(spark: SparkSession, store_root: str) -> DataFrame:
    """Every row the append stream has inserted."""
    schema = "id bigint, user_id bigint, action string, created_at timestamp_ntz"
    latest = Store(spark, store_root).latest("user_logs")
    if latest is None:
        return spark.createDataFrame([], schema)
    base = set(latest.entries[_BASE].paths)
    paths = [p for p in latest.entries["user_logs"].paths if p not in base]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
