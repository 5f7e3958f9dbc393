"""The data-quality monitor kept current as user rows arrive.

A global streaming aggregate of the monitor's counts; the state store holds
the running totals.  Each micro-batch commits the current row as a new
version of the ``quality_monitor`` table, skipping a replayed batch whose
version is already committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrubjay.functions.rules import bad_birth_date, blank, invalid_phone
from scrubjay.sources.store import Store, new_attempt

MONITOR_COLUMNS = ["table_name", "total_rows", "null_auth_id", "null_full_name", "null_username",
                   "invalid_phone", "invalid_birth_date"]


def _count_if(cond, name):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name)


def monitor_counts(users: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """The monitor's counts as one aggregate (batch or streaming)."""
    phone, d = F.col("phone_number"), F.col("birth_date")
    return users.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("auth_id").isNull(), "null_auth_id"),
        _count_if(blank("full_name"), "null_full_name"),
        _count_if(blank("username"), "null_username"),
        _count_if(phone.isNotNull() & invalid_phone(phone), "invalid_phone"),
        _count_if(d.isNotNull() & bad_birth_date(d, as_of), "invalid_birth_date"),
    ).select(F.lit("users").alias("table_name"), *MONITOR_COLUMNS[1:])


def start_quality_monitor(users: DataFrame, store_root: str, checkpoint: str,
                          as_of: dt.date | str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    spark = users.sparkSession

    def write_batch(batch: DataFrame, epoch: int) -> None:
        store = Store(spark, store_root)
        latest = store.latest("quality_monitor")
        if latest is not None and latest.number >= epoch + 1:
            return
        attempt = new_attempt()
        entry = store.write(batch.coalesce(1), "quality_monitor", epoch + 1, attempt)
        store.commit("quality_monitor", epoch + 1, attempt, [entry])

    writer = (monitor_counts(users, as_of).writeStream.outputMode("complete")
              .foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_quality_monitor(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest committed monitor row (none before the first batch)."""
    latest = Store(spark, store_root).latest("quality_monitor")
    schema = ("table_name string, total_rows bigint, null_auth_id bigint, null_full_name bigint, "
              "null_username bigint, invalid_phone bigint, invalid_birth_date bigint")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*latest.entries["quality_monitor"].paths)
