"""Entry points of the streaming jobs: ``(spark, root)`` functions.

Each reads its table in ``root``, one file or a folder of part files, as a stream, runs until everything
available is processed (``availableNow``), and returns the job's result
read back from what it wrote.  Checkpoints and outputs live in a fresh
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from scrubjay.plans import cleaning
from scrubjay.schemas import INCOMING_LOGS_SCHEMA, SCHEMAS
from scrubjay.session import run_dir
from scrubjay.sources.tables import load_tables, table_path
from scrubjay.streaming import logs as log_streams
from scrubjay.streaming import logins, monitor
from scrubjay.streaming.sources import stream_table


def _stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return stream_table(spark, table_path(root, name), schema)


def clean_user_ids(spark: SparkSession, root: str, folder: str,
                   as_of: dt.date | None = None) -> DataFrame:
    """Ids of the cleaned users, written once to ``folder`` as a bucketed table."""
    t = load_tables(spark, root)
    ids = cleaning.clean_user_ids(t.users, t.auth, as_of or dt.date.today())
    name = "scrubjay_clean_user_ids_" + folder.rstrip("/").rsplit("-", 1)[-1]
    return log_streams.bucketed_ids(ids, f"{folder}/clean_user_ids", name)


def stream_clean_logs(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "stream-clean-logs")
    ids = clean_user_ids(spark, root, work)
    q = log_streams.start_clean_logs(_stream(spark, root, "user_logs", SCHEMAS["user_logs"]),
                                     ids, f"{work}/clean_logs", f"{work}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(SCHEMAS["user_logs"]).parquet(f"{work}/clean_logs")


def stream_user_log_counts(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "stream-log-counts")
    q = log_streams.start_user_log_counts(
        _stream(spark, root, "user_logs", SCHEMAS["user_logs"]), work, f"{work}/checkpoint")
    q.awaitTermination()
    return log_streams.current_user_log_counts(spark, work)


def stream_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "stream-monitor")
    q = monitor.start_quality_monitor(_stream(spark, root, "users", SCHEMAS["users"]),
                                      work, f"{work}/checkpoint", dt.date.today())
    q.awaitTermination()
    return monitor.current_quality_monitor(spark, work)


def stream_append_logs(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "stream-append")
    user_logs = load_tables(spark, root).user_logs
    q = log_streams.start_append_logs(
        _stream(spark, root, "incoming_logs", INCOMING_LOGS_SCHEMA), user_logs, work,
        f"{work}/checkpoint", [table_path(root, "user_logs")])
    q.awaitTermination()
    return log_streams.appended_logs(spark, work)


def unclosed_logins(spark: SparkSession, root: str) -> DataFrame:
    work = run_dir(spark, "stream-logins")
    q = logins.start_unclosed_logins(_stream(spark, root, "user_logs", SCHEMAS["user_logs"]), work, f"{work}/checkpoint")
    q.awaitTermination()
    return logins.unclosed_logins(spark, work)
