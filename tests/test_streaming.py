"""Streaming jobs give the batch results, also across a stop and restart."""

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubjay.plans import cleaning, ingest
from scrubjay.schemas import INCOMING_LOGS_SCHEMA, SCHEMAS
from scrubjay.sources.tables import load_tables, read_incoming_logs
from scrubjay.streaming import logs as log_streams
from scrubjay.streaming import monitor
from scrubjay.streaming.sources import stream_table
from tests.conftest import as_multiset
from tests.helpers import AS_OF


def split_into_files(df, folder, order, parts):
    """Writes ``df`` as ``parts`` files, one write per slice, in ``order``."""
    n = df.count()
    step = -(-n // parts)
    ranked = df.withColumn("__rank", F.row_number().over(Window.orderBy(order))).cache()
    slices = []
    for i in range(parts):
        part = ranked.where((F.col("__rank") > i * step) & (F.col("__rank") <= (i + 1) * step))
        slices.append(part.drop("__rank"))
    return slices


def land(slices, folder, start, stop):
    for i in range(start, stop):
        slices[i].coalesce(1).write.mode("errorifexists").parquet(os.path.join(folder, f"b{i:03d}"))


def test_stream_clean_logs_resumes(spark, sf001):
    t = load_tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="scrubjay-stream-")
    source = os.path.join(work, "source")
    slices = split_into_files(t.user_logs, source, "id", 4)
    ids = cleaning.clean_users(t.users, t.auth, AS_OF).select("id")
    ids.write.parquet(os.path.join(work, "ids"))
    ids = spark.read.parquet(os.path.join(work, "ids"))

    def run():
        stream = stream_table(spark, source + "/*", SCHEMAS["user_logs"], max_files_per_trigger=1)
        log_streams.start_clean_logs(stream, ids, os.path.join(work, "out"),
                                     os.path.join(work, "ckpt")).awaitTermination()

    land(slices, source, 0, 2)
    run()
    land(slices, source, 2, 4)
    run()
    got = spark.read.schema(SCHEMAS["user_logs"]).parquet(os.path.join(work, "out")).collect()
    want = cleaning.clean_user_logs(t.user_logs, t.users, t.auth, AS_OF).collect()
    assert as_multiset(got) == as_multiset(want)


def test_stream_user_log_counts_resumes(spark, sf001):
    t = load_tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="scrubjay-counts-")
    source = os.path.join(work, "source")
    slices = split_into_files(t.user_logs, source, "id", 3)

    def run():
        stream = stream_table(spark, source + "/*", SCHEMAS["user_logs"], max_files_per_trigger=1)
        log_streams.start_user_log_counts(stream, work, os.path.join(work, "ckpt")).awaitTermination()

    land(slices, source, 0, 1)
    run()
    land(slices, source, 1, 2)
    run()
    log_streams.compact_user_log_counts(spark, work)
    land(slices, source, 2, 3)
    run()
    got = log_streams.current_user_log_counts(spark, work).collect()
    want = (t.user_logs.where("user_id is not null").groupBy("user_id").count().collect())
    assert as_multiset(got) == as_multiset(want)


def test_stream_quality_monitor(spark, sf001):
    t = load_tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="scrubjay-monitor-")
    source = os.path.join(work, "source")
    slices = split_into_files(t.users, source, "id", 3)
    land(slices, source, 0, 3)
    stream = stream_table(spark, source + "/*", SCHEMAS["users"], max_files_per_trigger=1)
    monitor.start_quality_monitor(stream, work, os.path.join(work, "ckpt"), AS_OF).awaitTermination()
    got = monitor.current_quality_monitor(spark, work).collect()
    want = monitor.monitor_counts(t.users, AS_OF).collect()
    assert got == want


def test_stream_append_logs_resumes(spark, sf001):
    t = load_tables(spark, sf001)
    incoming = read_incoming_logs(spark, sf001)
    work = tempfile.mkdtemp(prefix="scrubjay-append-")
    source = os.path.join(work, "source")
    slices = split_into_files(incoming.withColumn("__k", F.monotonically_increasing_id()),
                              source, "__k", 3)
    slices = [s.drop("__k") for s in slices]
    base = [os.path.join(sf001, "user_logs.parquet")]

    def run():
        stream = stream_table(spark, source + "/*", INCOMING_LOGS_SCHEMA, max_files_per_trigger=1)
        log_streams.start_append_logs(stream, t.user_logs, work, os.path.join(work, "ckpt"),
                                      base).awaitTermination()

    land(slices, source, 0, 1)
    run()
    land(slices, source, 1, 3)
    run()
    got = log_streams.appended_logs(spark, work).collect()
    top = ingest.next_id(t.user_logs)
    assert sorted(r["id"] for r in got) == list(range(top, top + incoming.count()))
    want = as_multiset((r["user_id"], r["action"]) for r in incoming.collect())
    assert as_multiset((r["user_id"], r["action"]) for r in got) == want
    assert all(r["created_at"] is not None for r in got)
    kept = [r for r in incoming.collect() if r["created_at"] is not None]
    assert as_multiset((r["created_at"],) for r in kept) <= as_multiset((r["created_at"],) for r in got)
