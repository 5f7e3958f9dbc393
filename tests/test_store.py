"""Backups, versioned publishing, appends and lookup layouts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from scrubjay.operators.ids import assign_ids
from scrubjay.plans import cleaning, ingest
from scrubjay.sources.layout import lookup, write_lookup_layouts
from scrubjay.sources.store import Store
from scrubjay.sources.tables import SchemaMismatch, load_tables, read_table, table_row_counts
from tests.conftest import as_multiset, plan_text
from tests.helpers import AS_OF


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"scrubjay-{prefix}-")


def test_backup_keeps_first_copy(spark, sf001):
    t = load_tables(spark, sf001)
    store = Store(spark, fresh("backup"))
    first = {r["table_name"]: tuple(r) for r in store.backup(t).collect()}
    assert all(v[3] for v in first.values())
    assert first["users"][2] == 1600
    changed = t.with_tables(users=t.users.limit(10))
    second = {r["table_name"]: tuple(r) for r in store.backup(changed).collect()}
    assert all(not v[3] for v in second.values())
    assert {k: v[:3] for k, v in second.items()} == {k: v[:3] for k, v in first.items()}
    assert store.read_backup("users").count() == 1600
    assert "password" in store.read_backup("auth").columns


def test_publish_is_all_or_nothing(spark, sf001):
    t = load_tables(spark, sf001)
    clean = cleaning.clean_tables(t, AS_OF)
    store = Store(spark, fresh("publish"))
    v1 = store.publish(t)
    # A publish stopped after writing two tables leaves version 1 current.
    attempt = "stopped"
    store.write(clean.auth, "published/auth", 2, attempt)
    store.write(clean.users, "published/users", 2, attempt)
    assert store.latest("published").number == v1.number
    assert store.published().users.count() == 1600
    v2 = store.publish(clean)
    assert v2.number == 2
    got = store.published()
    for name, df in clean.items():
        assert as_multiset(got.get(name).collect()) == as_multiset(df.collect())


def test_append_rows_ids_are_contiguous(spark, sf001):
    t = load_tables(spark, sf001)
    incoming = spark.read.parquet(os.path.join(sf001, "incoming_logs.parquet"))
    now = dt.datetime(2026, 1, 1, 12, 0)
    out = ingest.append_rows(t.user_logs, incoming.repartition(5), now)
    rows = out.collect()
    top = t.user_logs.agg(F.max("id")).first()[0]
    assert sorted(r["id"] for r in rows) == list(range(top + 1, top + 1 + incoming.count()))
    assert all(r["created_at"] is not None for r in rows)
    filled = [r for r in rows if r["created_at"] == now]
    assert len(filled) == incoming.where("created_at is null").count()
    want = as_multiset((r["user_id"], r["action"]) for r in incoming.collect())
    assert as_multiset((r["user_id"], r["action"]) for r in rows) == want


def test_assign_ids_on_empty_and_many_partitions(spark):
    empty = spark.createDataFrame([], "x long")
    assert assign_ids(empty, 5).count() == 0
    df = spark.range(0, 1000, numPartitions=7).withColumnRenamed("id", "x")
    got = sorted(r["id"] for r in assign_ids(df, 100).collect())
    assert got == list(range(100, 1100))


def test_store_append_adds_a_version(spark, sf001):
    t = load_tables(spark, sf001)
    store = Store(spark, fresh("append"))
    incoming = spark.read.parquet(os.path.join(sf001, "incoming_logs.parquet"))
    rows = ingest.append_rows(t.user_logs, incoming)
    from scrubjay.sources.store import Entry
    base = Entry("user_logs", [os.path.join(sf001, "user_logs.parquet")], t.user_logs.count())
    v = store.append("user_logs", rows, base)
    both = store.read(v.entries["user_logs"])
    assert both.count() == 35000 + 600
    assert both.select("id").distinct().count() == 35600


def test_lookup_layout_matches_filter(spark, sf001):
    t = load_tables(spark, sf001)
    root = fresh("layout")
    written = {(r["table_name"], r["key_column"]): r["rows_written"]
               for r in write_lookup_layouts(t, root).collect()}
    assert written[("user_logs", "user_id")] == 35000
    assert written[("users", "username")] == 1600
    got = lookup(spark, root, "user_logs", "user_id", 7).collect()
    want = t.user_logs.where("user_id = 7").collect()
    assert as_multiset(got) == as_multiset(want) and len(got) > 100
    assert "EqualTo(user_id,7)" in plan_text(lookup(spark, root, "user_logs", "user_id", 7))


def test_load_tables_types_and_missing(spark, sf001):
    root = fresh("load")
    spark.read.parquet(os.path.join(sf001, "users.parquet")).write.parquet(
        os.path.join(root, "users.parquet"))
    t = load_tables(spark, root, create_missing=True)
    counts = {r["table_name"]: r["row_count"] for r in table_row_counts(t).collect()}
    assert counts == {"auth": 0, "users": 1600, "user_roles": 0, "user_divisions": 0,
                      "user_logs": 0}
    bad = fresh("badtype")
    spark.range(3).selectExpr("cast(id as int) as id", "'x' as email").write.parquet(
        os.path.join(bad, "auth.parquet"))
    try:
        read_table(spark, bad, "auth")
    except SchemaMismatch:
        pass
    else:
        raise AssertionError("an int id must not be read as bigint silently")


def test_join_layout_gives_the_same_lookups(spark, sf001):
    from scrubjay.plans import lookups
    from scrubjay.sources.layout import write_join_layout

    t = load_tables(spark, sf001)
    bucketed = write_join_layout(t, fresh("join-layout"), "join_layout_test", 4)
    for name, df in t.items():
        assert bucketed.get(name).count() == df.count()
    assert as_multiset(lookups.user_profile(bucketed).collect()) == as_multiset(
        lookups.user_profile(t).collect())
    assert as_multiset(lookups.user_child_counts(bucketed).collect()) == as_multiset(
        lookups.user_child_counts(t).collect())


def test_lookups_write_a_layout_once_for_each_version(spark, sf001):
    from scrubjay.schemas import LOOKUP_KEYS
    from scrubjay.store_jobs import lookup_by_key

    t, store = load_tables(spark, sf001), Store(spark, fresh("lookups"))
    store.publish(t)
    for table, key in LOOKUP_KEYS:
        value = t.get(table).where(f"{key} IS NOT NULL").select(F.max(key)).first()[0]
        found = lookup_by_key(spark, sf001, table, key, value, store.root)
        assert sorted(map(str, found.collect())) == sorted(map(str, t.get(table).where(F.col(key) == value).collect()))
    assert [version for version, _ in store.history("published-layouts")] == [1] * len(LOOKUP_KEYS)
    store.publish(t.with_tables(user_logs=t.user_logs.where("user_id <> 7")))
    assert lookup_by_key(spark, sf001, value=7, store_root=store.root).isEmpty()
    assert {version for version, _ in store.history("published-layouts")} == {1, 2}
