"""Merging duplicate users, listing and undoing a clean, activity of divisions.

All accounts and values are made up for the tests.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from scrubjay.operators.components import connected_components
from scrubjay.plans import changes, cleaning, people
from scrubjay.plans.activity import division_activity
from scrubjay.schemas import TABLE_NAMES
from scrubjay.sources.store import Store
from scrubjay.sources.tables import load_tables
from tests.conftest import as_multiset
from tests.helpers import AS_OF, T1, T2, T3, frame, ids, tables


def test_duplicate_users_follow_chains_of_links(spark):
    t = tables(
        spark, auth=[{"id": 1, "email": " A@x.org"}, {"id": 2, "email": "a@X.org "}, {"id": 3, "email": ""}, {"id": 4, "email": ""}],
        users=[{"id": 1, "auth_id": 1, "username": "Ann", "created_at": T3}, {"id": 2, "auth_id": 2, "username": "bob", "created_at": T2},
               {"id": 3, "username": " BOB ", "created_at": T2}, {"id": 4, "auth_id": 3, "username": "", "created_at": T1},
               {"id": 5, "auth_id": 4, "username": " "}, {"id": 6, "username": "\tbob"}, {"id": 7, "username": "Ä"},
               {"id": 8, "username": "ä"}, {"id": 9}],
        user_logs=[{"id": 1, "user_id": 3, "action": "a"}, {"id": 2, "action": "b"}, {"id": 3, "user_id": 77, "action": "c"},
                   {"id": 4, "user_id": 2, "action": "d"}])
    found = people.duplicate_users(t.users, t.auth)
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 2), (8, 7, 2), (9, 9, 1)]
    merged = people.merge_tables(t, found)
    assert ids(merged.users) == [2, 4, 5, 6, 7, 9]
    assert sorted((r["id"], r["user_id"]) for r in merged.user_logs.collect()) == [(1, 2), (2, None), (3, 77), (4, 2)]


def test_merge_of_nobody(spark):
    t = tables(spark, users=[{"id": 1, "username": "ann"}])
    assert [tuple(r) for r in people.duplicate_users(t.users, t.auth).collect()] == [(1, 1, 1)]
    assert people.duplicate_users(t.users.limit(0), t.auth).count() == 0


def test_changes_list_old_beside_new(spark):
    t = tables(
        spark, auth=[{"id": 9, "email": " Ann@X.org "}, {"id": 8, "email": "BAD"}],
        users=[{"id": 1, "auth_id": 9, "username": "Ann", "full_name": "Ann  B", "phone_number": "12-3", "bio": " ",
                "birth_date": dt.date(1800, 1, 2)}, {"id": 2, "username": "ORPHAN", "full_name": "x"}],
        user_roles=[{"id": 1, "user_id": 1, "role": "Admin"}, {"id": 2, "user_id": 1, "role": "admin"}],
        user_logs=[{"id": 5, "user_id": 2, "action": "LOGIN"}])
    assert set(map(tuple, changes.cleaning_changes(t, AS_OF).collect())) == {
        ("auth", 9, "email", " Ann@X.org ", "ann@x.org"), ("users", 1, "username", "Ann", "ann"),
        ("users", 1, "full_name", "Ann  B", "Ann B"), ("users", 1, "phone_number", "12-3", None),
        ("users", 1, "bio", " ", None), ("users", 1, "birth_date", "1800-01-02", None), ("user_roles", 1, "role", "Admin", "admin")}


def test_restore_brings_every_row_back(spark, odd):
    t = load_tables(spark, odd)
    store = Store(spark, tempfile.mkdtemp(prefix="scrubjay-restore-"))
    store.backup(t)
    cleaned = cleaning.clean_tables(t, AS_OF)
    later = frame(spark, "user_logs", [{"id": 10**12, "user_id": 1, "action": "later"}])
    store.publish(cleaned.with_tables(user_logs=cleaned.user_logs.unionByName(later)))
    rows = {r["table_name"]: tuple(r)[1:] for r in changes.restore_tables(store).collect()}
    removed = {r["table_name"]: r["count"] for r in cleaning.quarantine_ids(t, AS_OF).groupBy("table_name").count().collect()}
    altered = {r["table_name"]: r["n"] for r in changes.cleaning_changes(t, AS_OF).groupBy("table_name")
               .agg(F.count_distinct("id").alias("n")).collect()}
    assert rows == {n: (t.get(n).count(), removed.get(n, 0), altered.get(n, 0), int(n == "user_logs")) for n in TABLE_NAMES}
    for name, df in store.published().items():
        assert as_multiset(df.collect()) == as_multiset(t.get(name).collect())
    assert all(tuple(r)[2:] == (0, 0, 0) for r in changes.restore_tables(store).collect())


def test_division_activity_counts_members_once(spark):
    t = tables(
        spark, user_divisions=[{"id": 1, "user_id": 1, "division_name": "Tech"}, {"id": 2, "user_id": 1, "division_name": "Tech"},
                               {"id": 3, "user_id": 2, "division_name": "Tech"}, {"id": 4, "user_id": 2, "division_name": ""},
                               {"id": 5, "division_name": "Tech"}],
        user_logs=[{"id": 1, "user_id": 1, "created_at": T1}, {"id": 2, "user_id": 1, "created_at": T2}, {"id": 3, "user_id": 2, "created_at": T3},
                   {"id": 4, "user_id": 2}, {"id": 5, "created_at": T1}, {"id": 6, "user_id": 3, "created_at": T1}])
    jan = dt.date(2024, 1, 1)
    assert set(map(tuple, division_activity(t.user_logs, t.user_divisions).collect())) == {
        ("Tech", jan, 2, 3), ("Tech", None, 1, 1), ("", jan, 1, 1), ("", None, 1, 1)}


def test_components(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert len({found[i] for i in range(41)}) == 1 and len({found[i] for i in (90, 95, 100)}) == 1 and found[0] != found[90]
