"""Cleaning a batch on top of published tables equals cleaning everything."""

import datetime as dt
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from scrubjay.plans import cleaning, increment, ingest
from scrubjay.schemas import TABLE_NAMES
from scrubjay.sources.store import Store
from scrubjay.sources.tables import load_tables
from tests.conftest import as_multiset
from tests.helpers import AS_OF, T1, T2, frame, tables


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"scrubjay-{prefix}-")


def published_rows(store):
    return {n: as_multiset(df.collect()) for n, df in store.published().items()}


@pytest.mark.parametrize("since", [dt.datetime(2025, 11, 1), dt.datetime(2024, 3, 1)])
def test_increment_equals_cleaning_everything(spark, odd, since):
    t = load_tables(spark, odd)
    earlier, batch = increment.split_by_change(t, since)
    assert all(earlier.get(n).count() + batch.get(n).count() == t.get(n).count() for n in TABLE_NAMES)
    store = Store(spark, fresh("increment"))
    store.publish(cleaning.clean_tables(earlier, AS_OF))
    before = published_rows(store)
    changes = increment.clean_increment(store, earlier, batch, AS_OF).collect()
    expected = {n: as_multiset(df.collect()) for n, df in cleaning.clean_tables(t, AS_OF).items()}
    assert published_rows(store) == expected
    for n in TABLE_NAMES:
        was, now = ({r[0] for r in rows[n]} for rows in (before, expected))
        own = [r for r in changes if r["table_name"] == n]
        assert sorted(r["id"] for r in own if r["change"] == "added") == sorted(now - was)
        assert sorted(r["id"] for r in own if r["change"] == "removed") == sorted(was - now)


def test_users_return_and_go_and_other_files_stay(spark):
    """User 1's account arrives late; user 3 is a younger copy of the user who arrives as 4."""
    auth = [dict(id=1, email="a@b.co", created_at=T2), dict(id=2, email="c@d.co", created_at=T1), dict(id=3, email="e@f.co", created_at=T1),
            dict(id=4, email="g@h.co", created_at=T1), dict(id=5, email="i@j.co", created_at=T1)]
    users = [dict(id=1, auth_id=1, username="ann", full_name="Ann", created_at=T1), dict(id=2, auth_id=2, username="bob", full_name="Bob", created_at=T1),
             dict(id=3, auth_id=3, username="cat", full_name="Cat", created_at=T2), dict(id=4, auth_id=4, username="Cat ", full_name="Cat", created_at=T1)]
    logs = [dict(id=i, user_id=i % 4 + 1, action="login", created_at=T1) for i in range(40)]
    t = tables(spark, auth=auth, users=users, user_logs=logs)
    earlier = t.with_tables(auth=t.auth.where("id <> 1"), users=t.users.where("id <> 4"), user_logs=t.user_logs.where("id < 39"))
    batch = t.with_tables(auth=t.auth.where("id = 1"), users=t.users.where("id = 4"), user_roles=t.user_roles.limit(0),
                          user_divisions=t.user_divisions.limit(0), user_logs=t.user_logs.where("id = 39"))
    store = Store(spark, fresh("increment"))
    store.publish(cleaning.clean_tables(earlier, AS_OF).with_tables(auth=cleaning.clean_auth(earlier.auth).repartitionByRange(2, "id")))
    files = set(store.published().auth.inputFiles())
    changes = {(r["table_name"], r["id"], r["change"]) for r in increment.clean_increment(store, earlier, batch, AS_OF).collect()}
    assert {c for c in changes if c[0] != "user_logs"} == {("auth", 1, "added"), ("users", 1, "added"), ("users", 3, "removed"), ("users", 4, "added")}
    assert files < set(store.published().auth.inputFiles())
    assert published_rows(store) == {n: as_multiset(df.collect()) for n, df in cleaning.clean_tables(t, AS_OF).items()}
    nothing = t.with_tables(**{n: df.limit(0) for n, df in t.items()})
    assert increment.clean_increment(store, t, nothing, AS_OF).count() == 0


def test_competing_appends_all_stay(spark):
    folder, logs = fresh("append"), frame(spark, "user_logs", [dict(id=5, user_id=1, action="x", created_at=T1)])
    Store(spark, folder).append("user_logs", logs, None)
    incoming = [logs.select("user_id", F.lit(f"writer {k}").alias("action"), "created_at") for k in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda rows: Store(spark, folder).append("user_logs", lambda now: ingest.append_rows(now, rows), None), incoming))
    store = Store(spark, folder)
    rows = store.read(store.latest("user_logs").entries["user_logs"]).collect()
    assert sorted(r["id"] for r in rows) == [5, 6, 7, 8, 9] and store.latest("user_logs").number == 5
    assert {r["action"] for r in rows} == {"x", *(f"writer {k}" for k in range(4))}
    assert len(store.history("user_logs")) == 5 and os.path.isdir(folder)
