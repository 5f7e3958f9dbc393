"""Properties that hold for any input: idempotence, removal only,
partitioning independence, empty inputs and plan shape."""

import datetime as dt

import pytest

from scrubjay import jobs
from scrubjay.plans import cleaning, lookups
from scrubjay.schemas import TABLE_NAMES, Tables
from scrubjay.sources.tables import load_tables
from tests.conftest import as_multiset, plan_text
from tests.helpers import AS_OF, T1, tables

REWRITES = [
    ("auth", cleaning.normalize_email), ("users", cleaning.strip_phone),
    ("users", cleaning.null_short_phones), ("users", cleaning.normalize_username),
    ("users", cleaning.normalize_full_name), ("users", cleaning.clean_bios),
    ("users", lambda df: cleaning.null_invalid_birth_dates(df, AS_OF)),
    ("user_roles", cleaning.normalize_roles), ("user_divisions", cleaning.normalize_divisions),
    ("user_logs", cleaning.normalize_actions),
]


@pytest.mark.parametrize("table,rewrite", REWRITES)
def test_rewrites_are_idempotent_and_keep_rows(spark, odd, table, rewrite):
    df = load_tables(spark, odd).get(table)
    once = rewrite(df)
    assert once.count() == df.count()
    assert as_multiset(rewrite(once).collect()) == as_multiset(once.collect())


def test_clean_only_removes_ids(spark, odd):
    t = load_tables(spark, odd)
    clean = cleaning.clean_tables(t, AS_OF)
    for name in TABLE_NAMES:
        before = {r["id"] for r in t.get(name).select("id").collect()}
        after = [r["id"] for r in clean.get(name).select("id").collect()]
        assert len(after) == len(set(after)) and set(after) <= before


def test_quarantine_and_clean_partition_the_ids(spark, odd):
    t = load_tables(spark, odd)
    kept = {(r[0], r[1]) for r in cleaning.surviving_ids(cleaning.clean_tables(t, AS_OF)).collect()}
    gone = [(r[0], r[1]) for r in cleaning.quarantine_ids(t, AS_OF).collect()]
    assert len(gone) == len(set(gone)) and not (kept & set(gone))
    everything = {(n, r["id"]) for n in TABLE_NAMES for r in t.get(n).select("id").collect()}
    assert kept | set(gone) == everything


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = load_tables(spark, sf001)
    shuffled = Tables.from_dict({n: df.repartition(13) for n, df in t.items()})
    a = cleaning.surviving_ids(cleaning.clean_tables(t, AS_OF)).collect()
    b = cleaning.surviving_ids(cleaning.clean_tables(shuffled, AS_OF)).collect()
    assert as_multiset(a) == as_multiset(b)
    assert as_multiset(lookups.user_profile(t).collect()) == as_multiset(
        lookups.user_profile(shuffled).collect())


def test_profile_forms_agree_on_odd_rows(spark, odd):
    t = load_tables(spark, odd)
    for uid in (None, 7):
        a = lookups.user_profile(t, uid).collect()
        b = lookups.user_profile_correlated(t, uid).collect()
        assert as_multiset(a) == as_multiset(b)
    counts = {r["user_id"]: tuple(r)[1:] for r in lookups.user_child_counts(t).collect()}
    for r in lookups.user_profile(t, 7).collect():
        assert counts[7] == (r["log_count"], r["role_count"], r["division_count"])


def test_no_users_means_every_child_row_goes(spark):
    # Made-up rows for the test.
    t = tables(spark, user_roles=[{"id": 1, "user_id": None, "role": "user", "created_at": T1},
                                  {"id": 2, "user_id": 5, "role": "user", "created_at": T1}],
               users=[])
    assert cleaning.drop_bad_roles(t.user_roles, t.users).count() == 0
    with_user = tables(spark, user_roles=[{"id": 1, "user_id": None, "role": "user"},
                                          {"id": 2, "user_id": 5, "role": "user"}],
                       users=[{"id": 9}])
    kept = cleaning.drop_bad_roles(with_user.user_roles, with_user.users).collect()
    assert [r["id"] for r in kept] == [1]


@pytest.mark.parametrize("name", ["clean_tables", "cleaning_quarantine", "user_profile",
                                  "user_detail", "constraint_audit", "duplicate_emails",
                                  "null_profile", "validate_user_data"])
def test_plans_have_no_nested_loops_or_python_rows(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in text
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text
    if name != "constraint_audit":
        assert "ArrowEvalPython" not in text


def test_one_user_lookup_filters_every_scan(spark, sf001):
    t = load_tables(spark, sf001)
    text = plan_text(lookups.user_profile(t, 7))
    pushed = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert len(pushed) >= 5
    for line in pushed:
        assert ("EqualTo(user_id,7)" in line or "EqualTo(id,7)" in line
                or "EqualTo(id,ScalarSubquery" in line), line
