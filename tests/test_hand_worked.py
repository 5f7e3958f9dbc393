"""Small tables with the rows that each job should return, worked out by hand.

All accounts and values are made up for the tests.
"""

import datetime as dt

import pytest

from scrubjay.plans import cleaning, lookups, quality
from scrubjay.schemas import SCHEMAS
from scrubjay.sources.tables import load_tables
from scrubjay import jobs, store_jobs, stream_jobs
from tests.helpers import AS_OF, T1, T2, T3, frame, ids, tables


def logs(*rows):
    return [dict(zip(("id", "user_id", "action", "created_at"), r)) for r in rows]


def test_dedupe_keeps_ties_undated_rows_and_null_keys(spark):
    auth = frame(spark, "auth", [
        {"id": 1, "email": "a@x.org", "created_at": T1}, {"id": 2, "email": "a@x.org", "created_at": T1},
        {"id": 3, "email": "a@x.org", "created_at": T2}, {"id": 4, "email": "a@x.org"},
        {"id": 5, "created_at": T1}, {"id": 6, "created_at": T3}])
    assert ids(cleaning.dedupe_emails(auth)) == [1, 2, 4, 5, 6]
    users = frame(spark, "users", [
        {"id": 1, "username": "ann", "created_at": T2}, {"id": 2, "username": "ann", "created_at": T1},
        {"id": 3, "username": "Ann", "created_at": T3}, {"id": 4, "created_at": T3}])
    assert ids(cleaning.dedupe_usernames(users)) == [2, 3, 4]
    roles = frame(spark, "user_roles", [
        {"id": 1, "user_id": 1, "role": "admin", "created_at": T1}, {"id": 2, "user_id": 1, "role": "admin", "created_at": T3},
        {"id": 3, "user_id": 2, "role": "admin", "created_at": T3}, {"id": 4, "role": "admin", "created_at": T3}])
    assert ids(cleaning.dedupe_roles(roles)) == [1, 3, 4]


def test_removal_steps_follow_not_in(spark):
    users = frame(spark, "users", [{"id": 1, "auth_id": 9, "username": "ann", "full_name": "Ann"},
                                   {"id": 2, "auth_id": 8, "username": " ", "full_name": "Bob"}, {"id": 3}])
    auth = frame(spark, "auth", [{"id": 9, "email": "ann@x.org"}, {"id": 7, "email": "ann@x"}, {"id": 6}])
    assert ids(cleaning.drop_invalid_emails(auth)) == [9]
    assert ids(cleaning.drop_incomplete_users(users)) == [1]
    assert ids(cleaning.drop_orphan_users(users, auth)) == [1]
    rows = frame(spark, "user_logs", logs((1, 1, "login", T1), (2, 4, "login", T1), (3, None, "login", T1), (4, 1, "  ", T1)))
    assert ids(cleaning.drop_bad_logs(rows, users)) == [1, 3]
    assert ids(cleaning.drop_bad_logs(rows, users.limit(0))) == []


def test_lookups_agree_and_keep_every_pair(spark):
    t = tables(spark, auth=[{"id": 9, "email": "ann@x.org", "password": "made up"}],
               users=[{"id": 1, "auth_id": 9, "username": "ann"}, {"id": 2}],
               user_roles=[{"id": 1, "user_id": 1, "role": "admin"}, {"id": 2, "user_id": 1, "role": "user"}],
               user_divisions=[{"id": 5, "user_id": 1, "division_name": "Ops"}, {"id": 3, "user_id": 1, "division_name": "HR"}],
               user_logs=logs((1, 1, "login", T1), (2, 1, None, T1), (3, 7, "login", T1)))
    pairs = {(1, "ann@x.org", r, d, 2, 2, 2) for r in ("admin", "user") for d in ("Ops", "HR")} | {(2, None, None, None, 0, 0, 0)}
    columns = ("id", "email", "role", "division_name", "log_count", "role_count", "division_count")
    for lookup in (lookups.user_profile, lookups.user_profile_correlated):
        rows = lookup(t).select(*columns).collect()
        assert len(rows) == 5 and {tuple(r) for r in rows} == pairs
        assert len(lookup(t, 1).collect()) == 4 and not lookup(t, 7).collect()
    assert {(r["id"], r["role"], r["division_name"]) for r in lookups.user_detail(t).collect()} == {
        (1, "admin", "Ops"), (1, "user", "Ops"), (2, None, None)}
    assert [r["id"] for r in lookups.users_by_division(t, "HR").collect()] == [1]


def test_offending_values_and_duplicates(spark):
    t = tables(spark, auth=[{"id": 1, "email": "no"}, {"id": 2, "email": "no"}, {"id": 3, "email": "a@x.org"}],
               users=[{"id": 1, "auth_id": 1, "phone_number": "12"}, {"id": 2, "auth_id": 2, "birth_date": dt.date(2030, 1, 2)},
                      {"id": 3, "auth_id": 3, "phone_number": "0123456789"}, {"id": 4, "auth_id": 3, "birth_date": dt.date(1850, 1, 1)}])
    assert {tuple(r) for r in quality.offending_values(t.users, t.auth, AS_OF).collect()} == {
        ("Invalid Email Format", "no", 2), ("Invalid Phone Number", "12", 1), ("Future Birth Date", "2030-01-02", 1)}
    assert {tuple(r)[:2] for r in quality.duplicate_emails(t.users, t.auth).collect()} == {("no", 2), ("a@x.org", 2)}


def test_quarantine_keeps_rows_as_given(spark):
    t = tables(spark, auth=[{"id": 1, "email": "a@x.org"}],
               users=[{"id": 1, "auth_id": 1, "username": "ann", "full_name": "Ann"},
                      {"id": 2, "auth_id": 5, "username": " BOB ", "phone_number": "12", "bio": "  "}])
    gone = cleaning.quarantine_tables(t, AS_OF)["users"].collect()
    assert [(r["id"], r["username"], r["phone_number"], r["bio"], r["removed_by"]) for r in gone] == [
        (2, " BOB ", "12", "  ", "orphan_user")]


def test_monitor_sees_new_files(spark, tmp_path):
    root = str(tmp_path)
    for name in SCHEMAS:
        frame(spark, name, [{"id": 1}]).write.parquet(f"{root}/{name}.parquet")
    assert jobs.data_quality_monitor(spark, root).first()["total_rows"] == 1
    assert jobs.validate_user_data(spark, root).where("issue_count > 0").count() == 0
    frame(spark, "users", [{"id": 2, "phone_number": "12"}]).write.mode("append").parquet(f"{root}/users.parquet")
    assert spark.table("data_quality_monitor").first()["total_rows"] == 2
    found = spark.sql("SELECT * FROM validate_user_data()").where("issue_count > 0").collect()
    assert [tuple(r) for r in found] == [("Invalid Phone Number", 1, "12")]


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path):
    root = str(tmp_path)
    for name in ("auth", "users", "user_roles", "user_divisions", "user_logs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    expected = ids(jobs.clean_user_logs(spark, sf001))
    assert expected and ids(stream_jobs.stream_clean_logs(spark, root)) == expected
    assert ids(stream_jobs.stream_clean_logs(spark, sf001)) == expected


def test_lookup_by_key_equals_a_filter(spark, sf001):
    plain = load_tables(spark, sf001).user_logs.where("user_id = 7")
    assert ids(store_jobs.lookup_by_key(spark, sf001, value=7)) == ids(plain)


def test_quarantine_and_clean_make_up_the_input(spark, sf001):
    kept = {(r[0], r[1]) for r in jobs.clean_tables(spark, sf001).collect()}
    gone = {(r["table_name"], r["id"]) for r in store_jobs.quarantine_rows(spark, sf001).collect()}
    given = {(n, i) for n, df in load_tables(spark, sf001).items() for i in ids(df)}
    assert not kept & gone and kept | gone == given
