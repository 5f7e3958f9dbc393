"""A small hand-worked case through the whole clean.

The rows are made up for the test; e-mails and names are invented.
"""

import datetime as dt

import pytest

from scrubjay.plans import cleaning, lookups, quality
from tests.helpers import AS_OF, T1, T2, T3, ids, tables


@pytest.fixture(scope="module")
def golden(spark):
    auth = [
        {"id": 1, "email": " Ann@Example.COM ", "created_at": T1},
        {"id": 2, "email": "ann@example.com", "created_at": T2},
        {"id": 3, "email": "bad.example.com", "created_at": T1},
        {"id": 4, "email": "u4@example.com", "created_at": T1},
        {"id": 5, "email": "u5@example.com", "created_at": T1},
        {"id": 6, "email": "u6@example.com", "created_at": T1},
        {"id": 7, "email": "u7@example.com", "created_at": T1},
        {"id": 8, "email": "u8@example.com\n", "created_at": T1},
    ]
    users = [
        {"id": 1, "auth_id": 1, "full_name": "  Ann   Lee ", "username": " Ann ",
         "birth_date": dt.date(1990, 1, 1), "phone_number": "(021) 555-0101", "bio": " hi ",
         "created_at": T1},
        {"id": 2, "auth_id": 2, "full_name": "Bo", "username": "bo",
         "birth_date": dt.date(2999, 1, 1), "phone_number": "12345", "bio": "   ",
         "created_at": T2},
        {"id": 3, "auth_id": 3, "full_name": "Bad", "username": "bad", "created_at": T1},
        {"id": 4, "auth_id": 4, "full_name": "Cy", "username": "cy",
         "birth_date": dt.date(1900, 1, 1), "phone_number": "62+812345678", "created_at": T1},
        {"id": 5, "auth_id": 5, "full_name": "Di", "username": "CY",
         "birth_date": dt.date(1899, 12, 31), "phone_number": "", "created_at": T1},
        {"id": 6, "auth_id": 6, "full_name": "\t", "username": "ed", "created_at": T1},
        {"id": 7, "auth_id": 7, "full_name": "Flo", "username": "ed", "created_at": T2},
        {"id": 8, "auth_id": None, "full_name": "Gus", "username": "gus", "created_at": T1},
    ]
    roles = [
        {"id": 1, "user_id": 1, "role": " Admin ", "created_at": T1},
        {"id": 2, "user_id": 1, "role": "admin", "created_at": T2},
        {"id": 3, "user_id": 1, "role": "admin", "created_at": None},
        {"id": 4, "user_id": 3, "role": "user", "created_at": T1},
        {"id": 5, "user_id": None, "role": "user", "created_at": T1},
        {"id": 6, "user_id": None, "role": "user", "created_at": T2},
        {"id": 7, "user_id": 2, "role": "  ", "created_at": T1},
    ]
    divisions = [
        {"id": 1, "user_id": 1, "division_name": "Tech", "created_at": T1},
        {"id": 2, "user_id": 1, "division_name": " Tech ", "created_at": T2},
        {"id": 3, "user_id": 1, "division_name": "tech", "created_at": T3},
        {"id": 4, "user_id": 2, "division_name": "\t", "created_at": T1},
        {"id": 5, "user_id": 4, "division_name": "Field   Ops", "created_at": T1},
    ]
    logs = [
        {"id": 1, "user_id": 1, "action": " LOGIN ", "created_at": T1},
        {"id": 2, "user_id": 1, "action": "login", "created_at": T1},
        {"id": 3, "user_id": 7, "action": "login", "created_at": T1},
        {"id": 4, "user_id": 2, "action": None, "created_at": T1},
    ]
    return tables(spark, auth=auth, users=users, user_roles=roles, user_divisions=divisions,
                  user_logs=logs)


def test_clean_tables_golden(golden):
    clean = cleaning.clean_tables(golden, AS_OF)
    assert ids(clean.auth) == [1, 4, 5, 6, 7]
    assert ids(clean.users) == [1, 2, 4, 5]
    assert ids(clean.user_roles) == [1, 3, 5, 6]
    assert ids(clean.user_divisions) == [1, 3, 4, 5]
    assert ids(clean.user_logs) == [1, 2]
    u = {r["id"]: r for r in clean.users.collect()}
    assert (u[1]["full_name"], u[1]["username"], u[1]["phone_number"], u[1]["bio"]) == (
        "Ann Lee", "ann", "0215550101", "hi")
    assert (u[2]["birth_date"], u[2]["phone_number"], u[2]["bio"]) == (None, None, None)
    assert u[4]["phone_number"] == "62+812345678"
    assert (u[5]["username"], u[5]["birth_date"], u[5]["phone_number"]) == ("cy", None, None)
    assert {r["id"]: r["email"] for r in clean.auth.collect()}[1] == "ann@example.com"
    d = {r["id"]: r["division_name"] for r in clean.user_divisions.collect()}
    assert d == {1: "Tech", 3: "tech", 4: "", 5: "Field Ops"}
    assert {r["id"]: r["action"] for r in clean.user_logs.collect()} == {1: "login", 2: "login"}


def test_quarantine_golden(golden):
    q = {(r["table_name"], r["id"]): r["removed_by"]
         for r in cleaning.quarantine_ids(golden, AS_OF).collect()}
    assert q == {
        ("auth", 2): "duplicate_email", ("auth", 3): "invalid_email",
        ("auth", 8): "invalid_email",
        ("users", 3): "orphan_user", ("users", 8): "orphan_user",
        ("users", 7): "duplicate_username", ("users", 6): "incomplete_user",
        ("user_roles", 2): "duplicate_assignment", ("user_roles", 4): "bad_reference_or_blank",
        ("user_roles", 7): "bad_reference_or_blank",
        ("user_divisions", 2): "duplicate_assignment",
        ("user_logs", 3): "bad_reference_or_blank", ("user_logs", 4): "bad_reference_or_blank",
    }


def test_second_pass_and_fixed_point(golden):
    once = cleaning.clean_tables(golden, AS_OF)
    twice = cleaning.clean_tables(once, AS_OF)
    assert ids(twice.users) == [1, 4, 5]
    assert ids(twice.user_divisions) == [1, 3, 5]
    fixed = cleaning.clean_to_fixed_point(golden, AS_OF)
    assert fixed.rounds == 3
    assert ids(fixed.tables.users) == ids(twice.users)
    again = cleaning.clean_tables(fixed.tables, AS_OF)
    for name, df in fixed.tables.items():
        assert ids(again.get(name)) == ids(df)


def test_reports_golden(golden):
    p = quality.null_profile(golden.users, golden.auth).first()
    assert tuple(p)[1:] == (8, 1, 0, 0, 4, 5, 1)
    assert [tuple(r) for r in quality.duplicate_usernames(golden.users).collect()] == [("ed", 2)]
    assert quality.duplicate_emails(golden.users, golden.auth).count() == 0
    assert ids(quality.invalid_emails(golden.users, golden.auth)) == [1, 3]
    assert ids(quality.invalid_phones(golden.users)) == [1, 2, 4, 5]
    assert ids(quality.invalid_birth_dates(golden.users, AS_OF)) == [2, 5]
    assert ids(quality.orphan_users(golden.users, golden.auth)) == [8]
    f = quality.final_quality_report(golden.users, AS_OF).first()
    assert tuple(f)[2:] == (8, 1, 0, 0, 4, 2)
    rd = {r["check_type"]: r["count"]
          for r in quality.remaining_duplicates(golden.users, golden.auth).collect()}
    assert rd == {"Duplicate usernames remaining": 1, "Duplicate emails remaining": 0}
    v = {r["issue_type"]: r["issue_count"]
         for r in quality.validate_user_data(golden.users, golden.auth, AS_OF).collect()}
    assert v == {"Invalid Email Format": 2, "Invalid Phone Number": 4, "Future Birth Date": 1}
    s = quality.cleaning_summary(golden, dt.datetime(2024, 6, 1)).first()
    assert tuple(s)[1:6] == (8, 8, 7, 5, 4)


def test_reports_after_clean_golden(golden):
    clean = cleaning.clean_tables(golden, AS_OF)
    p = quality.null_profile(clean.users, clean.auth).first()
    assert tuple(p)[1:] == (4, 0, 0, 0, 2, 2, 1)
    assert [tuple(r) for r in quality.duplicate_usernames(clean.users).collect()] == [("cy", 2)]
    assert ids(quality.orphan_users(clean.users, clean.auth)) == [2]
    f = quality.final_quality_report(clean.users, AS_OF).first()
    assert tuple(f)[2:] == (4, 0, 0, 0, 1, 0)
    s = quality.cleaning_summary(clean, None).first()
    assert tuple(s)[1:6] == (4, 5, 4, 4, 2)


def test_lookups_golden(golden):
    for t, rows, counts in ((golden, 9, (2, 3, 3)),
                            (cleaning.clean_tables(golden, AS_OF), 4, (2, 2, 2))):
        prof = lookups.user_profile(t, 1).collect()
        corr = lookups.user_profile_correlated(t, 1).collect()
        assert len(prof) == rows
        assert sorted(map(tuple, prof), key=repr) == sorted(map(tuple, corr), key=repr)
        assert (prof[0]["log_count"], prof[0]["role_count"], prof[0]["division_count"]) == counts
    detail = lookups.user_detail(golden, 1).collect()
    assert len(detail) == 3 and {r["division_name"] for r in detail} == {"tech"}


def test_quarantine_rows_are_kept_in_full(golden):
    rows = cleaning.quarantine_tables(golden, AS_OF)
    roles = {r["id"]: r for r in rows["user_roles"].collect()}
    assert roles[7]["role"] == "  " and roles[7]["removed_by"] == "bad_reference_or_blank"
    assert roles[2]["role"] == "admin" and roles[2]["removed_by"] == "duplicate_assignment"
    users = {r["id"]: r for r in rows["users"].collect()}
    assert users[7]["full_name"] == "Flo" and users[7]["removed_by"] == "duplicate_username"
    assert set(rows["users"].columns) == set(golden.users.columns) | {"removed_by"}
    logs = {r["id"]: r for r in rows["user_logs"].collect()}
    assert logs[4]["action"] is None
