"""Reports and samples of one small, made-up store, with every row worked out by hand."""

import datetime as dt

import pytest

from scrubjay.plans import cleaning, quality
from tests.helpers import AS_OF, T1, T2, tables


@pytest.fixture(scope="module")
def store(spark):
    auth = [dict(id=1, email="ann@x.org", password="h", created_at=T1), dict(id=2, email="bob@x", created_at=T1),
            dict(id=3, email=" ", created_at=T1), dict(id=4, email="Dan@x.org ", created_at=T2)]
    users = [dict(id=1, auth_id=1, username="ann", full_name="Ann", phone_number="0812345678", birth_date=dt.date(1990, 5, 1), created_at=T1),
             dict(id=2, auth_id=2, username="bob", full_name=" ", phone_number="12-34", birth_date=dt.date(1899, 12, 31), created_at=T1),
             dict(id=3, auth_id=3, username="ann", full_name="Cat", birth_date=dt.date(2030, 1, 1), created_at=T2),
             dict(id=4, auth_id=4, username="", full_name="Dan", phone_number=" ", created_at=T2),
             dict(id=5, username="eve", full_name="Eve", phone_number="+62 812", created_at=T2),
             dict(id=6, auth_id=2, username="bob", full_name="Bob", phone_number="0812345678", birth_date=dt.date(1900, 1, 1), created_at=T2)]
    return tables(spark, auth=auth, users=users, user_roles=[dict(id=1, user_id=1, role="b"), dict(id=2, user_id=1, role="a"), dict(id=3, role="b")])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_profiles(store):
    assert rows(quality.analyze_quality(store.users, store.auth)) == [("users", 6, 1, 1, 1, 2, 4)]
    # Only user 1 survives the clean: account 4 is kept, but its user has no username.
    after = cleaning.clean_tables(store, AS_OF)
    assert dict((m, (b, a)) for m, b, a in rows(quality.quality_before_after(store, after))) == {
        "total_rows": (6, 1), "null_auth_id": (1, 0), "null_full_name": (1, 0), "null_username": (1, 0), "null_phone": (2, 0),
        "invalid_emails": (4, 0)}


def test_samples(store):
    users, auth = store.users, store.auth
    assert rows(quality.duplicate_usernames_sample(users)) == [("ann", 2), ("bob", 2)]
    assert rows(quality.duplicate_usernames_sample(users, 1)) == [("ann", 2)]
    # A blank e-mail is malformed too.
    emails = [(2, "bob", "bob@x", "Invalid"), (3, "ann", " ", "Invalid"), (6, "bob", "bob@x", "Invalid"), (4, "", "Dan@x.org ", "Invalid")]
    emails.sort()
    phones = [(2, "bob", "12-34", "Invalid"), (4, "", " ", "Invalid"), (5, "eve", "+62 812", "Invalid")]
    births = [(2, "bob", dt.date(1899, 12, 31), "Too Old"), (3, "ann", dt.date(2030, 1, 1), "Future Date")]
    assert rows(quality.email_status_sample(users, auth)) == emails and rows(quality.email_status_sample(users, auth, 2)) == emails[:2]
    assert rows(quality.phone_status_sample(users)) == phones
    assert rows(quality.birth_date_status_sample(users, AS_OF)) == births
    stacked = [(name, i, u, str(v), s) for name, part in (("email", emails), ("phone", phones), ("birth_date", births)) for i, u, v, s in part]
    assert sorted(rows(quality.validate_patterns(users, auth, AS_OF))) == sorted(stacked)
