"""The whole job: published tables, reports, registered view and function,
and a second run over the same store."""

import datetime as dt
import tempfile

from scrubjay.plans import cleaning, etl
from scrubjay.sources.store import Store
from scrubjay.sources.tables import load_tables
from tests.conftest import as_multiset

AS_OF = dt.date(2024, 6, 1)
NOW = dt.datetime(2024, 6, 1, 12, 0)


def test_run_etl_publishes_the_clean_and_reruns_the_same(spark, odd):
    t = load_tables(spark, odd)
    root = tempfile.mkdtemp(prefix="scrubjay-etl-")
    first = etl.run_etl(spark, t, root, AS_OF, NOW).collect()
    store = Store(spark, root)
    published = store.published()
    clean = cleaning.clean_tables(t, AS_OF)
    for name, df in clean.items():
        assert as_multiset(published.get(name).collect()) == as_multiset(df.collect())
    row = first[0]
    assert row["report_title"] == "Data Cleaning Summary"
    assert (row["total_users"], row["total_auth_records"], row["total_roles"],
            row["total_divisions"], row["total_logs"]) == tuple(
        clean.get(n).count() for n in ("users", "auth", "user_roles", "user_divisions",
                                       "user_logs"))
    assert spark.table("data_quality_monitor").first()["total_rows"] == row["total_users"]
    issues = spark.sql("SELECT * FROM validate_user_data()").collect()
    assert [r["issue_type"] for r in issues] == [
        "Invalid Email Format", "Invalid Phone Number", "Future Birth Date"]
    backups = {r["table_name"]: r["backup_rows"] for r in store.backup(t).collect()}
    assert backups["users"] == t.users.count()

    # A second run over the same store keeps the first backups and publishes
    # the same tables again.
    second = etl.run_etl(spark, t, root, AS_OF, NOW, join_layout_buckets=4).collect()
    assert second == first
    assert store.latest("published").number == 2
    assert all(not r["created"] for r in store.backup(t).collect())
    # Lookups find layouts of the tables that are current now.
    assert store.latest("published-layouts").number == 2
