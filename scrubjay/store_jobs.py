"""Entry points of the jobs that write: ``(spark, root)`` functions.

Each run writes into a fresh store folder under the shared folder named by
``spark.checkpoint.dir`` and returns what it wrote, read back.  Jobs that build
on earlier runs take the folder of an existing store as ``store_root``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans import changes, cleaning, etl, increment, ingest, people
from scrubjay.session import run_dir, stage
from scrubjay.sources.layout import lookup_published, write_lookup_layouts
from scrubjay.sources.store import Entry, Store, rows_written
from scrubjay.sources.tables import load_tables, read_incoming_logs, table_path


def backup_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Backs up each of the five tables that has no backup yet; reports what was written."""
    store = Store(spark, store_root or run_dir(spark, "backup"))
    return store.backup(load_tables(spark, root))


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the cleaned tables as a new version; rows written per table."""
    store = Store(spark, run_dir(spark, "publish"))
    cleaned = cleaning.clean_tables(load_tables(spark, root), dt.date.today())
    return rows_written(store.publish(cleaned))


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Appends the waiting log rows to ``user_logs`` as a new version.

    Returns the appended rows with their new ids.
    """
    store = Store(spark, run_dir(spark, "append"))
    logs = load_tables(spark, root).user_logs
    incoming, now = read_incoming_logs(spark, root), dt.datetime.now()
    base = Entry("user_logs", [table_path(root, "user_logs")], logs.count())
    version = store.append("user_logs", lambda current: ingest.append_rows(current, incoming, now), base)
    added = version.entries["user_logs"].paths[-1]
    return spark.read.schema(logs.schema).parquet(added)


def write_lookup_layout(spark: SparkSession, root: str) -> DataFrame:
    """Lays the five tables out for lookups on their indexed keys."""
    return write_lookup_layouts(load_tables(spark, root), run_dir(spark, "layout"))


def run_etl(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """The whole cleaning job; returns its closing summary."""
    return etl.run_etl(spark, load_tables(spark, root), store_root or run_dir(spark, "etl"))


def restore_tables(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Undoes a clean: the backups become the published tables again.

    Without an existing store the tables are backed up, cleaned and published first.
    """
    store = Store(spark, store_root or run_dir(spark, "restore"))
    if store_root is None:
        tables = load_tables(spark, root)
        store.backup(tables)
        store.publish(cleaning.clean_tables(tables, dt.date.today()))
    return changes.restore_tables(store)


def merge_duplicate_users(spark: SparkSession, root: str) -> DataFrame:
    """Merges the users of one person into the oldest and publishes the merged tables.

    Returns which user each one was merged into.
    """
    store = Store(spark, run_dir(spark, "merge"))
    tables = load_tables(spark, root)
    duplicates = stage(people.duplicate_users(tables.users, tables.auth), "duplicate-users")
    store.publish(people.merge_tables(tables, duplicates))
    return duplicates


def lookup_by_key(spark: SparkSession, root: str, table: str = "user_logs", key: str = "user_id",
                  value=1001, store_root: str | None = None) -> DataFrame:
    """The rows of one key, read from the layout of the published tables' current version.

    Without an existing store the tables are published as they are and laid out first.
    """
    store = Store(spark, store_root or run_dir(spark, "lookup"))
    if store_root is None:
        store.publish(load_tables(spark, root))
    return lookup_published(store, table, key, value)


def clean_increment(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2025, 12, 1),
                    as_of: dt.date | None = None, store_root: str | None = None) -> DataFrame:
    """Brings the published, cleaned tables up to date with the rows changed ``since``.

    Without an existing store, the tables cleaned from all earlier rows are published
    first.  Returns which cleaned rows came and went.
    """
    as_of = as_of or dt.date.today()
    earlier, batch = increment.split_by_change(load_tables(spark, root), since)
    store = Store(spark, store_root or run_dir(spark, "increment"))
    if store_root is None:
        store.publish(cleaning.clean_tables(earlier, as_of))
    return increment.clean_increment(store, earlier, batch, as_of)


QUARANTINE_COLUMNS = ("user_id", "auth_id", "email", "full_name", "username", "birth_date", "bio", "long_bio",
                      "profile_json", "address", "phone_number", "role", "division_name", "action", "created_at",
                      "updated_at")


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stores the rows that the clean removes and returns them as read back, without passwords."""
    store = Store(spark, run_dir(spark, "quarantine"))
    cleaning.write_quarantine(store, load_tables(spark, root), dt.date.today())
    out = None
    for name, rows in cleaning.read_quarantine(store).items():
        part = rows.drop("password").select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out.select("table_name", "id", "removed_by", *QUARANTINE_COLUMNS)
