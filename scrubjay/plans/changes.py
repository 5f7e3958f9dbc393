"""What a clean changed, and undoing it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.removal import survivors
from scrubjay.plans import cleaning
from scrubjay.schemas import SCHEMAS, TABLE_NAMES, Tables
from scrubjay.sources.store import Entry, Store, new_attempt

#: The columns that the clean rewrites.
REWRITTEN = {
    "auth": ("email",),
    "users": ("full_name", "username", "birth_date", "bio", "long_bio", "phone_number"),
    "user_roles": ("role",), "user_divisions": ("division_name",), "user_logs": ("action",),
}


def cleaning_changes(tables: Tables, as_of: dt.date | None = None) -> DataFrame:
    """``table_name, id, column_name, old_value, new_value`` of every rewritten value in kept rows.

    Each rewrite depends on its own row alone, so only the ids of the kept rows are
    joined with the tables, and the texts are compared where they lie.
    """
    rewrites: dict[str, Callable[[DataFrame], DataFrame]] = {
        "auth": cleaning.normalize_email, "users": lambda users: cleaning.rewrite_users(users, as_of),
        "user_roles": cleaning.normalize_roles, "user_divisions": cleaning.normalize_divisions,
        "user_logs": cleaning.normalize_actions,
    }
    marked = cleaning.marked_tables(tables, as_of)

    def changes(name: str) -> DataFrame:
        columns = REWRITTEN[name]
        both = rewrites[name](tables.get(name).withColumns({f"old_{c}": F.col(c) for c in columns}))
        values = F.filter(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.col(f"old_{c}").cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value")) for c in columns]),
            lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
        changed = both.select("id", values.alias("values")).where(F.size("values") > 0)
        return changed.join(survivors(marked.get(name)).select("id"), "id") \
            .select(F.lit(name).alias("table_name"), "id", F.inline("values"))

    return reduce(DataFrame.unionByName, map(changes, TABLE_NAMES))


def _row_digest(columns: list[str]) -> Column:
    """A digest that differs if any column differs; NULL and empty text are different."""
    text = lambda c: F.col(c).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.length(text(c)), F.lit(":"), text(c)), F.lit("-"))
                             for c in columns]), 256)


def compare_with_backup(name: str, backup: DataFrame, current: DataFrame) -> DataFrame:
    """One row: what putting ``backup`` in the place of ``current`` changes."""
    columns = SCHEMAS[name].fieldNames()
    one, other = (df.select("id", _row_digest(columns).alias(side)) for df, side in ((backup, "then"), (current, "now")))
    count = lambda condition: F.count_if(condition).alias
    then, now = F.col("then"), F.col("now")
    return one.join(other, "id", "full").agg(
        count(then.isNotNull())("total_rows"), count(now.isNull())("returned_rows"),
        count(then != now)("reverted_rows"), count(then.isNull())("dropped_rows")) \
        .select(F.lit(name).alias("table_name"), "*")


def restore_tables(store: Store, name: str = "published") -> DataFrame:
    """Makes the backups the current version of the five tables and reports what came back.

    The new version names the backups' own files, which are never changed, so
    nothing is copied and it becomes visible in one step.
    """
    backups = {t: store.latest(f"{t}_backup") for t in TABLE_NAMES}
    missing = [t for t, version in backups.items() if version is None]
    if missing:
        raise FileNotFoundError(f"no backup of {', '.join(missing)}")
    current, previous = store.published(name), store.latest(name)
    report = reduce(DataFrame.unionByName, [
        compare_with_backup(t, store.read_backup(t), current.get(t)) for t in TABLE_NAMES])
    entries = [version.entries[f"{t}_backup"] for t, version in backups.items()]
    store.commit(name, previous.number + 1, new_attempt(),
                 [Entry(t, e.paths, e.rows) for t, e in zip(TABLE_NAMES, entries)])
    return report
