"""Recleaning only what a batch of new and changed rows affects.

Every rule of the clean decides within a small group: accounts of one e-mail, users
of one username, roles of one user.  A batch affects the groups of its own rows, the
groups of users whose account arrived with it, and the child rows of users that come or
go.  Those groups are taken from all rows, cleaned as ever and compared with what is
published of them; everything else stays as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.removal import survivors
from scrubjay.plans import cleaning
from scrubjay.schemas import TABLE_NAMES, Tables
from scrubjay.session import stage
from scrubjay.sources.store import Store

CHILDREN = {"user_roles": cleaning.clean_roles_of, "user_divisions": cleaning.clean_divisions_of,
            "user_logs": cleaning.clean_logs_of}

Changes = dict[str, tuple[DataFrame, DataFrame]]


def split_by_change(tables: Tables, since: dt.datetime) -> tuple[Tables, Tables]:
    """The rows unchanged since then, undated ones included, and the others.

    A row changed at ``updated_at``, or at ``created_at`` if it has no other time.
    """
    earlier, batch = {}, {}
    for name, df in tables.items():
        changed = F.coalesce(*[c for c in ("updated_at", "created_at") if c in df.columns])
        new = F.coalesce(changed >= F.lit(since).cast("timestamp_ntz"), F.lit(False))
        earlier[name], batch[name] = df.where(~new), df.where(new)
    return Tables.from_dict(earlier), Tables.from_dict(batch)


def _compare(name: str, new: DataFrame, old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows only in ``new``, and ids only in ``old``."""
    new, old = stage(new, f"recleaned-{name}"), stage(old.select("id"), f"published-{name}")
    return new.join(old, "id", "left_anti").select(*new.columns), old.join(new.select("id"), "id", "left_anti")


def _all_changes(before: Tables, tables: Tables, as_of: cleaning.DateLike) -> Changes:
    cleaned = cleaning.clean_tables(tables, as_of)
    return {n: _compare(n, cleaned.get(n), before.get(n)) for n in TABLE_NAMES}


def changes_of_batch(before: Tables, earlier: Tables, batch: Tables, as_of: cleaning.DateLike = None) -> Changes:
    """Per table, the cleaned rows that the batch adds and the ids of those that it removes.

    ``before`` are the cleaned tables of ``earlier``.
    """
    tables = Tables.from_dict({n: df.unionByName(batch.get(n)) for n, df in earlier.items()})
    if before.users.isEmpty():  # without users, references to nobody are dangling; with one, they are not
        return _all_changes(before, tables, as_of)
    within = lambda df, keys, column: df.join(keys.select(F.col(keys.columns[0]).alias("__key")), F.col(column) == F.col("__key"), "left_semi")

    arrived = stage(survivors(cleaning.mark_invalid_emails(cleaning.normalize_email(batch.auth))).select("id", "email"), "arrived-accounts")
    emails = arrived.select("email").distinct()
    same_email = within(tables.auth.withColumn("__email", cleaning.email_normalized("email")), emails, "__email").drop("__email")
    changes = {"auth": _compare("auth", cleaning.clean_auth(same_email), within(before.auth, emails, "email"))}

    names = stage(batch.users.select("username").unionByName(within(earlier.users.select("username", "auth_id"), arrived, "auth_id").select("username"))
                  .select(cleaning.lower_trim("username").alias("username")).where("username is not null").distinct(), "affected-usernames")
    same_name = within(tables.users.withColumn("__name", cleaning.lower_trim("username")), names, "__name").drop("__name")
    accounts = within(tables.auth, same_name.select("auth_id").distinct(), "id")
    added, removed = changes["users"] = _compare("users", cleaning.clean_users(same_name, accounts, as_of), within(before.users, names, "username"))

    changed = stage(added.select("id").unionByName(removed), "changed-users")
    users = stage(before.users.select("id").join(removed, "id", "left_anti").unionByName(added.select("id")), "clean-users")
    if users.isEmpty():
        return _all_changes(before, tables, as_of)
    for name, clean in CHILDREN.items():
        # Log rows are judged one by one; roles and divisions together with the others of their user.
        own = batch.get(name).select("user_id") if name != "user_logs" else batch.get(name).select("user_id").limit(0)
        owners = stage(own.where("user_id is not null").unionByName(changed.select(F.col("id").alias("user_id"))).distinct(), f"owners-{name}")
        rest = batch.get(name).join(owners, "user_id", "left_anti").select(*batch.get(name).columns)
        rows = within(tables.get(name), owners, "user_id").unionByName(rest)
        changes[name] = _compare(name, clean(rows, users), within(before.get(name), owners, "user_id"))
    return changes


def clean_increment(store: Store, earlier: Tables, batch: Tables, as_of: cleaning.DateLike = None) -> DataFrame:
    """Publishes the cleaned tables of ``earlier`` and ``batch``, given those of ``earlier``.

    Files without a removed row are not written again.  Returns ``table_name``, ``id`` and
    ``change``: 'added' or 'removed'.
    """
    changes = changes_of_batch(store.published(), earlier, batch, as_of)
    store.change(changes)
    out = None
    for name, (added, removed) in changes.items():
        for rows, change in ((added, "added"), (removed, "removed")):
            part = rows.select(F.lit(name).alias("table_name"), "id", F.lit(change).alias("change"))
            out = part if out is None else out.unionByName(part)
    return out
