"""The whole cleaning job.

    profile -> back up -> pre-clean reports -> clean -> publish
    -> final reports -> lookup layouts and statistics -> register the
    monitor view and the validation function -> closing summary

All outputs go to a ``Store`` on shared storage.  The five cleaned tables
are written first and committed together as one version; reports are
written per run.  A run stopped part-way leaves the previous version
current and the backups of the first run in place; running it again
produces the same published tables and summary.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from scrubjay.plans import audit, cleaning, quality
from scrubjay.schemas import SCHEMAS, TABLE_NAMES, Tables
from scrubjay.sources.layout import write_join_layout, write_published_layouts
from scrubjay.sources.store import Entry, Store, new_attempt


def _clean_in_stages(store: Store, tables: Tables, as_of: dt.date) -> Tables:
    """Cleans and writes the five tables, then commits them as one version.

    The cleaned users are written before the child tables are cleaned, and
    the children are checked against the written users, so the user clean
    runs once and the children's plans start from a short lineage.
    """
    previous = store.latest("published")
    version = 1 if previous is None else previous.number + 1
    attempt = new_attempt()
    entries: dict[str, Entry] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        entry = store.write(df.select(*SCHEMAS[name].fieldNames()),
                            f"published/{name}", version, attempt)
        entries[name] = Entry(name, entry.paths, entry.rows)
        return store.read(entries[name], SCHEMAS[name])

    auth_step2, auth_final = cleaning.marked_auth(tables.auth)
    _, users = _concurrently([
        lambda: put("auth", cleaning.survivors(auth_final)),
        lambda: put("users", cleaning.survivors(cleaning.marked_users(
            tables.users, cleaning.user_marks(tables.users, auth_step2, as_of), as_of))),
    ])
    ids = users.select("id")
    _concurrently([
        lambda: put("user_roles", cleaning.survivors(cleaning.marked_child(
            tables.user_roles, ids, "role", cleaning.normalize_roles, ["user_id", "role"]))),
        lambda: put("user_divisions", cleaning.survivors(cleaning.marked_child(
            tables.user_divisions, ids, "division_name", cleaning.normalize_divisions,
            ["user_id", "division_name"]))),
        lambda: put("user_logs", cleaning.survivors(cleaning.marked_child(
            tables.user_logs, ids, "action", cleaning.normalize_actions, None))),
    ])
    store.commit("published", version, attempt, [entries[n] for n in TABLE_NAMES])
    return store.published()


def _save(store: Store, run: str, name: str, df: DataFrame) -> None:
    df.write.mode("errorifexists").parquet(f"{store.root}/reports/{run}/{name}")


def _concurrently(tasks: list) -> list:
    """Runs independent Spark actions as concurrent jobs; returns their results.

    Each task is a no-argument callable.  Spark schedules the jobs side by
    side, so small outputs do not wait for one another.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tasks)))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def run_etl(spark: SparkSession, tables: Tables, store_root: str,
            as_of: dt.date | None = None, now: dt.datetime | None = None,
            join_layout_buckets: int | None = None) -> DataFrame:
    """Runs the whole job and returns the closing summary of the published tables.

    With ``join_layout_buckets`` the published tables are also stored
    bucketed on their join keys (see ``write_join_layout``), for lookups
    that join without shuffles.
    """
    as_of = as_of or dt.date.today()
    now = now or dt.datetime.now()
    store = Store(spark, store_root)
    run = new_attempt()

    pre = {
        "profile_before": quality.analyze_quality(tables.users, tables.auth),
        "duplicate_usernames_sample_before": quality.duplicate_usernames_sample(tables.users),
        "null_profile": quality.null_profile(tables.users, tables.auth),
        "duplicate_usernames": quality.duplicate_usernames(tables.users),
        "duplicate_emails": quality.duplicate_emails(tables.users, tables.auth),
        "invalid_emails": quality.invalid_emails(tables.users, tables.auth),
        "invalid_phones": quality.invalid_phones(tables.users),
        "invalid_birth_dates": quality.invalid_birth_dates(tables.users, as_of),
        "orphan_users": quality.orphan_users(tables.users, tables.auth),
    }
    # The backup is taken before anything else is written; the reports of
    # the input tables run beside it.
    _concurrently([lambda: store.backup(tables)]
                  + [lambda n=n, df=df: _save(store, run, n, df) for n, df in pre.items()])

    published = _clean_in_stages(store, tables, as_of)

    version = store.latest("published").number
    post = {
        "final_quality_report": quality.final_quality_report(published.users, as_of),
        "remaining_duplicates": quality.remaining_duplicates(published.users, published.auth),
        "table_statistics": audit.table_statistics(published),
        "profile_after": quality.analyze_quality(published.users, published.auth),
        "duplicate_usernames_sample_after": quality.duplicate_usernames_sample(published.users),
    }
    layouts = f"{store.root}/layouts/{version:012d}-{run}"
    tasks = [lambda: write_published_layouts(store)]
    if join_layout_buckets:
        tasks.append(lambda: write_join_layout(published, f"{layouts}/joins",
                                               f"scrubjay_published_{run}", join_layout_buckets))
    _concurrently(tasks + [lambda n=n, df=df: _save(store, run, n, df) for n, df in post.items()])

    (users_path,), (auth_path,) = (store.latest("published").entries[t].paths for t in ("users", "auth"))
    quality.register_quality_monitor(spark, users_path)
    quality.register_validate_user_data(spark, users_path, auth_path)
    return quality.cleaning_summary(published, now)
