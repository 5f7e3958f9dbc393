"""Entry points: one function ``(spark, root)`` per job.

``root`` is a folder holding the account tables as ``<name>.parquet``.  Each
function reads the tables with their declared schemas, runs the job over
the whole tables and returns its result as a lazy DataFrame.  Dates default
to the run date and times to the run time, fixed once per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.plans import activity, audit, changes, cleaning, lookups, people, quality, timelines
from scrubjay.schemas import Tables
from scrubjay.sources import tables as source_tables


def _tables(spark: SparkSession, root: str):
    return source_tables.load_tables(spark, root)


def _today() -> dt.date:
    return dt.date.today()


# Row-level findings ---------------------------------------------------------

def invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.invalid_emails(t.users, t.auth)


def invalid_phones(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_phones(_tables(spark, root).users)


def invalid_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_birth_dates(_tables(spark, root).users, _today())


def orphan_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.orphan_users(t.users, t.auth)


# Profiles and reports -------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.null_profile(t.users, t.auth)


def total_records(spark: SparkSession, root: str) -> DataFrame:
    return quality.total_records(_tables(spark, root).users)


def null_analysis(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_analysis(_tables(spark, root).users)


def duplicate_usernames(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_usernames(_tables(spark, root).users)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.duplicate_emails(t.users, t.auth)


def invalid_email_count(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.invalid_email_count(t.users, t.auth)


def analyze_quality(spark: SparkSession, root: str) -> DataFrame:
    """The users profile; its side output, the duplicate-username sample, is
    written next to it under the shared folder."""
    from scrubjay.session import run_dir

    t = _tables(spark, root)
    report = quality.analyze_quality_report(t.users, t.auth)
    report["duplicate_usernames_sample"].write.parquet(
        f"{run_dir(spark, 'analyze-quality')}/duplicate_usernames_sample")
    return report["profile"]


def validate_patterns(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.validate_patterns(t.users, t.auth, _today())


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.cleaning_summary(_tables(spark, root), dt.datetime.now())


def data_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """The monitor registered as a view over the tables, then read once."""
    return quality.register_quality_monitor(spark, source_tables.table_path(root, "users"))


def validate_user_data(spark: SparkSession, root: str) -> DataFrame:
    """The validation table function registered over the tables, then called."""
    quality.register_validate_user_data(spark, source_tables.table_path(root, "users"),
                                        source_tables.table_path(root, "auth"))
    return spark.sql("SELECT * FROM validate_user_data()")


def offending_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct bad value with its number of users."""
    t = _tables(spark, root)
    return quality.offending_values(t.users, t.auth, _today())


def final_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The final report over the users as they are stored."""
    return quality.final_quality_report(_tables(spark, root).users, _today())


def remaining_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Remaining duplicate values in the tables as given."""
    t = _tables(spark, root)
    return quality.remaining_duplicates(t.users, t.auth)


def duplicate_usernames_sample(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_usernames_sample(_tables(spark, root).users)


def email_status_sample(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return quality.email_status_sample(t.users, t.auth)


def phone_status_sample(spark: SparkSession, root: str) -> DataFrame:
    return quality.phone_status_sample(_tables(spark, root).users)


def birth_date_status_sample(spark: SparkSession, root: str) -> DataFrame:
    return quality.birth_date_status_sample(_tables(spark, root).users, _today())


def quality_before_after(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    clean = Tables(auth=cleaning.clean_auth(t.auth), users=cleaning.clean_users(t.users, t.auth, _today()),
                   user_roles=t.user_roles, user_divisions=t.user_divisions, user_logs=t.user_logs)
    return quality.quality_before_after(t, clean)


def constraint_audit(spark: SparkSession, root: str) -> DataFrame:
    return audit.constraint_audit(_tables(spark, root))


def table_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Computes and records the exact statistics; returns the recorded rows."""
    from scrubjay.session import run_dir
    from scrubjay.sources.store import Store

    store = Store(spark, run_dir(spark, "statistics"))
    audit.record_statistics(store, _tables(spark, root))
    return audit.recorded_statistics(store)


def approx_table_statistics(spark: SparkSession, root: str) -> DataFrame:
    return audit.approx_table_statistics(_tables(spark, root))


def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the five tables read with their declared schemas."""
    return source_tables.table_row_counts(
        source_tables.load_tables(spark, root, create_missing=True))


# Column rewrites ------------------------------------------------------------

def normalize_email(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_email(_tables(spark, root).auth)


def strip_phone(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.strip_phone(_tables(spark, root).users)


def null_short_phones(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.null_short_phones(_tables(spark, root).users)


def normalize_username(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_username(_tables(spark, root).users)


def normalize_full_name(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_full_name(_tables(spark, root).users)


def null_invalid_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.null_invalid_birth_dates(_tables(spark, root).users, _today())


def clean_bios(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_bios(_tables(spark, root).users)


def normalize_roles(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_roles(_tables(spark, root).user_roles)


def normalize_divisions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_divisions(_tables(spark, root).user_divisions)


def normalize_actions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_actions(_tables(spark, root).user_logs)


# Removal steps --------------------------------------------------------------

def drop_invalid_emails(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_invalid_emails(_tables(spark, root).auth)


def drop_incomplete_users(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_incomplete_users(_tables(spark, root).users)


def drop_orphan_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.drop_orphan_users(t.users, t.auth)


def drop_bad_roles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.drop_bad_roles(t.user_roles, t.users)


def drop_bad_divisions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.drop_bad_divisions(t.user_divisions, t.users)


def drop_bad_logs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.drop_bad_logs(t.user_logs, t.users)


def dedupe_usernames(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_usernames(_tables(spark, root).users)


def dedupe_emails(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_emails(_tables(spark, root).auth)


def dedupe_roles(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_roles(_tables(spark, root).user_roles)


def dedupe_divisions(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.dedupe_divisions(_tables(spark, root).user_divisions)


# Cleaning -------------------------------------------------------------------

def clean_auth(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_auth(_tables(spark, root).auth)


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.clean_users(t.users, t.auth, _today())


def clean_user_roles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.clean_user_roles(t.user_roles, t.users, t.auth, _today())


def clean_user_divisions(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.clean_user_divisions(t.user_divisions, t.users, t.auth, _today())


def clean_user_logs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return cleaning.clean_user_logs(t.user_logs, t.users, t.auth, _today())


def clean_tables(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, id)`` of every row the clean keeps."""
    return cleaning.surviving_ids(cleaning.clean_tables(_tables(spark, root), _today()))


def cleaning_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Writes every removed row in full to a quarantine table per source
    table, then lists ``(table_name, id, removed_by)`` from those tables."""
    from scrubjay.session import run_dir
    from scrubjay.sources.store import Store

    store = Store(spark, run_dir(spark, "quarantine"))
    cleaning.write_quarantine(store, _tables(spark, root), _today())
    parts = [df.select(F.lit(n).alias("table_name"), "id", "removed_by")
             for n, df in cleaning.read_quarantine(store).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_to_fixed_point(spark: SparkSession, root: str) -> DataFrame:
    """Cleans until nothing changes, publishes the stable tables with the
    number of rounds taken, and lists ``(table_name, id)`` of what it published."""
    from scrubjay.session import run_dir
    from scrubjay.sources.store import Entry, Store

    store = Store(spark, run_dir(spark, "fixed-point"))
    result = cleaning.clean_to_fixed_point(_tables(spark, root), _today())
    version = store.publish(result.tables)
    store.commit("fixed_point_rounds", version.number, "rounds",
                 [Entry("rounds", [], result.rounds)])
    return cleaning.surviving_ids(store.published())


# Lookups --------------------------------------------------------------------

def user_profile(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_profile(_tables(spark, root))


def user_profile_correlated(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_profile_correlated(_tables(spark, root))


def user_detail(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_detail(_tables(spark, root))


def users_by_division(spark: SparkSession, root: str) -> DataFrame:
    return lookups.users_by_division(_tables(spark, root), "Tech")


def user_child_counts(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_child_counts(_tables(spark, root))


#: The user whose page is looked up unless another is asked for.
USER = 1001


def user_profile_one(spark: SparkSession, root: str, user_id: int = USER) -> DataFrame:
    """The profile lookup of one user; every scan is filtered to that user."""
    return lookups.user_profile(_tables(spark, root), user_id)


def user_detail_one(spark: SparkSession, root: str, user_id: int = USER) -> DataFrame:
    """The detail page of one user; every scan is filtered to that user."""
    return lookups.user_detail(_tables(spark, root), user_id)


# Reviews and activity -------------------------------------------------------

def cleaning_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every value that the clean rewrites in the rows it keeps, old beside new."""
    return changes.cleaning_changes(_tables(spark, root), _today())


def division_activity(spark: SparkSession, root: str) -> DataFrame:
    """Active members and logged actions of each division and month, from the cleaned tables."""
    t = _tables(spark, root)
    ids = cleaning.clean_user_ids(t.users, t.auth, _today())
    return activity.division_activity(cleaning.clean_logs_of(t.user_logs, ids),
                                      cleaning.clean_divisions_of(t.user_divisions, ids))


# What users did when --------------------------------------------------------

def role_at_action(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return timelines.role_at_action(t.user_logs, t.user_roles)


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return timelines.user_sessions(_tables(spark, root).user_logs)


def rolling_active_users(spark: SparkSession, root: str) -> DataFrame:
    return timelines.rolling_active_users(_tables(spark, root).user_logs)


def similar_names(spark: SparkSession, root: str) -> DataFrame:
    return people.similar_names(_tables(spark, root).users)


# What the tables hold, declared or not -----------------------------------------

def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return audit.column_dependencies(_tables(spark, root))


def profile_json_paths(spark: SparkSession, root: str) -> DataFrame:
    return audit.profile_json_paths(_tables(spark, root).users)
