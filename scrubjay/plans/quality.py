"""Quality reports over the account tables.

Every report is one lazy plan.  Counts are conditional aggregates
(``count_if``), computed in a single pass with partial aggregation.  Where a
report needs the account of each user, ``users`` is first reduced to one row
per ``auth_id`` (with the number of users on it) and only then joined to the
accounts, so the join works on distinct keys rather than on every user row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.functions.rules import (
    EARLIEST_BIRTH_DATE,
    EMAIL_PATTERN,
    PHONE_PATTERN,
    as_date,
    as_timestamp,
    bad_birth_date,
    blank,
    invalid_email,
    invalid_phone,
)
from scrubjay.schemas import Tables

DateLike = dt.date | str | None
TimeLike = dt.datetime | str | None


def _count_if(cond: Column, name: str) -> Column:
    """Rows where ``cond`` is true, 0 on empty input."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint").alias(name)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _side_by_side(parts: list[DataFrame]) -> DataFrame:
    """One row from single-row frames with disjoint columns.

    The rows are stacked (missing columns NULL) and folded by one global
    aggregate, so no join between the parts is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    columns = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])


def _bad_emails(auth: DataFrame) -> DataFrame:
    """Accounts with a non-NULL, malformed e-mail: ``(account_id, email)``."""
    return (auth.where(F.col("email").isNotNull() & invalid_email("email"))
            .select(F.col("id").alias("account_id"), "email"))


# --------------------------------------------------------------------------
# Row-level findings
# --------------------------------------------------------------------------

def invalid_emails(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Users whose account e-mail is present but malformed: id, username, email."""
    bad = _bad_emails(auth)
    return (users.select("id", "username", "auth_id")
            .join(bad, F.col("auth_id") == bad["account_id"], "inner")
            .select("id", "username", "email"))


def invalid_phones(users: DataFrame) -> DataFrame:
    """Users with a present but malformed phone number."""
    phone = F.col("phone_number")
    return users.where(phone.isNotNull() & invalid_phone(phone)).select(
        "id", "username", "phone_number")


def invalid_birth_dates(users: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Users whose birth date is after ``as_of`` or before 1900-01-01."""
    d = F.col("birth_date")
    return users.where(d.isNotNull() & bad_birth_date(d, as_of)).select(
        "id", "username", "birth_date")


def orphan_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Users whose ``auth_id`` is NULL or names no account."""
    accounts = auth.select(F.col("id").alias("account_id"))
    return (users.select("id", "username", "auth_id")
            .join(accounts, F.col("auth_id") == accounts["account_id"], "left_anti"))


# --------------------------------------------------------------------------
# One-row profiles
# --------------------------------------------------------------------------

def _users_per_account(users: DataFrame) -> DataFrame:
    """``(auth_id, n_users)`` over users with a non-NULL auth_id."""
    return (users.where(F.col("auth_id").isNotNull()).groupBy("auth_id")
            .agg(F.count(F.lit(1)).alias("n_users")))


def _invalid_email_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """One row: number of users whose account e-mail is malformed."""
    bad = _bad_emails(auth)
    per_account = _users_per_account(users)
    return (per_account.join(bad, per_account["auth_id"] == bad["account_id"], "inner")
            .agg(F.coalesce(F.sum("n_users"), F.lit(0)).cast("bigint").alias("invalid_emails")))


def null_profile(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Missing values of users and of their account e-mails, in one row.

    The user columns are counted by one aggregate over ``users``.  For the
    e-mail, users are first counted per ``auth_id``; only those distinct ids
    meet the accounts, and a user whose ``auth_id`` is NULL, names no
    account or names one with a blank e-mail counts as missing.
    """
    own = users.agg(
        F.lit("users").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("auth_id").isNull(), "null_auth_id"),
        _count_if(blank("full_name"), "null_full_name"),
        _count_if(blank("username"), "null_username"),
        _count_if(F.col("birth_date").isNull(), "null_birth_date"),
        _count_if(blank("phone_number"), "null_phone"),
    )
    accounts = auth.select(F.col("id").alias("account_id"), "email")
    per_account = _users_per_account(users)
    with_email = (per_account.join(accounts, per_account["auth_id"] == accounts["account_id"],
                                   "inner")
                  .where(~blank("email"))
                  .agg(F.coalesce(F.sum("n_users"), F.lit(0)).alias("__with_email")))
    both = _side_by_side([own, with_email])
    return both.select(
        "table_name", "total_rows", "null_auth_id", "null_full_name", "null_username",
        "null_birth_date", "null_phone",
        (F.col("total_rows") - F.col("__with_email")).cast("bigint").alias("null_email"))


def total_records(users: DataFrame) -> DataFrame:
    """Labelled row count of users."""
    return users.agg(F.lit("users").alias("table_name"), F.count(F.lit(1)).alias("total_rows"))


def null_analysis(users: DataFrame) -> DataFrame:
    """Four missing-value counts of users, without the accounts."""
    return users.agg(
        _count_if(F.col("auth_id").isNull(), "null_auth_id"),
        _count_if(blank("full_name"), "null_full_name"),
        _count_if(blank("username"), "null_username"),
        _count_if(blank("phone_number"), "null_phone"),
    )


def invalid_email_count(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Number of users whose account e-mail is present but malformed."""
    return _invalid_email_users(users, auth)


def analyze_quality(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Row count, missing values and invalid e-mails of users, in one row."""
    profile = users.agg(
        F.lit("users").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("auth_id").isNull(), "null_auth_id"),
        _count_if(blank("full_name"), "null_full_name"),
        _count_if(blank("username"), "null_username"),
        _count_if(blank("phone_number"), "null_phone"),
    )
    return _side_by_side([profile, _invalid_email_users(users, auth)])


def analyze_quality_report(users: DataFrame, auth: DataFrame) -> dict[str, DataFrame]:
    """The profile and its side output, a sample of duplicate usernames."""
    return {"profile": analyze_quality(users, auth),
            "duplicate_usernames_sample": duplicate_usernames_sample(users)}


def final_quality_report(users: DataFrame, as_of: DateLike = None) -> DataFrame:
    """What is still wrong in (normally cleaned) users, in one row."""
    phone, d = F.col("phone_number"), F.col("birth_date")
    return users.agg(
        F.lit("FINAL REPORT").alias("report_type"),
        F.lit("users").alias("table_name"),
        F.count(F.lit(1)).alias("total_clean_rows"),
        _count_if(F.col("auth_id").isNull(), "remaining_null_auth_id"),
        _count_if(blank("full_name"), "remaining_null_full_name"),
        _count_if(blank("username"), "remaining_null_username"),
        _count_if(phone.isNotNull() & invalid_phone(phone), "invalid_phone_numbers"),
        _count_if(d.isNotNull() & bad_birth_date(d, as_of), "invalid_birth_dates"),
    )


def data_quality_monitor(users: DataFrame, as_of: DateLike | Column = None,
                         now: TimeLike = None) -> DataFrame:
    """Remaining quality problems of users, stamped with the reading time."""
    phone, d = F.col("phone_number"), F.col("birth_date")
    return users.agg(
        F.lit("users").alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        _count_if(F.col("auth_id").isNull(), "null_auth_id"),
        _count_if(blank("full_name"), "null_full_name"),
        _count_if(blank("username"), "null_username"),
        _count_if(phone.isNotNull() & invalid_phone(phone), "invalid_phone"),
        _count_if(d.isNotNull() & bad_birth_date(d, as_of), "invalid_birth_date"),
        (as_timestamp(now) if now is not None else F.current_timestamp()).alias("last_checked"),
    )


def register_quality_monitor(spark: SparkSession, users_path: str,
                             name: str = "data_quality_monitor") -> DataFrame:
    """Registers the monitor over a table's path as a temporary view, current at every read.

    The view keeps its SQL text, so each query of it lists the table's files
    anew, takes that day's date and stamps that time.
    """
    checks = {
        "null_auth_id": "auth_id IS NULL",
        **{f"null_{c}": f"{c} IS NULL OR trim({c}) = ''" for c in ("full_name", "username")},
        "invalid_phone": f"phone_number NOT RLIKE r'{PHONE_PATTERN}'",
        "invalid_birth_date": f"birth_date NOT BETWEEN DATE'{EARLIEST_BIRTH_DATE}' AND current_date()",
    }
    counts = ", ".join(f"count_if({test}) AS {column}" for column, test in checks.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT 'users' AS table_name, count(*) AS total_rows, "
              f"{counts}, current_timestamp() AS last_checked FROM parquet.`{users_path}`")
    return spark.table(name)


def cleaning_summary(tables: Tables, now: TimeLike = None) -> DataFrame:
    """Row counts of the five tables in one row, with the report time."""
    counts = [df.agg(F.count(F.lit(1)).alias(alias))
              for alias, df in (("total_users", tables.users),
                                ("total_auth_records", tables.auth),
                                ("total_roles", tables.user_roles),
                                ("total_divisions", tables.user_divisions),
                                ("total_logs", tables.user_logs))]
    return _side_by_side(counts).select(
        F.lit("Data Cleaning Summary").alias("report_title"),
        "total_users", "total_auth_records", "total_roles", "total_divisions", "total_logs",
        as_timestamp(now).alias("report_generated_at"),
    )


# --------------------------------------------------------------------------
# Duplicates
# --------------------------------------------------------------------------

def duplicate_usernames(users: DataFrame) -> DataFrame:
    """Non-NULL usernames held by two or more users, compared exactly."""
    return (users.where(F.col("username").isNotNull()).groupBy("username")
            .agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def duplicate_emails(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Account e-mails on two or more users (users joined to accounts)."""
    accounts = auth.where(F.col("email").isNotNull()).select(
        F.col("id").alias("account_id"), "email")
    per_account = _users_per_account(users)
    return (per_account.join(accounts, per_account["auth_id"] == accounts["account_id"], "inner")
            .groupBy("email").agg(F.sum("n_users").cast("bigint").alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def remaining_duplicates(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Number of username and e-mail values on more than one row, NULL included."""
    def dup_values(df: DataFrame, col: str, label: str) -> DataFrame:
        return (df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .agg(F.count(F.lit(1)).alias("count"))
                .select(F.lit(label).alias("check_type"), "count"))
    return _union([dup_values(users, "username", "Duplicate usernames remaining"),
                   dup_values(auth, "email", "Duplicate emails remaining")])


# --------------------------------------------------------------------------
# Samples: a top-k by a unique key is the feature.
# --------------------------------------------------------------------------

def duplicate_usernames_sample(users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest duplicated usernames with their counts."""
    return duplicate_usernames(users).orderBy("username").limit(n)


def email_status_sample(users: DataFrame, auth: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id users with a malformed account e-mail."""
    return (invalid_emails(users, auth).orderBy("id").limit(n)
            .withColumn("email_status", F.lit("Invalid")))


def phone_status_sample(users: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id users with a malformed phone number."""
    return (invalid_phones(users).orderBy("id").limit(n)
            .withColumn("phone_status", F.lit("Invalid")))


def _date_status(as_of: DateLike) -> Column:
    return F.when(F.col("birth_date") > as_date(as_of), F.lit("Future Date")).otherwise(
        F.lit("Too Old"))


def birth_date_status_sample(users: DataFrame, as_of: DateLike = None, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id users with an impossible birth date, labelled."""
    return (invalid_birth_dates(users, as_of).orderBy("id").limit(n)
            .withColumn("date_status", _date_status(as_of)))


def validate_patterns(users: DataFrame, auth: DataFrame, as_of: DateLike = None,
                      n: int = 5) -> DataFrame:
    """The three status samples stacked: check_name, id, username, value, status."""
    email = email_status_sample(users, auth, n).select(
        F.lit("email").alias("check_name"), "id", "username",
        F.col("email").alias("value"), F.col("email_status").alias("status"))
    phone = phone_status_sample(users, n).select(
        F.lit("phone").alias("check_name"), "id", "username",
        F.col("phone_number").alias("value"), F.col("phone_status").alias("status"))
    birth = birth_date_status_sample(users, as_of, n).select(
        F.lit("birth_date").alias("check_name"), "id", "username",
        F.date_format("birth_date", "yyyy-MM-dd").alias("value"),
        F.col("date_status").alias("status"))
    return _union([email, phone, birth])


# --------------------------------------------------------------------------
# Validation table function
# --------------------------------------------------------------------------

def _issue(rows: DataFrame, value: Column, label: str) -> DataFrame:
    """issue_count = rows; sample_records = sorted distinct values joined."""
    # The distinct aggregate is planned in two phases: values are first
    # de-duplicated by a shuffle on the value, then joined into one string.
    joined = rows.select(value.alias("v")).agg(
        F.count(F.lit(1)).alias("issue_count"),
        F.expr("listagg(DISTINCT v, ', ') WITHIN GROUP (ORDER BY v)").alias("sample_records"))
    return joined.select(
        F.lit(label).alias("issue_type"), "issue_count",
        F.when(F.col("issue_count") > 0, F.col("sample_records")).alias("sample_records"))


def validate_user_data(users: DataFrame, auth: DataFrame,
                       as_of: DateLike | Column = None) -> DataFrame:
    """Counts and distinct offending values of three checks, always three rows.

    ``sample_records`` holds every distinct offending value, sorted by code
    point and joined with ', '; it is NULL when there is none.
    """
    emails = invalid_emails(users, auth)
    phones = invalid_phones(users)
    future = users.where(F.col("birth_date") > as_date(as_of)).select("birth_date")
    return _union([
        _issue(emails, F.col("email"), "Invalid Email Format"),
        _issue(phones, F.col("phone_number"), "Invalid Phone Number"),
        _issue(future, F.date_format("birth_date", "yyyy-MM-dd"), "Future Birth Date"),
    ])


def register_validate_user_data(spark: SparkSession, users_path: str, auth_path: str,
                                name: str = "validate_user_data") -> None:
    """Makes ``SELECT * FROM validate_user_data()`` work in Spark SQL.

    The function is SQL text over the two tables' paths, so each call reads the
    files that are there at that time.
    """
    users = f"parquet.`{users_path}`"
    bad = {
        "Invalid Email Format": f"SELECT email AS bad FROM {users} JOIN (SELECT id AS auth_id, email FROM "
                                f"parquet.`{auth_path}`) USING (auth_id) WHERE email NOT RLIKE r'{EMAIL_PATTERN}'",
        "Invalid Phone Number": f"SELECT phone_number AS bad FROM {users} WHERE phone_number NOT RLIKE r'{PHONE_PATTERN}'",
        "Future Birth Date": f"SELECT date_format(birth_date, 'yyyy-MM-dd') AS bad FROM {users} WHERE birth_date > current_date()",
    }
    rows = " UNION ALL ".join(
        f"SELECT '{label}', count(*), listagg(DISTINCT bad, ', ') WITHIN GROUP (ORDER BY bad) FROM ({values})"
        for label, values in bad.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() "
              f"RETURNS TABLE (issue_type STRING, issue_count BIGINT, sample_records STRING) RETURN {rows}")


def offending_values(users: DataFrame, auth: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Every distinct bad value of the three checks as a row, with its number of users.

    The form of :func:`validate_user_data` for tables with many bad values.
    """
    future = users.where(F.col("birth_date") > as_date(as_of))
    return _union([rows.groupBy(F.lit(label).alias("issue_type"), value.alias("offending_value"))
                   .agg(F.count("*").alias("user_count")) for rows, value, label in (
        (invalid_emails(users, auth), F.col("email"), "Invalid Email Format"),
        (invalid_phones(users), F.col("phone_number"), "Invalid Phone Number"),
        (future, F.date_format("birth_date", "yyyy-MM-dd"), "Future Birth Date"))])


# --------------------------------------------------------------------------
# Before and after
# --------------------------------------------------------------------------

MEASURES = ("total_rows", "null_auth_id", "null_full_name", "null_username", "null_phone",
            "invalid_emails")


def quality_before_after(before: Tables, after: Tables) -> DataFrame:
    """analyze_quality of two versions of the tables, measure by measure."""
    def long_form(t: Tables, name: str) -> DataFrame:
        wide = analyze_quality(t.users, t.auth)
        stack = ", ".join(f"'{m}', {m}" for m in MEASURES)
        return wide.selectExpr(f"stack({len(MEASURES)}, {stack}) as (measure, {name})")
    b, a = long_form(before, "before_value"), long_form(after, "after_value")
    return b.join(a, "measure", "inner").select("measure", "before_value", "after_value")
