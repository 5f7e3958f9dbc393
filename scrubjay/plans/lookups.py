"""User lookups: profile with per-user counts, API detail and listings.

All lookups run for one user or for all users.  With a user id, the id
filter is applied to every table before any join, so it reaches each
Parquet scan as a pushed filter and only that user's rows are read.

For all users, the large child tables are aggregated to one row per user
before they meet ``users``; partial aggregation makes a hot user cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.schemas import SCHEMAS, Tables

USER_COLUMNS = SCHEMAS["users"].fieldNames()
PROFILE_COLUMNS = USER_COLUMNS + ["email", "role", "division_name", "log_count",
                                  "role_count", "division_count"]


def _only(df: DataFrame, column: str, user_id: int | None) -> DataFrame:
    return df if user_id is None else df.where(F.col(column) == F.lit(user_id))


def _child_counts(tables: Tables, user_id: int | None) -> DataFrame:
    """``cid, log_count, role_count, division_count`` of every user id seen.

    The three child tables are stacked as narrow ``(user_id, kind)`` rows and
    counted by one aggregate: one partial aggregation per map task, one
    shuffle and one join for all three counts.
    """
    kinds = ((tables.user_logs, "log_count"), (tables.user_roles, "role_count"),
             (tables.user_divisions, "division_count"))
    stacked = None
    for i, (child, _) in enumerate(kinds):
        part = (_only(child, "user_id", user_id).where(F.col("user_id").isNotNull())
                .select(F.col("user_id").alias("cid"), F.lit(i).alias("__kind")))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("cid").agg(*[
        F.sum(F.when(F.col("__kind") == i, 1).otherwise(0)).cast("bigint").alias(name)
        for i, (_, name) in enumerate(kinds)])


def _with_counts(df: DataFrame, key: str, tables: Tables, user_id: int | None) -> DataFrame:
    """Adds log, role and division counts of ``df[key]``, 0 when none."""
    return _join_counts(df, key, _child_counts(tables, user_id))


def _join_counts(df: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    names = ["log_count", "role_count", "division_count"]
    return (df.join(counts, df[key] == counts["cid"], "left").drop("cid")
            .withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in names}))


def user_child_counts(tables: Tables, user_id: int | None = None) -> DataFrame:
    """Per user: numbers of log, role and division rows, 0 when none."""
    users = _only(tables.users, "id", user_id).select(F.col("id").alias("user_id"))
    return _with_counts(users, "user_id", tables, user_id).select(
        "user_id", "log_count", "role_count", "division_count")


def user_profile(tables: Tables, user_id: int | None = None) -> DataFrame:
    """Users with e-mail, each role x division pair and per-user counts.

    Every join is on the user id, so the wide user rows are shuffled once
    (by id) and the later joins reuse that partitioning.  The e-mail comes
    in through a narrow ``(id, email)`` join of users' account ids with the
    accounts, and the three counts through one stacked aggregate, computed
    before any join.  With a user id every table is filtered to that user
    before joining, and the account scan to that user's account (a scalar
    subquery Spark pushes into the Parquet reader).  Written as one SQL
    statement so the plan is analysed once.
    """
    spark = tables.users.sparkSession
    only_user = "" if user_id is None else f"AND user_id = {int(user_id)}"
    only_id = "" if user_id is None else f"WHERE id = {int(user_id)}"
    only_account = ("" if user_id is None else
                    f"WHERE id = (SELECT auth_id FROM {{users}} WHERE id = {int(user_id)})")
    return spark.sql(
        f"""
        WITH users_selected AS (SELECT * FROM {{users}} {only_id}),
        counts AS (
            SELECT cid,
                   CAST(sum(CASE WHEN kind = 0 THEN 1 ELSE 0 END) AS BIGINT) AS log_count,
                   CAST(sum(CASE WHEN kind = 1 THEN 1 ELSE 0 END) AS BIGINT) AS role_count,
                   CAST(sum(CASE WHEN kind = 2 THEN 1 ELSE 0 END) AS BIGINT) AS division_count
            FROM (SELECT user_id AS cid, 0 AS kind FROM {{logs}}
                  WHERE user_id IS NOT NULL {only_user}
                  UNION ALL
                  SELECT user_id, 1 FROM {{roles}} WHERE user_id IS NOT NULL {only_user}
                  UNION ALL
                  SELECT user_id, 2 FROM {{divisions}} WHERE user_id IS NOT NULL {only_user})
            GROUP BY cid
        ),
        by_user AS (
            SELECT u.id AS eid, a.email
            FROM users_selected u
            LEFT JOIN (SELECT id, email FROM {{auth}} {only_account}) a ON u.auth_id = a.id
        )
        SELECT u.*, b.email, r.role, d.division_name,
               coalesce(c.log_count, 0) AS log_count,
               coalesce(c.role_count, 0) AS role_count,
               coalesce(c.division_count, 0) AS division_count
        FROM users_selected u
        LEFT JOIN by_user b ON u.id = b.eid
        LEFT JOIN counts c ON u.id = c.cid
        LEFT JOIN (SELECT user_id, role FROM {{roles}} WHERE true {only_user}) r
          ON u.id = r.user_id
        LEFT JOIN (SELECT user_id, division_name FROM {{divisions}} WHERE true {only_user}) d
          ON u.id = d.user_id
        """,
        users=tables.users, auth=tables.auth, roles=tables.user_roles,
        divisions=tables.user_divisions, logs=tables.user_logs,
    ).select(*PROFILE_COLUMNS)


def user_profile_correlated(tables: Tables, user_id: int | None = None) -> DataFrame:
    """The same lookup with each count as a subquery of the user's row.

    Catalyst turns the three subqueries into aggregates joined on the user id.
    """
    counted = {"log_count": tables.user_logs, "role_count": tables.user_roles,
               "division_count": tables.user_divisions}
    out = _only(tables.users, "id", user_id).withColumn("owner", F.col("id"))
    owner = F.col("owner").outer()
    for name, child in counted.items():
        own = child.select("user_id").where(F.col("user_id") == owner)
        out = out.withColumn(name, own.select(F.count("*")).scalar())
    emails = tables.auth.select(F.col("id").alias("auth_id"), "email")
    for key, other in (("auth_id", emails), ("id", tables.user_roles.select(F.col("user_id").alias("id"), "role")),
                       ("id", tables.user_divisions.select(F.col("user_id").alias("id"), "division_name"))):
        out = out.join(other, key, "left")
    return out.select(*PROFILE_COLUMNS)


DETAIL_COLUMNS = ["id", "username", "full_name", "birth_date", "bio", "long_bio", "profile_json",
                  "address", "phone_number", "created_at", "updated_at", "email", "role",
                  "division_name"]


def user_detail(tables: Tables, user_id: int | None = None) -> DataFrame:
    """Profile, e-mail and one row per role, with the latest-inserted division.

    The division is the one on the user's division row with the highest id,
    taken by a grouped ``max_by`` rather than a per-user sort.  All joins are
    on the user id, so the wide user rows are shuffled once; with a user id
    every scan is filtered to that user (the account scan through a scalar
    subquery).  Written as one SQL statement so the plan is analysed once.
    """
    spark = tables.users.sparkSession
    only_user = "" if user_id is None else f"AND user_id = {int(user_id)}"
    only_id = "" if user_id is None else f"WHERE id = {int(user_id)}"
    only_account = ("" if user_id is None else
                    f"WHERE id = (SELECT auth_id FROM {{users}} WHERE id = {int(user_id)})")
    return spark.sql(
        f"""
        WITH users_selected AS (SELECT * FROM {{users}} {only_id}),
        by_user AS (
            SELECT u.id AS eid, a.email
            FROM users_selected u
            LEFT JOIN (SELECT id, email FROM {{auth}} {only_account}) a ON u.auth_id = a.id
        ),
        latest AS (
            SELECT user_id AS did, max_by(struct(division_name), id).division_name AS division_name
            FROM {{divisions}} WHERE user_id IS NOT NULL {only_user}
            GROUP BY user_id
        )
        SELECT u.id, u.username, u.full_name, u.birth_date, u.bio, u.long_bio, u.profile_json,
               u.address, u.phone_number, u.created_at, u.updated_at, b.email, r.role,
               l.division_name
        FROM users_selected u
        LEFT JOIN by_user b ON u.id = b.eid
        LEFT JOIN latest l ON u.id = l.did
        LEFT JOIN (SELECT user_id, role FROM {{roles}} WHERE true {only_user}) r
          ON u.id = r.user_id
        """,
        users=tables.users, auth=tables.auth, roles=tables.user_roles,
        divisions=tables.user_divisions,
    ).select(*DETAIL_COLUMNS)


BY_DIVISION_COLUMNS = ["id", "username", "full_name", "birth_date", "bio", "address",
                       "phone_number", "division_name"]


def users_by_division(tables: Tables, name: str) -> DataFrame:
    """Users with a division row named exactly ``name``, one row per such row."""
    rows = tables.user_divisions.where(F.col("division_name") == F.lit(name)).select(
        F.col("user_id").alias("did"), "division_name")
    users = tables.users.select(*[c for c in BY_DIVISION_COLUMNS if c != "division_name"])
    return rows.join(users, rows["did"] == users["id"], "inner").select(*BY_DIVISION_COLUMNS)
