"""One person, several user rows: finding them and merging them into the oldest.

The clean keeps the oldest user of a username and removes the others together
with their roles, divisions and logs.  The merge removes them too, but hands what
they own to the user that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.functions.rules import collapse_whitespace, lower_trim
from scrubjay.operators.components import connected_components
from scrubjay.schemas import SCHEMAS, Tables
from scrubjay.session import stage

CHILD_TABLES = ("user_roles", "user_divisions", "user_logs")


def shared_value_links(users: DataFrame, auth: DataFrame) -> DataFrame:
    """``a, b``: every user and the lowest user id with the same username or e-mail.

    Values are compared without outer spaces and case; NULL and empty ones link
    nobody.  A value held by n users gives n links, not all their pairs.
    """
    accounts = auth.select(F.col("id").alias("auth_id"), lower_trim("email").alias("value"))
    values = users.select("id", F.lit("username").alias("kind"), lower_trim("username").alias("value")) \
        .unionByName(users.select("id", "auth_id").join(accounts, "auth_id")
                     .select("id", F.lit("email").alias("kind"), "value")) \
        .where(F.col("value") != "")
    # Stored, so that the join back can split the partition of a very common value.
    values = stage(values, "user-values")
    first = stage(values.groupBy("kind", "value").agg(F.min("id").alias("first"), F.count("*").alias("holders"))
                  .where("holders > 1").drop("holders"), "shared-values")
    return values.join(first, ["kind", "value"]).where(F.col("id") != F.col("first")) \
        .select(F.col("id").alias("a"), F.col("first").alias("b"))


def duplicate_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """``user_id, kept_user_id, person_rows`` of every user.

    Users linked by a username or an e-mail, over any number of links, are one
    person.  The person's oldest row is kept: undated rows come last, ties go to
    the lowest id.
    """
    people = stage(connected_components(shared_value_links(users, auth)), "people")
    dated = people.join(users.select(F.col("id").alias("node"), "created_at"), "node")
    age = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", F.col("node").alias("id"))
    oldest = dated.groupBy("component").agg(F.min(age)["id"].alias("kept"), F.count("*").alias("rows"))
    found = stage(people.join(oldest, "component").select(F.col("node").alias("id"), "kept", "rows"), "merges")
    return users.select("id").join(found, "id", "left").select(
        F.col("id").alias("user_id"), F.coalesce("kept", "id").alias("kept_user_id"),
        F.coalesce("rows", F.lit(1)).cast("bigint").alias("person_rows"))


def merge_tables(tables: Tables, duplicates: DataFrame) -> Tables:
    """The tables after the merge of ``duplicates`` (as from :func:`duplicate_users`).

    Users that are merged into another one go; their roles, divisions and logs
    stay and belong to the one that is kept.  References that are NULL or name no
    user stay as they are, and so do all accounts.
    """
    gone = stage(duplicates.where("user_id <> kept_user_id").select("user_id", "kept_user_id"), "merged-users")
    changed = {"users": tables.users.join(gone.select(F.col("user_id").alias("id")), "id", "left_anti")}
    for name in CHILD_TABLES:
        changed[name] = tables.get(name).join(gone, "user_id", "left") \
            .withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
    return tables.with_tables(**{n: df.select(*SCHEMAS[n].fieldNames()) for n, df in changed.items()})


def similar_names(users: DataFrame) -> DataFrame:
    """Pairs of full names that one inserted, deleted or replaced character turns into each other.

    Names are compared in lower case with their white space collapsed; NULL and empty
    names take no part.  Two such names are equal once a character is left out, of
    both at the same place or of the longer one; names meet on hashes of what is left
    and are then compared themselves.  ``name_a`` comes first by code point;
    ``users_a`` and ``users_b`` count the users of each.
    """
    names = stage(users.select(F.lower(collapse_whitespace("full_name")).alias("name")).where("name <> ''")
                  .groupBy("name").agg(F.count("*").alias("users")), "names")
    place = F.sequence(F.lit(1), F.length("name"))
    without = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name")))
    shorter = names.select("name", "users", F.explode(F.transform(place, lambda i: F.struct(
        i.alias("place"), F.xxhash64(without(i)).alias("left"),
        # Leaving out any of several equal characters in a row leaves the same name.
        (F.substring("name", i, F.lit(1)) != F.substring("name", i + 1, F.lit(1))).alias("last")))).alias("x")).select("name", "users", "x.*")
    other = lambda df: df.withColumnsRenamed({"name": "other", "users": "other_users"})
    replaced = shorter.join(other(shorter.drop("last")), ["place", "left"]).where("name < other")
    inserted = shorter.where("last").join(other(names).withColumn("left", F.xxhash64("other")), "left")
    pairs = replaced.select("name", "users", "other", "other_users") \
        .unionByName(inserted.select("name", "users", "other", "other_users")).where(F.levenshtein("name", "other", 1) == 1)
    first = F.col("name") < F.col("other")
    pick = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    return pairs.select(pick("name", "other").alias("name_a"), pick("other", "name").alias("name_b"),
                        pick("users", "other_users").alias("users_a"), pick("other_users", "users").alias("users_b"))
