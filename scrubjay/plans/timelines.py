"""What users did when: roles at the time of an action, sessions and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubjay.functions.rules import blank, lower_trim
from scrubjay.operators import timeline


def role_at_action(user_logs: DataFrame, user_roles: DataFrame) -> DataFrame:
    """Every log row with the role that its user had most recently been given by then.

    Of assignments at one time the one with the highest id counts.  Undated
    assignments and blank roles never count.  Without one, or without a user or a time
    in the log row, ``role`` and ``assigned_at`` are NULL.
    """
    given = user_roles.where(~blank("role")).select(
        "id", "user_id", "created_at", lower_trim("role").alias("role"), F.col("created_at").alias("assigned_at"))
    logs = user_logs.select("id", "user_id", "action", "created_at")
    return timeline.latest_before(logs, given, "user_id", "created_at", ["role", "assigned_at"], "id")


def user_sessions(user_logs: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Each user's log rows as sessions, which end when nothing follows within ``pause``."""
    found = timeline.sessions(user_logs, "user_id", "created_at", pause)
    return found.select("user_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"),
                        F.col("rows").alias("action_count"))


PERIODS = (1, 7, 30)


def rolling_active_users(user_logs: DataFrame) -> DataFrame:
    """Users active on each day, in the 7 and in the 30 days that end with it.

    An active day of a user counts for the days up to the end of the period or to the
    user's next active day, whichever comes first.  So every user counts once, as one
    more on the day itself and one less where the count ends; sums over the calendar do the rest.
    Days on which nobody was active within 30 days are left out.
    """
    days = user_logs.where("user_id is not null and created_at is not null") \
        .select("user_id", F.to_date("created_at").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days = days.withColumn("next", following)
    ends = [F.struct(F.least(F.date_add("day", n), F.coalesce("next", F.date_add("day", n))).alias("day"),
                     *[F.lit(-1 if n == m else 0).alias(f"d{m}") for m in PERIODS]) for n in PERIODS]
    begins = F.struct("day", *[F.lit(1).alias(f"d{m}") for m in PERIODS])
    changes = days.select(F.explode(F.array(begins, *ends)).alias("c")).select("c.*") \
        .groupBy("day").agg(*[F.sum(f"d{m}").alias(f"d{m}") for m in PERIODS])
    # From here on there is one row per calendar day.
    calendar = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null") \
        .select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(changes, "day", "left") \
        .select("day", *[F.sum(F.coalesce(f"d{m}", F.lit(0))).over(so_far).alias(f"active_{m}") for m in PERIODS]) \
        .where("active_30 > 0")
