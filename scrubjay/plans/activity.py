"""Activity of the divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def division_activity(user_logs: DataFrame, user_divisions: DataFrame) -> DataFrame:
    """``division_name, month, active_users, log_count`` from cleaned logs and divisions.

    Every user counts in each of their divisions; rows without a user count
    nowhere.  Logs are counted per user and month before they meet the divisions,
    so a user with very many of them is a few rows in the join.
    """
    monthly = user_logs.where("user_id is not null") \
        .groupBy("user_id", F.trunc("created_at", "month").alias("month")).agg(F.count("*").alias("logs"))
    members = user_divisions.where("user_id is not null").select("user_id", "division_name").distinct()
    return monthly.join(members, "user_id").groupBy("division_name", "month").agg(
        F.count("*").alias("active_users"), F.sum("logs").alias("log_count"))
