"""Inserting waiting log rows into ``user_logs``.

New rows get the ids after the current maximum, as a sequence would give
them, and a missing ``created_at`` is filled with the insert time.  Rows are
inserted as given, repeated rows included: each copy gets its own id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.functions.rules import as_timestamp
from scrubjay.operators.ids import assign_ids
from scrubjay.schemas import SCHEMAS

LOG_COLUMNS = SCHEMAS["user_logs"].fieldNames()


def next_id(user_logs: DataFrame) -> int:
    """max(id) + 1, or 1 for an empty table (one aggregate, read from metadata
    where the format allows)."""
    top = user_logs.agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def _now_ntz(now: dt.datetime | str | None) -> F.Column:
    return as_timestamp(now).cast("timestamp_ntz")


def append_rows(user_logs: DataFrame, incoming: DataFrame,
                now: dt.datetime | str | None = None) -> DataFrame:
    """The incoming rows as log rows with new ids: id, user_id, action, created_at."""
    rows = incoming.select(
        "user_id", "action",
        F.coalesce(F.col("created_at"), _now_ntz(now)).alias("created_at"))
    return assign_ids(rows, next_id(user_logs)).select(*LOG_COLUMNS)
