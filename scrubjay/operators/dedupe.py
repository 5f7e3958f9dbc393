"""Keep-oldest deduplication.

Within a group of rows sharing a key, rows dated later than the group's
earliest date go.  Rows tied with the earliest, undated rows and rows with a
NULL key part all stay, so a group may keep several rows; this is neither
``dropDuplicates`` nor ``row_number() = 1``.

The earliest date per key comes from a grouped ``min`` (partially aggregated
before the shuffle, so a hot key costs one row per map task).  The dates are
computed first and stored, only those of keys held by two or more rows, and then
joined back.  Both sides of that join come straight from a shuffle, so adaptive
execution can split the partition of a hot key over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.removal import live, mark, start, survivors
from scrubjay.session import materialize

_OLDEST = "__oldest"


def oldest_per_key(rows: DataFrame, keys: Sequence[str], order: str = "created_at",
                   aliases: Sequence[str] | None = None) -> DataFrame:
    """Earliest ``order`` of each key held by two or more rows.

    Columns: the keys (renamed to ``aliases``) and ``__oldest``.  Rows with a
    NULL key part are left out.  ``min`` and ``count`` are partially
    aggregated before the shuffle, so a very common key is one row per task.
    """
    aliases = list(aliases or [f"__key{i}" for i in range(len(keys))])
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (rows.where(keyed)
            .groupBy(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
            .agg(F.min(order).alias(_OLDEST), F.count(F.lit(1)).alias("__rows"))
            .where(F.col("__rows") > 1)
            .drop("__rows"))


def mark_against_oldest(df: DataFrame, groups: DataFrame, keys: Sequence[str], reason: str,
                        order: str = "created_at") -> DataFrame:
    """Marks live rows dated after the ``__oldest`` of their key in ``groups``.

    ``groups`` holds one row per key (columns ``__key0``, ``__key1``, ...
    and ``__oldest``), as made by ``oldest_per_key``.
    """
    df = start(df)
    columns = df.columns
    groups = materialize(groups)
    aliases = [f"__key{i}" for i in range(len(keys))]
    on = reduce(lambda a, b: a & b, [df[k] == groups[a] for k, a in zip(keys, aliases)])
    joined = df.join(groups, on=on, how="left").select(*columns, _OLDEST)
    return mark(joined, reason, F.col(order) > F.col(_OLDEST)).drop(_OLDEST)


def mark_later_than_oldest(df: DataFrame, keys: Sequence[str], reason: str,
                           order: str = "created_at") -> DataFrame:
    """Marks live rows dated after the earliest live row of their key."""
    df = start(df)
    groups = oldest_per_key(df.where(live()), keys, order)
    return mark_against_oldest(df, groups, keys, reason, order)


def keep_oldest(df: DataFrame, keys: Sequence[str], order: str = "created_at") -> DataFrame:
    """Rows not dated after the earliest row sharing their (non-NULL) key."""
    return survivors(mark_later_than_oldest(df, keys, "later_than_oldest", order))
