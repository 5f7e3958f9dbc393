"""Rows whose reference names no parent row.

Two semantics are needed:

* ``missing_parent``: the key is NULL or matches no parent (an orphan);
* ``mark_dangling`` / ``drop_dangling``: SQL ``key NOT IN (parent ids)``.  A
  non-NULL key matching no parent goes; a NULL key is unknown and stays,
  except when there are no parents at all, where ``NOT IN`` of an empty set
  is true and every row goes.

Both are equi-joins on the key; the parent side is reduced to its key column
first and must not repeat a key.  Adaptive execution broadcasts it when its
measured size allows and otherwise shuffles both sides.  Nothing stands between
the join and its two shuffles, so a partition with a hot key can be split.  The "any parent at all" test is an ``EXISTS``
subquery evaluated once, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.operators.removal import mark, start, survivors

_FOUND = "__parent_found"


def _with_parent_flag(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Adds a boolean column, true when ``key`` matches a parent key."""
    pk = parent_keys.columns[0]
    parents = parent_keys.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull())
    flagged = parents.withColumn(_FOUND, F.lit(True))
    columns = df.columns
    return (df.join(flagged, df[key] == flagged["__pk"], "left")
            .select(*columns, F.coalesce(F.col(_FOUND), F.lit(False)).alias(_FOUND)))


def mark_orphans(df: DataFrame, key: str, parent_keys: DataFrame, reason: str) -> DataFrame:
    """Marks rows whose key is NULL or matches no parent key."""
    flagged = _with_parent_flag(start(df), key, parent_keys)
    return mark(flagged, reason, ~F.col(_FOUND)).drop(_FOUND)


def mark_dangling(df: DataFrame, key: str, parent_keys: DataFrame, reason: str,
                  extra: Column | None = None) -> DataFrame:
    """Marks rows for which ``key NOT IN (parent keys)`` holds, or ``extra``.

    ``extra`` is a further removal condition of the same step (for example a
    blank value), so the row gets a single mark.
    """
    any_parent = parent_keys.exists()
    flagged = _with_parent_flag(start(df), key, parent_keys)
    gone = (F.col(key).isNotNull() & ~F.col(_FOUND)) | (F.col(key).isNull() & ~any_parent)
    if extra is not None:
        gone = gone | F.coalesce(extra, F.lit(False))
    return mark(flagged, reason, gone).drop(_FOUND)


def drop_dangling(df: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Rows kept by ``DELETE ... WHERE key NOT IN (parent keys)``."""
    return survivors(mark_dangling(df, key, parent_keys, "dangling"))
