"""Removal by marking.

A cleaning step that deletes rows is expressed as a mark: the row gets the
name of the first rule that removes it in a ``removed_by`` column and is
ignored by later steps.  Filtering on the mark gives the cleaned table, the
marked rows give the quarantine, and both come from the same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REMOVED_BY = "removed_by"


def live() -> Column:
    """True for rows no rule has removed yet."""
    return F.col(REMOVED_BY).isNull()


def start(df: DataFrame) -> DataFrame:
    """Adds an empty mark column unless there is one already."""
    if REMOVED_BY in df.columns:
        return df
    return df.withColumn(REMOVED_BY, F.lit(None).cast("string"))


def mark(df: DataFrame, reason: str, condition: Column) -> DataFrame:
    """Marks live rows for which ``condition`` is true.

    As in SQL ``DELETE ... WHERE``, a NULL condition keeps the row.
    """
    df = start(df)
    hit = live() & F.coalesce(condition, F.lit(False))
    return df.withColumn(REMOVED_BY, F.when(hit, F.lit(reason)).otherwise(F.col(REMOVED_BY)))


def survivors(df: DataFrame) -> DataFrame:
    """Rows no rule removed, without the mark column."""
    return start(df).filter(live()).drop(REMOVED_BY)


def removed(df: DataFrame) -> DataFrame:
    """Rows some rule removed, with the rule's name."""
    return start(df).filter(~live())
