"""Per-column statistics of a DataFrame.

One aggregate per table computes every column's figures in a single pass;
the wide result row is then turned into one row per column with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_text(col: str) -> F.Column:
    """A value as text: integers in decimal, dates ``YYYY-MM-DD``, timestamps
    ``YYYY-MM-DD HH:MM:SS`` with the fraction of a second, if any, without
    trailing zeros; text unchanged."""
    return F.col(col).cast("string")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, distinct_count`` of non-NULL values, exactly.

    The columns are unpivoted to ``(column_name, value as text)`` and counted
    by one two-phase distinct aggregate: values are de-duplicated per map task
    first, then shuffled by ``(column, value)``.  The text form of a number,
    date or timestamp is one-to-one with its value, so the counts are exact.
    Of long texts only a digest is shuffled.
    """
    text = lambda c: f"CAST(`{c}` AS STRING)"
    pairs = ", ".join(f"'{c}', IF(length({text(c)}) > 64, sha2({text(c)}, 256), {text(c)})" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, value)")
    return (long.where(F.col("value").isNotNull()).groupBy("column_name")
            .agg(F.count_distinct("value").alias("distinct_count")))


def column_statistics(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Exact rows, nulls, distinct values, minimum and maximum per column.

    Text orders by code point (Spark compares UTF-8 bytes); numbers, dates
    and timestamps by value.  ``min_value`` and ``max_value`` are given as
    text and are NULL when the column holds no value.  Rows, nulls, minimum
    and maximum come from one typed aggregate; distinct values from
    ``distinct_counts``.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"__n{i}"),
                 F.min(c).cast("string").alias(f"__lo{i}"),
                 F.max(c).cast("string").alias(f"__hi{i}")]
    rows = [F.struct(F.lit(c).alias("column_name"),
                     (F.col("__rows") - F.col(f"__n{i}")).alias("null_count"),
                     F.col(f"__lo{i}").alias("min_value"),
                     F.col(f"__hi{i}").alias("max_value"))
            for i, c in enumerate(columns)]
    typed = df.agg(*aggs).select(F.col("__rows").alias("row_count"), F.inline(F.array(*rows)))
    distinct = distinct_counts(df, columns).withColumnRenamed("column_name", "__column")
    return (typed.join(distinct, typed["column_name"] == distinct["__column"], "left")
            .select(F.lit(table_name).alias("table_name"), "column_name", "row_count",
                    "null_count",
                    F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
                    .alias("distinct_count"),
                    "min_value", "max_value"))


def approx_column_statistics(df: DataFrame, table_name: str, columns: Sequence[str],
                             rsd: float = 0.01) -> DataFrame:
    """Exact rows and nulls, and a HyperLogLog++ estimate of distinct values.

    ``rsd`` is the estimate's relative standard deviation; 0.01 keeps the
    error well inside 5%.  The sketch has a fixed size per column, so the
    aggregate's memory does not grow with the data.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"__n{i}"),
                 F.approx_count_distinct(c, rsd).alias(f"__d{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     (F.col("__rows") - F.col(f"__n{i}")).alias("null_count"),
                     F.col(f"__d{i}").cast("double").alias("approx_distinct"))
            for i, c in enumerate(columns)]
    return wide.select(F.lit(table_name).alias("table_name"), F.col("__rows").alias("row_count"),
                       F.inline(F.array(*rows))).select(
        "table_name", "column_name", "row_count", "null_count", "approx_distinct")
