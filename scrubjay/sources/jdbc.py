"""The five tables over JDBC: a parallel read and a matching write-back.

Each table is read in ``num_partitions`` slices of its ``id`` range, one
query per slice, so no single connection reads a whole table.  The id
bounds come from one small ``min/max`` query per table.  Columns are cast
to the declared types so the rest of the library sees the same schema as
with Parquet.  Cleaned tables are written back to new tables (by default
``<name>_clean``); the source tables are never dropped or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.schemas import SCHEMAS, TABLE_NAMES, Tables


def _typed(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str],
                    num_partitions: int = 8) -> DataFrame:
    """One table, read in parallel slices of its id range."""
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) AS bounds",
        properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], SCHEMAS[name])
    df = spark.read.jdbc(url, name, column="id", lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                         properties=properties)
    return _typed(df, name)


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str],
                num_partitions: int = 8) -> Tables:
    """The five account tables of a relational database."""
    return Tables.from_dict({n: read_jdbc_table(spark, url, n, properties, num_partitions)
                             for n in TABLE_NAMES})


def write_jdbc_tables(tables: Tables, url: str, properties: dict[str, str],
                      suffix: str = "_clean", batch_size: int = 10_000) -> None:
    """Writes each table to ``<name><suffix>``; fails if that table exists."""
    for name, df in tables.items():
        (df.write.option("batchsize", str(batch_size))
         .jdbc(url, f"{name}{suffix}", mode="errorifexists", properties=properties))
