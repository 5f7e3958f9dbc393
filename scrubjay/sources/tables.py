"""Typed scans of the account tables.

Each table is a Parquet dataset ``<root>/<name>.parquet`` read with its
declared schema, never an inferred one, so column pruning and filter
pushdown reach the scan and a type change in the files is caught instead of
being silently cast.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.schemas import INCOMING_LOGS_SCHEMA, SCHEMAS, TABLE_NAMES, Tables


class SchemaMismatch(ValueError):
    """A stored column's type differs from the declared one."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _path_missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_table(spark: SparkSession, root: str, name: str, schema=None,
               create_missing: bool = False) -> DataFrame:
    """Reads one table with its declared schema.

    Raises ``SchemaMismatch`` when a stored column has another type.  A
    missing table is an error unless ``create_missing`` is set, in which case
    it is written empty with its declared columns.
    """
    schema = schema or SCHEMAS[name]
    path = table_path(root, name)
    try:
        stored = spark.read.parquet(path).schema
    except AnalysisException as err:
        if not (create_missing and _path_missing(err)):
            raise
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        stored = schema
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in schema.fields:
        found = stored_types.get(field.name)
        if found is not None and found != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name} is stored as {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return spark.read.schema(schema).parquet(path)


def load_tables(spark: SparkSession, root: str, create_missing: bool = False) -> Tables:
    """The five account tables of a folder, each with its declared schema.

    The five schema checks read only Parquet footers; they run concurrently.
    """
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        frames = pool.map(lambda n: read_table(spark, root, n, create_missing=create_missing),
                          TABLE_NAMES)
        return Tables.from_dict(dict(zip(TABLE_NAMES, frames)))


def read_incoming_logs(spark: SparkSession, root: str) -> DataFrame:
    """Log rows waiting to be inserted."""
    return read_table(spark, root, "incoming_logs", schema=INCOMING_LOGS_SCHEMA)


def table_row_counts(tables: Tables) -> DataFrame:
    """One row per table: ``table_name``, ``row_count``.

    The counts are computed by one plan: a union of five global counts.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
