"""Streaming reads of table files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream, oldest file first.

    ``path`` is one Parquet file or the folder of part files that a table is
    stored as; files that arrive in the folder later belong to the stream.
    Patterns such as ``folder/*`` are taken as they are.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path[-1].isalnum():
        # As a pattern that only this path fits: the source then takes a file as well as a folder.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
