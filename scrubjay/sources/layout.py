"""Tables laid out for lookups by key.

The store has no indexes.  Instead each table is written range-partitioned
and sorted on the lookup key, so every file and row group covers a narrow
key range; a filter on the key then skips all other files and row groups
through the Parquet min/max statistics.  The row id is a second range key,
so the rows of one very common key are spread over several files instead of
one.  ``maxRecordsPerFile`` caps the size of each file.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.schemas import LOOKUP_KEYS, SCHEMAS, SECRET_COLUMNS, Tables
from scrubjay.sources.store import CommitConflict, Entry, Store, new_attempt


def layout_path(root: str, table: str, key: str) -> str:
    return f"{root.rstrip('/')}/{table}/by_{key}"


def write_layout(df: DataFrame, path: str, key: str, max_records_per_file: int = 1_000_000,
                 partitions: int | None = None) -> int:
    """Writes ``df`` grouped and sorted by ``key``; returns the rows written."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, F.col(key).asc_nulls_first(), F.col("id"))
     .sortWithinPartitions(key, "id")
     .write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
     .parquet(path))
    return spark.read.parquet(path).count()


def write_lookup_layouts(tables: Tables, root: str,
                         keys: tuple[tuple[str, str], ...] = LOOKUP_KEYS) -> DataFrame:
    """Lays each table out for lookups on each of its indexed keys.

    Returns ``table_name, key_column, rows_written``.
    """
    spark = tables.users.sparkSession
    with ThreadPoolExecutor(max_workers=len(keys)) as pool:
        counts = list(pool.map(lambda tk: write_layout(tables.get(tk[0]),
                                                       layout_path(root, *tk), tk[1]), keys))
    out = [(t, k, n) for (t, k), n in zip(keys, counts)]
    return spark.createDataFrame(out, "table_name string, key_column string, rows_written bigint")


def lookup(spark: SparkSession, root: str, table: str, key: str, value) -> DataFrame:
    """Rows of a laid-out table whose ``key`` equals ``value``."""
    return (spark.read.schema(SCHEMAS[table]).parquet(layout_path(root, table, key))
            .where(F.col(key) == F.lit(value)))


def write_published_layouts(store: Store, name: str = "published") -> DataFrame:
    """Lays out the latest published tables and records the layouts under the same version number.

    Returns what :func:`write_lookup_layouts` does.  If another writer recorded layouts of
    this version first, lookups use those.
    """
    version, attempt = store.latest(name), new_attempt()
    root = f"{store.root}/layouts/{version.number:012d}-{attempt}"
    written = write_lookup_layouts(store.tables_of(version), root)
    entries = [Entry(f"{r['table_name']}.{r['key_column']}", [root], r["rows_written"]) for r in written.collect()]
    try:
        store.commit(f"{name}-layouts", version.number, attempt, entries)
    except CommitConflict:
        pass
    return written


def lookup_published(store: Store, table: str, key: str, value, name: str = "published") -> DataFrame:
    """Rows of a published table whose ``key`` equals ``value``, read from the layout of its current version.

    Layouts are written only if this version has none yet.
    """
    while True:
        layouts = store.latest(f"{name}-layouts")
        if layouts is not None and layouts.number >= store.latest(name).number:
            return lookup(store.spark, layouts.entries[f"{table}.{key}"].paths[0], table, key, value)
        write_published_layouts(store, name)


# Join keys of the lookups: users by id, the child tables by user_id.
JOIN_KEYS = (("users", "id"), ("user_roles", "user_id"), ("user_divisions", "user_id"),
             ("user_logs", "user_id"), ("auth", "id"))


def write_join_layout(tables: Tables, root: str, prefix: str, buckets: int,
                      analyze: bool = True) -> Tables:
    """Stores the tables bucketed and sorted on their join keys, and returns them.

    ``users`` by ``id`` and the child tables by ``user_id``, all into the same
    number of buckets, so the joins and per-user aggregates of the lookups
    read matching buckets side by side instead of shuffling either side.
    The tables are registered as ``<prefix>_<name>`` over files under ``root``;
    with ``analyze`` their table and column statistics are computed
    (``ANALYZE TABLE``), so the planner sizes joins from real figures.
    """
    spark = tables.users.sparkSession

    def one(name_key):
        name, key = name_key
        table = f"{prefix}_{name}"
        (tables.get(name).write.bucketBy(buckets, key).sortBy(key)
         .option("path", f"{root.rstrip('/')}/{name}/bucketed_by_{key}")
         .mode("errorifexists").saveAsTable(table))
        if analyze:
            secret = SECRET_COLUMNS.get(name, ())
            cols = ", ".join(f"`{c}`" for c in SCHEMAS[name].fieldNames() if c not in secret)
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {cols}")
        return name, spark.table(table)

    with ThreadPoolExecutor(max_workers=len(JOIN_KEYS)) as pool:
        frames = dict(pool.map(one, JOIN_KEYS))
    return Tables.from_dict(frames)
