"""A folder of versioned tables: backups, publishing and appends.

The store replaces in-place ``UPDATE``/``DELETE``/``INSERT`` with immutable
writes.  Every write goes to a fresh data folder; it becomes visible only
when a commit record naming it is written.  A commit record is a tiny JSON
dataset written by Spark, so it appears atomically at job commit: a write
stopped part-way leaves no record, and readers keep seeing the previous
version.  Nothing is ever overwritten or deleted, so a rerun can neither
damage a committed version nor a backup.

Layout under the store root::

    _commits/<name>/<version>/             commit records (JSON)
    _attempts/<name>/<version>-<attempt>/  records on their way there
    data/<name>/<version>-<attempt>/       Parquet data of one write

A version of a table is a list of data folders and files, so appending rows adds a
folder to the list instead of copying the table, and removing rows rewrites only the
files that hold them.

Several writers may work on a store.  A record is written aside and moved to the
folder of its version, which file systems with an atomic rename (HDFS, local disks)
allow once.  Who comes second builds on the version that was faster.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.schemas import SCHEMAS, TABLE_NAMES, Tables

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("paths", T.ArrayType(T.StringType())),
    T.StructField("rows", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Entry:
    """One table of a committed version."""

    table_name: str
    paths: list[str]
    rows: int


@dataclass(frozen=True)
class Version:
    number: int
    entries: dict[str, Entry]


class CommitConflict(Exception):
    """Another writer committed this version first."""


def new_attempt() -> str:
    return uuid.uuid4().hex[:12]


class Store:
    """Versioned tables under one root folder on shared storage."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commit records -----------------------------------------------------

    def _committed_folders(self, name: str) -> list[tuple[int, str]]:
        """``(version, folder)`` of every commit record, by listing only."""
        root = f"/_commits/{name}/"
        try:
            listing = (self.spark.read.format("binaryFile")
                       .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
                       .load(f"{self.root}{root}").select("path").collect())
        except AnalysisException:
            return []
        # A record that came too late may lie inside the folder of the one before it.
        inside = [r["path"].split(root, 1)[1].split("/") for r in listing]
        return sorted({(int(p[0].split("-", 1)[0]), p[0]) for p in inside if len(p) == 2})

    def latest(self, name: str) -> Version | None:
        """The highest committed version of ``name``, or None.

        Commit folders are listed without being read; only the newest one
        is read.
        """
        folders = self._committed_folders(name)
        if not folders:
            return None
        number, folder = folders[-1]
        rows = (self.spark.read.schema(COMMIT_SCHEMA)
                .json(f"{self.root}/_commits/{name}/{folder}").collect())
        entries = {r["table_name"]: Entry(r["table_name"], list(r["paths"]), r["rows"])
                   for r in rows}
        return Version(number, entries)

    def commit(self, name: str, version: int, attempt: str, entries: list[Entry]) -> Version:
        """Makes a version visible at once, or raises :class:`CommitConflict` if it exists."""
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(version, attempt, e.table_name, e.paths, e.rows, now) for e in entries]
        aside = f"{self.root}/_attempts/{name}/{version:012d}-{attempt}"
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write
         .mode("errorifexists").json(aside))
        place = f"{self.root}/_commits/{name}/{version:012d}"
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(place).getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        files.mkdirs(path(f"{self.root}/_commits/{name}"))
        if files.exists(path(place)) or not files.rename(path(aside), path(place)):
            raise CommitConflict(f"version {version} of {name} exists")
        # Moved into a folder that another writer made just before, the record lies one level too deep.
        if self.spark.read.schema(COMMIT_SCHEMA).json(place).where(F.col("attempt") == attempt).isEmpty():
            raise CommitConflict(f"version {version} of {name} exists")
        return Version(version, {e.table_name: e for e in entries})

    # -- data ---------------------------------------------------------------

    def write(self, df: DataFrame, name: str, version: int, attempt: str) -> Entry:
        """Writes ``df`` to a fresh folder and returns its (uncommitted) entry."""
        path = f"{self.root}/data/{name}/{version:012d}-{attempt}"
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        return Entry(name, [path], rows)

    def read(self, entry: Entry, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*entry.paths)

    # -- backups ------------------------------------------------------------

    def backup(self, tables: Tables, suffix: str = "_backup") -> DataFrame:
        """Copies each table unless its backup exists; reruns keep the first copy.

        Returns ``table_name, backup_name, backup_rows, created``.
        """
        def one(name: str, df: DataFrame) -> tuple:
            backup_name = f"{name}{suffix}"
            existing = self.latest(backup_name)
            if existing is not None:
                return (name, backup_name, existing.entries[backup_name].rows, False)
            attempt = new_attempt()
            entry = self.write(df, backup_name, 1, attempt)
            try:
                self.commit(backup_name, 1, attempt, [entry])
            except CommitConflict:
                return (name, backup_name, self.latest(backup_name).entries[backup_name].rows, False)
            return (name, backup_name, entry.rows, True)

        # The five copies are independent Spark jobs and run side by side.
        with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
            out = list(pool.map(lambda item: one(*item), tables.items()))
        return self.spark.createDataFrame(
            out, "table_name string, backup_name string, backup_rows bigint, created boolean")

    def read_backup(self, name: str, suffix: str = "_backup") -> DataFrame:
        version = self.latest(f"{name}{suffix}")
        if version is None:
            raise FileNotFoundError(f"no backup of {name}")
        return self.read(version.entries[f"{name}{suffix}"], SCHEMAS[name])

    # -- published versions of the five tables -------------------------------

    def publish(self, tables: Tables, name: str = "published",
                write_order: tuple[str, ...] = TABLE_NAMES) -> Version:
        """Writes all five tables, then commits them as the next version that is free."""
        version, attempt = self._next(name), new_attempt()
        with ThreadPoolExecutor(max_workers=len(write_order)) as pool:
            entries = list(pool.map(
                lambda t: self.write(tables.get(t), f"{name}/{t}", version, attempt), write_order))
        entries = [Entry(t, e.paths, e.rows) for t, e in zip(write_order, entries)]
        while True:
            try:
                return self.commit(name, version, attempt, entries)
            except CommitConflict:
                version, attempt = self._next(name), new_attempt()

    def _next(self, name: str) -> int:
        previous = self.latest(name)
        return 1 if previous is None else previous.number + 1

    def published(self, name: str = "published") -> Tables:
        """The five tables of the latest complete version."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.tables_of(version)

    def tables_of(self, version: Version) -> Tables:
        """The five tables of a published version."""
        return Tables.from_dict({t: self.read(version.entries[t], SCHEMAS[t])
                                 for t in TABLE_NAMES})

    def history(self, name: str) -> list[tuple[int, Entry]]:
        """Every committed ``(version, entry)`` of ``name``, oldest first."""
        folders = [f"{self.root}/_commits/{name}/{folder}" for _, folder in self._committed_folders(name)]
        if not folders:
            return []
        rows = self.spark.read.schema(COMMIT_SCHEMA).json(folders).orderBy("version").collect()
        return [(r["version"], Entry(r["table_name"], list(r["paths"]), r["rows"])) for r in rows]

    def append(self, name: str, rows: DataFrame | Callable[[DataFrame | None], DataFrame],
               base: Entry | None) -> Version:
        """A new version of one table: the previous data folders plus ``rows``.

        ``rows`` may be a function of the table as it stands (None if there is none),
        for rows that depend on it, such as those with the next free ids.  It is asked
        again if another writer committed in the meantime, so no append is lost.
        """
        while True:
            previous = self.latest(name)
            version, attempt = (previous.number + 1 if previous else 1), new_attempt()
            before = previous.entries[name] if previous is not None else base
            added = self.write(rows(self.read(before, SCHEMAS.get(name)) if before else None) if callable(rows) else rows,
                               name, version, attempt)
            paths = (before.paths if before else []) + added.paths
            total = (before.rows if before else 0) + added.rows
            try:
                return self.commit(name, version, attempt, [Entry(name, paths, total)])
            except CommitConflict:
                continue

    def change(self, changes: dict[str, tuple[DataFrame, DataFrame]], name: str = "published") -> Version:
        """A new version of the published tables with rows added and removed.

        ``changes`` has, for each table, the rows to add and the ``id`` of those to remove.
        Only files that hold a removed row are written anew; the others and the
        tables without changes stay where they are.  Raises :class:`CommitConflict`
        if another version was committed since.
        """
        previous, attempt = self.latest(name), new_attempt()
        version = previous.number + 1

        def one(table: str) -> Entry:
            entry, (added, removed) = previous.entries[table], changes[table]
            removed = removed.select("id")
            held = self.read(entry, SCHEMAS[table]).select("id", F.col("_metadata.file_path").alias("file"))
            files = {r["file"] for r in held.join(removed, "id", "left_semi").select("file").distinct().collect()}
            paths, rows = entry.paths, entry.rows
            if files:
                touched = self.spark.read.schema(SCHEMAS[table]).parquet(*sorted(files))
                rows -= touched.count()
                added = added.unionByName(touched.join(removed, "id", "left_anti"))
                names = {file.rsplit("/", 1)[-1] for file in files}  # unique, however a path is written
                paths = []
                for path in entry.paths:
                    within = self.spark.read.schema(SCHEMAS[table]).parquet(path).inputFiles()
                    stay = sorted(file for file in within if file.rsplit("/", 1)[-1] not in names)
                    paths += [path] if len(stay) == len(within) else stay
            elif added.isEmpty():
                return entry
            fresh = self.write(added, f"{name}/{table}", version, attempt)
            return Entry(table, paths + fresh.paths, rows + fresh.rows)

        with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
            entries = list(pool.map(lambda t: one(t) if t in changes else previous.entries[t], TABLE_NAMES))
        return self.commit(name, version, attempt, entries)


def rows_written(version: Version) -> DataFrame:
    """``table_name, rows_written`` of a committed version."""
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(
        [(t, version.entries[t].rows) for t in TABLE_NAMES if t in version.entries],
        "table_name string, rows_written bigint")
