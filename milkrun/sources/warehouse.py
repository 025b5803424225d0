"""Reading and writing the warehouse tables.

A warehouse is a folder. It is either a plain folder of ``<table>.parquet``
files (as delivered by an export) or a managed folder written by
:func:`commit_state`, which keeps every state as an immutable snapshot under
``states/<version>`` and records finished snapshots in a ``_commits`` table.
Readers only ever see committed snapshots, so a writer stopped mid-write
never exposes a half-written state.

What happened in each run is kept in history tables under ``_history``. They grow by
appended files; rows of earlier runs are never written again. Each row names its snapshot,
so rows of a run that stopped before its commit do not count.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.schemas import TABLE_NAMES, TABLES
from milkrun.session import run_all

COMMITS = "_commits"
HISTORY = "_history"
MONTHS = "delivery_months"
#: ``places`` has the folder of each table; a table that a commit doesn't change stays where it is.
COMMIT = "version long, folder string, next_delivery_id long, committed_at timestamp_ntz, places map<string,string>"


def append_rows(df: DataFrame, path: str) -> int:
    """Add rows to the Parquet table at ``path`` by column name and return their number. Without rows nothing is written.

    The rows are counted before they are written, so a frame that is dear to compute should be staged first.
    """
    rows = df.count()
    if rows:
        df.write.mode("append").parquet(path)
    return rows


def conform_columns(df: DataFrame, table: str) -> DataFrame:
    """Declared columns of ``table``, in declared order and types."""
    schema = TABLES[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _try_read(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def current_state(spark: SparkSession, root: str) -> dict | None:
    """The latest committed snapshot of a managed warehouse, or None."""
    commits = _try_read(spark, f"{root}/{COMMITS}", COMMIT)
    if commits is None:
        return None
    row = commits.orderBy(F.col("version").desc()).select("version", "folder", "next_delivery_id", "places").first()
    return None if row is None else row.asDict()


class Warehouse:
    """Lazily read warehouse tables by attribute: ``Warehouse(spark, root).delivery``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._state = current_state(spark, root)
        self._cache: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        if self._state is None:
            return f"{self.root}/{table}.parquet"
        return (self._state["places"] or {}).get(table, f"{self.root}/{self._state['folder']}/{table}")

    def places(self) -> dict[str, str]:
        """Where each table of the current state lies."""
        kept = {} if self._state is None else self._state["places"] or {}
        return {name: self.path(name) for name in TABLE_NAMES} | kept

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self._read_months() if name == "delivery" and self._state is not None else None
            if df is None:
                df = self.spark.read.parquet(self.path(name))
            self._cache[name] = conform_columns(df, name) if name in TABLES else df
        return self._cache[name]

    def month_manifest(self) -> DataFrame | None:
        """(month, path) of every delivery month folder in the current snapshot."""
        if self._state is None:
            return None
        return _try_read(self.spark, self.path(MONTHS))

    def _read_months(self) -> DataFrame | None:
        manifest = self.month_manifest()
        if manifest is None:
            return None
        # One path per calendar month: the list is bounded by the calendar, not by the rows.
        paths = [r["path"] for r in manifest.select("path").collect()]
        if not paths:
            return self.spark.createDataFrame([], TABLES["delivery"])
        return self.spark.read.schema(TABLES["delivery"]).parquet(*paths)

    def raw(self, name: str) -> DataFrame:
        """A table's declared columns as stored, without casting (for data-quality checks)."""
        df = self._read_months() if name == "delivery" and self._state is not None else None
        if df is None:
            df = self.spark.read.parquet(self.path(name))
        return df.select([f.name for f in TABLES[name].fields]) if name in TABLES else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}

    @property
    def next_delivery_id(self) -> int | None:
        """High-water mark kept by a managed warehouse; None for a plain folder."""
        return None if self._state is None else self._state["next_delivery_id"]

    @property
    def version(self) -> int:
        return 0 if self._state is None else int(self._state["version"])


def commit_state(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                 next_delivery_id: int | None, base: Warehouse | None = None,
                 touched_months: list | None = None, history: dict[str, DataFrame] | None = None) -> str:
    """Write the next state of some tables as a new snapshot, then record it as committed.

    Tables not given stay as they are in ``base``, by default in the previous state. Tables beside the declared ones may be given too.

    The snapshot folder is new and unique, so the previous state stays intact
    until the commit record is appended; a stop before that leaves the
    previous snapshot current. The delivery fact is stored one folder per
    month and listed in the snapshot's month manifest. When the previous
    snapshot has a manifest and ``touched_months`` names the months a change
    can affect, only those months are rewritten; every other month keeps its
    previous folder, and a touched month left without rows drops out.

    ``history`` has rows to append to the history tables, by table; each gets the new ``version`` and ``snapshot``.
    """
    previous = current_state(spark, root)
    version = 1 if previous is None else int(previous["version"]) + 1
    before = Warehouse(spark, root) if base is None and previous is not None else base
    folder = f"states/{version:06d}-{uuid.uuid4().hex[:12]}"
    prior_manifest = None
    if previous is not None and touched_months is not None:
        prior_manifest = Warehouse(spark, root).month_manifest()
    delivery_folder = f"{root}/{folder}/delivery"

    def write_delivery(df: DataFrame) -> None:
        month = F.trunc("base_date", "month")
        if prior_manifest is not None:
            if touched_months:
                # A plain date range reaches the Parquet scan, so only files of touched months are read.
                lo, hi = min(touched_months), max(touched_months)
                in_range = (F.col("base_date") >= F.lit(lo)) & (F.col("base_date") < F.add_months(F.lit(hi), 1))
                df = df.where(in_range & month.isin(list(touched_months)))
            else:
                df = df.limit(0)
        # Rebalance groups rows by month but lets adaptive execution split a hot month over several tasks.
        (df.withColumn("month", month).hint("rebalance", "month")
         .write.mode("errorifexists").partitionBy("month").parquet(delivery_folder))

    def writer(name: str, df: DataFrame):
        def write() -> None:
            if name == "delivery":
                write_delivery(df)
            else:
                df.write.mode("errorifexists").parquet(f"{root}/{folder}/{name}")
        return write

    def recorder(name: str, df: DataFrame):
        rows = df.select("*", F.lit(version).alias("version"), F.lit(folder).alias("snapshot"))
        return lambda: append_rows(rows, f"{root}/{HISTORY}/{name}")

    run_all([writer(n, d) for n, d in tables.items()] + [recorder(n, d) for n, d in (history or {}).items()])
    if "delivery" in tables:
        written = _try_read(spark, delivery_folder)
        months = [] if written is None or "month" not in written.columns else [
            r["month"] for r in written.select("month").distinct().collect()]
        entries = [(m, f"{delivery_folder}/month={m.isoformat()}") for m in months]
        manifest = spark.createDataFrame(entries, "month date, path string")
        if prior_manifest is not None:
            kept = prior_manifest.where(~F.col("month").isin(list(touched_months))) if touched_months \
                else prior_manifest
            manifest = kept.select("month", "path").unionByName(manifest)
        manifest.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{folder}/{MONTHS}")
    places = (before.places() if before else {}) | {name: f"{root}/{folder}/{name}" for name in [*tables, *([MONTHS] if "delivery" in tables else [])]}
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    record = spark.createDataFrame([(version, folder, next_delivery_id, now, places)], COMMIT)
    record.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")
    return folder


def read_history(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """All committed rows of a history table, each with the ``version`` that its run wrote; None before the first."""
    rows, commits = _try_read(spark, f"{root}/{HISTORY}/{name}"), _try_read(spark, f"{root}/{COMMITS}")
    if rows is None or commits is None:
        return None
    return rows.join(commits.select(F.col("folder").alias("snapshot")), "snapshot", "left_semi").drop("snapshot")
