"""Stored tables: Parquet folders under a warehouse location.

Parquet has no transactions, so each load writes new folders only and, once every
table is written, appends one row to the ``<location>/_loads`` log. That row is
the load's manifest: it names the folder with the small tables and, for every
month of the monthly tables, the load that wrote it last. Readers open exactly
what a manifest names. So a failed or half-written load is never read, needs no
clean-up before it is run again, and every earlier load can still be read.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Partition columns of monthly tables, and below them the load that wrote the month.
MONTH = ["admit_year", "admit_month"]
VERSION = "load_id"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any file system Spark can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _log(spark: SparkSession, location: str) -> DataFrame | None:
    log = f"{location}/_loads"
    return spark.read.option("mergeSchema", "true").parquet(log) if path_exists(spark, log) else None


def committed_load(spark: SparkSession, location: str, load_id: int | None = None) -> dict | None:
    """The manifest of a committed load, by default of the newest; None if there is no such load."""
    log = _log(spark, location)
    if log is None:
        return None
    if load_id is not None:
        log = log.where(F.col("load_id") == load_id)
    rows = log.orderBy(F.desc("load_id")).limit(1).collect()
    return rows[0].asDict() if rows else None


def latest_load(spark: SparkSession, location: str) -> dict | None:
    """The newest committed load of a location, or None before the first."""
    return committed_load(spark, location)


def next_load_id(spark: SparkSession, location: str) -> int:
    """An id that no earlier attempt used, whether it was committed or only left files."""
    last = latest_load(spark, location)
    tried = [int(re.search(r"\d+$", path)[0]) for pattern in ("load-*", f"*/{'/'.join(f'{c}=*' for c in MONTH)}/{VERSION}=*")
             for path in _matching(spark, location, pattern)]
    return max([*tried, last["load_id"] if last else 0]) + 1


def load_folder(location: str, load_id: int) -> str:
    return f"{location}/load-{load_id:06d}"


def _matching(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Paths below a location that match a pattern, relative to it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(location)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    base = fs.getFileStatus(root).getPath().toUri().getPath().rstrip("/") + "/"
    found = fs.globStatus(path(re.sub(r"([\[\]{}*?\\])", r"\\\1", location) + "/" + pattern))
    return [f.getPath().toUri().getPath().removeprefix(base) for f in found or []]


def months_of(spark: SparkSession, location: str, load_id: int) -> dict[str, int]:
    """For every month folder of the monthly tables, the load whose version counts as of ``load_id``.

    A committed load has them in its manifest. One that isn't committed yet has
    the newest manifest's, with what it has written so far in their place.
    """
    known = committed_load(spark, location, load_id)
    if known is None:
        wrote = _matching(spark, location, f"*/{'/'.join(f'{c}=*' for c in MONTH)}/{VERSION}={load_id}")
        known = latest_load(spark, location) or {"months": {}}
        known["months"] = known["months"] | {path.rsplit("/", 1)[0]: load_id for path in wrote}
    return known["months"]


def write_months(rows: DataFrame, location: str, table: str, load_id: int, order: list[str]) -> None:
    """Write rows, which have the ``MONTH`` columns, as the versions of their months by load ``load_id``.

    Rebalancing gathers a month in one writer and spreads a busy one over several,
    by the sizes that the shuffle had. Ranges would have to be sampled first, which
    computes the rows twice. The sort starts with the partition columns: the writer
    keeps an order that begins with them and would sort by them alone otherwise.
    """
    (rows.withColumn(VERSION, F.lit(load_id)).hint("rebalance", *MONTH).sortWithinPartitions(*MONTH, VERSION, *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH, VERSION).parquet(f"{location}/{table}"))


def read_months(spark: SparkSession, location: str, table: str, load_id: int, schema: str) -> DataFrame:
    """A monthly table as of a load, with the ``MONTH`` columns last. Only the folders that count are opened."""
    paths = [f"{location}/{month}/{VERSION}={by}" for month, by in months_of(spark, location, load_id).items() if month.startswith(f"{table}/")]
    full = f"{schema}, {', '.join(f'{c} int' for c in MONTH)}"
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(f"{full}, {VERSION} int").option("basePath", f"{location}/{table}").parquet(*paths).drop(VERSION)


def commit_load(spark: SparkSession, location: str, load_id: int, as_of: dt.date,
                note: str = "", fact_max_key: int | None = None, folder: str | None = None) -> None:
    """Write the manifest of a finished load, in one file; only then do readers see the load.

    ``fact_max_key`` keeps the largest surrogate key of the fact, so a later
    refresh numbers new encounters without scanning the whole fact. ``folder``
    names an earlier load's folder when this one wrote only months.
    """
    row = spark.createDataFrame(
        [(load_id, folder or load_folder(location, load_id), as_of, dt.datetime.now(), note, fact_max_key, months_of(spark, location, load_id))],
        "load_id int, folder string, as_of date, finished_at timestamp_ntz, note string, fact_max_key bigint, months map<string, int>")
    row.coalesce(1).write.mode("append").parquet(f"{location}/_loads")


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{folder}/{n}") for n in names}
