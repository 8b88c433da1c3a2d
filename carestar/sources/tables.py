"""Typed scans of the source tables.

A location holds one Parquet file or folder per table, named ``<table>.parquet``
(raw extracts) or ``<table>`` (tables written by :mod:`carestar.sources.ingest`).
Reads are lazy: only footers are touched until an action runs, and Catalyst
prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.sources.schemas import ONE_ROW_PER_KEY, PRIMARY_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES
from carestar.sources.store import path_exists


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(spark: SparkSession, location: str, table: str) -> str:
    written = f"{location.rstrip('/')}/{table}"
    return written if path_exists(spark, written) and not path_exists(spark, f"{written}.parquet") else f"{written}.parquet"


def read_source(spark: SparkSession, location: str, table: str, strict: bool = False) -> DataFrame:
    """Scan one source table under its declared schema.

    With ``strict`` the file's own schema must equal the declaration (names and
    types); otherwise :class:`SchemaMismatch` is raised instead of coercing.
    """
    declared = SOURCE_SCHEMAS[table]
    path = table_path(spark, location, table)
    if strict:
        found = spark.read.parquet(path).schema
        want = [(f.name, f.dataType) for f in declared.fields]
        got = [(f.name, f.dataType) for f in found.fields]
        if want != got:
            raise SchemaMismatch(f"{table}: declared {want}, found {got}")
    return spark.read.schema(declared).parquet(path)


def load_sources(spark: SparkSession, location: str, tables=None) -> dict[str, DataFrame]:
    """All source tables of a location as lazy DataFrames, keyed by table name."""
    return {t: read_source(spark, location, t) for t in (tables or SOURCE_TABLES)}


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop identical repeated rows.

    Rows that agree on the table's primary key are exact copies in these
    extracts, so deduplicating on the key is enough and keeps the shuffle
    narrow; the aggregate behind it combines map-side, so a hot key never
    lands whole in one task. Tables whose extracts hold one row per key are
    returned as they are.
    """
    if table in ONE_ROW_PER_KEY:
        return df
    return df.dropDuplicates(PRIMARY_KEYS[table])


def clean_sources(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every table with identical repeats removed."""
    return {t: distinct_rows(df, t) for t, df in src.items()}
