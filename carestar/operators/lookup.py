"""Dimension lookups and child rollups, the joins every fact load repeats."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_keys(rows: DataFrame, dim: DataFrame, on: str, dim_on: str, key_col: str,
                on_missing: str = "unknown") -> DataFrame:
    """Swap the natural key ``on`` of ``rows`` for the dimension's surrogate ``key_col``.

    ``on_missing="unknown"`` keeps every row and gives a NULL or unmatched key
    the Unknown member's key 0; ``"drop"`` makes it an inner join, dropping
    such rows. The dimension's own key-0 row never matches.
    """
    d = dim.where(F.col(key_col) != 0).select(F.col(dim_on).alias("_nk"), F.col(key_col).alias("_sk"))
    if on_missing == "drop":
        return rows.join(d, rows[on] == d["_nk"]).withColumn(key_col, F.col("_sk")).drop("_nk", "_sk")
    if on_missing != "unknown":
        raise ValueError("on_missing must be 'unknown' or 'drop'")
    return (rows.join(d, rows[on] == d["_nk"], "left")
            .withColumn(key_col, F.coalesce(F.col("_sk"), F.lit(0)).cast("bigint"))
            .drop("_nk", "_sk"))


def business_key_lookup(rows: DataFrame, dim: DataFrame, code: str, key_col: str) -> DataFrame:
    """Match rows to a dimension on a business code instead of its id.

    Codes may repeat across dimension rows, so each code is first reduced to
    its lowest key; unmatched rows get NULL.
    """
    lowest = dim.where(F.col(code).isNotNull()).groupBy(code).agg(F.min(key_col).alias(key_col))
    return rows.join(lowest, code, "left")


def rollup_children(parent: DataFrame, key: str, children: Sequence[tuple[DataFrame, Sequence[Column]]],
                    defaults: dict[str, Column] | None = None) -> DataFrame:
    """Fold several child tables into measures at the parent's grain.

    Each child is aggregated on ``key`` by itself and only then left-joined to
    the parent, so one child's rows never multiply another's measures (joining
    the raw children first would). ``defaults`` fills measures of parents
    without children, e.g. a zero total.
    """
    out = parent
    for child, aggs in children:
        out = out.join(child.groupBy(key).agg(*aggs), key, "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), value))
    return out


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive, one row each (``calendar_date``)."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
