"""Keyed merges: latest state of a change feed and type 1 upserts.

Spark's Parquet tables have no MERGE, so a merge computes the merged table as
a DataFrame; the caller writes it to a new folder. Both operators are
aggregations or joins on the key, so they shuffle once on the key and the
aggregates combine map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_state(base: DataFrame, feed: DataFrame, key: str | Sequence[str],
                 time_col: str = "changed_at", columns: Sequence[str] | None = None) -> DataFrame:
    """Each key's latest state: its newest ``feed`` row by ``time_col``, else its ``base`` row.

    ``base`` rows rank below every feed row. Keys found in either input appear
    once. Runs as one ``max_by`` aggregate, so a key with many feed rows is
    reduced map-side before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else [c for c in base.columns if c not in keys]
    b = base.select(*keys, *cols, F.lit(0).alias("_src"), F.lit(None).cast("timestamp_ntz").alias("_t"))
    f = feed.select(*keys, *cols, F.lit(1).alias("_src"), F.col(time_col).cast("timestamp_ntz").alias("_t"))
    both = b.unionByName(f)
    order = F.struct("_src", "_t")
    state = F.struct(*[F.col(c) for c in cols])
    return (both.groupBy(*keys)
            .agg(F.max_by(state, order).alias("_s"))
            .select(*keys, *[F.col(f"_s.{c}").alias(c) for c in cols]))


def upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str],
           update_cols: Sequence[str]) -> DataFrame:
    """Type 1 upsert of ``source`` into ``target`` on ``keys``.

    A key in both takes every ``update_cols`` value from the source, NULLs
    included, and keeps its other columns; a key only in the target keeps its
    row; a key only in the source is inserted with the source's values for
    every column it has. No row is deleted. Both inputs must be unique on the
    key. Upserting the same source again returns the same rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    carried = [c for c in target.columns if c not in keys and c in source.columns]
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in target.columns if c not in keys],
                      F.lit(True).alias("_in_t"))
    s = source.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in carried], F.lit(True).alias("_in_s"))
    j = t.join(s, keys, "full")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in carried:
            out.append(F.when(F.col("_in_t"), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            out.append(F.col(f"_t_{c}").alias(c))
    return j.select(*out)
