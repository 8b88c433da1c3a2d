"""Stable surrogate keys without a global sort.

``monotonically_increasing_id`` depends on partitioning and a global
``row_number`` runs in one task. Instead each natural key is hashed into one of
a fixed number of buckets, rows are numbered inside their bucket in natural-key
order, and each bucket is offset by the running total of the bucket sizes
before it. Only the bucket-size table (one row per bucket) is combined in a
single task. The keys are contiguous, start after the largest existing key,
and depend only on the set of natural keys, not on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets of the key numbering. The numbering window sorts one bucket at a
# time, so a task sorts about rows/buckets rows (15 million for 10**12 new
# keys); the offset table holds one row per bucket (1 MB), a fixed bound.
DEFAULT_BUCKETS = 1 << 16


def number_rows(df: DataFrame, natural_key: Sequence[str], start: int | F.Column = 0,
                out: str = "_seq", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out`` = start + 1, start + 2, ... over the distinct rows of ``df``.

    ``df`` must be unique on ``natural_key``. The numbering is a pure function
    of the set of keys and ``buckets``.
    """
    nk = list(natural_key)
    b = df.withColumn("_b", F.pmod(F.xxhash64(*nk), F.lit(buckets)).cast("int"))
    within = b.withColumn("_r", F.row_number().over(Window.partitionBy("_b").orderBy(*nk)))
    # A bucket's last number is its size. Read from there, both sides share one shuffle.
    sizes = within.groupBy("_b").agg(F.max("_r").cast("bigint").alias("_n"))
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    # The offset table has at most ``buckets`` rows, a fixed bound.
    return (within.join(F.broadcast(offsets), "_b")
            .withColumn(out, (start_col + F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_b", "_r", "_off"))


def assign_keys(rows: DataFrame, existing: DataFrame | None, natural_key: Sequence[str] | str,
                key_col: str, buckets: int = DEFAULT_BUCKETS, floor: F.Column | None = None) -> DataFrame:
    """Natural key → surrogate key for every key of ``rows`` and ``existing``.

    Keys already in ``existing`` (columns ``natural_key`` and ``key_col``) keep
    their value; keys new to it get distinct values above its largest key. Key 0
    is never assigned; it is reserved for the Unknown member. ``floor`` (a
    scalar column) raises the starting point when ``existing`` is only part of
    the keyed table, so new keys stay above every key already in use.
    """
    nk = [natural_key] if isinstance(natural_key, str) else list(natural_key)
    new = rows.select(*nk).distinct()
    if existing is None:
        return number_rows(new, nk, 0, key_col, buckets)
    old = existing.select(*nk, key_col).where(F.col(key_col) != 0)
    fresh = new.join(old.select(*nk), nk, "left_anti")
    top = old.select(F.coalesce(F.max(key_col), F.lit(0))).scalar()
    if floor is not None:
        top = F.greatest(top, F.coalesce(floor, F.lit(0)))
    return old.unionByName(number_rows(fresh, nk, top, key_col, buckets))


def rank_by(df: DataFrame, col: str, out: str = "_rank", buckets: int = 256,
            relative_error: float = 0.001) -> DataFrame:
    """Exact 1-based rank of each row by a numeric ``col`` (unique values), without a global sort.

    Approximate quantiles give ``buckets`` value ranges (a fixed-size list on
    the driver); rows are numbered inside their range and offset by the sizes
    of the ranges below, exactly as a distributed sort would.
    """
    probs = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(df.approxQuantile(col, probs, relative_error)))
    bound = F.array(*[F.lit(s) for s in splits]) if splits else F.array().cast("array<double>")
    b = df.withColumn("_rb", F.size(F.filter(bound, lambda s: s <= F.col(col).cast("double"))))
    within = b.withColumn("_r", F.row_number().over(Window.partitionBy("_rb").orderBy(col)))
    sizes = b.groupBy("_rb").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_rb", (F.sum("_n").over(Window.orderBy("_rb")) - F.col("_n")).alias("_off"))
    return (within.join(F.broadcast(offsets), "_rb")
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("bigint")).drop("_rb", "_r", "_off"))
