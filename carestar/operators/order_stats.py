"""Exact order statistics per group without gathering a group into one task.

An exact median with ``percentile`` collects every value of a group in one
task, which fails when one group holds a third of the data. This operator
selects the k-th smallest value by radix refinement: values are mapped to
order-preserving non-negative integers, and each level counts the rows per
(group, digit), keeps only the digit whose bucket holds the k-th value and
recurses into it. Every level is an aggregate that combines map-side; the
only per-group windows run over at most ``2**bits`` digit counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, group: str, value: str, k_col: str, total_bits: int = 44,
                 bits: int = 11) -> DataFrame:
    """Per group, the ``k``-th smallest (1-based) of the non-negative long ``value``.

    ``df`` holds (group, value, k) with ``k`` the same on every row of a group
    and 1 <= k <= group size; values must lie in [0, 2**total_bits). Returns
    (group, value). A NULL group is a group of its own.
    """
    rows = df.select(F.col(group).alias("_g"), F.col(value).cast("long").alias("_v"), F.col(k_col).alias("_kk"))
    state = rows.groupBy("_g").agg(F.first("_kk").cast("long").alias("_k")) \
        .select(F.col("_g").alias("_sg"), F.lit(0).cast("long").alias("_prefix"), "_k")
    width = total_bits
    while width > 0:
        step = min(bits, width)
        shift = width - step
        cand = rows.join(state, rows["_g"].eqNullSafe(state["_sg"])
                         & (F.shiftright(rows["_v"], width) == state["_prefix"]))
        digit = F.shiftright(F.col("_v"), shift).bitwiseAND(F.lit((1 << step) - 1))
        counts = cand.groupBy("_sg", "_prefix", "_k", digit.alias("_d")).agg(F.count("*").alias("_n"))
        w = Window.partitionBy("_sg").orderBy("_d").rowsBetween(Window.unboundedPreceding, 0)
        counts = counts.withColumn("_cum", F.sum("_n").over(w))
        hit = counts.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_n") < F.col("_k")))
        state = hit.select("_sg", (F.shiftleft(F.col("_prefix"), step) + F.col("_d")).alias("_prefix"),
                           (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_k"))
        width = shift
    return state.select(F.col("_sg").alias(group), F.col("_prefix").alias(value))
