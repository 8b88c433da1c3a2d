"""Gap-based episodes per key without one task per key.

An event continues its key's current episode when it starts at most ``gap``
after the previous event's end; otherwise it opens a new episode. Done with a
window per key, a key holding a third of all events would be sorted in one
task. Here the window runs per (key, bucket), a bucket being a time slice
such as a calendar day; bucket boundaries are stitched with a second window
over one summary row per (key, bucket), whose size is bounded by the number
of slices in the data (a few thousand days), however many events a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def episodes(events: DataFrame, key: str, event_id: str, start_us: str, end_us: str,
             gap_us: int, bucket: str) -> DataFrame:
    """Number episodes per key.

    ``events`` holds (key, event_id, start_us, end_us, bucket), where ``bucket``
    is an integer that never decreases in (start_us, event_id) order, such as
    the day of the start. Returns (event_id, key, episode_number, position,
    episode_size), all counted from 1.
    """
    order = [start_us, event_id]
    wb = Window.partitionBy(key, bucket).orderBy(*order)
    e = (events.withColumn("_i", F.row_number().over(wb))
         .withColumn("_prev_end", F.lag(end_us).over(wb)))
    last = F.struct(*[F.col(c) for c in order])
    summ = e.groupBy(key, bucket).agg(
        F.count("*").alias("_n"),
        F.max_by(end_us, last).alias("_last_end"))
    wk = Window.partitionBy(key).orderBy(bucket)
    summ = (summ.withColumn("_before", F.coalesce(F.sum("_n").over(wk.rowsBetween(Window.unboundedPreceding, -1)),
                                                  F.lit(0)))
            .withColumn("_carry_end", F.lag("_last_end").over(wk)))
    e = e.join(summ.select(key, bucket, "_before", "_carry_end"), [key, bucket])
    prev_end = F.when(F.col("_i") == 1, F.col("_carry_end")).otherwise(F.col("_prev_end"))
    e = e.withColumn("_new", prev_end.isNull() | (F.col(start_us) - prev_end > F.lit(gap_us)))
    e = (e.withColumn("_gi", F.col("_before") + F.col("_i"))
         .withColumn("_start_i", F.max(F.when(F.col("_new"), F.col("_gi"))).over(
             wb.rowsBetween(Window.unboundedPreceding, 0)))
         .withColumn("_new_in_b", F.sum(F.col("_new").cast("int")).over(
             wb.rowsBetween(Window.unboundedPreceding, 0))))
    # Carry the episode count and the last episode start across months.
    bsum = e.groupBy(key, bucket).agg(F.sum(F.col("_new").cast("int")).alias("_nb"),
                                      F.max(F.when(F.col("_new"), F.col("_gi"))).alias("_bmax_start"))
    bsum = (bsum.withColumn("_eps_before", F.coalesce(
                F.sum("_nb").over(wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_start_before", F.max("_bmax_start").over(wk.rowsBetween(Window.unboundedPreceding, -1))))
    e = e.join(bsum.select(key, bucket, "_eps_before", "_start_before"), [key, bucket])
    e = (e.withColumn("episode_number", (F.col("_eps_before") + F.col("_new_in_b")).cast("int"))
         .withColumn("position", (F.col("_gi") - F.coalesce("_start_i", "_start_before") + 1).cast("int")))
    sizes = e.groupBy(key, "episode_number").agg(F.count("*").cast("int").alias("episode_size"))
    return e.join(sizes, [key, "episode_number"]).select(event_id, key, "episode_number", "position",
                                                         "episode_size")
