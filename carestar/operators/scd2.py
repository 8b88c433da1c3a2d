"""Type 2 (versioned) dimensions: replay, merge and point-in-time reads.

A version is valid on ``effective_start_date <= d < effective_end_date``; a
key's versions tile time from :data:`BEGINNING_OF_TIME` to
:data:`END_OF_TIME`, so on a change day the new version wins.
Tracked attributes are compared column by column with NULL-safe equality, so
a change to or from NULL opens a version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import BEGINNING_OF_TIME, END_OF_TIME

START, END, CURRENT = "effective_start_date", "effective_end_date", "is_current"


def same_values(cols: Sequence[str], left: Callable[[str], Column], right: Callable[[str], Column]) -> Column:
    """NULL-safe equality of several columns; never NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left(c).eqNullSafe(right(c))
    return cond


def daily_last(feed: DataFrame, key: str, time_col: str, columns: Sequence[str]) -> DataFrame:
    """Each key's last feed row of each calendar day, with ``state_date``.

    A ``max_by`` aggregate, so repeats and several edits of one day are
    combined map-side; the per-key history that follows has at most one row
    per day, which bounds any later per-key window.
    """
    state = F.struct(*[F.col(c) for c in columns])
    return (feed.where(F.col(time_col).isNotNull())
            .groupBy(key, F.to_date(time_col).alias("state_date"))
            .agg(F.max_by(state, F.col(time_col)).alias("_s"))
            .select(key, "state_date", *[F.col(f"_s.{c}").alias(c) for c in columns]))


def replay_history(initial: DataFrame, feed: DataFrame, key: str, columns: Sequence[str],
                   tracked: Sequence[str], initial_as_of: dt.date, time_col: str = "changed_at",
                   derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Versions of each key from an initial snapshot followed by a change feed.

    The snapshot is the state on ``initial_as_of``; then each day's last feed
    row per key is applied in date order. A state whose ``tracked`` values
    differ from the previous state opens a version starting that day and ends
    the previous one that day. A key's first version starts at the beginning of
    time; its last is current and ends at the end of time. ``derive`` adds
    columns computed from each version's opening state, which carries
    ``state_date``.
    """
    cols = list(columns)
    init = initial.select(key, *cols).dropDuplicates([key]) \
        .withColumn("state_date", F.lit(initial_as_of)).withColumn("_prio", F.lit(0))
    upd = daily_last(feed, key, time_col, cols).withColumn("_prio", F.lit(1))
    states = init.unionByName(upd.select(key, *cols, "state_date", "_prio"))
    w = Window.partitionBy(key).orderBy("state_date", "_prio")
    changed = ~same_values(tracked, F.col, lambda c: F.lag(c).over(w))
    opened = (states.withColumn("_first", F.row_number().over(w) == 1)
              .withColumn("_open", F.col("_first") | changed)
              .where("_open"))
    if derive is not None:
        opened = derive(opened)
    wv = Window.partitionBy(key).orderBy("state_date", "_prio")
    nxt = F.lead("state_date").over(wv)
    return (opened
            .withColumn(START, F.when(F.col("_first"), F.lit(BEGINNING_OF_TIME)).otherwise(F.col("state_date")))
            .withColumn(END, F.coalesce(nxt, F.lit(END_OF_TIME)))
            .withColumn(CURRENT, nxt.isNull())
            .drop("_prio", "_first", "_open", "state_date"))


def single_version(snapshot: DataFrame, key: str, columns: Sequence[str], as_of: dt.date,
                   derive: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """First load of a type 2 dimension: one open version per key from a snapshot."""
    rows = snapshot.select(key, *columns).dropDuplicates([key]).withColumn("state_date", F.lit(as_of))
    if derive is not None:
        rows = derive(rows)
    return (rows.withColumn(START, F.lit(BEGINNING_OF_TIME)).withColumn(END, F.lit(END_OF_TIME))
            .withColumn(CURRENT, F.lit(True)).drop("state_date"))


def scd2_expire(dim: DataFrame, snapshot: DataFrame, key: str, tracked: Sequence[str],
                as_of: dt.date) -> DataFrame:
    """Close current versions whose tracked values differ in ``snapshot``: end on ``as_of``, not current.

    Comparison is NULL-safe. Versions that started after ``as_of`` are left
    alone, so an out-of-order load never closes a newer version.
    """
    cur = dim.where(F.col(CURRENT)).select(key, *[F.col(c).alias(f"_c_{c}") for c in tracked],
                                             F.col(START).alias("_c_start"))
    snap = snapshot.select(key, *tracked).dropDuplicates([key])
    changed = (snap.join(cur, key)
               .where(~same_values(tracked, F.col, lambda c: F.col(f"_c_{c}")) & (F.col("_c_start") <= F.lit(as_of)))
               .select(key, F.lit(True).alias("_close")))
    return (dim.join(changed, key, "left")
            .withColumn(END, F.when(F.col(CURRENT) & F.col("_close").isNotNull(), F.lit(as_of)).otherwise(F.col(END)))
            .withColumn(CURRENT, F.col(CURRENT) & F.col("_close").isNull())
            .drop("_close"))


def scd2_merge(dim: DataFrame, snapshot: DataFrame, key: str, columns: Sequence[str],
               tracked: Sequence[str], as_of: dt.date, key_col: str,
               derive: Callable[[DataFrame], DataFrame] | None = None,
               initial_start: dt.date = BEGINNING_OF_TIME) -> DataFrame:
    """Merge a full snapshot into a type 2 dimension at ``as_of``.

    Current versions whose tracked values differ are closed on ``as_of`` and a
    new current version opens on ``as_of``; keys new to the dimension get one
    version starting at ``initial_start``; unchanged keys and keys absent from
    the snapshot keep their rows. New versions get new surrogate keys above the
    largest existing one. Merging the same snapshot again changes nothing.
    """
    from carestar.operators.keys import assign_keys

    cols = list(columns)
    snap = snapshot.select(key, *cols).dropDuplicates([key])
    cur = dim.where(F.col(CURRENT)).select(key, *[F.col(c).alias(f"_c_{c}") for c in tracked],
                                             F.col(START).alias("_c_start"))
    j = snap.join(cur, key, "left")
    differs = F.col("_c_start").isNotNull() & ~same_values(tracked, F.col, lambda c: F.col(f"_c_{c}")) \
        & (F.col("_c_start") <= F.lit(as_of))
    is_new = F.col("_c_start").isNull()
    opened = j.where(differs | is_new).withColumn("_is_new", is_new)
    opened = opened.withColumn("state_date", F.lit(as_of))
    if derive is not None:
        opened = derive(opened)
    new_versions = (opened
                    .withColumn(START, F.when(F.col("_is_new"), F.lit(initial_start)).otherwise(F.lit(as_of)))
                    .withColumn(END, F.lit(END_OF_TIME)).withColumn(CURRENT, F.lit(True))
                    .drop("state_date", "_is_new", "_c_start", *[f"_c_{c}" for c in tracked]))
    kept = scd2_expire(dim, snap, key, tracked, as_of)
    keys = assign_keys(new_versions.select(key, START), dim.select(key, START, key_col), [key, START], key_col)
    added = new_versions.join(keys, [key, START])
    return kept.unionByName(added.select(*kept.columns))


def as_of_versions(dim: DataFrame, on: dt.date | Column) -> DataFrame:
    """The version of each key valid on a date."""
    d = on if isinstance(on, Column) else F.lit(on)
    return dim.where((F.col(START) <= d) & (d < F.col(END)))


def point_in_time(rows: DataFrame, versions: DataFrame, key: str, event_date: Column | str,
                  take: Sequence[str], how: str = "left") -> DataFrame:
    """Attach to each row the ``take`` columns of its key's version valid at ``event_date``.

    An equi-join on the key with the validity range as a residual filter, so
    the planner hashes or sorts on the key only. Versions per key are bounded
    by the number of change days, so even a very frequent key meets few
    candidates; adaptive skew handling splits the row side of a hot key.
    """
    ev = F.col(event_date) if isinstance(event_date, str) else event_date
    left = rows.withColumn("_ev", F.to_date(ev))
    v = versions.select(F.col(key).alias("_vk"), F.col(START).alias("_vs"), F.col(END).alias("_ve"), *take)
    cond = (left[key] == v["_vk"]) & (v["_vs"] <= left["_ev"]) & (left["_ev"] < v["_ve"])
    return left.join(v, cond, how).drop("_vk", "_vs", "_ve", "_ev")
