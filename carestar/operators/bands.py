"""Time-band joins on a shared key: "a visit of the same patient within N days after X".

A naive band self-join on patient compares every pair of a patient's visits,
which is quadratic for frequent visitors and lands a hot patient in one task.
These operators cut time into cells as long as the band. Whatever lies in the
band after X is in X's own cell or in the next one, so each X meets its visits
in an equi-join on (key, cell) with two copies of X, and adaptive skew handling
can split a hot cell. Bands of whole days use range frames over daily counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions import epoch_micros

_DAY_US = 24 * 3600 * 1_000_000


def _cell(micros: str, length: int) -> F.Column:
    """Start of the cell that holds a time, in whole microseconds."""
    return F.col(micros) - F.pmod(F.col(micros), F.lit(length))


def _met_cells(df: DataFrame, length: int) -> DataFrame:
    """Every row once for its own ``_cell`` and once for the next one, where ``_next`` is true."""
    both = F.array(*[F.struct((F.col("_cell") + F.lit(i * length)).alias("_cell"), F.lit(i == 1).alias("_next")) for i in (0, 1)])
    return df.withColumn("_met", F.explode(both)).drop("_cell").select("*", "_met.*").drop("_met")


def distinct_returns(index: DataFrame, visits: DataFrame, key: str, group: str,
                     end_col: str, start_col: str, visit_id: str, days: int = 30) -> DataFrame:
    """Distinct (``group``, ``visit_id``) where the visit starts in (end, end + ``days`` days].

    ``index`` holds (key, group, end_col) rows; ``visits`` holds (key, visit_id,
    start_col). Times are wall-clock timestamps compared to the microsecond.

    Only the earliest and latest end per (key, group, cell) matter: a visit in
    the same cell follows some end if it follows the earliest, and a visit in
    the next cell is near enough to some end if it is to the latest. So no visit
    is compared with more than two rows per group, however many ends its key has.
    """
    window = days * _DAY_US
    ends = (index.where(F.col(key).isNotNull() & F.col(end_col).isNotNull())
            .select(key, group, epoch_micros(end_col).alias("_x")).withColumn("_cell", _cell("_x", window))
            .groupBy(key, group, "_cell")
            .agg(F.min("_x").alias("_x_min"), F.max("_x").alias("_x_max")))
    v = (visits.where(F.col(key).isNotNull() & F.col(start_col).isNotNull())
         .select(key, visit_id, epoch_micros(start_col).alias("_t")).withColumn("_cell", _cell("_t", window)))
    hit = F.when(F.col("_next"), F.col("_t") <= F.col("_x_max") + F.lit(window)).otherwise(F.col("_x_min") < F.col("_t"))
    return _met_cells(ends, window).join(v, [key, "_cell"]).where(hit).select(group, visit_id).distinct()


def visits_ahead(index: DataFrame, visits: DataFrame, key: str, end_date_col: str,
                 start_date_col: str, days: int = 30) -> DataFrame:
    """(``_key``, ``_end``, ``_ahead``): visits dated in (end date, end date + ``days``], where there are any.

    Works on calendar dates. Visits are counted per (key, day) and stacked with
    the distinct end days; a range frame over the following ``days`` days adds up
    the counts. The window per key holds at most two rows per calendar day,
    however many visits the key has.
    """
    vdays = (visits.where(F.col(key).isNotNull() & F.col(start_date_col).isNotNull())
             .groupBy(F.col(key).alias("_key"), F.col(start_date_col).alias("_end")).agg(F.count("*").alias("_n")))
    edays = (index.where(F.col(key).isNotNull() & F.col(end_date_col).isNotNull())
             .select(F.col(key).alias("_key"), F.col(end_date_col).alias("_end")).distinct()
             .withColumn("_n", F.lit(None).cast("long")))
    w = Window.partitionBy("_key").orderBy(F.datediff("_end", F.lit("1970-01-01"))).rangeBetween(1, days)
    return (vdays.unionByName(edays).withColumn("_ahead", F.sum("_n").over(w))
            .where(F.col("_n").isNull() & (F.col("_ahead") > 0)).drop("_n"))


def has_return_by_date(index: DataFrame, visits: DataFrame, key: str, end_date_col: str,
                       start_date_col: str, days: int = 30) -> DataFrame:
    """``index`` rows whose key has a visit dated in (end date, end date + ``days``]."""
    served = visits_ahead(index, visits, key, end_date_col, start_date_col, days)
    return index.join(served, (index[key] == served["_key"]) & (index[end_date_col] == served["_end"]), "left_semi")


def returns_per_stay(stays: DataFrame, visits: DataFrame, key: str, stay_id: str, end_col: str,
                     visit_id: str, start_col: str, days: int = 30) -> DataFrame:
    """Per stay: distinct other visits of its key starting in (end, end + ``days`` days].

    Returns (stay_id, returns, first_return_at). Pairs are only formed inside
    two cells, never across a key's whole history.
    """
    window = days * _DAY_US
    s = (stays.where(F.col(key).isNotNull() & F.col(end_col).isNotNull())
         .select(stay_id, key, epoch_micros(end_col).alias("_x")).withColumn("_cell", _cell("_x", window)))
    v = (visits.where(F.col(key).isNotNull() & F.col(start_col).isNotNull())
         .select(F.col(visit_id).alias("_vid"), key, F.col(start_col).alias("_start"),
                 epoch_micros(start_col).alias("_t")).withColumn("_cell", _cell("_t", window)))
    pairs = (_met_cells(s, window).join(v, [key, "_cell"])
             .where((F.col("_t") > F.col("_x")) & (F.col("_t") <= F.col("_x") + F.lit(window))
                    & (F.col("_vid") != F.col(stay_id))))
    found = pairs.groupBy(stay_id).agg(F.countDistinct("_vid").alias("returns"),
                                       F.min("_start").alias("first_return_at"))
    base = stays.select(stay_id).distinct()
    return (base.join(found, stay_id, "left")
            .select(stay_id, F.coalesce("returns", F.lit(0)).cast("bigint").alias("returns"),
                    "first_return_at"))
