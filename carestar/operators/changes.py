"""Differences between two full extracts of a table that keeps no update date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_digests(tables: list[DataFrame], key: str) -> DataFrame:
    """(key, digest) for every non-NULL key: a number that changes when a row of the key is added, removed or altered in any table.

    Sums of row hashes combine map-side and don't depend on the order of rows or columns. A row that comes a second time changes the digest as well.
    Hashes have 40 bits, so that eight million rows of one key add up within 64.
    """
    rows = [t.select(key, F.shiftrightunsigned(F.xxhash64(F.lit(i), *sorted(t.columns), *[F.col(c).isNull() for c in sorted(t.columns)]), 24).alias("_h"))
            for i, t in enumerate(tables)]
    return reduce(DataFrame.union, rows).where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("_h").alias("digest"))


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Keys whose digests differ between two extracts, or that only one of them has."""
    both = old.select(key, F.col("digest").alias("_old")).join(new, key, "full")
    return both.where(~F.col("_old").eqNullSafe(F.col("digest"))).select(key)


def compare_extracts(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """(row_id, change, changed_columns) for every key whose row differs between two extracts.

    ``change`` is 'inserted', 'deleted' or 'updated'; ``changed_columns`` names
    the differing columns of an updated row, in the order of ``old``. NULL
    equals NULL and differs from any value. Repeated rows count once; a key must
    not have two different rows in one extract.
    """
    values = [c for c in old.columns if c != key]
    sides = [df.dropDuplicates([key]).select(key, F.struct(*values).alias(side)) for df, side in ((old, "_old"), (new, "_new"))]
    differ = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted")
              .when(F.size(differ) > 0, "updated"))
    return (sides[0].join(sides[1], key, "full").select(F.col(key).alias("row_id"), change.alias("change"), differ.alias("_differ"))
            .where("change is not null")
            .select("row_id", "change", F.when(F.col("change") == "updated", F.col("_differ")).alias("changed_columns")))


def with_change(old: DataFrame, new: DataFrame, keys: list[str], values: list[str], same: str = "unchanged") -> DataFrame:
    """The rows of ``new`` with ``change``: 'added' if ``old`` lacks the key, 'updated' if any of ``values`` differs, else ``same``.

    NULL equals NULL. Keys must be unique and not NULL on both sides.
    """
    before = old.select(*keys, F.struct(*values).alias("_old"))
    changed = F.when(F.col("_old").isNull(), "added").when(~F.col("_old").eqNullSafe(F.struct(*values)), "updated").otherwise(same)
    return new.join(before, keys, "left").withColumn("change", changed).drop("_old")
