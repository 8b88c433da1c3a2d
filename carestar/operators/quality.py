"""Integrity checks that report violations instead of rejecting writes.

Parquet tables carry no constraints, so each declared rule becomes a job whose
output lists the offending values or rows. Every check aggregates before it
joins, so repeated values are combined map-side and a hot value never travels
as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` on two or more rows (rows counted as stored)."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).cast("string").alias("key_value"), "occurrences"))


def check_unique(tables: dict[str, DataFrame], keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Duplicate values of each declared (table, column) key; NULLs never clash."""
    return _union([duplicate_values(tables[t], t, c) for t, c in keys])


def missing_parents(child: DataFrame, column: str, parent_keys: list[DataFrame]) -> DataFrame:
    """(value, row_count) of non-NULL ``column`` values found in no parent key set.

    Values and parent keys are counted in one aggregate: a task holds one entry
    for each, where joins would hold every key set by itself and sort them all.
    """
    rows = child.select(column, F.lit(True).alias("_child"))
    for parent in parent_keys:
        rows = rows.union(parent.select(parent.columns[0], F.lit(False)))
    return (rows.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count_if("_child").alias("row_count"), F.count_if(~F.col("_child")).alias("_parents"))
            .where("_parents = 0").drop("_parents"))


def check_foreign_keys(tables: dict[str, DataFrame], constraints: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Orphaned foreign key values per declared (child, column, parent, parent column)."""
    parts = []
    for child, col, parent, pcol in constraints:
        m = missing_parents(tables[child], col, [tables[parent].select(pcol)])
        parts.append(m.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"),
                              F.col(col).cast("bigint").alias("missing_value"), "row_count"))
    return _union(parts)


def check_columns(tables: dict[str, DataFrame], not_null: dict[str, str],
                  max_lengths: dict[str, dict[str, int]]) -> DataFrame:
    """Violation counts per (table, column, rule), zero counts included; one scan per table."""
    parts = []
    for table in sorted(set(not_null) | set(max_lengths)):
        df = tables[table]
        rules = []
        if table in not_null:
            c = not_null[table]
            rules.append((c, "not_null", F.count_if(F.col(c).isNull())))
        for c, n in max_lengths.get(table, {}).items():
            rules.append((c, "max_length", F.count_if(F.length(F.col(c)) > n)))
        agg = df.agg(*[e.alias(f"_v{i}") for i, (_, _, e) in enumerate(rules)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"_v{i}").alias("violations"))
            for i, (c, r, _) in enumerate(rules)]))
        parts.append(agg.select(stacked.alias("_r")).select(F.lit(table).alias("table_name"), "_r.column_name",
                                                            "_r.rule", F.col("_r.violations").cast("bigint")
                                                            .alias("violations")))
    return _union(parts)


def check_scd2(dim: DataFrame, key: str, start: str = "effective_start_date", end: str = "effective_end_date",
               current: str = "is_current") -> DataFrame:
    """(key, problem) for keys without exactly one current version or with overlapping versions.

    Overlap is found without comparing pairs: ordered by start, a non-empty
    version overlaps an earlier one exactly when it starts before the latest
    end seen so far among earlier non-empty versions.
    """
    cur = (dim.groupBy(key).agg(F.count_if(F.col(current)).alias("_n"))
           .where(F.col("_n") != 1).select(key, F.lit("current_count").alias("problem")))
    nonempty = dim.where(F.col(start) < F.col(end))
    w = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    over = (nonempty.withColumn("_max_end", F.max(end).over(w))
            .where(F.col(start) < F.col("_max_end"))
            .select(key, F.lit("overlap").alias("problem")).distinct())
    return cur.unionByName(over)
