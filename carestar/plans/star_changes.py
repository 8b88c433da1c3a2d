"""What a load changed: two committed states of the star compared by natural keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.changes import with_change
from carestar.plans import warehouse as W

# Type 2 dimensions: natural key of a version, attributes and surrogate key. Its end is no attribute.
VERSIONED = {"dim_patient": ("patient_id", [*W.PATIENT_COLS, "age", "age_group"], "patient_key"),
             "dim_provider": ("provider_id", W.PROVIDER_TRACKED, "provider_key")}
BRIDGES = {"diagnoses": ("bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key", "diagnosis_id"),
           "procedures": ("bridge_encounter_procedures", "dim_procedure", "procedure_key", "procedure_id")}
BRIDGE_VALUES = {"diagnosis_sequence": "int", "is_primary_diagnosis": "boolean", "procedure_date_key": "int"}


def natural_bridge(star: dict[str, DataFrame], bridge: str) -> DataFrame:
    """A bridge as (encounter_id, code_id) pairs with the values of both bridges, NULL where this one has no such column."""
    table, dim, key, natural = BRIDGES[bridge]
    codes = F.broadcast(star[dim].where(F.col(key) != 0).select(key, F.col(natural).alias("code_id")))
    rows = star[table].join(codes, key).join(star["fact_encounters"].select("encounter_key", "encounter_id"), "encounter_key")
    return rows.select("encounter_id", "code_id", *[(F.col(c) if c in rows.columns else F.lit(None).cast(t)).alias(c) for c, t in BRIDGE_VALUES.items()])


def bridge_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Every row of both bridges in ``new`` by natural ids, and whether it was added, updated or kept since ``old``."""
    parts = [with_change(natural_bridge(old, b), natural_bridge(new, b), ["encounter_id", "code_id"], ["diagnosis_sequence", "procedure_date_key"], "kept")
             .select(F.lit(b).alias("bridge"), "encounter_id", "code_id", *BRIDGE_VALUES, "change") for b in BRIDGES]
    return reduce(DataFrame.union, parts)


def _comparable(star: dict[str, DataFrame], table: str) -> tuple[DataFrame, list[str], list[str]]:
    """Rows of a table without its Unknown member, the columns that identify them, and those that may change."""
    if table in W.TYPE1:
        _, natural, attributes, key = W.TYPE1[table]
        return star[table].where(F.col(key) != 0), [natural], attributes
    if table in VERSIONED:
        natural, attributes, key = VERSIONED[table]
        return star[table].where(F.col(key) != 0), [natural, "effective_start_date"], attributes
    if table == "dim_date":
        return star[table], ["date_key"], [c for c in star[table].columns if c != "date_key"]
    if table == "dim_encounter_type":
        return star[table].where("encounter_type_key <> 0"), ["encounter_type_code"], ["encounter_type_description"]
    if table == "fact_encounters":
        return star[table], ["encounter_id"], W.FACT_MEASURES
    bridge = next(b for b, (name, *_) in BRIDGES.items() if name == table)
    return natural_bridge(star, bridge), ["encounter_id", "code_id"], ["diagnosis_sequence", "procedure_date_key"]


def star_changes(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows_added, rows_closed, rows_updated) from one state of the star to another.

    Rows are matched by natural keys, versions also by their start, never by
    surrogate keys. Closed are versions that were current and no longer are.
    """
    parts = []
    for table in W.STAR_TABLES:
        (before, keys, values), (after, *_) = _comparable(old, table), _comparable(new, table)
        counts = with_change(before, after, keys, values).agg(F.count_if(F.col("change") == "added").alias("rows_added"),
                                                              F.count_if(F.col("change") == "updated").alias("rows_updated"))
        closed = F.lit(0).cast("long")
        if table in VERSIONED:
            current = after.where("is_current").select(*keys)
            counts = counts.crossJoin(before.where("is_current").join(current, keys, "left_anti").agg(F.count("*").alias("_closed")))
            closed = F.col("_closed")
        parts.append(counts.select(F.lit(table).alias("table_name"), "rows_added", closed.alias("rows_closed"), "rows_updated"))
    return reduce(DataFrame.union, parts)
