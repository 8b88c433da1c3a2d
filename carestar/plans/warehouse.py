"""The clinical star: dimensions, the encounter fact and two bridges.

Builders are pure DataFrame functions of the source tables and, for later
loads, of the previous star. :func:`load_warehouse` writes the tiers in order
(dimensions, fact, bridges), re-reading each tier from storage so its keys are
computed once and lineage stays short.

Every dimension except dates holds an Unknown member with surrogate key 0;
failed lookups on the fact resolve to it instead of dropping the encounter.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions import (UNKNOWN, age_group, completed_years, date_key, display_name,
                                is_weekend, month_name)
from carestar.operators.keys import assign_keys, number_rows
from carestar.operators.lookup import lookup_keys
from carestar.operators.merge import latest_state, upsert
from carestar.operators.scd2 import point_in_time, replay_history, scd2_merge, single_version
from carestar.plans.common import encounters
from carestar.sources.store import MONTH
from carestar.sources.tables import distinct_rows

REGISTRY_AS_OF = dt.date(2020, 1, 1)
DEFAULT_AS_OF = dt.date(2026, 1, 1)

PATIENT_COLS = ["first_name", "last_name", "gender", "date_of_birth", "mrn"]
PATIENT_TRACKED = ["first_name", "last_name", "gender", "mrn"]
PROVIDER_TRACKED = ["provider_name", "credential"]

# Type 1 dimensions: table, natural key, attributes, surrogate key column.
TYPE1 = {
    "dim_specialty": ("specialties", "specialty_id", ["specialty_name", "specialty_code"], "specialty_key"),
    "dim_department": ("departments", "department_id", ["department_name", "floor", "capacity"],
                       "department_key"),
    "dim_diagnosis": ("diagnoses", "diagnosis_id", ["icd10_code", "icd10_description"], "diagnosis_key"),
    "dim_procedure": ("procedures", "procedure_id", ["cpt_code", "cpt_description"], "procedure_key"),
}

DIMENSIONS = ["dim_date", "dim_specialty", "dim_department", "dim_encounter_type", "dim_diagnosis",
              "dim_procedure", "dim_patient", "dim_provider"]
STAR_TABLES = DIMENSIONS + ["fact_encounters", "bridge_encounter_diagnoses",
                            "bridge_encounter_procedures"]


# Type 1 dimensions

def type1_dimension(rows: DataFrame, natural_key: str, attrs: list[str], key_col: str,
                    existing: DataFrame | None = None) -> DataFrame:
    """Upsert ``rows`` into a type 1 dimension, keeping every existing key.

    Matched natural keys take the new attributes, NULLs included; new ones get
    new keys above the largest; keys absent from ``rows`` stay. The Unknown row
    (key 0) of ``existing`` is left out; :func:`with_unknown` adds it.
    """
    src = rows.select(natural_key, *attrs).dropDuplicates([natural_key])
    if existing is None:
        merged = src
        keys = assign_keys(src, None, natural_key, key_col)
    else:
        old = existing.where(F.col(key_col) != 0)
        merged = upsert(old.select(natural_key, *attrs), src, natural_key, attrs)
        keys = assign_keys(merged, old, natural_key, key_col)
    return merged.join(keys, natural_key).select(key_col, natural_key, *attrs)


def build_type1(src: dict[str, DataFrame], name: str, existing: DataFrame | None = None) -> DataFrame:
    table, nk, attrs, key = TYPE1[name]
    return type1_dimension(src[table], nk, attrs, key, existing)


def build_dim_encounter_type(src: dict[str, DataFrame], existing: DataFrame | None = None) -> DataFrame:
    """One row per distinct non-NULL encounter type; description is the type plus ' Encounter'."""
    types = (src["encounters"].where(F.col("encounter_type").isNotNull())
             .select(F.col("encounter_type").alias("encounter_type_code")).distinct()
             .withColumn("encounter_type_description",
                         F.concat("encounter_type_code", F.lit(" Encounter"))))
    return type1_dimension(types, "encounter_type_code", ["encounter_type_description"],
                           "encounter_type_key", existing)


def build_dim_date(src: dict[str, DataFrame], existing: DataFrame | None = None) -> DataFrame:
    """Every calendar date observed as an admission, discharge, procedure or claim date.

    Dates are taken from all rows, orphans and dirty ones included; gaps stay
    gaps. A date row never changes, so later loads only add dates.
    """
    enc = src["encounters"]
    observed = (enc.select(F.to_date("encounter_date").alias("calendar_date"))
                .union(enc.select(F.to_date("discharge_date")))
                .union(src["encounter_procedures"].select(F.col("procedure_date")))
                .union(src["billing"].select(F.col("claim_date"))))
    dates = observed.where(F.col("calendar_date").isNotNull()).distinct()
    if existing is not None:
        dates = dates.union(existing.where(F.col("date_key") != 0).select("calendar_date")).distinct()
    return dates.select(
        date_key("calendar_date").alias("date_key"),
        "calendar_date",
        F.dayofmonth("calendar_date").cast("tinyint").alias("day_of_month"),
        F.month("calendar_date").cast("tinyint").alias("month"),
        month_name("calendar_date").alias("month_name"),
        F.quarter("calendar_date").cast("tinyint").alias("quarter"),
        F.year("calendar_date").cast("smallint").alias("year"),
        is_weekend("calendar_date").alias("is_weekend"))


# Type 2 dimensions

def _patient_derive(df: DataFrame) -> DataFrame:
    age = completed_years("date_of_birth", "state_date")
    return df.withColumn("age", age).withColumn("age_group", age_group(age))


PATIENT_DIM_COLS = ["patient_key", "patient_id", "first_name", "last_name", "gender", "date_of_birth",
                    "age", "age_group", "mrn", "effective_start_date", "effective_end_date", "is_current"]
PROVIDER_DIM_COLS = ["provider_key", "provider_id", "provider_name", "credential",
                     "effective_start_date", "effective_end_date", "is_current"]


def _with_version_keys(versions: DataFrame, key: str, key_col: str, cols: list[str]) -> DataFrame:
    # A key has one version a day, so its versions can be numbered as they are.
    return number_rows(versions.where(F.col(key).isNotNull()), [key, "effective_start_date"], 0, key_col).select(*cols)


def build_dim_patient(src: dict[str, DataFrame], as_of: dt.date = REGISTRY_AS_OF) -> DataFrame:
    """Single-load patient dimension from the registry alone, age frozen at ``as_of``."""
    v = single_version(src["patients"], "patient_id", PATIENT_COLS, as_of, _patient_derive)
    return _with_version_keys(v, "patient_id", "patient_key", PATIENT_DIM_COLS)


def replay_patient_versions(registry: DataFrame, feed: DataFrame) -> DataFrame:
    """Patient versions (without surrogate keys) from a registry snapshot and change-feed rows."""
    return replay_history(registry, feed, "patient_id", PATIENT_COLS, PATIENT_TRACKED, REGISTRY_AS_OF,
                          derive=_patient_derive)


def build_patient_history(src: dict[str, DataFrame]) -> DataFrame:
    """Patient versions replayed from the registry (as of 2020-01-01) and its change feed."""
    v = replay_patient_versions(src["patients"], src["patient_updates"])
    return _with_version_keys(v, "patient_id", "patient_key", PATIENT_DIM_COLS)


def _provider_states(df: DataFrame, with_time: bool) -> DataFrame:
    cols = ["provider_id", display_name("first_name", "last_name").alias("provider_name"), "credential"]
    return df.select(*cols, *(["changed_at"] if with_time else []))


def build_dim_provider(src: dict[str, DataFrame], as_of: dt.date = REGISTRY_AS_OF) -> DataFrame:
    """Single-load provider dimension from the provider table alone."""
    v = single_version(_provider_states(src["providers"], False), "provider_id", PROVIDER_TRACKED, as_of)
    return _with_version_keys(v, "provider_id", "provider_key", PROVIDER_DIM_COLS)


def replay_provider_versions(providers: DataFrame, feed: DataFrame) -> DataFrame:
    """Provider versions (without surrogate keys) from a provider table and change-feed rows."""
    return replay_history(_provider_states(providers, False), _provider_states(feed, True),
                          "provider_id", PROVIDER_TRACKED, PROVIDER_TRACKED, REGISTRY_AS_OF)


def build_provider_history(src: dict[str, DataFrame]) -> DataFrame:
    """Provider versions replayed from the provider table and its change feed.

    Only the display name and credential are tracked; specialty and department
    moves alone open no version.
    """
    v = replay_provider_versions(src["providers"], src["provider_updates"])
    return _with_version_keys(v, "provider_id", "provider_key", PROVIDER_DIM_COLS)


def replace_versions(dim: DataFrame, versions: DataFrame, key: str, key_col: str) -> DataFrame:
    """``dim`` with all versions of the keys in ``versions`` replaced by these.

    A version that starts on the same day as before keeps its surrogate key;
    the others get keys above the largest one in use.
    """
    old = dim.where(F.col(key_col) != 0)
    identity = [key, "effective_start_date"]
    keys = assign_keys(versions, old, identity, key_col)
    kept = old.join(versions.select(key).distinct(), key, "left_anti")
    return kept.select(dim.columns).unionByName(versions.join(keys, identity).select(dim.columns))


def merge_patient_snapshot(dim: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Type 2 merge of a patient snapshot into an existing patient dimension."""
    return scd2_merge(dim, snapshot, "patient_id", PATIENT_COLS, PATIENT_TRACKED, as_of,
                      "patient_key", derive=_patient_derive).select(*PATIENT_DIM_COLS)


def merge_provider_snapshot(dim: DataFrame, snapshot: DataFrame, as_of: dt.date) -> DataFrame:
    """Type 2 merge of a provider snapshot (raw provider columns) into the provider dimension."""
    return scd2_merge(dim, _provider_states(snapshot, False), "provider_id", PROVIDER_TRACKED,
                      PROVIDER_TRACKED, as_of, "provider_key").select(*PROVIDER_DIM_COLS)


def latest_patients(src: dict[str, DataFrame]) -> DataFrame:
    """Every patient's latest state: newest fed row, else its registry row."""
    return latest_state(src["patients"], src["patient_updates"], "patient_id", columns=PATIENT_COLS)


def latest_providers(src: dict[str, DataFrame]) -> DataFrame:
    """Every provider's latest state: newest fed row, else its provider row."""
    return latest_state(src["providers"], src["provider_updates"], "provider_id",
                        columns=["first_name", "last_name", "credential", "specialty_id", "department_id"])


# Unknown members

def unknown_row(dim: DataFrame, key_col: str) -> DataFrame:
    """The Unknown member of a dimension: key 0, text attributes 'Unknown', others NULL."""
    spark = dim.sparkSession
    vals = []
    for f in dim.schema.fields:
        if f.name == key_col:
            vals.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif f.name == "is_current":
            vals.append(F.lit(True).alias(f.name))
        elif f.name == "effective_start_date":
            vals.append(F.lit(dt.date(1900, 1, 1)).alias(f.name))
        elif f.name == "effective_end_date":
            vals.append(F.lit(dt.date(9999, 12, 31)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            vals.append(F.lit(UNKNOWN).alias(f.name))
        else:
            vals.append(F.lit(None).cast(f.dataType).alias(f.name))
    return spark.range(1).select(*vals)


def with_unknown(dim: DataFrame, key_col: str) -> DataFrame:
    """``dim`` plus its Unknown member, exactly once."""
    return dim.where(F.col(key_col) != 0).unionByName(unknown_row(dim, key_col))


# Fact and bridges

FACT_KEYS = {"dim_patient": "patient_key", "dim_provider": "provider_key", "dim_specialty": "specialty_key",
             "dim_department": "department_key", "dim_encounter_type": "encounter_type_key"}


def encounter_measures(src: dict[str, DataFrame]) -> DataFrame:
    """Per encounter id: distinct diagnosis and procedure counts and billed totals.

    The rows of all three child tables are put below each other, never joined, so
    one child never multiplies another (the classic fan-out that inflates
    revenue). One shuffle brings an encounter's rows together; there each
    diagnosis, procedure and claim counts once.
    """
    children = [("encounter_diagnoses", "diagnosis_id"), ("encounter_procedures", "procedure_id"), ("billing", "billing_id")]
    amounts = ["allowed_amount", "claim_amount"]
    types = {f.name: f.dataType for f in src["billing"].schema}
    rows = [src[t].select("encounter_id", F.lit(i).alias("_child"), F.col(key).alias("_id"),
                          *[(F.col(c) if t == "billing" else F.lit(None).cast(types[c])).alias(c) for c in amounts])
            for i, (t, key) in enumerate(children)]
    once = (reduce(DataFrame.union, rows).where("encounter_id is not null").repartition("encounter_id")
            .groupBy("encounter_id", "_child", "_id").agg(*[F.max(c).alias(c) for c in amounts]))
    known = F.col("_id").isNotNull()
    return once.groupBy("encounter_id").agg(
        F.count_if((F.col("_child") == 0) & known).cast("int").alias("diagnosis_count"),
        F.count_if((F.col("_child") == 1) & known).cast("int").alias("procedure_count"),
        F.sum("allowed_amount").alias("_allowed"), F.sum("claim_amount").alias("_claimed"))


def with_dimension_keys(e: DataFrame, src: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Encounters with the surrogate keys that the given dimensions hold for them, 0 where a lookup fails.

    Patient and provider keys are the versions valid at the admission date;
    specialty comes from the provider's latest state. Only dimensions in
    ``dims`` are looked up.
    """
    for dim, key, natural in [("dim_patient", "patient_key", "patient_id"), ("dim_provider", "provider_key", "provider_id")]:
        if dim in dims:
            e = point_in_time(e, dims[dim].where(F.col(key) != 0), natural, "encounter_date", [key])
            e = e.withColumn(key, F.coalesce(key, F.lit(0)).cast("bigint"))
    if "dim_specialty" in dims:
        spec = latest_providers(src).select("provider_id", F.col("specialty_id").alias("_spec_id"))
        e = lookup_keys(e.join(spec, "provider_id", "left"), dims["dim_specialty"], "_spec_id", "specialty_id", "specialty_key")
    if "dim_department" in dims:
        e = lookup_keys(e, dims["dim_department"], "department_id", "department_id", "department_key")
    if "dim_encounter_type" in dims:
        e = lookup_keys(e, dims["dim_encounter_type"], "encounter_type", "encounter_type_code", "encounter_type_key")
    return e


def fact_rows(src: dict[str, DataFrame], dims: dict[str, DataFrame], on_missing: str = "unknown",
              keys: DataFrame | None = None) -> DataFrame:
    """The encounter fact keyed by ``encounter_id``, with the surrogate ``encounter_key`` where ``keys`` has them.

    Keys are those of :func:`with_dimension_keys`. With ``on_missing`` "unknown" any failed lookup gives key 0; with "drop" an encounter whose
    patient, provider, specialty, department or type cannot be resolved is
    left out, as a chain of inner joins would do.
    """
    enc = encounters(src)
    e = enc.select("encounter_id", "patient_id", "provider_id", "encounter_type", "encounter_date",
                   "discharge_date", "department_id")
    # What is joined by encounter comes first, while the rows are still partitioned by it.
    if keys is not None:
        e = e.join(keys, "encounter_id")
    e = e.join(encounter_measures(src), "encounter_id", "left")
    e = with_dimension_keys(e, src, dims)
    if on_missing == "drop":
        e = e.where(" and ".join(f"{key} <> 0" for key in FACT_KEYS.values()))
    zero = F.lit(0).cast("decimal(12,2)")
    return e.select(
        *(["encounter_key"] if keys is not None else []), "encounter_id",
        date_key("encounter_date").alias("date_key"),
        date_key("discharge_date").alias("discharge_date_key"),
        *FACT_KEYS.values(),
        F.coalesce("diagnosis_count", F.lit(0)).cast("int").alias("diagnosis_count"),
        F.coalesce("procedure_count", F.lit(0)).cast("int").alias("procedure_count"),
        F.coalesce(F.col("_allowed").cast("decimal(12,2)"), zero).alias("total_allowed_amount"),
        F.coalesce(F.col("_claimed").cast("decimal(12,2)"), zero).alias("total_claim_amount"),
        F.datediff(F.to_date("discharge_date"), F.to_date("encounter_date")).alias("length_of_stay_days"),
        F.coalesce(F.col("encounter_type") == "Inpatient", F.lit(False)).alias("is_readmission_candidate"))


FACT_COLS = ["encounter_key", "encounter_id", "date_key", "discharge_date_key", "patient_key",
             "provider_key", "specialty_key", "department_key", "encounter_type_key", "diagnosis_count",
             "procedure_count", "total_allowed_amount", "total_claim_amount", "length_of_stay_days",
             "is_readmission_candidate"]

# Stored columns of the tables that are kept by admission month.
MONTHLY_SCHEMAS = {
    "fact_encounters": "encounter_key bigint, encounter_id bigint, date_key int, discharge_date_key int, patient_key bigint, "
                       "provider_key bigint, specialty_key bigint, department_key bigint, encounter_type_key bigint, diagnosis_count int, "
                       "procedure_count int, total_allowed_amount decimal(12,2), total_claim_amount decimal(12,2), length_of_stay_days int, "
                       "is_readmission_candidate boolean",
    "bridge_encounter_diagnoses": "encounter_key bigint, diagnosis_key bigint, diagnosis_sequence int, is_primary_diagnosis boolean",
    "bridge_encounter_procedures": "encounter_key bigint, procedure_key bigint, procedure_date_key int",
}

FACT_MEASURES = ["discharge_date_key", "diagnosis_count", "procedure_count", "total_allowed_amount",
                 "total_claim_amount", "length_of_stay_days"]


def build_fact(src: dict[str, DataFrame], dims: dict[str, DataFrame],
               existing: DataFrame | None = None, on_missing: str = "unknown",
               key_floor: F.Column | None = None) -> DataFrame:
    """The stored fact: new encounters inserted; known ones refresh their measures.

    Keys other than the discharge date key stay as first loaded; a key-0
    repair job re-resolves late dimension rows. When ``existing`` is only part
    of the stored fact, ``key_floor`` carries the largest key of the whole.
    """
    if existing is None and on_missing == "unknown":
        return fact_rows(src, dims, keys=assign_keys(src["encounters"], None, "encounter_id", "encounter_key")).select(*FACT_COLS)
    rows = fact_rows(src, dims, on_missing)
    # Where no encounter is dropped, the source has the ids without any of the lookups.
    ids = src["encounters"] if on_missing == "unknown" else rows
    if existing is None:
        keys = assign_keys(ids, None, "encounter_id", "encounter_key")
        return rows.join(keys, "encounter_id").select(*FACT_COLS)
    old = existing.select(*FACT_COLS)
    merged = upsert(old.drop("encounter_key"), rows, "encounter_id", FACT_MEASURES)
    keys = assign_keys(ids, old, "encounter_id", "encounter_key", floor=key_floor)
    return merged.join(keys, "encounter_id").select(*FACT_COLS)


def bridge_rows(src: dict[str, DataFrame], junction: str, code_table: str, id_col: str,
                row_id: str, carry: F.Column, name: str) -> DataFrame:
    """Distinct (encounter_id, id) pairs of a junction whose parents exist.

    A repeated pair takes its carried value from the row with the highest row
    id, so copies of a row need no pass of their own. The code tables are fixed
    and small, so they are broadcast.
    """
    codes = distinct_rows(src[code_table], code_table).select(id_col)
    rows = src[junction].select("encounter_id", id_col, row_id, carry.alias(name)).join(F.broadcast(codes), id_col)
    # Partitioned by encounter only, so that the join to the fact needs no further shuffle.
    return (rows.repartition("encounter_id")
            .join(src["encounters"].select("encounter_id"), "encounter_id", "left_semi")
            .groupBy("encounter_id", id_col)
            .agg(F.max_by(name, row_id).alias(name)))


def diagnosis_bridge_rows(src: dict[str, DataFrame]) -> DataFrame:
    """Natural-id form of the diagnosis bridge: sequence and primary flag per pair."""
    b = bridge_rows(src, "encounter_diagnoses", "diagnoses", "diagnosis_id", "encounter_diagnosis_id",
                    F.col("diagnosis_sequence"), "diagnosis_sequence")
    return b.withColumn("is_primary_diagnosis", F.coalesce(F.col("diagnosis_sequence") == 1, F.lit(False)))


def procedure_bridge_rows(src: dict[str, DataFrame]) -> DataFrame:
    """Natural-id form of the procedure bridge: the procedure date key per pair."""
    return bridge_rows(src, "encounter_procedures", "procedures", "procedure_id", "encounter_procedure_id",
                       date_key("procedure_date"), "procedure_date_key")


def build_bridge_diagnoses(src: dict[str, DataFrame], fact: DataFrame, dim_diagnosis: DataFrame,
                           existing: DataFrame | None = None) -> DataFrame:
    """Diagnosis bridge rows of the encounters in ``fact``, with the fact's month columns where it has them."""
    b = diagnosis_bridge_rows(src)
    months = [c for c in MONTH if c in fact.columns]
    f = fact.select("encounter_id", "encounter_key", *months)
    d = dim_diagnosis.where(F.col("diagnosis_key") != 0).select("diagnosis_id", "diagnosis_key")
    rows = b.join(f, "encounter_id").join(F.broadcast(d), "diagnosis_id").select(
        "encounter_key", "diagnosis_key", "diagnosis_sequence", "is_primary_diagnosis", *months)
    if existing is None:
        return rows
    return upsert(existing, rows, ["encounter_key", "diagnosis_key"],
                  ["diagnosis_sequence", "is_primary_diagnosis"])


def build_bridge_procedures(src: dict[str, DataFrame], fact: DataFrame, dim_procedure: DataFrame,
                            existing: DataFrame | None = None) -> DataFrame:
    """Procedure bridge rows of the encounters in ``fact``, with the fact's month columns where it has them."""
    b = procedure_bridge_rows(src)
    months = [c for c in MONTH if c in fact.columns]
    f = fact.select("encounter_id", "encounter_key", *months)
    d = dim_procedure.where(F.col("procedure_key") != 0).select("procedure_id", "procedure_key")
    rows = b.join(f, "encounter_id").join(F.broadcast(d), "procedure_id").select(
        "encounter_key", "procedure_key", "procedure_date_key", *months)
    if existing is None:
        return rows
    return upsert(existing, rows, ["encounter_key", "procedure_key"], ["procedure_date_key"])


KEY_OF = {"dim_specialty": "specialty_key", "dim_department": "department_key",
          "dim_encounter_type": "encounter_type_key", "dim_diagnosis": "diagnosis_key",
          "dim_procedure": "procedure_key", "dim_patient": "patient_key", "dim_provider": "provider_key"}


def build_dimensions(src: dict[str, DataFrame], existing: dict[str, DataFrame] | None = None,
                     as_of: dt.date = DEFAULT_AS_OF, replay_feeds: bool = True) -> dict[str, DataFrame]:
    """All eight dimensions, each with its Unknown member (dates excepted).

    First load (no ``existing``): type 2 dimensions are replayed from the
    registries and their change feeds when ``replay_feeds``, else loaded as one
    version per key. Later loads merge each key's latest state at ``as_of``.
    """
    old = existing or {}
    dims = {"dim_date": build_dim_date(src, old.get("dim_date"))}
    for name in TYPE1:
        dims[name] = with_unknown(build_type1(src, name, old.get(name)), KEY_OF[name])
    dims["dim_encounter_type"] = with_unknown(
        build_dim_encounter_type(src, old.get("dim_encounter_type")), "encounter_type_key")
    if "dim_patient" in old:
        pat = merge_patient_snapshot(old["dim_patient"].where(F.col("patient_key") != 0),
                                     latest_patients(src), as_of)
        prov = merge_provider_snapshot(old["dim_provider"].where(F.col("provider_key") != 0),
                                       latest_providers(src), as_of)
    elif replay_feeds:
        pat, prov = build_patient_history(src), build_provider_history(src)
    else:
        pat, prov = build_dim_patient(src, as_of), build_dim_provider(src, as_of)
    dims["dim_patient"] = with_unknown(pat, "patient_key")
    dims["dim_provider"] = with_unknown(prov, "provider_key")
    return dims
