"""Jobs that build one star table, or run one dimensional operator, from source tables.

The stored star holds surrogate keys; these jobs show natural ids where a
reader needs them (bridges) and return the dimension rows without the
Unknown member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import date_key, is_weekend, month_name
from carestar.operators.merge import upsert
from carestar.operators.scd2 import as_of_versions, point_in_time
from carestar.plans import warehouse as W
from carestar.plans.common import encounters
from carestar.plans.load import star_for
from carestar.plans.star_queries import patient_view
from carestar.sources.tables import distinct_rows, load_sources

SNAPSHOT_DATE = dt.date(2023, 6, 30)


def _src(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return load_sources(spark, location)


def build_dim_date_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_dim_date(_src(spark, location))


def build_dim_specialty_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_type1(_src(spark, location), "dim_specialty")


def build_dim_department_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_type1(_src(spark, location), "dim_department")


def build_dim_diagnosis_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_type1(_src(spark, location), "dim_diagnosis")


def build_dim_procedure_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_type1(_src(spark, location), "dim_procedure")


def build_dim_encounter_type_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_dim_encounter_type(_src(spark, location))


def build_dim_patient_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_dim_patient(_src(spark, location), W.REGISTRY_AS_OF)


def build_dim_provider_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_dim_provider(_src(spark, location), W.REGISTRY_AS_OF)


def build_patient_history_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_patient_history(_src(spark, location))


def build_provider_history_job(spark: SparkSession, location: str) -> DataFrame:
    return W.build_provider_history(_src(spark, location))


def build_fact_encounters_job(spark: SparkSession, location: str) -> DataFrame:
    """The stored encounter fact of a full load, without its surrogate encounter key."""
    return star_for(spark, location)["fact_encounters"].select(*[c for c in W.FACT_COLS if c != "encounter_key"])


def build_bridge_diagnoses_job(spark: SparkSession, location: str) -> DataFrame:
    return W.diagnosis_bridge_rows(_src(spark, location)).select(
        "encounter_id", "diagnosis_id", "diagnosis_sequence", "is_primary_diagnosis")


def build_bridge_procedures_job(spark: SparkSession, location: str) -> DataFrame:
    return W.procedure_bridge_rows(_src(spark, location)).select(
        "encounter_id", "procedure_id", "procedure_date_key")


def patient_view_job(spark: SparkSession, location: str) -> DataFrame:
    return patient_view(W.build_patient_history(_src(spark, location)))


def dim_patient_as_of(history: DataFrame, on: dt.date) -> DataFrame:
    """Each patient's version valid on ``on``."""
    return as_of_versions(history, on).select("patient_id", "patient_key", "first_name", "last_name",
                                              "gender", "mrn", "age_group", "effective_start_date")


def dim_patient_as_of_job(spark: SparkSession, location: str) -> DataFrame:
    return dim_patient_as_of(W.build_patient_history(_src(spark, location)), SNAPSHOT_DATE)


def latest_feed_rows(feed: DataFrame, key: str, columns: list[str], time_col: str = "changed_at") -> DataFrame:
    """Each key's newest feed row (one ``max_by`` aggregate, combined map-side)."""
    state = F.struct(*[F.col(c) for c in columns])
    return (feed.groupBy(key).agg(F.max_by(state, F.col(time_col)).alias("_s"))
            .select(key, *[F.col(f"_s.{c}").alias(c) for c in columns]))


REGISTRY_COLS = ["first_name", "last_name", "date_of_birth", "gender", "mrn"]


def upsert_registry(src: dict[str, DataFrame]) -> DataFrame:
    """Apply each patient's latest fed state to the registry: insert new, overwrite known."""
    target = distinct_rows(src["patients"], "patients").select("patient_id", *REGISTRY_COLS)
    source = latest_feed_rows(src["patient_updates"], "patient_id", REGISTRY_COLS)
    return upsert(target, source, "patient_id", REGISTRY_COLS)


def upsert_by_key_job(spark: SparkSession, location: str) -> DataFrame:
    return upsert_registry(_src(spark, location))


def scd2_merge_job(spark: SparkSession, location: str) -> DataFrame:
    """Registry load as of 2020-01-01, then the latest snapshot merged as of 2026-01-01."""
    src = _src(spark, location)
    dim = W.build_dim_patient(src, W.REGISTRY_AS_OF)
    return W.merge_patient_snapshot(dim, W.latest_patients(src), W.DEFAULT_AS_OF)


def point_in_time_lookup(src: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """Each encounter's patient version valid on its admission date."""
    enc = encounters(src).select("encounter_id", "patient_id", "encounter_date")
    return point_in_time(enc, history.withColumn("version_start_date", F.col("effective_start_date")),
                         "patient_id", "encounter_date", ["version_start_date"]) \
        .select("encounter_id", "patient_id", "version_start_date")


def point_in_time_lookup_job(spark: SparkSession, location: str) -> DataFrame:
    src = _src(spark, location)
    return point_in_time_lookup(src, W.build_patient_history(src))


def business_key_lookup(src: dict[str, DataFrame]) -> DataFrame:
    """Fed patient rows matched to the registry by exact medical record number.

    Registry MRNs are reduced to the lowest patient id per MRN first, so each
    fed row meets at most one candidate.
    """
    fed = (distinct_rows(src["patient_updates"], "patient_updates").where(F.col("mrn").isNotNull())
           .select("patient_id", "changed_at", "mrn"))
    reg = (src["patients"].where(F.col("mrn").isNotNull()).groupBy("mrn")
           .agg(F.min("patient_id").alias("matched_patient_id")))
    return fed.join(reg, "mrn", "left").select("patient_id", "changed_at", "mrn", "matched_patient_id")


def business_key_lookup_job(spark: SparkSession, location: str) -> DataFrame:
    return business_key_lookup(_src(spark, location))


def calendar_dimension(src: dict[str, DataFrame]) -> DataFrame:
    """Gap-free calendar over the span of observed dates, with weekday and month labels.

    Unlike the star's date dimension (observed dates only), every day from the
    earliest to the latest admission, discharge, procedure or claim date is
    present, so reports can show days without activity. The span is one
    ``sequence`` of dates, a few thousand rows per decade.
    """
    obs = W.build_dim_date(src).agg(F.min("calendar_date").alias("_a"), F.max("calendar_date").alias("_b"))
    days = obs.select(F.explode(F.sequence("_a", "_b")).alias("calendar_date"))
    return days.select(
        date_key("calendar_date").alias("date_key"), "calendar_date",
        F.dayofmonth("calendar_date").cast("tinyint").alias("day_of_month"),
        F.month("calendar_date").cast("tinyint").alias("month"),
        month_name("calendar_date").alias("month_name"),
        F.quarter("calendar_date").cast("tinyint").alias("quarter"),
        F.year("calendar_date").cast("smallint").alias("year"),
        is_weekend("calendar_date").alias("is_weekend"),
        F.date_format("calendar_date", "EEEE").alias("weekday_name"),
        F.date_format("calendar_date", "yyyy-MM").alias("month_year"))


def calendar_dimension_job(spark: SparkSession, location: str) -> DataFrame:
    return calendar_dimension(_src(spark, location))


def dim_provider_as_of(history: DataFrame, on: dt.date) -> DataFrame:
    """Each provider's version valid on ``on``."""
    return as_of_versions(history, on).select("provider_id", "provider_key", "provider_name", "credential",
                                              "effective_start_date")


def provider_history_as_of_job(spark: SparkSession, location: str) -> DataFrame:
    return dim_provider_as_of(W.build_provider_history(_src(spark, location)), SNAPSHOT_DATE)
