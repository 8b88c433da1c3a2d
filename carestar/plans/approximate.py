"""Sketch-based profiles and distribution reports.

Distinct counts use Apache DataSketches HyperLogLog sketches
(``hll_sketch_agg``) and quantiles use Greenwald-Khanna summaries
(``percentile_approx``); both are mergeable aggregate buffers of fixed size,
so they combine map-side and never gather a group's rows. HLL sketches are
also storable: daily sketches can be unioned into any coarser period with
``hll_union_agg`` without rescanning rows. Where an exact answer is needed (the outlier median) a radix
selection keeps the same property.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.operators.order_stats import kth_smallest
from carestar.plans.common import encounter_children, encounters, provider_specialty
from carestar.sources.schemas import SOURCE_TABLES
from carestar.sources.tables import distinct_rows, load_sources

# Sketch sizes (log2 of the register count). 2**16 registers give a relative
# standard error of about 0.4%, so a 2% bound holds at five standard errors;
# 2**14 give about 0.8% against a 5% bound. Small cardinalities are kept
# exactly by the sketch's list and set modes.
PATIENT_LG_K = 16
PROFILE_LG_K = 14


def approx_distinct(c, lg_k: int) -> F.Column:
    """Estimated number of distinct non-NULL values of ``c``.

    Sketches take integers, strings or bytes; other types are compared through
    their canonical text, which is one-to-one for dates, timestamps, decimals
    and booleans.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_unique_patients(src: dict[str, DataFrame], lg_k: int = PATIENT_LG_K) -> DataFrame:
    """Approximate distinct patients and exact encounters per admission month and type."""
    e = src["encounters"].where(F.col("patient_id").isNotNull())
    return (e.groupBy(F.date_format("encounter_date", "yyyy-MM").alias("admit_month"), "encounter_type")
            .agg(approx_distinct(F.col("patient_id"), lg_k).alias("approx_patients"),
                 F.countDistinct("encounter_id").alias("encounters")))


def approx_top_diagnoses(src: dict[str, DataFrame], threshold: float = 0.01) -> DataFrame:
    """Diagnosis codes on at least ``threshold`` of all coded diagnosis rows, with their counts.

    The count per code is a partial aggregate over a bounded code set, so the
    counts are exact at the cost of a sketch; the share test runs against the
    total in a scalar subquery.
    """
    codes = distinct_rows(src["diagnoses"], "diagnoses").where(F.col("icd10_code").isNotNull()) \
        .select("diagnosis_id", "icd10_code")
    rows = src["encounter_diagnoses"].join(F.broadcast(codes), "diagnosis_id")
    counts = rows.groupBy("icd10_code").agg(F.count("*").alias("approx_rows"))
    n = counts.select(F.sum("approx_rows")).scalar()
    return (counts.withColumn("share", F.col("approx_rows") / n)
            .where(F.col("share") >= threshold))


def approx_stay_quantiles(src: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile inpatient stay (days) per specialty."""
    stays = (encounters(src)
             .where((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull())
             .select("provider_id", F.datediff(F.to_date("discharge_date"), F.to_date("encounter_date"))
                     .alias("_days"))
             .join(provider_specialty(src).select("provider_id", "specialty_name"), "provider_id"))
    q = F.percentile_approx("_days", [0.5, 0.9], accuracy)
    return (stays.groupBy("specialty_name").agg(F.count("*").alias("stays"), q.alias("_q"))
            .select("specialty_name", "stays", F.col("_q")[0].cast("int").alias("median_days"),
                    F.col("_q")[1].cast("int").alias("p90_days")))


def approx_column_profile(src: dict[str, DataFrame], lg_k: int = PROFILE_LG_K) -> DataFrame:
    """Exact row and NULL counts and approximate distinct counts of every source column.

    One scan per table computes all of its columns' aggregates together.
    """
    parts = []
    for t in SOURCE_TABLES:
        df = src[t]
        aggs = [F.count("*").alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f.name)
            sketchable = isinstance(f.dataType, (T.IntegerType, T.LongType, T.StringType, T.BinaryType))
            aggs += [F.count_if(c.isNull()).alias(f"_n{i}"),
                     approx_distinct(c if sketchable else c.cast("string"), lg_k).alias(f"_d{i}")]
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                     F.coalesce(F.col(f"_d{i}"), F.lit(0.0)).alias("approx_distinct"))
            for i, c in enumerate(df.columns)]))
        parts.append(df.agg(*aggs).select(F.lit(t).alias("table_name"), F.col("_rows").alias("row_count"),
                                          stacked.alias("_r"))
                     .select("table_name", "_r.column_name", "row_count", "_r.null_count", "_r.approx_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Order-preserving map of decimal(12,2) amounts onto non-negative longs: cents
# plus 2**40 (amounts stay below 10**12 cents in magnitude).
_CENTS_OFFSET = 1 << 40


def claim_amount_outliers(src: dict[str, DataFrame], factor: int = 10) -> DataFrame:
    """Claims above ``factor`` times the lower median claim of their encounter type.

    The lower median (position ceil(n/2)) is exact, found by radix selection
    so no encounter type is gathered into one task.
    """
    claims = (encounter_children(src, "billing").where(F.col("claim_amount").isNotNull())
              .select("billing_id", "encounter_id", "claim_amount")
              .join(encounters(src).select("encounter_id", "encounter_type"), "encounter_id"))
    sizes = claims.groupBy(F.col("encounter_type").alias("_st")).agg(F.count("*").alias("_n"))
    keyed = (claims.join(sizes, F.col("encounter_type").eqNullSafe(F.col("_st")))
             .select("encounter_type", ((F.col("claim_amount") * 100).cast("long") + F.lit(_CENTS_OFFSET))
                     .alias("_v"), F.ceil(F.col("_n") / 2).cast("long").alias("_k")))
    med = kth_smallest(keyed, "encounter_type", "_v", "_k", total_bits=41) \
        .select(F.col("encounter_type").alias("_t"),
                ((F.col("_v") - F.lit(_CENTS_OFFSET)).cast("decimal(20,0)") / 100).cast("decimal(12,2)")
                .alias("group_median"))
    j = claims.join(med, F.col("encounter_type").eqNullSafe(F.col("_t")))
    return (j.where(F.col("claim_amount") > F.col("group_median") * factor)
            .select("billing_id", "encounter_type", "claim_amount", "group_median"))


def _job(report):
    def job(spark: SparkSession, location: str) -> DataFrame:
        return report(load_sources(spark, location))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


approx_unique_patients_job = _job(approx_unique_patients)
approx_top_diagnoses_job = _job(approx_top_diagnoses)
approx_stay_quantiles_job = _job(approx_stay_quantiles)
approx_column_profile_job = _job(approx_column_profile)
claim_amount_outliers_job = _job(claim_amount_outliers)
