"""Summaries that are stored beside the star and answer, or are kept current, without reading the fact again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import key_to_date
from carestar.plans.load import star_for
from carestar.plans.star_queries import Star, coded_bridge, store_and_read, with_specialty, with_type
from carestar.session import fresh_dir

PAIR = ["icd10_code", "cpt_code"]


def monthly_patients(star: Star) -> DataFrame:
    """Encounters and the set of patients per admission month, specialty and encounter type.

    A set is a bitmap for each range of 32,768 patient ids. Bitmaps of several
    months, specialties or types add up to an exact set, which counts don't.
    Encounters of unknown patients have no range and no set.
    """
    ids = star["dim_patient"].where(F.col("patient_key") != 0).select("patient_key", "patient_id")
    fact = star["fact_encounters"].where("date_key is not null").join(ids, "patient_key", "left")
    return (with_type(with_specialty(fact, star), star)
            .groupBy(F.trunc(key_to_date("date_key"), "month").alias("month"), "specialty_name", "encounter_type_code",
                     F.bitmap_bucket_number("patient_id").alias("id_range"))
            .agg(F.count("*").alias("encounters"), F.bitmap_construct_agg(F.bitmap_bit_position("patient_id")).alias("patients")))


def unique_patients_by_period(summary: DataFrame) -> DataFrame:
    """Encounters and exact distinct patients per month, quarter and year, from :func:`monthly_patients` alone.

    ``scope`` is 'group' for a specialty and encounter type, 'hospital' for all together.
    """
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month", p).alias("period_start")) for p in ("month", "quarter", "year")])
    scopes = F.array(F.struct(F.lit("group").alias("scope"), "specialty_name", "encounter_type_code"),
                     F.struct(F.lit("hospital").alias("scope"), F.lit(None).cast("string").alias("specialty_name"),
                              F.lit(None).cast("string").alias("encounter_type_code")))
    rows = (summary.select(F.explode(periods).alias("p"), scopes.alias("scopes"), "id_range", "encounters", "patients")
            .select("p.*", F.explode("scopes").alias("s"), "id_range", "encounters", "patients").select("*", "s.*").drop("s"))
    keys = ["period", "period_start", "scope", "specialty_name", "encounter_type_code"]
    sets = rows.groupBy(*keys, "id_range").agg(F.sum("encounters").alias("n"), F.bitmap_count(F.bitmap_or_agg("patients")).alias("u"))
    return sets.groupBy(*keys).agg(F.sum("n").alias("total_encounters"), F.sum("u").alias("unique_patients"))


def unique_patients_by_period_job(spark: SparkSession, location: str) -> DataFrame:
    """Store the monthly patient sets and answer every period from them."""
    return unique_patients_by_period(store_and_read(monthly_patients(star_for(spark, location)), fresh_dir(spark, "monthly_patients")))


def encounter_codes(star: Star) -> tuple[DataFrame, DataFrame]:
    """Distinct (encounter_key, code) of diagnoses and of procedures."""
    return (coded_bridge(star, "bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key", PAIR[0]).distinct(),
            coded_bridge(star, "bridge_encounter_procedures", "dim_procedure", "procedure_key", PAIR[1]).distinct())


def refresh_pair_counts(stored: DataFrame, old: Star, new: Star) -> DataFrame:
    """(icd10_code, cpt_code, old_count, encounter_count): stored pair counts, corrected for what a load changed.

    Only encounters that gained or lost a code are paired, once with their old
    codes, which are taken off the stored counts, and once with their new ones. So
    late rows and corrected codes both count. A pair that no encounter carries any
    more has ``encounter_count`` 0. NULL codes count like others.
    """
    before, after = encounter_codes(old), encounter_codes(new)
    touched = [x.select("encounter_key") for b, a in zip(before, after, strict=True) for x in (b.exceptAll(a), a.exceptAll(b))]
    touched = touched[0].union(touched[1]).union(touched[2]).union(touched[3]).distinct()

    def pairs(codes: tuple[DataFrame, DataFrame], n: int) -> DataFrame:
        return codes[0].join(touched, "encounter_key", "left_semi").join(codes[1], "encounter_key").select(*PAIR, F.lit(0).alias("old"), F.lit(n).alias("n"))

    counts = stored.select(*PAIR, F.col("encounter_count").alias("old"), F.col("encounter_count").alias("n"))
    # One aggregate instead of joins, so that NULL codes meet.
    return (counts.union(pairs(before, -1)).union(pairs(after, 1)).groupBy(*PAIR)
            .agg(F.sum("old").alias("old_count"), F.sum("n").alias("encounter_count")).where("old_count > 0 or encounter_count > 0"))
