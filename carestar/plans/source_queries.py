"""The four business questions asked of the normalized source schema.

Each job reads the raw tables, removes identical repeats, resolves a
provider's specialty from its latest state and aggregates. Specialty names are
grouped exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import rate_half_up, year_month
from carestar.operators.bands import distinct_returns
from carestar.plans.common import encounter_children, encounters, provider_specialty
from carestar.sources.tables import distinct_rows, load_sources


def monthly_encounters(src: dict[str, DataFrame]) -> DataFrame:
    """Encounters and distinct patients per admission month, specialty and type."""
    enc = encounters(src).select("encounter_id", "patient_id", "provider_id", "encounter_type",
                                 year_month("encounter_date").alias("encounter_month"))
    spec = provider_specialty(src).select("provider_id", "specialty_name")
    return (enc.join(spec, "provider_id")
            .groupBy("encounter_month", "specialty_name", "encounter_type")
            .agg(F.count("*").alias("total_encounters"),
                 F.countDistinct("patient_id").alias("unique_patients"))
            .orderBy("encounter_month", "specialty_name", "encounter_type"))


def coded_rows(src: dict[str, DataFrame], junction: str, code_table: str, id_col: str,
               code_col: str) -> DataFrame:
    """(encounter_id, code) of a junction table's rows, copies included.

    The code tables are small and fixed, so they are broadcast; rows with a
    NULL or unknown id drop out of the inner join.
    """
    codes = distinct_rows(src[code_table], code_table).select(id_col, code_col)
    return src[junction].select("encounter_id", id_col).join(F.broadcast(codes), id_col).select("encounter_id", code_col)


def diagnosis_procedure_pairs(src: dict[str, DataFrame]) -> DataFrame:
    """Distinct encounters carrying each (diagnosis code, procedure code) pair.

    An encounter's codes are gathered in one set of each kind and paired from
    there, so it contributes one row per code pair rather than per row pair, and
    a task sorts the rows once instead of once for every table. Sets leave out
    NULLs, so codes are wrapped: a NULL code counts like others.
    """
    dx = coded_rows(src, "encounter_diagnoses", "diagnoses", "diagnosis_id", "icd10_code")
    px = coded_rows(src, "encounter_procedures", "procedures", "procedure_id", "cpt_code")
    rows = (dx.select("encounter_id", F.struct("icd10_code").alias("_dx"), F.lit(None).alias("_px"), F.lit(False).alias("_known"))
            .union(px.select("encounter_id", F.lit(None), F.struct("cpt_code"), F.lit(False)))
            .union(src["encounters"].select("encounter_id", F.lit(None), F.lit(None), F.lit(True))))
    sets = (rows.where("encounter_id is not null").repartition("encounter_id").groupBy("encounter_id")
            .agg(F.collect_set("_dx").alias("_dx"), F.collect_set("_px").alias("_px"), F.max("_known").alias("_known")).where("_known"))
    return (sets.select(F.explode("_dx").alias("_dx"), "_px").select("_dx.*", F.explode("_px").alias("_px")).select("icd10_code", "_px.*")
            .groupBy("icd10_code", "cpt_code").agg(F.count("*").alias("encounter_count"))
            .orderBy(F.desc("encounter_count"), "icd10_code", "cpt_code"))


def readmission_counts(src: dict[str, DataFrame], days: int = 30) -> DataFrame:
    """Per specialty: inpatient discharges and distinct return visits within ``days`` days.

    Index stays are distinct 'Inpatient' encounters with a discharge whose
    provider's specialty is known; a return is any encounter of the same
    patient admitted after the discharge and at most ``days`` x 24 hours later.
    The rate may exceed 1 because one stay can have several returns.
    """
    enc = encounters(src)
    spec = provider_specialty(src).select("provider_id", "specialty_name")
    index = (enc.where((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull())
             .select("encounter_id", "patient_id", "provider_id", "discharge_date")
             .join(spec, "provider_id"))
    discharges = index.groupBy("specialty_name").agg(F.count("*").alias("total_discharges"))
    returns = distinct_returns(index, enc, key="patient_id", group="specialty_name",
                               end_col="discharge_date", start_col="encounter_date",
                               visit_id="encounter_id", days=days)
    readmits = returns.groupBy("specialty_name").agg(F.count("*").alias("readmissions"))
    return (discharges.join(readmits, discharges.specialty_name.eqNullSafe(readmits.specialty_name), "left")
            .select(discharges.specialty_name,
                    "total_discharges",
                    F.coalesce("readmissions", F.lit(0)).cast("bigint").alias("readmissions"))
            .withColumn("readmission_rate", rate_half_up("readmissions", "total_discharges")))


def readmission_rates_all_specialties(src: dict[str, DataFrame], days: int = 30) -> DataFrame:
    """Readmission counts and rates for every specialty with an index stay, best first."""
    return readmission_counts(src, days).orderBy(F.desc("readmission_rate"),
                                                 F.asc_nulls_last("specialty_name"))


def readmission_rate(src: dict[str, DataFrame], days: int = 30, limit: int | None = 1) -> DataFrame:
    """The specialty with the highest readmission rate; ties go to the lowest name, NULL last."""
    ranked = readmission_rates_all_specialties(src, days)
    return ranked.limit(limit) if limit else ranked


def revenue_by_specialty(src: dict[str, DataFrame]) -> DataFrame:
    """Allowed amount per claim month and specialty, whatever the claim status.

    Billing is deduplicated inside an encounter-id partitioning, so the join to
    encounters reuses that exchange.
    """
    bill = encounter_children(src, "billing").select("encounter_id", "allowed_amount",
                                                      year_month("claim_date").alias("claim_month"))
    enc = encounters(src).select("encounter_id", "provider_id")
    spec = provider_specialty(src).select("provider_id", "specialty_name")
    return (bill.join(enc, "encounter_id").join(spec, "provider_id")
            .groupBy("claim_month", "specialty_name")
            .agg(F.sum("allowed_amount").alias("total_allowed_amount"))
            .orderBy(F.desc("total_allowed_amount"), "claim_month", "specialty_name"))


# Jobs over a folder of source tables, one per report.

def monthly_encounters_job(spark: SparkSession, location: str) -> DataFrame:
    return monthly_encounters(load_sources(spark, location))


def diagnosis_procedure_pairs_job(spark: SparkSession, location: str) -> DataFrame:
    return diagnosis_procedure_pairs(load_sources(spark, location))


def readmission_rate_job(spark: SparkSession, location: str) -> DataFrame:
    return readmission_rate(load_sources(spark, location))


def readmission_rates_all_specialties_job(spark: SparkSession, location: str) -> DataFrame:
    return readmission_rates_all_specialties(load_sources(spark, location))


def revenue_by_specialty_job(spark: SparkSession, location: str) -> DataFrame:
    return revenue_by_specialty(load_sources(spark, location))
