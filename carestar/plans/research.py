"""Visit histories that researchers may read: no names, source ids or calendar dates."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.operators.merge import latest_state
from carestar.plans.clinical_reports import encounter_codes
from carestar.plans.common import encounters
from carestar.session import fresh_dir
from carestar.sources.store import write_table
from carestar.sources.tables import load_sources


def patient_token(spark: SparkSession, patient: str, secret: str) -> F.Column:
    """A keyed digest of a patient id. The secret is read from a one-row table, so plans and event logs don't show it."""
    key = spark.createDataFrame([(secret,)], "secret string").select("secret").scalar()
    inner = F.sha2(F.concat(key, F.lit(":"), F.col(patient).cast("string")), 256)
    return F.sha2(F.concat(key, F.lit("/"), inner), 256)


def _profiles(src: dict[str, DataFrame], patients: DataFrame, at_least: int) -> DataFrame:
    """Gender and birth year of every patient; both NULL where fewer than ``at_least`` patients share them."""
    latest = latest_state(src["patients"], src["patient_updates"], "patient_id", columns=["gender", "date_of_birth"])
    people = patients.join(latest, "patient_id", "left").select(
        "patient_id", "gender", F.year("date_of_birth").alias("birth_year"))
    common = (people.groupBy(F.col("gender").alias("_gender"), F.col("birth_year").alias("_year"))
              .agg(F.count("*").alias("_n")).where(F.col("_n") >= at_least))
    same = F.col("gender").eqNullSafe(F.col("_gender")) & F.col("birth_year").eqNullSafe(F.col("_year"))
    return people.join(common, same, "left").select("patient_id", F.col("_gender").alias("gender"), F.col("_year").alias("birth_year"))


def research_extract(src: dict[str, DataFrame], secret: str, at_least: int = 10) -> DataFrame:
    """One row per visit of a known patient and date, with times told relative to the patient's first visit.

    Every combination of gender and birth year shown belongs to ``at_least``
    patients or more. Whoever holds ``secret`` can tell which patient a token
    stands for, and the same secret gives the same tokens in a later extract.
    Visits are numbered within their day, after the visits of earlier days, so a
    patient with very many visits is not sorted by one task.
    """
    visits = (encounters(src).where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
              .withColumn("_day", F.to_date("encounter_date")))
    so_far = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = visits.groupBy("patient_id", "_day").agg(F.count("*").alias("_n")).select(
        "patient_id", "_day", (F.sum("_n").over(so_far) - F.col("_n")).alias("_earlier"), F.min("_day").over(so_far).alias("_first"))
    within = F.row_number().over(Window.partitionBy("patient_id", "_day").orderBy("encounter_date", "encounter_id"))
    codes = encounter_codes(src).groupBy("encounter_id").agg(F.sort_array(F.collect_set("icd10_code")).alias("_codes"))
    people = _profiles(src, days.select("patient_id").distinct(), at_least)
    return (visits.withColumn("_within", within).join(days, ["patient_id", "_day"]).join(people, "patient_id")
            .join(codes, "encounter_id", "left")
            .select(patient_token(visits.sparkSession, "patient_id", secret).alias("patient_token"), "gender", "birth_year",
                    (F.col("_earlier") + F.col("_within")).cast("int").alias("visit_number"),
                    F.datediff("_day", "_first").alias("days_since_first"), "encounter_type",
                    F.datediff(F.to_date("discharge_date"), "_day").alias("length_of_stay_days"),
                    F.coalesce("_codes", F.array().cast("array<string>")).alias("diagnosis_codes")))


def research_extract_job(spark: SparkSession, location: str) -> DataFrame:
    """Store an extract under a secret that is drawn for it and then forgotten, and return it read back."""
    out = fresh_dir(spark, "research-extract")
    write_table(research_extract(load_sources(spark, location), secrets.token_hex(32)), out)
    return spark.read.parquet(out)
