"""Reports over the loaded star.

Each report starts from ``fact_encounters`` (or a bridge) and joins the
dimensions it needs. The small dimensions are left to adaptive execution,
which broadcasts them after measuring their size; fact rows whose keys are 0
fall under the Unknown members, whose text attributes read 'Unknown'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import key_to_date, rate_half_up, ratio, year_month
from carestar.operators.bands import has_return_by_date
from carestar.plans.load import star_for
from carestar.session import fresh_dir
from carestar.sources.store import write_table

Star = dict[str, DataFrame]


def _dates(star: Star, key: str = "date_key", prefix: str = "") -> DataFrame:
    d = star["dim_date"]
    return d.select(F.col("date_key").alias(key),
                    *[F.col(c).alias(prefix + c) for c in d.columns if c != "date_key"])


def _attrs(star: Star, dim: str, key: str, cols: list[str]) -> DataFrame:
    return star[dim].select(key, *cols)


def with_admission_date(fact: DataFrame, star: Star) -> DataFrame:
    return fact.join(_dates(star), "date_key", "left")


def with_specialty(fact: DataFrame, star: Star) -> DataFrame:
    return fact.join(_attrs(star, "dim_specialty", "specialty_key", ["specialty_name"]), "specialty_key", "left")


def with_type(fact: DataFrame, star: Star) -> DataFrame:
    return fact.join(_attrs(star, "dim_encounter_type", "encounter_type_key", ["encounter_type_code"]),
                     "encounter_type_key", "left")


def patient_identity(fact: DataFrame, star: Star, identity: str) -> DataFrame:
    """Add ``_who``: the patient version key, or with ``identity="patient_id"`` the patient itself.

    Counting versions (the default) counts a renamed patient twice and misses a
    return that crosses a version change; counting patient ids does neither.
    Key 0 stays 0 either way.
    """
    if identity == "patient_key":
        return fact.withColumn("_who", F.col("patient_key"))
    if identity != "patient_id":
        raise ValueError("identity must be 'patient_key' or 'patient_id'")
    ids = star["dim_patient"].where(F.col("patient_key") != 0).select("patient_key", F.col("patient_id").alias("_pid"))
    return (fact.join(ids, "patient_key", "left")
            .withColumn("_who", F.when(F.col("patient_key") == 0, F.lit(0)).otherwise(F.col("_pid")))
            .drop("_pid"))


def monthly_encounters_star(star: Star, identity: str = "patient_key") -> DataFrame:
    """Encounters and distinct patient versions per admission month, specialty and type."""
    f = with_type(with_specialty(with_admission_date(star["fact_encounters"], star), star), star)
    f = patient_identity(f, star, identity)
    return (f.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                      "month_name", "specialty_name", "encounter_type_code")
            .agg(F.count("*").alias("total_encounters"),
                 F.countDistinct("_who").alias("unique_patients"))
            .orderBy("year", "month", "specialty_name", "encounter_type_code"))


def coded_bridge(star: Star, bridge: str, dim: str, key: str, code: str, extra: list[str] = ()) -> DataFrame:
    """(encounter_key, code, extra...) from a bridge and its dimension."""
    return star[bridge].join(star[dim].select(key, code), key).select("encounter_key", code, *extra)


def diagnosis_procedure_pairs_star(star: Star) -> DataFrame:
    """Distinct encounters per (diagnosis code, procedure code), from the two bridges only."""
    dx = coded_bridge(star, "bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key",
                      "icd10_code").distinct()
    px = coded_bridge(star, "bridge_encounter_procedures", "dim_procedure", "procedure_key",
                      "cpt_code").distinct()
    return (dx.join(px, "encounter_key").groupBy("icd10_code", "cpt_code")
            .agg(F.count("*").alias("encounter_count"))
            .orderBy(F.desc("encounter_count"), "icd10_code", "cpt_code"))


def readmission_counts_star(star: Star, days: int = 30, identity: str = "patient_key") -> DataFrame:
    """Per specialty: inpatient stays and stays with a return within ``days`` calendar days.

    Matches on the patient version key (key 0 never matches) and compares
    calendar dates, so a same-day return does not count.
    """
    fact = patient_identity(star["fact_encounters"], star, identity)
    f = with_specialty(with_type(fact, star), star)
    index = (f.where((F.col("encounter_type_code") == "Inpatient") & F.col("discharge_date_key").isNotNull())
             .select("encounter_key", "_who", "specialty_name",
                     key_to_date("discharge_date_key").alias("_dd")))
    visits = fact.where(F.col("_who") != 0).select("_who", key_to_date("date_key").alias("_ad"))
    back = has_return_by_date(index.where(F.col("_who") != 0), visits, "_who", "_dd", "_ad", days)
    flagged = index.join(back.select("encounter_key", F.lit(1).alias("_ret")), "encounter_key", "left")
    return (flagged.groupBy("specialty_name")
            .agg(F.count("*").alias("total_discharges"), F.count("_ret").alias("readmissions"))
            .withColumn("readmission_rate", rate_half_up("readmissions", "total_discharges")))


def readmission_rate_star(star: Star, days: int = 30, limit: int | None = 1,
                          identity: str = "patient_key") -> DataFrame:
    """The specialty with the highest rate; ties go to the lowest name."""
    ranked = readmission_counts_star(star, days, identity).orderBy(F.desc("readmission_rate"),
                                                          F.asc_nulls_last("specialty_name"))
    return ranked.limit(limit) if limit else ranked


def revenue_by_specialty_star(star: Star) -> DataFrame:
    """Allowed revenue per admission month and specialty; claimless encounters add 0.00."""
    f = with_specialty(with_admission_date(star["fact_encounters"], star), star)
    return (f.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                      "month_name", "specialty_name")
            .agg(F.sum("total_allowed_amount").alias("total_allowed_revenue"))
            .orderBy("year", "month", F.desc("total_allowed_revenue"), "specialty_name"))


def monthly_summary(star: Star) -> DataFrame:
    """Encounters, distinct patient versions and allowed revenue per month, specialty and type.

    The distinct-patient column cannot be summed across rows; the other two can.
    """
    f = with_type(with_specialty(with_admission_date(star["fact_encounters"], star), star), star)
    return (f.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"),
                      "specialty_name", "encounter_type_code")
            .agg(F.count("*").alias("total_encounters"),
                 F.countDistinct("patient_key").alias("unique_patients"),
                 F.sum("total_allowed_amount").alias("total_allowed_amount")))


def patient_view(dim_patient: DataFrame) -> DataFrame:
    """The patient dimension without names, record numbers or birth dates."""
    return dim_patient.select("patient_key", "patient_id", "gender", "age", "age_group",
                              "effective_start_date", "effective_end_date", "is_current")


def encounters_by_demographics(star: Star) -> DataFrame:
    """Encounters and distinct patients by the gender and age group of the version seen."""
    p = star["dim_patient"].select("patient_key", "patient_id", "gender", "age_group")
    f = star["fact_encounters"].where(F.col("patient_key") != 0).join(p, "patient_key")
    return f.groupBy("gender", "age_group").agg(F.count("*").alias("encounters"),
                                                F.countDistinct("patient_id").alias("patients"))


def provider_productivity(star: Star) -> DataFrame:
    """Per provider: encounters, distinct patients, inpatient count, diagnosis codes and revenue."""
    prov = star["dim_provider"].select("provider_key", "provider_id")
    pat = star["dim_patient"].where(F.col("patient_key") != 0).select("patient_key", "patient_id")
    f = (star["fact_encounters"].where(F.col("provider_key") != 0).join(prov, "provider_key")
         .join(pat, "patient_key", "left"))
    base = f.groupBy("provider_id").agg(
        F.count("*").alias("encounters"),
        F.countDistinct("patient_id").alias("unique_patients"),
        F.count(F.when(F.col("is_readmission_candidate"), 1)).alias("inpatient_encounters"),
        F.sum("total_allowed_amount").alias("total_allowed_amount"))
    codes = (coded_bridge(star, "bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key", "icd10_code")
             .join(f.select("encounter_key", "provider_id"), "encounter_key")
             .groupBy("provider_id").agg(F.countDistinct("icd10_code").alias("diagnosis_codes")))
    return (base.join(codes, "provider_id", "left")
            .select("provider_id", "encounters", "unique_patients", "inpatient_encounters",
                    F.coalesce("diagnosis_codes", F.lit(0)).cast("bigint").alias("diagnosis_codes"),
                    "total_allowed_amount"))


def department_utilization(star: Star) -> DataFrame:
    """Monthly encounters and inpatient bed-days per department against bed capacity.

    A stay's bed-days count wholly in its admission month; occupancy is
    bed-days over capacity times the days of that month.
    """
    dep = star["dim_department"].select("department_key", "department_id", "capacity")
    f = (star["fact_encounters"].where(F.col("department_key") != 0).join(dep, "department_key")
         .withColumn("_d", key_to_date("date_key")))
    g = f.groupBy("department_id", F.year("_d").alias("year"), F.month("_d").alias("month")).agg(
        F.count("*").alias("encounters"),
        F.coalesce(F.sum(F.when(F.col("is_readmission_candidate"), F.col("length_of_stay_days"))),
                   F.lit(0)).cast("bigint").alias("bed_days"),
        F.first("capacity").alias("capacity"))
    month_days = F.dayofmonth(F.last_day(F.make_date("year", "month", F.lit(1))))
    occ = F.when(F.col("capacity").isNull() | (F.col("capacity") == 0), F.lit(None).cast("double")) \
        .otherwise(ratio("bed_days", F.col("capacity") * month_days))
    return g.select("department_id", "year", "month", "encounters", "bed_days", "capacity",
                    occ.alias("occupancy"))


def length_of_stay(star: Star) -> DataFrame:
    """Count, mean and maximum stay by specialty and encounter type."""
    f = with_type(with_specialty(star["fact_encounters"], star), star) \
        .where(F.col("length_of_stay_days").isNotNull())
    return f.groupBy("specialty_name", "encounter_type_code").agg(
        F.count("*").alias("stays"), F.avg("length_of_stay_days").alias("avg_stay_days"),
        F.max("length_of_stay_days").alias("max_stay_days"))


def claim_margin(star: Star) -> DataFrame:
    """Claimed against allowed totals per specialty, their difference and the allowed share."""
    f = with_specialty(star["fact_encounters"], star)
    g = f.groupBy("specialty_name").agg(F.sum("total_claim_amount").alias("total_claim_amount"),
                                        F.sum("total_allowed_amount").alias("total_allowed_amount"))
    return g.select("specialty_name", "total_claim_amount", "total_allowed_amount",
                    (F.col("total_claim_amount") - F.col("total_allowed_amount")).alias("margin"),
                    ratio("total_allowed_amount", "total_claim_amount").alias("allowed_ratio"))


def encounter_complexity(star: Star) -> DataFrame:
    """Encounters per distinct-diagnosis count, split by whether any procedure was done."""
    return star["fact_encounters"].groupBy("diagnosis_count").agg(
        F.count("*").alias("encounters"),
        F.count(F.when(F.col("procedure_count") > 0, 1)).alias("with_procedures"),
        F.count(F.when(~(F.col("procedure_count") > 0), 1)).alias("without_procedures"))


def diagnosis_utilization(star: Star) -> DataFrame:
    """Encounters per diagnosis code, in any position and as primary."""
    b = coded_bridge(star, "bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key", "icd10_code",
                     ["is_primary_diagnosis"])
    # Two distinct counts would shuffle every row twice.
    once = b.groupBy("icd10_code", "encounter_key").agg(F.max("is_primary_diagnosis").alias("_primary"))
    return once.groupBy("icd10_code").agg(F.count("*").alias("encounters"), F.count_if("_primary").alias("primary_encounters"))


def procedure_utilization(star: Star) -> DataFrame:
    """Encounters per procedure code and procedure month."""
    b = coded_bridge(star, "bridge_encounter_procedures", "dim_procedure", "procedure_key", "cpt_code",
                     ["procedure_date_key"])
    return (b.withColumn("procedure_month", year_month(key_to_date("procedure_date_key")))
            .groupBy("cpt_code", "procedure_month").agg(F.countDistinct("encounter_key").alias("encounters")))


def calendar_activity(star: Star) -> DataFrame:
    """Encounter volume by year, quarter and weekend flag for the admission and discharge roles."""
    f = star["fact_encounters"]
    d = star["dim_date"].select("date_key", "year", "quarter", "is_weekend")
    adm = f.select(F.lit("admission").alias("date_role"), F.col("date_key"))
    dis = f.where(F.col("discharge_date_key").isNotNull()).select(
        F.lit("discharge").alias("date_role"), F.col("discharge_date_key").alias("date_key"))
    return (adm.unionByName(dis).join(d, "date_key")
            .groupBy("date_role", F.col("year").cast("int").alias("year"),
                     F.col("quarter").cast("int").alias("quarter"), "is_weekend")
            .agg(F.count("*").alias("encounters")))


def store_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a summary as a stored table and return it read back."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def readmission_rate_star_by_patient(star: Star) -> DataFrame:
    """Readmissions of every specialty, following a patient across renames instead of the version key."""
    return readmission_counts_star(star, identity="patient_id")


def diagnosis_revenue_split(star: Star) -> DataFrame:
    """Allowed revenue per diagnosis code, each encounter's amount split evenly over its distinct codes.

    An encounter without a code gives its whole amount to the row without a
    code, so the rows add up to the fact's total.
    """
    codes = coded_bridge(star, "bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key",
                         "icd10_code").where("icd10_code is not null").distinct()
    shares = codes.groupBy("encounter_key").agg(F.count("*").alias("_codes"))
    amount = F.col("total_allowed_amount").cast("double") / F.coalesce("_codes", F.lit(1))
    return (star["fact_encounters"].select("encounter_key", "total_allowed_amount")
            .join(shares, "encounter_key", "left").join(codes, "encounter_key", "left")
            .groupBy("icd10_code").agg(F.count("*").alias("encounters"), F.sum(amount).alias("allowed_amount")))


def encounter_report_table(star: Star) -> DataFrame:
    """One row per encounter for analysts: dimension attributes, codes and measures, without personal data."""
    # Both kinds of codes are gathered at once, and names of small dimensions come last: they would make every sorted row longer.
    codes = (coded_bridge(star, "bridge_encounter_diagnoses", "dim_diagnosis", "diagnosis_key", "icd10_code")
             .select("encounter_key", "icd10_code", F.lit(None).cast("string").alias("cpt_code"))
             .union(coded_bridge(star, "bridge_encounter_procedures", "dim_procedure", "procedure_key", "cpt_code")
                    .select("encounter_key", F.lit(None), "cpt_code"))
             .groupBy("encounter_key").agg(F.array_sort(F.collect_set("icd10_code")).alias("_dx"), F.array_sort(F.collect_set("cpt_code")).alias("_px")))
    f = star["fact_encounters"]
    f = f.join(_attrs(star, "dim_patient", "patient_key", ["patient_id", "gender", "age_group"]), "patient_key", "left")
    f = f.join(_attrs(star, "dim_provider", "provider_key", ["provider_id", "credential"]), "provider_key", "left")
    f = f.join(codes, "encounter_key", "left")
    f = f.join(F.broadcast(_attrs(star, "dim_department", "department_key", ["department_name"])), "department_key", "left")
    f = with_type(with_specialty(f, star), star)
    none = F.array().cast("array<string>")
    return f.select(
        "encounter_id", key_to_date("date_key").alias("admission_date"), key_to_date("discharge_date_key").alias("discharge_date"),
        "patient_id", "gender", "age_group", "provider_id", "credential", "specialty_name", "department_name",
        "encounter_type_code", F.coalesce("_dx", none).alias("diagnosis_codes"), F.coalesce("_px", none).alias("procedure_codes"),
        "length_of_stay_days", "total_allowed_amount")


# Jobs over a folder of source tables: load the star once, then report.

def _on_star(report):
    def job(spark: SparkSession, location: str) -> DataFrame:
        return report(star_for(spark, location))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__doc__}\n\nRuns on the star loaded from the source tables at a location."
    return job


monthly_encounters_star_job = _on_star(monthly_encounters_star)
diagnosis_procedure_pairs_star_job = _on_star(diagnosis_procedure_pairs_star)
readmission_rate_star_job = _on_star(readmission_rate_star)
revenue_by_specialty_star_job = _on_star(revenue_by_specialty_star)
encounters_by_demographics_job = _on_star(encounters_by_demographics)
provider_productivity_job = _on_star(provider_productivity)
department_utilization_job = _on_star(department_utilization)
length_of_stay_job = _on_star(length_of_stay)
claim_margin_job = _on_star(claim_margin)
encounter_complexity_job = _on_star(encounter_complexity)
diagnosis_utilization_job = _on_star(diagnosis_utilization)
procedure_utilization_job = _on_star(procedure_utilization)
calendar_activity_job = _on_star(calendar_activity)
readmission_rate_star_by_patient_job = _on_star(readmission_rate_star_by_patient)
diagnosis_revenue_split_job = _on_star(diagnosis_revenue_split)


def encounter_report_table_job(spark: SparkSession, location: str) -> DataFrame:
    """Store the encounter report table and return it read back."""
    return store_and_read(encounter_report_table(star_for(spark, location)), fresh_dir(spark, "encounter_report"))


def monthly_summary_job(spark: SparkSession, location: str) -> DataFrame:
    """Store the monthly summary beside the star and return it read back."""
    return store_and_read(monthly_summary(star_for(spark, location)), fresh_dir(spark, "monthly_summary"))


def pair_summary_job(spark: SparkSession, location: str) -> DataFrame:
    """Store the diagnosis-by-procedure pair counts and return them read back."""
    return store_and_read(diagnosis_procedure_pairs_star(star_for(spark, location)),
                          fresh_dir(spark, "pair_summary"))
