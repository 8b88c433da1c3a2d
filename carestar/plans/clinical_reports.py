"""Operational and revenue-cycle reports over the source tables.

Patient-keyed questions (episodes, returns, conversions) are keyed on
(patient, day) rather than on the patient alone, so a very
frequent visitor is spread over many tasks; daily aggregates stand in for
per-visit partners wherever the question allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions import epoch_micros, normalized_status, ratio, year_month
from carestar.operators.bands import visits_ahead
from carestar.operators.sessions import episodes
from carestar.plans.common import encounter_children, encounters, provider_specialty
from carestar.sources.tables import distinct_rows, load_sources

_HOUR_US = 3600 * 1_000_000


def readmission_episodes(src: dict[str, DataFrame], gap_days: int = 30) -> DataFrame:
    """Episodes of care: a visit within ``gap_days`` of the previous visit's end continues one.

    A visit ends at its discharge, or at its admission when the discharge is
    missing or earlier than the admission.
    """
    e = (encounters(src).where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
         .select("encounter_id", "patient_id",
                 epoch_micros("encounter_date").alias("_s"),
                 F.when(F.col("discharge_date") >= F.col("encounter_date"), epoch_micros("discharge_date"))
                 .otherwise(epoch_micros("encounter_date")).alias("_e"),
                 F.datediff(F.to_date("encounter_date"), F.lit("1970-01-01")).alias("_day")))
    return episodes(e, "patient_id", "encounter_id", "_s", "_e", gap_days * 24 * _HOUR_US, "_day")


def bed_census_daily(src: dict[str, DataFrame]) -> DataFrame:
    """Inpatient stays in house per department and calendar day, against capacity.

    A stay is in house from its admission date up to the day before its
    discharge date. Each stay adds +1 on admission and -1 on discharge; a
    running sum over each department's calendar gives the census, so long
    stays are never expanded day by day. Departments are a fixed code set, so
    the per-department calendar is bounded.
    """
    stays = (encounters(src)
             .where((F.col("encounter_type") == "Inpatient") & F.col("department_id").isNotNull()
                    & (F.to_date("discharge_date") > F.to_date("encounter_date")))
             .select("department_id", F.to_date("encounter_date").alias("_in"),
                     F.to_date("discharge_date").alias("_out")))
    moves = (stays.select("department_id", F.col("_in").alias("census_date"), F.lit(1).alias("_d"))
             .unionByName(stays.select("department_id", F.col("_out").alias("census_date"), F.lit(-1).alias("_d")))
             .groupBy("department_id", "census_date").agg(F.sum("_d").alias("_d")))
    span = stays.groupBy("department_id").agg(F.min("_in").alias("_a"), F.max("_out").alias("_b"))
    days = span.select("department_id", F.explode(F.sequence("_a", "_b")).alias("census_date"))
    w = Window.partitionBy("department_id").orderBy("census_date").rowsBetween(Window.unboundedPreceding, 0)
    census = (days.join(moves, ["department_id", "census_date"], "left")
              .withColumn("in_house", F.sum(F.coalesce("_d", F.lit(0))).over(w).cast("bigint"))
              .where(F.col("in_house") > 0))
    dep = distinct_rows(src["departments"], "departments").select("department_id", "capacity")
    return (census.join(F.broadcast(dep), "department_id", "left")
            .select("department_id", "census_date", "in_house", "capacity",
                    F.coalesce(F.col("in_house") > F.col("capacity"), F.lit(False)).alias("over_capacity")))


def er_to_inpatient_conversion(src: dict[str, DataFrame], hours: int = 24) -> DataFrame:
    """Monthly share of ER visits followed by an inpatient admission within ``hours`` hours.

    Inpatient admissions are reduced to the earliest and latest per (patient,
    day); an ER visit converts when its own day's latest admission is at or
    after it, or the next day's earliest is within the window. A window of more
    than one day is refused.
    """
    if not 0 <= hours <= 24:
        raise ValueError(f"hours must lie between 0 and 24, not {hours}")
    enc = encounters(src).where(F.col("patient_id").isNotNull())
    ip = (enc.where((F.col("encounter_type") == "Inpatient") & F.col("encounter_date").isNotNull())
          .groupBy("patient_id", F.to_date("encounter_date").alias("_day"))
          .agg(F.min(epoch_micros("encounter_date")).alias("_first"),
               F.max(epoch_micros("encounter_date")).alias("_last")))
    er = enc.where(F.col("encounter_type") == "ER").select(
        "encounter_id", "patient_id", year_month("encounter_date").alias("er_month"),
        epoch_micros("encounter_date").alias("_t"), F.to_date("encounter_date").alias("_day"))
    same = ip.select("patient_id", "_day", F.col("_last").alias("_same_last"))
    nxt = ip.select("patient_id", F.date_sub("_day", 1).alias("_day"), F.col("_first").alias("_next_first"))
    window = hours * _HOUR_US
    j = er.join(same, ["patient_id", "_day"], "left").join(nxt, ["patient_id", "_day"], "left")
    conv = (F.col("_same_last") >= F.col("_t")) | (F.col("_next_first") <= F.col("_t") + F.lit(window))
    return (j.groupBy("er_month").agg(F.count("*").alias("er_visits"),
                                      F.count(F.when(conv, 1)).alias("converted"))
            .withColumn("conversion_rate", ratio("converted", "er_visits")))


def rolling_department_volume(src: dict[str, DataFrame], days: int = 7) -> DataFrame:
    """Daily admissions per department with a trailing ``days``-day total (missing days count 0)."""
    daily = (encounters(src).where(F.col("department_id").isNotNull() & F.col("encounter_date").isNotNull())
             .groupBy("department_id", F.to_date("encounter_date").alias("admit_date"))
             .agg(F.count("*").alias("admissions")))
    w = (Window.partitionBy("department_id").orderBy(F.datediff("admit_date", F.lit("1970-01-01")))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("admissions_7d", F.sum("admissions").over(w))


def patient_cohort_returns(src: dict[str, DataFrame]) -> DataFrame:
    """Patients by month of first encounter and how many come back in each later month."""
    months = (encounters(src).where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
              .select("patient_id", (F.year("encounter_date") * 12 + F.month("encounter_date") - 1).alias("_m"))
              .distinct())
    first = months.groupBy("patient_id").agg(F.min("_m").alias("_c"))
    j = months.join(first, "patient_id")
    label = F.format_string("%04d-%02d", (F.col("_c") / 12).cast("int"), (F.col("_c") % 12 + 1).cast("int"))
    counts = j.groupBy("_c", (F.col("_m") - F.col("_c")).cast("int").alias("months_since")) \
        .agg(F.count("*").alias("patients"))
    sizes = first.groupBy("_c").agg(F.count("*").alias("cohort_size"))
    return counts.join(sizes, "_c").select(label.alias("cohort_month"), "months_since", "patients", "cohort_size")


def provider_panel_size(src: dict[str, DataFrame]) -> DataFrame:
    """Distinct patients and encounters per provider and admission year."""
    e = encounters(src).where(F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull())
    return e.groupBy("provider_id", F.year("encounter_date").alias("year")).agg(
        F.countDistinct("patient_id").alias("patients"), F.count("*").alias("encounters"))


def _other_visit_within(stays: DataFrame, visits: DataFrame, days: int) -> DataFrame:
    """Stays with another visit of the same patient dated in (discharge date, + ``days``].

    A stay admitted after its own discharge, as faulty rows say, doesn't count as its own return.
    """
    ahead = visits_ahead(stays, visits, "patient_id", "_dday", "_vday", days)
    own = F.datediff("_own_day", "_dday").between(1, days)
    others = F.col("_ahead") - F.when(own, 1).otherwise(0)
    met = stays.join(ahead, (F.col("patient_id") == F.col("_key")) & (F.col("_dday") == F.col("_end")))
    return met.where(others > 0).select("encounter_id")


def readmission_by_primary_diagnosis(src: dict[str, DataFrame], days: int = 30) -> DataFrame:
    """30-day readmission rate of inpatient stays by each primary diagnosis code of the stay."""
    enc = encounters(src)
    stays = (enc.where((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull()
                       & F.col("patient_id").isNotNull())
             .select("encounter_id", "patient_id", F.to_date("discharge_date").alias("_dday"),
                     F.to_date("encounter_date").alias("_own_day")))
    visits = (enc.where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
              .select("patient_id", F.to_date("encounter_date").alias("_vday")))
    back = _other_visit_within(stays, visits, days).withColumn("_ret", F.lit(1))
    dx = distinct_rows(src["diagnoses"], "diagnoses").where(F.col("icd10_code").isNotNull()) \
        .select("diagnosis_id", "icd10_code")
    primary = (encounter_children(src, "encounter_diagnoses").where(F.col("diagnosis_sequence") == 1)
               .join(F.broadcast(dx), "diagnosis_id").select("encounter_id", "icd10_code").distinct())
    s = stays.select("encounter_id").join(primary, "encounter_id").join(back, "encounter_id", "left")
    return (s.groupBy("icd10_code").agg(F.count("*").alias("stays"), F.count("_ret").alias("readmitted"))
            .withColumn("rate", ratio("readmitted", "stays")))


def claim_lag(src: dict[str, DataFrame]) -> DataFrame:
    """Days from the end of a visit to its claim per encounter type, with late and early counts."""
    bill = encounter_children(src, "billing").where(F.col("claim_date").isNotNull()) \
        .select("encounter_id", "claim_date")
    enc = encounters(src).select("encounter_id", "encounter_type",
                                 F.coalesce(F.to_date("discharge_date"), F.to_date("encounter_date")).alias("_end"))
    lag = F.datediff("claim_date", "_end")
    return (bill.join(enc, "encounter_id").withColumn("_lag", lag)
            .groupBy("encounter_type").agg(
                F.count("*").alias("claims"), F.avg("_lag").alias("avg_lag_days"),
                F.count(F.when(F.col("_lag") > 90, 1)).alias("late_claims"),
                F.count(F.when(F.col("_lag") < 0, 1)).alias("early_claims")))


def _claims_with_specialty(src: dict[str, DataFrame]) -> DataFrame:
    bill = encounter_children(src, "billing")
    enc = encounters(src).select("encounter_id", "provider_id")
    return bill.join(enc, "encounter_id").join(provider_specialty(src).select("provider_id", "specialty_name"),
                                               "provider_id")


def denial_rate_by_specialty(src: dict[str, DataFrame]) -> DataFrame:
    """Share of claims denied per specialty and claim year; status read case- and space-blind."""
    c = _claims_with_specialty(src)
    denied = normalized_status("claim_status") == "denied"
    return (c.groupBy("specialty_name", F.year("claim_date").alias("claim_year"))
            .agg(F.count("*").alias("claims"), F.count(F.when(denied, 1)).alias("denied_claims"))
            .withColumn("denial_rate", ratio("denied_claims", "claims")))


def top_diagnoses_by_specialty(src: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` most frequent primary diagnosis codes per specialty, by distinct encounters.

    The ranking window runs per specialty over at most one row per diagnosis
    code, a bounded set.
    """
    dx = distinct_rows(src["diagnoses"], "diagnoses").where(F.col("icd10_code").isNotNull()) \
        .select("diagnosis_id", "icd10_code")
    primary = (src["encounter_diagnoses"].where(F.col("diagnosis_sequence") == 1)
               .join(F.broadcast(dx), "diagnosis_id").select("encounter_id", "icd10_code").distinct())
    enc = encounters(src).select("encounter_id", "provider_id") \
        .join(provider_specialty(src).select("provider_id", "specialty_name"), "provider_id")
    counts = primary.join(enc, "encounter_id").groupBy("specialty_name", "icd10_code") \
        .agg(F.count("*").alias("encounters"))
    w = Window.partitionBy("specialty_name").orderBy(F.desc("encounters"), "icd10_code")
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("specialty_name", "rank", "icd10_code", "encounters"))


def revenue_growth_yoy(src: dict[str, DataFrame]) -> DataFrame:
    """Allowed revenue per specialty and claim year, with growth over the year before."""
    c = _claims_with_specialty(src).where(F.col("claim_date").isNotNull())
    y = (c.groupBy("specialty_name", F.year("claim_date").alias("claim_year"))
         .agg(F.coalesce(F.sum("allowed_amount"), F.lit(0).cast("decimal(22,2)")).alias("allowed")))
    prior = y.select(F.col("specialty_name").alias("_sn"), (F.col("claim_year") + 1).alias("_yr"),
                     F.col("allowed").alias("prior_allowed"))
    j = y.join(prior, y.specialty_name.eqNullSafe(prior._sn) & (y.claim_year == prior._yr), "left")
    growth = F.when(F.col("prior_allowed").isNull() | (F.col("prior_allowed") == 0), F.lit(None).cast("double")) \
        .otherwise((F.col("allowed") - F.col("prior_allowed")).cast("double") / F.col("prior_allowed").cast("double"))
    return j.select("specialty_name", "claim_year", "allowed", "prior_allowed", growth.alias("growth"))


def encounter_codes(src: dict[str, DataFrame]) -> DataFrame:
    """Distinct (encounter_id, icd10_code) of known diagnoses, partitioned by encounter. The code table is small and fixed."""
    dx = distinct_rows(src["diagnoses"], "diagnoses").where(F.col("icd10_code").isNotNull()) \
        .select("diagnosis_id", "icd10_code")
    return (src["encounter_diagnoses"].join(F.broadcast(dx), "diagnosis_id")
            .select("encounter_id", "icd10_code").repartition("encounter_id").distinct())


def diagnosis_cooccurrence(src: dict[str, DataFrame]) -> DataFrame:
    """Unordered pairs of distinct diagnosis codes on one encounter, with encounter counts.

    Codes are reduced to a distinct set per encounter first, so an encounter
    yields at most one row per code pair however many rows it has. The set is
    paired with itself, so the codes are read and shuffled once.
    """
    codes = (encounter_codes(src).join(src["encounters"].select("encounter_id"), "encounter_id", "left_semi")
             .groupBy("encounter_id").agg(F.collect_list("icd10_code").alias("_codes")).where(F.size("_codes") > 1))
    return (codes.select(F.explode("_codes").alias("code_a"), "_codes").select("code_a", F.explode("_codes").alias("code_b"))
            .where(F.col("code_a") < F.col("code_b")).groupBy("code_a", "code_b").agg(F.count("*").alias("encounters")))


def diagnosis_trajectories(src: dict[str, DataFrame]) -> DataFrame:
    """How illnesses follow one another: patients who got one diagnosis code before another, and the days between.

    A patient gets a code on the first admission date that carries it. Each
    patient is reduced to one date per code before codes are paired, so a
    frequent visitor adds at most one row per pair of codes. Both directions of a
    pair are counted in one pass; codes got on the same day count for neither.
    """
    visits = (encounters(src).where(F.col("patient_id").isNotNull() & F.col("encounter_date").isNotNull())
              .select("encounter_id", "patient_id", F.to_date("encounter_date").alias("_day")))
    onset = encounter_codes(src).join(visits, "encounter_id").groupBy("patient_id", "icd10_code").agg(F.min("_day").alias("_day"))
    # At most one entry per code, a bounded set.
    each = onset.groupBy("patient_id").agg(F.collect_list(F.struct("icd10_code", "_day")).alias("_got")).where(F.size("_got") > 1)
    both = each.select(F.explode("_got").alias("a"), "_got").select("a", F.explode("_got").alias("b")).where("a.icd10_code < b.icd10_code")
    gap = F.datediff("b._day", "a._day")
    pairs = (both.groupBy(F.col("a.icd10_code").alias("_a"), F.col("b.icd10_code").alias("_b"))
             .agg(F.count_if(gap > 0).alias("_ab"), F.avg(F.when(gap > 0, gap)).alias("_ab_days"),
                  F.count_if(gap < 0).alias("_ba"), F.avg(F.when(gap < 0, -gap)).alias("_ba_days")))

    def direction(first: str, following: str, n: str, reverse: str, days: str) -> F.Column:
        names = ("first_code", "next_code", "patients", "reverse_patients", "avg_days")
        return F.struct(*[F.col(c).alias(name) for c, name in zip((first, following, n, reverse, days), names, strict=True)])

    both = F.array(direction("_a", "_b", "_ab", "_ba", "_ab_days"), direction("_b", "_a", "_ba", "_ab", "_ba_days"))
    return pairs.select(F.inline(both)).where("patients > 0")


def patient_encounter_summary(src: dict[str, DataFrame]) -> DataFrame:
    """Per patient: first and last admission, visit counts, distinct providers, allowed total."""
    bill = encounter_children(src, "billing").groupBy("encounter_id") \
        .agg(F.sum("allowed_amount").alias("_allowed"))
    e = encounters(src).where(F.col("patient_id").isNotNull()).join(bill, "encounter_id", "left")
    return e.groupBy("patient_id").agg(
        F.min("encounter_date").alias("first_admission"), F.max("encounter_date").alias("last_admission"),
        F.count("*").alias("encounters"),
        F.count(F.when(F.col("encounter_type") == "Inpatient", 1)).alias("inpatient_stays"),
        F.countDistinct("provider_id").alias("providers"),
        F.coalesce(F.sum("_allowed"), F.lit(0)).cast("decimal(22,2)").alias("total_allowed"))


def _job(report):
    def job(spark: SparkSession, location: str) -> DataFrame:
        return report(load_sources(spark, location))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


readmission_episodes_job = _job(readmission_episodes)
bed_census_daily_job = _job(bed_census_daily)
er_to_inpatient_conversion_job = _job(er_to_inpatient_conversion)
rolling_department_volume_job = _job(rolling_department_volume)
patient_cohort_returns_job = _job(patient_cohort_returns)
provider_panel_size_job = _job(provider_panel_size)
readmission_by_primary_diagnosis_job = _job(readmission_by_primary_diagnosis)
claim_lag_job = _job(claim_lag)
denial_rate_by_specialty_job = _job(denial_rate_by_specialty)
top_diagnoses_by_specialty_job = _job(top_diagnoses_by_specialty)
revenue_growth_yoy_job = _job(revenue_growth_yoy)
diagnosis_cooccurrence_job = _job(diagnosis_cooccurrence)
diagnosis_trajectories_job = _job(diagnosis_trajectories)
patient_encounter_summary_job = _job(patient_encounter_summary)
