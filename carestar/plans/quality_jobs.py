"""Integrity, reconciliation, quarantine and ingest jobs for the clinical source system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators import quality as Q
from carestar.plans import warehouse as W
from carestar.plans.common import encounter_children, encounters
from carestar.plans.load import star_for
from carestar.session import fresh_dir
from carestar.sources.schemas import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES
from carestar.sources.store import write_table
from carestar.sources.tables import load_sources, read_source

# Tables whose first column is a declared single-column primary key.
KEYED_TABLES = ["specialties", "departments", "diagnoses", "procedures", "patients", "providers",
                "encounters", "encounter_diagnoses", "encounter_procedures", "billing"]
COLUMN_RULE_TABLES = ["specialties", "departments", "diagnoses", "procedures", "patients", "providers",
                      "encounters", "billing"]


def check_unique_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Primary key values (and patient MRNs) held by more than one stored row."""
    keys = [(t, PRIMARY_KEYS[t][0]) for t in KEYED_TABLES] + [("patients", "mrn")]
    return Q.check_unique(src, keys)


def check_foreign_keys(src: dict[str, DataFrame]) -> DataFrame:
    """Foreign key values without a parent row, per declared constraint."""
    return Q.check_foreign_keys(src, FOREIGN_KEYS)


def check_columns(src: dict[str, DataFrame]) -> DataFrame:
    """Missing primary keys and over-long strings, counted per rule."""
    not_null = {t: PRIMARY_KEYS[t][0] for t in COLUMN_RULE_TABLES}
    return Q.check_columns(src, not_null, {t: MAX_LENGTHS[t] for t in COLUMN_RULE_TABLES if t in MAX_LENGTHS})


def check_scd2_versions(dim_patient: DataFrame) -> DataFrame:
    """Patients without exactly one current version, or with overlapping versions."""
    return Q.check_scd2(dim_patient.where(F.col("patient_key") != 0), "patient_id")


def reconcile(src: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Encounter count and billed totals of the source against the loaded fact."""
    enc = encounters(src).select("encounter_id")
    bill = encounter_children(src, "billing").join(enc, "encounter_id", "left_semi")
    s = bill.agg(F.sum("allowed_amount").alias("a"), F.sum("claim_amount").alias("c"))
    n = enc.agg(F.count("*").alias("n"))
    f = fact.agg(F.count("*").alias("n"), F.sum("total_allowed_amount").alias("a"),
                 F.sum("total_claim_amount").alias("c"))
    dec = "decimal(22,2)"
    src_side = n.select(F.lit("encounters").alias("measure"), F.col("n").cast(dec).alias("source_value")) \
        .unionByName(s.select(F.lit("allowed_amount").alias("measure"), F.col("a").cast(dec).alias("source_value")))\
        .unionByName(s.select(F.lit("claim_amount").alias("measure"), F.col("c").cast(dec).alias("source_value")))
    star_side = f.select(F.explode(F.array(
        F.struct(F.lit("encounters").alias("measure"), F.col("n").cast(dec).alias("star_value")),
        F.struct(F.lit("allowed_amount").alias("measure"), F.col("a").cast(dec).alias("star_value")),
        F.struct(F.lit("claim_amount").alias("measure"), F.col("c").cast(dec).alias("star_value")))).alias("_r")) \
        .select("_r.*")
    return (src_side.join(star_side, "measure")
            .withColumn("matches", F.col("source_value").eqNullSafe(F.col("star_value"))))


# Quarantine

QUARANTINE_TABLES = ["patients", "providers", "encounters", "encounter_diagnoses", "encounter_procedures",
                     "billing"]
# Declared string lengths checked at quarantine time.
QUARANTINE_LENGTHS = {
    "patients": {"first_name": 100, "last_name": 100, "mrn": 20, "gender": 1},
    "providers": {"first_name": 100, "last_name": 100, "credential": 20},
    "encounters": {"encounter_type": 50},
    "billing": {"claim_status": 50},
}


def _parents(src: dict[str, DataFrame]) -> dict[tuple[str, str], list[DataFrame]]:
    def keys(t, c):
        return src[t].select(c)
    return {
        ("encounters", "patient_id"): [keys("patients", "patient_id"), keys("patient_updates", "patient_id")],
        ("encounters", "provider_id"): [keys("providers", "provider_id"), keys("provider_updates", "provider_id")],
        ("encounters", "department_id"): [keys("departments", "department_id")],
        ("providers", "specialty_id"): [keys("specialties", "specialty_id")],
        ("providers", "department_id"): [keys("departments", "department_id")],
        ("encounter_diagnoses", "encounter_id"): [keys("encounters", "encounter_id")],
        ("encounter_diagnoses", "diagnosis_id"): [keys("diagnoses", "diagnosis_id")],
        ("encounter_procedures", "encounter_id"): [keys("encounters", "encounter_id")],
        ("encounter_procedures", "procedure_id"): [keys("procedures", "procedure_id")],
        ("billing", "encounter_id"): [keys("encounters", "encounter_id")],
    }


def _distinct_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows, partitioned by ``key``, so that what follows on the key needs no further shuffle of whole rows."""
    return rows.repartition(key).distinct()


def quarantine_reasons(src: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, reason) for every distinct source row that breaks a rule.

    Reasons: 'foreign_key' (a reference with no parent), 'length' (a string
    longer than declared) and 'duplicate_key' (distinct rows sharing a primary
    key). Orphan checks aggregate the referenced values first and join back
    only the missing ones, so a hot reference is never shuffled row by row.
    """
    parents = _parents(src)
    parts = []
    for t in QUARANTINE_TABLES:
        pk = PRIMARY_KEYS[t][0]
        rows = src[t]  # Copies of a row give the same reasons, and those are made distinct at the end.
        for (child, col), plist in parents.items():
            if child != t:
                continue
            missing = Q.missing_parents(rows, col, plist).select(col)
            parts.append(rows.join(missing, col, "left_semi")
                         .select(F.lit(t).alias("table_name"), F.col(pk).alias("row_id"),
                                 F.lit("foreign_key").alias("reason")))
        lens = QUARANTINE_LENGTHS.get(t)
        if lens:
            too_long = F.lit(False)
            for c, n in lens.items():
                too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
            parts.append(rows.where(too_long).select(F.lit(t).alias("table_name"), F.col(pk).alias("row_id"),
                                                     F.lit("length").alias("reason")))
        # Copies have one hash. Two different rows of a key share theirs once in 2**64 cases.
        dup = (rows.select(pk, F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).alias("_h"))
               .groupBy(pk).agg(F.min("_h").alias("_low"), F.max("_h").alias("_high")).where("_low <> _high"))
        parts.append(dup.select(F.lit(t).alias("table_name"), F.col(pk).alias("row_id"),
                                F.lit("duplicate_key").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def quarantine_source_rows(spark: SparkSession, src: dict[str, DataFrame], out: str) -> DataFrame:
    """Write passing rows to ``out/clean/<table>`` and failures to ``out/quarantine``.

    Returns the stored quarantine table read back. A quarantined row id keeps
    every distinct row holding it out of the clean table.
    """
    reasons = quarantine_reasons(src)
    write_table(reasons, f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/quarantine")
    for t in QUARANTINE_TABLES:
        pk = PRIMARY_KEYS[t][0]
        bad = stored.where(F.col("table_name") == t).select(F.col("row_id").alias(pk)).distinct()
        write_table(_distinct_by_key(src[t], pk).join(bad, pk, "left_anti"), f"{out}/clean/{t}")
    return stored


# Ingest

def ingest_source_tables(spark: SparkSession, location: str, out: str) -> DataFrame:
    """Read every source file under its declared schema, drop identical repeats, write typed tables.

    A file whose columns or types differ from the declaration fails the job.
    Values are written unchanged. Returns (table_name, rows_read,
    rows_written), counting the written tables as read back.
    """
    parts = []
    for t in SOURCE_TABLES:
        raw = read_source(spark, location, t, strict=True)
        write_table(raw.distinct(), f"{out}/{t}")
        written = spark.read.schema(SOURCE_SCHEMAS[t]).parquet(f"{out}/{t}")
        a = raw.agg(F.count("*").alias("rows_read")).withColumn("table_name", F.lit(t))
        b = written.agg(F.count("*").alias("rows_written")).withColumn("table_name", F.lit(t))
        parts.append(a.join(b, "table_name").select("table_name", "rows_read", "rows_written"))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def check_event_dates(src: dict[str, DataFrame]) -> DataFrame:
    """(rule, row_id) of source rows whose dates contradict their visit or the patient's birth.

    Rows without the dates a rule compares, or without their encounter or
    patient, break no rule.
    """
    visits = encounters(src).select(
        "encounter_id", "patient_id", "encounter_date", "discharge_date",
        F.to_date("encounter_date").alias("admitted"), F.to_date("discharge_date").alias("discharged"))
    births = W.latest_patients(src).select("patient_id", "date_of_birth")
    stay = visits.select("encounter_id", "admitted", "discharged")

    def broken(rows: DataFrame, rule: str, row_id: str, condition: str) -> DataFrame:
        return rows.where(condition).select(F.lit(rule).alias("rule"), F.col(row_id).alias("row_id")).distinct()

    return (broken(visits, "discharge_before_admission", "encounter_id", "discharge_date < encounter_date")
            .unionByName(broken(visits.join(births, "patient_id"), "admission_before_birth", "encounter_id",
                                "admitted < date_of_birth"))
            .unionByName(broken(src["encounter_procedures"].join(stay, "encounter_id"), "procedure_outside_stay",
                                "encounter_procedure_id", "procedure_date < admitted or procedure_date > discharged"))
            .unionByName(broken(src["billing"].join(stay, "encounter_id"), "claim_before_admission", "billing_id",
                                "claim_date < admitted")))


# Jobs over a folder of source tables.

def check_event_dates_job(spark: SparkSession, location: str) -> DataFrame:
    return check_event_dates(load_sources(spark, location))


def check_unique_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return check_unique_keys(load_sources(spark, location))


def check_foreign_keys_job(spark: SparkSession, location: str) -> DataFrame:
    return check_foreign_keys(load_sources(spark, location))


def check_columns_job(spark: SparkSession, location: str) -> DataFrame:
    return check_columns(load_sources(spark, location))


def check_scd2_versions_job(spark: SparkSession, location: str) -> DataFrame:
    return check_scd2_versions(W.build_patient_history(load_sources(spark, location)))


def reconcile_source_star_job(spark: SparkSession, location: str) -> DataFrame:
    return reconcile(load_sources(spark, location), star_for(spark, location)["fact_encounters"])


def quarantine_source_rows_job(spark: SparkSession, location: str) -> DataFrame:
    return quarantine_source_rows(spark, load_sources(spark, location), fresh_dir(spark, "quarantine"))


def ingest_source_tables_job(spark: SparkSession, location: str) -> DataFrame:
    return ingest_source_tables(spark, location, fresh_dir(spark, "ingest"))

