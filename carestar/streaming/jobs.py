"""Streaming jobs: counts, revenue, readmission flags, the encounter fact with its keys, and patient history.

Each job reads its source table(s) as a stream of Parquet files in file order
and keeps its result current across micro-batches. No watermark is used: a
late row (an old admission, a claim months after discharge) must be applied,
never dropped. Progress lives in the checkpoint folder; stored results live in
an idempotent changelog (:mod:`carestar.streaming.changelog`), so a stop and
restart, or a replayed batch, gives the same final rows as one batch run.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestar.operators.bands import returns_per_stay
from carestar.operators.scd2 import point_in_time
from carestar.plans import warehouse as W
from carestar.plans.common import encounters, provider_specialty
from carestar.session import fresh_dir
from carestar.sources.schemas import SOURCE_SCHEMAS
from carestar.sources.tables import load_sources, table_path
from carestar.streaming.changelog import (latest_per_key, latest_per_key_grouped, read_batches, read_keys,
                                          run_available, single_file_glob, stream_table, write_batch)
from carestar.streaming.versions import (PATIENTS, PROVIDERS, apply_changes, current_versions, store_registry,
                                         versions_of)


def source_stream(spark: SparkSession, location: str, table: str, max_files: int | None = None) -> DataFrame:
    """A source table read as a stream: a folder of files, or a single extract file."""
    path = table_path(spark, location, table)
    local = path.replace("file:", "")
    if os.path.isfile(local):
        path = single_file_glob(path)
    return stream_table(spark, path, SOURCE_SCHEMAS[table], max_files)


# Encounter counts: Spark's own streaming state.

def stream_encounter_counts(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Running distinct-encounter count per admission date and type.

    Deduplication keeps every seen encounter id in the state store (no
    watermark, since late rows must count); the aggregate emits only changed
    groups each batch, which the changelog stores. Returns the final counts.
    """
    counts = (stream.dropDuplicates(["encounter_id"])
              .groupBy(F.to_date("encounter_date").alias("admit_date"), "encounter_type")
              .agg(F.count("*").alias("encounters")))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: write_batch(df, out, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return encounter_counts_result(spark, out)


def encounter_counts_result(spark: SparkSession, out: str) -> DataFrame:
    stored = read_batches(spark, out, StructType.fromDDL("admit_date date, encounter_type string, encounters bigint"))
    return latest_per_key_grouped(stored, ["admit_date", "encounter_type"]).select(
        "admit_date", "encounter_type", "encounters")


# Revenue by claim month: sums per encounter in Spark's state, joined with their specialty when read.

def stream_revenue_by_claim_month(spark: SparkSession, stream: DataFrame, src: dict[str, DataFrame],
                                  out: str, checkpoint: str) -> DataFrame:
    """Allowed amount per claim month and specialty, from billing read as a stream.

    The stream keeps one sum per encounter and claim month; claims are
    deduplicated in state by billing id, so a copy in a later batch adds
    nothing. Encounters and the providers' latest specialties join these sums
    when the result is read, so a claim that comes before its encounter counts
    as soon as the encounter is there.
    """
    sums = (stream.dropDuplicates(["billing_id"])
            .groupBy("encounter_id", F.date_format("claim_date", "yyyy-MM").alias("claim_month"))
            .agg(F.sum("allowed_amount").alias("allowed")))
    q = (sums.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: write_batch(df, out, bid))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    newest = (read_batches(spark, out, StructType.fromDDL("encounter_id bigint, claim_month string, allowed decimal(22,2)")).groupBy("encounter_id", "claim_month")
              .agg(F.max_by("allowed", "batch_id").alias("allowed")))
    enc = encounters(src).select("encounter_id", "provider_id")
    spec = provider_specialty(src).select("provider_id", "specialty_name")
    return (newest.join(enc, "encounter_id").join(spec, "provider_id").groupBy("claim_month", "specialty_name")
            .agg(F.sum("allowed").cast("decimal(22,2)").alias("total_allowed_amount")))


# Keyed recompute: store raw rows per batch, recompute only the touched keys.

def stream_readmission_flags(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str,
                             days: int = 30) -> DataFrame:
    """Per inpatient discharge: return visits within ``days`` days, kept current as encounters arrive.

    Each batch appends its rows to a stored encounter log, then recomputes the
    flags of every index stay of the patients the batch touched, from all their
    stored encounters, so a late return or a late index stay is applied.
    """
    rows_path, flags_path = f"{out}/encounters", f"{out}/flags"

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows_path, batch_id, key="patient_id")
        touched = batch.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
        seen = read_keys(spark, rows_path, touched, "patient_id", batch_id, batch.schema).dropDuplicates(["encounter_id"])
        write_batch(readmission_flags(seen, days), flags_path, batch_id)

    run_available(stream, checkpoint, apply)
    empty = readmission_flags(spark.createDataFrame([], SOURCE_SCHEMAS["encounters"]), days)
    return latest_per_key(read_batches(spark, flags_path, empty.schema), ["encounter_id"])


def readmission_flags(encounters: DataFrame, days: int = 30) -> DataFrame:
    """(encounter_id, patient_id, returns, first_return_at) for every inpatient discharge."""
    stays = encounters.where((F.col("encounter_type") == "Inpatient") & F.col("discharge_date").isNotNull()
                             & F.col("patient_id").isNotNull())
    r = returns_per_stay(stays, encounters, "patient_id", "encounter_id", "discharge_date", "encounter_id",
                         "encounter_date", days)
    return stays.select("encounter_id", "patient_id").join(r, "encounter_id") \
        .select("encounter_id", "patient_id", "returns", "first_return_at")


# Encounter fact from four streams.

_FACT_TABLES = ["encounters", "encounter_diagnoses", "encounter_procedures", "billing"]


def _tagged(streams: dict[str, DataFrame]) -> DataFrame:
    """Several source streams as one, with the columns of all and the name of the table in ``_table``."""
    cols = {f.name: f.dataType for t in streams for f in SOURCE_SCHEMAS[t].fields}
    parts = [s.select(F.lit(t).alias("_table"), *[(F.col(c) if c in s.columns else F.lit(None).cast(dt)).alias(c)
                                                  for c, dt in cols.items()]) for t, s in streams.items()]
    return reduce(DataFrame.unionByName, parts)


def _gathered() -> list[Column]:
    """What an encounter's tagged rows hold. Sets take a row once, however often it comes."""
    claim = F.when(F.col("_table") == "billing", F.struct("billing_id", "allowed_amount", "claim_amount"))
    return [F.collect_set("diagnosis_id").alias("_diagnoses"), F.collect_set("procedure_id").alias("_procedures"), F.collect_set(claim).alias("_claims"),
            F.max(F.datediff(F.to_date("discharge_date"), F.to_date("encounter_date"))).alias("length_of_stay_days"),
            F.coalesce(F.max(F.col("encounter_type") == "Inpatient"), F.lit(False)).alias("is_readmission_candidate"),
            F.max(F.col("_table") == "encounters").alias("_arrived")]


def _total(amount: str) -> Column:
    """The sum of one amount over the gathered claims."""
    money = "decimal(22,2)"
    return F.aggregate("_claims", F.lit(0).cast(money), lambda total, claim: (total + F.coalesce(claim[amount], F.lit(0))).cast(money)).cast("decimal(12,2)").alias(f"total_{amount}")


def stream_refresh(spark: SparkSession, streams: dict[str, DataFrame], out: str, checkpoint: str) -> DataFrame:
    """Keep the encounter fact's measures current from four source streams.

    The four streams are unioned under one schema and gathered in Spark's own
    state, which has one entry for each encounter: its diagnoses, procedures and
    claims, each once however often and in whichever batch it comes. Each batch
    reads and writes the entries of the encounters it touches, so its cost doesn't
    grow with the history. A late claim or diagnosis updates an old encounter; rows
    of an encounter that hasn't come yet wait in the state and count as soon as it
    is there.
    """
    gathered = _tagged(streams).where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(*_gathered())
    fact = gathered.select("encounter_id", F.size("_diagnoses").alias("diagnosis_count"), F.size("_procedures").alias("procedure_count"),
                           _total("allowed_amount"), _total("claim_amount"), "length_of_stay_days", "is_readmission_candidate", "_arrived")
    run_available(fact, checkpoint, lambda batch, batch_id: write_batch(batch.where("_arrived").drop("_arrived"), out, batch_id), mode="update")
    return latest_per_key_grouped(read_batches(spark, out, StructType.fromDDL(_FACT)), ["encounter_id"])


_FACT = ("encounter_id bigint, diagnosis_count int, procedure_count int, total_allowed_amount decimal(12,2), "
         "total_claim_amount decimal(12,2), length_of_stay_days int, is_readmission_candidate boolean")


# Patient history from the change feed.

def stream_patient_history(spark: SparkSession, registry: DataFrame, feed: DataFrame, out: str,
                           checkpoint: str) -> DataFrame:
    """Type 2 patient dimension kept current from the change feed read as a stream.

    A late row is placed by its ``changed_at`` and may split or reorder versions
    written before. A version keeps its surrogate key across batches and restarts.
    """
    store_registry(PATIENTS, registry, out)
    run_available(feed, checkpoint, lambda batch, batch_id: apply_changes(PATIENTS, registry, batch, out, batch_id))
    return current_versions(spark, PATIENTS, out).select(*W.PATIENT_DIM_COLS)


# Patient and provider keys of encounters, while versions still change.

_KEY_TABLES = ["encounters", PATIENTS.feed, PROVIDERS.feed]


def stream_fact_keys(spark: SparkSession, registries: dict[str, DataFrame], streams: dict[str, DataFrame], out: str,
                     checkpoint: str) -> DataFrame:
    """Encounters with the patient and provider versions valid on admission, from three streams in any order.

    Each batch first updates both dimensions, then looks up its own encounters
    and, again, the stored ones of every patient and provider whose history it
    changed. The fact is stored as one table per dimension, since each is
    looked up by another id; they are joined when the fact is read. Key 0 says
    that no version was valid.
    """
    dims = (PATIENTS, PROVIDERS)
    for dim in dims:
        store_registry(dim, registries[dim.registry], f"{out}/{dim.registry}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for dim in dims:
            folder = f"{out}/{dim.registry}"
            feed = batch.where(F.col("_table") == dim.feed).select(*SOURCE_SCHEMAS[dim.feed].fieldNames())
            apply_changes(dim, registries[dim.registry], feed, folder, batch_id)
            arrived = batch.where("_table = 'encounters'").select("encounter_id", "encounter_date", dim.natural)
            write_batch(arrived, f"{folder}/encounters", batch_id, key=dim.natural)
            again = read_keys(spark, f"{folder}/encounters", feed.select(dim.natural), dim.natural, batch_id, arrived.schema)
            rows = arrived.unionByName(again).dropDuplicates(["encounter_id"])
            versions = versions_of(dim, rows.select(dim.natural), folder, batch_id)
            keyed = point_in_time(rows, versions, dim.natural, "encounter_date", [dim.key])
            write_batch(keyed.select("encounter_id", F.coalesce(dim.key, F.lit(0)).cast("long").alias(dim.key)),
                        f"{folder}/fact_keys", batch_id)
        batch.unpersist()

    run_available(_tagged(streams), checkpoint, apply)
    shown = {PATIENTS: ["gender", "age_group"], PROVIDERS: ["credential"]}
    sides = []
    for dim in dims:
        folder = f"{out}/{dim.registry}"
        keys = latest_per_key_grouped(read_batches(spark, f"{folder}/fact_keys", StructType.fromDDL(f"encounter_id bigint, {dim.key} bigint")),
                                      ["encounter_id"])
        start = F.col("effective_start_date").alias(dim.natural.replace("_id", "_version_start"))
        versions = current_versions(spark, dim, folder).select(dim.key, dim.natural, start, *shown[dim])
        sides.append(keys.join(versions, dim.key, "left").select("encounter_id", *versions.columns))
    return sides[0].join(sides[1], "encounter_id")


# Jobs over a folder of source tables: stream each table's files once, to the end.

def stream_encounter_counts_job(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_dir(spark, "stream-encounter-counts")
    return stream_encounter_counts(spark, source_stream(spark, location, "encounters"), f"{work}/out",
                                   f"{work}/checkpoint")


def stream_revenue_by_claim_month_job(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_dir(spark, "stream-revenue")
    return stream_revenue_by_claim_month(spark, source_stream(spark, location, "billing"),
                                         load_sources(spark, location), f"{work}/out", f"{work}/checkpoint")


def stream_readmission_flags_job(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_dir(spark, "stream-readmission")
    return stream_readmission_flags(spark, source_stream(spark, location, "encounters"), f"{work}/out",
                                    f"{work}/checkpoint")


def stream_refresh_job(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_dir(spark, "stream-refresh")
    streams = {t: source_stream(spark, location, t) for t in _FACT_TABLES}
    return stream_refresh(spark, streams, f"{work}/out", f"{work}/checkpoint")


def stream_patient_history_job(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_dir(spark, "stream-patients")
    src = load_sources(spark, location)
    return stream_patient_history(spark, src["patients"], source_stream(spark, location, "patient_updates"),
                                  f"{work}/out", f"{work}/checkpoint")


def stream_fact_keys_job(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_dir(spark, "stream-fact-keys")
    streams = {t: source_stream(spark, location, t) for t in _KEY_TABLES}
    return stream_fact_keys(spark, load_sources(spark, location), streams, f"{work}/out", f"{work}/checkpoint")
