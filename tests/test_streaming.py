"""Streaming jobs equal their batch results across batch sizes, stops and restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from carestar.operators.scd2 import point_in_time
from carestar.plans import source_queries as sq
from carestar.plans import warehouse as W
from carestar.sources.schemas import SOURCE_SCHEMAS
from carestar.sources.tables import load_sources
from carestar.streaming import jobs as S
from carestar.streaming.changelog import stream_table
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


def split(location, table, into, parts):
    """Copy a table into ``parts`` files, in row order, and return their paths."""
    t = pq.read_table(os.path.join(location, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    os.makedirs(into, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(into, f"part-{i:04d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def staged(spark, location, table, scratch, parts=4, max_files=1):
    """A stream over a folder that first holds half of the parts; call the returned hook to add the rest."""
    full = os.path.join(scratch, "all-" + table)
    paths = split(location, table, full, parts)
    live = os.path.join(scratch, "live-" + table)
    os.makedirs(live)
    half = parts // 2
    for p in paths[:half]:
        shutil.copy(p, live)

    def rest():
        for p in paths[half:]:
            shutil.copy(p, live)
    return (lambda: stream_table(spark, live, SOURCE_SCHEMAS[table], max_files)), rest


ENCOUNTER_COUNTS = """
SELECT CAST(encounter_date AS DATE) AS admit_date, encounter_type, count(DISTINCT encounter_id) AS encounters
FROM encounters GROUP BY ALL"""

FLAGS = """
WITH e AS (SELECT DISTINCT * FROM encounters),
s AS (SELECT * FROM e WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL AND patient_id IS NOT NULL)
SELECT s.encounter_id, s.patient_id, count(DISTINCT r.encounter_id) AS returns, min(r.encounter_date) AS first_return_at
FROM s LEFT JOIN e r ON r.patient_id = s.patient_id AND r.encounter_id <> s.encounter_id
 AND r.encounter_date > s.discharge_date AND r.encounter_date <= s.discharge_date + INTERVAL 720 HOUR
GROUP BY ALL"""

FACT = """
WITH e AS (SELECT DISTINCT * FROM encounters),
dx AS (SELECT encounter_id, count(DISTINCT diagnosis_id) AS n FROM encounter_diagnoses GROUP BY ALL),
px AS (SELECT encounter_id, count(DISTINCT procedure_id) AS n FROM encounter_procedures GROUP BY ALL),
b AS (SELECT encounter_id, sum(allowed_amount) AS a, sum(claim_amount) AS c FROM (SELECT DISTINCT * FROM billing) GROUP BY ALL)
SELECT e.encounter_id, CAST(coalesce(dx.n, 0) AS INTEGER), CAST(coalesce(px.n, 0) AS INTEGER),
       coalesce(b.a, 0), coalesce(b.c, 0),
       CAST(datediff('day', CAST(e.encounter_date AS DATE), CAST(e.discharge_date AS DATE)) AS INTEGER),
       coalesce(e.encounter_type = 'Inpatient', false)
FROM e LEFT JOIN dx USING (encounter_id) LEFT JOIN px USING (encounter_id) LEFT JOIN b USING (encounter_id)"""


def test_encounter_counts_survive_a_restart(spark, odd, scratch):
    make, rest = staged(spark, odd, "encounters", scratch)
    out, ck = scratch + "/out", scratch + "/ck"
    S.stream_encounter_counts(spark, make(), out, ck)
    rest()
    got = rows_of_spark(S.stream_encounter_counts(spark, make(), out, ck))
    assert_same_rows(got, rows_of_duck(duck(odd), ENCOUNTER_COUNTS))


def test_revenue_stream_equals_batch(spark, odd, scratch):
    make, rest = staged(spark, odd, "billing", scratch, parts=3, max_files=2)
    src = load_sources(spark, odd)
    out, ck = scratch + "/out", scratch + "/ck"
    S.stream_revenue_by_claim_month(spark, make(), src, out, ck)
    rest()
    got = rows_of_spark(S.stream_revenue_by_claim_month(spark, make(), src, out, ck))
    assert_same_rows(got, rows_of_spark(sq.revenue_by_specialty(src)))


def test_readmission_flags_stream(spark, odd, scratch):
    make, rest = staged(spark, odd, "encounters", scratch)
    out, ck = scratch + "/out", scratch + "/ck"
    S.stream_readmission_flags(spark, make(), out, ck)
    rest()
    got = rows_of_spark(S.stream_readmission_flags(spark, make(), out, ck))
    assert_same_rows(got, rows_of_duck(duck(odd), FLAGS))


def test_fact_refresh_stream(spark, tiny, scratch):
    streams, rests = {}, []
    for t in ["encounters", "encounter_diagnoses", "encounter_procedures", "billing"]:
        make, rest = staged(spark, tiny, t, scratch, parts=2)
        streams[t] = make
        rests.append(rest)
    out, ck = scratch + "/out", scratch + "/ck"
    S.stream_refresh(spark, {t: m() for t, m in streams.items()}, out, ck)
    for r in rests:
        r()
    got = rows_of_spark(S.stream_refresh(spark, {t: m() for t, m in streams.items()}, out, ck))
    assert_same_rows(got, rows_of_duck(duck(tiny), FACT))
    # One entry for each encounter, none for each of its rows.
    assert os.listdir(ck + "/state") == ["0"]


def test_a_late_claim_rewrites_only_its_encounter(spark, odd, scratch):
    names = ["encounters", "encounter_diagnoses", "encounter_procedures", "billing"]
    for t in names:
        os.makedirs(os.path.join(scratch, t))
        shutil.copy(os.path.join(odd, f"{t}.parquet"), os.path.join(scratch, t))
    out, ck = scratch + "/out", scratch + "/ck"

    def refresh():
        streams = {t: stream_table(spark, os.path.join(scratch, t), SOURCE_SCHEMAS[t]) for t in names}
        return {r.encounter_id: r for r in S.stream_refresh(spark, streams, out, ck).collect()}

    before = refresh()
    claims = pq.read_table(os.path.join(odd, "billing.parquet")).to_pylist()
    old = next(c for c in claims if c["encounter_id"] in before and c["allowed_amount"] is not None)
    # Made up for the test: one new claim, one copy of a known claim, and one claim whose encounter never comes.
    rows = [old | {"billing_id": 10**12}, old, old | {"billing_id": 10**12 + 1, "encounter_id": 10**12}]
    (spark.createDataFrame([tuple(r[f.name] for f in SOURCE_SCHEMAS["billing"]) for r in rows], SOURCE_SCHEMAS["billing"])
     .coalesce(1).write.mode("append").parquet(os.path.join(scratch, "billing")))
    after = refresh()
    changed = [k for k in after if after[k] != before.get(k)]
    assert changed == [old["encounter_id"]] and len(after) == len(before)
    assert after[changed[0]].total_allowed_amount == before[changed[0]].total_allowed_amount + old["allowed_amount"]
    assert spark.read.parquet(out).where("batch_id > 0").count() == 1


def test_patient_history_stream_equals_replay(spark, odd, scratch):
    make, rest = staged(spark, odd, "patient_updates", scratch, parts=4, max_files=1)
    src = load_sources(spark, odd)
    out, ck = scratch + "/out", scratch + "/ck"
    S.stream_patient_history(spark, src["patients"], make(), out, ck)
    rest()
    got = S.stream_patient_history(spark, src["patients"], make(), out, ck).drop("patient_key")
    want = W.build_patient_history(src).drop("patient_key")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_patient_versions_keep_their_keys(spark, odd, scratch):
    make, rest = staged(spark, odd, "patient_updates", scratch, parts=4, max_files=1)
    patients = load_sources(spark, odd)["patients"]
    out, ck = scratch + "/out", scratch + "/ck"

    def keys():
        rows = S.stream_patient_history(spark, patients, make(), out, ck).collect()
        assert len({r.patient_key for r in rows}) == len(rows) and all(r.patient_key > 0 for r in rows)
        return {(r.patient_id, r.effective_start_date): r.patient_key for r in rows}

    first = keys()
    rest()
    second = keys()
    assert len(second) > len(first)
    assert all(second[version] == key for version, key in first.items() if version in second)


def test_encounters_follow_versions_that_arrive_later(spark, odd, scratch):
    src = load_sources(spark, odd)
    streams, rests = {}, []
    for t in ["encounters", "patient_updates", "provider_updates"]:
        streams[t], rest = staged(spark, odd, t, scratch, parts=2)
        rests.append(rest)
    out, ck = scratch + "/out", scratch + "/ck"
    # All encounters are there before the second half of either feed.
    rests[0]()
    S.stream_fact_keys(spark, src, {t: make() for t, make in streams.items()}, out, ck)
    for rest in rests[1:]:
        rest()
    got = S.stream_fact_keys(spark, src, {t: make() for t, make in streams.items()}, out, ck)
    want = src["encounters"].dropDuplicates(["encounter_id"]).select("encounter_id", "patient_id", "provider_id", "encounter_date")
    for versions, key, start, more in [(W.build_patient_history(src), "patient_id", "patient_version_start", ["gender", "age_group"]),
                                       (W.build_provider_history(src), "provider_id", "provider_version_start", ["credential"])]:
        shown = versions.withColumn(start, F.col("effective_start_date")).withColumn("found", F.col(key))
        want = point_in_time(want, shown, key, "encounter_date", ["found", start, *more]).drop(key).withColumnRenamed("found", key)
    columns = [c for c in got.columns if not c.endswith("_key")]
    assert_same_rows(rows_of_spark(got.select(columns)), rows_of_spark(want.select(columns)))
    assert got.where("(patient_key = 0) <> (patient_id is null) or (provider_key = 0) <> (provider_id is null)").count() == 0


def test_streams_of_empty_tables_end_with_no_rows(spark, odd, scratch):
    for t in SOURCE_SCHEMAS:
        table = pq.read_table(os.path.join(odd, f"{t}.parquet"))
        pq.write_table(table.slice(0, 0) if t != "patients" else table, os.path.join(scratch, f"{t}.parquet"))
    for job in (S.stream_encounter_counts_job, S.stream_revenue_by_claim_month_job, S.stream_readmission_flags_job, S.stream_refresh_job):
        assert job(spark, scratch).count() == 0
    assert S.stream_patient_history_job(spark, scratch).count() == load_sources(spark, odd)["patients"].select("patient_id").distinct().count()
