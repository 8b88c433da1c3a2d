"""Steps over an encounter's rows bring them together once, and still count copies once."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from carestar.operators.quality import missing_parents
from carestar.plans import clinical_reports as C
from carestar.plans import source_queries as S
from carestar.plans import star_queries as Q
from carestar.plans import warehouse as W
from carestar.plans.models import _encounter_features
from carestar.plans.quality_jobs import quarantine_reasons
from carestar.sources.schemas import SOURCE_SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


@pytest.fixture()
def source(spark):
    """Made up for the test: two encounters, one with a claim and a diagnosis that come twice."""
    day = dt.datetime(2024, 1, 5)
    rows = {"encounters": [{"encounter_id": 1, "patient_id": 7, "encounter_date": day}, {"encounter_id": 2, "patient_id": 7, "encounter_date": day + dt.timedelta(3)}],
            "diagnoses": [{"diagnosis_id": 1, "icd10_code": "A"}, {"diagnosis_id": 2, "icd10_code": "B"}, {"diagnosis_id": 3, "icd10_code": "C"}],
            "encounter_diagnoses": [{"encounter_diagnosis_id": i, "encounter_id": e, "diagnosis_id": d, "diagnosis_sequence": s}
                                    for i, e, d, s in [(1, 1, 1, 1), (1, 1, 1, 1), (2, 1, 2, 2), (3, 1, 2, 3), (4, 2, 3, 1), (5, 9, 3, 1)]],
            "encounter_procedures": [{"encounter_procedure_id": 1, "encounter_id": 2, "procedure_id": 5}],
            "billing": [{"billing_id": i, "encounter_id": 1, "allowed_amount": Decimal("2.50"), "claim_amount": Decimal("4.00")} for i in (1, 1, 2)]}
    return {t: spark.createDataFrame([tuple(r.get(f.name) for f in SOURCE_SCHEMAS[t]) for r in found], SOURCE_SCHEMAS[t]) for t, found in rows.items()}


def test_measures_of_an_encounter_need_one_shuffle(source):
    measures = W.encounter_measures(source)
    assert plan(measures).count("Exchange") == 1
    assert {tuple(r) for r in measures.collect()} == {(1, 2, 0, Decimal("5.00"), Decimal("8.00")), (2, 0 + 1, 1, None, None), (9, 1, 0, None, None)}


def test_a_bridge_keeps_the_newest_row_of_a_pair(source):
    rows = {(r.encounter_id, r.diagnosis_id): r.diagnosis_sequence for r in W.diagnosis_bridge_rows(source).collect()}
    assert rows == {(1, 1): 1, (1, 2): 3, (2, 3): 1}


def test_codes_are_paired_without_a_second_read(source):
    pairs = C.diagnosis_cooccurrence(source)
    assert [tuple(r) for r in pairs.collect()] == [("A", "B", 1)]
    onsets = C.diagnosis_trajectories(source)
    assert {(r.first_code, r.next_code, r.patients, r.avg_days) for r in onsets.collect()} == {("A", "C", 1, 3.0), ("B", "C", 1, 3.0)}
    # Made-up rows are scanned as one LocalTableScan or ExistingRDD for each table: codes, their names and encounters.
    assert plan(pairs).count("Scan ") == 3 and plan(onsets).count("Scan ") == 3


def test_code_use_is_counted_without_copies_of_each_row(spark):
    # Made up for the test: two diagnoses share a code, and encounter 1 has both.
    star = {"bridge_encounter_diagnoses": spark.createDataFrame([(1, 1, 1, True), (1, 2, 2, False), (2, 2, 2, None), (3, 3, 1, True)],
                                                                W.MONTHLY_SCHEMAS["bridge_encounter_diagnoses"]),
            "dim_diagnosis": spark.createDataFrame([(1, "A"), (2, "A"), (3, None)], "diagnosis_key bigint, icd10_code string")}
    used = Q.diagnosis_utilization(star)
    assert {tuple(r) for r in used.collect()} == {("A", 2, 1), (None, 1, 1)}
    assert "Expand" not in plan(used)


def test_codes_are_paired_without_joining_whole_tables(spark, source):
    # Made up for the test: encounter 2 has one diagnosis, and a procedure without a code.
    pairs = S.diagnosis_procedure_pairs(source | {"procedures": spark.createDataFrame([(5, None, None), (6, "X", None)], SOURCE_SCHEMAS["procedures"])})
    assert [tuple(r) for r in pairs.collect()] == [("C", None, 1)]
    # Only the two code tables are joined.
    assert plan(pairs).count("Join") == 2


def test_missing_parents_are_found_without_a_join(spark):
    # Made-up values: 9 comes twice and 8 once without a parent.
    child = spark.createDataFrame([(1,), (9,), (9,), (8,), (None,), (2,)], "parent_id long")
    missing = missing_parents(child, "parent_id", [spark.createDataFrame([(1,), (1,), (None,)], "id long"), spark.createDataFrame([(2,)], "id long")])
    assert {tuple(r) for r in missing.collect()} == {(9, 2), (8, 1)}
    assert "Join" not in plan(missing)


def test_model_features_gather_codes_once(spark, source):
    # Made up for the test: a patient without a birth date.
    patients = {t: spark.createDataFrame([(7,) + (None,) * (len(SOURCE_SCHEMAS[t]) - 1)], SOURCE_SCHEMAS[t]) for t in ("patients", "patient_updates")}
    features = _encounter_features(source | patients)
    assert {(r.encounter_id, r.n_dx, r.n_px, r.dx_chapter) for r in features.collect()} == {(1, 2.0, 0.0, "A"), (2, 1.0, 1.0, "C")}
    assert plan(features).count("REPARTITION_BY_COL") == 1


def test_rows_are_checked_without_shuffling_them_whole(spark):
    # Made up for the test: claim 2 has two different rows, in which a value and a missing one change places; claim 1 comes twice.
    rows = {t: [(1,) + (None,) * (len(SOURCE_SCHEMAS[t]) - 1)] for t in SOURCE_SCHEMAS}
    a, b = Decimal("1.00"), None
    rows["billing"] = [(1, 1, a, a, None, None), (1, 1, a, a, None, None), (2, 1, a, b, None, None), (2, 1, b, a, None, None), (3, 4, a, a, None, "x" * 51)]
    reasons = quarantine_reasons({t: spark.createDataFrame(r, SOURCE_SCHEMAS[t]) for t, r in rows.items()})
    assert {tuple(r) for r in reasons.collect()} == {("billing", 2, "duplicate_key"), ("billing", 3, "foreign_key"), ("billing", 3, "length")}
    assert not [line for line in plan(reasons).splitlines() if "Exchange" in line and "claim_amount" in line]


def test_a_report_row_gathers_both_kinds_of_codes_at_once(spark):
    # Made up for the test: one encounter with two diagnoses and no procedure.
    def table(name: str, rows: list[tuple], schema: str):
        return {name: spark.createDataFrame(rows, schema)}

    star = (table("fact_encounters", [(1, 5, 20240105, None, 1, 1, 1, 1, 1, 2, 0, None, None, None, False)], W.MONTHLY_SCHEMAS["fact_encounters"])
            | table("bridge_encounter_diagnoses", [(1, 1, 1, True), (1, 2, 2, False)], W.MONTHLY_SCHEMAS["bridge_encounter_diagnoses"])
            | table("bridge_encounter_procedures", [(2, 1, None)], W.MONTHLY_SCHEMAS["bridge_encounter_procedures"])
            | table("dim_diagnosis", [(1, "B"), (2, "A")], "diagnosis_key long, icd10_code string")
            | table("dim_procedure", [(1, "X")], "procedure_key long, cpt_code string")
            | table("dim_patient", [(1, 7, "F", "18-34")], "patient_key long, patient_id long, gender string, age_group string")
            | table("dim_provider", [(1, 3, "MD")], "provider_key long, provider_id long, credential string")
            | table("dim_department", [(1, "East")], "department_key long, department_name string")
            | table("dim_specialty", [(1, "Surgery")], "specialty_key long, specialty_name string")
            | table("dim_encounter_type", [(1, "ER")], "encounter_type_key long, encounter_type_code string"))
    report = Q.encounter_report_table(star)
    assert [(r.encounter_id, r.department_name, r.diagnosis_codes, r.procedure_codes) for r in report.collect()] == [(5, "East", ["A", "B"], [])]
    assert sum("ObjectHashAggregate" in line for line in plan(report).splitlines()) == 2
