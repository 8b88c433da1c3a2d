"""A six-encounter dataset aimed at known traps, with results worked out by hand.

All rows are made up for the test. Every encounter uses department 1.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.plans import source_queries as sq
from carestar.plans import star_queries as st
from carestar.plans import warehouse as W
from carestar.plans.load import load_warehouse
from carestar.sources.schemas import SOURCE_SCHEMAS

D, T = dt.date, dt.datetime


def golden(spark, patients=None, extra_encounters=()):
    rows = {
        "specialties": [(1, "Cardiology", "CARD"), (2, "Cardiology", "CARD"), (3, "Oncology", "ONC")],
        "departments": [(1, "Ward A", 1, 20)],
        "providers": [(101, "Ada", "Stone", "MD", 1, 1), (102, "Ben", "Reed", "DO", 2, 1),
                      (103, "Cy", None, "NP", 3, 1)],
        "provider_updates": [],
        "patients": patients or [(1, "Ann", "Lee", D(2000, 2, 29), "F", "M1"),
                                 (2, "Bo", "Kim", D(1950, 6, 15), "M", "M2"),
                                 (3, "Cam", "Diaz", None, None, "M3")],
        "patient_updates": [],
        "diagnoses": [(1, "I10", "Hypertension"), (2, "E11", "Diabetes")],
        "procedures": [(1, "93000", "ECG"), (2, "80053", "Metabolic panel")],
        "encounters": [
            (1, 1, 101, "Inpatient", T(2025, 1, 1, 23, 50), T(2025, 1, 5, 10, 0), 1),
            (2, 1, 101, "ER", T(2025, 1, 5, 18, 0), T(2025, 1, 5, 20, 0), 1),
            (3, 1, 102, "Outpatient", T(2025, 1, 20, 9, 0), None, 1),
            (4, 2, 103, "Inpatient", T(2025, 1, 28, 8, 0), T(2025, 1, 31, 8, 0), 1),
            (5, 2, 103, "ER", T(2025, 3, 2, 9, 0), T(2025, 3, 2, 11, 0), 1),
            (6, 3, 102, "Inpatient", T(2025, 2, 10, 12, 0), None, 1), *extra_encounters],
        "encounter_diagnoses": [(1, 1, 1, 1), (2, 1, 2, 2), (3, 4, 1, 1), (4, 4, 1, 2)],
        "encounter_procedures": [(1, 1, 1, D(2025, 1, 2)), (2, 1, 2, D(2025, 1, 3)), (3, 4, 1, D(2025, 1, 29))],
        "billing": [(1, 1, Decimal("150.00"), Decimal("100.00"), D(2025, 2, 3), "Paid"),
                    (2, 1, Decimal("150.00"), Decimal("100.00"), D(2025, 2, 4), "Paid"),
                    (3, 4, Decimal("80.00"), Decimal("50.00"), D(2025, 1, 31), "Paid")],
    }
    return {t: spark.createDataFrame(r, SOURCE_SCHEMAS[t]) for t, r in rows.items()}


@pytest.fixture()
def src(spark):
    return golden(spark)


@pytest.fixture()
def star(spark, src, scratch):
    return load_warehouse(spark, src, scratch, dt.date(2025, 4, 1))


def test_fact_measures_avoid_fan_out(star):
    f = {r.encounter_id: r for r in star["fact_encounters"].collect()}
    want = {1: (2, 2, "200.00", 4), 2: (0, 0, "0.00", 0), 3: (0, 0, "0.00", None),
            4: (1, 1, "50.00", 3), 5: (0, 0, "0.00", 0), 6: (0, 0, "0.00", None)}
    for eid, (n_dx, n_px, allowed, stay) in want.items():
        r = f[eid]
        assert (r.diagnosis_count, r.procedure_count, str(r.total_allowed_amount), r.length_of_stay_days) == \
            (n_dx, n_px, allowed, stay)
    assert sum(r.total_allowed_amount for r in f.values()) == Decimal("250.00")


def test_dates_and_bridges(star, src):
    assert star["dim_date"].count() == 12
    assert star["bridge_encounter_diagnoses"].count() == 3
    assert star["bridge_encounter_procedures"].count() == 3
    b = {(r.encounter_id, r.diagnosis_id): r for r in W.diagnosis_bridge_rows(src).collect()}
    assert b[(4, 1)].diagnosis_sequence == 2 and not b[(4, 1)].is_primary_diagnosis


def test_monthly_volume_both_forms(star, src):
    assert all(r.total_encounters == 1 and r.unique_patients == 1 for r in sq.monthly_encounters(src).collect())
    assert sq.monthly_encounters(src).count() == 6
    rows = st.monthly_encounters_star(star).collect()
    assert len(rows) == 6 and all(r.total_encounters == 1 for r in rows)


def test_pairs_both_forms(star, src):
    want = {("I10", "93000"): 2, ("I10", "80053"): 1, ("E11", "93000"): 1, ("E11", "80053"): 1}
    assert {(r.icd10_code, r.cpt_code): r.encounter_count for r in sq.diagnosis_procedure_pairs(src).collect()} == want
    assert {(r.icd10_code, r.cpt_code): r.encounter_count
            for r in st.diagnosis_procedure_pairs_star(star).collect()} == want


def test_readmission_by_timestamp_counts_return_visits(src):
    got = {r.specialty_name: (r.total_discharges, r.readmissions, r.readmission_rate)
           for r in sq.readmission_rates_all_specialties(src).collect()}
    assert got == {"Cardiology": (1, 2, 2.0), "Oncology": (1, 0, 0.0)}


def test_readmission_by_date_counts_stays(star):
    got = {r.specialty_name: (r.total_discharges, r.readmissions, r.readmission_rate)
           for r in st.readmission_rate_star(star, limit=None).collect()}
    assert got == {"Cardiology": (1, 1, 1.0), "Oncology": (1, 1, 1.0)}
    assert st.readmission_rate_star(star).collect()[0].specialty_name == "Cardiology"


def test_revenue_by_claim_month_and_admission_month(star, src):
    a = {(r.claim_month, r.specialty_name): str(r.total_allowed_amount)
         for r in sq.revenue_by_specialty(src).collect()}
    assert a == {("2025-02", "Cardiology"): "200.00", ("2025-01", "Oncology"): "50.00"}
    b = {(r.month_name, r.specialty_name): str(r.total_allowed_revenue)
         for r in st.revenue_by_specialty_star(star).collect()}
    assert b == {("January", "Cardiology"): "200.00", ("January", "Oncology"): "50.00",
                 ("February", "Cardiology"): "0.00", ("March", "Oncology"): "0.00"}


def test_type2_two_loads(spark, src, scratch):
    first = load_warehouse(spark, src, scratch, dt.date(2025, 4, 1), replay_feeds=False)
    p = {r.patient_id: r for r in first["dim_patient"].where("patient_key != 0").collect()}
    assert p[3].age_group == "Unknown" and p[1].age == 25
    assert first["dim_provider"].where("provider_id = 103").first().provider_name is None
    changed = golden(spark, patients=[(1, "Ann", "Lee-Park", D(2000, 2, 29), "F", "M1"),
                                      (2, "Bo", "Kim", D(1951, 6, 15), "M", "M2"),
                                      (3, "Cam", "Diaz", None, "F", "M3"),
                                      (4, "Dee", "Fox", D(1990, 1, 1), "F", "M4")],
                     extra_encounters=[(7, 1, 101, "ER", T(2025, 5, 1, 0, 0), T(2025, 5, 1, 2, 0), 1)])
    second = load_warehouse(spark, changed, scratch, dt.date(2025, 5, 1))
    dim = second["dim_patient"].where("patient_key != 0")
    rows = dim.collect()
    assert len(rows) == 6 and sum(r.is_current for r in rows) == 4
    closed = {r.patient_id for r in rows if r.effective_end_date == D(2025, 5, 1)}
    assert closed == {1, 3}
    old_keys = {r.patient_key for r in p.values()}
    assert {r.patient_key for r in rows} >= old_keys
    two = [r for r in rows if r.patient_id == 2]
    assert len(two) == 1 and two[0].date_of_birth == D(1950, 6, 15)
    new1 = [r for r in rows if r.patient_id == 1 and r.is_current][0]
    f7 = second["fact_encounters"].where("encounter_id = 7").first()
    assert f7.patient_key == new1.patient_key
    third = load_warehouse(spark, changed, scratch, dt.date(2025, 5, 1))
    assert sorted(map(tuple, third["dim_patient"].collect())) == sorted(map(tuple, second["dim_patient"].collect()))


def test_unknown_members(star):
    for dim, key in W.KEY_OF.items():
        assert star[dim].where(F.col(key) == 0).count() == 1
    assert star["dim_date"].where("date_key = 0").count() == 0
