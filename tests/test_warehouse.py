"""Dimensions, bridges, the fact and the star reports against reference SQL and load laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.plans import builders as B
from carestar.plans import star_queries as st
from carestar.plans import warehouse as W
from carestar.plans.load import load_warehouse, star_for
from carestar.plans.oracles import reference_sql
from carestar.sources.tables import load_sources
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

SOURCE_JOBS = {
    "build_dim_date": lambda src: W.build_dim_date(src),
    "build_bridge_diagnoses": lambda src: W.diagnosis_bridge_rows(src).select(
        "encounter_id", "diagnosis_id", "diagnosis_sequence", "is_primary_diagnosis"),
    "build_bridge_procedures": lambda src: W.procedure_bridge_rows(src).select(
        "encounter_id", "procedure_id", "procedure_date_key"),
    "upsert_by_key": B.upsert_registry,
    "business_key_lookup": B.business_key_lookup,
    "build_patient_history": lambda src: W.build_patient_history(src).drop("patient_key"),
    "point_in_time_lookup": lambda src: B.point_in_time_lookup(src, W.build_patient_history(src)),
    "build_provider_history": lambda src: W.build_provider_history(src).drop("provider_key"),
    "scd2_merge": lambda src: W.merge_patient_snapshot(W.build_dim_patient(src), W.latest_patients(src),
                                                       W.DEFAULT_AS_OF).drop("patient_key"),
}

STAR_REPORTS = {
    "monthly_encounters_star": st.monthly_encounters_star,
    "monthly_summary": st.monthly_summary,
    "revenue_by_specialty_star": st.revenue_by_specialty_star,
    "readmission_rate_star": st.readmission_rate_star,
    "diagnosis_procedure_pairs_star": st.diagnosis_procedure_pairs_star,
    "encounters_by_demographics": st.encounters_by_demographics,
    "provider_productivity": st.provider_productivity,
    "department_utilization": st.department_utilization,
    "length_of_stay": st.length_of_stay,
    "claim_margin": st.claim_margin,
    "encounter_complexity": st.encounter_complexity,
    "calendar_activity": st.calendar_activity,
    "diagnosis_utilization": st.diagnosis_utilization,
    "procedure_utilization": st.procedure_utilization,
}


@pytest.mark.parametrize("name", sorted(SOURCE_JOBS))
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_builder_matches_reference_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    got = rows_of_spark(SOURCE_JOBS[name](load_sources(spark, location)))
    assert_same_rows(got, rows_of_duck(duck(location), reference_sql(name)))


@pytest.mark.parametrize("name", sorted(STAR_REPORTS))
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_star_report_matches_reference_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    got = rows_of_spark(STAR_REPORTS[name](star_for(spark, location)))
    assert_same_rows(got, rows_of_duck(duck(location), reference_sql(name)))


def test_type1_dimensions_one_row_per_id_with_stable_keys(spark, odd):
    src = load_sources(spark, odd)
    for name, (table, nk, attrs, key) in W.TYPE1.items():
        dim = W.build_type1(src, name)
        rows = dim.collect()
        assert len(rows) == len({r[nk] for r in rows}) == len({r[key] for r in rows})
        assert min(r[key] for r in rows) >= 1
        changed = src[table].withColumn(attrs[0], F.lit(None).cast(src[table].schema[attrs[0]].dataType))
        merged = {r[nk]: r for r in W.build_type1({table: changed}, name, dim).collect()}
        assert all(merged[r[nk]][key] == r[key] and merged[r[nk]][attrs[0]] is None for r in rows)


def test_rerun_changes_nothing(spark, tiny, scratch):
    src = load_sources(spark, tiny)
    first = load_warehouse(spark, src, scratch)
    snap = {n: rows_of_spark(df) for n, df in first.items()}
    second = load_warehouse(spark, src, scratch)
    for n, df in second.items():
        assert_same_rows(rows_of_spark(df), snap[n])


def test_star_revenue_equals_billed_revenue(spark, odd):
    star = star_for(spark, odd)
    star_total = star["fact_encounters"].agg(F.sum("total_allowed_amount")).first()[0]
    billed = duck(odd).execute("""SELECT sum(allowed_amount) FROM (SELECT DISTINCT * FROM billing)
                                  WHERE encounter_id IN (SELECT encounter_id FROM encounters)""").fetchone()[0]
    assert float(star_total) == pytest.approx(float(billed))
    report = st.revenue_by_specialty_star(star).agg(F.sum("total_allowed_revenue")).first()[0]
    assert float(report) == pytest.approx(float(billed))


def test_pairs_star_equals_source(spark, odd):
    from carestar.plans.source_queries import diagnosis_procedure_pairs
    a = rows_of_spark(st.diagnosis_procedure_pairs_star(star_for(spark, odd)))
    b = rows_of_spark(diagnosis_procedure_pairs(load_sources(spark, odd)))
    assert_same_rows(a, b)


def test_calendar_is_gap_free(spark, odd):
    got = rows_of_spark(B.calendar_dimension(load_sources(spark, odd)))
    assert_same_rows(got, rows_of_duck(duck(odd), reference_sql("calendar_dimension")))


def test_provider_as_of_one_version_each(spark, odd):
    src = load_sources(spark, odd)
    rows = B.dim_provider_as_of(W.build_provider_history(src), B.SNAPSHOT_DATE).collect()
    ids = [r.provider_id for r in rows]
    assert len(ids) == len(set(ids))
    n = duck(odd).execute("SELECT count(*) FROM (SELECT provider_id FROM providers UNION "
                          "SELECT provider_id FROM provider_updates)").fetchone()[0]
    assert len(ids) == n


def test_write_warehouse_round_trip(spark, tiny, scratch):
    from carestar.plans.load import read_star, write_warehouse
    star = star_for(spark, tiny)
    stored = write_warehouse(spark, star, scratch)
    again = read_star(spark, scratch)
    for name in W.STAR_TABLES:
        cols = W.FACT_COLS if name == "fact_encounters" else star[name].columns
        assert_same_rows(rows_of_spark(again[name].select(*cols)), rows_of_spark(star[name].select(*cols)))
    assert set(stored) == set(W.STAR_TABLES)
