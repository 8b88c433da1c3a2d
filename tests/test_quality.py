"""Integrity checks, quarantine, ingest and reconciliation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestar.plans import quality_jobs as qj
from carestar.plans import warehouse as W
from carestar.plans.oracles import reference_sql
from carestar.sources.tables import SchemaMismatch, load_sources
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

CHECKS = {
    "check_unique_keys": qj.check_unique_keys,
    "check_foreign_keys": qj.check_foreign_keys,
    "check_columns": qj.check_columns,
    "quarantine_source_rows": qj.quarantine_reasons,
}


@pytest.mark.parametrize("name", sorted(CHECKS))
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_check_matches_reference_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    got = rows_of_spark(CHECKS[name](load_sources(spark, location)))
    want = rows_of_duck(duck(location), reference_sql(name))
    assert_same_rows(got, want)


def test_checks_fire_on_dirty_data(spark, odd):
    src = load_sources(spark, odd)
    assert qj.check_unique_keys(src).count() > 0
    assert qj.check_foreign_keys(src).count() > 0


def test_ingest_counts_and_rerun(spark, tiny, scratch):
    first = rows_of_spark(qj.ingest_source_tables(spark, tiny, scratch + "/a"))
    want = rows_of_duck(duck(tiny), reference_sql("ingest_source_tables"))
    assert_same_rows(first, want)
    again = rows_of_spark(qj.ingest_source_tables(spark, tiny, scratch + "/a"))
    assert_same_rows(again, want)


def test_ingest_rejects_a_schema_mismatch(spark, tiny, scratch):
    bad = scratch + "/bad"
    for t in ["specialties"]:
        spark.read.parquet(f"{tiny}/{t}.parquet").withColumn("specialty_id", F.col("specialty_id").cast("int")) \
            .write.parquet(f"{bad}/{t}.parquet")
    with pytest.raises(SchemaMismatch):
        qj.ingest_source_tables(spark, bad, scratch + "/out")


def test_quarantine_splits_rows(spark, odd, scratch):
    src = load_sources(spark, odd)
    q = qj.quarantine_source_rows(spark, src, scratch)
    bad_ids = {r.row_id for r in q.where("table_name = 'billing'").collect()}
    clean = spark.read.parquet(scratch + "/clean/billing")
    assert clean.where(F.col("billing_id").isin(list(bad_ids) or [-1])).count() == 0
    assert clean.count() + len(bad_ids) >= src["billing"].select("billing_id").distinct().count()


def _dim(spark, rows):
    return spark.createDataFrame(rows, "patient_key long, patient_id long, effective_start_date date, "
                                       "effective_end_date date, is_current boolean")


def test_scd2_check_reports_injected_faults(spark):
    d = dt.date
    good = [(1, 1, d(1900, 1, 1), d(2021, 1, 1), False), (2, 1, d(2021, 1, 1), d(9999, 12, 31), True),
            (3, 2, d(1900, 1, 1), d(9999, 12, 31), True),
            # an empty range overlaps nothing
            (4, 3, d(1900, 1, 1), d(2022, 1, 1), False), (5, 3, d(2022, 1, 1), d(2022, 1, 1), False),
            (6, 3, d(2022, 1, 1), d(9999, 12, 31), True)]
    assert qj.check_scd2_versions(_dim(spark, good)).count() == 0
    bad = good + [(7, 2, d(2020, 6, 1), d(9999, 12, 31), True),   # overlap and two current
                  (8, 4, d(1900, 1, 1), d(2020, 1, 1), False)]    # no current version
    got = {(r.patient_id, r.problem) for r in qj.check_scd2_versions(_dim(spark, bad)).collect()}
    assert got == {(2, "overlap"), (2, "current_count"), (4, "current_count")}


def test_patient_history_passes_the_scd2_check(spark, odd):
    hist = W.build_patient_history(load_sources(spark, odd))
    assert qj.check_scd2_versions(hist).count() == 0
