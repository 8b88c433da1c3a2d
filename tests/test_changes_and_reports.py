"""Source comparison, date checks and the newer star reports."""

from __future__ import annotations

import pytest

from carestar.operators.changes import compare_extracts
from carestar.plans import quality_jobs, star_queries
from carestar.plans.load import star_for
from carestar.plans.oracles import reference_sql
from carestar.sources.tables import load_sources
from carestar.streaming import jobs as streaming
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("name, job", [("check_event_dates", quality_jobs.check_event_dates_job),
                                       ("diagnosis_revenue_split", star_queries.diagnosis_revenue_split_job)])
def test_report_equals_its_sql(spark, odd, name, job):
    assert_same_rows(rows_of_spark(job(spark, odd)), rows_of_duck(duck(odd), reference_sql(name)), tol=1e-6)


def test_compare_extracts(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (2, "b", 1), (3, None, None), (4, "x", 0)], "id long, n string, v int")
    new = spark.createDataFrame([(1, "A", 5), (2, "b", 1), (3, None, None), (5, None, None)], "id long, n string, v int")
    got = {r.row_id: (r.change, r.changed_columns) for r in compare_extracts(old, new, "id").collect()}
    assert got == {1: ("updated", ["n", "v"]), 4: ("deleted", None), 5: ("inserted", None)}
    assert compare_extracts(old, old, "id").isEmpty()


def test_a_return_across_a_rename_counts_for_the_patient(spark):
    # Patient 7 is renamed between a stay and the return; made up for this test.
    star = {
        "fact_encounters": spark.createDataFrame(
            [(1, 1, 1, 1, 20240101, 20240105), (2, 2, 1, 2, 20240110, 20240110), (3, 0, 1, 1, 20240101, 20240102)],
            "encounter_key int, patient_key int, specialty_key int, encounter_type_key int, date_key int, discharge_date_key int"),
        "dim_patient": spark.createDataFrame([(0, None), (1, 7), (2, 7)], "patient_key int, patient_id int"),
        "dim_specialty": spark.createDataFrame([(1, "Surgery")], "specialty_key int, specialty_name string"),
        "dim_encounter_type": spark.createDataFrame([(1, "Inpatient"), (2, "ER")], "encounter_type_key int, encounter_type_code string")}
    assert [tuple(r) for r in star_queries.readmission_rate_star_by_patient(star).collect()] == [("Surgery", 2, 1, 0.5)]
    assert star_queries.readmission_counts_star(star).first().readmissions == 0


def test_report_table_keeps_rows_and_totals(spark, odd):
    table = star_queries.encounter_report_table_job(spark, odd)
    assert not {"first_name", "last_name", "mrn", "date_of_birth", "provider_name"} & set(table.columns)
    got = rows_of_spark(table.select("encounter_id", "total_allowed_amount"))
    assert_same_rows(got, rows_of_spark(star_for(spark, odd)["fact_encounters"].select("encounter_id", "total_allowed_amount")))
    want = rows_of_duck(duck(odd), """
        SELECT e.encounter_id, coalesce(array_to_string(list_sort(list(DISTINCT icd10_code) FILTER (icd10_code IS NOT NULL)), ','), '')
        FROM encounters e LEFT JOIN encounter_diagnoses USING (encounter_id) LEFT JOIN diagnoses USING (diagnosis_id) GROUP BY 1""")
    assert_same_rows(rows_of_spark(table.selectExpr("encounter_id", "array_join(diagnosis_codes, ',')")), want)


def test_claims_that_arrive_before_their_encounter_count_later(spark, tiny, scratch):
    src = load_sources(spark, tiny)
    src["billing"].write.parquet(f"{scratch}/in")
    early = src | {"encounters": src["encounters"].where("encounter_id % 10 <> 0")}

    def run(tables):
        stream = spark.readStream.schema(src["billing"].schema).parquet(f"{scratch}/in")
        return streaming.stream_revenue_by_claim_month(spark, stream, tables, f"{scratch}/out", f"{scratch}/progress")

    run(early)
    src["billing"].write.mode("append").parquet(f"{scratch}/in")
    assert_same_rows(rows_of_spark(run(src)), rows_of_duck(duck(tiny), reference_sql("revenue_by_specialty")))
