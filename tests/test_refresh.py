"""Refreshes by arrival: late rows, failed attempts, monthly files and stored summaries."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carestar.operators.changes import changed_keys, row_digests, with_change
from carestar.plans import stored_summaries as summaries
from carestar.plans.load import  star_for
from carestar.plans.star_queries import diagnosis_procedure_pairs_star
from helpers import assert_same_rows, rows_of_spark

DAY = dt.date(2026, 1, 1)
MEASURES = ["encounter_id", "date_key", "discharge_date_key", "diagnosis_count", "procedure_count", "total_allowed_amount", "length_of_stay_days"]


def test_patient_sets_count_each_patient_once(spark, odd):
    star = star_for(spark, odd)
    got = summaries.unique_patients_by_period(summaries.monthly_patients(star))
    fact = (star["fact_encounters"].where("date_key is not null").join(star["dim_patient"].where("patient_key <> 0"), "patient_key", "left")
            .join(star["dim_specialty"], "specialty_key").join(star["dim_encounter_type"], "encounter_type_key")
            .withColumn("year", F.floor(F.col("date_key") / 10000)))
    counts = [F.count("*"), F.countDistinct("patient_id")]
    shown = [F.year("period_start"), "total_encounters", "unique_patients"]
    assert_same_rows(rows_of_spark(got.where("period = 'year' and scope = 'hospital'").select(*shown)), rows_of_spark(fact.groupBy("year").agg(*counts)))
    groups = ["specialty_name", "encounter_type_code"]
    assert_same_rows(rows_of_spark(got.where("period = 'year' and scope = 'group'").select(*groups, *shown)),
                     rows_of_spark(fact.groupBy(*groups, "year").agg(*counts)))


def test_digests_see_every_difference(spark):
    """Made-up rows: reordered, repeated, moved between columns, altered, new and gone."""
    old = spark.createDataFrame([(1, 5, None), (1, 6, 7), (2, 1, None), (3, 1, 1), (4, 1, 1), (6, 2, 2), (None, 1, 1)], "id int, a int, b int")
    new = spark.createDataFrame([(7, 1, 6), (None, 1, 5), (None, 2, 1), (1, 3, 1), (1, 3, 1), (2, 4, 1), (8, 5, 8), (9, None, 9)], "b int, id int, a int")
    digests = [row_digests([t], "id") for t in (old, new)]
    moved = spark.createDataFrame([(2, None, 1)], "id int, a int, b int")
    assert {r.id for r in changed_keys(*digests, "id").collect()} == {3, 4, 5, 6}
    assert changed_keys(row_digests([old.where("id = 2")], "id"), row_digests([moved], "id"), "id").count() == 1
    changes = with_change(old.where("id in (2, 3)"), moved.union(moved.withColumn("id", F.lit(9))), ["id"], ["a", "b"])
    assert {r.id: r.change for r in changes.collect()} == {2: "updated", 9: "added"}
