"""Long chains of links, stored file order, and loads that failed."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carestar.operators.graph import bipartite_components, connected_components
from carestar.plans.clinical_reports import er_to_inpatient_conversion
from carestar.plans.load import read_fact, star_for, write_fact_months
from carestar.sources.store import commit_load, load_folder, next_load_id
from carestar.plans import warehouse as W


def test_a_chain_of_300_links_is_one_component(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (2000, 2000), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 2000: 2000}


def test_entities_linked_through_a_chain_of_tokens(spark):
    edges = [(i, f"t{i // 2}") for i in range(20)] + [(i + 1, f"u{i}") for i in range(0, 18)] + [(i + 2, f"u{i}") for i in range(0, 18)]
    got = {r.e: r.component for r in bipartite_components(spark.createDataFrame(edges, "e long, t string"), "e", "t").collect()}
    assert got == {i: 0 for i in range(20)}


def test_a_failed_load_is_never_read(spark, tiny, scratch):
    import datetime as dt
    fact = star_for(spark, tiny)["fact_encounters"].select(*W.FACT_COLS)
    day = dt.date(2026, 1, 1)
    write_fact_months(fact, scratch, 1)
    commit_load(spark, scratch, 1, day)
    # The second attempt fails after it wrote a wrong fact; the third touches one year only.
    spark.range(1).write.parquet(f"{load_folder(scratch, 2)}/dim_date")
    write_fact_months(fact.withColumn("total_allowed_amount", F.lit(-1).cast("decimal(12,2)")), scratch, 2)
    third = next_load_id(spark, scratch)
    assert third == 3
    write_fact_months(fact.where("date_key between 20210000 and 20220000"), scratch, third)
    commit_load(spark, scratch, third, day)
    got = read_fact(spark, scratch, third)
    assert got.count() == fact.count() and got.where("total_allowed_amount = -1").count() == 0


def test_conversion_window_is_a_day_at_most():
    with pytest.raises(ValueError):
        er_to_inpatient_conversion({}, hours=25)
