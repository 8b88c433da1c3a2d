"""The extract for researchers: its rows, tokens and rare profiles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.plans.common import encounters
from carestar.plans.oracles import reference_sql
from carestar.plans.research import research_extract
from carestar.sources.tables import load_sources
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_extract_matches_reference_sql(spark, request, where):
    location = request.getfixturevalue(where)
    src = load_sources(spark, location)
    # The secret is made up for this test.
    got = research_extract(src, "a secret").withColumn("diagnosis_codes", F.array_join("diagnosis_codes", ",")).cache()
    assert_same_rows(rows_of_spark(got.drop("patient_token")), rows_of_duck(duck(location), reference_sql("research_extract")))
    known = encounters(src).where("patient_id is not null and encounter_date is not null")
    assert sorted(r[1] for r in got.groupBy("patient_token").count().collect()) == \
        sorted(r[1] for r in known.groupBy("patient_id").count().collect())
    shown = got.where("gender is not null or birth_year is not null")
    assert all(r.n >= 10 for r in shown.groupBy("gender", "birth_year").agg(F.countDistinct("patient_token").alias("n")).collect())
    got.unpersist()


def test_tokens_depend_on_the_secret_which_no_plan_shows(spark, tiny):
    src = load_sources(spark, tiny)
    # Secrets made up for this test.
    first, second = (research_extract(src, s).select("patient_token").distinct() for s in ("first secret", "second secret"))
    assert first.count() > 0 and first.join(second, "patient_token").count() == 0
    assert "first secret" not in first._jdf.queryExecution().toString()
