"""The four source-schema reports against their reference SQL."""

from __future__ import annotations

import pytest

from carestar.plans import source_queries as sq
from carestar.plans.oracles import reference_sql
from carestar.sources.tables import load_sources
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = {
    "monthly_encounters": sq.monthly_encounters,
    "diagnosis_procedure_pairs": sq.diagnosis_procedure_pairs,
    "readmission_rates_all_specialties": sq.readmission_rates_all_specialties,
    "readmission_rate": sq.readmission_rate,
    "revenue_by_specialty": sq.revenue_by_specialty,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_report_matches_reference_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    got = rows_of_spark(REPORTS[name](load_sources(spark, location)))
    want = rows_of_duck(duck(location), reference_sql(name))
    assert_same_rows(got, want)


def test_readmission_top_row_is_highest_rate(spark, tiny):
    src = load_sources(spark, tiny)
    every = sq.readmission_rates_all_specialties(src).collect()
    top = sq.readmission_rate(src).collect()
    assert len(top) == 1
    assert top[0].readmission_rate == max(r.readmission_rate for r in every)
