"""Encounter, census and revenue-cycle reports against their reference SQL."""

from __future__ import annotations

import pytest

from carestar.plans import clinical_reports as cr
from carestar.plans.oracles import reference_sql
from carestar.sources.tables import load_sources
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

REPORTS = {
    "readmission_episodes": cr.readmission_episodes,
    "bed_census_daily": cr.bed_census_daily,
    "er_to_inpatient_conversion": cr.er_to_inpatient_conversion,
    "rolling_department_volume": cr.rolling_department_volume,
    "patient_cohort_returns": cr.patient_cohort_returns,
    "provider_panel_size": cr.provider_panel_size,
    "readmission_by_primary_diagnosis": cr.readmission_by_primary_diagnosis,
    "claim_lag": cr.claim_lag,
    "denial_rate_by_specialty": cr.denial_rate_by_specialty,
    "top_diagnoses_by_specialty": cr.top_diagnoses_by_specialty,
    "revenue_growth_yoy": cr.revenue_growth_yoy,
    "diagnosis_cooccurrence": cr.diagnosis_cooccurrence,
    "diagnosis_trajectories": cr.diagnosis_trajectories,
    "patient_encounter_summary": cr.patient_encounter_summary,
}


@pytest.mark.parametrize("name", sorted(REPORTS))
@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_report_matches_reference_sql(spark, request, name, where):
    location = request.getfixturevalue(where)
    got = rows_of_spark(REPORTS[name](load_sources(spark, location)))
    want = rows_of_duck(duck(location), reference_sql(name))
    assert_same_rows(got, want)
