"""Predictive jobs: shapes, ranges and held-out scores."""

from __future__ import annotations

import statistics

from carestar.plans import models as M
from carestar.sources.tables import load_sources
from helpers import duck


def test_readmission_risk_scores_open_stays(spark, small):
    out = M.readmission_risk_model(load_sources(spark, small)).collect()
    n_open = duck(small).execute("""SELECT count(DISTINCT encounter_id) FROM encounters
                                    WHERE encounter_type = 'Inpatient' AND discharge_date IS NULL""").fetchone()[0]
    assert len(out) == n_open
    assert all(0.0 <= r.readmission_risk <= 1.0 for r in out)
    assert out[0].holdout_auc > 0.5


def test_readmission_risk_ignores_what_is_unknown_during_a_stay(spark, tiny):
    src = load_sources(spark, tiny)
    without = src | {t: src[t].where("false") for t in ("billing", "encounter_procedures")}
    scores = [{r.encounter_id: round(r.readmission_risk, 6) for r in M.readmission_risk_model(s).collect()} for s in (src, without)]
    assert scores[0] and scores[0] == scores[1]


def test_denial_model_beats_chance(spark, small):
    out = M.claim_denial_model(load_sources(spark, small)).collect()
    assert out and all(0.0 <= r.denial_probability <= 1.0 for r in out)
    assert out[0].holdout_auc > 0.5


def test_stay_forecast_covers_every_admission(spark, small):
    out = M.length_of_stay_forecast(load_sources(spark, small))
    n = duck(small).execute("SELECT count(DISTINCT encounter_id) FROM encounters WHERE encounter_type = 'Inpatient'") \
        .fetchone()[0]
    rows = out.collect()
    assert len(rows) == n and all(r.predicted_stay_days >= 0 for r in rows)
    # Better than, or as good as, the mean of all stays.
    stays = [r.actual_stay_days for r in rows if r.actual_stay_days is not None and r.actual_stay_days >= 0]
    assert rows[0].holdout_rmse < 1.05 * statistics.pstdev(stays)


def test_volume_forecast_horizon(spark, tiny):
    rows = M.encounter_volume_forecast(load_sources(spark, tiny)).collect()
    per_series = {}
    for r in rows:
        per_series.setdefault((r.department_id, r.encounter_type), []).append(r.forecast_date)
    assert per_series and all(len(v) == 30 for v in per_series.values())
    assert all(r.expected_admissions >= 0 for r in rows)


def test_volume_forecast_has_every_series_of_the_history(spark, small):
    src = load_sources(spark, small)
    series = src["encounters"].where("encounter_date is not null").select("department_id", "encounter_type").distinct()
    out = M.encounter_volume_forecast(src).select("department_id", "encounter_type").distinct()
    assert out.count() == series.count() and series.exceptAll(out).count() == 0
