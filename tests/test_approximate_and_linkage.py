"""Sketch reports within their stated error, exact outliers, and connected components."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carestar.operators.order_stats import kth_smallest
from carestar.plans import approximate as ap
from carestar.plans import linkage as lk
from carestar.plans.oracles import reference_sql
from carestar.sources.schemas import SOURCE_SCHEMAS
from carestar.sources.tables import load_sources
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("where", ["tiny", "odd"])
def test_outliers_match_reference_sql(spark, request, where):
    location = request.getfixturevalue(where)
    got = rows_of_spark(ap.claim_amount_outliers(load_sources(spark, location)))
    want = rows_of_duck(duck(location), reference_sql("claim_amount_outliers"))
    assert_same_rows(got, want)


def test_kth_smallest_matches_sorting(spark):
    rows = [("a", v) for v in [5, 1, 9, 3, 3, 7]] + [(None, v) for v in [2, 8]] + [("b", 1 << 39)]
    df = spark.createDataFrame(rows, "g string, v long")
    n = df.groupBy(F.col("g").alias("ng")).agg(F.count("*").alias("n"))
    keyed = df.join(n, F.col("g").eqNullSafe(F.col("ng"))).select("g", "v", F.ceil(F.col("n") / 2).cast("long")
                                                                    .alias("k"))
    got = {r.g: r.v for r in kth_smallest(keyed, "g", "v", "k", total_bits=41).collect()}
    assert got == {"a": 3, None: 2, "b": 1 << 39}


def test_unique_patients_within_error(spark, odd):
    got = {(r.admit_month, r.encounter_type): r for r in ap.approx_unique_patients(load_sources(spark, odd)).collect()}
    exact = duck(odd).execute("""
        SELECT strftime(encounter_date, '%Y-%m'), encounter_type, count(DISTINCT patient_id), count(DISTINCT encounter_id)
        FROM encounters WHERE patient_id IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for month, typ, patients, encs in exact:
        r = got[(month, typ)]
        assert r.encounters == encs
        assert abs(r.approx_patients - patients) <= max(0.02 * patients, 1 if patients < 50 else 0)


def test_top_diagnoses_and_quantiles(spark, odd):
    src = load_sources(spark, odd)
    top = {r.icd10_code: r for r in ap.approx_top_diagnoses(src).collect()}
    exact = duck(odd).execute("""
        SELECT d.icd10_code, count(*) FROM encounter_diagnoses ed JOIN (SELECT DISTINCT * FROM diagnoses) d
        USING (diagnosis_id) WHERE d.icd10_code IS NOT NULL GROUP BY ALL""").fetchall()
    n = sum(c for _, c in exact)
    for code, c in exact:
        if c >= 0.01 * n:
            assert code in top and abs(top[code].approx_rows - c) <= 0.001 * n
        if c < 0.005 * n:
            assert code not in top
    q = ap.approx_stay_quantiles(src).collect()
    assert q and all(r.median_days <= r.p90_days for r in q)


def test_column_profile_counts(spark, odd):
    prof = {(r.table_name, r.column_name): r for r in ap.approx_column_profile(load_sources(spark, odd)).collect()}
    con = duck(odd)
    assert len(prof) == sum(len(s.fields) for s in SOURCE_SCHEMAS.values())
    for (table, column), r in prof.items():
        rows, nulls, distinct = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE {column} IS NULL), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        assert (r.row_count, r.null_count) == (rows, nulls), (table, column)
        assert abs(r.approx_distinct - distinct) <= max(0.05 * distinct, 1 if distinct < 20 else 0), (table, column)


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_provider_components_match_union_find(spark, odd):
    got = {r.provider_id: r.component_id for r in lk.provider_patient_components(load_sources(spark, odd)).collect()}
    edges = duck(odd).execute("""SELECT DISTINCT provider_id, patient_id FROM encounters
                                 WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL""").fetchall()
    # Brute force: link providers through each shared patient with a union-find.
    by_patient = {}
    for prov, pat in edges:
        by_patient.setdefault(pat, []).append(prov)
    pairs = [(p, p) for p, _ in edges]
    for provs in by_patient.values():
        pairs += [(provs[0], q) for q in provs[1:]]
    assert got == _components(pairs)


def test_patient_clusters_match_union_find(spark, odd):
    got = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in lk.patient_match_clusters(load_sources(spark, odd)).collect()}
    recs = duck(odd).execute("""
        SELECT DISTINCT patient_id, lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')),
               lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')), date_of_birth, mrn
        FROM (SELECT patient_id, first_name, last_name, date_of_birth, mrn FROM patients
              UNION ALL SELECT patient_id, first_name, last_name, date_of_birth, mrn FROM patient_updates)""").fetchall()
    tokens = {}
    for pid, f, l, dob, mrn in recs:
        if mrn is not None:
            tokens.setdefault(("m", mrn), []).append(pid)
        if f is not None and l is not None and dob is not None:
            tokens.setdefault(("n", f, l, dob), []).append(pid)
    pairs = [(pid, pid) for pid, *_ in recs]
    for ids in tokens.values():
        pairs += [(ids[0], q) for q in ids[1:]]
    comp = _components(pairs)
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = {p: (c, size[c]) for p, c in comp.items() if size[c] >= 2}
    assert got == want


def test_patient_clusters_on_built_rows(spark):
    import datetime as dt

    # Made-up registry rows: 1 and 2 share an MRN, 2 and 3 the same name and
    # birth date up to case and spaces, 4 matches nobody, 5 has no birth date.
    reg = [(1, "Ann", "Lee", dt.date(1990, 1, 1), "F", "M-1"),
           (2, "Bea", "Ray", dt.date(1980, 5, 5), "F", "M-1"),
           (3, " bea\t", "RAY ", dt.date(1980, 5, 5), "F", "M-3"),
           (4, "Cy", "Ng", dt.date(1970, 7, 7), "M", None),
           (5, "Bea", "Ray", None, "F", None),
           (3, " bea\t", "RAY ", dt.date(1980, 5, 5), "F", "M-3")]
    feed = [(6, "Dee", "Fox", dt.date(2001, 2, 3), "F", "M-6", dt.datetime(2022, 1, 1)),
            (4, "Cy", "Ng", dt.date(1970, 7, 7), "M", "M-6", dt.datetime(2023, 1, 1))]
    src = {"patients": spark.createDataFrame(reg, SOURCE_SCHEMAS["patients"]),
           "patient_updates": spark.createDataFrame(feed, SOURCE_SCHEMAS["patient_updates"])}
    got = {r.patient_id: (r.cluster_id, r.cluster_size) for r in lk.patient_match_clusters(src).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 6: (4, 2)}
