"""Domain-free operators on rows built by the tests, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carestar.operators import bands, keys, lookup, merge, scd2, sessions
from carestar.functions import completed_years, epoch_micros, rate_half_up


def test_upsert_overwrites_with_nulls_and_keeps_absent(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k long, v string, w string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k long, v string")
    got = {r.k: (r.v, r.w) for r in merge.upsert(target, source, "k", ["v"]).collect()}
    assert got == {1: ("a", "x"), 2: (None, "y"), 3: ("c", None)}
    merged = spark.createDataFrame([(k, v, w) for k, (v, w) in got.items()], "k long, v string, w string")
    again = merge.upsert(merged, source, "k", ["v"])
    assert {r.k: (r.v, r.w) for r in again.collect()} == got


def test_latest_state_prefers_newest_feed_row(spark):
    base = spark.createDataFrame([(1, "base"), (2, "base")], "k long, v string")
    feed = spark.createDataFrame([(1, "old", dt.datetime(2021, 1, 1)), (1, "new", dt.datetime(2022, 1, 1)),
                                  (3, "only", dt.datetime(2020, 1, 1))], "k long, v string, changed_at timestamp_ntz")
    got = {r.k: r.v for r in merge.latest_state(base, feed, "k").collect()}
    assert got == {1: "new", 2: "base", 3: "only"}


def test_keys_are_stable_and_order_free(spark):
    ids = list(range(0, 5000, 7))
    rows = spark.createDataFrame([(i,) for i in ids], "k long")
    a = {r.k: r.key for r in keys.assign_keys(rows, None, "k", "key").collect()}
    b = {r.k: r.key for r in keys.assign_keys(rows.repartition(13).orderBy(F.rand(3)), None, "k", "key").collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(ids) + 1))
    existing = spark.createDataFrame(list(a.items()), "k long, key long")
    more = spark.createDataFrame([(i,) for i in ids[:10] + [1, 2, 3]], "k long")
    c = {r.k: r.key for r in keys.assign_keys(more, existing, "k", "key").collect()}
    assert all(c[k] == a[k] for k in a)
    assert sorted(c[k] for k in (1, 2, 3)) == [len(ids) + 1, len(ids) + 2, len(ids) + 3]


def test_rank_by_is_exact(spark):
    vals = random.Random(5).sample(range(10**9), 3000)
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    got = {r.v: r.r for r in keys.rank_by(df, "v", "r", buckets=16).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(vals))}


def test_lookup_keys_unknown_or_drop(spark):
    rows = spark.createDataFrame([(1, 10), (2, None), (3, 99)], "id long, nk long")
    dim = spark.createDataFrame([(5, 10), (0, None)], "key long, nk long")
    keep = {r.id: r.key for r in lookup.lookup_keys(rows, dim, "nk", "nk", "key").collect()}
    assert keep == {1: 5, 2: 0, 3: 0}
    drop = {r.id: r.key for r in lookup.lookup_keys(rows, dim, "nk", "nk", "key", on_missing="drop").collect()}
    assert drop == {1: 5}


def test_rollup_children_does_not_fan_out(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    dx = spark.createDataFrame([(1, 1), (1, 2), (1, 3)], "id long, d long")
    bill = spark.createDataFrame([(1, 10), (1, 20)], "id long, amt long")
    got = {r.id: (r.n, r.total) for r in lookup.rollup_children(
        parent, "id", [(dx, [F.count("*").alias("n")]), (bill, [F.sum("amt").alias("total")])],
        {"n": F.lit(0), "total": F.lit(0)}).collect()}
    assert got == {1: (3, 30), 2: (0, 0)}


def test_calendar_is_inclusive(spark):
    assert lookup.calendar(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 1)).count() == 4


def test_scd2_expire_is_null_safe(spark):
    d = dt.date
    dim = spark.createDataFrame([(1, None, d(1900, 1, 1), d(9999, 12, 31), True),
                                 (2, "x", d(1900, 1, 1), d(9999, 12, 31), True)],
                                "k long, v string, effective_start_date date, effective_end_date date, is_current boolean")
    snap = spark.createDataFrame([(1, "now"), (2, "x")], "k long, v string")
    got = {r.k: (r.effective_end_date, r.is_current)
           for r in scd2.scd2_expire(dim, snap, "k", ["v"], d(2025, 1, 1)).collect()}
    assert got == {1: (d(2025, 1, 1), False), 2: (d(9999, 12, 31), True)}


def test_completed_years_and_rates(spark):
    rows = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2018, 2, 28)), (dt.date(2000, 2, 29), dt.date(2018, 3, 1)),
                                  (dt.date(2021, 5, 1), dt.date(2020, 1, 1)), (None, dt.date(2020, 1, 1))],
                                 "b date, a date")
    assert [r.y for r in rows.select(completed_years("b", "a").alias("y")).collect()] == [17, 18, -1, None]
    r = spark.range(1).select(rate_half_up(F.lit(1), F.lit(32)).alias("x"), rate_half_up(F.lit(1), F.lit(0)).alias("z"))
    assert r.first().x == 0.0313 and r.first().z is None


def _random_visits(seed, patients=6, n=120):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        p = rnd.randrange(patients) if rnd.random() > 0.05 else None
        start = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 200))
        end = start + dt.timedelta(minutes=rnd.randrange(-600, 60 * 24 * 10))
        rows.append((i, p, start, end if rnd.random() > 0.1 else None, rnd.choice(["A", "B", None])))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_distinct_returns_match_brute_force(spark, seed):
    rows = _random_visits(seed)
    df = spark.createDataFrame(rows, "id long, p long, s timestamp_ntz, e timestamp_ntz, g string")
    got = {(r.g, r.id) for r in bands.distinct_returns(df, df, "p", "g", "e", "s", "id").collect()}
    window = dt.timedelta(days=30)
    want = {(x[4], y[0]) for x in rows for y in rows
            if x[1] is not None and x[1] == y[1] and x[3] is not None and x[3] < y[2] <= x[3] + window}
    assert got == want


@pytest.mark.parametrize("seed", [3, 4])
def test_returns_per_stay_match_brute_force(spark, seed):
    rows = _random_visits(seed)
    df = spark.createDataFrame(rows, "id long, p long, s timestamp_ntz, e timestamp_ntz, g string")
    got = {r.id: (r.returns, r.first_return_at) for r in bands.returns_per_stay(df, df, "p", "id", "e", "id", "s").collect()}
    window = dt.timedelta(days=30)
    want = {}
    for x in rows:
        hits = [y for y in rows if x[1] is not None and y[1] == x[1] and y[0] != x[0] and x[3] is not None
                and x[3] < y[2] <= x[3] + window]
        want[x[0]] = (len(hits), min((y[2] for y in hits), default=None))
    assert got == want


@pytest.mark.parametrize("seed", [5, 6])
def test_returns_by_date_match_brute_force(spark, seed):
    rows = _random_visits(seed)
    df = (spark.createDataFrame(rows, "id long, p long, s timestamp_ntz, e timestamp_ntz, g string")
          .withColumn("sd", F.to_date("s")).withColumn("ed", F.to_date("e")))
    got = {r.id for r in bands.has_return_by_date(df, df, "p", "ed", "sd").collect()}
    want = {x[0] for x in rows for y in rows
            if x[1] is not None and x[1] == y[1] and x[3] is not None
            and 0 < (y[2].date() - x[3].date()).days <= 30}
    assert got == want


@pytest.mark.parametrize("seed", [7, 8])
def test_episodes_match_brute_force(spark, seed):
    rows = [r for r in _random_visits(seed, patients=3, n=90) if r[1] is not None]
    df = (spark.createDataFrame(rows, "id long, p long, s timestamp_ntz, e timestamp_ntz, g string")
          .select("id", "p", epoch_micros("s").alias("su"),
                  F.when(F.col("e") >= F.col("s"), epoch_micros("e")).otherwise(epoch_micros("s")).alias("eu"),
                  (F.year("s") * 12 + F.month("s")).alias("m")))
    gap = 30 * 24 * 3600 * 1_000_000
    got = {r.id: (r.episode_number, r.position, r.episode_size)
           for r in sessions.episodes(df, "p", "id", "su", "eu", gap, "m").collect()}
    want = {}
    for p in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: (r[2], r[0]))
        ep, pos, prev_end, members = 0, 0, None, []
        for r in mine:
            end = r[3] if r[3] is not None and r[3] >= r[2] else r[2]
            if prev_end is None or r[2] - prev_end > dt.timedelta(days=30):
                ep, pos = ep + 1, 0
                members.append([])
            pos += 1
            members[-1].append(r[0])
            want[r[0]] = [ep, pos]
            prev_end = end
        for group in members:
            for i in group:
                want[i] = (want[i][0], want[i][1], len(group))
    assert got == want


def test_patient_identity_counts_people_or_versions(spark):
    from carestar.plans import star_queries as st
    fact = spark.createDataFrame([(1, 11), (2, 12), (3, 0), (4, 0)], "encounter_key long, patient_key long")
    dim = spark.createDataFrame([(11, 7), (12, 7), (0, None)], "patient_key long, patient_id long")
    star = {"dim_patient": dim}
    by_version = st.patient_identity(fact, star, "patient_key").agg(F.countDistinct("_who")).first()[0]
    by_person = st.patient_identity(fact, star, "patient_id").agg(F.countDistinct("_who")).first()[0]
    assert (by_version, by_person) == (3, 2)
    with pytest.raises(ValueError):
        st.patient_identity(fact, star, "name")
