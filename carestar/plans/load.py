"""Full and repeated loads of the clinical star into a warehouse location."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import key_to_date
from carestar.operators.changes import row_digests
from carestar.plans import warehouse as W
from carestar.session import fresh_dir
from carestar.sources.store import (MONTH, commit_load, committed_load, latest_load, load_folder, next_load_id, read_months, read_tables,
                                    write_months, write_table)
from carestar.sources.tables import load_sources

# Column order inside a month's files.
MONTHLY_ORDER = {"fact_encounters": ["specialty_key", "date_key"], "bridge_encounter_diagnoses": ["encounter_key"],
                 "bridge_encounter_procedures": ["encounter_key"]}
# Tables that a load reads to find what changed: the digest's name, its key and the tables that carry the key.
ARRIVALS = {"encounters": ("encounter_id", ["encounters", "encounter_diagnoses", "encounter_procedures", "billing"]),
            "patients": ("patient_id", ["patients", "patient_updates"]), "providers": ("provider_id", ["providers", "provider_updates"])}


def write_fact_months(fact: DataFrame, location: str, load_id: int) -> None:
    """Write fact rows as the months' versions of load ``load_id``; month 0 of year 0 has those without an admission date."""
    d = key_to_date("date_key")
    rows = (fact.select(*W.FACT_COLS).withColumn("admit_year", F.coalesce(F.year(d), F.lit(0)))
            .withColumn("admit_month", F.coalesce(F.month(d), F.lit(0))))
    write_months(rows, location, "fact_encounters", load_id, MONTHLY_ORDER["fact_encounters"])


def write_bridges(bridges: dict[str, DataFrame], location: str, load_id: int) -> None:
    """Write bridge rows as their months' versions of load ``load_id``."""
    for name, rows in bridges.items():
        write_months(rows, location, name, load_id, MONTHLY_ORDER[name])


def written_max_key(fact: DataFrame, before: int | None) -> int:
    """The largest fact key: the earlier maximum, or the largest that ``fact``, what a load wrote, holds."""
    return max(before or 0, fact.agg(F.max("encounter_key")).first()[0] or 0)


def read_fact(spark: SparkSession, location: str, up_to_load: int) -> DataFrame:
    """The fact as of load ``up_to_load``: each month from the newest load that wrote it."""
    return read_monthly(spark, location, "fact_encounters", up_to_load)


def read_monthly(spark: SparkSession, location: str, table: str, up_to_load: int) -> DataFrame:
    return read_months(spark, location, table, up_to_load, W.MONTHLY_SCHEMAS[table])


def source_digests(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For encounters, patients and providers: a digest of everything that the source holds under each id."""
    return {f"digests_{name}": row_digests([src[t] for t in tables], key) for name, (key, tables) in ARRIVALS.items()}


def _read_star_tables(spark: SparkSession, location: str, load: dict) -> dict[str, DataFrame]:
    tables = read_tables(spark, load["folder"], W.DIMENSIONS)
    return tables | {t: read_monthly(spark, location, t, load["load_id"]) for t in W.MONTHLY_SCHEMAS}


def write_tables(tables: dict[str, DataFrame], folder: str, parallel: int = 4) -> None:
    """Write independent tables as concurrent Spark jobs.

    Dimension tables are small, so one at a time they leave most executor
    slots idle; submitting up to ``parallel`` writes at once lets the
    scheduler overlap them. Any failure is raised after all writes end.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write_table, df, f"{folder}/{name}") for name, df in tables.items()]
        for f in futures:
            f.result()


def read_star(spark: SparkSession, location: str, load_id: int | None = None) -> dict[str, DataFrame] | None:
    """The tables as a committed load left them, by default the latest; None if there is no such load."""
    load = committed_load(spark, location, load_id)
    return None if load is None else _read_star_tables(spark, location, load)


def load_warehouse(spark: SparkSession, src: dict[str, DataFrame], location: str,
                   as_of: dt.date = W.DEFAULT_AS_OF, replay_feeds: bool = True) -> dict[str, DataFrame]:
    """Load (or refresh) the star at ``location`` and return its stored tables.

    Writes the dimensions, then the fact (partitioned by admission month),
    then the bridges into a new load folder, re-reading each tier so later
    tiers see stored keys. The first load
    replays the type 2 histories from the change feeds; later loads merge the
    latest snapshot at ``as_of``. A rerun over the same inputs stores the same
    rows and keys.
    """
    prev = read_star(spark, location)
    last = latest_load(spark, location)
    load_id = next_load_id(spark, location)
    out = load_folder(location, load_id)

    dims = W.build_dimensions(src, prev, as_of, replay_feeds)
    write_tables({name: dims[name] for name in W.DIMENSIONS} | source_digests(src), out)
    dims = read_tables(spark, out, W.DIMENSIONS)

    write_fact_months(W.build_fact(src, dims, prev["fact_encounters"] if prev else None), location, load_id)
    fact = read_fact(spark, location, load_id)

    bd = W.build_bridge_diagnoses(src, fact, dims["dim_diagnosis"],
                                  prev["bridge_encounter_diagnoses"] if prev else None)
    bp = W.build_bridge_procedures(src, fact, dims["dim_procedure"],
                                   prev["bridge_encounter_procedures"] if prev else None)
    write_bridges({"bridge_encounter_diagnoses": bd, "bridge_encounter_procedures": bp}, location, load_id)
    commit_load(spark, location, load_id, as_of, fact_max_key=written_max_key(fact, (last or {}).get("fact_max_key")))
    return _read_star_tables(spark, location, latest_load(spark, location))


def write_warehouse(spark: SparkSession, star: dict[str, DataFrame], location: str,
                    as_of: dt.date = W.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Store a computed star as a new committed load of ``location`` and return it read back.

    The fact is laid out by admission month; the other tables are written
    concurrently. Readers see the tables only once every one is written.
    """
    last = latest_load(spark, location)
    load_id = next_load_id(spark, location)
    out = load_folder(location, load_id)
    write_tables({n: star[n] for n in W.DIMENSIONS}, out)
    write_fact_months(star["fact_encounters"], location, load_id)
    fact = read_fact(spark, location, load_id)
    months = fact.select("encounter_key", *MONTH)
    write_bridges({n: star[n].drop(*MONTH).join(months, "encounter_key") for n in W.MONTHLY_SCHEMAS if n != "fact_encounters"}, location, load_id)
    commit_load(spark, location, load_id, as_of, note="stored star", fact_max_key=written_max_key(fact, (last or {}).get("fact_max_key")))
    return _read_star_tables(spark, location, latest_load(spark, location))


def table_counts(star: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for every stored star table, one small job per table."""
    parts = [df.groupBy().agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"),
                                                                      "row_count")
             for n, df in star.items() if n in W.STAR_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A star built from identical source files is reused within a process, so a
# sequence of star reports over one folder loads it once.
_STARS: dict[tuple, str] = {}


def _fingerprint(location: str) -> tuple:
    local = location.replace("file:", "")
    if not os.path.isdir(local):
        return (location,)
    entries = []
    for name in sorted(os.listdir(local)):
        st = os.stat(os.path.join(local, name))
        entries.append((name, st.st_size, st.st_mtime_ns))
    return (location, tuple(entries))


def star_for(spark: SparkSession, location: str, as_of: dt.date = W.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The star loaded from the source tables at ``location`` (built once per process)."""
    key = (_fingerprint(location), as_of)
    wh = _STARS.get(key)
    if wh is not None:
        star = read_star(spark, wh)
        if star is not None:
            return star
    wh = fresh_dir(spark, "warehouse")
    star = load_warehouse(spark, load_sources(spark, location), wh, as_of)
    _STARS[key] = wh
    return star


def load_warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    """Full load into a fresh warehouse folder; returns the stored row count per table."""
    wh = fresh_dir(spark, "warehouse")
    star = load_warehouse(spark, load_sources(spark, location), wh, W.DEFAULT_AS_OF)
    return table_counts(star)
