"""Building blocks shared by the source-schema reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.merge import latest_state
from carestar.sources.tables import distinct_rows


def provider_specialty(src: dict[str, DataFrame]) -> DataFrame:
    """(provider_id, specialty_id, specialty_name) from each provider's latest state.

    The latest ``provider_updates`` row by ``changed_at`` wins over the
    ``providers`` row. Providers whose specialty is NULL or unknown are left
    out; names are kept exactly as stored, a NULL name being a value of its own.
    The specialty code table is small and fixed, so it is broadcast.
    """
    latest = latest_state(src["providers"], src["provider_updates"], "provider_id",
                          columns=["specialty_id"])
    spec = distinct_rows(src["specialties"], "specialties").select("specialty_id", "specialty_name")
    return latest.join(F.broadcast(spec), "specialty_id").select("provider_id", "specialty_id",
                                                                 "specialty_name")


def encounters(src: dict[str, DataFrame]) -> DataFrame:
    """Distinct encounters (identical repeats removed), partitioned by encounter id."""
    return distinct_rows(src["encounters"], "encounters")


def encounter_children(src: dict[str, DataFrame], table: str) -> DataFrame:
    """Distinct rows of a child of encounters, partitioned by ``encounter_id``.

    Deduplicating within an encounter-id partitioning lets the later join to
    encounters reuse the same exchange instead of shuffling twice.
    """
    from carestar.sources.schemas import PRIMARY_KEYS
    df = src[table]
    return df.repartition("encounter_id").dropDuplicates(["encounter_id", *PRIMARY_KEYS[table]])
