"""Type 2 dimensions kept current from a change feed, with surrogate keys that last.

A version is known by its natural id and start date. It gets its key in the batch
that first shows it and keeps it, also when a late row removes the version for a
while. Every batch numbers new versions in a block of its own, so it needs no
look at the keys of others, and a batch that runs again gives the same keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from carestar.operators.keys import assign_keys
from carestar.plans import warehouse as W
from carestar.sources.schemas import SOURCE_SCHEMAS
from carestar.sources.store import path_exists
from carestar.streaming.changelog import latest_per_key_grouped, read_batches, read_keys, write_batch

START = "effective_start_date"
# Keys of one batch: room for 2**40 new versions in each of 2**23 batches.
BLOCK = 1 << 40
# The registry is stored before the first batch, which has the number 0.
REGISTRY = -1


@dataclass(frozen=True)
class Dimension:
    """A type 2 dimension and the tables that it comes from."""

    natural: str
    key: str
    registry: str
    feed: str
    replay: Callable[[DataFrame, DataFrame], DataFrame]

    def schema(self, spark: SparkSession) -> StructType:
        """Columns of stored versions."""
        tables = [spark.createDataFrame([], SOURCE_SCHEMAS[t]) for t in (self.registry, self.feed)]
        return StructType([*self.replay(*tables).schema.fields]).add(self.key, LongType())


PATIENTS = Dimension("patient_id", "patient_key", "patients", "patient_updates", W.replay_patient_versions)
PROVIDERS = Dimension("provider_id", "provider_key", "providers", "provider_updates", W.replay_provider_versions)


def _store(dim: Dimension, versions: DataFrame, known: DataFrame | None, folder: str, batch_id: int) -> None:
    identity = [dim.natural, START]
    keys = assign_keys(versions, known, identity, dim.key, floor=F.lit((batch_id + 1) * BLOCK))
    write_batch(versions.join(keys, identity), f"{folder}/versions", batch_id, key=dim.natural)


def store_registry(dim: Dimension, registry: DataFrame, folder: str) -> None:
    """Store the versions that the registry alone gives, unless an earlier run did."""
    spark = registry.sparkSession
    if not path_exists(spark, f"{folder}/versions/_SUCCESS"):
        nothing = spark.createDataFrame([], SOURCE_SCHEMAS[dim.feed])
        _store(dim, dim.replay(registry, nothing), None, folder, REGISTRY)


def apply_changes(dim: Dimension, registry: DataFrame, feed: DataFrame, folder: str, batch_id: int) -> None:
    """Store a batch of feed rows and replay the history of every id in it.

    The replay takes all stored feed rows of these ids, so a late row is placed by
    its ``changed_at`` and may split, move or remove versions written before.
    """
    spark = registry.sparkSession
    write_batch(feed, f"{folder}/feed", batch_id, key=dim.natural)
    touched = feed.select(dim.natural).distinct()
    fed = read_keys(spark, f"{folder}/feed", touched, dim.natural, batch_id, feed.schema)
    versions = dim.replay(registry.join(touched, dim.natural, "left_semi"), fed)
    before = read_keys(spark, f"{folder}/versions", touched, dim.natural, batch_id - 1, dim.schema(spark))
    _store(dim, versions, before.select(dim.natural, START, dim.key).distinct(), folder, batch_id)


def current_versions(spark: SparkSession, dim: Dimension, folder: str) -> DataFrame:
    """The dimension after all batches so far."""
    return latest_per_key_grouped(read_batches(spark, f"{folder}/versions", dim.schema(spark)), [dim.natural]).drop("_bucket")


def versions_of(dim: Dimension, ids: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The versions of the given ids after a batch, read from their buckets only."""
    spark = ids.sparkSession
    rows = read_keys(spark, f"{folder}/versions", ids, dim.natural, batch_id, dim.schema(spark), with_batch=True)
    return latest_per_key_grouped(rows, [dim.natural])
