"""Record linkage and provider networks as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions import normalized_text
from carestar.operators.graph import bipartite_components
from carestar.sources.tables import load_sources


def provider_patient_components(src: dict[str, DataFrame]) -> DataFrame:
    """Groups of providers connected through shared patients; id is the group's smallest provider."""
    edges = src["encounters"].select("provider_id", "patient_id")
    comp = bipartite_components(edges, "provider_id", "patient_id")
    return comp.select("provider_id", F.col("component").alias("component_id"))


def patient_match_clusters(src: dict[str, DataFrame]) -> DataFrame:
    """Registry records that may be one person: linked by MRN or by normalized name and birth date.

    Every distinct state of a patient in the registry and its change feed
    contributes match tokens; patients sharing a token are linked, and links
    are transitive. Only clusters of two or more patient ids are returned.
    """
    cols = ["patient_id", "first_name", "last_name", "date_of_birth", "mrn"]
    states = src["patients"].select(*cols).unionByName(src["patient_updates"].select(*cols)).distinct()
    first, last = normalized_text("first_name"), normalized_text("last_name")
    by_mrn = states.where(F.col("mrn").isNotNull()).select(
        "patient_id", F.struct(F.lit("mrn").alias("k"), F.col("mrn").alias("a"),
                               F.lit(None).cast("string").alias("b"),
                               F.lit(None).cast("date").alias("c")).alias("token"))
    by_name = states.where(first.isNotNull() & last.isNotNull() & F.col("date_of_birth").isNotNull()).select(
        "patient_id", F.struct(F.lit("name").alias("k"), first.alias("a"), last.alias("b"),
                               F.col("date_of_birth").alias("c")).alias("token"))
    comp = bipartite_components(by_mrn.unionByName(by_name), "patient_id", "token")
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return comp.join(sizes, "component").select("patient_id", F.col("component").alias("cluster_id"),
                                                "cluster_size")


def provider_patient_components_job(spark: SparkSession, location: str) -> DataFrame:
    return provider_patient_components(load_sources(spark, location))


def patient_match_clusters_job(spark: SparkSession, location: str) -> DataFrame:
    return patient_match_clusters(load_sources(spark, location))
