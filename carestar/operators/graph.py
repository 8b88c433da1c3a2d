"""Connected components of graphs too large for one machine.

Each round hangs every node's larger neighbours on its smallest one and then
joins what hangs on a node to that node's smallest neighbour, so chains shrink
to a fraction of their length: the rounds grow with the logarithm of the
graph's size. A round is a few aggregates (combined map-side) and joins, cut
from its lineage by a reliable checkpoint in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import work_root


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of an edge, where component is the smallest node reachable.

    Edges with a NULL end are ignored; a node linked only with itself is its own component.
    """
    work_root(edges.sparkSession)
    ends = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    pairs, before = ends.where("u <> v").distinct().checkpoint(), None
    loops = ends.where("u = v").select("u", "v").distinct()
    while True:
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(root, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = moved.unionByName(root.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    roots = pairs.select(F.col("v").alias("u"), "v").distinct()
    alone = loops.join(pairs.unionByName(roots).select("u"), "u", "left_anti")
    return pairs.unionByName(roots).unionByName(alone).select(F.col("u").alias("node"), F.col("v").alias("component"))


def bipartite_components(edges: DataFrame, entity: str, token: str) -> DataFrame:
    """(entity, component) where component is the smallest entity id reachable through shared tokens.

    ``edges`` holds (entity, token) pairs; NULLs are ignored. An entity with no
    shared token is its own component. Entities that share a token are linked to
    the smallest of them, so a popular token gives as many edges as it has
    entities, not a pair for every two.
    """
    known = edges.where(F.col(entity).isNotNull() & F.col(token).isNotNull())
    known = known.select(F.col(entity).alias("e"), F.col(token).alias("t")).distinct()
    first = known.groupBy("t").agg(F.min("e").alias("first"))
    found = connected_components(known.join(first, "t"), "e", "first")
    return found.select(F.col("node").alias(entity), "component")
