"""Connected components of a graph given as an edge table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillworks.operators.joins import Lookup, lookup_join
from tillworks.sources.workspace import new_staging_path, stage, staging


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each node in the two-column ``edges``, labelling components by their minimum node.

    Self-loops and edges with a null endpoint are ignored. The graph is contracted until no edges remain: each iteration
    merges every node into the minimum of its neighbourhood, which collapses stars and cliques immediately. If an
    iteration fails to halve the edge count, the next orders nodes by a reseeded hash instead (Boegeholz, Brand and
    Todor, "In-database connected component analysis", ICDE 2020). This removes a constant fraction of the nodes, so
    even a single long chain converges in a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    with staging(spark, "contraction") as materialize:
        remaining = materialize(_deduplicate_edges(edges.toDF("left", "right")))
        mappings, prev_edge_count, used_hashing = [], math.inf, False
        while edge_count := remaining.count():
            stalled = 2 * edge_count > prev_edge_count
            priority = xxhash64(lit(len(mappings)), "candidate") if stalled else lit(0)
            mappings.append(materialize(_choose_leaders(remaining, priority)))
            remaining = materialize(_contract_edges(remaining, mappings[-1]))
            prev_edge_count, used_hashing = edge_count, used_hashing or stalled

        labels = (mappings.pop() if mappings else remaining).toDF("node", "component")
        for mapping in reversed(mappings):
            leader_labels = labels.toDF("leader", "component")
            labelled = lookup_join(
                mapping,
                leader_labels,
                "leader",
                spread_by="node",
                how="left",
                stored=True,
            )
            labels = materialize(
                labelled.select(
                    "node", coalesce("component", "leader").alias("component")
                )
            )
        if used_hashing:
            min_nodes = materialize(
                labels.groupBy("component").agg(F.min("node").alias("least"))
            )
            labels = lookup_join(
                labels, min_nodes, "component", spread_by="node", stored=True
            ).select("node", "least")
        return stage(
            labels.toDF("node", "component"), new_staging_path(spark, "components")
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    valid = edges.filter(col("left") != col("right"))
    return valid.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    ).distinct()


def _choose_leaders(edges: DataFrame, priority: Column) -> DataFrame:
    """Return (node, leader), where the leader is the node itself or the neighbour it merges into."""
    endpoints = array("left", "right")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "candidate", explode(endpoints)
    )
    return candidates.groupBy("node").agg(
        min_by("candidate", struct(priority, "candidate")).alias("leader")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader and deduplicate the resulting edges."""
    leaders = Lookup(
        mapping,
        "node",
        edges.select(explode(array("left", "right")).alias("node")),
        stored=True,
    )
    contracted = edges.withColumn("edge", xxhash64("left", "right"))
    for endpoint in ("left", "right"):
        joined = leaders.join(
            contracted.withColumnRenamed(endpoint, "node"), spread_by="edge"
        )
        contracted = joined.drop("node").withColumnRenamed("leader", endpoint)
    return _deduplicate_edges(contracted)
