"""Connected components by iterative graph contraction.

Each iteration merges every vertex into a nearby vertex with a low hash, following Bögeholz, Brand and Todor,
"In-database connected component analysis" (2020). An iteration removes a constant fraction of the vertices in
expectation, even on a path graph, so the iteration count is logarithmic and the total work is linear.
A two-hop lookahead contracts a star or clique of any size in a single iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import salted_join
from leadlake.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with its `component`, given undirected bigint edges (`a`, `b`).

    A component is identified by one of its vertices. Vertices with only self-loops are omitted.
    """
    edges = materialize(_normalize_edges(edges))
    vertex_mappings = []
    while not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(vertex_mappings)))
        vertex_mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined_df = salted_join(
                edges, mapping.withColumnRenamed("vertex", endpoint), endpoint, "inner"
            )
            edges = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges))

    labels = (
        vertex_mappings.pop() if vertex_mappings else edges.toDF("vertex", "component")
    )
    for mapping in reversed(vertex_mappings):
        relabeled_df = salted_join(
            mapping, labels.toDF("component", "_final"), "component"
        )
        labels = materialize(
            relabeled_df.select(
                "vertex", F.coalesce("_final", "component").alias("component")
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its lowest-hash neighbor or that neighbor's lowest-hash neighbor, whichever hashes lower."""

    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (vertex, neighbor)")
    min_neighbors = directed_edges.groupBy("vertex").agg(
        F.min_by("neighbor", hash_vertex("neighbor")).alias("near")
    )
    two_hop_paths = salted_join(
        min_neighbors, min_neighbors.toDF("near", "far"), "near", "inner"
    )
    target = F.when(hash_vertex("near") < hash_vertex("far"), F.col("near")).otherwise(
        F.col("far")
    )
    return two_hop_paths.select("vertex", target.alias("component"))
