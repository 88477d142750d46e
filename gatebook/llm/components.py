"""Connected components by iterative graph contraction, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatebook import scratch
from gatebook.operators.joins import lookup

MAX_PASSES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges`` (long columns ``a`` and ``b``).

    Returns each connected ``node`` with its ``root``, the representative of its component.

    Each pass ranks the nodes in a new pseudo-random order and maps every node to the lowest-ranked
    of itself and its neighbors. This shrinks any graph, including long chains, by a constant factor
    on average. Each pass is materialized, and the edges of high-degree nodes are partially
    aggregated before the shuffle.
    """
    contraction_maps = []
    edges = scratch.stage(_normalize_edges(edges))
    while not edges.isEmpty():
        if len(contraction_maps) == MAX_PASSES:
            raise RuntimeError(f"Components did not settle in {MAX_PASSES} passes")
        mapping_df = scratch.stage(
            _compute_contraction_map(edges, seed=len(contraction_maps))
        )
        contraction_maps.append(mapping_df)
        edges = scratch.stage(
            _normalize_edges(
                replace_with_roots(
                    replace_with_roots(edges, "a", mapping_df), "b", mapping_df
                )
            )
        )

    if not contraction_maps:
        return edges.toDF("node", "root")
    roots_df = contraction_maps.pop()
    for mapping_df in reversed(contraction_maps):
        roots_df = replace_with_roots(mapping_df, "root", roots_df)
    return scratch.stage(roots_df)


def replace_with_roots(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    lookup_df = roots_df.select(
        F.col("node").alias(column), F.col("root").alias("_root")
    )
    joined_df = lookup(df, lookup_df, [column])
    return joined_df.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered_df.filter(F.col("a") != F.col("b")).distinct()


def _compute_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    rank_a = F.xxhash64("a", F.lit(seed))
    rank_b = F.xxhash64("b", F.lit(seed))
    min_rank_node = F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b"))
    return (
        edges.withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node")
        .agg(F.min_by(min_rank_node, F.least(rank_a, rank_b)).alias("root"))
    )
