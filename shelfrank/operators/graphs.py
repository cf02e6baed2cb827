"""Graph algorithms as iterative joins. Each iteration is staged, so losing an executor costs at most one iteration."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.joins import skew_join
from shelfrank.staging import RollingStage, stage, stage_with_metrics

# Compact BFS levels into one table once there are this many, to keep the query plan small on deep graphs.
_MAX_LEVELS = 8


def shortest_depths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the breadth-first ``depth`` of every ``node`` reachable from the start nodes, which have depth 1."""
    edges = stage(edges.select("source", "target"))
    frontier = stage(start_nodes.select("node", F.lit(1).alias("depth")).distinct())
    levels = [frontier]
    for depth in count(2):
        visited = reduce(DataFrame.union, levels)
        out_edges = skew_join(
            edges, frontier.select(F.col("node").alias("source")), "source", "left_semi"
        )
        unvisited = (
            out_edges.select(F.col("target").alias("node"))
            .distinct()
            .join(visited, "node", "left_anti")
        )
        frontier, metrics = stage_with_metrics(
            unvisited.withColumn("depth", F.lit(depth)), nodes=F.count("*")
        )
        if not metrics["nodes"]:
            return visited
        levels = (
            [stage(visited), frontier]
            if len(levels) == _MAX_LEVELS
            else [*levels, frontier]
        )


def page_rank(adjacency: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from its ``links`` over a fixed number of iterations.

    Dangling nodes distribute their score across all nodes. That mass is summed while an iteration is written,
    so each iteration is a single job, with map-side aggregation by target before the shuffle.
    """
    adjacency, metrics = stage_with_metrics(adjacency, nodes=F.count("*"))
    num_nodes = max(metrics["nodes"], 1)
    scores = adjacency.withColumn("score", F.lit(1 / num_nodes))
    checkpoint = RollingStage(adjacency.sparkSession)
    for _ in range(iterations):
        contributions = scores.select(
            F.explode_outer("links").alias("node"),
            (F.col("score") / F.greatest(F.size("links"), F.lit(1))).alias("share"),
        )
        incoming, metrics = checkpoint.advance_measured(
            contributions.groupBy("node").agg(F.sum("share").alias("received")),
            spread=F.sum(F.when(F.col("node").isNull(), F.col("received"))),
        )
        base_score = (1 - damping + damping * (metrics["spread"] or 0.0)) / num_nodes
        score = base_score + damping * F.coalesce("received", F.lit(0.0))
        scores = adjacency.join(incoming, "node", "left").select(
            *adjacency.columns, score.alias("score")
        )
    return scores


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the lowest node in its component, as ``root``. The roots themselves are omitted.

    Edges run from ``high`` to ``low``. This is the alternating large-star and small-star algorithm of Kiveris
    et al. (2014), which needs a logarithmic number of iterations even on long chains.
    """
    checkpoint = RollingStage(edges.sparkSession)
    edges = checkpoint.advance(
        edges.select("high", "low").filter("high != low").distinct()
    )
    while True:
        min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
        large_star = skew_join(edges, min_neighbours, "low", "left")
        large_star = large_star.groupBy(
            "high", F.coalesce("lowest", "low").alias("low")
        ).agg(F.count("lowest").alias("moves"))
        large_star, large_star_metrics = checkpoint.advance_measured(
            large_star, moves=F.sum("moves")
        )

        # Small-star: keep each node's edge to its lowest neighbour, and reconnect its other neighbours to that one.
        is_reconnected = F.col("low") != F.col("lowest")
        edge_cols = F.when(is_reconnected, F.col("low")).otherwise(F.col("high")).alias(
            "high"
        ), F.col("lowest").alias("low")
        joined = skew_join(large_star, _min_neighbours(large_star), "high")
        edges, small_star_metrics = checkpoint.advance_measured(
            joined.groupBy(*edge_cols).agg(F.count_if(is_reconnected).alias("moves")),
            moves=F.sum("moves"),
        )
        if not large_star_metrics["moves"] and not small_star_metrics["moves"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))
