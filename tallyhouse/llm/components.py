"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tallyhouse.llm.staging import Stage


def find_connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Roots and isolated nodes are omitted.

    ``pairs`` is an edge list with two id columns. No step increases the edge count or collects a node's
    neighbours. The number of steps is O(log n) in the size of the largest component, or O(log^2 n) at worst.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    ).filter("node != root")
    for step in cycle([_small_star, _large_star]):
        edges = stage(edges.distinct())
        neighbours = edges.union(edges.select("root", "node"))
        neighbour_ranges = neighbours.groupBy(col("node").alias("hub")).agg(
            F.min("root").alias("least"), F.max("root").alias("greatest")
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbour.
        unsettled = stage(
            neighbour_ranges.filter("least < hub AND least != greatest").drop(
                "greatest"
            )
        )
        if unsettled.isEmpty():
            return edges
        edges = step(edges, unsettled)


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = edges.join(unsettled, col("root") == col("hub"), "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = edges.join(unsettled, col("node") == col("hub"), "left")
    node = when(col("root") != col("least"), col("root")).otherwise(col("node"))
    return joined.select(node.alias("node"), coalesce("least", "root").alias("root"))
