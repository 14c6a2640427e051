"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.sources.scratch import materialize_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``(node, other)`` edges with the minimum node of its ``component``.

    Self-loops are not allowed. All of a node's neighbours are processed in one task, so this is
    intended for graphs of aggregated rows.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")
    # Every component is a star once no node with a smaller neighbour has any other neighbour.
    unconverged_count = F.count_if((min_neighbour < node) & (other != min_neighbour))
    while True:
        adjacency, pending = materialize_with_metric(
            _with_least_neighbour(_symmetrise_edges(edges)), unconverged_count
        )
        if not pending:
            return adjacency.select(
                "node", F.least(node, min_neighbour).alias("component")
            ).distinct()
        edges = _small_star(_large_star(adjacency))


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.repartition("node").distinct()
    return distinct_edges.withColumn(
        "least", F.min("other").over(Window.partitionBy("node"))
    )


def _large_star(adjacency: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return adjacency.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.least("node", "least").alias("other")
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    adjacency = _with_least_neighbour(descending_edges)
    return adjacency.select(source_node.alias("node"), F.col("least").alias("other"))
