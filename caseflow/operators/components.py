"""Connected components by alternating star contraction.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows and long
paths shrink geometrically. Each step is a per-node minimum and a lookup join, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from caseflow.operators.keyed import lookup_join
from caseflow.session import checkpointed


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, lesser)``, map each non-root node to its ``root``, the minimum node in its component."""
    while True:
        contracted = checkpointed(_small_star(_large_star(edges)))
        edges = contracted.drop("moved")
        if contracted.filter("moved").isEmpty():
            return edges.withColumnRenamed("lesser", "root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lesser").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lesser")
    return lookup_join(edges, min_neighbours, ["lesser"]).select(
        "node",
        coalesce("least", "lesser").alias("lesser"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_redirected = col("lesser") != col("least")
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["node"])
        .groupBy(
            when(is_redirected, col("lesser")).otherwise(col("node")).alias("node"),
            "least",
        )
        .agg(bool_or(col("moved") | is_redirected).alias("moved"))
        .withColumnRenamed("least", "lesser")
    )
