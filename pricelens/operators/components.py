"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and the number of iterations is roughly logarithmic in the graph's diameter. A node's minimum
neighbor is found by aggregation, so no task holds all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.joins import skew_aware_join
from pricelens.sources.scratch import ScratchLoop, materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two columns of the same orderable type. Roots themselves get no row.
    """
    endpoints = edges.columns
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")
    loop = ScratchLoop()
    while True:
        with loop.next_pass():
            links = materialize(links.distinct())
            min_neighbors = links.groupBy("node").agg(
                F.min("root").alias("least"), F.count("*").alias("n_lower")
            )
            min_neighbors = materialize(min_neighbors.withColumnRenamed("node", "root"))
            joined = skew_aware_join(links, min_neighbors, ["root"], "left")
            # The graph has converged to stars once no node has multiple smaller neighbors and no root has any.
            unconverged = (
                min_neighbors.filter("n_lower > 1")
                .select("root")
                .union(joined.dropna(subset="least").select("root"))
            )
            if unconverged.isEmpty():
                return links
            links = _small_star(
                joined.select("node", F.coalesce("least", "root").alias("root"))
            )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    min_neighbors = materialize(links.groupBy("node").agg(F.min("root").alias("least")))
    neighbor_links = (
        skew_aware_join(links, min_neighbors, ["node"])
        .filter("root != least")
        .select("root", "least")
    )
    return min_neighbors.union(neighbor_links).toDF("node", "root")
