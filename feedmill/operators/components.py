"""Connected components of a graph of any diameter.

Edges are rewritten, preserving connectivity, until every component is a star centred on its
smallest node. The large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014) converge in a number of iterations polylogarithmic in the graph size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill import storage
from feedmill.operators.joins import join_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with its smallest reachable node, `component`."""
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    links = storage.materialize(links.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(links):
        links = storage.materialize(_small_star(_large_star(links)))
    return links.union(links.select("low", "low").distinct()).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1)).isEmpty()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return join_aggregate(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    is_smallest = F.col("low") == F.col("smallest")
    return (
        join_aggregate(edges, _smallest_neighbours(edges), ["high"])
        .select(
            F.when(is_smallest, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("smallest").alias("low"),
        )
        .distinct()
    )
