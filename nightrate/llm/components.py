"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from nightrate.operators.joins import lookup_join
from nightrate.sources.storage import ScratchTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) from a two-column edge list, mapping non-root nodes to their component's minimum id.

    The number of iterations is logarithmic in the component size. Each node's minimum neighbour is found with an
    aggregation and a salted join, so no single task holds all the neighbours of a high-degree node.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("to")
    )
    current = ScratchTable(directed_edges.filter("node != to").distinct())
    while not _is_star_forest(current.rows):
        large_star_edges = ScratchTable(_large_star(current.rows))
        current.drop()
        current = ScratchTable(_small_star(large_star_edges.rows))
        large_star_edges.drop()
    return current.rows.withColumnRenamed("to", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if the target has a smaller neighbour."""
    joined = lookup_join(
        edges, _min_neighbours(edges).withColumnRenamed("node", "to"), ["to"]
    )
    return joined.select("node", coalesce("smallest", "to").alias("to"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("to") == col("smallest"), col("node")).otherwise(col("to"))
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        source_node.alias("node"), col("smallest").alias("to")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("to", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.filter("points = 1 AND degree > 1").isEmpty()
