"""Connected components using the connect, shortcut and alter steps of Liu and Tarjan (2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to the ``root`` of its component.

    The root is the component's smallest id and has no row of its own. Each iteration runs a min
    aggregation with map-side combining and two joins that salt hot keys, so no task has to collect
    all of a node's neighbours. The edge count never grows, and each iteration halves path lengths.
    """
    edges = materialize(_orient_edges(pairs))
    while not (parents := materialize(_find_unconverged_parents(edges))).isEmpty():
        edges = materialize(_orient_edges(_shortcut_edges(edges, parents)))
    return materialize(edges.distinct())


def _orient_edges(pairs: DataFrame) -> DataFrame:
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("id"), F.least(*id_cols).alias("root")
    )
    return edges.filter("id != root")


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest neighbour of each unconverged node as its ``parent``.

    A node is unconverged if it has multiple neighbours and at least one has a smaller id.
    """
    both_directions = F.array(
        F.struct("id", "root"),
        F.struct(F.col("root").alias("id"), F.col("id").alias("root")),
    )
    nodes = (
        edges.select(F.inline(both_directions))
        .groupBy("id")
        .agg(F.min("root"), F.max("root"))
    )
    nodes = nodes.toDF("node", "parent", "largest")
    return nodes.filter("parent < node AND parent < largest").drop("largest")


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect parent edges to the grandparent, and other edges to their endpoints' parents."""
    joined = join_many_to_one(edges, parents.toDF("id", "above_id"), "id", "left")
    joined = join_many_to_one(
        joined, parents.toDF("root", "above_root"), "root", "left", edges
    )
    src = F.when(F.col("above_id") != F.col("root"), F.col("above_id")).otherwise(
        F.col("id")
    )
    return joined.select(
        src.alias("start"), F.coalesce("above_root", "root").alias("end")
    )
