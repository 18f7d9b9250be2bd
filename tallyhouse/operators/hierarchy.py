"""Node depths, orphan and cycle detection, and subtree totals for an (id, parent id) hierarchy.

All three use pointer jumping. Every node keeps a summary of its ancestor path, and each iteration
concatenates several such paths, so the number of iterations is logarithmic in the depth. There is
no depth limit, jobs terminate even on cyclic input, and the transitive closure is never
materialized. Ids must be unique and non-null.

Path schema:

- ``node``: the start node; ``length``: the number of nodes on the path; ``lowest``: their minimum id
- ``next``: the next ancestor id, or null once the path includes a root
- ``broken``: whether ``next`` was found to reference a missing node
- ``stops``: the nodes whose paths were concatenated in the latest iteration, including ``node``
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import is_broadcastable, join_many_to_one
from tallyhouse.sources.scratch import materialize

PATHS_PER_PASS = 4


@dataclass(frozen=True)
class _PathIteration:
    """Path state after one iteration. Once ``settled``, every open path leads into a cycle."""

    paths: DataFrame
    extended: DataFrame
    settled: bool


def levels(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return ``key`` and ``level`` for nodes reachable from a root (null parent, level 0)."""
    paths = _run_until_converged(_iterate_paths(nodes, key, parent_key))[-1].paths
    return paths.filter(_is_rooted()).select(
        F.col("node").alias(key), (F.col("length") - 1).cast("int").alias("level")
    )


def compute_subtree_totals(
    nodes: DataFrame, key: str, parent_key: str, measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over a node and its descendants, for nodes reachable from a root.

    Each iteration propagates a node's partial totals to its ``stops``. This multiplies the number
    of levels that the totals cover while counting every descendant exactly once.
    """
    iterations = _run_until_converged(_iterate_paths(nodes, key, parent_key))
    rooted = iterations[-1].paths.filter(_is_rooted())
    totals = nodes.select(F.col(key).alias("node"), *measures).join(
        rooted, "node", "left_semi"
    )
    for iteration in iterations:
        target_node = F.explode(F.coalesce("stops", F.array("node")))
        totals = (
            totals.join(iteration.extended.select("node", "stops"), "node", "left")
            .select(target_node.alias("node"), *measures)
            .filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(*(F.sum(measure).alias(measure) for measure in measures))
        )
    return totals.withColumnRenamed("node", key)


def find_unrooted_nodes(nodes: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Return ``key``, ``cause`` and ``anchor_id`` for nodes not reachable from any root.

    For ``missing_parent``, the anchor is the missing id. For ``in_cycle`` and ``under_cycle``, it
    is the minimum id in the cycle.
    """
    last_iteration = next(
        iteration
        for iteration in _iterate_paths(nodes, key, parent_key)
        if iteration.settled
        and _cycles_are_covered(iteration.extended.filter(_is_open()))
    )
    orphans = last_iteration.paths.filter("broken").select(
        "node", F.lit("missing_parent"), "next"
    )
    cyclic_paths = last_iteration.extended.filter(_is_open())
    anchors = cyclic_paths.select(
        F.col("node").alias("next"), F.col("lowest").alias("anchor")
    )
    cycle_nodes = cyclic_paths.select(
        F.col("next").alias("node"), F.lit("in_cycle").alias("cause")
    )
    cycle_violations = (
        join_many_to_one(cyclic_paths, anchors, "next")
        .join(cycle_nodes.distinct(), "node", "left")
        .select("node", F.coalesce("cause", F.lit("under_cycle")), "anchor")
    )
    return orphans.union(cycle_violations).toDF(key, "cause", "anchor_id")


def _is_rooted() -> Column:
    return F.col("next").isNull()


def _is_open() -> Column:
    return F.col("next").isNotNull() & ~F.col("broken")


def _iterate_paths(
    nodes: DataFrame, key: str, parent_key: str
) -> Iterator[_PathIteration]:
    """Extend open paths indefinitely, yielding each iteration. Closed paths are not rewritten."""
    paths = extended = nodes.select(
        F.col(key).alias("node"),
        F.lit(1).cast("bigint").alias("length"),
        F.col(key).alias("lowest"),
        F.col(parent_key).alias("next"),
        F.lit(False).alias("broken"),
        F.array(key).alias("stops"),
    )
    closed = paths.filter(~_is_open())
    max_length = 1
    while True:
        max_length *= PATHS_PER_PASS
        extended = materialize(_extend_paths(extended.filter(_is_open()), paths))
        newly_closed = extended.filter(~_is_open())
        paths = closed.unionByName(extended)
        closed = closed.unionByName(newly_closed)
        # Any acyclic chain longer than max_length has a node whose path closed right at the limit.
        yield _PathIteration(
            paths,
            extended,
            newly_closed.filter(F.col("length") >= max_length - 1).isEmpty(),
        )


def _run_until_converged(iterations: Iterator[_PathIteration]) -> list[_PathIteration]:
    history = [next(iterations)]
    while not history[-1].settled:
        history.append(next(iterations))
    return history


def _extend_paths(active_paths: DataFrame, paths: DataFrame) -> DataFrame:
    """Concatenate each active path with its successor paths.

    The join is heavily skewed towards top-level nodes, and the hot keys change at every step. Unless
    the paths can be broadcast, each step is materialized and resampled to find the keys to salt.
    """
    successors = paths.drop("stops").toDF(
        "_node", "_length", "_lowest", "_next", "_broken"
    )
    successors = successors.withColumn("_wanted", F.col("_node"))
    # Closed paths join on their own node id to avoid creating a hot join key.
    join_key = F.when(_is_open(), F.col("next")).otherwise(F.col("node"))
    has_successor = _is_open() & F.col("_node").isNotNull()
    extended_columns = [
        F.col("node"),
        (F.col("length") + F.when(has_successor, F.col("_length")).otherwise(0)).alias(
            "length"
        ),
        F.least("lowest", F.when(has_successor, F.col("_lowest"))).alias("lowest"),
        F.when(has_successor, F.col("_next")).otherwise(F.col("next")).alias("next"),
        F.when(has_successor, F.col("_broken"))
        .otherwise(~_is_rooted())
        .alias("broken"),
        F.concat("stops", F.array(F.when(has_successor, F.col("_node")))).alias(
            "stops"
        ),
    ]
    active_paths = active_paths.withColumn("stops", F.array("node"))
    is_large = not is_broadcastable(successors)
    for step in range(PATHS_PER_PASS - 1):
        keyed_paths = (
            materialize(active_paths) if step and is_large else active_paths
        ).withColumn("_wanted", join_key)
        active_paths = join_many_to_one(
            keyed_paths, successors, "_wanted", "left"
        ).select(extended_columns)
    return active_paths


def _cycles_are_covered(cyclic_paths: DataFrame) -> bool:
    """Return whether all paths reach their cycle and those starting on it include its minimum id.

    This holds once ``next`` is a permutation of its target nodes that preserves ``lowest``.
    """
    targets = cyclic_paths.join(
        cyclic_paths.select(F.col("next").alias("node")).distinct(), "node"
    )
    return (
        targets.select("node", "lowest")
        .exceptAll(targets.select("next", "lowest"))
        .isEmpty()
    )
