"""Test the pointer-jumping operators against a naive ancestor traversal from each node."""

import random
from collections import Counter
from itertools import count, pairwise

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import hierarchy
from tests.support import to_multiset, make_df

REACH = hierarchy.PATHS_PER_PASS


def build_forest(
    rooted=(), broken=(), cycles=(), extra: int = 0
) -> dict[int, int | None]:
    """Build a mapping of node id to parent id.

    `rooted` and `broken` give the lengths of chains that end at a root and at a missing parent,
    respectively. `cycles` holds (cycle length, tail length) pairs, and `extra` is the number of
    additional nodes to attach to random parents.
    """
    rng = random.Random(3)
    ids = iter(rng.sample(range(-5000, 5000), 5000))
    parents = {}

    def add_chain(length: int, parent_id: int | None) -> list[int]:
        chain = [next(ids) for _ in range(length)]
        parents.update({node: parent for parent, node in pairwise([parent_id, *chain])})
        return chain

    for length in rooted:
        add_chain(length, None)
    for length, missing_parent_id in zip(broken, count(10_000), strict=False):
        add_chain(length, missing_parent_id)
    for length, tail_length in cycles:
        cycle = add_chain(length, None)
        parents[cycle[0]] = cycle[-1]
        add_chain(tail_length, cycle[0])
    for _ in range(extra):
        add_chain(1, rng.choice(list(parents)))
    return parents


def walk_ancestors(parents: dict, node: int) -> tuple[list[int], int | None]:
    """Follow parent links from `node` and return the visited nodes and the terminal id.

    The terminal id is None after a root, a missing parent's id, or the first revisited id.
    """
    visited = {}
    while node in parents and node not in visited:
        visited[node], node = None, parents[node]
    return list(visited), node


FORESTS = {
    "deep and mixed": build_forest(
        [1, 150], [1, 40], [(1, 0), (1, 30), (2, 3), (90, 70)], extra=400
    ),
    "chain just beyond one pass": build_forest([REACH + 1], cycles=[(REACH, 0)]),
    "break just beyond one pass": build_forest(broken=[REACH], cycles=[(2 * REACH, 1)]),
    "only a long cycle": build_forest(cycles=[(REACH * REACH + 1, 2)]),
}


@pytest.fixture(params=FORESTS)
def parents(request):
    return FORESTS[request.param]


@pytest.fixture
def nodes(parents):
    return make_df("id bigint, parent bigint", parents.items())


def test_levels(parents, nodes):
    traversals = [walk_ancestors(parents, node) for node in parents]
    expected = [
        (path[0], len(path) - 1)
        for path, terminal_id in traversals
        if terminal_id is None
    ]
    assert to_multiset(hierarchy.levels(nodes, "id", "parent")) == to_multiset(expected)


def test_subtree_totals(parents, nodes):
    sizes, sums = Counter(), Counter()
    for node in parents:
        path, terminal_id = walk_ancestors(parents, node)
        if terminal_id is None:
            sizes.update(path)
            sums.update(dict.fromkeys(path, node))
    measures_df = nodes.withColumns({"size": F.lit(1), "sum": F.col("id")})
    totals_df = hierarchy.compute_subtree_totals(
        measures_df, "id", "parent", ["size", "sum"]
    )
    assert to_multiset(totals_df) == to_multiset(
        (node, sizes[node], sums[node]) for node in sizes
    )


def test_detects_cycles_and_missing_parents(parents, nodes):
    expected = []
    for node in parents:
        path, terminal_id = walk_ancestors(parents, node)
        if terminal_id in parents:
            cause = "in_cycle" if terminal_id == node else "under_cycle"
            expected.append((node, cause, min(path[path.index(terminal_id) :])))
        elif terminal_id is not None:
            expected.append((node, "missing_parent", terminal_id))
    assert to_multiset(
        hierarchy.find_unrooted_nodes(nodes, "id", "parent")
    ) == to_multiset(expected)


def test_supports_string_ids():
    nodes_df = make_df(
        "id string, parent string", [("a", None), ("b", "a"), ("c", "c")]
    )
    assert to_multiset(hierarchy.levels(nodes_df, "id", "parent")) == to_multiset(
        [("a", 0), ("b", 1)]
    )
