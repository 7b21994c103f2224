import random

import pytest

from milepost.operators.graphs import connected_components, find_roots
from tests.support.comparison import assert_same_rows
from tests.support.components import find_connected_components, group_nodes_by_label
from tests.support.rows import make_df


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_handles_mixed_topologies_across_partitions():
    rng = random.Random(1)
    path_edges = [(node, node + 1) for node in range(500)]
    star_edges = [(-1, -leaf) for leaf in range(2, 500)]
    sparse_edges = [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(300)
    ]
    edges = [
        *path_edges,
        *star_edges,
        *sparse_edges,
        (5000, 5000),
        (2**63 - 1, -(2**63)),
        (1, 0),
        (0, 1),
    ]
    rng.shuffle(edges)

    labels = connected_components(make_df(edges, "a bigint, b bigint")).collect()

    assert group_nodes_by_label(labels) == find_connected_components(edges)
    assert len(labels) == len({node for edge in edges for node in edge})


def test_empty_graph_has_no_components():
    assert connected_components(make_df([], "a bigint, b bigint")).collect() == []


@pytest.mark.parametrize("tasks", [1, 3])
def test_find_roots_returns_root_and_depth_for_each_node(tasks):
    deep_tree = [(node, node - 1, 0, node) for node in range(1, 40)]
    wide_tree = [(node, 100, 100, 1) for node in range(101, 400)] + [(400, 399, 100, 2)]

    roots_df = find_roots(
        make_df(
            (row[:2] for row in deep_tree + wide_tree), "node int, parent int"
        ).repartition(tasks)
    )

    assert_same_rows(roots_df.collect(), deep_tree + wide_tree)
