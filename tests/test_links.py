"""Tests for connected components and nearest-neighbour search."""

import random

import numpy as np
import pytest

from tarnwell.operators.components import connected_components
from tarnwell.operators.neighbours import _KDTree, nearest_examples
from tests.comparison import assert_rows

LINKS_SCHEMA = "member bigint, device string"
POINTS_SCHEMA = "id bigint, x double, y double, z double"


@pytest.mark.usefixtures("either_route")
def test_connected_components_handles_long_chains_and_hubs(frame):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 200)
    edges = [
        (member, f"c{i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "kiosk") for member in range(2000, 2300)] * 2
    edges += [(rng.randrange(3000, 3100), f"r{rng.randrange(80)}") for _ in range(110)]

    components = {member: {member} for member, _ in edges}
    for device in {device for _, device in edges}:
        merged = set().union(
            *(
                components[member]
                for member, edge_device in edges
                if edge_device == device
            )
        )
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (member, min(nodes))
        for member, nodes in components.items()
        if member != min(nodes)
    ]
    null_edges = [(5000, None), (5001, None), (None, "kiosk")]
    assert_rows(
        connected_components(
            frame(edges + null_edges, LINKS_SCHEMA), "member", "device"
        ),
        expected,
    )


def test_connected_components_is_empty_without_shared_devices(frame):
    assert_rows(
        connected_components(frame([(1, "own")], LINKS_SCHEMA), "member", "device"), []
    )


@pytest.mark.parametrize("example_count", [1, 3, 600])
def test_nearest_examples_match_brute_force(frame, example_count):
    rng = np.random.default_rng(example_count)
    examples = rng.normal(size=(example_count, 3))
    points = rng.normal(size=(900, 3))
    examples[:, 0] = examples[:, 0].round()
    examples[100:300] = examples[0]
    points[:300], points[300], points[301] = points[0], examples[0], 1e6

    def to_df(matrix):
        return frame(
            [(index, *map(float, row)) for index, row in enumerate(matrix)],
            POINTS_SCHEMA,
        )

    neighbours = nearest_examples(
        to_df(points),
        to_df(examples),
        "id",
        "xyz",
        examples_per_cell=16,
        points_per_task=100,
    ).collect()
    distances = np.linalg.norm(points[:, None] - examples[None], axis=2)
    assert sorted(row.id for row in neighbours) == list(range(len(points)))
    for row in neighbours:
        assert row.distance == pytest.approx(distances[row.id].min())
        assert row.distance == pytest.approx(distances[row.id, row.example_id])


def test_nearest_examples_is_empty_without_examples(frame):
    result = nearest_examples(
        frame([(1, 0.0, 0.0, 0.0)], POINTS_SCHEMA),
        frame([], POINTS_SCHEMA),
        "id",
        "xyz",
    )
    assert result.columns == ["id", "example_id", "distance"] and result.isEmpty()


def test_kd_tree_prunes_cells_for_points_far_from_clustered_examples():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(8, 3)).repeat(4096, axis=0) + rng.normal(
        0, 0.02, (8 * 4096, 3)
    )
    points = rng.normal(size=(200, 3))
    tree = _KDTree.fit(rng.permutation(examples)[:8192], 10)
    bounding_boxes = np.full((1024, 6), np.inf)
    example_cells = tree.home(examples)
    np.minimum.at(bounding_boxes, example_cells, np.hstack([examples, -examples]))
    point_ids, candidate_cells = tree.candidates(points, bounding_boxes, slack=1.1)
    assert len(point_ids) < 6 * len(points)
    for index, point in enumerate(points):
        distances = np.linalg.norm(examples - point, axis=1)
        assert (
            distances[np.isin(example_cells, candidate_cells[point_ids == index])].min()
            <= 1.1 * distances.min()
        )
