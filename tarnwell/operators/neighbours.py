"""Distributed exact nearest-neighbour search for low-dimensional data.

A k-d tree partitions the space into cells by splitting at the medians of a sample of the examples.
The distance to the sampled examples in a nearby cell bounds each query point's search radius, and
the point is routed only to cells whose bounding box intersects that radius. Both sides are
shuffled by cell; only the size-limited sample and the bounding boxes are broadcast.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PROBES_PER_CELL = 32
# Together with _PROBES_PER_CELL, this caps the broadcast at about a million points.
_MAX_TREE_DEPTH = 15
_POINTS_SAMPLED_PER_TASK = 20
_MAX_SAMPLED_POINTS = 100_000
_DISTANCE_BATCH_SIZE = 250_000


@dataclass(frozen=True)
class _KDTree:
    """A balanced k-d tree.

    ``axes[n]`` and ``cuts[n]`` hold the split axes and split values of the 2**n nodes at level
    ``n``. ``scouts`` holds the sampled examples in each leaf cell.
    """

    axes: list[np.ndarray]
    cuts: list[np.ndarray]
    scouts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int) -> _KDTree:
        depth = min(depth, int(math.log2(len(sample))))
        nodes = sample[: len(sample) >> depth << depth][None]
        split_axes, split_values = [], []
        for _ in range(depth):
            node_count, node_size, dimensions = nodes.shape
            axis = nodes.var(axis=1).argmax(axis=1)
            order = nodes[np.arange(node_count), :, axis].argsort(axis=1)
            nodes = np.take_along_axis(nodes, order[:, :, None], axis=1)
            split_axes.append(axis)
            split_values.append(nodes[np.arange(node_count), node_size // 2, axis])
            nodes = nodes.reshape(node_count * 2, node_size // 2, dimensions)
        return cls(split_axes, split_values, nodes)

    def home(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), dtype=np.int64)
        for split_axes, split_values in zip(self.axes, self.cuts):
            node = node * 2 + (
                points[np.arange(len(points)), split_axes[node]] >= split_values[node]
            )
        return node

    def candidates(
        self, points: np.ndarray, boxes: np.ndarray, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the cells to search for them.

        Each point is paired with the cell of the nearest sampled example found, plus any cell that
        could contain an example ``slack`` times closer.
        """
        boxes_by_level = [boxes]
        while len(boxes_by_level) < len(self.axes):
            boxes_by_level.insert(
                0, np.minimum(boxes_by_level[0][::2], boxes_by_level[0][1::2])
            )
        indices = np.arange(len(points))
        leaf_samples = self.scouts[self.home(points)]
        sq_distances = ((leaf_samples - points[:, None]) ** 2).sum(axis=2)
        nearest = leaf_samples[indices, sq_distances.argmin(axis=1)]
        sq_radius = sq_distances.min(axis=1)

        query_idx = indices
        node = np.zeros(len(points), dtype=np.int64)
        for level_boxes in boxes_by_level[: len(self.axes)]:
            query_idx = np.tile(query_idx, 2)
            node = np.concatenate([2 * node, 2 * node + 1])
            # Tighten the search radius at each level using one sample from every unpruned node.
            node_samples = self.scouts[node * (len(boxes) // len(level_boxes)), 0]
            sq_distances = ((node_samples - points[query_idx]) ** 2).sum(axis=1)
            np.minimum.at(sq_radius, query_idx, sq_distances)
            is_nearest = sq_distances == sq_radius[query_idx]
            nearest[query_idx[is_nearest]] = node_samples[is_nearest]
            in_radius = (
                _squared_box_distances(points[query_idx], level_boxes[node]) * slack**2
                < sq_radius[query_idx]
            )
            query_idx = query_idx[in_radius]
            node = node[in_radius]
        nearest_cell = self.home(nearest)
        is_other_cell = node != nearest_cell[query_idx]
        return np.concatenate([indices, query_idx[is_other_cell]]), np.concatenate(
            [nearest_cell, node[is_other_cell]]
        )


def nearest_examples(
    points: DataFrame,
    examples: DataFrame,
    key: str,
    coordinates: Sequence[str],
    examples_per_cell: int = 512,
    points_per_task: int = 20_000,
    slack: float = 1.0,
) -> DataFrame:
    """Return each point's key, its nearest ``example_id`` and the Euclidean ``distance`` to it.

    Coordinates must be finite. Examples with identical coordinates are deduplicated, keeping the
    smallest id. Cells that receive more than ``points_per_task`` points are salted across several
    tasks. The result is empty if there are no examples. A ``slack`` above 1 makes the search
    approximate: fewer cells are searched, and the distance is at most ``slack`` times the minimum.
    """
    axes = [f"x{index}" for index in range(len(coordinates))]
    axis_columns = [
        col(name).cast("double").alias(axis) for name, axis in zip(coordinates, axes)
    ]
    points = points.select(col(key).alias("id"), *axis_columns)
    unique_examples = (
        examples.groupBy(*axis_columns).agg(F.min(key).alias("id")).select("id", *axes)
    )
    example_count = unique_examples.count()
    point_count = points.count()
    if not example_count or not point_count:
        empty = points.filter("false").selectExpr(
            "id", "id AS example_id", "0D AS distance"
        )
        return empty.withColumnRenamed("id", key)

    depth = min(
        _MAX_TREE_DEPTH, max(0, math.ceil(math.log2(example_count / examples_per_cell)))
    )
    tree = _KDTree.fit(
        _sample(unique_examples, axes, _PROBES_PER_CELL << depth, example_count), depth
    )
    boxes = _bounding_boxes(unique_examples, tree, axes)
    salt_counts = np.ones(len(tree.scouts), dtype=np.int64)
    if point_count > points_per_task:
        sample_size = min(
            _MAX_SAMPLED_POINTS,
            _POINTS_SAMPLED_PER_TASK * point_count // points_per_task,
        )
        point_sample = _sample(points, axes, sample_size, point_count)
        cell_load = np.bincount(
            tree.candidates(point_sample, boxes, slack)[1], minlength=len(salt_counts)
        )
        salt_counts += cell_load * point_count // (len(point_sample) * points_per_task)
    broadcast_index = points.sparkSession.sparkContext.broadcast(
        (vars(tree), boxes, salt_counts)
    )

    def assign_cells(df: DataFrame, to_candidates: bool) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree_fields, cell_boxes, cell_salt_counts = broadcast_index.value
            local_tree = _KDTree(**tree_fields)
            for batch in batches:
                if to_candidates:
                    indices, cell_ids = local_tree.candidates(
                        _to_matrix(batch, axes), cell_boxes, slack
                    )
                    batch = batch.take(indices)
                else:
                    cell_ids = local_tree.home(_to_matrix(batch, axes))
                batch = batch.append_column("cell", pa.array(cell_ids))
                yield batch.append_column("lanes", pa.array(cell_salt_counts[cell_ids]))

        return df.mapInArrow(
            route_batches, f"{df.schema.toDDL()}, cell bigint, lanes bigint"
        )

    def search_cell(cell_points: pa.Table, cell_examples: pa.Table) -> pa.Table:
        cell_points = cell_points if len(cell_examples) else cell_points.slice(0, 0)
        nearest_idx, distances = _find_nearest(
            _to_matrix(cell_points, axes), _to_matrix(cell_examples, axes)
        )
        columns = [cell_points["id"], cell_examples["id"].take(nearest_idx), distances]
        return pa.table(columns, names=["id", "example_id", "distance"])

    salted_points = assign_cells(points, True).withColumn(
        "lane", expr("pmod(xxhash64(id), lanes)")
    )
    salted_examples = assign_cells(unique_examples, False).withColumn(
        "lane", expr("explode(sequence(0, lanes - 1))")
    )
    id_type = dict(points.dtypes)["id"]
    return (
        salted_points.groupBy("cell", "lane")
        .cogroup(salted_examples.groupBy("cell", "lane"))
        .applyInArrow(
            search_cell, f"id {id_type}, example_id {id_type}, distance double"
        )
        .groupBy(col("id").alias(key))
        .agg(
            expr("min_by(example_id, distance) example_id"),
            expr("min(distance) distance"),
        )
    )


def _bounding_boxes(
    examples: DataFrame, tree: _KDTree, axes: Sequence[str]
) -> np.ndarray:
    """Compute the bounding box of each cell's examples as per-axis minima, then negated maxima."""
    bound_columns = [f"bound{index}" for index in range(2 * len(axes))]
    routing_tree = _KDTree(tree.axes, tree.cuts, tree.scouts[:0])
    boxes = np.full((len(tree.scouts), len(bound_columns)), np.inf)

    def emit_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch, axes)
            yield pa.record_batch(
                [routing_tree.home(matrix), *matrix.T, *-matrix.T],
                names=["cell", *bound_columns],
            )

    bounds = examples.mapInArrow(
        emit_bounds,
        ", ".join(["cell bigint", *(f"{name} double" for name in bound_columns)]),
    )
    cell_bounds = (
        bounds.groupBy("cell")
        .agg(*(F.min(name).alias(name) for name in bound_columns))
        .toArrow()
    )
    boxes[cell_bounds["cell"].to_numpy()] = _to_matrix(cell_bounds, bound_columns)
    return boxes


def _squared_box_distances(points: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to its box, or infinity for an empty box."""
    return (np.maximum(boxes - np.hstack([points, -points]), 0) ** 2).sum(axis=1)


def _sample(
    df: DataFrame, axes: Sequence[str], sample_size: int, row_count: int
) -> np.ndarray:
    """Sample between one and ``sample_size`` rows as a coordinate matrix."""
    sample = (
        df.sample(min(1.0, sample_size / row_count), seed=0)
        .limit(sample_size)
        .toArrow()
    )
    return _to_matrix(sample if len(sample) else df.limit(1).toArrow(), axes)


def _to_matrix(table: pa.Table | pa.RecordBatch, axes: Sequence[str]) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in axes])


def _find_nearest(
    points: np.ndarray, examples: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest example index and distance, computed in chunks to bound memory."""
    nearest_idx = np.empty(len(points), dtype=np.int64)
    chunk_size = max(1, _DISTANCE_BATCH_SIZE // max(1, len(examples)))
    for start in range(0, len(points), chunk_size):
        chunk = points[start : start + chunk_size]
        sq_distances = sum((x[:, None] - y) ** 2 for x, y in zip(chunk.T, examples.T))
        nearest_idx[start : start + chunk_size] = sq_distances.argmin(axis=1)
    return nearest_idx, np.linalg.norm(points - examples[nearest_idx], axis=1)
