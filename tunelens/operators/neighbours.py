"""Approximate nearest-neighbour search over points in the four-dimensional unit cube.

Points that are close in space are usually close along a Z-order curve. The points are sorted along
several shifted curves, each curve is split into equal-sized blocks, and every point keeps the
nearest candidates across its blocks (based on Zhang, Li and Jestes, "Efficient Parallel kNN Joins
for Large Data in MapReduce", 2012). Block size is independent of density, even for duplicate
points, so the work is linear and free of skew.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.operators.ranking import top_k
from tunelens.operators.sliced_window import SlicedWindow

NUM_CURVES = 4
POINTS_PER_BLOCK = 512

# Each curve is shifted along each axis by a multiple of these, so no two share a cell boundary.
AXIS_SHIFTS = tuple(math.sqrt(prime) % 1 for prime in (2, 3, 5, 7))
AXIS_BITS = 15
# Shifts and masks that insert three zero bits between the bits of a 16-bit number.
BIT_INTERLEAVE_STEPS = (
    (24, 0x000000FF000000FF),
    (12, 0x000F000F000F000F),
    (6, 0x0303030303030303),
    (3, 0x1111111111111111),
)


def nearest_neighbours(
    points: DataFrame,
    k: int,
    num_curves: int = NUM_CURVES,
    block_size: int = POINTS_PER_BLOCK,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each ``id`` and its ``point``.

    Returns ``id``, ``neighbour``, ``distance`` and ``position``. A point has fewer than ``k``
    neighbours only if there are not enough other points. Distances are exact.
    """
    if block_size <= k:
        raise ValueError(
            "a block must hold more points than there are neighbours to find"
        )
    # Merge the remainder into the last block to avoid an undersized block.
    last_block = max(points.count() // block_size - 1, 0)
    curve_points = points.select(
        "id", "point", F.explode(F.lit(list(range(num_curves)))).alias("curve")
    )
    window = SlicedWindow.over(_with_z_order(curve_points), ["curve"], ["z", "id"])
    block = F.least(F.floor((F.col("rank") - 1) / block_size), F.lit(last_block))
    candidates = (
        window.row_number("rank")
        .rows.select("curve", block.alias("block"), "id", "point")
        .groupBy("curve", "block")
        .applyInArrow(
            _make_block_search(k), "id bigint, neighbour bigint, distance double"
        )
    )
    by_pair = candidates.repartition("id").groupBy("id", "neighbour")
    return top_k(
        by_pair.agg(F.min("distance").alias("distance")),
        k,
        ["distance", "neighbour"],
        ["id"],
    )


def _with_z_order(points: DataFrame) -> DataFrame:
    """Add the Z-order (Morton) code ``z`` by interleaving the bits of the shifted coordinates."""

    def quantize_axis(axis: int) -> Column:
        shifted = F.col("point")[axis] + F.col("curve") * AXIS_SHIFTS[axis] % 1
        return F.floor(shifted * 2 ** (AXIS_BITS - 1))

    axes = {f"_axis_{axis}": axis for axis in range(len(AXIS_SHIFTS))}
    points = points.withColumns(
        {name: quantize_axis(axis) for name, axis in axes.items()}
    )
    for shift, mask in BIT_INTERLEAVE_STEPS:
        spread_bits = {
            name: F.shiftleft(name, shift).bitwiseOR(F.col(name)) for name in axes
        }
        points = points.withColumns(
            {name: bits.bitwiseAND(mask) for name, bits in spread_bits.items()}
        )
    z = sum(F.shiftleft(name, axis) for name, axis in axes.items())
    return points.withColumn("z", z).drop(*axes)


def _make_block_search(k: int) -> Callable[[pa.Table], pa.Table]:
    def search_block(block: pa.Table) -> pa.Table:
        ids = block["id"].to_numpy()
        points = (
            block["point"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        )
        squared_distances = sum(
            np.subtract.outer(coords, coords) ** 2 for coords in points.T
        )
        np.fill_diagonal(squared_distances, np.inf)
        num_neighbours = min(k, len(ids) - 1)
        nearest_idx = np.argpartition(squared_distances, num_neighbours, axis=1)[
            :, :num_neighbours
        ]
        distances = np.sqrt(np.take_along_axis(squared_distances, nearest_idx, axis=1))
        return pa.table(
            {
                "id": np.repeat(ids, num_neighbours),
                "neighbour": ids[nearest_idx].ravel(),
                "distance": distances.ravel(),
            }
        )

    return search_block
