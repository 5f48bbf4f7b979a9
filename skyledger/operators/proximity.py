"""Single-linkage clustering of locations by distance.

Locations are mapped to a 3D grid, which has no discontinuity at the poles or the antimeridian.
Cells are small enough that all points in a cell are within the linking distance, so only cells
need to be linked, avoiding a pairwise join of locations. A representative point and bounding box
per cell usually determine whether two nearby cells are linked. Otherwise, both cells are
subdivided into smaller boxes until the pair is resolved.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.components import connected_components
from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize

EARTH_RADIUS_KM = 6_371.0

_AXES = ("x", "y", "z")
# Linking distance in cell widths, slightly larger than a cell's diagonal.
_LINK_RADIUS_IN_CELLS = 1.75
_CELL_INDEX_BITS = 21
_BLOCK_WIDTH = 8
_SPLITS_PER_AXIS = 4
# After this many subdivisions, box width reaches the floating-point precision of a coordinate.
_MAX_LEVEL = 20


def find_colocated_groups(registry: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Return each city's ``group_id`` (the minimum city id in its group) and ``group_size``.

    A city with invalid coordinates forms its own group.
    """
    if not 0.02 <= within_km <= EARTH_RADIUS_KM:
        raise ValueError(
            "within_km must lie between 20 metres and the radius of the Earth"
        )
    cities = _assign_grid_cells(registry, within_km)
    valid_cities = cities.filter(F.col("cell").isNotNull())
    components = connected_components(_find_linked_cells(valid_cities.drop("city_id")))

    cells = (
        valid_cities.groupBy("cell")
        .agg(F.min("city_id").alias("least_id"), F.count("*").alias("cities"))
        .join(components.withColumnRenamed("node", "cell"), "cell", "left")
        .withColumn("component", F.coalesce("component", "cell"))
        .transform(materialize)
    )
    groups = cells.groupBy("component").agg(
        F.min("least_id").alias("group_id"), F.sum("cities").alias("group_size")
    )
    cell_groups = lookup_join(cells.select("cell", "component"), groups, "component")
    return lookup_join(cities, cell_groups, "cell", "left").select(
        "city_id",
        F.coalesce("group_id", "city_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _assign_grid_cells(registry: DataFrame, within_km: float) -> DataFrame:
    """Return each city's Cartesian coordinates, in cell widths, and its cell id."""
    radius = _LINK_RADIUS_IN_CELLS / (2 * math.sin(within_km / (2 * EARTH_RADIUS_KM)))
    is_valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    latitude = F.when(is_valid, F.radians("latitude"))
    longitude = F.radians("longitude")
    points = registry.select(
        "city_id",
        (radius * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (radius * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (radius * F.sin(latitude)).alias("z"),
    )
    cell_id_parts = (
        F.floor(axis) * 2 ** (_CELL_INDEX_BITS * i) for i, axis in enumerate(_AXES)
    )
    return points.withColumn("cell", sum(cell_id_parts))


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Find cell pairs ``(a, b)`` connected by two points within the linking distance."""
    pairs = materialize(
        _evaluate_box_pairs(_find_neighbouring_cells(_build_bounding_boxes(points, 0)))
    )
    links = [pairs.filter("linked").select("a", "b")]
    for level in range(1, _MAX_LEVEL + 2):
        unresolved_pairs = pairs.join(links[-1], ["a", "b"], "left_anti")
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, links)
        unresolved_boxes = unresolved_pairs.select(
            F.explode(F.array("box_a", "box_b")).alias("parent")
        )
        indexed_points = points.withColumn("parent", _box_index(level - 1))
        candidate_points = lookup_join(
            indexed_points, unresolved_boxes.distinct(), "parent", "left_semi"
        )
        child_boxes = materialize(_build_bounding_boxes(candidate_points, level))
        expanded_pairs = unresolved_pairs.join(
            child_boxes.toDF("box_a", "one"), "box_a"
        )
        pairs = materialize(
            _evaluate_box_pairs(
                expanded_pairs.join(child_boxes.toDF("box_b", "other"), "box_b")
            )
        )
        links.append(pairs.filter("linked").select("a", "b").distinct())
    raise ArithmeticError(
        "two cities are apart by the linking distance to within rounding error"
    )


def _box_index(level: int) -> Column:
    return F.struct(
        *(
            F.floor(F.col(axis) * float(_SPLITS_PER_AXIS) ** level).alias(axis)
            for axis in _AXES
        )
    )


def _build_bounding_boxes(points: DataFrame, level: int) -> DataFrame:
    """Return each non-empty ``box`` at ``level`` (bounds and one point) with its ``parent``."""
    summaries = points.groupBy(
        _box_index(level - 1).alias("parent"), _box_index(level).alias("index"), "cell"
    ).agg(
        F.min(F.struct(*_AXES)).alias("point"),
        F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
    )
    return summaries.select("parent", F.struct(*summaries.columns[1:]).alias("box"))


def _find_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Pair each cell with the cells of all fixed-size blocks within its linking distance."""
    left = cells.select(F.col("box").alias("one"))
    right = cells.select(F.col("box").alias("other"))
    for axis in _AXES:
        first_block = F.floor(
            (F.col(f"one.low.{axis}") - _LINK_RADIUS_IN_CELLS) / _BLOCK_WIDTH
        )
        last_block = F.floor(
            (F.col(f"one.high.{axis}") + _LINK_RADIUS_IN_CELLS) / _BLOCK_WIDTH
        )
        left = left.withColumn(axis, F.explode(F.sequence(first_block, last_block)))
        right = right.withColumn(
            axis, F.floor(F.col(f"other.low.{axis}") / _BLOCK_WIDTH)
        )
    return left.join(right, list(_AXES)).filter(F.col("one.cell") < F.col("other.cell"))


def _evaluate_box_pairs(pairs: DataFrame) -> DataFrame:
    """Keep box pairs within the linking distance; set ``linked`` if their two points are too."""
    left, right = F.col("one"), F.col("other")
    point_offsets = [left.point[axis] - right.point[axis] for axis in _AXES]
    box_gaps = [
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    return pairs.filter(_is_within_radius(box_gaps)).select(
        left["cell"].alias("a"),
        right["cell"].alias("b"),
        left["index"].alias("box_a"),
        right["index"].alias("box_b"),
        _is_within_radius(point_offsets).alias("linked"),
    )


def _is_within_radius(offsets: list[Column]) -> Column:
    return sum(offset * offset for offset in offsets) <= _LINK_RADIUS_IN_CELLS**2
