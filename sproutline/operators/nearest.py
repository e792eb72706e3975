"""Exact great-circle distance from every point to its nearest target, with no distance limit.

Points are grouped into a hierarchy of progressively finer grid *cells*. Each cell inherits its
parent's candidate targets and prunes those that cannot be the nearest for any of its points: any
target farther from the cell's centre than the closest target's distance plus the cell's diameter.
Subdivision stops once a cell has few candidates or few points, and only then are the two joined.
No search radius is assumed, and neither dense areas nor remote outliers cause a full cross join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.numbers import total
from sproutline.operators.joins import look_up
from sproutline.sources.storage import materialize

EARTH_RADIUS_M = 6_371_008.8
LOCATION = ["latitude", "longitude"]

# Each level splits a cell 4 x 4, so cells at the last level are at most centimetres wide.
_GRID_LEVELS = 14
# Upper bound on the floating-point error in a distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-13


def has_valid_coordinates() -> Column:
    return (F.abs("latitude") <= 90) & (F.abs("longitude") <= 180)


def _unit_vector() -> Column:
    """Convert a location to a unit vector. Chord distances preserve great-circle ordering."""
    lat, lon = map(F.radians, LOCATION)
    x = F.cos(lat) * F.cos(lon)
    y = F.cos(lat) * F.sin(lon)
    return F.struct(x.alias("x"), y.alias("y"), F.sin(lat).alias("z"))


def _euclidean_distance(left: str, right: str, sign: int = -1) -> Column:
    deltas = [F.col(left)[axis] + sign * F.col(right)[axis] for axis in "xyz"]
    return F.sqrt(total(delta * delta for delta in deltas))


def _with_grid_coordinates(points: DataFrame) -> DataFrame:
    """Return distinct valid locations with their ``position`` and grid ``row`` and ``column``."""
    points = materialize(
        points.select(LOCATION).filter(has_valid_coordinates()).distinct()
    )
    bounds = (
        points.agg(*[agg_fn(name) for name in LOCATION for agg_fn in (F.min, F.max)])
        .fillna(0)
        .first()
    )
    indices = [
        F.floor((F.col(name) - low) / ((high - low) or 1) * (4**_GRID_LEVELS - 1))
        for name, low, high in zip(LOCATION, bounds[::2], bounds[1::2])
    ]
    return points.withColumns(
        {"position": _unit_vector(), "row": indices[0], "column": indices[1]}
    )


def _cell_id(level: int) -> Column:
    row, column = (
        F.shiftright(name, 2 * (_GRID_LEVELS - level)) for name in ("row", "column")
    )
    return (row * 4**_GRID_LEVELS + column) * 16 + level


def _build_grid_cells(points: DataFrame, level: int) -> DataFrame:
    """Return each ``cell`` at ``level`` with its ``parent``, bounding sphere and point count."""
    bounds = {
        axis: (F.min(f"position.{axis}"), F.max(f"position.{axis}")) for axis in "xyz"
    }
    midpoints = [((low + high) / 2).alias(axis) for axis, (low, high) in bounds.items()]
    return points.groupBy(
        _cell_id(level).alias("cell"), _cell_id(level - 1).alias("parent")
    ).agg(
        F.struct(midpoints).alias("centre"),
        F.sqrt(total((high - low) ** 2 for low, high in bounds.values())).alias(
            "diameter"
        ),
        F.count("*").alias("points"),
    )


def _prune_parent_candidates(candidates: DataFrame, cells: DataFrame) -> DataFrame:
    """Return, for each cell, the candidates of its parent that could still be the nearest.

    Each candidate joins to up to sixteen child cells. The join runs twice, first to find each
    cell's minimum distance (``least``) and then to filter by it, so its output is never shuffled.
    """
    parent_candidates = candidates.withColumnRenamed("cell", "parent")
    distance = _euclidean_distance("target", "centre")
    min_distances = (
        parent_candidates.join(cells, "parent")
        .groupBy("kind", "cell")
        .agg(F.min(distance).alias("least"))
    )
    cell_candidates = look_up(
        parent_candidates,
        min_distances.join(cells, "cell"),
        ["kind", "parent"],
        "inner",
    )
    cell_candidates = cell_candidates.filter(
        distance <= F.col("least") + F.col("diameter") + _ROUNDING_TOLERANCE
    )
    return materialize(cell_candidates.select(*candidates.columns, "points"))


def find_candidate_pairs(
    points: DataFrame, targets: DataFrame, leaf_size: int
) -> DataFrame:
    """Pair each distinct location with every ``target`` that could be its nearest of a ``kind``."""
    points = _with_grid_coordinates(points)
    targets = targets.filter(has_valid_coordinates() & F.col("kind").isNotNull())
    candidates = targets.select("kind", _unit_vector().alias("target")).distinct()
    candidates = materialize(candidates.selectExpr("*", "0L AS cell"))
    leaf_candidates = []
    for level in range(1, _GRID_LEVELS + 1):
        cell_candidates = _prune_parent_candidates(
            candidates, materialize(_build_grid_cells(points, level))
        )
        dense_cells = (
            cell_candidates.filter(F.col("points") > leaf_size)
            .groupBy("kind", "cell")
            .count()
        )
        dense_cells = materialize(dense_cells.filter(F.col("count") > leaf_size))
        cell_candidates = cell_candidates.drop("points")
        if level == _GRID_LEVELS or dense_cells.isEmpty():
            break
        leaf_candidates.append(
            cell_candidates.join(dense_cells, ["kind", "cell"], "left_anti")
        )
        candidates = cell_candidates.join(dense_cells, ["kind", "cell"], "left_semi")
    enclosing_cells = F.explode(
        F.array([_cell_id(depth) for depth in range(1, level + 1)])
    )
    all_candidates = reduce(DataFrame.unionByName, leaf_candidates, cell_candidates)
    return look_up(
        points.withColumn("cell", enclosing_cells), all_candidates, "cell", "inner"
    )


def compute_nearest_distances(
    points: DataFrame, targets: DataFrame, leaf_size: int = 32
) -> DataFrame:
    """Return ``(latitude, longitude, kind, distance_m)`` for each distinct point and target kind.

    Both DataFrames need ``latitude`` and ``longitude`` in degrees, and ``targets`` also needs
    ``kind``. Rows with a null or out-of-range value in these columns are ignored. ``leaf_size`` is
    the point or candidate count at which subdivision stops; it affects only performance.
    """
    half_angle = F.atan2(
        _euclidean_distance("position", "target"),
        _euclidean_distance("position", "target", sign=1),
    )
    min_distance = (2 * EARTH_RADIUS_M * F.min(half_angle)).alias("distance_m")
    return (
        find_candidate_pairs(points, targets, leaf_size)
        .groupBy(*LOCATION, "kind")
        .agg(min_distance)
    )
