"""A point-in-polygon join implemented as an equi-join on grid cells.

Each polygon is split into horizontal bands that hold only the few edges intersecting them, so a
containment test costs about the same regardless of polygon complexity. Bands are indexed by the
cells of a grid chosen for the polygon's size and detail, so small and large polygons can be mixed.
Each distinct location maps to one cell per grid, and is shuffled only to cells that hold a band.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.geometry import (
    INSIDE,
    OUTSIDE,
    edges,
    is_finite,
    locate_point_in_ring,
)
from sproutline.functions.numbers import constant_array
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.sources.storage import materialize

# Cell sizes are powers of this base, which keeps the number of grids small.
GRID_STEP = 4.0
# Approximate band height, as a multiple of the average edge height.
EDGES_PER_BAND = 6
MIN_CELL_SIZE = 1e-6
# Number of 64-bit words in the occupied-cell bitmap, which bounds its broadcast size.
BITMAP_WORDS = 2**20


def _snap_cell_size(target_size: Column) -> Column:
    return F.pow(
        GRID_STEP,
        F.round(F.log(GRID_STEP, F.greatest(target_size, F.lit(MIN_CELL_SIZE)))),
    )


def _bands(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per polygon and band, with the edges of its ``outer`` ring and ``holes``."""
    rings = F.transform("polygon", lambda ring: F.filter(ring, is_finite))
    polygons = shapes.select(*keys, F.posexplode("polygons").alias("part", "polygon"))
    polygons = with_columns_evaluated_once(polygons, rings=F.transform(rings, edges))
    outer_ring = F.get("rings", 0)
    all_edges = F.flatten(F.array_compact("rings"))
    total_edge_height = F.aggregate(
        all_edges, F.lit(0.0), lambda acc, edge: acc + F.abs(edge.y2 - edge.y1)
    )
    grid = F.struct(
        _snap_cell_size(F.array_max(outer_ring.x1) - F.array_min(outer_ring.x1)).alias(
            "width"
        ),
        _snap_cell_size(
            EDGES_PER_BAND * F.try_divide(total_edge_height, F.size(all_edges))
        ).alias("height"),
    )
    band_range = "sequence(floor(y1 / grid.height), floor(y2 / grid.height))"
    band_edges = (
        with_columns_evaluated_once(polygons, grid=grid)
        .selectExpr(*keys, "part", "grid", "posexplode(rings) AS (ring, ring_edges)")
        .selectExpr(*keys, "part", "grid", "ring", "inline(ring_edges)")
        .selectExpr("*", f"explode({band_range}) AS band")
    )
    bands = band_edges.groupBy(*keys, "part", "grid", "band").agg(
        F.expr("min(least(x1, x2)) FILTER (WHERE ring = 0) AS west"),
        F.expr("max(greatest(x1, x2)) FILTER (WHERE ring = 0) AS east"),
        F.expr("collect_list((ring, x1, y1, x2, y2)) AS edges"),
    )
    return bands.selectExpr(
        *keys,
        "grid",
        "band",
        "west",
        "east",
        "filter(edges, edge -> edge.ring = 0) AS outer",
        """transform(array_except(edges.ring, array(0)),
            hole -> filter(edges, edge -> edge.ring = hole)) AS holes""",
    )


def _with_cell_hash(df: DataFrame) -> DataFrame:
    """Add each row's ``cell`` hash and the corresponding bitmap ``word`` and ``bit``."""
    return df.selectExpr(
        "*",
        "xxhash64(grid, band, column) AS cell",
        f"pmod(shiftright(cell, 6), {BITMAP_WORDS}) AS word",
        "shiftleft(1L, int(cell & 63)) AS bit",
    )


class ShapeIndex:
    """A spatial index of shapes, built once and reusable across point-in-polygon joins.

    ``shapes`` has a ``polygons`` column; its other columns identify the shape.
    """

    def __init__(self, shapes: DataFrame):
        self._keys = [name for name in shapes.columns if name != "polygons"]
        self._bands = materialize(_bands(shapes, self._keys))
        # Cell sizes are powers of GRID_STEP, so few grids are collected for any polygon count.
        self._grids = [
            row.grid.asDict() for row in self._bands.select("grid").distinct().collect()
        ]

    def _listed(self) -> DataFrame:
        column_range = "sequence(floor(west / grid.width), floor(east / grid.width))"
        return _with_cell_hash(
            self._bands.selectExpr("*", f"explode({column_range}) AS column")
        )

    def probes(self, points: DataFrame) -> DataFrame:
        """Return each distinct ``(x, y)`` once per enclosing ``cell`` that may hold a band."""
        bitmap = self._listed().groupBy("word").agg(F.bit_or("bit").alias("bits"))
        grids = constant_array(self._grids, "struct<width: double, height: double>")
        point_cells = (
            points.select("x", "y").distinct().withColumn("grid", F.explode(grids))
        )
        point_cells = point_cells.selectExpr(
            "*", "floor(y / grid.height) AS band", "floor(x / grid.width) AS column"
        )
        candidates = (
            _with_cell_hash(point_cells)
            .join(F.broadcast(bitmap), "word")
            .filter("bits & bit != 0")
        )
        return candidates.select("x", "y", "cell", "band")

    def covering(self, points: DataFrame) -> DataFrame:
        """Join each point to every shape that covers it, including boundaries and excluding holes.

        ``points`` has ``x`` and ``y``, which are replaced by the shape's key columns in the result.
        A pair is duplicated if overlapping polygons of one shape both cover the point.
        """
        x, y = F.col("x"), F.col("y")
        in_hole = F.exists(
            "holes", lambda hole: locate_point_in_ring(x, y, hole) == INSIDE
        )
        is_covered = (locate_point_in_ring(x, y, F.col("outer")) != OUTSIDE) & ~in_hole
        matches = (
            self.probes(points)
            .join(self._listed(), ["cell", "band"])
            .filter(x.between(F.col("west"), F.col("east")) & is_covered)
            .select("x", "y", *self._keys)
        )
        return points.join(matches, ["x", "y"]).drop("x", "y")
