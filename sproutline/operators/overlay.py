"""Intersection areas between the shapes of two map layers, computed as a sum over edge pairs.

At any x, a polygon covers the region below its upper edges minus the region below its lower edges.
Expanding this product for two polygons gives their intersection area as half the signed sum of the
areas between all edge pairs with overlapping x ranges: positive for one upper and one lower edge,
and negative otherwise. No clipping is needed, so concave rings, holes and shared borders require no
special handling, and polygons of any size are distributed across tasks edge by edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.geometry import edges, is_finite
from sproutline.functions.numbers import constant_array
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.joins import look_up
from sproutline.operators.spatial import GRID_STEP, MIN_CELL_SIZE
from sproutline.sources.storage import materialize

# An area below this fraction of its bounding box is rounding error and is treated as zero.
_SLIVER_TOLERANCE = 1e-10
# Strip width, as a multiple of the average edge width.
_EDGES_PER_STRIP = 2

_SIGNED_AREA_SQL = """aggregate(ring, 0D, (area, e) ->
    area + (e.x2 - e.x1) * ((e.y1 - ring[0].y1) + (e.y2 - ring[0].y1)) / 2)"""
# Edges are oriented west to east. ``side`` is 1 if the polygon lies below the edge, -1 if above.
_SIGNED_EDGES_SQL = """flatten(transform(rings, (ring, at) -> transform(
    filter(ring, e -> e.x1 != e.x2),
    e -> named_struct(
        'west', least(e.x1, e.x2), 'east', greatest(e.x1, e.x2),
        'west_y', if(e.x1 < e.x2, e.y1, e.y2), 'east_y', if(e.x1 < e.x2, e.y2, e.y1),
        'side', sign(e.x2 - e.x1) * sign(areas[at]) * if(at = 0, 1, -1)))))"""


def _explode_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per non-degenerate polygon, with its ``area``, ``edges`` and ``box``."""
    shape_key = F.struct([name for name in shapes.columns if name != "polygons"]).alias(
        "shape"
    )
    parts = shapes.select(shape_key, F.posexplode("polygons").alias("part", "polygon"))
    rings = F.transform(
        "polygon", lambda ring: F.coalesce(F.filter(ring, is_finite), F.array())
    )
    parts = with_columns_evaluated_once(parts, rings=F.transform(rings, edges))
    parts = with_columns_evaluated_once(
        parts, areas=F.expr(f"transform(rings, ring -> {_SIGNED_AREA_SQL})")
    )
    area = F.expr(
        "2 * abs(get(areas, 0)) - aggregate(areas, 0D, (gross, one) -> gross + abs(one))"
    )
    parts = with_columns_evaluated_once(
        parts, edges=F.expr(_SIGNED_EDGES_SQL), area=area
    )
    total_edge_width = "aggregate(edges, 0D, (run, e) -> run + e.east - e.west)"
    bbox = f"""named_struct(
        'west', array_min(edges.west), 'east', array_max(edges.east),
        'south', array_min(edges.west_y || edges.east_y),
        'north', array_max(edges.west_y || edges.east_y),
        'strip', {_EDGES_PER_STRIP} * try_divide({total_edge_width}, size(edges)))"""
    parts = with_columns_evaluated_once(parts, box=F.expr(bbox)).select(
        "shape", "part", "area", "edges", "box"
    )
    min_area = _SLIVER_TOLERANCE * F.expr(
        "(box.east - box.west) * (box.north - box.south)"
    )
    return materialize(
        parts.filter((F.col("area") > min_area) & (F.col("area") < float("inf")))
    )


def _join_overlapping_boxes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each pair of polygons ``a`` and ``b`` with overlapping bounding boxes exactly once.

    Each polygon's native grid is the finest whose cells are large enough to hold it. A pair is
    joined on the coarser of its two grids, and deduplicated by keeping only the cell that contains
    the south-west corner of the overlap.
    """
    extent = F.expr(
        f"greatest(box.east - box.west, box.north - box.south, {MIN_CELL_SIZE})"
    )
    native_grid = F.pow(GRID_STEP, F.ceil(F.log(GRID_STEP, extent)))
    cell_sizes = left.select(native_grid).union(right.select(native_grid)).distinct()
    # Cell sizes are powers of GRID_STEP, so few grids are collected regardless of polygon count.
    grids = constant_array(
        [cell_size for (cell_size,) in cell_sizes.collect()], "double"
    )

    def explode_cell_range(low: str, high: str) -> Column:
        return F.expr(
            f"explode(sequence(floor(box.{low} / grid), floor(box.{high} / grid)))"
        )

    def index_by_cell(
        polygons: DataFrame, alias: str, grid_owners: Column
    ) -> DataFrame:
        return (
            polygons.withColumn("grid", F.explode(grids))
            .filter(F.col("grid") >= native_grid)
            .withColumn("host", F.explode(grid_owners))
            .withColumn("x", explode_cell_range("west", "east"))
            .withColumn("y", explode_cell_range("south", "north"))
            .selectExpr(
                "grid", "host", "x", "y", f"struct(shape, part, box) AS {alias}"
            )
        )

    is_native_grid = F.col("grid") == native_grid
    left_cells = index_by_cell(
        left, "a", F.array(F.when(is_native_grid, "a").otherwise("b"))
    )
    right_cells = index_by_cell(
        right, "b", F.array_compact(F.array(F.lit("a"), F.when(is_native_grid, "b")))
    )
    west = "greatest(a.box.west, b.box.west)"
    south = "greatest(a.box.south, b.box.south)"
    return (
        left_cells.join(right_cells, ["grid", "host", "x", "y"])
        .filter(f"{west} < least(a.box.east, b.box.east) AND x = floor({west} / grid)")
        .filter(
            f"{south} < least(a.box.north, b.box.north) AND y = floor({south} / grid)"
        )
        .select("a", "b")
    )


def _strip_index_sql(x: str) -> str:
    return f"floor((least(greatest({x}, b.box.west), b.box.east) - b.box.west) / b.box.strip)"


def _edge_height_sql(edge: str, x: str) -> str:
    fraction = f"({x} - {edge}.west) / ({edge}.east - {edge}.west)"
    return f"({edge}.west_y + ({edge}.east_y - {edge}.west_y) * ({fraction}))"


def compute_intersection_areas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each shape pair's intersection area (``shared``) and the left shape's total ``area``.

    Each layer has a ``polygons`` column; its other columns identify the shape and must not share
    names with those of the other layer. Coordinates are planar. Zero-area shapes are excluded.
    Nearby but disjoint shapes may be returned with an intersection of zero, up to rounding error.

    Edges are joined on vertical strips sized for the right polygon. Each edge pair is counted only
    in the strip where its overlapping x range begins.
    """
    left = _explode_polygons(left)
    right = _explode_polygons(right)

    def explode_edges(polygons: DataFrame, alias: str, edge: str) -> DataFrame:
        return polygons.selectExpr(
            f"struct(shape, part, box) AS {alias}", f"explode(edges) {edge}"
        )

    def explode_strips(df: DataFrame, edge: str) -> DataFrame:
        strip_range = f"sequence({_strip_index_sql(f'{edge}.west')}, {_strip_index_sql(f'{edge}.east')})"
        return df.selectExpr("*", f"explode({strip_range}) AS strip")

    left_edges = explode_edges(left, "a", "e").join(
        materialize(_join_overlapping_boxes(left, right)), "a"
    )
    left_edges = explode_strips(
        left_edges.filter("e.west < b.box.east AND e.east > b.box.west"), "e"
    )
    gaps = [
        f"{_edge_height_sql('e', x)} - {_edge_height_sql('f', x)} AS {x}_gap"
        for x in ("west", "east")
    ]
    mean_gap = """if(west_gap * east_gap >= 0, abs(west_gap + east_gap),
        (west_gap * west_gap + east_gap * east_gap) / abs(west_gap - east_gap)) / 2"""
    intersections = (
        left_edges.join(
            explode_strips(explode_edges(right, "b", "f"), "f"), ["b", "strip"]
        )
        .selectExpr(
            "*", "greatest(e.west, f.west) AS west", "least(e.east, f.east) AS east"
        )
        .filter(f"west < east AND strip = {_strip_index_sql('west')}")
        .selectExpr("*", *gaps)
        .groupBy(F.col("a.shape").alias("shape"), F.col("b.shape").alias("other"))
        .agg(
            F.expr(f"sum(-e.side * f.side * (east - west) * {mean_gap}) / 2 AS shared")
        )
    )
    left_areas = left.groupBy("shape").agg(F.sum("area").alias("area"))
    return look_up(intersections, left_areas, "shape").select(
        "shape.*", "other.*", "shared", "area"
    )
