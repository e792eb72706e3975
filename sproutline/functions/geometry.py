"""Planar geometry on nested arrays.

A *point* is a struct of ``x`` and ``y``, a *ring* an array of points in either winding order, a
*polygon* an array of rings with the exterior ring first, and a *shape* an array of polygons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZERO_MOMENTS = "named_struct('area', 0D, 'x', 0D, 'y', 0D)"
# After subtracting holes, a net area below this fraction of the gross area is rounding error.
_CANCELLATION_TOLERANCE = 1e-12


def is_finite(point: Column) -> Column:
    """Check whether both coordinates of a point are finite."""
    return F.abs(point.x) + F.abs(point.y) < float("inf")


def _map_ring_edges(ring: Column, edge_fn) -> Column:
    """Apply ``edge_fn`` to each pair of consecutive vertices, wrapping from last to first."""
    return F.transform(
        ring, lambda start, i: edge_fn(start, ring[(i + 1) % F.size(ring)])
    )


def edges(ring: Column) -> Column:
    """Return the edges of a ring as structs of ``x1``, ``y1``, ``x2`` and ``y2``."""
    return _map_ring_edges(
        ring,
        lambda a, b: F.struct(
            a.x.alias("x1"), a.y.alias("y1"), b.x.alias("x2"), b.y.alias("y2")
        ),
    )


def _accumulate_moments(acc: Column, area: Column, x: Column, y: Column) -> Column:
    """Add an area with centroid (x, y) to the running area and first moments."""
    return F.struct(
        (acc.area + area).alias("area"),
        (acc.x + area * x).alias("x"),
        (acc.y + area * y).alias("y"),
    )


def _ring_centroid(ring: Column, place: Column) -> Column:
    """Compute a ring's ``area`` and centroid ``x`` and ``y``.

    ``place`` is the ring's index in its polygon. Rings after the first are holes and get a
    negative area.

    Uses fan triangulation from the first vertex. Taking that vertex as the local origin avoids
    precision loss for small rings with large coordinates.
    """
    origin = F.get(ring, 0)

    def triangle_centroid(start: Column, end: Column) -> Column:
        ax = start.x - origin.x
        ay = start.y - origin.y
        bx = end.x - origin.x
        by = end.y - origin.y
        return F.struct(
            ((ax * by - bx * ay) / 2).alias("area"),
            ((ax + bx) / 3).alias("x"),
            ((ay + by) / 3).alias("y"),
        )

    return F.aggregate(
        _map_ring_edges(ring, triangle_centroid),
        F.expr(_ZERO_MOMENTS),
        lambda acc, triangle: _accumulate_moments(
            acc, triangle.area, triangle.x, triangle.y
        ),
        lambda acc: F.struct(
            (F.abs(acc.area) * F.when(place == 0, 1).otherwise(-1)).alias("area"),
            (origin.x + F.try_divide(acc.x, acc.area)).alias("x"),
            (origin.y + F.try_divide(acc.y, acc.area)).alias("y"),
        ),
    )


def _ring_centroids(polygon: Column) -> Column:
    """Return each ring's area and centroid, skipping non-finite vertices and zero-area rings."""
    rings = F.transform(polygon, lambda ring: F.filter(ring, is_finite))
    return F.filter(
        F.transform(rings, _ring_centroid), lambda centroid: centroid.area != 0
    )


def polygon_area(polygon: Column) -> Column:
    """Compute the area of a polygon, excluding its holes."""
    area = F.aggregate(
        _ring_centroids(polygon), F.lit(0.0), lambda acc, centroid: acc + centroid.area
    )
    return F.coalesce(area, F.lit(0.0))


def shape_centroid(shape: Column) -> Column:
    """Compute a shape's ``area`` and centroid ``x`` and ``y``, or null if it has no area."""

    def add_ring(acc: Column, centroid: Column) -> Column:
        net = _accumulate_moments(acc.net, centroid.area, centroid.x, centroid.y)
        return F.struct(
            net.alias("net"), (acc.gross + F.abs(centroid.area)).alias("gross")
        )

    def to_centroid(acc: Column) -> Column:
        area, x, y = acc.net.area, acc.net.x, acc.net.y
        centroid = F.struct(
            area.alias("area"), (x / area).alias("x"), (y / area).alias("y")
        )
        return F.when(area > _CANCELLATION_TOLERANCE * acc.gross, centroid)

    centroids = F.flatten(F.transform(F.array_compact(shape), _ring_centroids))
    return F.aggregate(
        centroids,
        F.expr(f"({_ZERO_MOMENTS} AS net, 0D AS gross)"),
        add_ring,
        to_centroid,
    )


def polygon_wkt(polygon: Column) -> Column:
    """Format a polygon as well-known text (WKT), with enough digits to round-trip doubles."""

    def format_list(items: Column, format_item) -> Column:
        joined = F.array_join(F.transform(items, format_item), ", ")
        return F.when(F.size(items) > 0, F.format_string("(%s)", joined)).otherwise(
            "EMPTY"
        )

    def format_ring(ring: Column) -> Column:
        return format_list(ring, lambda point: F.concat_ws(" ", point.x, point.y))

    return F.concat(F.lit("POLYGON "), format_list(polygon, format_ring))


OUTSIDE, INSIDE, ON_BORDER = -1, 1, 0


def locate_point_in_ring(x: Column, y: Column, ring_edges: Column) -> Column:
    """Classify a point as ``INSIDE``, ``OUTSIDE`` or ``ON_BORDER`` of a ring.

    Uses ray casting: each edge crossed by an eastward ray from the point toggles the result.
    ``ring_edges`` must include every edge whose y range contains the point's ``y``.
    """

    def update_location(location: Column, edge: Column) -> Column:
        x1 = edge.x1 - x
        y1 = edge.y1 - y
        x2 = edge.x2 - x
        y2 = edge.y2 - y
        cross_product = x1 * y2 - x2 * y1
        return (
            F.when(y1 * y2 > 0, location)
            .when((cross_product == 0) & (x1 * x2 <= 0), ON_BORDER)
            .when(((y1 > 0) != (y2 > 0)) & ((cross_product > 0) == (y2 > 0)), -location)
            .otherwise(location)
        )

    return F.aggregate(ring_edges, F.lit(OUTSIDE), update_location)
