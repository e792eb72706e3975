"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

import random
from collections.abc import Iterable
from fractions import Fraction
from functools import cache
from itertools import pairwise


@cache
def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def agree(left: str, right: str, threshold_pct: int) -> bool:
    min_len, max_len = sorted((len(left), len(right)))
    if not min_len or 100 * min_len < threshold_pct * max_len:
        return False
    return 1 - Fraction(edit_distance(left, right), max_len) >= Fraction(
        threshold_pct, 100
    )


def add_typos(text: str, count: int, rng: random.Random, alphabet: str = "abcé") -> str:
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def smallest_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    min_nodes = {
        id(component): min(component)
        for component in {id(c): c for c in components.values()}.values()
    }
    return {node: min_nodes[id(component)] for node, component in components.items()}


def _to_fractions(ring: list[dict]) -> list[tuple[Fraction, Fraction]]:
    return [(Fraction(vertex["x"]), Fraction(vertex["y"])) for vertex in ring]


def locate_point_in_ring(x: float, y: float, ring: list[dict]) -> str:
    """Classify the point as ``border``, ``inside`` or ``outside`` using exact arithmetic."""
    crossings = 0
    for start, end in pairwise(ring):
        if min(start["y"], end["y"]) <= y <= max(start["y"], end["y"]):
            (ax, ay), (bx, by), (px, py) = _to_fractions([start, end, {"x": x, "y": y}])
            if (bx - ax) * (py - ay) == (by - ay) * (px - ax) and min(
                ax, bx
            ) <= px <= max(ax, bx):
                return "border"
            crossings += (ay > py) != (by > py) and ax + (py - ay) * (bx - ax) / (
                by - ay
            ) > px
    return "inside" if crossings % 2 else "outside"


def covers(polygons: list | None, x: float, y: float) -> bool:
    return any(
        locate_point_in_ring(x, y, exterior) != "outside"
        and all(locate_point_in_ring(x, y, hole) != "inside" for hole in holes)
        for exterior, *holes in filter(None, polygons or [])
    )


def area_and_centroid(polygons: list) -> tuple[float, float | None, float | None]:
    area = moment_x = moment_y = Fraction(0)
    for polygon in polygons:
        for ring_index, ring in enumerate(polygon):
            edges = [
                (a, b, a[0] * b[1] - b[0] * a[1])
                for a, b in pairwise(_to_fractions(ring))
            ]
            sign = (
                1
                if (sum(cross for *_, cross in edges) > 0) == (ring_index == 0)
                else -1
            )
            area += sign * sum(cross for *_, cross in edges) / 2
            moment_x += sign * sum((a[0] + b[0]) * cross for a, b, cross in edges) / 6
            moment_y += sign * sum((a[1] + b[1]) * cross for a, b, cross in edges) / 6
    if not area:
        return 0.0, None, None
    return float(area), float(moment_x / area), float(moment_y / area)


def make_ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a closed ring from the given vertices."""
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def make_square(x: float, y: float, side: float) -> list[dict]:
    return make_ring((x, y), (x + side, y), (x + side, y + side), (x, y + side))
