"""Read zipped census polygon shapefiles into the boundaries table."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from typing import IO
from zipfile import ZipFile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.sources.binary_files import DecodeResult, decode_files

SHAPE_SCHEMA = """
    attributes map<string, string>, polygons array<array<array<struct<x: double, y: double>>>>"""

# Source census attributes for each column, and the geographic level for each file name pattern.
ATTRIBUTE_FIELDS = {
    "geo_name": ("NAME",),
    "state_id": ("STATEFP",),
    "county_id": ("COUNTYFP",),
    "town_id": ("COUSUBFP",),
    "district_id": ("SLDUST", "SLDLST"),
    "tract_id": ("TRACTCE",),
    "block_id": ("BLKGRPCE",),
}
GEO_LEVELS = {
    "_cousub": "county subdivision",
    "_sldu": "sldu",
    "_sldl": "sldl",
    "_bg": "block",
    "_puma": "puma",
}

_FILE_CODE, _NULL_SHAPE = 9994, 0
# Shape types Polygon, PolygonZ and PolygonM. Only x and y are read.
_POLYGON_TYPES = (5, 15, 25)


def _is_counter_clockwise(ring: np.ndarray) -> bool:
    x, y = (ring - ring[:1]).T
    return (x[:-1] * y[1:] - x[1:] * y[:-1]).sum() > 0


def _read_shp_records(stream: IO[bytes]) -> Iterator[list | None]:
    """Yield .shp records. A clockwise ring starts a polygon; the other rings are its holes."""
    if struct.unpack(">i96x", stream.read(100)) != (_FILE_CODE,):
        raise ValueError("not a shapefile")
    while record_header := stream.read(8):
        record = stream.read(2 * struct.unpack(">4xi", record_header)[0])
        (shape_type,) = struct.unpack_from("<i", record)
        if shape_type == _NULL_SHAPE:
            yield None
            continue
        if shape_type not in _POLYGON_TYPES:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        ring_count, point_count = struct.unpack_from("<2i", record, 36)
        ring_offsets = struct.unpack_from(f"<{ring_count}i", record, 44)
        points = np.frombuffer(
            record, "<f8", 2 * point_count, 44 + 4 * ring_count
        ).reshape(-1, 2)
        polygons: list[list] = []
        for ring in np.split(points, ring_offsets)[1:]:
            if not (polygons and _is_counter_clockwise(ring)):
                polygons.append([])
            polygons[-1].append(list(map(tuple, ring.tolist())))
        yield polygons


def _read_dbf_records(stream: IO[bytes], encoding: str) -> Iterator[dict | None]:
    """Yield .dbf records (None if deleted), stripping year suffixes from names such as GEOID20.

    Fields hold at most 254 bytes, so longer values continue in fields named GEOID+1 and so on.
    """
    record_count, header_size, record_size = struct.unpack("<4xIHH20x", stream.read(32))
    descriptors = stream.read(header_size - 32)
    fields = list(
        struct.iter_unpack("<11s5xB15x", descriptors[: len(descriptors) // 32 * 32])
    )
    names = [
        name.partition(b"\0")[0].decode().upper().rstrip("0123456789")
        for name, _ in fields
    ]
    layout = struct.Struct("c" + "".join(f"{width}s" for _, width in fields))

    def decode_field(padded: bytes) -> str:
        value, terminator, _ = padded.partition(b"\0")
        return (value if terminator else value.strip(b" ")).decode(encoding)

    for _ in range(record_count):
        deletion_flag, *values = layout.unpack_from(stream.read(record_size))
        merged: dict[str, bytes] = {}
        for name, value in zip(names, values):
            merged[name.rstrip("+")] = (
                merged[name[:-1]] + value if name.endswith("+") else value
            )
        yield (
            None
            if deletion_flag == b"*"
            else {name: decode_field(value) for name, value in merged.items()}
        )


def _features(content: bytes) -> Iterator[dict]:
    with ZipFile(io.BytesIO(content)) as archive:
        members = {name.lower(): name for name in archive.namelist()}
        layers = [
            name.removesuffix(".shp") for name in members if name.endswith(".shp")
        ]
        if not layers:
            raise ValueError("no .shp file in the archive")
        for layer in layers:
            cpg_member = members.get(f"{layer}.cpg")
            encoding = (
                archive.read(cpg_member).decode().strip() if cpg_member else "utf-8"
            )
            with (
                archive.open(members[f"{layer}.shp"]) as shp,
                archive.open(members[f"{layer}.dbf"]) as dbf,
            ):
                for polygons, attributes in zip(
                    _read_shp_records(shp),
                    _read_dbf_records(dbf, encoding),
                    strict=True,
                ):
                    if attributes is not None:
                        yield {"attributes": attributes, "polygons": polygons}


def read_shapefiles(files: DataFrame) -> DecodeResult:
    """Decode zipped shapefiles into rows with the boundaries table schema.

    The geographic level comes from the ``GEOLEVEL`` attribute, falling back to the file name.
    """
    features_df, unreadable_df = decode_files(files, _features, SHAPE_SCHEMA)
    file_name = F.col("file_name")
    inferred_levels = [
        F.when(file_name.contains(pattern), level)
        for pattern, level in GEO_LEVELS.items()
    ]

    def coalesce_attributes(*names: str) -> Column:
        return F.coalesce(
            *[F.nullif(F.col("attributes")[name], F.lit("")) for name in names]
        )

    boundaries_df = features_df.select(
        F.col("attributes")["GEOID"].alias("geo_id"),
        F.coalesce(coalesce_attributes("GEOLEVEL"), *inferred_levels).alias(
            "geo_level"
        ),
        *[
            coalesce_attributes(*names).alias(column)
            for column, names in ATTRIBUTE_FIELDS.items()
        ],
        "polygons",
    )
    return DecodeResult(boundaries_df, unreadable_df)
