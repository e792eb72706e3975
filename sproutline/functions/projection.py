"""Lambert conformal conic projection, following Snyder, Map Projections: A Working Manual."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each iteration of the inverse gains more than two digits, so this reaches double precision.
_INVERSE_STEPS = 8


@dataclass(frozen=True)
class LambertConic:
    """An ellipsoidal conic projection with two standard parallels, in degrees and metres."""

    semi_major_axis: float
    inverse_flattening: float
    parallels: tuple[float, float]
    origin_latitude: float
    origin_longitude: float
    false_easting: float
    false_northing: float

    @cached_property
    def _eccentricity(self) -> float:
        flattening = 1 / self.inverse_flattening
        return math.sqrt(flattening * (2 - flattening))

    def _isometric(self, latitude, backend=math):
        """Compute the isometric latitude of a float, or of a column if ``backend`` is ``F``."""
        phi = backend.radians(latitude)
        e = self._eccentricity
        return backend.asinh(backend.tan(phi)) - e * backend.atanh(e * backend.sin(phi))

    def _parallel_radius(self, latitude: float) -> float:
        phi = math.radians(latitude)
        ellipsoid_factor = math.sqrt(1 - (self._eccentricity * math.sin(phi)) ** 2)
        return self.semi_major_axis * math.cos(phi) / ellipsoid_factor

    @cached_property
    def _cone(self) -> float:
        lat1, lat2 = self.parallels
        log_radius_ratio = math.log(
            self._parallel_radius(lat1) / self._parallel_radius(lat2)
        )
        return log_radius_ratio / (self._isometric(lat2) - self._isometric(lat1))

    @cached_property
    def _equator_distance(self) -> float:
        """The projected distance from the cone's apex to the equator."""
        lat1 = self.parallels[0]
        distance_ratio = math.exp(self._cone * self._isometric(lat1))
        return self._parallel_radius(lat1) / self._cone * distance_ratio

    def _apex_distance(self, latitude, backend=math):
        return self._equator_distance * backend.exp(
            -self._cone * self._isometric(latitude, backend)
        )

    @cached_property
    def _apex_northing(self) -> float:
        return self.false_northing + self._apex_distance(self.origin_latitude)

    def project(self, point: Column) -> Column:
        """Project longitude ``x`` and latitude ``y`` to easting ``x`` and northing ``y``."""
        rho = self._apex_distance(point.y, F)
        theta = self._cone * F.radians(point.x - self.origin_longitude)
        return F.struct(
            (self.false_easting + rho * F.sin(theta)).alias("x"),
            (self._apex_northing - rho * F.cos(theta)).alias("y"),
        )

    def unproject(self, point: Column) -> Column:
        """Invert ``project``. Only valid for a cone in the northern hemisphere."""
        east_offset = point.x - self.false_easting
        south_offset = self._apex_northing - point.y
        isometric_lat = (
            -F.log(F.hypot(east_offset, south_offset) / self._equator_distance)
            / self._cone
        )
        e = self._eccentricity
        latitude = F.aggregate(
            F.array_repeat(isometric_lat, _INVERSE_STEPS),
            F.lit(0.0),
            lambda estimate, target: F.atan(
                F.sinh(target + e * F.atanh(e * F.sin(estimate)))
            ),
        )
        longitude = (
            self.origin_longitude
            + F.degrees(F.atan2(east_offset, south_offset)) / self._cone
        )
        return F.struct(longitude.alias("x"), F.degrees(latitude).alias("y"))


# State plane coordinate system EPSG:2775, on the GRS80 ellipsoid.
STATE_PLANE = LambertConic(
    semi_major_axis=6378137.0,
    inverse_flattening=298.257222101,
    parallels=(41 + 52 / 60, 41 + 12 / 60),
    origin_latitude=40 + 50 / 60,
    origin_longitude=-(72 + 45 / 60),
    false_easting=304800.6096,
    false_northing=152400.3048,
)
