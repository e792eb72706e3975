"""Brute-force DuckDB reference queries used in tests to verify Spark's geography results."""

from sproutline.plans.enrollment.sql import STUDENT_MONTHS
from sproutline.plans.sql_fragments import (
    ACTIVE_CHILDREN,
    NEWEST_FIRST,
    split_csv_records,
    edit_distance,
    parse_double,
    is_similar,
    trim_whitespace,
    zero_pad,
)

PARSED_REPLIES = f"""(
    SELECT *, coalesce(f[1] IS NOT NULL AND (
        len(f) = 3 AND f[3] IN ('No_Match', 'Tie')
        OR len(f) = 8 AND f[3] = 'Match' AND len(halves) = 2 AND longitude + latitude IS NOT NULL
    ), false) AS is_valid
    FROM (
        SELECT *, {parse_double('halves[1]')} AS longitude, {parse_double('halves[2]')} AS latitude
        FROM (SELECT *, string_split(f[6], ',') AS halves FROM {split_csv_records('geocode_batch')})
    )
)"""

CURRENT_REPLIES = f"""
SELECT f[1] AS child_id, record_id, f[2] AS input_address, f[3] AS indicator, f[4] AS match_type,
    longitude, latitude
FROM {PARSED_REPLIES} WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY {NEWEST_FIRST}) = 1
"""

GEOCODE_WORKLIST = f"""
SELECT child_id, concat(street_address, ', ', town, ', ', state_code, ', ', zip_code) AS address,
    CASE WHEN record_id IS NULL THEN 'no_reply'
        WHEN input_address IS DISTINCT FROM address THEN 'address_changed'
        WHEN indicator = 'No_Match' THEN 'no_match' WHEN indicator = 'Tie' THEN 'tie' END AS reason
FROM {ACTIVE_CHILDREN} LEFT JOIN ({CURRENT_REPLIES}) USING (child_id)
WHERE reason IS NOT NULL
"""

UPLOAD_BATCHES = f"""
SELECT batch_no::INTEGER AS batch_no, count(*) AS row_count, min(child_id) AS first_child_id
FROM (
    SELECT child_id, (row_number() OVER (ORDER BY child_id) - 1) // 10000 AS batch_no
    FROM {ACTIVE_CHILDREN}
)
GROUP BY ALL
"""

_RINGS = """(
    SELECT geo_level, geo_id, polygon_no, unnest(polygon) AS ring,
        generate_subscripts(polygon, 1) - 1 AS ring_no
    FROM (
        SELECT geo_level, geo_id, unnest(polygons) AS polygon,
            generate_subscripts(polygons, 1) - 1 AS polygon_no
        FROM boundaries
    )
)"""

POINTS_IN_BOUNDARIES = f"""
WITH points AS MATERIALIZED (
    SELECT child_id, longitude AS x, latitude AS y
    FROM ({CURRENT_REPLIES}) WHERE indicator = 'Match'
),
rings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ring_id,
        list_min([v.x FOR v IN ring]) AS west, list_max([v.x FOR v IN ring]) AS east,
        list_min([v.y FOR v IN ring]) AS south, list_max([v.y FOR v IN ring]) AS north
    FROM {_RINGS}
),
near AS MATERIALIZED (
    SELECT p.*, geo_level, geo_id, polygon_no, ring_no, ring_id
    FROM points p JOIN rings ON x BETWEEN west AND east AND y BETWEEN south AND north
),
sides AS (
    SELECT child_id, geo_level, geo_id, polygon_no, ring_no,
        bool_or((a.x - x) * (b.y - y) = (b.x - x) * (a.y - y)
            AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
            AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)) AS on_edge,
        count(*) FILTER (
            (a.y > y) <> (b.y > y) AND (a.x - x) + (y - a.y) * (b.x - a.x) / (b.y - a.y) > 0
        ) % 2 = 1 AS inside
    FROM near JOIN (SELECT ring_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
        USING (ring_id)
    GROUP BY ALL
)
SELECT DISTINCT child_id, geo_level, geo_id
FROM points LEFT JOIN (
    SELECT child_id, geo_level, geo_id FROM sides GROUP BY child_id, geo_level, geo_id, polygon_no
    HAVING bool_or(ring_no = 0 AND (inside OR on_edge))
        AND NOT bool_or(ring_no > 0 AND inside AND NOT on_edge)
) USING (child_id)
"""

_OFFICIAL_TOWNS = f"""(
    SELECT lower({trim_whitespace('geo_name')}) AS name, max(geo_id) AS geo_id FROM boundaries
    WHERE geo_level = 'county subdivision' AND geo_name <> 'County subdivisions not defined'
    GROUP BY ALL
)"""

CHILD_GEOGRAPHY = f"""
WITH covers AS MATERIALIZED ({POINTS_IN_BOUNDARIES})
SELECT CASE WHEN indicator = 'No_Match' THEN n.geo_id ELSE t.geo_id END AS county_subdivision_geoid,
    u.geo_id AS sldu_geoid, l.geo_id AS sldl_geoid, b.geo_id AS block_geoid, c.child_id
FROM {ACTIVE_CHILDREN} c JOIN ({CURRENT_REPLIES}) r ON r.child_id = c.child_id
LEFT JOIN {_OFFICIAL_TOWNS} n ON n.name = lower({trim_whitespace('c.town')})
LEFT JOIN covers t ON t.child_id = c.child_id AND t.geo_level = 'county subdivision'
LEFT JOIN covers u ON u.child_id = c.child_id AND u.geo_level = 'sldu'
LEFT JOIN covers l ON l.child_id = c.child_id AND l.geo_level = 'sldl'
LEFT JOIN covers b ON b.child_id = c.child_id AND b.geo_level = 'block'
"""

CHILDREN_BY_AREA = f"""
SELECT geo_level, geo_id, reporting_period, count(DISTINCT source_child_id) AS children,
    count(DISTINCT site_id) AS sites
FROM (
    SELECT s.*, unnest(['county subdivision', 'sldu', 'sldl', 'block']) AS geo_level,
        unnest([county_subdivision_geoid, sldu_geoid, sldl_geoid, block_geoid]) AS geo_id
    FROM ({STUDENT_MONTHS}) s LEFT JOIN ({CHILD_GEOGRAPHY}) g ON g.child_id = s.source_child_id
)
GROUP BY ALL
"""

DISTRICT_LEGISLATORS = f"""
SELECT DISTINCT geo_level, geo_id, district_id, legislator_name, legislator_party
FROM boundaries LEFT JOIN (
    SELECT f[1] AS legislator_name, f[2] AS legislator_party, record_key AS state_id,
        CASE f[3] WHEN 'lower' THEN 'sldl' WHEN 'upper' THEN 'sldu' END AS geo_level,
        {zero_pad('f[4]', 3)} AS district_id
    FROM {split_csv_records('legislator_roster')} WHERE len(f) = 4
) USING (geo_level, state_id, district_id)
WHERE geo_level IN ('sldl', 'sldu')
"""

TOWN_NAME_MATCHES = f"""
WITH written AS MATERIALIZED (
    SELECT lower({trim_whitespace('town')}) AS written_town, count(*) AS family_count
    FROM families WHERE deleted_at IS NULL AND written_town <> '' GROUP BY ALL
)
SELECT written_town, family_count, geo_id, similarity
FROM written LEFT JOIN (
    SELECT written_town, geo_id,
        1 - ({edit_distance('written_town', 'name')})
            / greatest(length(written_town), length(name)) AS similarity
    FROM written JOIN {_OFFICIAL_TOWNS} ON {is_similar('written_town', 'name', 85)}
    QUALIFY row_number() OVER (PARTITION BY written_town ORDER BY similarity DESC, geo_id DESC) = 1
) USING (written_town)
"""

_ECCENTRICITY = "sqrt(2 / 298.257222101e0 - 1 / 298.257222101e0 ** 2)"


def _lambert_m_sql(latitude: str) -> str:
    return f"(cos(radians({latitude})) / sqrt(1 - ({_ECCENTRICITY} * sin(radians({latitude}))) ** 2))"


def _lambert_t_sql(latitude: str) -> str:
    e_sin_lat = f"{_ECCENTRICITY} * sin(radians({latitude}))"
    ellipsoid_correction = (
        f"((1 - {e_sin_lat}) / (1 + {e_sin_lat})) ** ({_ECCENTRICITY} / 2)"
    )
    return f"(tan(pi() / 4 - radians({latitude}) / 2) / {ellipsoid_correction})"


_NORTH = "41 + 52 / 60"
_SOUTH = "41 + 12 / 60"
_ORIGIN = "40 + 50 / 60"

BOUNDARY_PROJECTION = f"""
SELECT geo_level, geo_id, polygon_no, ring_no, vertex_no,
    304800.6096 + scale * {_lambert_t_sql('v.y')} ** n * sin(turn) AS easting,
    152400.3048 + scale * ({_lambert_t_sql(_ORIGIN)} ** n - {_lambert_t_sql('v.y')} ** n * cos(turn)) AS northing
FROM (
    SELECT *, ln({_lambert_m_sql(_NORTH)} / {_lambert_m_sql(_SOUTH)}) / ln({_lambert_t_sql(_NORTH)} / {_lambert_t_sql(_SOUTH)}) AS n,
        6378137 * {_lambert_m_sql(_NORTH)} / (n * {_lambert_t_sql(_NORTH)} ** n) AS scale, n * radians(v.x + 72.75) AS turn
    FROM (SELECT *, unnest(ring) AS v, generate_subscripts(ring, 1) - 1 AS vertex_no FROM {_RINGS})
)
"""
