"""DuckDB reference queries used in tests to validate the Spark model features."""

from sproutline.plans.census.sql import TOWN_VARIABLES
from sproutline.plans.models.features import FEATURE_GROUPS
from sproutline.plans.supply.sql import TOWN_SUPPLY_GAP

_FEATURE_GROUP_SUMS = " UNION ALL ".join(f"""
SELECT t.geo_name, '{name}', CASE WHEN count(value) = count(*) THEN sum(value) END
FROM towns t LEFT JOIN fields f ON f.geo_name = t.geo_name AND starts_with(field, '{prefix}')
GROUP BY t.geo_name
""" for name, prefix in FEATURE_GROUPS.items())

TOWN_FEATURES = f"""
WITH towns AS MATERIALIZED (SELECT DISTINCT geo_name FROM ({TOWN_SUPPLY_GAP})),
fields AS MATERIALIZED (SELECT * FROM ({TOWN_VARIABLES}) JOIN towns USING (geo_name))
SELECT geo_name, field AS feature,
    CASE WHEN field = 'year built'
        THEN greatest(value - min(value) FILTER (value > 0) OVER (PARTITION BY field), 0)
        ELSE value END AS value
FROM fields
WHERE NOT regexp_matches(field, '^(quintile|supplement|costly homes|race) - ')
    AND NOT regexp_matches(field, 'household income|earnings|poverty ratio|public assistance')
    AND field NOT IN {('quintile gap', *FEATURE_GROUPS)}
UNION ALL
SELECT geo_name, 'quintile gap',
    max(value) FILTER (field = 'quintile - fourth')
    - max(value) FILTER (field = 'quintile - second')
FROM towns LEFT JOIN fields USING (geo_name) GROUP BY geo_name
UNION ALL {_FEATURE_GROUP_SUMS}
"""

FEATURE_ZSCORES = f"""
SELECT geo_name, feature, coalesce((value - avg(value) OVER w) / stddev_pop(value) OVER w, 0) AS z,
    value IS NULL AS was_missing
FROM ({TOWN_FEATURES})
WINDOW w AS (PARTITION BY feature)
QUALIFY count(DISTINCT value) OVER w >= 2
"""
