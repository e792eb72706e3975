"""DuckDB reference queries that the tests use to verify the Spark census results."""

from sproutline.plans.census.areas import codes
from sproutline.plans.sql_fragments import (
    NEWEST_FIRST,
    latest_guideline,
    known,
    latest_csv_records,
    parse_double,
    trim_whitespace,
    zero_pad,
)

_GEO_NAME_PREFIX = "split_part(geo_name, ',', 1)"
_TOWNS = f"""(
    SELECT *, {trim_whitespace(f"replace({_GEO_NAME_PREFIX}, ' town', '')")} AS town
    FROM census_areas WHERE contains({_GEO_NAME_PREFIX}, 'town')
)"""
_ESTIMATES = f"""(
    SELECT geo_name, code, {known('raw')} AS estimate
    FROM census_areas UNPIVOT INCLUDE NULLS (raw FOR code IN (COLUMNS(* EXCLUDE (geo_name))))
)"""
_CATALOG = f"""(
    SELECT f[1] AS code, f[2] AS concept, regexp_replace(f[3], '(?s)^.*!!', '') AS label
    FROM {latest_csv_records('variable_catalog', 3)}
)"""


def _sum_estimates_sql(table: str, numbers) -> str:
    return f"({' + '.join(map(known, codes(table, numbers)))})"


def _split_and_trim_sql(text: str, separator: str) -> str:
    return (
        f"[{trim_whitespace('piece')} FOR piece IN string_split({text}, '{separator}')]"
    )


_WORKING_PARENT_DEMAND = f"""ceil(
    {_sum_estimates_sql('b17024', range(3, 11))}
    * ({_sum_estimates_sql('b23008', (4, 10, 13))} / nullif({_sum_estimates_sql('b23008', [2])}, 0))
)"""

DEMAND_ESTIMATES = f"""
SELECT geo_name, town, ceil(0.5 * u) AS lower_quintiles,
    ceil({_sum_estimates_sql('b17026', range(2, 10))} / n * u) AS poverty_ratio,
    ceil({_sum_estimates_sql('b25001', [1])} / n * 0.5 * u) AS income_housing,
    {_WORKING_PARENT_DEMAND} AS working_parents
FROM (SELECT *, {_sum_estimates_sql('b01001', (3, 27))} AS u, nullif({_sum_estimates_sql('b01003', [1])}, 0) AS n FROM {_TOWNS})
"""

TOWN_DEMAND = f"""
SELECT t.geo_name, geo_id, {zero_pad('county_id', 3)} AS county_code,
    {zero_pad('town_id', 5)} AS sub_county_code, town,
    {_WORKING_PARENT_DEMAND} AS estimated_demand_by_care_availability,
    {' + '.join(f'coalesce({known(code)}, 0)' for code in codes('b17024', range(3, 12)))}
        + 0.44 * {_sum_estimates_sql('b17024', [12])} AS children_eligible_for_care_services
FROM {_TOWNS} t JOIN boundaries b ON b.geo_level = 'county subdivision' AND b.geo_name = t.town
"""

POVERTY_BUCKETS = f"""
SELECT geo_name, upper(e.code) AS code, label,
    CASE WHEN contains(label, 'Under') THEN 0 ELSE {parse_double("split_part(label, ' ', 1)")} END
        AS lower_bound,
    estimate AS children, estimate / nullif(sum(estimate) OVER (PARTITION BY geo_name), 0) AS share
FROM {_ESTIMATES} e LEFT JOIN {_CATALOG} c ON c.code = upper(e.code)
WHERE e.code BETWEEN 'b17024_003e' AND 'b17024_014e'
"""

ELIGIBLE_CHILDREN = f"""
SELECT geo_name, town, coalesce(sum(children) FILTER (lower_bound < 3), 0) AS min_estimate,
    min_estimate + 0.44 * sum(children) FILTER (lower_bound = 3) AS mid_estimate,
    coalesce(sum(children) FILTER (lower_bound <= 3), 0) AS max_estimate
FROM {_TOWNS} JOIN ({POVERTY_BUCKETS}) USING (geo_name) GROUP BY geo_name, town
"""

INCOME_RATIO = f"""
SELECT geo_name, coalesce(sum(size * estimate), 0) AS people,
    sum(size * estimate * 1.5 * smi_50 / poverty_line) / nullif(people, 0) AS income_ratio
FROM {_ESTIMATES}
LEFT JOIN {latest_guideline('smi_guideline', 'poverty_line', 'smi_50')}
    ON code = 'b11016_00' || (size + 1) || 'e' AND size BETWEEN 2 AND 7 AND poverty_line <> 0
GROUP BY geo_name
"""

INCOME_RATIO_BY_SIZE = f"""
SELECT size AS household_size, poverty_line, 1.5 * smi_50 AS smi_75,
    smi_75 / nullif(poverty_line, 0) AS ratio, households, size * households AS people
FROM (
    SELECT code[10]::INTEGER - 1 AS size, sum(estimate) AS households
    FROM {_ESTIMATES} SEMI JOIN {_TOWNS} USING (geo_name)
    WHERE code BETWEEN 'b11016_003e' AND 'b11016_008e' GROUP BY code
) LEFT JOIN {latest_guideline('smi_guideline', 'poverty_line', 'smi_50')} USING (size)
"""

CATALOG_SEARCH = f"""
SELECT term, concept, count(*) AS variables, min(code) AS first_code,
    first(label ORDER BY code) AS first_label
FROM (SELECT *, unnest(['income', 'poverty']) AS term FROM {_CATALOG})
WHERE contains(lower(concept), term) GROUP BY ALL
"""

FIELD_MAPPINGS = rf"""
WITH lines AS (
    SELECT DISTINCT record_id, feed, payload FROM feed_records
    WHERE {trim_whitespace('payload')} <> '' AND payload NOT LIKE '#%'
),
parsed AS (
    SELECT record_id, CASE WHEN len(p) <> 2 THEN 'malformed' END AS fault,
        [p[1]] AS names, [[p[2]]] AS lists
    FROM (SELECT *, {_split_and_trim_sql('payload', ':')} AS p FROM lines WHERE feed = 'single_fields')
    UNION ALL
    SELECT record_id,
        CASE WHEN len(p) <> 7 THEN 'malformed'
            WHEN len([n FOR n IN flatten(solos || sums) IF NOT regexp_full_match(n, '\d+')]) > 0
                THEN 'malformed'
            WHEN len(solos) <> len(solo_names) OR len(sums) <> len(sum_names)
                THEN 'count_mismatch' END,
        [p[1] || ' - ' || n FOR n IN solo_names || sum_names],
        [[p[2] || '_' || {zero_pad('n', 3)} || 'E' FOR n IN g] FOR g IN solos || sums]
    FROM (
        SELECT *, if(p[4] = '', [], [[n] FOR n IN {_split_and_trim_sql('p[4]', ',')}]) AS solos,
            if(p[4] = '', [], {_split_and_trim_sql('p[5]', ',')}) AS solo_names,
            if(p[6] = '', [], [{_split_and_trim_sql('g', ',')} FOR g IN string_split(p[6], '+')]) AS sums,
            if(p[6] = '', [], {_split_and_trim_sql('p[7]', ',')}) AS sum_names
        FROM (SELECT *, {_split_and_trim_sql('payload', ';')} AS p FROM lines WHERE feed = 'combination_fields')
    )
)
SELECT record_id, field_no, field, array_to_string(listed, ',') AS codes,
    if(list_has_all(available, [lower(c) FOR c IN listed]), 'ok', 'unknown_code') AS status
FROM (
    SELECT record_id, generate_subscripts(names, 1)::INTEGER AS field_no, unnest(names) AS field,
        unnest(lists) AS listed,
        (SELECT list(column_name) FROM (DESCRIBE census_areas) WHERE column_name <> 'geo_name')
            AS available
    FROM parsed WHERE fault IS NULL
)
UNION ALL
SELECT record_id, 0, NULL, NULL, fault FROM parsed WHERE fault IS NOT NULL
"""

TOWN_VARIABLES = f"""
SELECT geo_name, town, field, value
FROM (
    SELECT geo_name, field, CASE WHEN count(estimate) = count(*) THEN sum(estimate) END AS value
    FROM (
        SELECT field, unnest(string_split(lower(codes), ',')) AS code
        FROM (
            SELECT * FROM ({FIELD_MAPPINGS}) WHERE status = 'ok'
            QUALIFY rank() OVER (PARTITION BY field ORDER BY record_id DESC, field_no DESC) = 1
        )
    ) JOIN {_ESTIMATES} USING (code)
    GROUP BY geo_name, field
    QUALIFY count(value) OVER (PARTITION BY field) > 0
) JOIN {_TOWNS} USING (geo_name)
"""

MERGED_CHUNKS = f"""
WITH chunks AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, from_json(try_cast(payload AS JSON), '[["VARCHAR"]]') AS m
        FROM feed_records WHERE feed = 'census_chunk'
    )
    WHERE list_contains(m[1], 'NAME') AND len([r FOR r IN m IF len(r) = len(m[1])]) = len(m)
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY {NEWEST_FIRST}) = 1
),
cells AS MATERIALIZED (
    SELECT received_at, record_id, row_no, r[list_position(m[1], 'NAME')] AS geo_name,
        unnest(m[1]) AS code, unnest(r) AS cell, generate_subscripts(r, 1) AS col_no
    FROM (SELECT *, unnest(m) AS r, generate_subscripts(m, 1) AS row_no FROM chunks)
    WHERE row_no > 1
)
SELECT geo_name, code, concept, {parse_double('cell')} AS estimate
FROM (
    SELECT geo_name, unnest((SELECT list_distinct(flatten(list(m[1]))) FROM chunks)) AS code
    FROM (SELECT DISTINCT geo_name FROM cells WHERE geo_name IS NOT NULL)
)
LEFT JOIN cells USING (geo_name, code) LEFT JOIN {_CATALOG} USING (code)
WHERE code NOT IN ('NAME', 'state', 'county', 'county subdivision')
QUALIFY row_number() OVER (
    PARTITION BY geo_name, code ORDER BY {NEWEST_FIRST}, row_no DESC, col_no DESC
) = 1
"""
