"""Brute-force DuckDB reference queries used in tests to validate Spark's deduplication results."""

from sproutline.plans.enrollment.sql import STUDENT_MONTHS
from sproutline.plans.sql_fragments import ACTIVE_CHILDREN, is_similar, title_case

_SIMILARITY_THRESHOLDS = {
    "sasid": 95,
    "unique_id": 95,
    "first_name": 85,
    "middle_name": 85,
    "last_name": 85,
    "birthdate": 85,
}
_AGREEMENT_FLAGS = ", ".join(
    f"{is_similar(f'a.{name}', f'b.{name}', min_similarity)} AS {name}_agrees"
    for name, min_similarity in _SIMILARITY_THRESHOLDS.items()
)
_SCORE = " + ".join(f"{name}_agrees::INTEGER" for name in _SIMILARITY_THRESHOLDS)


def normalise_text_sql(expr: str) -> str:
    return title_case(f"coalesce({expr}, '')")


def _normalised_children_sql(condition: str = "true") -> str:
    return f"""
SELECT child_id, coalesce(birthdate::VARCHAR, '') AS birthdate, {normalise_text_sql('sasid')} AS sasid,
    {normalise_text_sql("concat(organization_id, '-') || unique_id")} AS unique_id,
    {normalise_text_sql('first_name')} AS first_name, {normalise_text_sql('middle_name')} AS middle_name,
    {normalise_text_sql('last_name')} AS last_name
FROM {ACTIVE_CHILDREN} WHERE {condition}
"""


def _scored_pairs_ctes(condition: str = "true") -> str:
    return f"""
people AS MATERIALIZED (
    SELECT *, CASE WHEN birthdate <> '' THEN dense_rank() OVER (ORDER BY birthdate) END AS day
    FROM ({_normalised_children_sql(condition)})
),
scored AS MATERIALIZED (
    SELECT *, {_SCORE} AS score
    FROM (
        SELECT a.child_id AS child_id_a, b.child_id AS child_id_b, {_AGREEMENT_FLAGS}
        FROM (SELECT *, unnest([day - 1, day, day + 1]) AS near FROM people) a
        JOIN people b ON b.day = a.near AND a.child_id < b.child_id
    )
)"""


def _original_ids_sql(threshold: int = 3, condition: str = "true") -> str:
    return f"""
WITH RECURSIVE {_scored_pairs_ctes(condition)},
edges AS MATERIALIZED (
    SELECT unnest([child_id_a, child_id_b]) AS a, unnest([child_id_b, child_id_a]) AS b
    FROM scored WHERE score >= {threshold}
),
reached(child_id, other) AS (
    SELECT child_id, child_id FROM people
    UNION
    SELECT child_id, b FROM reached JOIN edges ON a = other
)
SELECT child_id, min(other) AS original_id FROM reached GROUP BY ALL
"""


NORMALISED_CHILDREN = _normalised_children_sql()

CANDIDATE_BLOCKS = f"""
SELECT birthdate, n AS record_count, lead(birthdate) OVER (ORDER BY birthdate) AS next_birthdate,
    n * (n - 1) // 2 + n * lead(n, 1, 0) OVER (ORDER BY birthdate) AS candidate_pairs
FROM (
    SELECT birthdate, count(*) AS n FROM ({NORMALISED_CHILDREN}) WHERE birthdate <> '' GROUP BY ALL
)
"""

MATCH_PAIRS = f"WITH {_scored_pairs_ctes()} SELECT * FROM scored WHERE score >= 3"

SCORE_DISTRIBUTION = f"""
WITH {_scored_pairs_ctes()}
SELECT score, count(*) AS pairs,
    (sum(count(*)) OVER (ORDER BY score DESC))::BIGINT AS pairs_at_or_above
FROM scored GROUP BY score
"""

DEDUPLICATED_CHILDREN = f"""
SELECT child_id, dense_rank() OVER (ORDER BY original_id) AS deduplicated_id,
    child_id <> original_id AS is_duplicate
FROM ({_original_ids_sql()})
"""

THRESHOLD_SWEEP = " UNION ALL ".join(f"""
SELECT {threshold} AS threshold,
    (SELECT count(*) FROM ({MATCH_PAIRS}) WHERE score >= {threshold}) AS pairs,
    count(*) AS group_count, coalesce(sum(n - 1), 0)::BIGINT AS duplicates,
    coalesce(max(n), 0) AS largest_group
FROM (SELECT count(*) AS n FROM ({_original_ids_sql(threshold)}) GROUP BY original_id)
""" for threshold in (3, 4, 5, 6))

MAPPING_CHANGES = f"""
SELECT child_id, n.original_id, e.original_id AS earlier_original_id,
    CASE WHEN e.original_id IS NULL THEN 'new' WHEN e.original_id = n.original_id THEN 'same'
        ELSE 'moved' END AS change
FROM ({_original_ids_sql()}) n
LEFT JOIN ({_original_ids_sql(3, "entered_at < TIMESTAMPTZ '2021-01-01 00:00:00+00'")}) e USING (child_id)
"""

_FIELD_AGREEMENTS = " UNION ALL ".join(f"""
    SELECT a.child_id AS child_id_a, b.child_id AS child_id_b, a.day - b.day AS apart
    FROM (SELECT DISTINCT {name} AS v FROM people) x
    JOIN (SELECT DISTINCT {name} AS v FROM people) y ON {is_similar('x.v', 'y.v', min_similarity)}
    JOIN people a ON a.{name} = x.v
    JOIN people b ON b.{name} = y.v AND a.child_id < b.child_id
    """ for name, min_similarity in _SIMILARITY_THRESHOLDS.items())

MISSED_DUPLICATES = f"""
WITH {_scored_pairs_ctes()}
SELECT child_id_a, child_id_b, count(*)::INTEGER AS score
FROM ({_FIELD_AGREEMENTS}) WHERE coalesce(abs(apart) > 1, true) GROUP BY ALL HAVING count(*) >= 4
"""

UNDUPLICATED_CHILDREN = f"""
SELECT reporting_period, count(*) AS row_count, count(DISTINCT source_child_id) AS child_records,
    count(DISTINCT deduplicated_id) AS children,
    count(DISTINCT deduplicated_id) FILTER (sites >= 2) AS multi_site_children
FROM (
    SELECT *, count(DISTINCT site_id) OVER (PARTITION BY reporting_period, deduplicated_id) AS sites
    FROM ({STUDENT_MONTHS}) s JOIN ({DEDUPLICATED_CHILDREN}) d ON d.child_id = s.source_child_id
)
GROUP BY ALL
"""

_CONFLICTS = {
    name: f"a.{name} <> '' AND b.{name} <> '' AND NOT {is_similar(f'a.{name}', f'b.{name}', min_similarity)}"
    for name, min_similarity in _SIMILARITY_THRESHOLDS.items()
}

DOUBTFUL_GROUPS = f"""
SELECT original_id, count(*) AS records,
    count(*) FILTER ({_CONFLICTS['first_name']}) AS other_first_names,
    count(*) FILTER ({_CONFLICTS['sasid']}) AS other_sasids
FROM ({_original_ids_sql()}) m
JOIN ({NORMALISED_CHILDREN}) a ON a.child_id = m.original_id
JOIN ({NORMALISED_CHILDREN}) b ON b.child_id = m.child_id
GROUP BY original_id HAVING other_first_names > 0
"""
