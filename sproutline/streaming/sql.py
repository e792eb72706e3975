"""DuckDB reference queries that give the expected result of each streaming job in tests."""

from sproutline.plans.dedup.sql import MATCH_PAIRS
from sproutline.plans.enrollment.sql import LATEST_DETERMINATIONS, STUDENT_MONTHS
from sproutline.plans.geography.sql import (
    CURRENT_REPLIES,
    PARSED_REPLIES,
    POINTS_IN_BOUNDARIES,
)
from sproutline.plans.history.sql import ENROLLMENT_HISTORY
from sproutline.plans.sql_fragments import NEWEST_FIRST


def _utc_date(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


FUNDED_MONTH_COUNTS = f"""
SELECT reporting_period, organization_id, funding_source, count(*) AS funding_count,
    count(*) FILTER ({_utc_date('entered_at')} > reporting_period_end) AS late_count
FROM ({STUDENT_MONTHS}) JOIN fundings USING (funding_id) GROUP BY ALL
"""

LATEST_INCOME = f"""
SELECT family_id, determination_id, determination_date, income, number_of_people
FROM {LATEST_DETERMINATIONS}
"""

DUPLICATE_ALERTS = f"""
SELECT later.child_id, earlier.child_id AS earlier_child_id, score
FROM (
    SELECT unnest([child_id_a, child_id_b]) AS one, unnest([child_id_b, child_id_a]) AS other, score
    FROM ({MATCH_PAIRS})
)
JOIN children later ON later.child_id = one JOIN children earlier ON earlier.child_id = other
WHERE later.birthdate = earlier.birthdate
    AND (later.entered_at, later.child_id) > (earlier.entered_at, earlier.child_id)
"""

CHILD_TOWNS = f"""
SELECT child_id, record_id, indicator,
    max(geo_id) FILTER (geo_level = 'county subdivision') AS county_subdivision_geoid
FROM ({CURRENT_REPLIES}) LEFT JOIN ({POINTS_IN_BOUNDARIES}) USING (child_id) GROUP BY ALL
"""

GEOCODE_MATCH_RATE = f"""
SELECT received_day, count(*) FILTER (outcome = 'Match') AS matched,
    count(*) FILTER (outcome = 'No_Match') AS unmatched, count(*) FILTER (outcome = 'Tie') AS tied,
    count(*) - count(outcome) AS invalid, matched / nullif(count(outcome), 0) AS match_rate
FROM (
    SELECT DISTINCT record_id, {_utc_date('received_at')} AS received_day,
        CASE WHEN is_valid THEN f[3] END AS outcome
    FROM {PARSED_REPLIES}
)
GROUP BY received_day
"""

LOOKUP_CACHES = f"""
SELECT feed, record_key, record_id, payload FROM feed_records
WHERE feed IN ('address_cache', 'legislator_cache')
    AND record_key IS NOT NULL AND json_valid(payload)
QUALIFY row_number() OVER (PARTITION BY feed, record_key ORDER BY {NEWEST_FIRST}) = 1
"""

HISTORY_SUMMARY = f"""
SELECT file_name, age, year, month, count(*) AS row_count, count(DISTINCT town) AS towns,
    coalesce(sum(enrollments) FILTER (setting = 'Total'), 0)::BIGINT AS children
FROM ({ENROLLMENT_HISTORY}) GROUP BY ALL
"""
