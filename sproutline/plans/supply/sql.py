"""DuckDB reference queries for testing the Spark supply results that use no random sampling."""

from sproutline.plans.census.sql import TOWN_DEMAND
from sproutline.plans.dedup.sql import DEDUPLICATED_CHILDREN
from sproutline.plans.enrollment.sql import STUDENT_MONTHS
from sproutline.plans.geography.sql import CHILD_GEOGRAPHY
from sproutline.plans.sql_fragments import latest_csv_records, parse_double

_DEMAND = f"""(
    SELECT geo_name, geo_id, town, estimated_demand_by_care_availability AS demand,
        children_eligible_for_care_services AS eligible
    FROM ({TOWN_DEMAND})
)"""

TOWN_SUPPLY_GAP = f"""
SELECT geo_name, geo_id, town, supply, demand, eligible, supply - demand AS need_gap,
    supply - eligible AS eligibility_gap,
    100 * (supply - expected) / nullif(expected, 0) AS capacity_above_expectation
FROM (
    SELECT *, demand * sum(supply) OVER () / nullif(sum(demand) OVER (), 0) AS expected
    FROM {_DEMAND} JOIN (
        SELECT town, coalesce(slots, avg(slots) OVER ()) AS supply
        FROM (
            SELECT f[1] AS town, {parse_double('f[3]')} + {parse_double('f[7]')} AS slots
            FROM {latest_csv_records('supply_report', 9)} WHERE f[1] <> 'Total'
        )
    ) USING (town)
)
"""

TOWN_SERVICE_COVERAGE = f"""
SELECT geo_name, geo_id, town, count(DISTINCT deduplicated_id) AS served, demand, eligible,
    served / nullif(demand, 0) AS share_of_demand, served / nullif(eligible, 0) AS share_of_eligible
FROM {_DEMAND} LEFT JOIN (
    SELECT county_subdivision_geoid AS geo_id, deduplicated_id
    FROM ({CHILD_GEOGRAPHY}) JOIN ({DEDUPLICATED_CHILDREN}) USING (child_id)
    JOIN ({STUDENT_MONTHS}) ON source_child_id = child_id AND reporting_period = DATE '2021-03-01'
) USING (geo_id)
GROUP BY geo_name, geo_id, town, demand, eligible
"""
