"""DuckDB reference queries that the tests use to verify the Spark enrollment results."""

from sproutline.plans.enrollment.jobs import TEXT_LIMITS
from sproutline.plans.sql_fragments import INCOME_LIMITS, is_nan


def _active_rows_sql(table: str, as_of: str | None) -> str:
    if as_of is None:
        return f"(SELECT * FROM {table} WHERE deleted_at IS NULL)"
    cutoff = f"TIMESTAMPTZ '{as_of}'"
    entered_filter = "true" if table == "families" else f"entered_at <= {cutoff}"
    return f"(SELECT * FROM {table} WHERE {entered_filter} AND coalesce(deleted_at > {cutoff}, true))"


def _latest_determinations_sql(as_of: str | None = None) -> str:
    return f"""(
    SELECT * FROM {_active_rows_sql('income_determinations', as_of)} WHERE family_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY family_id ORDER BY determination_date DESC NULLS LAST, determination_id DESC
    ) = 1
)"""


def _student_months_sql(
    first_month: str, last_month: str, as_of: str | None = None
) -> str:
    return f"""
WITH calendar AS (
    SELECT funding_space_id, p.reporting_period, p.period_start, p.period_end
    FROM (
        SELECT funding_space_id, unnest(periods) AS p, generate_subscripts(periods, 1) AS place
        FROM funding_spaces
    )
    WHERE p.reporting_period BETWEEN DATE '{first_month}' AND DATE '{last_month}'
    QUALIFY row_number() OVER (PARTITION BY funding_space_id, p.reporting_period ORDER BY place) = 1
)
SELECT c.child_id AS source_child_id, f.funding_id, s.organization_id, s.organization_name,
    s.site_id, s.site_name, s.facility_code, s.site_region, s.title_one,
    s.license_number AS site_license_number, e.enrollment_id,
    d.determination_id AS family_determination_id, h.family_id, p.reporting_period,
    p.period_start AS reporting_period_start, p.period_end AS reporting_period_end,
    c.sasid IS NOT NULL AS has_sasid, f.funding_space_id, f.first_period AS first_reporting_period,
    f.last_period AS last_reporting_period, d.determination_id AS family_det_id,
    date_trunc('month', c.birthdate)::DATE AS birth_month,
    coalesce(c.birth_state = 'CT', false) AS is_born_in_ct, c.foster,
    c.american_indian_or_alaska_native, c.asian, c.black_or_african_american,
    c.native_hawaiian_or_pacific_islander, c.white, c.hispanic_or_latinx_ethnicity, c.gender,
    c.dual_language_learner, c.receives_disability_services, h.town AS family_town,
    h.state_code AS family_state, h.zip_code AS family_zip_code,
    h.homelessness AS family_homelessness, sp.care_time AS funding_space_time,
    sp.age_group AS funding_space_age_group, sp.funding_source,
    e.age_group AS enrollment_age_group, e.entry_date AS enrollment_entry,
    e.exit_date AS enrollment_exit,
    CASE WHEN c.foster = 'Yes' THEN 1 ELSE d.number_of_people END AS family_size,
    CASE WHEN c.foster = 'Yes' THEN 0 ELSE d.income END AS family_income,
    d.income_not_disclosed AS family_income_not_disclosed
FROM {_active_rows_sql('fundings', as_of)} f
JOIN funding_spaces sp ON sp.funding_space_id = f.funding_space_id
JOIN calendar p ON p.funding_space_id = f.funding_space_id
JOIN {_active_rows_sql('enrollments', as_of)} e ON e.enrollment_id = f.enrollment_id
JOIN sites s ON s.site_id = e.site_id
JOIN {_active_rows_sql('children', as_of)} c ON c.child_id = e.child_id
JOIN {_active_rows_sql('families', as_of)} h ON h.family_id = c.family_id
LEFT JOIN {_latest_determinations_sql(as_of)} d ON d.family_id = h.family_id
WHERE f.first_period <= p.reporting_period
    AND (f.last_period IS NULL OR f.last_period >= p.reporting_period)
    AND (e.exit_date IS NULL OR e.exit_date > p.period_start)
"""


LATEST_DETERMINATIONS = _latest_determinations_sql()

STUDENT_MONTHS = _student_months_sql("2020-07-01", "2021-03-01")

TRUSTED_SPACES = """
SELECT funding_space_id, funding_source, age_group AS funding_space_age_group,
    care_time AS funding_space_time, organization_id, capacity
FROM funding_spaces WHERE funding_source IN ('CDC', 'SS') AND capacity <> -1
"""

PULLED_MONTHS = f"""
SELECT reporting_period, funding_source, count(*) AS row_count,
    count(DISTINCT source_child_id) AS children, count(DISTINCT site_id) AS sites
FROM ({_student_months_sql('2020-07-01', '2021-06-01')}) GROUP BY ALL
"""

_LENGTH_VIOLATIONS = ", ".join(
    f"CASE WHEN length({name}) > {limit} THEN '{name}' END"
    for name, limit in TEXT_LIMITS.items()
)

LOAD_OUTCOMES = f"""
SELECT reporting_period, coalesce(least({_LENGTH_VIOLATIONS}), 'loaded') AS outcome, count(*) AS row_count
FROM ({STUDENT_MONTHS}) GROUP BY ALL
"""

LATEST_INCOME_DETERMINATION = f"""
SELECT f.family_id, determination_id, determination_date, income, number_of_people,
    income_not_disclosed
FROM families f LEFT JOIN {LATEST_DETERMINATIONS} d USING (family_id) WHERE f.deleted_at IS NULL
"""

INCOME_AS_OF_MONTH = f"""
SELECT s.family_id, s.reporting_period, d.determination_id, d.income, d.number_of_people,
    d.determination_id IS DISTINCT FROM s.family_determination_id AS differs_from_latest
FROM ({STUDENT_MONTHS}) s
LEFT JOIN {_active_rows_sql('income_determinations', None)} d
    ON d.family_id = s.family_id AND d.determination_date <= s.reporting_period
QUALIFY row_number() OVER (
    PARTITION BY s.family_id, s.reporting_period
    ORDER BY d.determination_date DESC, d.determination_id DESC
) = 1
"""

STUDENTS_AS_KNOWN = f"""
SELECT coalesce(a.funding_id, b.funding_id) AS funding_id,
    CASE WHEN a.funding_id IS NULL THEN 'added' WHEN b.funding_id IS NULL THEN 'removed'
        WHEN a.family_det_id IS DISTINCT FROM b.family_det_id THEN 'redetermined'
        ELSE 'same' END AS change,
    a.family_det_id AS determination_then, b.family_det_id AS determination_now
FROM ({_student_months_sql('2021-03-01', '2021-03-01', '2021-03-08 00:00:00+00')}) a
FULL JOIN ({_student_months_sql('2021-03-01', '2021-03-01')}) b ON a.funding_id = b.funding_id
"""

STUDENT_QUALITY_CHECKS = f"""
SELECT *, duplicate_fundings = 0 AND early_exits = 0 AND late_starts = 0 AS passed
FROM (
    SELECT reporting_period, count(*) AS row_count,
        count(*) - count(DISTINCT funding_id) AS duplicate_fundings,
        count(*) - count(DISTINCT enrollment_id) AS duplicate_enrollments,
        count(*) FILTER (enrollment_exit <= reporting_period) AS early_exits,
        count(*) FILTER (first_reporting_period > reporting_period) AS late_starts
    FROM ({STUDENT_MONTHS}) GROUP BY ALL
)
"""

DOUBLE_FUNDED_ENROLLMENTS = f"""
SELECT enrollment_id, reporting_period, count(*) AS funding_count,
    count(DISTINCT funding_space_id) AS space_count, count(DISTINCT funding_source) AS source_count,
    min(funding_id) AS lowest_funding_id, max(funding_id) AS highest_funding_id
FROM ({STUDENT_MONTHS}) GROUP BY ALL HAVING count(*) >= 2
"""

FUNDING_EXCLUSIONS = """
SELECT sp.funding_source,
    CASE WHEN f.deleted_at IS NOT NULL THEN 'deleted'
        WHEN sp.funding_space_id IS NULL THEN 'no_space'
        WHEN sp.march.reporting_period IS NULL THEN 'no_period'
        WHEN coalesce(f.first_period > DATE '2021-03-01', true) THEN 'not_started'
        WHEN f.last_period < DATE '2021-03-01' THEN 'ended'
        WHEN e.enrollment_id IS NULL OR e.deleted_at IS NOT NULL THEN 'no_enrollment'
        WHEN e.exit_date <= coalesce(sp.march.period_start, e.exit_date) THEN 'exited'
        WHEN s.site_id IS NULL THEN 'no_site'
        WHEN c.child_id IS NULL OR c.deleted_at IS NOT NULL THEN 'no_child'
        WHEN h.family_id IS NULL OR h.deleted_at IS NOT NULL THEN 'no_family'
        ELSE 'included' END AS reason,
    count(*) AS funding_count
FROM fundings f
LEFT JOIN (
    SELECT *, [p FOR p IN periods IF p.reporting_period = DATE '2021-03-01'][1] AS march
    FROM funding_spaces
) sp ON sp.funding_space_id = f.funding_space_id
LEFT JOIN enrollments e ON e.enrollment_id = f.enrollment_id
LEFT JOIN sites s ON s.site_id = e.site_id
LEFT JOIN children c ON c.child_id = e.child_id
LEFT JOIN families h ON h.family_id = c.family_id
GROUP BY ALL
"""

SPACE_UTILISATION = f"""
SELECT *, CASE WHEN capacity > 0 THEN children / capacity END AS utilisation,
    children > capacity AS is_over_capacity
FROM (
    SELECT o.funding_space_id, o.reporting_period, o.organization_id, o.capacity,
        count(DISTINCT s.source_child_id) AS children
    FROM (
        SELECT *, unnest(
            generate_series(DATE '2020-07-01', DATE '2021-03-01', INTERVAL 1 MONTH)
        )::DATE AS reporting_period
        FROM ({TRUSTED_SPACES})
    ) o
    LEFT JOIN ({STUDENT_MONTHS}) s USING (funding_space_id, reporting_period)
    GROUP BY ALL
)
"""

INCOME_BANDS = f"""
SELECT reporting_period, funding_source,
    CASE WHEN family_income IS NULL OR {is_nan('family_income')} OR g.size IS NULL THEN 'unknown'
        WHEN family_income <= fpl_200 THEN 'within_fpl_200'
        WHEN family_income <= smi_75 THEN 'within_smi_75' ELSE 'above' END AS band,
    count(DISTINCT source_child_id) AS children
FROM ({STUDENT_MONTHS}) s LEFT JOIN {INCOME_LIMITS} g ON g.size = s.family_size
GROUP BY ALL
"""

ENROLLMENT_TURNOVER = f"""
SELECT reporting_period, funding_source, count(*) AS children,
    if(reporting_period > DATE '2020-07-01', count(*) - count(*) FILTER (stayed), NULL) AS joined,
    if(reporting_period < DATE '2021-03-01', count(*) - count(*) FILTER (stays), NULL) AS leaving
FROM (
    SELECT *, lag(reporting_period) OVER w = reporting_period - INTERVAL 1 MONTH AS stayed,
        lead(reporting_period) OVER w = reporting_period + INTERVAL 1 MONTH AS stays
    FROM (SELECT DISTINCT reporting_period, funding_source, source_child_id FROM ({STUDENT_MONTHS}))
    WINDOW w AS (PARTITION BY funding_source, source_child_id ORDER BY reporting_period)
)
GROUP BY reporting_period, funding_source
"""
