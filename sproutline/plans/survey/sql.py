"""DuckDB reference queries that the tests use to verify Spark's survey results."""

from sproutline.plans.dedup.sql import NORMALISED_CHILDREN, normalise_text_sql
from sproutline.plans.sql_fragments import (
    INCOME_LIMITS,
    NEWEST_FIRST,
    parse_double,
    is_similar,
    title_case,
    trim_whitespace,
    parse_int,
    zero_pad,
)
from sproutline.plans.survey.cleaning import CODE_CORRECTIONS, SITE_MARKER, SPACE_COUNTS

_SITES = f"(SELECT * FROM survey_rows WHERE subsidy_region = '{SITE_MARKER}')"
_CHILDREN = (
    f"(SELECT * FROM survey_rows WHERE subsidy_region IS DISTINCT FROM '{SITE_MARKER}')"
)

_TRIMMED_BIRTH_DATE = trim_whitespace("birth_date")
_BIRTH_DATE = rf"""CASE
    WHEN contains(birth_date, '0000') THEN NULL
    WHEN regexp_full_match({_TRIMMED_BIRTH_DATE}, '\d\d?/\d\d?/\d{{4}}')
        THEN try_strptime({_TRIMMED_BIRTH_DATE}, '%m/%d/%Y')::DATE
    WHEN regexp_full_match({_TRIMMED_BIRTH_DATE}, '\d{{4}}-\d\d-\d\d') THEN try_cast({_TRIMMED_BIRTH_DATE} AS DATE)
END"""
_INCOME = parse_double("replace(replace(household_income, '$', ''), ',', '')")
_HOUSEHOLD_SIZE = f"CASE WHEN household_size = '9 or more' THEN 9 ELSE {parse_int('household_size')} END"


def _clean_label(column: str) -> str:
    return title_case(trim_whitespace(f"replace({column}, '_', ' ')"))


def _extract_json_string(path: str, document: str = "payload") -> str:
    return f"json_extract_string(try_cast({document} AS JSON), '$.{path}')"


def _legislator_columns(role: str) -> str:
    paths = {
        "district": "current_role.district",
        "full_name": "name",
        "first_name": "given_name",
        "last_name": "family_name",
        "party": "party",
    }
    return ", ".join(
        f"{_extract_json_string(path, role)} AS {role}_{name}"
        for name, path in paths.items()
    )


def _last_person_with_title(pattern: str) -> str:
    title = _extract_json_string("current_role.title", "p")
    return f"[p FOR p IN people IF regexp_matches({title}, '{pattern}')][-1]"


_STRIPPED_CODE = (
    "replace(replace(string_split(facility_code, ' or ')[1], 'Annex to', ''), '?', '')"
)
_CODE_CORRECTION_CASES = " ".join(
    f"WHEN '{old}' THEN '{new}'" for old, new in CODE_CORRECTIONS.items()
)

FACILITY_CODES = f"""
SELECT row_id, raw_code, 'FC' || {zero_pad('code', 10)} AS facility_code
FROM (
    SELECT row_id, facility_code AS raw_code, {trim_whitespace(_STRIPPED_CODE)} AS bare,
        CASE bare {_CODE_CORRECTION_CASES} ELSE bare END AS code
    FROM survey_rows
)
"""

DUPLICATE_FLAGS = f"""
SELECT row_id, dense_rank() OVER (ORDER BY who) - 1 AS name_id,
    count(*) OVER (PARTITION BY who) > 1 AS is_duplicate
FROM (
    SELECT row_id,
        concat(lower(first_name), lower(middle_name), lower(last_name), lower(birth_date)) AS who
    FROM {_CHILDREN}
)
"""

_ADDRESSES = f"""(
    SELECT record_key AS address, {parse_double(_extract_json_string('coordinates.x'))} AS x,
        {parse_double(_extract_json_string('coordinates.y'))} AS y, {_extract_json_string('addressComponents.city')} AS city,
        x IS NOT NULL AND y IS NOT NULL AS hit
    FROM feed_records WHERE feed = 'address_cache' AND json_valid(payload)
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY {NEWEST_FIRST}) = 1
)"""

SITE_GEOCODES = f"""
SELECT s.*, CASE WHEN a.hit THEN 'address' WHEN t.hit THEN 'town' ELSE 'none' END AS matched_by,
    CASE WHEN a.hit THEN a.y WHEN t.hit THEN t.y END AS latitude,
    CASE WHEN a.hit THEN a.x WHEN t.hit THEN t.x END AS longitude,
    CASE WHEN a.hit THEN a.city WHEN t.hit THEN t.city ELSE '' END AS census_town
FROM (
    SELECT row_id,
        concat(ifnull(site_address, '1 Main'), ' ', site_town, ' CT ', site_zip) AS lookup_address,
        concat('1 Main ', site_town, ' CT') AS fallback_address
    FROM {_SITES}
) s
LEFT JOIN {_ADDRESSES} a ON a.address = s.lookup_address
LEFT JOIN {_ADDRESSES} t ON t.address = s.fallback_address
"""

PENDING_ADDRESSES = f"""
SELECT CASE WHEN a.address IS NULL THEN lookup_address ELSE fallback_address END AS address,
    count(*) AS site_rows
FROM ({SITE_GEOCODES}) s
LEFT JOIN {_ADDRESSES} a ON a.address = s.lookup_address
LEFT JOIN {_ADDRESSES} t ON t.address = s.fallback_address
WHERE a.address IS NULL OR (matched_by = 'none' AND t.address IS NULL)
GROUP BY ALL
"""

SITE_LEGISLATORS = f"""
SELECT record_key AS lookup_key, {_extract_json_string('facility_code')} AS facility_code,
    {parse_double(_extract_json_string('lat'))} AS latitude, {parse_double(_extract_json_string('lon'))} AS longitude,
    {_extract_json_string('id', 'either')} AS person_id, {_legislator_columns('senator')}, {_legislator_columns('representative')}
FROM (
    SELECT *, {_last_person_with_title('Senator')} AS senator,
        {_last_person_with_title('Representative')} AS representative,
        {_last_person_with_title('Senator|Representative')} AS either
    FROM (
        SELECT *, json_extract(try_cast(payload AS JSON), '$.raw_result.results[*]') AS people
        FROM feed_records
        WHERE feed = 'legislator_cache' AND record_key IS NOT NULL
            AND json_type(try_cast(payload AS JSON)) = 'OBJECT'
        QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY {NEWEST_FIRST}) = 1
    )
)
"""

SURVEY_SITES = f"""
SELECT row_id, site_name, concat(site_address, ' ', site_town, ' CT ', s.site_zip) AS full_address,
    {', '.join(f'{parse_int(f"s.{name}")} AS {name}' for name in SPACE_COUNTS)},
    c.facility_code, {parse_int('s.town_code')} AS town_code, site_address, site_town,
    coalesce(s.site_zip, '') AS site_zip, g.latitude, g.longitude, census_town,
    l.* EXCLUDE (facility_code, latitude, longitude)
FROM {_SITES} s JOIN ({FACILITY_CODES}) c USING (row_id) JOIN ({SITE_GEOCODES}) g USING (row_id)
LEFT JOIN ({SITE_LEGISLATORS}) l ON l.facility_code = c.facility_code
WHERE site_name IS NOT NULL
"""

_CLEAN_CHILDREN = f"""(
    SELECT row_id, subsidy_region, submitted_by,
        date_trunc('month', {_BIRTH_DATE})::DATE AS birth_month, name_id, is_duplicate,
        {_clean_label('s.race')} AS race, {_clean_label('s.ethnicity')} AS ethnicity, gender,
        {_clean_label('s.family_town')} AS family_town, {_clean_label('s.site_town')} AS site_town,
        coalesce({_clean_label('s.family_town')} = {_clean_label('s.site_town')}, false) AS attends_in_hometown,
        {_INCOME} AS household_income, {_HOUSEHOLD_SIZE} AS household_size, c.facility_code
    FROM {_CHILDREN} s
    JOIN ({FACILITY_CODES}) c USING (row_id) JOIN ({DUPLICATE_FLAGS}) USING (row_id)
)"""

SURVEY_STUDENTS = f"""
SELECT s.*, g.* EXCLUDE (size), l.* EXCLUDE (facility_code, latitude, longitude)
FROM {_CLEAN_CHILDREN} s
LEFT JOIN {INCOME_LIMITS} g ON g.size = s.household_size
LEFT JOIN ({SITE_LEGISLATORS}) l ON l.facility_code = s.facility_code
"""

LOCATION_STATUS = f"""
SELECT latitude, longitude, e.lookup_key,
    CASE WHEN s.row_id IS NULL THEN e.facility_code ELSE s.facility_code END AS facility_code,
    CASE WHEN e.lookup_key IS NULL THEN 'pending' WHEN s.row_id IS NULL THEN 'unused'
        WHEN s.facility_code IS DISTINCT FROM e.facility_code THEN 'updated'
        ELSE 'kept' END AS status
FROM (
    SELECT * FROM ({SURVEY_SITES}) WHERE latitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY row_id DESC) = 1
) s
FULL JOIN (
    SELECT * FROM ({SITE_LEGISLATORS}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY lookup_key DESC) = 1
) e USING (latitude, longitude)
"""

SITE_MATCHING = f"""
SELECT c.facility_code, count(*) FILTER (is_site) AS site_rows,
    count(*) FILTER (NOT is_site) AS child_rows,
    CASE WHEN site_rows = 0 THEN 'no_site' WHEN child_rows = 0 THEN 'no_children'
        ELSE 'matched' END AS status,
    first(spaces ORDER BY row_id) FILTER (is_site) AS total_spaces,
    CASE WHEN total_spaces > 0 THEN child_rows / total_spaces END AS occupancy
FROM (
    SELECT row_id, coalesce(subsidy_region = '{SITE_MARKER}', false) AS is_site,
        {parse_int('total_spaces')} AS spaces
    FROM survey_rows
) JOIN ({FACILITY_CODES}) c USING (row_id)
WHERE NOT is_site OR c.facility_code IS NOT NULL
GROUP BY c.facility_code
"""

BAD_VALUES = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, {name} AS raw_text, count(*) AS row_count
FROM {source} WHERE {name} IS NOT NULL AND ({parse_expr}) IS NULL GROUP BY {name}
"""
    for name, source, parse_expr in (
        *[(name, _SITES, parse_int(name)) for name in ("town_code", *SPACE_COUNTS)],
        ("birth_date", _CHILDREN, _BIRTH_DATE),
        ("household_income", _CHILDREN, _INCOME),
        ("household_size", _CHILDREN, _HOUSEHOLD_SIZE),
    )
)

TOWN_FLOWS = f"""
SELECT family_town, site_town, count(*) AS row_count, count(DISTINCT name_id) AS children,
    count(*) / sum(count(*)) OVER (PARTITION BY family_town) AS share_of_home_town,
    coalesce(family_town = site_town, false) AS in_hometown
FROM {_CLEAN_CHILDREN} GROUP BY family_town, site_town
"""

CHILDREN_BY_LEGISLATOR = f"""
SELECT chamber, district, legislator_name, count(DISTINCT facility_code) AS facilities,
    count(DISTINCT name_id) AS children,
    count(DISTINCT name_id) FILTER (household_income <= smi_75) AS low_income_children
FROM (
    SELECT *, unnest(['upper', 'lower']) AS chamber,
        unnest([senator_district, representative_district]) AS district,
        unnest([senator_full_name, representative_full_name]) AS legislator_name
    FROM ({SURVEY_STUDENTS})
)
WHERE legislator_name IS NOT NULL GROUP BY ALL
"""

_LINK_THRESHOLDS = {"sasid": 95, "first_name": 85, "middle_name": 85, "last_name": 85}
_LINK_SCORE = " + ".join(
    f"({is_similar(f's.{name}', f'c.{name}', threshold)})::INTEGER"
    for name, threshold in _LINK_THRESHOLDS.items()
)

CHILD_LINKS = f"""
SELECT row_id, child_id, score
FROM {_CHILDREN} LEFT JOIN (
    SELECT row_id, child_id, 1 + {_LINK_SCORE} AS score
    FROM (
        SELECT row_id, ({_BIRTH_DATE})::VARCHAR AS birthdate,
            {', '.join(f'{normalise_text_sql(name)} AS {name}' for name in _LINK_THRESHOLDS)}
        FROM {_CHILDREN}
    ) s JOIN ({NORMALISED_CHILDREN}) c USING (birthdate)
    WHERE score >= 3
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, child_id) = 1
) USING (row_id)
"""
