"""Shared DuckDB SQL fragments for the reference queries used in tests."""

from __future__ import annotations

NEWEST_FIRST = "received_at DESC, record_id DESC"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_double(text: str) -> str:
    value = f"try_cast({trim_whitespace(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"CASE WHEN regexp_full_match({trim_whitespace(text)}, '{pattern}') AND isfinite({value}) "
        f"THEN {value} END"
    )


def parse_int(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({trim_whitespace(text)}, '[+-]?\d{{1,9}}') "
        f"THEN try_cast({trim_whitespace(text)} AS INTEGER) END"
    )


def title_case(text: str) -> str:
    tokens = rf"regexp_extract_all({text}, '\pL+|\PL+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def zero_pad(text: str, width: int) -> str:
    return f"(repeat('0', {width} - length({text})) || {text})"


def is_nan(value: str) -> str:
    """Check for NaN as a string: DuckDB optimises ``isnan`` away as Parquet statistics omit NaN."""
    return f"({value}::VARCHAR LIKE '%nan')"


def known(estimate: str) -> str:
    return f"CASE WHEN {estimate} >= 0 AND NOT {is_nan(estimate)} THEN {estimate} END"


def edit_distance(left: str, right: str) -> str:
    """Compute Levenshtein distance in code points, remapping non-ASCII text as DuckDB counts bytes."""
    combined = f"({left} || {right})"
    alphabet = f"list_sort(list_distinct(string_split({combined}, '')))"

    def remap_to_ascii(text: str) -> str:
        chars = f"[chr(list_position({alphabet}, c)) FOR c IN string_split({text}, '')]"
        return f"array_to_string({chars}, '')"

    return (
        f"CASE WHEN strlen({combined}) = length({combined}) THEN levenshtein({left}, {right}) "
        f"ELSE levenshtein({remap_to_ascii(left)}, {remap_to_ascii(right)}) END"
    )


def is_similar(left: str, right: str, threshold_pct: int) -> str:
    max_length = f"greatest(length({left}), length({right}))"
    return (
        f"CASE WHEN {left} = '' OR {right} = '' THEN false "
        f"WHEN 100 * least(length({left}), length({right})) < {threshold_pct} * {max_length} THEN false "
        f"ELSE 100 * ({max_length} - {edit_distance(left, right)}) >= {threshold_pct} * {max_length} END"
    )


def split_csv_records(feed: str) -> str:
    """Select a feed's records with the CSV payload parsed into the list column ``f``."""
    field_pattern = """,(?:"((?:[^"]|"")*)"?)?([^,]*)"""
    return f"""(
        SELECT *, [
            nullif(replace(regexp_extract(piece, '{field_pattern}', 1), '""', '"')
                   || regexp_extract(piece, '{field_pattern}', 2), '')
            FOR piece IN regexp_extract_all(',' || payload, '{field_pattern}')
        ] AS f
        FROM feed_records WHERE feed = '{feed}'
    )"""


def latest_csv_records(feed: str, field_count: int) -> str:
    """Select the latest record with the expected field count for each key (the first field)."""
    return f"""(
        SELECT f FROM {split_csv_records(feed)} WHERE len(f) = {field_count} AND f[1] IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY {NEWEST_FIRST}) = 1
    )"""


def latest_guideline(feed: str, *amount_cols: str) -> str:
    """Select the latest all-numeric guideline record for each household ``size``."""
    amount_exprs = [
        f"{parse_double(f'f[{index}]')} AS {name}"
        for index, name in enumerate(amount_cols, 2)
    ]
    return f"""(
        SELECT size, {', '.join(amount_cols)}
        FROM (
            SELECT *, {parse_int('f[1]')} AS size, {', '.join(amount_exprs)}
            FROM {split_csv_records(feed)} WHERE len(f) = {len(amount_cols) + 1}
        )
        WHERE {' AND '.join(f'{name} IS NOT NULL' for name in ('size', *amount_cols))}
        QUALIFY row_number() OVER (PARTITION BY size ORDER BY {NEWEST_FIRST}) = 1
    )"""


INCOME_LIMITS = latest_guideline(
    "income_guideline", "smi_75", "fpl_200", "median_income", "poverty_line"
)

ACTIVE_CHILDREN = """(
    SELECT c.*, f.street_address, f.town, f.state_code, f.zip_code
    FROM children c LEFT JOIN families f USING (family_id)
    WHERE c.deleted_at IS NULL AND f.deleted_at IS NULL
)"""
