"""Helpers for cleaning manually entered text and parsing numbers and dates from it.

These functions never raise, with or without ANSI mode: unparseable values become null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    0x20,
    0x09,
    0x0A,
    0x0B,
    0x0C,
    0x0D,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]{1,9}"
_DATE_PATTERN = (
    r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}|(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
)


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends. Spark's built-in ``trim`` only strips spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def remove(text: Column, substring: str) -> Column:
    """Remove all occurrences of ``substring``."""
    return F.replace(text, F.lit(substring), F.lit(""))


def concat_null_as_empty(separator: str, *cols: Column | str) -> Column:
    """Concatenate columns with a separator, treating nulls as empty strings."""
    return F.concat_ws(separator, *map(or_empty, cols))


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros to ``width`` without truncating longer codes."""
    return F.when(F.length(code) < width, F.lpad(code, width, "0")).otherwise(code)


def _lowercase_sigmas(text: Column) -> Column:
    """Lowercase Greek sigmas before the text is split, since their form depends on context."""
    sigma = "\N{GREEK CAPITAL LETTER SIGMA}"
    # Replace dotted capital I first: it is the only letter that lowercases to two characters.
    lowered = F.lower(
        F.translate(text, "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "I")
    )
    characters = F.zip_with(
        F.split(text, ""),
        F.split(lowered, ""),
        lambda char, lower_char: F.when(char == sigma, lower_char).otherwise(char),
    )
    return F.when(text.contains(sigma), F.array_join(characters, "")).otherwise(text)


def title_case(text: Column) -> Column:
    """Uppercase each letter at the start or after a non-letter, and lowercase the rest.

    Unlike ``initcap``, which only splits words on spaces, this produces ``O'Neil-Roe 3Rd``.
    """

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2)))
        )

    words = F.regexp_extract_all(
        _lowercase_sigmas(text), F.lit(r"\p{L}++\P{L}*+|\P{L}++"), 0
    )
    return F.array_join(F.transform(words, capitalise), "")


def clean_label(text: Column) -> Column:
    """Normalise a category label: replace underscores with spaces, trim and title-case."""
    return title_case(trim(F.translate(text, "_", " ")))


def replace_values(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key, leaving all others unchanged."""
    cases = [F.when(text == old, new) for old, new in replacements.items()]
    return F.coalesce(*cases, text)


def replace_containing(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace the whole value if it contains a key, using the first key that matches."""
    cases = [
        F.when(text.contains(substring), new) for substring, new in replacements.items()
    ]
    return F.coalesce(*cases, text)


def _trim_if_matches(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise an empty string."""
    padding = r"\p{IsWhite_Space}*+"
    return F.regexp_extract(text, rf"\A{padding}({pattern}){padding}\z", 1)


def to_number(text: Column) -> Column:
    """Parse a finite double from ASCII digits with an optional sign, decimal point and exponent."""
    number = _trim_if_matches(text, _DECIMAL_PATTERN).try_cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def to_whole_number(text: Column) -> Column:
    """Parse an integer of one to nine digits with an optional sign."""
    return _trim_if_matches(text, _INTEGER_PATTERN).try_cast("int")


def to_money(text: Column) -> Column:
    """Parse a currency amount, ignoring dollar signs and thousands separators."""
    return to_number(F.translate(text, "$,", ""))


def to_typed_date(text: Column) -> Column:
    """Parse a valid calendar date in M/D/YYYY or YYYY-MM-DD format."""
    date_str = _trim_if_matches(text, _DATE_PATTERN)
    return F.regexp_replace(date_str, "(.+)/(.+)/(.+)", "$3-$1-$2").try_cast("date")
