"""Arithmetic helpers, constants and deterministic random values."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal in one JVM call, whereas ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def total(terms: Iterable[Column]) -> Column:
    """Sum columns from left to right. Returns null if any term is null or there are no terms."""
    terms = list(terms)
    return reduce(operator.add, terms) if terms else F.lit(None).cast("double")


def truncate(number: Column) -> Column:
    """Truncate a double of any magnitude toward zero."""
    return number - number % 1


def ceiling(number: Column) -> Column:
    """Round a double up, including values outside the bigint range."""
    return F.when(F.abs(number) < 2.0**52, F.ceil(number).cast("double")).otherwise(
        number
    )


def known_estimate(estimate: Column) -> Column:
    """Return a census estimate, or null if it is NaN or a negative missing-value sentinel."""
    return F.when((estimate >= 0) & ~F.isnan(estimate), estimate)


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the seed and the key columns.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.xxhash64(F.lit(seed), *key_cols)


def seeded_normal(seed: int, *key_cols: Column | str) -> Column:
    """Draw a deterministic standard normal sample using the Box-Muller transform."""

    def uniform(stream_id: int) -> Column:
        bits = F.shiftrightunsigned(seeded_hash(seed, F.lit(stream_id), *key_cols), 12)
        return (bits + 0.5) / 2.0**52

    return F.sqrt(-2 * F.log(uniform(1))) * F.cos(2 * math.pi * uniform(2))
