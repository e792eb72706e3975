"""Helpers for adding expensive columns without re-evaluating them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push the filter below a generator, so one is used here as a barrier.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline_outer(F.array(values)))
