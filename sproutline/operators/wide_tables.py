"""Wide tables with data-driven column names, such as one column for each census variable."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array

MOST_COLUMNS = 50_000


def make_unique_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicates, as writers require case-insensitively unique names."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name} ({suffix})"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def collect_column_labels(labels: DataFrame) -> list[Row]:
    """Collect the column labels of a wide table to the driver, in sorted order.

    Raises ``ValueError`` above ``MOST_COLUMNS`` labels instead of exhausting memory or truncating.
    """
    rows = labels.orderBy(*labels.columns).limit(MOST_COLUMNS + 1).collect()
    if len(rows) > MOST_COLUMNS:
        raise ValueError(f"A wide table cannot have more than {MOST_COLUMNS} columns.")
    return rows


def iter_label_pages(labels: DataFrame) -> Iterator[Sequence[Row]]:
    """Yield sorted labels in pages of up to ``MOST_COLUMNS``. Empty input yields one empty page."""
    pages = batched(labels.orderBy(*labels.columns).toLocalIterator(), MOST_COLUMNS)
    yield next(pages, ())
    yield from pages


@dataclass(frozen=True)
class VariableTable:
    """A DataFrame with a ``values`` array of doubles, and the variable name for each array index.

    Storing a wide table this way keeps the query plan small regardless of the number of variables.
    """

    rows: DataFrame
    names: list[str]

    def __getitem__(self, name: str) -> Column:
        """Return the named variable as a column, or a null column if it does not exist."""
        if name not in self.names:
            return F.lit(None).cast("double")
        return F.expr(f"values[{self.names.index(name)}]")

    def without(self, terms: Sequence[str]) -> VariableTable:
        """Drop the variables whose names contain any of the terms."""
        indices = [
            i
            for i, name in enumerate(self.names)
            if not any(term in name for term in terms)
        ]
        if len(indices) == len(self.names):
            return self
        values = F.transform(
            constant_array(indices, "int"), lambda index: F.col("values")[index]
        )
        return VariableTable(
            self.rows.withColumn("values", values), [self.names[i] for i in indices]
        )

    def long(self, keys: list[str], name: str, value: str) -> DataFrame:
        """Unpivot to long format, with one row per input row and variable."""
        exploded = self.rows.select(*keys, F.posexplode("values").alias("place", value))
        label = constant_array(self.names, "string")[F.col("place")]
        return exploded.select(*keys, label.alias(name), value)

    def wide(self, keys: list[str]) -> DataFrame:
        """Expand to wide format, with one column per variable."""
        columns = [f"values[{index}]" for index in range(len(self.names))]
        return self.rows.selectExpr(*keys, *columns).toDF(
            *make_unique_names([*keys, *self.names])
        )
