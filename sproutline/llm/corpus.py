"""Corpus readers and document id utilities shared by all operators."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.operators.components import connected_components
from sproutline.operators.joins import look_up
from sproutline.sources.storage import materialize
from sproutline.sources.tables import to_struct_type

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Broadcast up to this many ids (about 30 MB). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000
EDGES_PER_TASK = 500_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select ``key`` as a bigint and ``columns``, keeping the maximum row per non-null key.

    The duplicate check shuffles only the keys. There are usually no duplicates, in which case the
    other columns are never shuffled.
    """
    df = df.select(F.col(key).cast("bigint").alias(key), *columns).dropna(subset=[key])
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    return (
        df.groupBy(key).agg(F.max(F.struct(*columns)).alias("row")).select(key, "row.*")
    )


def fill_null_text(docs: DataFrame) -> DataFrame:
    """Replace null ``text`` values with an empty string."""
    return docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, text)`` row per document, with no nulls."""
    return fill_null_text(deduplicate_by_id(docs, "doc_id", "text"))


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = ids.select("doc_id")
    return docs.join(
        F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", how
    )


def keep_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the documents in ``ids``, which is counted eagerly and should be materialized."""
    return _filter_by_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents in ``ids``, which is counted eagerly and should be materialized."""
    return _filter_by_ids(docs, ids, "left_anti")


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold, which no model may train on."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == 0


def seeded_uniform(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53


def sample_documents(
    docs: DataFrame,
    eligible: DataFrame,
    max_rows: int,
    seed: int,
    stratify_by: str | None = None,
) -> DataFrame:
    """Sample up to ``max_rows`` documents with ``eligible`` ids, keeping both inputs' columns.

    If ``stratify_by`` names a column of ``eligible``, the sample has roughly the same number of
    rows for each of its values, and includes all rows of rare values.
    """
    # Invert the seed so sampling is independent of other per-document draws with the same seed.
    priority = seeded_uniform("doc_id", ~seed)
    candidates = eligible
    if stratify_by:
        candidates = look_up(
            eligible, eligible.groupBy(stratify_by).count(), stratify_by
        )
        priority *= F.col("count")
    sampled = materialize(
        candidates.orderBy(priority, "doc_id").limit(max_rows).select(eligible.columns)
    )
    return docs.join(F.broadcast(sampled), "doc_id")


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Embed a few local rows in the query plan as a literal, so reading needs no Python worker."""
    struct = to_struct_type(schema)
    rows_literal = constant_array(
        (dict(zip(struct.names, row)) for row in rows), struct.simpleString()
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rows_literal))


def assign_component_ids(edges: DataFrame, key: str) -> DataFrame:
    """Return ``(key, component_id)`` for the nodes in ``edges``, except each component's smallest.

    ``edges`` should be materialized.
    """
    num_partitions = math.ceil((edges.count() + 1) / EDGES_PER_TASK)
    return connected_components(edges.coalesce(num_partitions)).toDF(
        key, "component_id"
    )
