"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "One",
    "one",
    "  two  Words ",
    "1234 5678 !?",
    "It's  12 o'clock, isn't it?\r\n\r\n\tYes... a.b,c",
    "ÉCOLE école école İstanbul ΟΔΟΣ. straße",
    "no break   and  em 　wide\x85 \x1c end",
    "日本語のテキスト 😀😀 привет, мир",
    "before<|endoftext|>after <|startoftext|> <|endoftext|> .",
    "nul\x00 inside \x00",
    "x" * 30_000,
    " ".join(f"w{i % 9_000}" for i in range(40_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "kept",
    "digest",
    "bucket",
    "label",
    "rank",
    "row",
    "shard",
    "slab",
    "cell",
    "n_tokens",
    "length",
    "offset",
    "start",
    "piece",
    "ids",
    "component_id",
    "first",
    "topic",
    "locator",
    "uses",
    "probability",
    "vector",
    "place",
    "pos",
    "col",
    "kind",
    "segment",
    "query_id",
    "copy",
    "buckets",
    "whitened",
    "deviation",
    "n",
    "code",
    "error",
    "block",
)


def make_documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return create_small_df(spark, rows, "doc_id bigint, text string")


def make_embeddings(
    spark: SparkSession, vectors, ids=None, labels=None, kind="float"
) -> DataFrame:
    embeddings = [
        vector.tolist() if hasattr(vector, "tolist") else vector for vector in vectors
    ]
    rows = zip(
        range(len(embeddings)) if ids is None else ids,
        embeddings,
        labels or [0] * len(embeddings),
    )
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{kind}>, label int"
    )


def make_invalid_vectors(dim: int) -> list:
    """Return null, empty and wrong-dimension vectors, plus ones with null or non-finite values."""
    non_finite = [
        [1.0] * (dim - 1) + [value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [None, [], [1.0] * (dim + 1), *non_finite]


def with_dirty_rows(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add a duplicate and a null-key copy of each row, plus columns with conflicting names."""
    null_key_df = df.withColumn(key, F.lit(None).cast("bigint"))
    return with_conflicting_columns(df.union(df).union(null_key_df).coalesce(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    placeholder = F.create_map(F.lit("a"), F.lit(1))
    return df.withColumns(
        {name: placeholder for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba ko mi tu re sa lo ni"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def to_arrow_strings(texts) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())
