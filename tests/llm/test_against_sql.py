"""Compare the corpus queries that can be expressed in SQL against DuckDB."""

import duckdb
import pytest

from sproutline.llm import queries, sql
from tests.support import assert_same_rows

QUERY_SQL_PAIRS = [
    (queries.chat_digests, sql.CHAT_DIGESTS),
    (queries.exact_copies, sql.EXACT_COPIES),
    (queries.near_copies, sql.NEAR_COPIES),
    (queries.document_perplexities, sql.DOCUMENT_PERPLEXITIES),
]


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as conn:
        for table in ("documents", "conversations"):
            conn.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        actual = query(spark, medium_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())
