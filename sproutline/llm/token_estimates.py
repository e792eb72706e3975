"""Token count estimates for when no tokenizer is available."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sproutline.llm.corpus import fill_null_text

# Common heuristic of about four bytes per token.
TOKENS_PER_BYTE = 0.25


def estimate_token_counts(docs: DataFrame) -> DataFrame:
    """Estimate ``(doc_id, n_tokens)`` from the byte length of ``text``; null or empty gives 0."""
    estimate = F.ceil(F.octet_length("text") * TOKENS_PER_BYTE)
    return fill_null_text(docs).select("doc_id", estimate.alias("n_tokens"))
