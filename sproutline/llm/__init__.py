"""Operators that turn a raw text corpus into training data for language models.

They take DataFrames with ``doc_id`` and ``text`` columns and handle edge cases consistently:

- ``doc_id`` is the document key. Rows with a null key cannot be referenced in a result and are
  dropped. Rows with the same key are deduplicated, keeping the maximum ``text``. The streaming
  exact deduplication does not store text, so it keeps the maximum digest instead.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each operator selects only the columns it needs, so extra columns cannot cause name collisions.
- Empty input produces an empty result with the usual schema.

The embedding operators apply the same rules to ``vec_id`` and drop incomplete vectors.
"""
