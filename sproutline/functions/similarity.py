"""Edit-distance similarity, and blocking signatures for fuzzy matching without a cross join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that allow more edits than this have too many deletion variants to enumerate.
_MAX_DELETIONS = 2


def _max_length(left: Column, right: Column) -> Column:
    return F.greatest(F.length(left), F.length(right))


def _segment_hashes(
    text: Column, pattern: str, longer_length: Column, side: bool
) -> Column:
    """Hash each segment matching ``pattern`` with the longer string's side and length bucket."""
    tag = (F.lit(side), F.floor(F.log2(longer_length)))
    segments = F.regexp_extract_all(text, F.lit(f"(?s){pattern}"), 1)
    return F.zip_with(
        segments,
        F.array_repeat(F.xxhash64(*tag), F.size(segments)),
        lambda a, b: F.xxhash64(a, b),
    )


def levenshtein_similarity(left: Column, right: Column) -> Column:
    """Return ``1 - Levenshtein distance / longer length``, both measured in code points."""
    return 1 - F.try_divide(F.levenshtein(left, right), _max_length(left, right))


@dataclass(frozen=True)
class SimilarityThreshold:
    """A minimum ``levenshtein_similarity``, as an integer percentage to avoid rounding errors."""

    percent: int

    def __post_init__(self) -> None:
        if not 50 <= self.percent < 100:
            raise ValueError(
                f"A similarity threshold must be from 50 to 99, not {self.percent}."
            )

    def edits(self, length: Column) -> Column:
        """Return the maximum edit distance allowed when the longer string has this length."""
        return F.floor(length.cast("bigint") * (100 - self.percent) / 100).cast("int")

    def shortest_with(self, num_edits: int) -> int:
        """Return the minimum string length that allows ``num_edits`` edits."""
        return math.ceil(100 * num_edits / (100 - self.percent))

    def allows_typo(self, text: Column) -> Column:
        """Check whether the string is long enough to match a string other than itself."""
        return F.length(text) >= self.shortest_with(1) - 1

    def agree(self, left: Column, right: Column) -> Column:
        """Check whether two strings meet the threshold. An empty string never matches."""
        max_edits = self.edits(_max_length(left, right))
        within_threshold = F.call_function("levenshtein", left, right, max_edits) >= 0
        return (left != "") & ((left == right) | within_threshold)

    def signatures(self, text: Column, side: bool) -> Column:
        """Return blocking hashes. Matching strings with opposite ``side`` share at least one.

        Up to two edits, this uses deletion neighbourhoods (Bocek et al. 2007): matching strings
        become equal after deleting up to that many characters from each, with few false
        positives. Beyond that, the longer string is split into more chunks than the allowed
        edits, so at least one chunk appears as a q-gram of the shorter (Qin et al. 2011). Either
        string may be the longer one, so each emits both chunks and q-grams.
        """
        return F.array_distinct(
            F.concat(
                self._deletions(text),
                self._chunks(text, side),
                self._grams(text, not side),
            )
        )

    def mutual_signatures(self, text: Column) -> Column:
        """Return two arrays of blocking hashes for a self-join.

        For any matching pair, one string's first array shares a hash with either of the other
        string's arrays.
        """
        primary_hashes = F.array_distinct(
            F.concat(self._deletions(text), self._chunks(text, True))
        )
        return F.array(primary_hashes, F.array_distinct(self._grams(text, True)))

    @property
    def _chunked_from(self) -> int:
        return self.shortest_with(_MAX_DELETIONS + 1)

    @property
    def _chunk_width(self) -> int:
        edit_counts = range(_MAX_DELETIONS + 1, 100)
        return min(
            self.shortest_with(num_edits) // (num_edits + 1)
            for num_edits in edit_counts
        )

    def _deletions(self, text: Column) -> Column:
        length = F.length(text)
        max_edits = self.edits(length)

        def delete_char(string: Column, pos: Column) -> Column:
            return F.overlay(string, F.lit(""), pos, 1)

        # Deleting past the end is a no-op, so variants with fewer deletions are included.
        def deletion_positions(start: Column, depth: int) -> Column:
            return F.sequence(
                F.when(max_edits >= depth, start).otherwise(length + 1), length + 1
            )

        def hash_variants(first_pos: Column) -> Column:
            shortened = delete_char(text, first_pos)
            return F.transform(
                deletion_positions(first_pos, 2),
                lambda second_pos: F.xxhash64(delete_char(shortened, second_pos)),
            )

        variant_hashes = F.flatten(
            F.transform(deletion_positions(F.lit(1), 1), hash_variants)
        )
        return F.when(length < self._chunked_from, variant_hashes).otherwise(F.array())

    def _chunks(self, text: Column, side: bool) -> Column:
        length = F.length(text)
        chunk_hashes = _segment_hashes(
            text, f"(.{{{self._chunk_width}}})", length, side
        )
        return F.when(length >= self._chunked_from, chunk_hashes).otherwise(F.array())

    def _grams(self, text: Column, side: bool) -> Column:
        length = F.length(text)
        max_match_length = F.floor(length.cast("bigint") * 100 / self.percent)
        qgram_pattern = f"(?=(.{{{self._chunk_width}}}))."
        qgram_hashes = [
            _segment_hashes(text, qgram_pattern, match_length, side)
            for match_length in (length, max_match_length)
        ]
        return F.when(
            max_match_length >= self._chunked_from, F.concat(*qgram_hashes)
        ).otherwise(F.array())
