"""Exact string similarity joins based on edit distance."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sproutline.functions.similarity import SimilarityThreshold
from sproutline.operators.joins import look_up, salted_join
from sproutline.sources.storage import materialize


def _case_by_field(
    thresholds: Mapping[str, SimilarityThreshold],
    make: Callable[[SimilarityThreshold], Column],
) -> Column:
    cases = []
    for threshold in dict.fromkeys(thresholds.values()):
        field_names = [
            name
            for name, field_threshold in thresholds.items()
            if field_threshold == threshold
        ]
        cases.append(F.when(F.col("field").isin(field_names), make(threshold)))
    return F.coalesce(*cases)


def join_similar_texts(
    left: DataFrame, right: DataFrame, thresholds: Mapping[str, SimilarityThreshold]
) -> DataFrame:
    """Join each left row to every right row (struct ``other``) with similar but unequal text.

    Both sides must have one row per ``field`` and ``text``. Texts are compared within a field,
    using its threshold. Candidates come from an equi-join on signatures and are then verified, so
    no match is missed and the cost scales with the number of near matches rather than all pairs.
    """
    field = F.col("field")
    text = F.col("text")
    by_field = partial(_case_by_field, thresholds)
    # A long text has many signatures, so shuffle only its hash with each of them.
    text_hash = F.xxhash64(field, text)

    def explode_signatures(
        texts: DataFrame, is_left: bool, hash_column: str
    ) -> DataFrame:
        signature = F.explode(
            by_field(lambda threshold: threshold.signatures(text, is_left))
        )
        return (
            texts.filter(by_field(lambda threshold: threshold.allows_typo(text)))
            .select(field, text_hash.alias(hash_column), text)
            .select(field, hash_column, signature.alias("signature"))
            .select(hash_column, F.xxhash64(field, "signature").alias("signature"))
        )

    signature_matches = salted_join(
        explode_signatures(left, True, "_left"),
        explode_signatures(right, False, "_right"),
        "signature",
    )
    right_by_hash = right.select(
        text_hash.alias("_right"), F.struct(*right.columns).alias("other")
    )
    candidates = (
        signature_matches.filter("_left != _right")
        .select("_left", "_right")
        .distinct()
        .join(left.withColumn("_left", text_hash), "_left")
        .join(right_by_hash, "_right")
    )
    is_match = by_field(lambda threshold: threshold.agree(text, F.col("other.text")))
    return candidates.filter((field == F.col("other.field")) & is_match).select(
        *left.columns, "other"
    )


def find_self_join_candidates(
    values: DataFrame,
    thresholds: Mapping[str, SimilarityThreshold],
    num_partitions: int,
) -> DataFrame:
    """Return hash pairs (``one``, ``other``) of the values that share a signature and a scope.

    Signatures are computed once per distinct text, and most are unique to that text. Among texts
    that share a signature, the *hub* is the one in the most scopes, such as a common name among its
    typos. Only the non-hub texts are expanded by scope. Each is paired with the hub in that scope,
    even though the hub may not occur there.
    """
    field, text = F.col("field"), F.col("text")
    # Distinct texts are small but expensive to process, so prevent partition coalescing.
    texts = values.groupBy(field, text).count().repartition(num_partitions, text)
    signature_groups = F.posexplode(
        _case_by_field(thresholds, lambda threshold: threshold.mutual_signatures(text))
    )
    signatures = materialize(
        texts.select(
            field, F.xxhash64(field, text).alias("text_hash"), "count", signature_groups
        )
        .selectExpr("*", "explode(col) AS own")
        .selectExpr(
            "xxhash64(field, own) AS signature",
            "text_hash",
            "count",
            "pos = 0 AS leads",
        )
    )
    rank = F.shiftleft("count", 32) + F.shiftrightunsigned("text_hash", 32)
    hubs = signatures.groupBy("signature").agg(
        F.max_by("text_hash", rank).alias("hub"),
        F.expr("min(text_hash) < max(text_hash) AND any(leads) AS is_shared"),
    )
    non_hubs = materialize(
        look_up(signatures, hubs.filter("is_shared"), "signature", "inner")
        .filter("text_hash != hub")
        .join(
            values.select(F.xxhash64(field, text).alias("text_hash"), "scope"),
            "text_hash",
        )
        .selectExpr(
            "xxhash64(signature, scope) AS meeting",
            "xxhash64(text_hash, scope) AS one",
            "xxhash64(hub, scope) AS other",
            "leads",
        )
    )
    probes = non_hubs.filter("leads").select("meeting", "one")
    signature_matches = salted_join(
        probes, non_hubs.selectExpr("meeting", "one AS other"), "meeting"
    )
    pairs = (
        signature_matches.select("one", "other")
        .union(non_hubs.select("one", "other"))
        .filter("one != other")
    )
    return pairs.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def self_join_similar_texts(
    values: DataFrame,
    thresholds: Mapping[str, SimilarityThreshold],
    num_partitions: int,
) -> DataFrame:
    """Join each value to every value in its scope (struct ``other``) with similar but unequal text.

    ``values`` should be materialized, with one row per ``field``, ``scope`` and ``text``. Texts
    that share no scope are never paired, however similar. ``num_partitions`` sets the parallelism
    for processing the distinct texts.
    """
    value_hash = F.xxhash64(F.xxhash64("field", "text"), "scope")
    values_by_hash = values.select(value_hash, F.struct(*values.columns))
    is_match = _case_by_field(
        thresholds, lambda threshold: threshold.agree(F.col("a.text"), F.col("b.text"))
    )
    return (
        find_self_join_candidates(values, thresholds, num_partitions)
        .join(values_by_hash.toDF("one", "a"), "one")
        .join(values_by_hash.toDF("other", "b"), "other")
        .withColumn("field", F.col("a.field"))
        .filter(F.expr("field = b.field AND a.scope = b.scope") & is_match)
        .selectExpr("stack(2, a, b, b, a) AS (own, other)")
        .select("own.*", "other")
    )
