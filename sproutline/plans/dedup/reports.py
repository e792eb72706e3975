"""Deduplication diagnostics: matched pairs, scores, thresholds and duplicates missed by blocking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.operators import linkage
from sproutline.operators.components import connected_components
from sproutline.plans.dedup import matching
from sproutline.plans.dedup.matching import (
    MATCH_SCORE,
    TOP_SCORE,
    normalise_identities,
    prepare_records,
)
from sproutline.plans.enrollment.students import build_student_months
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

SWEEP_THRESHOLDS = (3, 4, 5, 6)
MISSED_DUPLICATE_SCORE = 4


def normalised_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the six identity fields of every active child for comparison."""
    return normalise_identities(Tables(spark, data_dir))


def candidate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count candidate pairs per birthdate to help detect placeholder dates."""
    return matching.build_birthdate_blocks(
        normalise_identities(Tables(spark, data_dir))
    ).selectExpr(
        "birthdate",
        "record_count",
        "next_birthdate",
        "record_count * (record_count - 1) DIV 2 + record_count * next_count AS candidate_pairs",
    )


def match_pairs(
    spark: SparkSession, data_dir: str, threshold: int = MATCH_SCORE
) -> DataFrame:
    """Return candidate pairs scoring at least ``threshold``, with per-field agreement flags."""
    people = prepare_records(normalise_identities(Tables(spark, data_dir)))
    return matching.build_scored_pairs(
        people, *matching.materialise_candidate_links(people, threshold)
    ).drop("a", "b")


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all candidate pairs by score to help choose a threshold.

    Pairs are never enumerated. Links count the pairs that agree on *at least* a subset of the text
    fields. By inclusion-exclusion, a pair counted at width ``w`` contributes ``(-1)^(w-k) C(w, k)``
    to the number of pairs that agree on exactly ``k`` fields.
    """
    people = prepare_records(normalise_identities(Tables(spark, data_dir)))
    links = matching.build_count_only_candidate_links(people, range(TOP_SCORE + 1))
    total_pairs = F.sum(linkage.pair_count().cast("decimal(20)")).alias("pairs")
    pair_counts = links.groupBy("width", "score").agg(total_pairs)
    weight = "int(pow(-1, width - k) * factorial(width) / factorial(k) / factorial(width - k))"
    weighted_counts = pair_counts.withColumn(
        "k", F.expr("explode(sequence(0, width))")
    ).selectExpr("score - width + k AS reached", f"{weight} * pairs AS pairs")
    return (
        weighted_counts.withColumn("score", F.expr("explode(sequence(0, reached))"))
        .groupBy("score")
        .agg(
            F.expr("bigint(sum(pairs) FILTER (WHERE reached = score)) AS pairs"),
            F.expr("bigint(sum(pairs)) AS pairs_at_or_above"),
        )
        .filter("pairs > 0")
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Report pair, group and duplicate counts and the largest group size for each threshold."""
    people = prepare_records(normalise_identities(Tables(spark, data_dir)))
    threshold_col = F.explode(constant_array(thresholds, "int")).alias("threshold")
    memberships, links = matching.materialise_candidate_links(
        people, *range(min(thresholds), TOP_SCORE + 1)
    )
    links = links.select("*", threshold_col).filter("score >= threshold")

    # By inclusion-exclusion, a pair counted at width w contributes (-1)^(w-n) C(w-1, n-1) to the
    # number of pairs that agree on at least the required n text fields.
    weight = F.expr(
        """if(score = threshold, 1, pow(-1, score - threshold) * factorial(width - 1)
            / factorial(score - threshold) / factorial(width - 1 - score + threshold))"""
    )
    weighted_counts = links.select(
        "threshold",
        (weight.cast("int") * linkage.pair_count().cast("decimal(20)")).alias("pairs"),
    )

    # Prefix node ids with the threshold so one connected components run handles all graphs.
    edges = linkage.build_spanning_edges(
        memberships, links.filter("score = threshold"), "threshold"
    )
    node_ids = [
        F.concat_ws(":", "threshold", endpoint) for endpoint in ("id", "partner")
    ]
    duplicate_counts = (
        connected_components(matching.partition_by_birthdate(edges).select(*node_ids))
        .groupBy("root")
        .agg(F.count("*").alias("duplicates"))
        .selectExpr("int(substring_index(root, ':', 1)) AS threshold", "duplicates")
    )
    record_counts = people.agg(F.count("*").alias("records")).select(
        threshold_col, "records"
    )
    return (
        record_counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .unionByName(weighted_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("threshold")
        .agg(
            F.expr("bigint(sum(pairs)) AS pairs"),
            F.expr("sum(records) - sum(duplicates) AS group_count"),
            F.expr("sum(duplicates) AS duplicates"),
            F.expr("least(max(duplicates) + 1, sum(records)) AS largest_group"),
        )
    )


def missed_duplicates(
    spark: SparkSession, data_dir: str, score: int = MISSED_DUPLICATE_SCORE
) -> DataFrame:
    """Find likely duplicates that blocking misses because of a wrong or missing birthdate.

    The search is exact. If a pair needs birthdate agreement to reach ``score``, its dates differ
    by one digit, so records are blocked on the date with the year, month or day masked. Any two
    records may be compared, so spelling variants are computed once over the full dataset.
    """
    people = normalise_identities(Tables(spark, data_dir)).withColumnRenamed(
        "child_id", "id"
    )
    people = linkage.with_spelling_variants(people, matching.TEXT_FIELDS)
    date_masks = (("YYYY", 1), ("MM", 6), ("DD", 9))
    masked_blocks = [
        f"(overlay(birthdate, '{mask}', {pos}), array({score - 1}))"
        for mask, pos in date_masks
    ]
    blocks_expr = f"inline(array({', '.join(masked_blocks)}, ('any day', array({score})))) AS (place, widths)"
    adjacent_dates = materialize(
        matching.build_birthdate_blocks(people).select("birthdate", "next_birthdate")
    )
    blocked_records = people.join(adjacent_dates, "birthdate", "left").selectExpr(
        "*", blocks_expr
    )
    cell_cols = ["birthdate", "next_birthdate"]
    memberships = linkage.build_block_memberships(
        blocked_records, list(matching.TEXT_FIELDS), cell_cols
    )
    links = (
        matching.with_score(linkage.build_cell_links(memberships))
        .filter(F.col("score") == score)
        .filter("a.cell.birthdate != b.cell.birthdate OR a.cell.birthdate = ''")
        .filter("NOT a.cell.next_birthdate <=> b.cell.birthdate")
    )
    pairs = matching.build_scored_pairs(people, memberships, materialize(links))
    return pairs.select("child_id_a", "child_id_b", "score")


def doubtful_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merged groups that may be twins or siblings, for manual review.

    False positives nearly always differ in first name. A group is flagged if a record's first name
    conflicts with the canonical record's; conflicting student ids (``sasid``) are further evidence.
    """
    people = prepare_records(normalise_identities(Tables(spark, data_dir)))
    duplicate_pairs = matching.originals(people).filter("child_id != original_id")
    for side, join_key in (("a", "original_id"), ("b", "child_id")):
        side_records = people.select(
            F.col("id").alias(join_key), F.struct("first_name", "sasid").alias(side)
        )
        duplicate_pairs = duplicate_pairs.join(side_records, join_key)

    def count_conflicts(name: str) -> Column:
        return F.count_if(
            F.expr(f"a.{name} != '' AND b.{name} != ''") & ~matching.agrees(name)
        )

    groups = duplicate_pairs.groupBy("original_id").agg(
        (F.count("*") + 1).alias("records"),
        count_conflicts("first_name").alias("other_first_names"),
        count_conflicts("sasid").alias("other_sasids"),
    )
    return groups.filter("other_first_names > 0")


def unduplicated_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct children served each month after deduplication."""
    tables = Tables(spark, data_dir)
    by_record = (
        build_student_months(tables)
        .groupBy("reporting_period", "source_child_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("site_id").alias("low"),
            F.max("site_id").alias("high"),
        )
    )
    mapping = matching.originals(prepare_records(normalise_identities(tables)))
    by_child = (
        by_record.join(mapping, F.expr("source_child_id = child_id"))
        .groupBy("reporting_period", "original_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("records"),
            (F.min("low") < F.max("high")).alias("has_several_sites"),
        )
    )
    return by_child.groupBy("reporting_period").agg(
        F.sum("rows").alias("row_count"),
        F.sum("records").alias("child_records"),
        F.count("*").alias("children"),
        F.count_if("has_several_sites").alias("multi_site_children"),
    )
