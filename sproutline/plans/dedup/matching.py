"""Blocking, scoring and clustering for child record linkage.

Two records form a *candidate pair* if their birthdates are equal, or adjacent among the dataset's
sorted distinct birthdates. Their *score* is how many of the six identity fields agree.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array, total
from sproutline.functions.similarity import SimilarityThreshold
from sproutline.functions.text import or_empty, title_case
from sproutline.operators import linkage
from sproutline.operators.components import connected_components
from sproutline.operators.numbering import add_row_numbers
from sproutline.plans.enrollment.students import filter_active_children
from sproutline.sources.storage import materialize
from sproutline.sources.tables import Tables

# Identifiers require a near-exact match; names and birthdates may contain a typo.
IDENTIFIER = SimilarityThreshold(95)
WORDING = SimilarityThreshold(85)
TEXT_FIELDS = {
    "sasid": IDENTIFIER,
    "unique_id": IDENTIFIER,
    "first_name": WORDING,
    "middle_name": WORDING,
    "last_name": WORDING,
}
IDENTITY_FIELDS = TEXT_FIELDS | {"birthdate": WORDING}
MATCH_SCORE, TOP_SCORE = 3, len(IDENTITY_FIELDS)

_NEIGHBOUR_COLUMNS = ("next_birthdate", "is_visiting")


def comparable(name: str) -> Column:
    """Normalise a column for comparison: replace nulls with empty strings and apply title case."""
    return title_case(or_empty(name)).alias(name)


def normalise(children: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalise the identity fields of child records for comparison.

    ``unique_id`` is only meaningful within an organization, so it is prefixed with ``organization_id``.
    """
    scoped_id = F.concat(
        or_empty(F.col("organization_id").cast("string")), F.lit("-"), "unique_id"
    )
    return children.withColumn("unique_id", scoped_id).select(
        "child_id",
        or_empty(F.col("birthdate").cast("string")).alias("birthdate"),
        *map(comparable, TEXT_FIELDS),
        *extra_cols,
    )


def normalise_identities(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return the normalised records of all active children."""
    return normalise(
        filter_active_children(tables.spread("children"), tables["families"]),
        *extra_cols,
    )


def prepare_records(people: DataFrame) -> DataFrame:
    """Rename ``child_id`` to ``id`` and materialise the normalised records for reuse."""
    return materialize(people.withColumnRenamed("child_id", "id"))


def build_birthdate_blocks(people: DataFrame) -> DataFrame:
    """Return one row per birthdate with ``record_count``, ``next_birthdate`` and ``next_count``."""
    block = F.struct("birthdate", "record_count")
    blocks = (
        people.filter(F.col("birthdate") != "")
        .groupBy("birthdate")
        .agg(F.count("*").alias("record_count"))
        .withColumn("year", F.substring("birthdate", 1, 4))
    )
    year_starts = blocks.groupBy("year").agg(F.min(block).alias("start"))
    blocks = blocks.withColumn(
        "year_starts", year_starts.agg(F.collect_list("start")).scalar()
    )
    next_block = F.coalesce(
        F.lead(block).over(Window.partitionBy("year").orderBy("birthdate")),
        F.array_min(F.filter("year_starts", lambda start: start > block)),
    )
    return blocks.withColumn("next", next_block).selectExpr(
        "year",
        "birthdate",
        "record_count",
        "next.birthdate AS next_birthdate",
        "coalesce(next.record_count, 0) AS next_count",
    )


def build_birthdate_memberships(people: DataFrame, *cell_cols: str) -> DataFrame:
    """Build block memberships for prepared records, with cells keyed by birthdate.

    Requires ``place`` and ``widths`` columns. Spelling variants are computed per ``place``, so
    only values in the same block are compared.
    """
    with_variants = linkage.with_spelling_variants(people, TEXT_FIELDS, within="place")
    return linkage.build_block_memberships(
        with_variants, list(TEXT_FIELDS), ["birthdate", *cell_cols]
    )


def with_score(links: DataFrame) -> DataFrame:
    """Add ``score``: the number of fields, including birthdate, known to agree for a link's pairs."""
    birthdate_agrees = WORDING.agree(
        F.col("a.cell.birthdate"), F.col("b.cell.birthdate")
    )
    return links.withColumn("score", F.col("width") + birthdate_agrees.cast("int"))


def _assign_blocks(
    people: DataFrame, scores: Collection[int], blocks: DataFrame | None
) -> DataFrame:
    """Return one row per record and blocking key (``place``), with the ``widths`` for ``scores``.

    Records are blocked by ten-day range. Those on a block's last birthdate are also replicated to
    the block of the next birthdate. Dates within a block differ by at most one digit and always
    agree, so only pairs that cross a block boundary may need their whole score from text fields.
    If ``people`` is a subset, pass ``build_birthdate_blocks`` of the full dataset as ``blocks`` to
    determine which dates are adjacent.
    """
    birthdate = F.col("birthdate")
    block_key, next_block_key = (
        F.substring(name, 1, 9) for name in ("birthdate", "next_birthdate")
    )
    base_widths = {score - 1 for score in scores}
    is_first = birthdate == F.min(birthdate).over(Window.partitionBy("year", block_key))
    boundary_widths = F.when(
        F.expr("is_first OR is_visiting"),
        constant_array(base_widths | {*scores}, "int"),
    )
    block_assignments = materialize(
        (build_birthdate_blocks(people) if blocks is None else blocks)
        .withColumn("is_first", is_first)
        .withColumn(
            "place",
            F.explode(
                F.array_distinct(F.array_compact(F.array(block_key, next_block_key)))
            ),
        )
        .withColumn("is_visiting", F.col("place") != block_key)
        .withColumn(
            "widths", boundary_widths.otherwise(constant_array(base_widths, "int"))
        )
    )
    return people.join(block_assignments, "birthdate")


def _filter_links_by_score(links: DataFrame, scores: Collection[int]) -> DataFrame:
    links = links.filter(
        "b.cell.birthdate IN (a.cell.birthdate, a.cell.next_birthdate) AND NOT b.cell.is_visiting"
    )
    return with_score(links).filter(F.col("score").isin(*scores))


def build_candidate_links(
    people: DataFrame, scores: Collection[int], blocks: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the block memberships and the candidate links whose score is in ``scores``."""
    memberships = build_birthdate_memberships(
        _assign_blocks(people, scores, blocks), *_NEIGHBOUR_COLUMNS
    )
    return memberships, _filter_links_by_score(
        linkage.build_cell_links(memberships), scores
    )


def build_count_only_candidate_links(
    people: DataFrame, scores: Collection[int]
) -> DataFrame:
    """Return the links of ``build_candidate_links`` with only cell sizes, for counting pairs."""
    with_variants = linkage.with_spelling_variants(
        _assign_blocks(people, scores, None), TEXT_FIELDS, within="place"
    )
    links = linkage.build_count_only_links(
        with_variants, list(TEXT_FIELDS), ["birthdate", *_NEIGHBOUR_COLUMNS]
    )
    return _filter_links_by_score(links, scores)


def materialise_candidate_links(
    people: DataFrame, *scores: int, blocks: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Run ``build_candidate_links`` and materialise the links.

    The links for a given score cover all pairs with at least that score.
    """
    memberships, links = build_candidate_links(people, scores, blocks)
    return memberships, materialize(links)


def agrees(name: str) -> Column:
    """Return whether records ``a`` and ``b`` agree on an identity field."""
    return IDENTITY_FIELDS[name].agree(F.col(f"a.{name}"), F.col(f"b.{name}"))


def build_scored_pairs(
    people: DataFrame, memberships: DataFrame, links: DataFrame, *extra_cols: str
) -> DataFrame:
    """Expand links of one score into pairs ``(a, b)`` with ids, agreement flags and full score."""
    records = people.select("id", *IDENTITY_FIELDS, *extra_cols)
    flag_cols = [f"{name}_agrees" for name in IDENTITY_FIELDS]
    return (
        linkage.expand_links_to_pairs(records, memberships, links, TEXT_FIELDS)
        .selectExpr("*", "a.id AS child_id_a", "b.id AS child_id_b")
        .withColumns(dict(zip(flag_cols, map(agrees, IDENTITY_FIELDS))))
        .withColumn("score", total(F.col(flag).cast("int") for flag in flag_cols))
    )


def partition_by_birthdate(edges: DataFrame) -> DataFrame:
    """Repartition edges by birthdate so that most components are merged within a single task."""
    return edges.withColumn("birthdate", F.col("cell.birthdate")).hint(
        "rebalance", "birthdate"
    )


def originals(
    people: DataFrame, threshold: int = MATCH_SCORE, blocks: DataFrame | None = None
) -> DataFrame:
    """Map each ``child_id`` to ``original_id``, the smallest id in its connected component."""
    edges = linkage.build_spanning_edges(
        *materialise_candidate_links(people, threshold, blocks=blocks)
    )
    roots = connected_components(partition_by_birthdate(edges).select("id", "partner"))
    return people.join(roots, F.expr("id = node"), "left").selectExpr(
        "id AS child_id", "coalesce(root, id) AS original_id"
    )


def assign_deduplicated_ids(mapping: DataFrame) -> DataFrame:
    """Derive a 1-based ``deduplicated_id`` and ``is_duplicate`` from the output of ``originals``."""
    groups = mapping.filter("child_id = original_id").select("original_id")
    numbered_groups = add_row_numbers(
        groups, ["original_id"], "deduplicated_id", start=1
    )
    return mapping.join(numbered_groups, "original_id").selectExpr(
        "child_id", "deduplicated_id", "child_id != original_id AS is_duplicate"
    )
