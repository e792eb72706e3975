"""Exact record linkage on fuzzy fields, without comparing the records of a block pairwise.

Finds the records that match on a given number of fields, in three steps.

1. ``with_spelling_variants`` assigns each value its *spelling variants*: an *own* variant, an
   optional *lent* variant that less frequent values match on, and *borrowed* variants, which are
   the more frequent values it matches. Two values match if and only if they share a variant that
   is neither borrowed by both nor lent by both, in which case there is exactly one. Variants can
   be computed within a *scope*, such as the blocking column, so that they depend only on the few
   values in that scope.
2. ``build_block_memberships`` assigns each record one *blocking key* per field subset and
   combination of variants. Records with the same key, attributes and variant roles form a *cell*.
3. ``build_cell_links`` *links* two cells of a key if no field is borrowed in both or lent in both.
   Every record in one cell then matches every record in the other on the whole subset.

Each matching pair therefore belongs to exactly one link per subset. A key has few cells regardless
of its record count, and counts, best matches and clusters can be derived from the links alone.
Record pairs are only enumerated, by ``expand_links_to_pairs``, when they are the required output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutline.functions.similarity import SimilarityThreshold
from sproutline.operators.joins import (
    ROWS_PER_SALT,
    explode_salts,
    join_on_salt,
    look_up,
    assign_salt,
    salt_count,
)
from sproutline.operators.similarity_join import self_join_similar_texts
from sproutline.sources.storage import materialize


def _group_by_match_set(
    similar_pairs: DataFrame, fields: Mapping[str, SimilarityThreshold]
) -> DataFrame:
    """Return each value with its match set (``circle``) and its ``own`` variant.

    Values with the same match set, such as the typos of a long name, share an ``alike`` group key,
    and the most frequent one represents the group. Representatives that substitute different
    letters at the same position of a name match each other, so they share one own variant and do
    not need to borrow each other.
    """
    match_sets = similar_pairs.groupBy("field", "scope", "text", "uses").agg(
        F.expr("(uses, text) AS rank"),
        F.expr("max((other.uses, other.text)) AS top"),
        F.expr("collect_list(other.text) AS circle"),
        F.expr(
            """(greatest(text, max(other.text)), xxhash64(text) ^ bit_xor(xxhash64(other.text)))
            AS alike"""
        ),
    )
    field = F.col("field")
    min_lengths = [
        F.when(field == name, threshold.shortest_with(1))
        for name, threshold in fields.items()
    ]
    is_typo = F.expr("is_speaker AND top > rank") & (
        F.length("text") >= F.coalesce(*min_lengths)
    )
    char_matches = "zip_with(split(text, ''), split(top.text, ''), (a, b) -> a <=> b)"
    mismatch_pos = f"int(array_position({char_matches}, false))"
    pattern = F.expr(
        f"sha2({mismatch_pos} || ':' || overlay(text, '', {mismatch_pos}, 1), 256)"
    )
    is_shared = F.count("*").over(Window.partitionBy("field", "scope", "own")) > 1
    is_representative = (
        "rank = max(rank) OVER (PARTITION BY field, scope, alike) AS is_speaker"
    )
    return (
        match_sets.selectExpr("*", is_representative)
        .withColumn("own", F.when(is_typo, pattern).otherwise(F.col("text")))
        .withColumn("own", F.when(is_shared, F.col("own")).otherwise(F.col("text")))
    )


def _build_spelling_variants(
    similar_pairs: DataFrame, fields: Mapping[str, SimilarityThreshold]
) -> DataFrame:
    """Return the ``spellings`` array of each value that has a variant other than its own text.

    Borrowing only from more frequent values keeps the arrays short: a typo borrows the common name,
    but the name does not borrow its many typos. A borrowed value whose own variant differs from
    its text lends that text.
    """
    messages = _group_by_match_set(similar_pairs, fields).selectExpr(
        "field",
        "scope",
        "(text, rank, own, alike, is_speaker) AS teller",
        "explode(array(text) || if(is_speaker, circle, array())) AS text",
    )
    neighbors = messages.groupBy("field", "scope", "text").agg(
        F.collect_list("teller").alias("tellers")
    )
    neighbors = neighbors.withColumn(
        "me", F.expr("filter(tellers, one -> one.text = text)[0]")
    )
    with_roles = neighbors.selectExpr(
        "*",
        "filter(tellers, one -> one.own != me.own AND one.rank > me.rank).text AS borrowed",
        """if(me.own != text AND exists(tellers, one -> one.own != me.own AND one.rank < me.rank),
            text, NULL) AS lent""",
    )
    variants_sql = """array(me.own)
        || if(lent IS NULL AND size(borrowed) = 0, array(), array(lent) || borrowed)"""
    group_variants_sql = f"max(if(me.is_speaker, {variants_sql}, NULL)) OVER (PARTITION BY field, scope, me.alike)"
    variants = with_roles.selectExpr(
        "field", "scope", "text", f"{group_variants_sql} AS spellings"
    )
    return variants.filter("spellings != array(text)")


def with_spelling_variants(
    records: DataFrame,
    fields: Mapping[str, SimilarityThreshold],
    within: str | None = None,
) -> DataFrame:
    """Add ``<field>_spellings`` for each field and materialize the result for later passes.

    Each array holds an empty string, used to omit the field from a key, then the own variant if
    there is a value, then the lent variant or null, then the borrowed variants. If ``within``
    names a column, the variants are valid only among records with the same value in that column.
    ``id`` must be unique within that scope.
    """
    input_columns = records.columns
    records = materialize(records).withColumn(
        "scope", F.col(within) if within else F.lit("")
    )
    fuzzy_columns = [
        F.when(threshold.allows_typo(F.col(name)), F.col(name)).alias(name)
        for name, threshold in fields.items()
    ]
    id_columns = ["id", "scope"]
    values = (
        records.select(*id_columns, *fuzzy_columns)
        .unpivot(id_columns, None, "field", "text")
        .dropna()
    )
    num_partitions = max(records.rdd.getNumPartitions(), 1)
    value_counts = materialize(
        values.groupBy("field", "scope", "text").agg(F.count("*").alias("uses"))
    )
    variants = _build_spelling_variants(
        self_join_similar_texts(value_counts, fields, num_partitions), fields
    )
    record_variants = (
        look_up(values, variants, ["field", "scope", "text"], "inner")
        .groupBy(id_columns)
        .agg(F.expr("map_from_entries(collect_list((field, spellings))) AS respelled"))
    )
    variant_exprs = [
        f"array_union(array(''), ifnull(respelled['{name}'], array({name}))) AS {name}_spellings"
        for name in fields
    ]
    # Repartition by id to avoid skew from records with many variants landing in the same task.
    repartitioned = records.repartition(num_partitions, *id_columns)
    return materialize(
        repartitioned.join(record_variants, id_columns, "left").selectExpr(
            *input_columns, *variant_exprs
        )
    )


def _generate_blocking_keys(
    records: DataFrame, fields: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    df = records.selectExpr("*", "0 AS subset", "0 AS roles")
    for bit, name in enumerate(fields):
        exploded = df.selectExpr(
            "*", f"posexplode({name}_spellings) AS (choice, {name}_as)"
        )
        df = exploded.selectExpr(
            "* EXCEPT (choice, subset, roles)",
            f"subset + if(choice > 0, {2**bit}, 0) AS subset",
            f"roles + {4**bit} * least(greatest(choice - 1, 0), 2) AS roles",
        ).filter(f"{name}_as IS NOT NULL AND bit_count(subset) <= array_max(widths)")
    key_parts = ["place", *[f"{name}_as" for name in fields]]
    return df.filter("array_contains(widths, bit_count(subset))").selectExpr(
        "id",
        f"xxhash64({', '.join(key_parts)}) AS hash",
        " || ".join(f"octet_length({part}) || ':' || {part}" for part in key_parts)
        + " AS key",
        "subset",
        "bit_count(subset) AS width",
        f"struct({', '.join(attributes)}, roles) AS cell",
    )


def build_block_memberships(
    records: DataFrame, fields: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Return ``(id, key, subset, width, cell)`` for each blocking key a record shares with others.

    Besides their spelling variants, records need ``place``, a blocking column that must match
    exactly, and ``widths``, the sizes of the subsets of ``fields`` to generate keys for. Subsets
    with an empty value are skipped. ``subset`` is a bit mask of the fields, and ``cell`` is a
    struct of the ``attributes`` and ``roles``, which has a lent bit and a borrowed bit per field.

    Nearly all keys have a single record, or a field that all their records borrow or all lend.
    These are filtered out by hash first, which shuffles only a fraction of the bytes.
    """
    memberships = _generate_blocking_keys(records, fields, attributes)
    may_link = F.expr("count(*) > 1 AND bit_and(cell.roles) = 0 AS may_link")
    linkable_hashes = materialize(
        memberships.groupBy("hash").agg(may_link).filter("may_link").select("hash")
    )
    return materialize(
        memberships.join(linkable_hashes, "hash", "left_semi").drop("hash")
    )


def build_cell_links(memberships: DataFrame) -> DataFrame:
    """Return links ``(key, subset, width, a, b)``, where endpoint ``a`` has the lower-sorting cell.

    Each endpoint is a struct of the ``cell``, its ``size`` and its minimum record id (``first``).
    A multi-record cell with no borrowed or lent variants is also linked to itself.
    """
    cells = memberships.groupBy("key", "subset", "width", "cell").agg(
        F.count("*").alias("size"), F.min("id").alias("first")
    )
    endpoint = F.struct("cell", "size", "first")
    return (
        cells.select("key", "subset", "width", endpoint.alias("a"))
        .join(cells.select("key", endpoint.alias("b")), "key")
        .filter("a.cell.roles & b.cell.roles = 0")
        .filter("a.cell < b.cell OR (a.cell = b.cell AND a.size > 1)")
    )


def build_count_only_links(
    records: DataFrame, fields: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Build cell links directly from records, without the ``first`` id, for counting pairs.

    Memberships are shuffled once, by key and without ids, and are never materialized. They are
    aggregated by cell after the shuffle, and the few cells of a key are linked in the same task.
    """
    memberships = _generate_blocking_keys(records, fields, attributes).select(
        "key", "subset", "cell"
    )
    cells = (
        memberships.repartition("key")
        .groupBy(memberships.columns)
        .agg(F.count("*").alias("size"))
    )
    endpoints = cells.groupBy("key", "subset").agg(
        F.expr("collect_list((cell, size)) AS ends")
    )
    return (
        endpoints.selectExpr(
            "key", "subset", "bit_count(subset) AS width", "ends", "explode(ends) AS a"
        )
        .selectExpr("* EXCEPT (ends)", "explode(ends) AS b")
        .filter("a.cell.roles & b.cell.roles = 0")
        .filter("a.cell < b.cell OR (a.cell = b.cell AND a.size > 1)")
    )


def pair_count() -> Column:
    """Return the number of record pairs that a link represents."""
    return F.expr("if(a.cell = b.cell, a.size * (a.size - 1) DIV 2, a.size * b.size)")


def _to_directed_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, with the join keys needed to join it to memberships."""
    both_directions = "stack(2, true, a, b, false, b, a) AS (is_a, near, far)"
    return links.selectExpr("*", both_directions).withColumn("cell", F.col("near.cell"))


def find_min_partners(
    memberships: DataFrame, links: DataFrame, *group_columns: str
) -> DataFrame:
    """Add ``partner`` to each linked membership: the minimum id in the cells linked to its cell.

    The minimum is computed separately for each value of the link columns in ``group_columns``.
    """
    partners = (
        _to_directed_links(links)
        .groupBy("key", "cell", *group_columns)
        .agg(F.min("far.first").alias("partner"))
    )
    return look_up(memberships, partners, ["key", "cell"], "inner")


def build_spanning_edges(
    memberships: DataFrame, links: DataFrame, *group_columns: str
) -> DataFrame:
    """Return edges ``(id, partner)`` with the same connected components as the full set of pairs.

    There is roughly one edge per membership.
    """
    member_edges = find_min_partners(memberships, links, *group_columns).select(
        "id", "partner", "cell", *group_columns
    )
    cell_edges = links.selectExpr(
        "a.first AS id", "b.first AS partner", "a.cell AS cell", *group_columns
    )
    return member_edges.unionByName(cell_edges).filter("id != partner")


def expand_links_to_pairs(
    records: DataFrame,
    memberships: DataFrame,
    links: DataFrame,
    fields: Mapping[str, SimilarityThreshold],
    rows_per_slice: int = ROWS_PER_SALT,
) -> DataFrame:
    """Expand links into distinct record pairs ``a`` and ``b``, with the smaller id in ``a``.

    Large links are salted on both sides, which bounds the number of pairs per task. A pair may be
    linked on several subsets, which must all have the same width; it is emitted only for the subset
    of its first matching fields. This deduplicates the pairs, which can far outnumber the records,
    without shuffling them.
    """
    row_salts, column_salts = (
        salt_count(F.col(size), rows_per_slice) for size in ("a.size", "b.size")
    )
    linked_records = (
        memberships.select("id", "key", "cell")
        .join(_to_directed_links(links), ["key", "cell"])
        .join(records.select("id", F.struct("*").alias("record")), "id")
        .selectExpr(
            "*", "(a.cell AS a, b.cell AS b) AS cells", "a.cell = b.cell AS is_loop"
        )
    )
    left = linked_records.filter("is_a").select(
        "key",
        "cells",
        assign_salt(row_salts, "id").alias("row"),
        explode_salts(column_salts).alias("column"),
        "record",
        "subset",
        "is_loop",
    )
    right = linked_records.filter("NOT is_a").select(
        "key",
        "cells",
        explode_salts(row_salts).alias("row"),
        assign_salt(column_salts, "id").alias("column"),
        F.col("record").alias("other"),
    )
    pairs = join_on_salt(left, right, ["key", "cells", "row", "column"])
    for bit, (name, threshold) in enumerate(fields.items()):
        is_skipped = F.expr(f"subset > {2**bit} AND subset & {2**bit} = 0")
        is_match = threshold.agree(F.col(f"record.{name}"), F.col(f"other.{name}"))
        pairs = pairs.filter(~(is_skipped & is_match))
    return pairs.filter("NOT is_loop OR record.id < other.id").selectExpr(
        "if(record.id < other.id, record, other) AS a",
        "if(record.id < other.id, other, record) AS b",
    )
