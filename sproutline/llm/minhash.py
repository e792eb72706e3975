"""Near-duplicate detection by circulant MinHash (Li and Li 2021), LSH banding and exact Jaccard.

Documents with the same band hash share a *bucket* and are candidates. Candidate pairs are never
enumerated. Instead, documents are grouped into *tiles* of bounded size, where a task compares their
full shingle sets and returns only the edges needed to preserve the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sproutline.llm.arrays import (
    to_list_array,
    ngram_hashes,
    owners,
    mix_hash64,
    sorted_distinct,
    split_words,
    split_text_batches,
)
from sproutline.llm.corpus import (
    assign_component_ids,
    keep_ids,
    get_document_texts,
    exclude_ids,
)
from sproutline.operators.components import star_edges
from sproutline.operators.joins import look_up, assign_salt, salted_join
from sproutline.sources.storage import keeps_only_its_result, materialize

# Shingles are hashed into 2 ** 20 coordinates, which the two permutations reorder.
_COORDINATE_BITS = 20
_BATCH_BYTES = 1 << 20
_SHINGLE_BATCH_SIZE = 512
_MAX_CELLS_PER_BATCH = 1 << 22
_BLOCKS_PER_SLICE = 50
# Added to each document's word count, so a tile's weight limit bounds documents as well as words.
_BASE_WEIGHT = 1_000

_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, weight bigint, digest binary, buckets array<bigint>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``percent`` percent. A pair with similarity s is missed with probability
    ``(1 - s ** rows) ** bands``, which is 3 in a million at 0.8 with the defaults. ``tile_weight``
    bounds the number of words on each side of a tile.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    seed: int = 0
    tile_weight: int = 400_000


def _hashed_shingle_sets(
    vocabulary: np.ndarray, words: np.ndarray, offsets: np.ndarray, size: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, given the output of ``split_words``."""
    *_, shingles = ngram_hashes(vocabulary[words], offsets, size)
    return [
        sorted_distinct(shingles[start:end][min(size, end - start) - 1 :])
        for start, end in pairwise(offsets.tolist())
    ]


def _exact_shingle_sets(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (shingle id, text index) pairs, comparing words to avoid hash collisions."""
    doc_indices = owners(offsets)
    n_texts = len(offsets) - 1
    shingle_ids = words.astype(np.int64)
    for _ in range(size - 1):
        prefix_ids = np.roll(shingle_ids, 1)
        prefix_ids[offsets[:-1][np.diff(offsets) > 0]] = -1
        shingle_ids = pd.factorize(prefix_ids * len(words) + words)[0]
    is_complete = (
        np.arange(len(words)) + 1
        >= np.minimum(offsets[:-1] + size, offsets[1:])[doc_indices]
    )
    return np.divmod(
        sorted_distinct((shingle_ids * n_texts + doc_indices)[is_complete]), n_texts
    )


def make_permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and the permutation whose circular shifts give the ranks."""
    rng = np.random.default_rng(seed)
    initial_perm, ranks = (
        rng.permutation(1 << _COORDINATE_BITS).astype(np.int32) for _ in range(2)
    )
    return initial_perm, ranks


def signatures(
    shingle_sets: list[np.ndarray],
    initial_perm: np.ndarray,
    ranks: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compute the minimum rank of each set of 64-bit hashes under ``length`` circular shifts."""
    shifted = sliding_window_view(np.concatenate([ranks, ranks[: length - 1]]), length)
    min_ranks = np.full((len(shingle_sets), length), len(ranks), np.int32)
    for signature, hashes in zip(min_ranks, shingle_sets):
        indices = initial_perm[hashes >> (64 - _COORDINATE_BITS)]
        for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
            batch_ranks = shifted[indices[start : start + _SHINGLE_BATCH_SIZE]]
            np.minimum(signature, batch_ranks.min(axis=0), out=signature)
    return min_ranks


def _band_hashes(minhashes: np.ndarray, n_bands: int) -> pa.ListArray:
    hashes = mix_hash64(np.arange(n_bands, dtype=np.uint64))
    for row in np.split(
        minhashes.astype(np.uint64), minhashes.shape[1] // n_bands, axis=1
    ):
        hashes = mix_hash64(hashes + row)
    return to_list_array(
        hashes.view(np.int64).ravel(), np.arange(len(minhashes) + 1) * n_bands
    )


def _compute_sketches(texts: DataFrame, likeness: MinHashConfig) -> DataFrame:
    """Compute each document's shingle count, tile weight, shingle set digest and LSH buckets."""
    size = likeness.shingle_words

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initial_perm, ranks = make_permutations(likeness.seed)
        for batch in split_text_batches(batches, _BATCH_BYTES):
            vocabulary, words, offsets = split_words(batch["text"])
            shingle_sets = _hashed_shingle_sets(vocabulary, words, offsets, size)
            minhashes = signatures(
                shingle_sets, initial_perm, ranks, likeness.bands * likeness.rows
            )
            _, doc_indices = _exact_shingle_sets(words, offsets, size)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.bincount(doc_indices, minlength=len(batch)),
                    "weight": np.diff(offsets) + _BASE_WEIGHT,
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets
                    ],
                    "buckets": _band_hashes(minhashes, likeness.bands),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _count_shared_shingles(texts: pa.Array, size: int) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the texts' shingle sets."""
    shingle_ids, doc_indices = _exact_shingle_sets(*split_words(texts)[1:], size)
    intersection = np.zeros((len(texts), len(texts)), np.int64)
    width = min(_MAX_CELLS_PER_BATCH // len(texts), shingle_ids[-1]) + 1
    for first_id in range(0, shingle_ids[-1] + 1, width):
        start, end = np.searchsorted(shingle_ids, [first_id, first_id + width])
        incidence = np.zeros((len(texts), width), np.float32)
        incidence[doc_indices[start:end], shingle_ids[start:end] - first_id] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _verify_candidates(
    tile_members: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Compare the ``(tile, doc_id)`` candidates in each tile by exact Jaccard similarity.

    Returns star edges with the same connected components as the matching pairs.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        intersection = _count_shared_shingles(
            tile["text"].combine_chunks(), likeness.shingle_words
        )
        union = (
            intersection.diagonal() + intersection.diagonal()[:, None] - intersection
        )
        matches = np.argwhere(
            np.triu(100 * intersection >= likeness.percent * union, 1)
        )
        return pa.table(
            list(star_edges(*tile["doc_id"].to_numpy()[matches.T])), ["one", "other"]
        )

    tile_texts = tile_members.join(texts, "doc_id").select("tile", "doc_id", "text")
    return materialize(
        tile_texts.groupBy("tile").applyInArrow(verify_tile, "one bigint, other bigint")
    )


def _find_identical_sets(sketches: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Return ``(doc_id, first)`` for documents whose shingle set is identical to that of ``first``.

    ``first`` is the smallest id with the same digest. Each document is compared in full with that
    one only, which takes linear time. Digest collisions are omitted from the result and go through
    the normal near-duplicate search.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            pair_texts = pa.concat_arrays([batch["text"], batch["known"]])
            n_pairs = len(batch)
            shingle_ids, doc_indices = _exact_shingle_sets(
                *split_words(pair_texts)[1:], size
            )
            keys, counts = np.unique(
                shingle_ids * n_pairs + doc_indices % n_pairs, return_counts=True
            )
            is_equal = np.bincount(keys[counts == 1] % n_pairs, minlength=n_pairs) == 0
            yield batch.select(["doc_id", "first"]).filter(is_equal)

    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    candidates = look_up(
        sketches, digest_groups.where("n > 1"), "digest", "inner"
    ).select("doc_id", "first")
    candidates = materialize(candidates)
    texts = keep_ids(texts, candidates)
    duplicates = candidates.where("doc_id != first").join(texts, "doc_id")
    pairs = look_up(duplicates, texts.toDF("first", "known"), "first")
    blank_if_equal = [
        f"if(text = known, '', {name}) AS {name}" for name in ("text", "known")
    ]
    pairs = pairs.selectExpr("doc_id", "first", *blank_if_equal)
    return materialize(pairs.mapInArrow(verify_pairs, "doc_id bigint, first bigint"))


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, company)`` for buckets with more than one document.

    ``company`` is the total size of the shared buckets that the document belongs to.
    """
    doc_buckets = sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared_buckets = doc_buckets.groupBy("bucket").count().where("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    members = look_up(doc_buckets, shared_buckets, "bucket", "inner")
    return members.select("bucket", "doc_id", total_bucket_size.alias("company"))


def _assign_anchors(members: DataFrame) -> DataFrame:
    """Assign each candidate an ``anchor``: the document in its buckets with the highest ``company``.

    This is the most representative text of a cluster, so most members select it and match it.
    """
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id")).alias("leader")
    )
    with_leaders = look_up(members, leaders, "bucket")
    return with_leaders.groupBy("doc_id").agg(F.max("leader")["doc_id"].alias("anchor"))


def _assign_blocks(docs: DataFrame, *group_cols: str) -> DataFrame:
    """Add a ``block`` key by salting each group into enough slices to bound their ``load``."""
    slice_counts = docs.groupBy(*group_cols).agg(F.ceil(F.sum("load")).alias("slices"))
    block = F.concat_ws("/", *group_cols, assign_salt(F.col("slices"), "doc_id"))
    return (
        look_up(docs, slice_counts, group_cols)
        .withColumn("block", block)
        .drop("slices")
    )


def _filter_unresolved_buckets(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of buckets that span both multiple components and multiple blocks.

    ``outsider`` flags members that are in a different component from their bucket's leader.
    """
    members = members.join(assignments, "doc_id")
    buckets = members.groupBy("bucket").agg(
        F.max_by("component_id", F.struct("company", "doc_id")).alias("main"),
        F.expr(
            "min(component_id) < max(component_id) AND min(block) < max(block)"
        ).alias("open"),
    )
    unresolved = look_up(members, buckets.where("open"), "bucket", "inner")
    outsider_expr = "component_id != main AS outsider"
    return unresolved.selectExpr("bucket", "doc_id", "n_shingles", outsider_expr)


def _prune_candidates(
    members: DataFrame, texts: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any other in their bucket.

    Shingles unique to one document add to every union but to no intersection, which gives an upper
    bound on Jaccard similarity. This prunes, in linear time, large buckets of texts that only share
    a passage.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            shingle_sets = _hashed_shingle_sets(
                *split_words(batch["text"]), likeness.shingle_words
            )
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": np.concatenate(shingle_sets).view("i8")}
            )

    unique_counts = (
        texts.join(members, "doc_id", "left_semi")
        .mapInArrow(explode_shingles, "doc_id bigint, shingle bigint")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    members = materialize(
        members.join(unique_counts, "doc_id", "left").fillna({"private": 0})
    )
    min_unique_counts = members.groupBy("bucket").agg(F.min("private").alias("fewest"))
    return look_up(members, min_unique_counts, "bucket").where(
        f"100 * (n_shingles - private) >= {likeness.percent} * (n_shingles + fewest)"
    )


def _assign_remaining_tiles(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign tiles so that each ``outsider`` is compared with every other member of its bucket.

    Each pair of blocks gets one tile, however many buckets they share. Documents connected to their
    anchor are blocked separately from the rest, which concentrates outsiders in few blocks.
    """
    blocks = _assign_blocks(
        assignments.join(members, "doc_id", "left_semi"), "anchor", "anchored"
    )
    bucket_blocks = members.join(blocks, "doc_id").groupBy(
        "bucket", "block", "outsider"
    )
    bucket_blocks = materialize(
        bucket_blocks.agg(F.collect_list("doc_id").alias("ids"))
    )
    outsiders = bucket_blocks.where("outsider").selectExpr(
        "bucket", "block AS other", "ids AS others"
    )
    block_pairs = salted_join(
        bucket_blocks.drop("outsider"), outsiders, "bucket", _BLOCKS_PER_SLICE
    )
    tile_key = F.concat_ws(" ", F.least("block", "other"), F.greatest("block", "other"))
    doc_ids = F.array_distinct(F.flatten(F.collect_set(F.concat("ids", "others"))))
    tiles = (
        block_pairs.groupBy(tile_key.alias("tile"))
        .agg(doc_ids.alias("ids"))
        .where("size(ids) > 1")
    )
    return tiles.select("tile", F.explode("ids").alias("doc_id"))


def _find_components(
    texts: DataFrame, sketches: DataFrame, likeness: MinHashConfig
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for matched documents, given distinct shingle sets."""
    members = materialize(_find_candidates(sketches))
    load = (F.col("weight") / likeness.tile_weight).alias("load")
    assignments = _assign_anchors(members).join(
        sketches.select("doc_id", "n_shingles", load), "doc_id"
    )
    assignments = materialize(_assign_blocks(materialize(assignments), "anchor"))
    texts = materialize(keep_ids(texts, assignments))

    tile_members = assignments.selectExpr(
        "block AS tile", "explode(array(doc_id, anchor)) AS doc_id"
    )
    edges = _verify_candidates(tile_members.distinct(), texts, likeness)
    components = assign_component_ids(edges, "doc_id")
    assignments = materialize(
        look_up(
            assignments.join(components, "doc_id", "left"),
            components.toDF("anchor", "root"),
            "anchor",
        )
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("anchored", F.expr("component_id = coalesce(root, anchor)"))
    )

    members = materialize(_filter_unresolved_buckets(members, assignments))
    if members.isEmpty():
        return components
    members = materialize(
        _prune_candidates(members, texts, likeness).drop("n_shingles")
    )
    remaining_edges = _verify_candidates(
        _assign_remaining_tiles(members, assignments), texts, likeness
    )
    return assign_component_ids(components.union(remaining_edges), "doc_id")


@keeps_only_its_result
def near_duplicates(
    docs: DataFrame, likeness: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``(doc_id, n_shingles, component_id, kept)``.

    ``kept`` marks the smallest id in each connected component. Texts are split on ASCII whitespace,
    with A to Z lowercased. A text shorter than the shingle size forms a single shingle. Documents
    with identical shingle sets are deduplicated first. Each candidate is then compared with its
    anchor, which resolves clusters of duplicates in linear time. Candidates still in different
    components are then compared exhaustively, with no cap.

    A null text or one with no words has an empty shingle set, matches nothing and is kept. Rows
    with a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    texts = get_document_texts(docs)
    sketches = materialize(_compute_sketches(texts, likeness))
    non_empty = sketches.where("n_shingles > 0")
    duplicates = _find_identical_sets(non_empty, texts, likeness.shingle_words)

    components = _find_components(
        texts, exclude_ids(non_empty, duplicates), likeness
    ).toDF("first", "root")
    all_docs = sketches.join(duplicates, "doc_id", "left")
    all_docs = all_docs.selectExpr(
        "doc_id", "n_shingles", "coalesce(first, doc_id) AS first"
    )
    return (
        look_up(all_docs, components, "first")
        .selectExpr("doc_id", "n_shingles", "coalesce(root, first) AS component_id")
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
