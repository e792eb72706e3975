"""Tests for ball-tree product quantisation against brute-force k-means."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sproutline.llm import queries
from sproutline.llm.ball_tree import BallTree, Codebook, partition_by_anchors
from sproutline.llm.vector_codes import ProductQuantiserConfig, quantise_vectors
from sproutline.llm.vectors import filter_valid_vectors
from tests.llm.samples import make_invalid_vectors, make_embeddings, with_dirty_rows
from tests.support import read_rows, collect_sorted_rows

SPREADS = st.sampled_from([1, 3, 500, 2**28])


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_codes(int_vectors, num_centroids=256):
    codebooks, codes, errors = [], [], 0
    for subvectors in np.array_split(int_vectors, 4, axis=1):
        codebook = subvectors[:num_centroids].copy()
        for _ in range(4):
            assignments = pairwise_squared_distances(subvectors, codebook).argmin(
                axis=1
            )
            for centroid_id in set(assignments):
                codebook[centroid_id] = (
                    subvectors[assignments == centroid_id].sum(axis=0)
                    // (assignments == centroid_id).sum()
                )
        codebooks.append(codebook)
        codes.append(
            pairwise_squared_distances(subvectors, codebook).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(subvectors, codebook).min(axis=1)
    return list(map(bytes, zip(*codes))), errors.tolist(), codebooks


def reference_rows(ids, vectors, labels):
    codes, errors, codebooks = reference_codes(
        np.floor(1024 * np.array(vectors, float)).astype(np.int64)
    )
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    serialised_codebooks = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    digest = hashlib.sha256(serialised_codebooks.encode()).hexdigest()
    return [
        (vec_id, code.hex(), error, error_by_label[label], digest)
        for vec_id, code, error, label in zip(ids, codes, errors, labels)
    ]


@settings(deadline=None, max_examples=150)
@given(st.integers(1, 300), st.integers(0, 4), SPREADS, st.integers(1, 9))
def test_ball_tree_assigns_nearest_centroid_and_breaks_ties_by_index(
    num_points, num_dims, spread, leaf_size
):
    rng = np.random.default_rng(num_points)
    points, centroids = (
        rng.integers(-spread, spread + 1, (num_rows, num_dims))
        for num_rows in (num_points, 12)
    )
    tree = BallTree.build(points, leaf_size)
    codebook = Codebook(centroids)
    distances = pairwise_squared_distances(points, centroids)
    assignments, errors = tree.assign(codebook)
    assert (assignments == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    for centroid_id, (count, *vector_sum) in enumerate(tree.tally(codebook)):
        assert count == (assignments == centroid_id).sum()
        assert vector_sum == points[assignments == centroid_id].sum(axis=0).tolist()


def test_anchors_separate_clusters_and_each_cluster_is_assigned_as_one_node():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-9_000, 9_000, (20, 16))
    cluster_ids = rng.integers(20, size=5_000)
    points = centroids[cluster_ids] + rng.integers(-50, 50, (5_000, 16))
    assert all(
        len(set(cluster_ids[partition])) == 1
        for partition in partition_by_anchors(points, 20)
    )
    assignments = [
        centroid_id
        for _, centroid_id in BallTree.build(points, 16).owners(Codebook(centroids))
    ]
    assert sorted(assignments) == list(range(20))


@pytest.mark.parametrize(
    ("length", "block_values", "tasks"), [(8, 2**19, 1), (10, 700, 5), (3, 3, 2)]
)
def test_encoding_and_decoding_are_independent_of_block_size_and_partitioning(
    spark, length, block_values, tasks
):
    int_vectors = np.random.default_rng(length).integers(-4, 5, (400, length))
    df = make_embeddings(spark, int_vectors, kind="bigint").repartition(tasks)
    config = ProductQuantiserConfig(entries=9, block_values=block_values, leaf_size=4)
    quantised = quantise_vectors(filter_valid_vectors(df), config)
    codes, errors, codebooks = reference_codes(int_vectors, 9)
    assert collect_sorted_rows(quantised.codes) == list(zip(range(400), codes, errors))
    assert all(map(np.array_equal, quantised.codebooks, codebooks))
    decoded = np.array(
        [vector for _, vector in collect_sorted_rows(quantised.decoded())]
    )
    assert ((decoded - int_vectors) ** 2).sum(axis=1).tolist() == errors


def test_handles_invalid_rows_duplicates_and_null_labels(spark, tmp_path):
    valid_vectors = (
        np.random.default_rng(0).normal(size=(40, 8)).astype(np.float32).tolist()
    )
    valid_vectors = [[0.0] * 8, [-1e-9] * 8, *valid_vectors * 7, [3e4] * 8]
    vectors = make_invalid_vectors(8) + valid_vectors
    ids = range(-20, len(vectors) - 20)
    labels = ([None, 1, 2] * len(vectors))[: len(vectors)]
    df = with_dirty_rows(make_embeddings(spark, vectors, ids, labels), "vec_id")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = reference_rows(
        ids[-len(valid_vectors) :], valid_vectors, labels[-len(valid_vectors) :]
    )
    assert (
        collect_sorted_rows(queries.embedding_codes(spark, str(tmp_path))) == expected
    )


def test_handles_no_valid_vectors_and_rejects_overflow(spark, tmp_path):
    make_embeddings(spark, [None]).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.embedding_codes(spark, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="64 bits"):
        quantise_vectors(
            filter_valid_vectors(make_embeddings(spark, [[2**40] * 4], kind="bigint"))
        )
    with pytest.raises(ValueError, match="one byte"):
        ProductQuantiserConfig(entries=257)


def test_query_codes_match_reference_on_full_table(spark, medium_dir):
    rows = sorted(tuple(row.values()) for row in read_rows(medium_dir, "embeddings"))
    assert collect_sorted_rows(
        queries.embedding_codes(spark, medium_dir)
    ) == reference_rows(*zip(*rows))
