"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from sproutline.llm import minhash
from sproutline.llm.minhash import (
    MinHashConfig,
    near_duplicates,
    make_permutations,
    signatures,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_dirty_rows,
)
from tests.support import collect_sorted_rows


def brute_force_components(texts, size):
    shingle_sets = []
    for text in texts:
        words = tuple((text or "").encode().lower().split())
        shingle_sets.append(
            {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} - {()}
        )
    component_ids = list(range(len(texts)))
    for (id_a, a), (id_b, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and component_ids[id_a] != component_ids[id_b]
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            low, high = sorted((component_ids[id_a], component_ids[id_b]))
            component_ids = [low if root == high else root for root in component_ids]
    return [
        (i, len(shingle_sets[i]), root, i == root)
        for i, root in enumerate(component_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def test_signature_is_minimum_rank_under_each_circular_shift():
    initial_permutation, ranks = make_permutations(3)
    last_position_hash = np.uint64(
        np.flatnonzero(initial_permutation == len(initial_permutation) - 1)[0]
    ) << np.uint64(44)
    hashes = np.random.default_rng(0).integers(2**64, size=1_500, dtype=np.uint64)
    for doc_hashes in (hashes, np.array([last_position_hash])):
        expected = [
            np.roll(ranks, -shift)[initial_permutation[doc_hashes >> 44]].min()
            for shift in range(12)
        ]
        assert (
            signatures([doc_hashes], initial_permutation, ranks, 12)[0].tolist()
            == expected
        )


def test_signature_match_rate_estimates_jaccard_similarity():
    hashes = np.random.default_rng(1).integers(2**64, size=1_000, dtype=np.uint64)
    signature_a, signature_b = signatures(
        [hashes[:900], hashes[100:]], *make_permutations(0), 4_000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(0.8, abs=0.03)


@pytest.mark.parametrize("size", [2, 5])
def test_edge_case_texts_and_threshold_boundary(spark, size):
    def make_numbered_text(num_shingles, prefix):
        return " ".join(
            f"{prefix}{number}" for number in range(num_shingles + size - 1)
        )

    boundary_texts = [
        make_numbered_text(100, "a"),
        make_numbered_text(80, "a"),
        make_numbered_text(100, "b"),
        make_numbered_text(79, "b"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "TWO\nwords",
        "école",
        "École",
        EDGE_CASE_TEXTS[-1] + " and more",
    ]
    actual = near_duplicates(
        with_dirty_rows(make_documents(spark, texts)), MinHashConfig(size)
    )
    assert collect_sorted_rows(actual) == brute_force_components(texts, size)


@pytest.mark.parametrize("tile_weight", [6_000, 400_000])
def test_skewed_buckets_preserve_connected_components(spark, tile_weight):
    rng = random.Random(tile_weight)
    original = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 5))
    texts = (
        [apply_random_edits(rng, original, rng.randint(3, 9)) for _ in range(150)]
        + edit_chain
        + [edit_chain[7]] * 30
    )
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(9, 40))}" for _ in range(100)
    ]
    texts += [apply_random_edits(rng, text, 4) for text in rng.sample(texts, 60)]
    rng.shuffle(texts)
    actual = near_duplicates(
        make_documents(spark, texts), MinHashConfig(2, tile_weight=tile_weight)
    )
    assert collect_sorted_rows(actual) == brute_force_components(texts, 2)


def test_hash_collisions_do_not_affect_components_or_shingle_counts(spark, monkeypatch):
    original_ngram_hashes = minhash.ngram_hashes
    monkeypatch.setattr(
        minhash,
        "ngram_hashes",
        lambda *args: (hashes >> 62 << 62 for hashes in original_ngram_hashes(*args)),
    )
    rng = random.Random(5)
    texts = [generate_text(rng, 80) for _ in range(12)]
    texts += [texts[0].upper(), texts[3], texts[3] + " ba"]
    assert collect_sorted_rows(
        near_duplicates(make_documents(spark, texts), MinHashConfig(2))
    ) == brute_force_components(texts, 2)


def test_empty_input_returns_no_rows(spark):
    actual = near_duplicates(make_documents(spark, []))
    assert actual.isEmpty() and actual.columns == [
        "doc_id",
        "n_shingles",
        "component_id",
        "kept",
    ]
