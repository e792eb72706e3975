"""Tests for token counting and pre-tokenization against full-text tokenizer output."""

from itertools import permutations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, models

from sproutline.llm import queries
from sproutline.llm.packing import _CachingEncoder
from sproutline.llm.token_counts import (
    count_tokens,
    find_min_frequency,
    build_pre_token_counts,
)
from sproutline.llm.tokenizing import encode_texts, pre_tokenize, tokenizer_file
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    to_arrow_strings,
    make_documents,
    with_dirty_rows,
)
from tests.support import read_rows, collect_sorted_rows

WORD_BPE, BYTE_BPE = map(tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json"))
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (WORD_BPE, BYTE_BPE)}
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r.,'sAé1!́  \x85\x1cΣ", "<|endoftext|>", "  "]
)
EDGE_CASE_FRAGMENTS |= st.sampled_from([*';:!?"()/=+&、。，語の'])


def ids_of(text, path=WORD_BPE):
    return TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=2)).map("".join), max_size=3
    )
)
def test_concatenated_pre_token_ids_match_full_text_ids(texts):
    pre_tokens, offsets = pre_tokenize(to_arrow_strings(texts))
    for path, tokenizer in TOKENIZERS.items():
        pre_token_ids = [
            encoding.ids
            for encoding in encode_texts(tokenizer, pre_tokens.dictionary_decode())
        ]
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert sum(pre_token_ids[start:end], []) == ids_of(text, path)


@pytest.mark.parametrize("path", TOKENIZERS)
def test_batched_word_encoding_preserves_token_ids(path):
    encoder = _CachingEncoder(TOKENIZERS[path].to_str())
    word_strategy = st.text("aestZQéß×", min_size=1, max_size=70).map(" ".__add__)

    @settings(deadline=None, max_examples=150)
    @given(
        st.lists(st.lists(word_strategy | EDGE_CASE_FRAGMENTS).map("".join), max_size=3)
    )
    @example(["".join(f" {a}{b}é{c}" for a, b, c in permutations("abcdefghi", 3))])
    def assert_ids_match_tokenizer(texts):
        ids, offsets = encoder.token_ids(to_arrow_strings(texts))
        for text, start, end in zip(texts, offsets, offsets[1:]):
            assert ids[start:end].tolist() == ids_of(text, path)

    assert_ids_match_tokenizer()


def test_encodes_words_individually_when_added_token_strips_leading_space():
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    tokenizer.add_tokens([AddedToken("qqq", lstrip=True)])
    text = "one two qqq three"
    ids, _ = _CachingEncoder(tokenizer.to_str()).token_ids(to_arrow_strings([text]))
    assert ids.tolist() == tokenizer.encode(text).ids


@pytest.mark.parametrize(
    ("path", "bound"), [(WORD_BPE, 0), (WORD_BPE, 10**6), (BYTE_BPE, 9_010)]
)
def test_edge_case_counts_are_independent_of_join_strategy(spark, path, bound):
    counts = count_tokens(
        with_dirty_rows(make_documents(spark, EDGE_CASE_TEXTS)), path, bound
    )
    assert collect_sorted_rows(counts) == [
        (doc_id, len((text or "").encode()), len(ids_of(text, path)))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize(
    "phrase", ["日本語，中文。", '{"key":"value"},', "QUJD/aGVsbG8+"]
)
def test_splits_long_texts_without_spaces_on_punctuation(phrase):
    pre_tokens, _ = pre_tokenize(to_arrow_strings([phrase * 10_000]))
    assert max(map(len, pre_tokens.dictionary.to_pylist())) < 20


def test_long_pre_tokens_are_counted_but_not_broadcast(spark):
    texts = [f"{number}{'語' * 2_000} a a a" for number in range(30)]
    docs = make_documents(spark, texts)
    vocabulary_df = build_pre_token_counts(docs, BYTE_BPE)
    frequent_df = vocabulary_df.filter(
        f"uses >= {find_min_frequency(vocabulary_df, 10**6, 10_000)}"
    )
    assert collect_sorted_rows(frequent_df, "pre_token") == [(b" a",)]
    counts = count_tokens(docs, BYTE_BPE, broadcast_bytes=10_000)
    assert collect_sorted_rows(counts, "doc_id", "n_tokens") == [
        (doc_id, len(ids_of(text, BYTE_BPE))) for doc_id, text in enumerate(texts)
    ]


def test_long_pre_tokens_are_encoded_but_not_cached():
    encoder = _CachingEncoder(TOKENIZERS[BYTE_BPE].to_str())
    for text in ("語" * 100 + " a b", "語" * 100 + " c b", "語" * 99 + " a c"):
        assert encoder.token_ids(to_arrow_strings([text]))[0].tolist() == ids_of(
            text, BYTE_BPE
        )
    assert encoder.known.to_pylist() == [b" a", b" b", b" c"]


def test_duplicate_id_keeps_lexicographically_greatest_text(spark):
    assert collect_sorted_rows(
        count_tokens(make_documents(spark, ["a a", "b"], [5, 5]), WORD_BPE)
    ) == [(5, 1, 1)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_with_no_tokens(spark, texts):
    counts = count_tokens(make_documents(spark, texts), WORD_BPE)
    assert collect_sorted_rows(counts) == [
        (doc_id, 0, 0) for doc_id in range(len(texts))
    ]


def test_rejects_tokenizer_that_merges_across_spaces(spark, tmp_path):
    Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).save(
        str(tmp_path / "whole.json")
    )
    with pytest.raises(ValueError, match="does not split"):
        count_tokens(make_documents(spark, ["a b"]), str(tmp_path / "whole.json"))


def test_query_counts_match_tokenizer_on_full_table(spark, medium_dir):
    assert collect_sorted_rows(
        queries.document_token_counts(spark, medium_dir)
    ) == sorted(
        (
            row["doc_id"],
            len(row["text"].encode()),
            n := len(ids_of(row["text"])),
            n > 2048,
        )
        for row in read_rows(medium_dir, "documents")
    )
