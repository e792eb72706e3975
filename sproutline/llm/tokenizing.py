"""Load tokenizers and split texts into pre-tokens that can be encoded independently."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from sproutline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    decoded,
    utf8_bytes,
)

_ENCODE_BATCH_SIZE = 256
# An Encoding uses about 100 times as much memory as its input text.
_ENCODE_BATCH_BYTES = 64 << 10
# A space followed by up to 64 ASCII or UTF-8-encoded Latin-1 letters.
_PLAIN_WORD_PATTERN = r"^ (?:[A-Za-z]|\xC3[\x80-\xBF]){1,64}$"
_WORDS_PER_CALL = 128
# The last two UTF-8 bytes of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?"()/=+&')).tobytes()
# CJK commas and full stop, and the UTF-8 lead bytes of common CJK ideographs.
_CJK_PUNCTUATION = [int.from_bytes(mark.encode()) for mark in "、。，"]
_IDEOGRAPH_LEAD_BYTES = range(0xE5, 0xEA)
_VALIDATION_TEXT = " It's  12 o'clock,\n\n\tdéjà vu \u00a0 (of the day)!\r\nSee a.b,c... x=y/z; 日本語。End. "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is off by default, since each Spark task has one core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoding]:
    """Encode texts without adding special tokens. Any already in the text are recognised."""
    byte_buckets = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy()) // _ENCODE_BATCH_BYTES
    )
    row_splits = [*range(0, len(texts), _ENCODE_BATCH_SIZE), len(texts)]
    for start, end in pairwise(
        np.union1d(row_splits, 1 + np.flatnonzero(np.diff(byte_buckets))).tolist()
    ):
        yield from tokenizer.encode_batch_fast(
            decoded(texts[start:end]), add_special_tokens=False
        )


class PreTokenEncoder:
    """Encodes each pre-token as token ids packed into little-endian unsigned 32-bit integers.

    Per-call overhead dominates for short words, so plain words are concatenated and encoded
    together. The ids are then split at ``openers``, the tokens that begin with a space. If the
    opener and word counts differ, the words are encoded individually like all other pre-tokens.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        probe = "".join(self.tokenizer.encode(" a b", add_special_tokens=False).tokens)
        space, self.openers = probe[:1], np.zeros(0, int)
        if probe == f"{space}a{space}b":
            tokens = map(
                self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
            )
            self.openers = np.flatnonzero(
                [(token or "")[:1] == space for token in tokens]
            )

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        if not len(self.openers):
            return self._singly(pre_tokens)
        is_plain = pc.match_substring_regex(pre_tokens, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = [
            self._singly(pre_tokens.filter(~is_plain)),
            self._joined(pre_tokens.filter(is_plain)),
        ]
        positions = np.where(
            is_plain, len(encoded[0]) + is_plain.cumsum(), (~is_plain).cumsum()
        )
        return pa.concat_arrays(encoded).take(positions - 1)

    def _singly(self, pre_tokens: pa.Array) -> pa.Array:
        encodings = encode_texts(self.tokenizer, pre_tokens)
        packed = (
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        )
        return pa.array(packed, pa.large_binary())

    def _joined(self, words: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(words)
        chunks = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_CALL], len(data))
        )
        encodings = encode_texts(self.tokenizer, chunks)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        starts = np.flatnonzero(np.isin(ids, self.openers))
        if len(starts) != len(words):
            return self._singly(words)
        return to_binary_array(ids, 4 * np.append(starts, len(ids)))


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into dictionary-encoded pre-tokens, preserving leading whitespace.

    Texts are split where ASCII whitespace follows non-whitespace, and where punctuation follows an
    ASCII letter or an ideograph. Tokenizers that split on whitespace and punctuation never merge
    across these boundaries, so concatenating the pre-tokens' ids gives the ids of the full text.
    Returns the pre-tokens of all texts and each text's offsets into them.
    """
    data, offsets = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    suffixes = (
        data[after_multibyte - 2].astype(np.uint16) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    punct_idx = 1 + np.flatnonzero(
        np.frombuffer(data[1:].tobytes().translate(_IS_PUNCTUATION), bool)
    )
    is_boundary[punct_idx] = _IS_LETTER[data[punct_idx - 1]]
    lead_idx = 3 + np.flatnonzero(data[3:-2] >= 0xE3)
    utf8_codes = (
        data[lead_idx].astype(int) << 16
        | data[lead_idx + 1].astype(int) << 8
        | data[lead_idx + 2]
    )
    is_boundary[lead_idx] = np.isin(utf8_codes, _CJK_PUNCTUATION) & np.isin(
        data[lead_idx - 3], _IDEOGRAPH_LEAD_BYTES
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast the contents of a ``tokenizer.json`` file, so executors need no local copy.

    Raises ValueError if splitting a text into pre-tokens changes the tokenizer's output.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    tokenizer = load_tokenizer(tokenizer_json)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _VALIDATION_TEXT + " ".join(added_tokens) + _VALIDATION_TEXT
    full_encodings = encode_texts(tokenizer, pa.array([probe]))
    split_encodings = encode_texts(
        tokenizer, pre_tokenize(pa.array([probe]))[0].dictionary_decode()
    )
    if next(full_encodings).ids != [
        token for encoding in split_encodings for token in encoding.ids
    ]:
        raise ValueError(f"{path} does not split texts at white space and punctuation.")
    return spark.sparkContext.broadcast(tokenizer_json)
