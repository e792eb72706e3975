"""Split text files of any size into records, using multiple tasks per file.

A task that starts in the middle of a file knows neither the quote state nor the nesting depth, so
it cannot find record boundaries. Spark therefore reads multiline CSV and multiline JSON in one
task per file. This module parallelizes the read in three steps:

1. Tasks read their byte ranges as *blocks* that each end in a separator, and compute each block's
   final quote state and depth change for both start states: outside quotes and inside quotes.
2. A prefix scan over these small summaries gives every block its actual start state.
3. Blocks are split at record boundaries. Only the fragments at block edges are shuffled, to
   reassemble the records that span blocks.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sproutline.sources.storage import to_file_uri, materialize
from sproutline.sources.tables import create_small_df

BLOCK_BYTES = 1 << 18
# A longer record is assumed to be the rest of a file after an unclosed quote and is not assembled.
MOST_RECORD_BYTES = 1 << 28

_GLOB_METACHARACTERS = re.compile(r"[][{}*?\\]")
_BLOCK_KEYS = ["file", "split", "block"]
_BLOCK_SCHEMA = "file bigint, split bigint, block bigint"


class RecordFormat(Protocol):
    """Rules for finding record boundaries in a file format.

    Blocks end after a ``separator``, a frequent ASCII character after which the parser state
    consists only of the quote state and the nesting depth.
    """

    separator: str

    def effect(self, block: bytes, is_quoted: bool) -> tuple[bool, int]:
        """Return whether the block ends inside quotes, and its net change in nesting depth."""

    def opening(self, block: bytes, has_bom: bool) -> bytes:
        """Prepare a file's first block for splitting. Its byte order mark is already stripped."""

    def cut(self, block: bytes, is_quoted: bool, depth: int) -> list[bytes]:
        """Split a block at record terminators, keeping the leading and trailing fragments."""


class LineFormat:
    """One record per line, including blank lines. Lines end in LF, CR or CRLF."""

    separator = "\n"

    def effect(self, block: bytes, is_quoted: bool) -> tuple[bool, int]:
        return False, 0

    def opening(self, block: bytes, has_bom: bool) -> bytes:
        return BOM_UTF8 * has_bom + block

    def cut(self, block: bytes, is_quoted: bool, depth: int) -> list[bytes]:
        return re.split(rb"\r\n?|\n", block)


@dataclass(frozen=True)
class DelimitedFormat:
    """CSV-style formats. Quotes open only at the start of a field; blank lines are skipped."""

    separator: str = ","
    line_end: str = "[\r\n]"

    def _tokens(self, block: bytes) -> Iterator[re.Match]:
        field_start = rf"(?:\A|(?<={re.escape(self.separator)})|(?<={self.line_end}))"
        quoted_field = rf'(?="){field_start}"(?:[^"]++|"")*+(?P<closer>"?)'
        return re.finditer(f"{quoted_field}|(?:{self.line_end})+".encode(), block)

    def effect(self, block: bytes, is_quoted: bool) -> tuple[bool, int]:
        return (
            any(
                token["closer"] == b""
                for token in self._tokens(b'"' * is_quoted + block)
            ),
            0,
        )

    def opening(self, block: bytes, has_bom: bool) -> bytes:
        return block.lstrip(b"\r\n")

    def cut(self, block: bytes, is_quoted: bool, depth: int) -> list[bytes]:
        block = b'"' * is_quoted + block
        terminators = [
            token.span() for token in self._tokens(block) if token["closer"] is None
        ]
        span_pairs = pairwise([(0, int(is_quoted)), *terminators, (len(block), 0)])
        return [block[start:end] for (_, start), (end, _) in span_pairs]


class JsonObjectFormat:
    """One JSON object, split at top-level commas. The first and last entries keep its braces."""

    separator = ","

    def _outline(
        self, block: bytes, is_quoted: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the bytes with escapes masked, plus the quote state and depth after each byte."""
        data = np.frombuffer(re.sub(rb'\\["\\]', b"__", block), np.uint8)
        quoted = np.logical_xor.accumulate(data == ord('"')) ^ is_quoted
        depth_deltas = np.isin(data, list(b"[{")).astype(np.int8) - np.isin(
            data, list(b"]}")
        )
        return data, quoted, np.cumsum(depth_deltas * ~quoted)

    def effect(self, block: bytes, is_quoted: bool) -> tuple[bool, int]:
        _, quoted, depths = self._outline(block, is_quoted)
        return bool(quoted[-1]), int(depths[-1])

    def opening(self, block: bytes, has_bom: bool) -> bytes:
        return block

    def cut(self, block: bytes, is_quoted: bool, depth: int) -> list[bytes]:
        data, quoted, depths = self._outline(block, is_quoted)
        commas = np.flatnonzero(
            (data == ord(",")) & ~quoted & (depth + depths == 1)
        ).tolist()
        return [
            block[start + 1 : end] for start, end in pairwise([-1, *commas, len(block)])
        ]


def _blocks(pieces: DataFrame, syntax: RecordFormat, block_bytes: int) -> DataFrame:
    """Pack pieces, each followed by a separator, into blocks with their state transitions."""
    separator = syntax.separator.encode()

    def concat_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[int, int], bytes]]:
        for batch in filter(len, batches):
            files = batch["file"].to_numpy()
            splits = batch["split"].to_numpy()
            offsets = [
                0,
                *(1 + np.flatnonzero(np.diff(files) | np.diff(splits))),
                len(batch),
            ]
            runs = pa.ListArray.from_arrays(
                np.int32(offsets), batch["piece"].cast(pa.binary())
            )
            for start, chunk in zip(offsets, pc.binary_join(runs, separator)):
                yield (int(files[start]), int(splits[start])), chunk.as_py() + separator

    def rechunk(chunks: Iterator[bytes]) -> Iterator[bytes]:
        buffer = b""
        for chunk in chunks:
            buffer, start = buffer + chunk, 0
            while end := buffer.find(separator, start + block_bytes - 1) + 1:
                yield buffer[start:end]
                start = end
            buffer = buffer[start:]
        if buffer:
            yield buffer

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split), group in groupby(concat_pieces(batches), itemgetter(0)):
            for index, content in enumerate(rechunk(chunk for _, chunk in group)):
                quote_states, depth_deltas = zip(
                    *[syntax.effect(content, state) for state in (False, True)]
                )
                block = {
                    "file": file,
                    "split": split,
                    "block": index,
                    "size": len(content),
                }
                yield pa.RecordBatch.from_pylist(
                    [
                        block
                        | {
                            "content": content,
                            "quoted": quote_states,
                            "deeper": depth_deltas,
                        }
                    ]
                )

    value_schema = (
        "size bigint, content binary, quoted array<boolean>, deeper array<bigint>"
    )
    return materialize(
        pieces.mapInArrow(build_blocks, f"{_BLOCK_SCHEMA}, {value_schema}")
    )


def _over_preceding_blocks(aggregate: str, default: str = "0") -> str:
    """Build a SQL window expression that aggregates the preceding blocks of the same file."""
    window_frame = (
        "ORDER BY split, block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return f"coalesce({aggregate} OVER (PARTITION BY file {window_frame}), {default})"


def _compute_block_start_states(blocks: DataFrame, files: DataFrame) -> DataFrame:
    """Compute the quote state and nesting depth at the start of each block.

    A block resets the quote state to a fixed value, preserves it, or flips it. The start state is
    therefore the value set by the last reset, flipped once for each flipping block since.
    """
    flip_count = _over_preceding_blocks("count_if(quoted[0] AND NOT quoted[1])")
    last_reset = "last(if(quoted[0] = quoted[1], quoted[0] != is_flipped, NULL), true)"
    return (
        blocks.drop("content")
        .join(files.select("file", "file_size"), "file")
        .selectExpr(
            "*",
            f"{flip_count} % 2 = 1 AS is_flipped",
            f"{_over_preceding_blocks('sum(size)')} AS start",
        )
        .selectExpr(
            "*",
            f"{_over_preceding_blocks(last_reset, 'false')} != is_flipped AS is_quoted",
        )
        .withColumn("read", F.sum("size").over(Window.partitionBy("file")))
        .selectExpr(
            *_BLOCK_KEYS,
            "is_quoted",
            f"{_over_preceding_blocks('sum(deeper[int(is_quoted)])')} AS depth",
            "start = 0 AS is_first",
            "start + size = read AS is_last",
            # The reader drops the BOM and trailing separator, so infer both from the file size.
            "file_size - read IN (2, 3) AS has_mark",
            "file_size - read IN (0, 3) AS ends_in_separator",
        )
    )


def _split_blocks(blocks: DataFrame, syntax: RecordFormat) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            (block,) = row.to_pylist()
            content = block["content"]
            if block["is_last"] and not block["ends_in_separator"]:
                content = content[:-1]
            if block["is_first"]:
                content = syntax.opening(content, block["has_mark"])
            parts = syntax.cut(content, block["is_quoted"], block["depth"])
            metadata = row.select([*_BLOCK_KEYS, "is_last"]).append_column(
                "ends", [len(parts) - 1]
            )
            yield metadata.append_column(
                "parts", pa.array([parts], pa.list_(pa.binary()))
            )

    schema = f"{_BLOCK_SCHEMA}, is_last boolean, ends bigint, parts array<binary>"
    return materialize(blocks.mapInArrow(split_batches, schema))


def split_records(
    spark: SparkSession,
    sizes: Mapping[str, int],
    syntax: RecordFormat,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split the files listed by ``get_file_sizes`` into ``(path, place, record, is_last)`` rows.

    ``record`` is the raw bytes without the terminator, or null if it exceeds ``MOST_RECORD_BYTES``.
    ``place`` is its zero-based index in the file. ``is_last`` marks the possibly empty content
    after the last terminator. An empty file yields no rows. Spark's text reader fetches the byte
    ranges, so any file system works, and ``spark.sql.files.maxPartitionBytes`` sets their size.
    """
    file_rows = [(path, to_file_uri(spark, path), size) for path, size in sizes.items()]
    files = create_small_df(
        spark, file_rows, "path string, address string, file_size bigint"
    )
    files = files.withColumn("file", F.xxhash64("address"))
    escaped_paths = [_GLOB_METACHARACTERS.sub(r"\\\g<0>", path) for path in sizes]
    pieces = spark.read.text(
        escaped_paths, lineSep=syntax.separator, recursiveFileLookup=True
    ).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("piece"),
    )
    blocks = _blocks(pieces, syntax, block_bytes)
    states = materialize(_compute_block_start_states(blocks, files))
    split_blocks = _split_blocks(
        blocks.select(*_BLOCK_KEYS, "content").join(states, _BLOCK_KEYS), syntax
    )

    offsets = materialize(
        split_blocks.selectExpr(
            *_BLOCK_KEYS, f"{_over_preceding_blocks('sum(ends)')} AS first_place"
        )
    )
    fragments = (
        split_blocks.join(offsets, _BLOCK_KEYS)
        .selectExpr("*", "posexplode(parts) AS (number, record)")
        .withColumn("place", F.expr("first_place + number"))
        .withColumn("is_last", F.expr("is_last AND number = ends"))
    )
    is_interior = F.expr("number > 0 AND number < ends")
    record_keys = ["file", "place"]
    within_limit = (
        F.sum(F.length("record")).over(Window.partitionBy(record_keys))
        <= MOST_RECORD_BYTES
    )
    sorted_fragments = "sort_array(collect_list(if(fits, (split, block, string(record) AS text), NULL)))"
    reassembled = (
        fragments.filter(~is_interior)
        .withColumn("fits", within_limit)
        .groupBy(*record_keys, "fits")
        .agg(
            F.expr(
                f"if(fits, binary(array_join({sorted_fragments}.text, '')), NULL) AS record"
            ),
            F.max("is_last").alias("is_last"),
        )
    )
    records = (
        fragments.filter(is_interior)
        .select(*record_keys, "record", "is_last")
        .union(reassembled.drop("fits"))
    )
    return records.join(files, "file").select("path", "place", "record", "is_last")
