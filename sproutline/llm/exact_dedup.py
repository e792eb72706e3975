"""Streaming exact deduplication of a growing document folder, using keyed state on disk.

For every digest seen, the state stores a reference document (``witness``): the id of the first
document with that digest, plus its source file and row index. The state stores no text and never
expires. When a later document matches the digest, both texts are fetched and compared in full.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.llm.corpus import keep_ids, get_document_texts, fill_null_text
from sproutline.operators.joins import look_up
from sproutline.operators.latest import latest_per_key
from sproutline.sources.batch_log import BatchLog
from sproutline.sources.storage import (
    keeps_only_its_result,
    materialize,
    new_scratch_path,
)
from sproutline.sources.tables import stream_files
from sproutline.streaming.runner import catch_up

_DOCUMENT_SCHEMA = "doc_id bigint, text string"
# ``variant`` holds the full text if it differs from the reference (a hash collision), else is empty.
_LEDGER_SCHEMA = (
    "doc_id bigint, digest string, witness_id bigint, variant array<string>"
)
# File paths are hashed into this many buckets, which bounds the size of the file-pruning filter.
_NUM_FILE_BUCKETS = 1 << 15


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _file_bucket(path_col: str) -> Column:
    return F.pmod(F.hash(path_col), F.lit(_NUM_FILE_BUCKETS))


def _with_source_file(df: DataFrame) -> DataFrame:
    locator = F.expr("struct(_metadata.file_path AS file, _metadata.row_index AS row)")
    with_locator = df.select("doc_id", "text", locator.alias("locator")).dropna(
        subset="doc_id"
    )
    return fill_null_text(with_locator)


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Groups duplicate texts in the Parquet files under ``source``, storing state in ``folder``.

    Texts are duplicates if they are identical after ``normalise``. Files may be added to the source
    at any time but must not be moved or deleted. The groups do not depend on arrival order, batch
    boundaries, restarts or the collision resistance of ``digest``.

    Null text is treated as empty. Rows with a null id are dropped, and other columns are ignored.
    Rows are deduplicated by id. The stream stores no text to break ties with, so if rows with the
    same id differ, the one with the greatest digest is used.
    """

    spark: SparkSession
    source: str
    folder: str
    normalise: Callable[[Column], Column] = lower_ascii
    digest: Callable[[Column], Column] = sha256

    @property
    def _ledger(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/ledger", _LEDGER_SCHEMA)

    def catch_up(self, files_per_batch: int | None = None) -> StreamingDeduplicator:
        """Process the files added since the last call."""
        source_stream = _with_source_file(
            stream_files(self.spark, self.source, _DOCUMENT_SCHEMA, files_per_batch)
        )
        digest = self.digest(self.normalise(F.col("text"))).alias("digest")
        new_docs = source_stream.select(digest, "doc_id", "locator")
        # Order by batch timestamp first, so that a reference document is never replaced.
        reference = F.min(F.struct("seen_at", "doc_id", "locator")).alias("witness")
        state = (
            new_docs.withColumn("seen_at", F.current_timestamp())
            .groupBy("digest")
            .agg(reference)
        )
        events = new_docs.unionByName(state, allowMissingColumns=True)
        catch_up(events, self.folder, self._record, "update")
        return self

    def _record(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the ledger. ``events`` holds its rows and their state updates."""
        events = materialize(events)
        references = events.filter("witness IS NOT NULL").selectExpr(
            "digest", "witness.doc_id AS witness_id", "witness.locator AS witness_at"
        )
        new_docs = events.filter("witness IS NULL").drop("witness")
        new_docs = materialize(look_up(new_docs, references, "digest"))
        is_candidate = F.col("locator") != F.col("witness_at")
        first_seen = new_docs.filter(~is_candidate).withColumn("variant", F.array())
        entries = [
            df.select("doc_id", "digest", "witness_id", "variant")
            for df in (self._compared(new_docs.filter(is_candidate)), first_seen)
        ]
        self._ledger.put(entries[0].union(entries[1]), batch_id)

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Add ``variant`` to candidate duplicates, reading only files that may hold their texts."""
        unpivot_expr = (
            "stack(2, doc_id, locator, witness_id, witness_at) AS (doc_id, at)"
        )
        docs_to_fetch = candidates.selectExpr(unpivot_expr)
        file_buckets = docs_to_fetch.agg(
            F.collect_set(_file_bucket("at.file"))
        ).first()[0]
        source_docs = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        file_filter = F.array_contains(
            constant_array(file_buckets, "int"), _file_bucket("_metadata.file_path")
        )
        source_docs = _with_source_file(source_docs.filter(file_filter))
        text = self.normalise(F.col("text")).alias("text")
        texts = materialize(
            keep_ids(source_docs, docs_to_fetch).select("locator", text)
        )
        text_pairs = look_up(
            candidates.join(texts, "locator"),
            texts.toDF("witness_at", "known"),
            "witness_at",
        )
        return text_pairs.withColumn(
            "variant", F.expr("if(text = known, array(), array(text))")
        )

    def groups(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest)``; a group's largest id is kept."""
        group_keys = ["digest", "witness_id", "variant"]
        entries = latest_per_key(
            self._ledger.read().select("doc_id", *group_keys), ["doc_id"], group_keys
        )
        group_stats = entries.groupBy(group_keys).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        return look_up(entries, group_stats, group_keys).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )


@keeps_only_its_result
def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage ``docs`` as Parquet, stream it once and return ``StreamingDeduplicator.groups``.

    If rows share an id, only the one with the greatest text is staged.
    """
    scratch_dir = new_scratch_path(docs.sparkSession, "duplicates")
    get_document_texts(docs).write.parquet(f"{scratch_dir}/documents")
    return (
        StreamingDeduplicator(
            docs.sparkSession, f"{scratch_dir}/documents", scratch_dir
        )
        .catch_up()
        .groups()
    )
