"""Queries that run each operator with production settings on a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutline.functions.numbers import constant_array
from sproutline.llm.chat import format_chats, compute_round_trip_digests, text_parts
from sproutline.llm.corpus import is_held_out, read_table, table_path
from sproutline.llm.embedding_dedup import near_duplicate_vectors
from sproutline.llm.exact_dedup import StreamingDeduplicator
from sproutline.llm.language_id import fit_language_model, identify_languages
from sproutline.llm.minhash import MinHashConfig, near_duplicates
from sproutline.llm.mixing import tempered_mix
from sproutline.llm.neighbours import nearest_neighbours
from sproutline.llm.ngram_scoring import backoff_scores
from sproutline.llm.packing import pack_pieces, tokenize_into_pieces
from sproutline.llm.quality import fit_quality_model, score_quality
from sproutline.llm.token_counts import count_tokens
from sproutline.llm.tokenizing import tokenizer_file
from sproutline.llm.vector_codes import quantise_vectors
from sproutline.llm.vectors import VectorDataset, quantise_to_grid, filter_valid_vectors
from sproutline.llm.whitening import fit_whitening, covariance_identity_error, whiten
from sproutline.operators.joins import look_up
from sproutline.sources.storage import materialize, new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 1_024
EOS_TOKEN_ID = 2
TOKEN_LIMIT = 2_048
QUALITY_THRESHOLD = 0.3
QUERY_STRIDE = 50
GRID_SCALE, GRID_OFFSET = 1_024, 100_000


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, and its checksum."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``(conv_id, turn, role, text)`` turns and compute round-trip digests."""
    return compute_round_trip_digests(
        format_chats(turns.withColumn("parts", text_parts("text")))
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of the turns and loss text parsed from each formatted conversation."""
    return compute_chat_digests(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% held-out split."""
    docs = read_table(spark, data_dir, "documents")
    predicted = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predicted.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    tokenizer_path = tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_copies(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group.

    With a ``state_dir``, later calls are incremental and read only newly arrived files.
    """
    state_dir = state_dir or new_scratch_path(spark, "duplicates")
    deduplicator = StreamingDeduplicator(
        spark, table_path(data_dir, "documents"), state_dir
    )
    return deduplicator.catch_up().groups().withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose word bigrams have a Jaccard similarity of 0.8 or more."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=2)
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a word trigram model of all other documents."""
    return backoff_scores(read_table(spark, data_dir, "documents"))


def mixed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and draw, rebalancing sources and languages."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    return tempered_mix(read_table(spark, data_dir, "documents"), tokenizer_path)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% held-out split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out())))
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the cosine nearest neighbours of every embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), count
    )


def _scaled_squared_deviation(grid: VectorDataset) -> Column:
    """Return n**2 times the squared distance from the mean of n vectors; null on int64 overflow."""
    components = grid.rows.select(F.posexplode("embedding"))
    sums = components.groupBy("pos").agg(F.try_sum("col")).collect()
    sums = constant_array((total for _, total in sorted(sums)), "bigint")
    size = F.lit(grid.size)
    zero = F.lit(0).cast("bigint")
    diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(size, x), s)
    )
    return F.aggregate(
        diffs, zero, lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff))
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 8
) -> DataFrame:
    """Project grid-quantised embeddings onto the top principal components, at unit variance."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    grid = vectors.mapped(quantise_to_grid(GRID_SCALE, GRID_OFFSET))
    grid = grid._replace(rows=materialize(grid.rows))
    model = fit_whitening(grid, components)
    whitened = whiten(grid, model).select(
        "vec_id", _scaled_squared_deviation(grid), "whitened"
    )
    whitened = materialize(whitened.toDF("vec_id", "deviation", "embedding"))
    error = covariance_identity_error(
        VectorDataset(whitened, grid.size, len(model.variances))
    )
    return whitened.select("*", F.posexplode("embedding")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(grid.size).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        constant_array(model.explained, "double")[F.col("pos")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode grid-quantised embeddings as four-byte codes, with per-vector and per-label error."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"), "label")
    compressed = quantise_vectors(vectors.mapped(quantise_to_grid(GRID_SCALE)))
    # Wrap the label in an array to make it a null-safe join key.
    labels = vectors.rows.select("vec_id", F.array("label").alias("label"))
    encoded = materialize(compressed.codes.join(labels, "vec_id"))
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return look_up(encoded, label_errors, "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(compressed.fingerprint()).alias("codebooks_sha256"),
    )
