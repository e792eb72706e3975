"""Chat formatting: render conversations of typed parts as marked-up text with a loss mask.

A turn is rendered as ``<|im_start|>role``, a newline, its parts in order, ``<|im_end|>`` and a
newline. An attachment is rendered as a placeholder such as ``<|image|>``. Every control token
starts with ``<|``, and escaping ensures that this sequence never appears in a role or in text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sproutline.llm.corpus import word_count
from sproutline.operators.columns import with_columns_evaluated_once
from sproutline.operators.joins import look_up
from sproutline.operators.numbering import add_row_numbers
from sproutline.sources.storage import materialize

PART_SCHEMA = """struct<
    kind: string, text: string, tokens: int, uri: string,
    width: int, height: int, seconds: double, pages: int>"""

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# The escape character (rare in ordinary text) and the sequences for itself, pipe and newline.
_ESCAPE = "␛"
_ESCAPE_SEQUENCES = {_ESCAPE: f"{_ESCAPE}0", "|": f"{_ESCAPE}1", "\n": f"{_ESCAPE}2"}


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Escape control tokens, and also a leading pipe, since the previous part may end in ``<``."""
    text = _replace(F.coalesce(text, F.lit("")), _ESCAPE, _ESCAPE_SEQUENCES[_ESCAPE])
    return F.regexp_replace(
        _replace(text, "<|", f"<{_ESCAPE_SEQUENCES['|']}"),
        r"\A\|",
        _ESCAPE_SEQUENCES["|"],
    )


def unescape(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPE_SEQUENCES.items()):
        text = _replace(text, escaped, char)
    return text


def text_parts(text: Column | str) -> Column:
    """Build the ``parts`` array for a text-only turn."""
    part = F.from_json(F.lit('{"kind": "text"}'), PART_SCHEMA)
    return F.array(
        part.withField("text", F.col(text) if isinstance(text, str) else text)
    )


def _make_fragment(
    kind: str, text: Column, tokens: Column, uri: Column | None = None
) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        text.alias("text"),
        tokens.cast("bigint").alias("tokens"),
        F.lit(uri).cast("string").alias("uri"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each kind of part and computes how many model tokens it expands to.

    A text part uses its ``tokens`` field (e.g. from ``count_tokens``) and falls back to its word
    count. An attachment counts as at least one token, even if its size is null or out of range.
    Null parts and parts of an unknown kind are treated as text.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["kind"] == "image", self.image(part))
            .when(part["kind"] == "audio", self.audio(part))
            .when(part["kind"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    def text(self, part: Column) -> Column:
        tokens = F.coalesce(part["tokens"], word_count(part["text"]))
        return _make_fragment("text", escape(part["text"]), tokens)

    def image(self, part: Column) -> Column:
        width_patches, height_patches = (
            F.ceil(F.greatest(part[dimension], F.lit(0)) / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self._placeholder("image", part, width_patches * height_patches)

    def audio(self, part: Column) -> Column:
        return self._placeholder(
            "audio", part, F.ceil(part["seconds"] * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        pages = part["pages"].cast("bigint")
        return self._placeholder("document", part, pages * self.tokens_per_page)

    def _placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        tokens = F.greatest(tokens.try_cast("int"), F.lit(1))
        return _make_fragment(kind, F.lit(f"<|{kind}|>"), tokens, part["uri"])


def _render_turn_fragments(visitor: PartVisitor) -> Column:
    """Render a turn's header, parts and end marker. Each marker, role and newline is one token."""
    role = _replace(escape(F.col("role")), "\n", _ESCAPE_SEQUENCES["\n"])
    header = _make_fragment(
        "start", F.concat(F.lit(TURN_START), role, F.lit("\n")), F.lit(3)
    )
    body = F.coalesce(F.transform("parts", lambda part: visitor.visit(part)), F.array())
    return F.concat(
        F.array(header), body, F.array(_make_fragment("end", F.lit(TURN_END), F.lit(2)))
    )


def _collect_sorted(condition: Column, *fields: str) -> Column:
    return F.array_sort(F.collect_list(F.when(condition, F.struct("start", *fields))))


def _turn_sort_keys() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "parts"]


def _assign_turn_chunks(turns: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``run``, each turn's chunk index, or null if its conversation fits in one chunk.

    Turns of longer conversations, including ties and duplicates, are ranked by a distributed sort.
    """
    # Wrap the id in an array to make the join key null-safe.
    turns = turns.withColumn("chat", F.array("conv_id"))
    long_chats = (
        turns.groupBy("chat").count().filter(F.col("count") > chunk_size).select("chat")
    )
    if (long_chats := materialize(long_chats)).isEmpty():
        return turns.withColumn("run", F.lit(None).cast("bigint"))
    ranked = turns.join(long_chats, "chat", "semi").withColumn(
        "row", F.monotonically_increasing_id()
    )
    ranked = add_row_numbers(ranked, ["chat", *_turn_sort_keys(), "row"], "rank")
    min_ranks = ranked.groupBy("chat").agg(F.min("rank").alias("first"))
    chunked = look_up(ranked, min_ranks, "chat").withColumn(
        "run", F.expr(f"(rank - first) DIV {chunk_size}")
    )
    unchunked = turns.join(long_chats, "chat", "anti")
    return unchunked.unionByName(
        chunked.drop("row", "rank", "first"), allowMissingColumns=True
    )


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
    segment_bytes: int = 128 << 10,
) -> DataFrame:
    """Format ``(conv_id, turn, role, parts)`` rows, where ``parts`` is an array of ``PART_SCHEMA``.

    Returns one row per ``conv_id`` and ``segment`` (the number of preceding turns). A segment has
    at most ``turns_per_segment`` turns, all starting within ``segment_bytes`` of text, so a very
    long conversation is spread over multiple rows and tasks. Concatenating its segments in order
    gives the full conversation; ``is_whole`` flags single-segment conversations. Each row has
    ``n_turns``, the ``formatted`` text, ``loss_spans`` covering the text of ``trained_role``, the
    ordered ``attachments``, and ``expanded_tokens``. Spans and attachments have a zero-based
    ``start`` offset in code points.

    Every input row, including duplicates, is one turn and is never split. Ties are broken by role
    and then by content, and null turn numbers sort last. A null role, text or parts array is
    treated as empty, and a null ``conv_id`` forms its own conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    turns = _assign_turn_chunks(
        turns.select("conv_id", "turn", "role", "parts"), turns_per_segment
    )
    chunk_window = Window.partitionBy("conv_id", "run")
    preceding_window = chunk_window.orderBy(_turn_sort_keys()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_bytes = F.sum(F.octet_length(F.concat_ws("", "parts.text"))).over(
        preceding_window
    )
    indexed_turns = turns.withColumns(
        {
            "place": F.count("*").over(preceding_window),
            "cut": F.floor(F.coalesce(preceding_bytes, F.lit(0)) / segment_bytes),
            "run_turns": F.count("*").over(chunk_window),
        }
    )
    segment_keys = ["conv_id", "run", "cut"]
    cumulative_window = Window.partitionBy(segment_keys).orderBy("place", "pos")
    passthrough_cols = [*segment_keys, "run_turns", "role", "place"]
    fragments = (
        indexed_turns.select(
            *passthrough_cols, F.posexplode(_render_turn_fragments(visitor))
        )
        .select(*passthrough_cols, "pos", "col.*", F.length("col.text").alias("length"))
        .withColumn("start", F.sum("length").over(cumulative_window) - F.col("length"))
        .filter("length > 0")
    )
    kind = F.col("kind")
    is_trained = (kind == "text") & (F.col("role") == trained_role)
    n_turns = F.col("n_turns")
    segments = fragments.groupBy(*segment_keys, "run_turns").agg(
        F.expr(f"coalesce(run, 0) * {turns_per_segment} + min(place) AS segment"),
        F.count_if(kind == "start").alias("n_turns"),
        F.array_join(_collect_sorted(F.lit(True), "text")["text"], "").alias(
            "formatted"
        ),
        _collect_sorted(is_trained, "length").alias("loss_spans"),
        _collect_sorted(
            ~kind.isin("start", "text", "end"), "kind", "uri", "tokens"
        ).alias("attachments"),
        F.sum("tokens").alias("expanded_tokens"),
    )
    is_whole = F.col("run").isNull() & (n_turns == F.col("run_turns"))
    return segments.withColumn("is_whole", is_whole).drop("run", "cut", "run_turns")


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into one ``(role, text)`` per turn, leaving placeholders in the text."""
    turn_pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    turns = F.regexp_extract_all(formatted, F.lit(turn_pattern))
    role_text_pairs = F.transform(turns, lambda turn: F.split(turn, "\n", 2))
    return F.transform(
        role_text_pairs,
        lambda pair: F.struct(
            unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def extract_loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """Return the text covered by ``loss_spans``, unescaped and joined without a separator."""
    span_texts = F.transform(
        spans, lambda span: F.substr(formatted, span["start"] + 1, span["length"])
    )
    return unescape(F.array_join(span_texts, ""))


def compute_round_trip_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted segments back and compute per-conversation digests for round-trip checks.

    ``turns_sha256`` covers each role and text followed by a newline, and ``loss_sha256`` covers all
    text in the loss mask. Single-segment conversations are hashed before the shuffle. Partial
    SHA-256 hashes cannot be merged, so longer ones are concatenated first and must be under 2 GB.
    """
    lines = F.transform(
        parse_turns("formatted"),
        lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit("")),
    )
    text_cols = {
        "said": F.array_join(lines, ""),
        "trained": extract_loss_text("formatted", "loss_spans"),
    }
    parsed = with_columns_evaluated_once(segments, **text_cols).selectExpr(
        *(
            "conv_id",
            "segment",
            "is_whole",
            "n_turns",
            "attachments",
            "expanded_tokens",
        ),
        *("length(trained) AS loss_chars", "length(formatted) AS formatted_chars"),
        *[f"if(is_whole, sha2({name}, 256), {name}) AS {name}" for name in text_cols],
    )

    def aggregate_digest(name: str) -> Column:
        concat_sql = (
            f"array_join(sort_array(collect_list((segment, {name}))).{name}, '')"
        )
        return F.expr(f"if(is_whole, {concat_sql}, sha2({concat_sql}, 256))")

    return (
        parsed.groupBy("conv_id", "is_whole")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            aggregate_digest("said").alias("turns_sha256"),
            F.sum("loss_chars").alias("loss_chars"),
            aggregate_digest("trained").alias("loss_sha256"),
            F.sum("formatted_chars").alias("formatted_chars"),
            F.sum(F.size("attachments")).alias("n_attachments"),
            F.sum("expanded_tokens").alias("expanded_tokens"),
        )
        .drop("is_whole")
    )
