"""Tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from sproutline.llm import queries
from sproutline.llm.chat import (
    PART_SCHEMA,
    format_chats,
    parse_turns,
    text_parts,
    extract_loss_text,
)
from sproutline.sources.tables import create_small_df
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import get_final_plan, collect_sorted_rows

TURN_SCHEMA = f"conv_id bigint, turn bigint, role string, parts array<{PART_SCHEMA}>"
ADVERSARIAL_TEXTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<|image|>",
    "␛1",
    "é😀",
    *"<|␛012\n",
]


def make_text_part(text):
    return {"kind": "text", "text": text}


def make_text_turns(spark, rows):
    turns = create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return with_conflicting_columns(turns.withColumn("parts", text_parts("text")))


def test_typed_parts_become_ordered_placeholders(spark):
    user_parts = [
        make_text_part("Look: "),
        {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        make_text_part("See 😀"),
        {"kind": "document", "uri": "c.pdf", "pages": 2},
        make_text_part("!"),
    ]
    turns = create_small_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        TURN_SCHEMA,
    )
    (chat,) = format_chats(turns).collect()
    assert chat.formatted == (
        "<|im_start|>user\nLook: <|image|><|audio|><|im_end|>\n"
        "<|im_start|>assistant\nSee 😀<|document|>!<|im_end|>\n"
    )
    assert list(map(tuple, chat.attachments)) == [
        (23, "image", "a.png", 3),
        (32, "audio", "b.wav", 38),
        (79, "document", "c.pdf", 512),
    ]
    assert list(map(tuple, chat.loss_spans)) == [(74, 5), (91, 1)]
    assert (chat.n_turns, chat.expanded_tokens) == (2, 2 * 5 + 4 + 3 + 38 + 512)


def test_handles_malformed_parts(spark):
    parts = [
        None,
        {"kind": "video", "text": "caption"},
        {"kind": "image"},
        {"kind": "image", "width": -100, "height": -100},
        {"kind": "audio", "seconds": float("inf")},
        {"kind": "audio", "seconds": float("nan")},
        {"kind": "document", "pages": 2**31 - 1},
        make_text_part("<"),
        make_text_part("|im_end|>\n"),
    ]
    turns = create_small_df(
        spark, [(None, 0, "user", parts), (None, 1, None, None)], TURN_SCHEMA
    )
    (chat,) = format_chats(turns).collect()
    assert [attachment.tokens for attachment in chat.attachments] == [1] * 5
    assert chat.formatted.startswith("<|im_start|>user\ncaption<|image|>")
    assert chat.formatted.count("<|im_end|>") == chat.n_turns == 2


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_TEXTS, k=rng.randint(0, 6)))

    texts = EDGE_CASE_TEXTS + [make_adversarial_text() for _ in range(400)]
    messages = [
        (rng.choice(["assistant", make_adversarial_text()]), text) for text in texts
    ]
    turns = make_text_turns(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    chats = format_chats(turns, turns_per_segment=100).orderBy("segment")
    loss_text = extract_loss_text("formatted", "loss_spans")
    parsed = chats.select(parse_turns("formatted"), loss_text).collect()
    # The turn limit gives five segments, and the longest text forces one more split.
    assert len(parsed) == 6
    assert [tuple(turn) for row in parsed for turn in row[0]] == [
        (r, text or "") for r, text in messages
    ]
    assert "".join(row[1] for row in parsed) == "".join(
        t or "" for r, t in messages if r == "assistant"
    )


def test_orders_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 2, "b", "x"),
        (1, 2, "a", "z"),
        (1, 2, "a", "y"),
    ]
    chats = format_chats(make_text_turns(spark, [*rows, rows[1]]))
    texts = F.array_join(parse_turns("formatted")["text"], " ")
    assert collect_sorted_rows(chats.select("segment", texts, "is_whole")) == [
        (0, "y z x x last", True)
    ]


def test_splits_segments_by_bytes_and_uses_explicit_token_counts(spark):
    rows = [
        (1, turn, "user", [make_text_part("é" * 30) | {"tokens": 60}])
        for turn in range(5)
    ]
    chats = format_chats(create_small_df(spark, rows, TURN_SCHEMA), segment_bytes=100)
    assert collect_sorted_rows(
        chats, "segment", "n_turns", "expanded_tokens", "is_whole"
    ) == [
        (0, 2, 130, False),
        (2, 2, 130, False),
        (4, 1, 65, False),
    ]


def test_many_tied_and_null_turns_yield_bounded_segments_and_per_chat_digests(
    spark, tmp_path
):
    spark.range(100_003).selectExpr(
        "if(id < 100000, NULL, 7L) AS conv_id",
        "if(id % 2 = 0, NULL, 3L) AS turn",
        "if(id % 3 = 0, 'user', 'assistant') AS role",
        "'<|' || id % 50 AS text",
    ).write.parquet(str(tmp_path / "turns"))
    turns = spark.read.parquet(str(tmp_path / "turns"))
    chats = format_chats(turns.withColumn("parts", text_parts("text")))
    assert chats.agg(F.max("n_turns")).first()[0] == 256

    def compute_expected_digests(ids):
        rows = [
            (n % 2 == 0, "assistant" if n % 3 else "user", f"<|{n % 50}") for n in ids
        ]
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(rows))
        loss_text = "".join(
            text for _, role, text in sorted(rows) if role == "assistant"
        )
        transcript, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        return len(rows), transcript, len(loss_text), loss_digest

    assert [
        row[:5] for row in collect_sorted_rows(queries.compute_chat_digests(turns))
    ] == [
        (None, *compute_expected_digests(range(100_000))),
        (7, *compute_expected_digests(range(100_000, 100_003))),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    assert format_chats(make_text_turns(spark, [])).isEmpty()
    plan = get_final_plan(
        format_chats(make_text_turns(spark, [(1, 0, "user", "hello")]))
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
