"""Tests that formatted conversations round-trip losslessly. All turns defined here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows, sample_dir
from varve.llm import chat
from varve.llm.queries import compute_conversation_digests

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>"
FRAGMENTS = [
    *("<", "[", "\\", "|", "/", "s>", "INST]", "\n", "$1", "😀", "a"),
    *(chat.BEGIN, chat.ROLE, chat.CONTENT, chat.END, "[/INST]", "<|image|>"),
]


def expected_digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash)
        )
    return digests


def assert_round_trip(spark, rows) -> None:
    result = compute_conversation_digests(
        with_conflicting_columns(table(spark, "conversations", rows))
    )
    assert "Python" not in get_physical_plan(result)
    assert {row[:5] for row in collect_sorted_rows(result)} == set(
        expected_digests(rows)
    )


def test_sample_conversations_round_trip(spark):
    rows = read_rows(sample_dir("sf0.01"), "conversations")
    assert_round_trip(spark, [tuple(row.values()) for row in rows])


def test_special_tokens_in_texts_and_roles_round_trip(spark):
    rng = random.Random(0)

    def generate_adversarial_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))

    rows = [
        (
            n // 3,
            n,
            rng.choice(["assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(3000)
    ]
    assert_round_trip(spark, rows)


def test_edge_case_rows_round_trip(spark):
    rows = [(1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(2, 0, "user", "twice")] * 2 + [
        (2, 0, "user", "a tie"),
        (2, None, None, "last"),
    ]
    rows += [
        (None, 0, "assistant", "no id"),
        (3, 0, "assistant", "<" + "\\" * 500_000 + "/s>"),
    ]
    assert_round_trip(spark, rows)


def test_large_conversation_round_trips(spark):
    roles = ("user", "assistant")
    assert_round_trip(
        spark, [(1, n, roles[n % 2], f"é {n} " * 40) for n in range(-9, 20_000)]
    )


def test_parts_become_ordered_placeholders_with_uris_and_token_counts(spark):
    def make_part(part_type, **fields):
        return {"type": part_type, **fields}

    question = [
        make_part("image", uri="a.png", width=57, height=28),
        make_part("text", text="<"),
        make_part(None, text="|audio|>"),
        make_part("audio", uri="b.wav", seconds=1.5),
    ]
    answer = [
        make_part("document", uri="c.pdf"),
        make_part("text", text="Sée <|image|>"),
        None,
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "user", None)]
    row = chat.format_conversations(make_df(spark, TURNS_SCHEMA, rows)).first()
    assert row.formatted == (
        "<s><|role|>user<|content|><|image|>\n<\n|audio|>\n<|audio|></s>"
        "<|role|>assistant<|content|><|document|>\nSée <\\|image|>\n</s>"
        "<|role|>user<|content|></s>"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 1024),
    ]
    assert [item[:3] for item in row.attachments] == expected
    assert all(
        row.formatted.startswith(f"<|{item.type}|>", item.start)
        for item in row.attachments
    )
    loss_texts = [
        row.formatted[span.start : span.start + span.length] for span in row.loss_spans
    ]
    assert loss_texts == ["Sée <\\|image|>", ""]
    assert row.expanded_tokens == (3 + 38 + 1024) + (1 + 2 + 4) + (1 + 3 * 3)


def test_splits_long_conversation_into_segments(spark):
    turns = spark.range(10).select(
        F.lit(1).alias("conv_id"),
        F.col("id").alias("turn"),
        F.lit("user").alias("role"),
        chat.make_text_parts(F.col("id").cast("string")).alias("parts"),
    )
    segments = chat.format_conversations(turns, segment_turns=4)
    texts = segments.select("segment", chat.parse_turns(F.col("formatted"))["text"])
    assert collect_sorted_rows(texts) == [
        (0, list("0123")),
        (1, list("4567")),
        (2, list("89")),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert compute_conversation_digests(table(spark, "conversations", [])).isEmpty()
