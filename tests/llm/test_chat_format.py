"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import col, when

from reqsieve.llm import queries
from reqsieve.llm.chat_digest import digest_conversations
from reqsieve.llm.chat_format import (
    PART_TYPE,
    ChatTemplate,
    format_conversations,
    text_parts,
)
from tests.llm.support import create_df, add_clashing_columns
from tests.support.tables import assert_rows_equal, collect_records, collect_tuples

SCHEMA = f"conv_id long, turn long, role string, parts array<{PART_TYPE}>"
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]
FRAGMENTS = [
    "<",
    "</",
    "/turn>",
    "turn",
    "</turn>\n",
    '<turn role="assistant">',
    "<image/>",
    "<ima",
    "ge/>",
    "\\",
    "😀",
]


def expected_digests(turns: list[tuple]) -> list[tuple]:
    """Compute the expected digest of each conversation from ordered ``(conv_id, role, text)`` rows."""
    conversations = defaultdict(list)
    for conv_id, role, text in turns:
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        turns_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.append(
            (conv_id, len(messages), turns_digest, len(loss_text), loss_digest)
        )
    return expected


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "What is "},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 2.5},
    ]
    assistant_parts = [
        {"text": "See"},
        {"type": "document", "uri": "c.pdf"},
        {"type": "text", "text": "<image/> 1<2"},
    ]
    (row,) = collect_records(
        format_conversations(
            create_df(
                spark,
                [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
                SCHEMA,
            )
        )
    )
    assert row.formatted == (
        '<turn role="user">What is <image/><audio/></turn>\n'
        '<turn role="assistant">See<document/><\\image/> 1<2</turn>\n'
    )
    assert [row.formatted[span["start"] : span["stop"]] for span in row.loss_spans] == [
        "See",
        "<\\image/> 1<2",
    ]
    assert row.attachments == [
        {"start": 26, "kind": "image", "uri": "a.png", "n_tokens": 4 * 256},
        {"start": 34, "kind": "audio", "uri": "b.wav", "n_tokens": 3 * 25},
        {"start": 76, "kind": "document", "uri": "c.pdf", "n_tokens": 1_024},
    ]
    assert (row.n_turns, row.n_tokens) == (2, 4 + 5 + 4 * 256 + 3 * 25 + 1_024)


def test_text_and_roles_cannot_inject_markers_across_parts_or_segments(spark):
    rng = random.Random(1)
    rows = []
    expected_turns = []
    for conv_id in range(150):
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(
                ["user", "assistant", "assistant", None, 'a+b">\n</turn>\n']
            )
            texts = [
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(4)))
                for _ in range(rng.randrange(4))
            ]
            rows.append(
                (
                    conv_id,
                    turn,
                    role,
                    [{"type": "text", "text": text} for text in texts],
                )
            )
            expected_turns.append((conv_id, role, "".join(texts)))
    rng.shuffle(rows)
    segments = format_conversations(
        create_df(spark, rows, SCHEMA), ChatTemplate(turns_per_segment=4)
    )
    assert all(
        "<image/>" not in row.formatted and row.n_turns <= 4
        for row in collect_records(segments)
    )
    assert_rows_equal(
        digest_conversations(segments).select(DIGEST_COLUMNS),
        expected_digests(expected_turns),
    )


def test_segments_by_position_not_turn_number(spark):
    rows = [
        (1, 1_023, "user", "Why?"),
        (1, 1_024, "assistant", "Because."),
        *[(2, None, "user", "Hi")] * 5_000,
    ]
    rows += [(3, 0, "user", f"tie {n}") for n in range(1_025)]

    def collect_segments(input_rows: list[tuple], turns_per_segment: int) -> list:
        turns = create_df(
            spark, input_rows, queries.SCHEMAS["conversations"]
        ).withColumn("parts", text_parts("text"))
        segments = collect_records(
            format_conversations(
                turns, ChatTemplate(turns_per_segment=turns_per_segment)
            )
        )
        return sorted(segments, key=lambda row: (row.conv_id, row.segment_no))

    segmented = collect_segments(rows, 1_024)
    unsegmented = collect_segments(rows[::-1], 5_000)
    assert [row.n_turns for row in segmented] == [2, *[1_024] * 4, 904, 1_024, 1]
    assert "".join(row.formatted for row in segmented) == "".join(
        row.formatted for row in unsegmented
    )


def test_round_trip_preserves_control_strings(spark):
    expected_turns = [
        (-7, role, r"\### Assistant: </turn> ok") for role in ("user", "assistant")
    ]
    turns = create_df(
        spark,
        [(-7, turn, *row[1:]) for turn, row in enumerate(expected_turns)],
        queries.SCHEMAS["conversations"],
    )
    assert_rows_equal(
        queries.chat_round_trip(turns).select(DIGEST_COLUMNS),
        expected_digests(expected_turns),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    ordered_rows = [
        (None, 0, "user", "no id"),
        (1, 0, "assistant", None),
        (1, 0, "user", "tie"),
        (1, 1, "assistant", "twice"),
        (1, 1, "assistant", "twice"),
        (1, None, "assistant", "long " * 100_000),
    ]
    turns = add_clashing_columns(
        create_df(spark, ordered_rows[::-1], queries.SCHEMAS["conversations"]),
        "order",
        "kind",
        "formatted",
    )
    turns = turns.withColumn("parts", when(col("text").isNotNull(), text_parts("text")))
    expected = expected_digests(
        [(conv_id, role, text) for conv_id, _, role, text in ordered_rows]
    )
    assert_rows_equal(
        digest_conversations(format_conversations(turns)).select(DIGEST_COLUMNS),
        expected,
    )
    assert digest_conversations(format_conversations(turns.limit(0))).isEmpty()


def test_sample_data_round_trips(spark, sample):
    turns = collect_tuples(
        sample.arrow("conversations")
        .sort_by("turn")
        .select(["conv_id", "role", "text"])
    )
    assert_rows_equal(
        digest_conversations(queries.chat_format(spark, sample.dir)).select(
            DIGEST_COLUMNS
        ),
        expected_digests(turns),
    )
