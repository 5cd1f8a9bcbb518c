"""Tests that each reply produces one training example and conversations round-trip exactly.

All chat turns are synthetic.
"""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tests.support.rows import assert_same_rows, create_df, collect_sorted_rows
from transitloom.llm.chat import ChatTemplate, audit_examples, build_prefix_examples
from transitloom.llm.queries import read_table

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SHORT_TEMPLATE = ChatTemplate("<o>", "<m>", "<c>", reserved=("</s>",))
DIALOGUE = [
    (1, 0, "user", "hi"),
    (1, 1, "assistant", "a<c>"),
    (1, 5, "user", "so"),
    (1, 6, "assistant", "🚏"),
    (1, 7, "user", "bye"),
]


def compute_expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is None, turn or 0, role or "", text or "")
            )
    for conv_id, turns in conversations.items():
        turns = [turn[2:] for turn in sorted(turns)]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        full_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def collect_audit_rows(turns_df, **options):
    audit_df = audit_examples(
        build_prefix_examples(turns_df, keep_unanswered=True, **options)
    )
    return [row[:5] for row in audit_df.collect()]


def test_builds_one_example_per_reply_with_full_history(spark):
    first_text = "<o>user<m>hi<c><o>assistant<m>a<\\c><c>"
    second_text = f"{first_text}<o>user<m>so<c><o>assistant<m>🚏<c>"
    examples_df = build_prefix_examples(
        create_df(spark, DIALOGUE, SCHEMA), SHORT_TEMPLATE
    )
    assert collect_sorted_rows(examples_df) == [
        (1, 2, 0, first_text, 30, 35, False),
        (1, 4, 0, second_text, 68, 69, False),
    ]


def test_loss_span_can_include_closing_marker_and_is_in_last_segment(spark):
    turns_df = create_df(spark, DIALOGUE, SCHEMA)
    examples = build_prefix_examples(
        turns_df, SHORT_TEMPLATE, train_on_closing=True, segment_turns=3
    ).collect()
    loss_spans = [
        (*row[1:3], row.text[row.loss_start : row.loss_end]) for row in examples
    ]
    assert sorted(loss_spans) == [(2, 0, "a<\\c><c>"), (4, 0, ""), (4, 1, "🚏<c>")]


def test_escaping_covers_all_control_strings_and_is_reversible(spark):
    template, rng = ChatTemplate(), random.Random(1)
    parts = [*template.controls, "\\", "<", "[", "|", "s>", "\n", "$0", "🚏", "<|im_"]
    texts = [("".join(rng.choices(parts, k=6)),) for _ in range(500)]
    escaped_col = template.escape(col("text"))
    df = create_df(spark, texts, "text string")
    round_trip_df = df.select("text", escaped_col, template.unescape(escaped_col))
    for text, escaped_text, unescaped_text in round_trip_df.collect():
        assert unescaped_text == text
        assert not any(control in escaped_text for control in template.controls)
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(closing="\n")


@pytest.mark.parametrize("segment_turns", [4, 256])
def test_edge_case_conversations_round_trip(spark, segment_turns):
    rows = [
        *DIALOGUE,
        *[(2, 0, "assistant", "twice")] * 2,
        (2, None, "user", "no number"),
        (2, 0, None, None),
        (2, -3, "<|im_sep|>\n", "</s>[INST] ok [/INST]\\"),
        (3, 0, "user", "never answered"),
        (4, 0, "assistant", None),
        (5, 0, "assistant", "long\n" * 200_000),
        (None, 0, "user", "nobody's"),
        *((6, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(600)),
    ]
    turns_df = create_df(spark, rows, SCHEMA).withColumns(
        {"end": lit(0), "segment": lit("")}
    )
    assert_same_rows(
        collect_audit_rows(turns_df, segment_turns=segment_turns),
        list(compute_expected_digests(rows)),
    )


def test_empty_input_produces_no_examples(spark):
    assert collect_audit_rows(create_df(spark, [], SCHEMA)) == []


def test_sample_conversations_round_trip(spark, sample):
    turns_df = read_table(spark, sample, "conversations")
    assert_same_rows(
        collect_audit_rows(turns_df), list(compute_expected_digests(turns_df.collect()))
    )
