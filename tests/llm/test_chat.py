"""Tests for chat formatting. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, size

from shoptally.llm.chat import (
    CHATML,
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_masked_texts,
    parse_turns,
)
from shoptally.llm.queries import conversation_digests
from tests.llm.support import create_dataframe, generate_text, to_multiset

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_applies_minimal_escaping_to_control_strings(spark):
    texts = [r"a \ b <c>", "x</s>[INST]", r"<\/s> </s>"]
    turns_df = create_dataframe(
        spark,
        [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)],
        TURNS_SCHEMA,
    )
    rows = format_conversations(turns_df).orderBy("conv_id").collect()
    expected_bodies = [r"a \ b <c>", r"x<\/s>[\INST]", r"<\\/s> <\/s>"]
    assert [row.formatted for row in rows] == [
        f"<|turn|>assistant<|text|>{body}</s>" for body in expected_bodies
    ]
    assert [row.loss_mask for row in rows] == [
        [(25, len(body))] for body in expected_bodies
    ]
    assert [row.escaped_turns for row in rows] == [0, 1, 1]


@pytest.mark.parametrize("template", [DEFAULT_TEMPLATE, CHATML])
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        part
        for control in template.controls
        for part in (control, control[0], control[1:], control[:-1])
    ]

    def generate_adversarial_text(*extra_fragments):
        return "".join(
            rng.choices(
                [*fragments, "\\", "\\\\", "$0", "é😀", *extra_fragments],
                k=rng.randint(0, 9),
            )
        )

    def generate_conversation():
        return [
            (
                rng.choice(["user", "assistant", generate_adversarial_text()]),
                generate_adversarial_text("\n", " "),
            )
            for _ in range(4)
        ]

    conversations = [generate_conversation() for _ in range(200)]
    turns = [
        (conv_id, turn, *values)
        for conv_id, chat in enumerate(conversations)
        for turn, values in enumerate(chat)
    ]
    formatted_col = col("formatted")
    parsed_df = format_conversations(
        create_dataframe(spark, turns, TURNS_SCHEMA), template
    ).select(
        "conv_id",
        "round_trip",
        parse_turns(formatted_col, template),
        extract_masked_texts(formatted_col, col("loss_mask"), template),
    )
    assert sorted(parsed_df.collect()) == [
        (conv_id, True, chat, [text for role, text in chat if role == "assistant"])
        for conv_id, chat in enumerate(conversations)
    ]


def test_conversation_digests_handles_edge_cases_without_python_udfs(spark):
    long_text = generate_text(1, 40_000) + "😀<[" * 5000
    sorted_turns_by_conv = {
        1: [
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (1, None, None),
            (None, "user", "last"),
        ],
        2: [
            (0, "assistant", long_text),
            (1, "assistant", ""),
            (2, "assistant", long_text),
        ],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn, "clash", "clash")
        for conv_id, turns in sorted_turns_by_conv.items()
        for turn in reversed(turns)
    ]
    result_df = conversation_digests(
        create_dataframe(spark, rows, f"{TURNS_SCHEMA}, formatted string, start string")
    )

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )

    assert to_multiset(result_df.select(result_df.columns[:5])) == to_multiset(
        build_expected_row(*item) for item in sorted_turns_by_conv.items()
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and plan.count("Exchange") == 1


def test_splits_long_conversations_into_parts(spark):
    turns_df = create_dataframe(
        spark, [(1, turn, "user", "hi") for turn in range(5)], TURNS_SCHEMA
    )
    parts_df = format_conversations(turns_df, turns_per_part=2)
    assert to_multiset(
        parts_df.select("part", size(parse_turns(col("formatted"))))
    ) == to_multiset([(0, 2), (1, 2), (2, 1)])
    assert format_conversations(turns_df.limit(0)).isEmpty()


def test_parse_turns_returns_null_for_malformed_text(spark):
    valid_text = "<|turn|>user<|text|>hi</s>"
    malformed_df = create_dataframe(
        spark,
        [
            (valid_text + "x",),
            ("x" + valid_text,),
            (valid_text.replace("hi", "[INST]"),),
            (valid_text[:-1],),
        ],
        "text string",
    )
    assert to_multiset(malformed_df.select(parse_turns(col("text")))) == {(None,): 4}


def test_control_strings_must_be_escapable():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(turn_end="#")
