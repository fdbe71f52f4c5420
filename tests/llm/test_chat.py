"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from gridhaul.llm.chat import (
    CONTROL_TOKENS,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.corpora import with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_applies_chat_template_and_loss_mask(spark):
    turns = [
        (1, 9, "tool", "42"),
        (1, 2, "assistant", "é😀</s>"),
        (1, 0, "system", None),
    ]
    turns.append((1, 1, "user", r"[\INST] [x]"))
    [row] = format_conversations(spark.createDataFrame(turns, TURNS_SCHEMA)).collect()
    assert (
        row.text
        == r"<s>[SYS][/SYS][INST][\\INST] [x][/INST][REPLY]é😀<\/s></s>[ROLE]tool[SAYS]42[/ROLE]"
    )
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [r"é😀<\/s>"]


@pytest.mark.parametrize("max_bytes, task_size", [(8 << 20, 10**6), (2000, 100)])
def test_adversarial_and_edge_case_turns_round_trip(
    spark, rows_per_task, max_bytes, task_size
):
    rows_per_task(task_size)
    rng = random.Random(0)
    fragments = [
        *CONTROL_TOKENS,
        *(token[1:] for token in CONTROL_TOKENS),
        "[",
        "<",
        "\\",
        "[IN",
        "\n",
        "😀",
        "$1",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "[SAYS]odd["]
    turns = [
        (
            rng.choice([7, 7, None, n // 9]),
            rng.choice([None, 3, n]),
            rng.choice(roles),
            text,
        )
        for n, text in enumerate(
            "".join(rng.choices(fragments, k=n % 9)) for n in range(600)
        )
    ]
    turns += [
        *turns[:20],
        (-1, 0, "assistant", None),
        (-2, 0, "assistant", "long </s> " * 300_000),
    ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda t: (t[1] is None, t[1], t[2] or "", t[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    input_df = with_conflicting_columns(
        spark.createDataFrame(turns, TURNS_SCHEMA), "part", "turns"
    )
    parts = format_conversations(input_df, max_bytes).collect()
    full_texts = defaultdict(str)
    loss_texts = defaultdict(list)
    for part in sorted(parts, key=lambda part: part.part):
        full_texts[part.conv_id] += part.text
        loss_texts[part.conv_id] += [
            unescape(part.text[span.start : span.end]) for span in part.loss_spans
        ]
    assert {
        conv_id: list(parse_turns(text)) for conv_id, text in full_texts.items()
    } == expected
    assert loss_texts == {
        key: [text for role, text in conv if role == "assistant"]
        for key, conv in expected.items()
    }
    assert all(
        text.startswith("<s>") and text.count("<s>") == 1
        for text in full_texts.values()
    )
    assert max(len(part.text) for part in parts if part.conv_id == 7) < 1.2 * max_bytes


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
