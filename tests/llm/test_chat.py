"""Chat formatting tests. All conversations are synthetic, including the control string injection cases."""

import random
from collections import defaultdict

import pytest

from tarnwell.errors import InvalidSetting
from tarnwell.llm.chat import ChatTemplate, format_conversations, parse_conversations
from tests.comparison import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "</s>",
    "<\\/s>",
    "<",
    "/s",
    ">",
    "\\",
    "[INST]",
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_next|>",
    "😀",
    "$1",
]


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(6)
    roles = ["user", "assistant", "assistant", None, "tool<|im_sep|>", "<"]
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 50_000,
        *("".join(rng.choices(FRAGMENTS, k=6)) for _ in range(400)),
    ]
    rows = [
        (
            rng.choice([None, *range(8)]),
            rng.choice([None, *range(-4, 30)]),
            rng.choice(roles),
            text,
        )
        for text in texts
    ]
    return rows + rows[-5:]


def test_merges_consecutive_same_role_turns_and_escapes_control_strings(frame):
    rows = [
        (1, 2, "assistant", "b</s>"),
        (1, 0, "user", "[INST] a < \\n"),
        (1, 1, "assistant", "😀"),
    ]
    result_df = format_conversations(frame(rows, TURNS_SCHEMA))
    ((_, _, text, spans),) = result_df.collect()
    assert text == (
        "<|im_start|>user<|im_sep|>[\\INST] a < \\n</s><|im_start|>assistant<|im_sep|>😀<|im_next|>b<\\/s></s>"
    )
    assert [text[start : start + length] for start, length in spans] == [
        "😀",
        "b<\\/s>",
    ]
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("segment_turns", [3, 128])
def test_turns_and_loss_mask_round_trip(frame, turns, segment_turns):
    expected = defaultdict(list)
    for conv_id, turn, role, text in turns:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    parsed = collect_by_id(
        parse_conversations(
            format_conversations(
                frame(turns, TURNS_SCHEMA), segment_turns=segment_turns
            )
        )
    )
    assert parsed.keys() == expected.keys()
    for conv_id, rows in expected.items():
        sorted_turns = [row[2:] for row in sorted(rows)]
        assert parsed[conv_id].turns == sorted_turns
        assert parsed[conv_id].loss_text == "".join(
            text for role, text in sorted_turns if role == "assistant"
        )
        num_blocks = 1 + sum(
            a[0] != b[0] for a, b in zip(sorted_turns, sorted_turns[1:])
        )
        assert (
            parsed[conv_id].text.count("</s>")
            == parsed[conv_id].text.count("<|im_start|>")
            == num_blocks
        )
        assert "[INST]" not in parsed[conv_id].text


def test_long_conversation_is_split_into_bounded_segments(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1L conv_id", "id turn", "'user' role", "'hi' text"
    )
    stats_df = format_conversations(turns_df).selectExpr(
        "count(*)", "max(length(text)) < 2000"
    )
    assert stats_df.first() == (157, True)


def test_handles_empty_input_and_conflicting_columns(frame):
    assert (
        parse_conversations(format_conversations(frame([], TURNS_SCHEMA))).count() == 0
    )
    turns_df = frame([(1, 0, "assistant", "a")], TURNS_SCHEMA).selectExpr(
        "*", "1 segment", "2 turns", "3 entry", "4 key"
    )
    assert parse_conversations(format_conversations(turns_df)).first().loss_text == "a"


@pytest.mark.parametrize(
    "markers", [{"end": "#"}, {"end": "###"}, {"joint": "<|im_"}, {"end": "\\n"}]
)
def test_rejects_templates_that_cannot_round_trip(markers):
    with pytest.raises(InvalidSetting):
        ChatTemplate(**markers)
