"""Tests for chat normalization and formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lendwright.llm.chat_layouts import TURNS_TYPE, Layout, Messages, normalize_turns
from lendwright.llm.chat_parts import conversation_digests, collect_turns
from lendwright.llm.chat_template import ChatTemplate, add_chat_digests, format_chats
from tests.llm.corpus import make_df
from tests.support import assert_rows, collect_row_counts

RECORDS_SCHEMA = "id long, record string"
CHATS_SCHEMA = f"id long, turns {TURNS_TYPE}"
TURN_ROWS_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records_df(spark, records):
    return make_df(
        spark,
        [(i, json.dumps(record)) for i, record in enumerate(records)],
        RECORDS_SCHEMA,
    )


def test_normalizes_all_layouts_to_same_turn_schema(spark):
    parts = [{"text": "Q"}, {"image": "x"}, {"text": "?"}]
    cases = [
        ({"prompt": "Q", "completion": "A", "id": {"n": 1}}, "completion", EXCHANGE),
        ({"answer": "A", "question": "Q", "system": None}, "question", EXCHANGE),
        ({"instruction": "Q", "input": "", "output": "A"}, "instruction", EXCHANGE),
        (
            {"system": "S", "instruction": "Q", "context": "C", "response": None},
            "instruction_response",
            [("system", "S"), ("user", "Q\n\nC"), ("assistant", "")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        (
            {"messages": [{"role": "tool", "content": 7}, {"role": None}]},
            "messages",
            [("tool", "7"), ("", "")],
        ),
        (
            {
                "messages": [
                    {"role": "user", "content": parts},
                    {"role": "bot", "content": "A"},
                ]
            },
            "message_parts",
            [("user", "Q?"), ("assistant", "A")],
        ),
        (
            {"contents": [{"role": "model", "parts": parts}]},
            "content_parts",
            [("assistant", "Q?")],
        ),
    ]
    result_df = normalize_turns(make_records_df(spark, [case[0] for case in cases]))
    assert_rows(result_df, [case[1:] for case in cases], "layout", "turns")


def test_fingerprint_depends_only_on_paths_and_selects_custom_layout(spark):
    message = {"who": "human", "said": {"text": "Q"}}
    records = [
        {"log": {"items": [message]}, "n": 1},
        {"n": None, "log": {"items": [message] * 2}},
        message,
    ]
    layout = Layout("log", [Messages("log.items", "who", "said.text")])
    first, second, unmatched = (
        normalize_turns(make_records_df(spark, records), [layout])
        .orderBy("id")
        .collect()
    )
    assert first.fingerprint == second.fingerprint != unmatched.fingerprint
    assert (second.layout, second.turns) == ("log", [("user", "Q")] * 2)
    assert unmatched.fingerprint and (unmatched.layout, unmatched.turns) == (None, None)


def test_handles_malformed_records_and_column_name_collisions(spark):
    rows = [
        (None, record, "mine") for record in (None, "", '{"prompt": ', "[" * 5000, None)
    ]
    chats_df = normalize_turns(make_df(spark, rows, f"{RECORDS_SCHEMA}, turns string"))
    assert chats_df.columns == ["id", "record", "fingerprint", "layout", "turns"]
    assert_rows(
        add_chat_digests(format_chats(chats_df)).drop("record"), [[None] * 11] * 5
    )


def test_parses_large_text_in_full_and_returns_null_for_duplicate_keys(spark):
    large_record = json.dumps({"prompt": "Q" * 21_000_000, "completion": "A"})
    duplicate_key_record = '{"prompt": "Q", "prompt": "R", "completion": "A"}'
    chats_df = normalize_turns(
        make_df(spark, [(1, large_record), (2, duplicate_key_record)], RECORDS_SCHEMA)
    )
    lengths = F.transform("turns.text", lambda text: F.length(text))
    assert_rows(
        chats_df, [("completion", [21_000_000, 1]), (None, None)], "layout", lengths
    )


def test_formats_text_and_computes_loss_mask(spark):
    turns = [("user", "😀: a\\b"), ("assistant", "### x</turn>"), ("a: b", None)]
    chats_df = make_df(
        spark,
        [(1, turns, "mine"), (2, [], "mine")],
        f"{CHATS_SCHEMA}, formatted string",
    )
    text = "### user: 😀: a\\0b</turn>\n### assistant: \\2x\\1</turn>\n### a\\3b: </turn>\n"
    assert_rows(
        format_chats(chats_df).drop("turns"), [(1, text, [(40, 45)]), (2, "", [])]
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "\n", "<|im_end|>")]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(20)
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *(marker[:-1] for marker in markers), *"\\0123\n\r#>: é😀\0"]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def make_turn() -> tuple[str, str]:
        return (
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = [
        [make_turn() for _ in range(count)] for count in [*range(1, 6)] * 60 + [20_000]
    ]
    chats.append([("assistant", "long \\ " * 300_000)])
    records = [
        {"messages": [{"role": r, "content": t} for r, t in turns]} for turns in chats
    ]
    formatted_df = format_chats(
        normalize_turns(make_records_df(spark, records)), template
    )
    digests_df = add_chat_digests(formatted_df.drop("record", "turns"), template)
    rows = digests_df.withColumn("parsed", template.parse(F.col("formatted"))).collect()
    assert len(rows) == len(chats)
    for row in rows:
        turns = chats[row.id]
        turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert row.parsed == turns
        assert row.n_turns == row.formatted.count(template.closing) == len(turns)
        assert row.turns_sha256 == sha256(turns_text.encode()).hexdigest()
        assert row.loss_sha256 == sha256(loss_text.encode()).hexdigest()
        assert (row.loss_chars, row.formatted_chars) == (
            len(loss_text),
            len(row.formatted),
        )


@pytest.mark.parametrize("closing", ["", "##", "<1>", ": "])
def test_rejects_ambiguous_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)


def test_collects_turns_in_order(spark):
    rows = [
        (1, None, "z", "last"),
        (1, 2, "b", None),
        (1, 2, None, "x"),
        (1, 0, "user", "Q"),
    ]
    rows += [(None, 0, "user", "Q")] * 2
    chats_df = collect_turns(make_df(spark, rows, TURN_ROWS_SCHEMA))
    expected_turns = [("user", "Q"), ("", "x"), ("b", ""), ("z", "last")]
    assert_rows(
        chats_df, [(1, None, expected_turns), (None, None, [("user", "Q")] * 2)]
    )


def make_skewed_conversations() -> list[tuple]:
    rng = random.Random(21)
    texts = [None, "", "é😀", "\\### a: </turn>\n", "word " * 30]
    roles = ["user", "assistant", None]
    rows = [
        (conv_id, rng.choice([None, 5, i]), rng.choice(roles), rng.choice(texts))
        for conv_id, count in ((1, 300), (None, 200), (2, 3))
        for i in range(count)
    ]
    return [*rows, *[(3, 0, "assistant", "again")] * 200, (4, 0, "user", "x" * 9000)]


def test_splits_long_conversations_into_bounded_parts_without_data_loss(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_skewed_conversations()
    turns_df = make_df(
        spark,
        [(*row, "mine", 1) for row in rows],
        f"{TURN_ROWS_SCHEMA}, part string, size int",
    )
    parts = collect_turns(turns_df, part_bytes=2000).orderBy("part").collect()
    assert [row.conv_id for row in parts if row.part is None] == [2]
    assert (
        max(sum(64 + len(turn.text) for turn in row.turns[:-1]) for row in parts)
        <= 2000
    )
    for conv_id in (1, 2, 3, 4, None):
        input_turns = [
            (n is None, n or 0, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        actual_turns = [
            turn for row in parts if row.conv_id == conv_id for turn in row.turns
        ]
        assert actual_turns == [turn[2:] for turn in sorted(input_turns)]
    assert_rows(collect_turns(turns_df.repartition(5), part_bytes=2000), parts)


def test_digests_match_for_split_and_unsplit_conversations(spark):
    turns_df = make_df(spark, make_skewed_conversations(), TURN_ROWS_SCHEMA)
    split_df = conversation_digests(
        format_chats(collect_turns(turns_df, part_bytes=2000))
    )
    unsplit_df = add_chat_digests(format_chats(collect_turns(turns_df)))
    assert collect_row_counts(split_df) == collect_row_counts(
        unsplit_df, *split_df.columns
    )


def test_part_with_null_text_produces_null_digests(spark):
    parts = [(1, 0, EXCHANGE), (1, 1, None)]
    chats_df = format_chats(
        make_df(spark, parts, f"conv_id long, part long, turns {TURNS_TYPE}")
    )
    assert_rows(conversation_digests(chats_df), [(1, *[None] * 5)])


def test_handles_empty_input(spark):
    assert (
        add_chat_digests(
            format_chats(normalize_turns(make_df(spark, [], RECORDS_SCHEMA)))
        ).collect()
        == []
    )
    assert conversation_digests(
        format_chats(collect_turns(make_df(spark, [], TURN_ROWS_SCHEMA)))
    ).isEmpty()
