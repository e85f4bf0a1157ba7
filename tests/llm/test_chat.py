"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from dishworth.llm import chat
from dishworth.llm.chat import format_turns, parse_and_summarize
from dishworth.llm.chat_template import INSTRUCTION_TEMPLATE
from dishworth.llm.tables import SCHEMAS, read_table
from dishworth.operators.batches import create_local_dataframe
from tests.llm import corpus
from tests.support import assert_same_rows, read_input_rows, collect_rows, drop_columns


def _create_conversations_df(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["conversations"])


def _get_turns(rows) -> dict[int, list[tuple[str, str]]]:
    turns = defaultdict(list)
    sortable_rows = [
        (turn is None, turn or 0, role or "", text or "", conv_id)
        for conv_id, turn, role, text in rows
    ]
    for *_, role, text, conv_id in sorted(sortable_rows, key=lambda row: row[:4]):
        turns[conv_id].append((role, text))
    return turns


def _collect_texts(formatted_df) -> dict[int, str]:
    texts = defaultdict(str)
    for row in sorted(collect_rows(formatted_df), key=lambda row: row["position"]):
        texts[row["conv_id"]] += "".join(segment["text"] for segment in row["segments"])
    return texts


def _assert_round_trip(formatted_df, rows):
    texts = _collect_texts(formatted_df)
    turns = _get_turns(rows)
    assert {
        conv_id: list(INSTRUCTION_TEMPLATE.parse(text))
        for conv_id, text in texts.items()
    } == turns

    def build_expected_summary(conv_id):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns[conv_id])
        loss_text = "".join(
            text for role, text in turns[conv_id] if role == "assistant"
        )
        return {
            "conv_id": conv_id,
            "n_turns": len(turns[conv_id]),
            "turns_sha256": hashlib.sha256(transcript.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": hashlib.sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(texts[conv_id]),
        }

    summaries = drop_columns(
        parse_and_summarize(formatted_df), "n_problems", "is_complete"
    )
    assert_same_rows(summaries, map(build_expected_summary, turns))


def test_sample_conversations_round_trip(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_input_rows(sample_dir, "conversations")]
    _assert_round_trip(
        format_turns(read_table(spark, sample_dir, "conversations")), rows
    )


def test_applies_control_tokens_escaping_and_loss_mask(spark):
    turns = _create_conversations_df(
        spark, [(1, 0, "user", "</s>[INST] a\\b"), (1, 1, "assistant", "Hi")]
    )
    assert (
        _collect_texts(format_turns(turns))[1]
        == r"<s>[INST]<\/s>[\INST] a\\b[/INST][ANS]Hi</s>"
    )
    for loss_on_closing in (False, True):
        template = replace(INSTRUCTION_TEMPLATE, learns_closing=loss_on_closing)
        user_turn, assistant_turn = (
            format_turns(turns, template).orderBy("position").collect()
        )
        assert not any(segment.loss for segment in user_turn.segments)
        assert assistant_turn.segments == [
            ("[ANS]", False),
            ("Hi", True),
            ("</s>", loss_on_closing),
        ]


@pytest.mark.parametrize("stretch_turns", [2, 1024])
def test_state_machine_flags_invalid_turns_and_continues(
    spark, monkeypatch, stretch_turns
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", stretch_turns)
    cases = {
        "system user assistant tool assistant": ([], True),
        "user assistant user": ([], False),
        "assistant user user assistant": (
            [(0, "out_of_order"), (2, "out_of_order")],
            True,
        ),
        "user system narrator": ([(1, "out_of_order"), (2, "unknown_role")], False),
    }
    rows = [
        (n, *turn, "…")
        for n, roles in enumerate(cases)
        for turn in enumerate(roles.split())
    ]
    result = (
        format_turns(_create_conversations_df(spark, rows))
        .orderBy("position")
        .collect()
    )
    for conv_id, expected in enumerate(cases.values()):
        conv_turns = [turn for turn in result if turn.conv_id == conv_id]
        problems = [
            (turn.position, turn.problem) for turn in conv_turns if turn.problem
        ]
        assert (problems, any(turn.completes for turn in conv_turns)) == expected


def test_edge_case_rows_and_adversarial_texts_round_trip(spark):
    rng = random.Random(1)
    fragments = [*INSTRUCTION_TEMPLATE.controls, *"\\[]<>/s$0\n😀", "INST"]
    roles = ["user", "assistant", "system", "[SAYS]", "", None]
    rows = [
        (
            rng.choice([None, *range(-3, 30)]),
            rng.choice([None, -2000, -1, 0, 1, 2, 5000]),
            rng.choice(roles),
            rng.choice([None, "".join(rng.choices(fragments, k=rng.randrange(9)))]),
        )
        for _ in range(400)
    ]
    rows += [*rows[:20], (40, 0, "assistant", "long </s> \\ " * 100_000)]
    conversations = corpus.with_clashing_columns(_create_conversations_df(spark, rows))
    _assert_round_trip(format_turns(conversations), rows)


def test_skewed_conversation_is_split_across_partitions(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(chat, "STRETCH_TURNS", 16)
    rows = [
        (max(n - 600, 0), n, ("user", "assistant")[n % 2], f"turn {n}")
        for n in range(700)
    ]
    formatted_df = format_turns(_create_conversations_df(spark, rows))
    hot_key_turns = (
        formatted_df.withColumn("task", spark_partition_id())
        .filter("conv_id = 0")
        .collect()
    )
    assert len({turn.task for turn in hot_key_turns}) > 1 and not any(
        turn.problem for turn in hot_key_turns
    )
    _assert_round_trip(formatted_df.repartition(5), rows)


def test_empty_input_returns_no_conversations(spark):
    assert (
        parse_and_summarize(format_turns(_create_conversations_df(spark, []))).collect()
        == []
    )


@pytest.mark.parametrize("control", ["<<s>", "s>x", "#", "a\\b"])
def test_rejects_control_tokens_that_allow_injection(control):
    with pytest.raises(ValueError, match="control"):
        replace(
            INSTRUCTION_TEMPLATE, controls=(*INSTRUCTION_TEMPLATE.controls, control)
        )
