"""Tests for expanding conversations into training examples. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from seatledger.llm.chat import ChatTemplate, expand_replies, summarize_examples
from seatledger.llm.queries import chat_round_trip, read_table
from seatledger.operators.relational import create_local_table
from tests.llm.corpus import read_parquet_rows
from tests.rows import collect_by_key


def turns(spark, rows):
    return create_local_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)


def compute_conversation_digests(messages: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in messages if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    return (
        len(messages),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def round_trip(turns_df, **options) -> dict:
    examples_df = expand_replies(
        turns_df, train_turn_end=False, keep_unanswered=True, **options
    )
    return collect_by_key(
        summarize_examples(examples_df),
        "conv_id",
        "n_turns turns_sha256 loss_chars loss_sha256",
    )


def test_each_reply_becomes_an_example_with_loss_on_that_reply_only(spark):
    messages = [
        ("user", "hi"),
        ("assistant", "🙂"),
        ("user", "</s>"),
        ("assistant", "no"),
        ("user", "bye"),
    ]
    examples = collect_by_key(
        expand_replies(
            turns(spark, [(7, i, *turn) for i, turn in enumerate(messages)])
        ),
        "example",
        "text loss_start loss_end is_whole",
    )
    first_text = "<s>user<|says|>hi</s><s>assistant<|says|>🙂</s>"
    assert {
        i: (text, text[start:end], is_whole)
        for i, (text, start, end, is_whole) in examples.items()
    } == {
        0: (first_text, "🙂</s>", False),
        1: (
            first_text + "<s>user<|says|><\\/s></s><s>assistant<|says|>no</s>",
            "no</s>",
            False,
        ),
    }


def test_round_trip_preserves_control_strings_in_texts_and_roles(spark):
    rng = random.Random(3)
    fragments = [
        *ChatTemplate().controls,
        "\\",
        "<",
        "/s>",
        "<\\/s>",
        "\n",
        "\r",
        "🙂",
        "$1",
        "a",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(rng.randint(1, 6))
        ]
        for conv_id in range(200)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, messages in conversations.items()
        for i, turn in enumerate(messages)
    ]
    assert round_trip(turns(spark, rows)) == {
        conv_id: compute_conversation_digests(messages)
        for conv_id, messages in conversations.items()
    }


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "word " * 600_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    rows += [(1, 2, "assistant", long_text)] * 2 + [(None, 0, "assistant", "nobody's")]
    messages = [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("assistant", long_text),
        ("assistant", long_text),
        ("user", "last"),
    ]
    assert round_trip(
        turns(spark, rows).selectExpr("*", "1 AS example", "2 AS is_whole")
    ) == {1: compute_conversation_digests(messages)}


def test_long_conversation_is_expanded_across_multiple_tasks(spark, many_partitions):
    messages = [("assistant" if i % 2 else "user", f"line {i}") for i in range(301)]
    turns_df = turns(spark, [(1, i, *turn) for i, turn in enumerate(messages)])
    assert round_trip(turns_df, turns_per_task=20) == {
        1: compute_conversation_digests(messages)
    }
    examples_df = expand_replies(turns_df, turns_per_task=20).selectExpr(
        "example", "spark_partition_id() AS task"
    )
    task_by_example = collect_by_key(examples_df, "example", "task")
    assert (
        sorted(task_by_example) == list(range(150))
        and len(set(task_by_example.values())) > 4
    )


def test_summary_ignores_row_order_and_detects_missing_or_duplicate_examples(spark):
    messages = [("assistant" if i % 2 else "user", f"line {i}") for i in range(8)]
    turns_df = turns(
        spark,
        [(conv_id, i, *turn) for conv_id in (1, 2) for i, turn in enumerate(messages)],
    )
    examples_df = expand_replies(turns_df, train_turn_end=False)

    def get_matching_ids(df) -> set[int]:
        summaries = collect_by_key(
            summarize_examples(df),
            "conv_id",
            "n_turns turns_sha256 loss_chars loss_sha256",
        )
        return {
            conv_id
            for conv_id, summary in summaries.items()
            if summary[-1] == compute_conversation_digests(messages)[-1]
        }

    assert get_matching_ids(examples_df.orderBy("example", "conv_id")) == {1, 2}
    assert get_matching_ids(
        examples_df.orderBy("conv_id", "example", ascending=False)
    ) == {1, 2}
    assert get_matching_ids(examples_df.filter("conv_id = 1 OR example <> 2")) == {1}
    assert get_matching_ids(
        examples_df.union(examples_df.filter("conv_id = 1 AND example = 1"))
    ) == {2}


def test_input_without_replies_produces_no_examples(spark):
    assert expand_replies(turns(spark, [(1, 0, "user", "anyone?")])).count() == 0
    assert round_trip(turns(spark, [])) == {}


def test_template_rejects_control_strings_that_could_overlap():
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(turn_end="<<end")


def test_round_trip_preserves_all_sample_conversations(spark, small_data):
    conversations = defaultdict(list)
    for row in sorted(
        read_parquet_rows(small_data, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"] or ""))
    result_df = chat_round_trip(read_table(spark, small_data, "conversations"))
    expected = {
        conv_id: compute_conversation_digests(messages)
        for conv_id, messages in conversations.items()
    }
    assert (
        collect_by_key(
            result_df, "conv_id", "n_turns turns_sha256 loss_chars loss_sha256"
        )
        == expected
    )
