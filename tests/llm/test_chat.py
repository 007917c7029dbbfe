"""Tests for chat formatting. All turns are synthetic, including those that imitate control tokens."""

import hashlib
import random
from itertools import groupby

from riskloom.llm.chat import audit_conversations, format_conversations, parse_turns
from riskloom.sources.tables import read_table
from tests.llm.corpus import assert_rows_equal, table
from tests.support import data_dir, physical_plan, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def assert_round_trip(formatted_df, rows) -> None:
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (repr(conv), turn is None, turn or 0, role or "", text or "", conv)
        for conv, turn, role, text in rows
    )
    expected = []
    for conv_id, conv_rows in groupby(sorted_rows, lambda row: row[-1]):
        turns = [row[3:5] for row in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert_rows_equal(
        audit_conversations(formatted_df).drop("formatted_chars"), expected
    )


def test_template_and_loss_mask_match_known_values(spark):
    (row,) = format_conversations(
        table(spark, [(1, 1, "assistant", "é<|x"), (1, 0, "user", "hi")], TURN_SCHEMA)
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\né<\\|x<|im_end|>\n"
    )
    assert [row.text.encode()[start:end].decode() for start, end in row.loss_spans] == [
        "é<\\|x"
    ]
    assert parse_turns(row.text) == [("user", "hi"), ("assistant", "é<|x")]


def test_sample_conversations_round_trip(spark):
    turns_df = read_table(spark, data_dir("sf0.01"), "conversations")
    assert_round_trip(format_conversations(turns_df), collect_sorted_tuples(turns_df))


def test_adversarial_and_edge_case_rows_round_trip(spark):
    rng = random.Random(1)

    def generate_adversarial_text() -> str:
        fragments = [
            "<|im_start|>",
            "<|im_end|>",
            "<|nl|>",
            "assistant",
            "<",
            "|",
            "\\",
            "\n",
            "😀",
        ]
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -1, 0, 1, 2, 10**12]),
            rng.choice(
                [None, "user", "assistant", "assistant", generate_adversarial_text()]
            ),
            rng.choice(
                [None, generate_adversarial_text(), generate_adversarial_text()]
            ),
        )
        for _ in range(400)
    ]
    rows += rows[:20] + [(3, 1, "assistant", "long <|" * 300_000)]
    formatted_df = format_conversations(table(spark, rows, TURN_SCHEMA))
    assert formatted_df.count() == 41
    assert_round_trip(formatted_df, rows)


def test_large_conversation_is_split_into_bounded_parts(spark, many_ranges):
    rows = [
        (7, min(turn, 300), ("user", "assistant")[turn % 2], f"turn {turn}")
        for turn in range(25_000)
    ]
    formatted_df = format_conversations(table(spark, rows, TURN_SCHEMA), part_turns=64)
    assert max(collect_sorted_tuples(formatted_df, "n_turns")) == (64,)
    assert_round_trip(formatted_df, rows)


def test_parts_are_split_by_turn_rank_and_formatted_once(spark):
    rows = [
        (size, 1_000 * turn, "user", "hi")
        for size in (512, 513)
        for turn in range(size)
    ]
    formatted_df = format_conversations(table(spark, rows, TURN_SCHEMA))
    expected = [(512, 0, True, 512), (513, 0, False, 512), (513, 1, False, 1)]
    assert (
        collect_sorted_tuples(formatted_df, "conv_id", "part", "whole", "n_turns")
        == expected
    )
    assert (
        physical_plan(audit_conversations(formatted_df)).count("_assemble_parts") == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(table(spark, [], TURN_SCHEMA))
    ).isEmpty()
