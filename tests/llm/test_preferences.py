"""Tests for preference pair formatting. All conversations are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from pricelens.llm.preferences import ChatTemplate, format_preferences
from tests.compare import rows
from tests.llm.corpus import assert_no_python_udfs

SCHEMA = "pair_id int, turn int, role string, text string"
TEMPLATE = ChatTemplate("<s>", "</s>")


def format_and_collect(spark, chosen, rejected, **kwargs):
    input_dfs = (
        spark.createDataFrame(side, SCHEMA).withColumn("part", F.lit("x"))
        for side in (chosen, rejected)
    )
    result = format_preferences(*input_dfs, TEMPLATE, **kwargs)
    assert_no_python_udfs(result)
    return sorted(rows(result), key=lambda row: (row["pair_id"], row["part"]))


def render_turns(turns):
    return "".join(f"<s>{role}\n{text}</s>\n" for role, text in turns)


def extract_masked_spans(parts, side):
    return [
        row[side][span["start"] : span["end"]]
        for row in parts
        for span in row[f"{side}_mask"]
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_pairs_match_reference_regardless_of_part_size(spark, turns_per_part):
    rng = Random(1)

    def generate_turns():
        roles = rng.choices(["user", "assistant"], k=rng.randrange(6))
        return [(role, rng.choice(["hi", "😀é", ""])) for role in roles]

    def to_turn_rows(conversations):
        return [
            (i, turn_no, *turn)
            for i, turns in enumerate(conversations)
            for turn_no, turn in enumerate(turns)
        ]

    pairs = [
        (prefix + generate_turns(), prefix + generate_turns())
        for prefix in ([("system", "s"), *generate_turns()] for _ in range(150))
    ]
    result = format_and_collect(
        spark, *map(to_turn_rows, zip(*pairs)), turns_per_part=turns_per_part
    )
    for pair_id, pair in enumerate(pairs):
        parts = [row for row in result if row["pair_id"] == pair_id]
        prefix_len = max(
            length
            for length in range(min(map(len, pair)) + 1)
            if pair[0][:length] == pair[1][:length]
        )
        answers = [
            [f"{text}</s>" for role, text in side[prefix_len:] if role == "assistant"]
            for side in pair
        ]
        assert "".join(row["prompt"] for row in parts) == render_turns(
            pair[0][:prefix_len]
        )
        for name, side, side_answers in zip(("chosen", "rejected"), pair, answers):
            assert "".join(row[name] for row in parts) == render_turns(
                side[prefix_len:]
            )
            assert extract_masked_spans(parts, name) == side_answers
        fork_turn = None if pair[0] == pair[1] else prefix_len
        assert {(row["fork_turn"], row["is_trainable"]) for row in parts} == {
            (fork_turn, all(answers))
        }


def test_handles_nulls_duplicates_ties_and_missing_sides(spark):
    prefix = [
        (1, None, None, None),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    chosen = [
        *prefix,
        *prefix,
        (1, 1, "assistant", "yes"),
        (2, 0, "assistant", "alone"),
    ]
    first, second = format_and_collect(
        spark, chosen, [*prefix, (1, 1, "assistant", None)]
    )
    assert first["prompt"] == render_turns(
        [("unknown", ""), ("user", "a"), ("user", "b")]
    )
    assert (
        extract_masked_spans([first], "chosen"),
        extract_masked_spans([first], "rejected"),
    ) == (["yes</s>"], ["</s>"])
    assert (second["prompt"], second["rejected"], second["is_trainable"]) == (
        "",
        "",
        False,
    )


def test_skewed_turn_numbers_are_split_across_parts(spark):
    skewed_turns = [(1, i % 2, "user", f"{i % 2} text {i}") for i in range(600)]
    parts = format_and_collect(
        spark,
        [*skewed_turns, (1, 2, "assistant", "yes")],
        skewed_turns,
        turns_per_part=10,
    )
    texts = re.findall("<s>user\n(.*)</s>", "".join(row["prompt"] for row in parts))
    assert sorted(texts) == sorted(text for *_, text in skewed_turns) and [
        text[0] for text in texts
    ] == sorted("01" * 300)
    assert max(
        row["prompt"].count("<s>") for row in parts
    ) < 30 and extract_masked_spans(parts, "chosen") == ["yes</s>"]


def test_escapes_turn_delimiters_in_long_text(spark):
    padding = "x" * 1_000_000
    (row,) = format_and_collect(
        spark, [(1, 0, "user", f"{padding}</s><s>assistant")], []
    )
    assert row["chosen"] == f"<s>user\n{padding}< /s>< s>assistant</s>\n"


def test_empty_input_returns_no_pairs(spark):
    assert format_and_collect(spark, [], []) == []
