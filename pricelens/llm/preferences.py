"""Formatting pairs of conversations for preference training, with built-in expressions only."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.expressions import empty_if_null
from pricelens.operators.joins import join_summary

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written: the start marker, its role, a line feed, its text, the end marker and a line feed."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        """What comes before a turn's text."""
        return F.concat(F.lit(self.start), self._defused(turn["role"]), F.lit("\n"))

    def render(self, turn: Column) -> Column:
        """A whole turn."""
        return F.concat(
            self.header(turn), self._defused(turn["text"]), F.lit(f"{self.end}\n")
        )

    def _defused(self, text: Column) -> Column:
        """The text with a space inside any marker that it spells, so that it can't forge a turn."""
        return F.regexp_replace(
            text, f"(?={re.escape(self.start)}|{re.escape(self.end)})(?s:.)", "$0 "
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the turns that both conversations of a pair start with once, and what follows as two completions.

    Both inputs have a row per turn: ``pair_id``, ``turn`` (its number), ``role`` and ``text``. The result has:

    - ``pair_id`` and ``part``. A pair is one row, part 0, unless its turns or their numbers pass ``turns_per_part``.
      A longer one continues in further rows, so no task holds all of it; join their texts in the order of ``part``.
    - ``prompt``, ``chosen`` and ``rejected``: the prompt and a completion together are that whole conversation.
    - ``chosen_mask`` and ``rejected_mask``: the spans of code points in the row's completions that count for the
      loss, which are the trained role's texts with their end markers. ``start`` is from 0, ``end`` is exclusive.
    - ``fork_turn``: the first turn number at which the two differ; null if they are equal.
    - ``is_trainable``: whether both completions of the pair have something that counts for the loss.

    Repeated rows count once, and different rows with one number all stay, in a fixed order. A null number
    counts as -1, a null role as ``unknown`` and a null text as empty. Rows without ``pair_id`` belong to no pair
    and are left out. If one side is missing, the prompt and that completion are empty. Other columns are ignored.
    """
    turns = _with_turn_bucket(
        _normalize_turns(chosen, True).union(_normalize_turns(rejected, False)),
        turns_per_part,
    )
    turn = F.struct("turn", "role", "text")
    is_chosen = F.col("is_chosen")
    parts = turns.groupBy("pair_id", "stretch").agg(
        F.sort_array(F.collect_set(F.when(is_chosen, turn))).alias("chosen"),
        F.sort_array(F.collect_set(F.when(~is_chosen, turn))).alias("rejected"),
    )

    def is_shared(turn: Column) -> Column:
        return F.col("fork_turn").isNull() | (turn["turn"] < F.col("fork_turn"))

    rendered = parts.join(
        _find_divergence_points(turns, template.trained_role), ["pair_id", "stretch"]
    ).withColumns(
        {
            "prompt": _render_turns(F.filter("chosen", is_shared), template),
            "chosen": _render_turns(
                F.filter("chosen", lambda turn: ~is_shared(turn)), template
            ),
            "rejected": _render_turns(
                F.filter("rejected", lambda turn: ~is_shared(turn)), template
            ),
        }
    )
    return rendered.select(
        "pair_id",
        "part",
        *[
            F.array_join(f"{name}.text", "").alias(name)
            for name in ("prompt", "chosen", "rejected")
        ],
        *[_mask(F.col(name)).alias(f"{name}_mask") for name in ("chosen", "rejected")],
        "fork_turn",
        "is_trainable",
    )


def _normalize_turns(conversations: DataFrame, is_chosen: bool) -> DataFrame:
    return conversations.filter("pair_id IS NOT NULL").select(
        "pair_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        empty_if_null("text").alias("text"),
        F.lit(is_chosen).alias("is_chosen"),
    )


def _with_turn_bucket(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``stretch`` of turn numbers that makes a part. One that ties have overfilled is cut further."""
    blocked = turns.withColumn("block", F.expr(f"turn div {turns_per_part}"))
    content = F.xxhash64("turn", "role", "text")
    n_slices = F.ceil(F.count_distinct(content) / (2 * turns_per_part)).alias(
        "n_slices"
    )
    overfull = blocked.groupBy("pair_id", "block").agg(n_slices).filter("n_slices > 1")
    within = F.when(
        F.col("n_slices").isNotNull(), F.struct("turn", F.pmod(content, "n_slices"))
    )
    return join_summary(blocked, overfull, ["pair_id", "block"], "left").withColumn(
        "stretch", F.struct("block", within)
    )


def _find_divergence_points(turns: DataFrame, trained_role: str) -> DataFrame:
    """Each stretch's ``part``, and where its pair's conversations first differ. Only digests of the texts move."""
    sides = turns.groupBy(
        "pair_id", "stretch", "turn", "role", F.unhex(F.sha2("text", 256))
    ).agg(
        F.bool_or("is_chosen").alias("in_chosen"),
        F.bool_or(~F.col("is_chosen")).alias("in_rejected"),
    )
    is_trained = F.col("role") == trained_role
    parts = sides.groupBy("pair_id", "stretch").agg(
        F.min(F.when(F.col("in_chosen") != F.col("in_rejected"), F.col("turn"))).alias(
            "first_difference"
        ),
        F.max(F.when(is_trained & F.col("in_chosen"), F.col("turn"))).alias(
            "last_chosen"
        ),
        F.max(F.when(is_trained & F.col("in_rejected"), F.col("turn"))).alias(
            "last_rejected"
        ),
    )
    pair = Window.partitionBy("pair_id")
    fork = F.min("first_difference").over(pair)
    is_trainable = (F.max("last_chosen").over(pair) >= fork) & (
        F.max("last_rejected").over(pair) >= fork
    )
    part = F.row_number().over(pair.orderBy("stretch")) - 1
    return parts.withColumns(
        {"part": part, "fork_turn": fork, "is_trainable": is_trainable.eqNullSafe(True)}
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    """Each turn's ``text`` as it is written, and for the trained role the length of its ``header``."""

    def render(turn: Column) -> Column:
        header = F.when(
            turn["role"] == template.trained_role, F.length(template.header(turn))
        )
        return F.struct(template.render(turn).alias("text"), header.alias("header"))

    return F.transform(turns, render)


def _mask(rendered: Column) -> Column:
    def add(so_far: Column, turn: Column) -> Column:
        end = so_far["length"] + F.length(turn["text"])
        span = F.struct(
            (so_far["length"] + turn["header"]).alias("start"), (end - 1).alias("end")
        )
        spans = F.when(turn["header"].isNull(), so_far["spans"]).otherwise(
            F.array_append(so_far["spans"], span)
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    nothing = F.struct(
        F.lit(0).alias("length"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(rendered, nothing, add)["spans"]
