"""Format preference pairs for training using only built-in DataFrame functions.

A pair consists of a chosen and a rejected conversation with the same ``conv_id``. Their longest
common prefix of turns is rendered once as the prompt. Each side's remaining turns form its
completion.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import nulls_last, with_row_number
from tallyhouse.operators.skew import join_many_to_one
from tallyhouse.sources.scratch import materialize

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role + role + after_role + text + after_text``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"


CHATML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHATML,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render preference pairs from two DataFrames of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per ``conv_id`` and ``part``, with:

    - ``prompt``, ``chosen`` and ``rejected``: the rendered turns, with their counts in
      ``<name>_turns``.
    - ``chosen_mask`` and ``rejected_mask``: the loss mask, as ``[start, stop)`` character spans in
      the completion. The spans cover the text and end marker of the trained role's turns.
    - ``trainable``: whether both completions contain a turn from the trained role.

    By default, each pair produces a single row (part 0) regardless of length. If ``turns_per_part``
    is set, pairs are split into parts of at most that many turns. Concatenating a column's parts in
    order reconstructs its full text.

    Turns are sorted by ``turn`` (nulls last), then by role and a hash of the text. Turn numbers
    only determine the order. Null text is treated as empty, a null role defaults to the unknown
    role, and duplicate rows are dropped. A null ``conv_id`` is treated as a regular key. A side
    that is missing or has no turns after the prompt gets an empty completion. Other columns are
    ignored, and empty inputs produce no rows.
    """
    turns = _union_sides(chosen, rejected, template)
    parts = (
        _split_pairs_into_parts(turns, template, turns_per_part)
        if turns_per_part
        else _split_whole_pairs(turns, template)
    )
    return parts.select(
        "conv_id",
        "part",
        *(_render_turns(F.col(name), template).alias(name) for name in _SECTIONS),
        *(_loss_mask(F.col(side), template).alias(f"{side}_mask") for side in _SIDES),
        *(F.size(name).alias(f"{name}_turns") for name in _SECTIONS),
        "trainable",
    )


def _union_sides(
    chosen: DataFrame, rejected: DataFrame, template: ChatTemplate
) -> DataFrame:
    chosen_turns, rejected_turns = (
        df.select(
            "conv_id",
            F.lit(side).alias("side"),
            "turn",
            F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        for side, df in zip(_SIDES, (chosen, rejected), strict=True)
    )
    return chosen_turns.union(rejected_turns)


def _split_whole_pairs(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Aggregate each pair into one row with a single shuffle, then split it into sections."""

    def with_sort_keys(turn: Column) -> Column:
        sort_keys = [
            turn["turn"].isNull(),
            turn["turn"],
            turn["role"],
            _turn_hash(turn),
        ]
        message = F.struct(
            turn["role"].alias("role"), turn["text"].alias("text")
        ).alias("said")
        return F.struct(
            *(key.alias(f"key{n}") for n, key in enumerate(sort_keys)), message
        )

    def collect_sorted_turns(side: str) -> Column:
        distinct = F.collect_set(
            F.when(F.col("side") == side, F.struct("turn", "role", "text"))
        )
        return F.sort_array(F.transform(distinct, with_sort_keys))["said"].alias(side)

    pairs = turns.groupBy("conv_id").agg(*map(collect_sorted_turns, _SIDES))
    turn_matches = F.array_append(
        F.zip_with(*_SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    pairs = pairs.withColumn(
        "fork", F.array_position(turn_matches, False).cast("int")
    ).select(
        "conv_id",
        F.lit(0).cast("long").alias("part"),
        F.slice("chosen", 1, F.col("fork") - 1).alias("prompt"),
        *(F.slice(side, "fork", F.size(side)).alias(side) for side in _SIDES),
    )
    chosen_trainable, rejected_trainable = (
        F.array_contains(f"{side}.role", template.trained_role) for side in _SIDES
    )
    return pairs.withColumn("trainable", chosen_trainable & rejected_trainable)


def _split_pairs_into_parts(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Split pairs into sections and parts without first collecting a whole pair into one row."""
    turns = _with_turn_positions(turns, template)
    joined = join_many_to_one(
        turns, materialize(_find_divergence_points(turns)), "pair"
    )
    in_prompt = F.col("position") < F.col("fork")
    turn = F.struct(
        "position",
        F.when(in_prompt, "prompt").otherwise(F.col("side")).alias("section"),
        "role",
        "text",
    )
    part = F.floor((F.col("position") - 1) / turns_per_part).alias("part")
    return (
        joined.filter(~in_prompt | (F.col("side") == "chosen"))
        .groupBy("conv_id", part, "trainable")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumns({name: _section_turns(name) for name in _SECTIONS})
    )


def _turn_hash(turn: Column) -> Column:
    return F.sha2(F.concat(F.sha2(turn["role"], 256), turn["text"]), 256)


def _with_turn_positions(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Deduplicate turns and add a 1-based ``position`` within each ``pair`` and side."""
    keys = {
        "pair": F.to_json(F.struct("conv_id")),
        "content": _turn_hash(F.struct("role", "text")),
    }
    turns = materialize(turns.distinct().withColumns(keys))
    sort_keys = [*nulls_last("turn"), "role", "content"]
    numbered = with_row_number(turns, "position", sort_keys, by=["pair", "side"])
    return materialize(
        numbered.withColumn("is_trained", F.col("role") == template.trained_role)
    )


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """Return the first position where each pair's sides differ, or length + 1 if they are equal."""
    trained_flags = [
        F.when(F.col("is_trained") & (F.col("side") == side), True) for side in _SIDES
    ]
    positions = turns.groupBy("pair", "position").agg(
        ((F.count("*") == 2) & (F.min("content") == F.max("content"))).alias(
            "is_common"
        ),
        *(
            F.max(flag).alias(side)
            for side, flag in zip(_SIDES, trained_flags, strict=True)
        ),
    )
    position = F.col("position")
    divergence_point = F.coalesce(
        F.min(F.when(~F.col("is_common"), position)), F.max(position) + 1
    )
    last_trained = (
        F.max(F.when(F.col(side), position).otherwise(0)) for side in _SIDES
    )
    return positions.groupBy("pair").agg(
        divergence_point.alias("fork"),
        (F.least(*last_trained) >= divergence_point).alias("trainable"),
    )


def _section_turns(section: str) -> Column:
    return F.filter("turns", lambda turn: turn["section"] == section)


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.before_role), turn["role"], F.lit(template.after_role)
    )


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return F.concat(
            _render_header(turn, template), turn["text"], F.lit(template.after_text)
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _loss_mask(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_render_header(turn, template))
        stop = start + F.length(turn["text"]) + len(template.after_text)
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(turn["role"] == template.trained_role, appended).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")),
        accumulate_spans,
    )["spans"]
