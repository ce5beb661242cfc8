"""Deduplicate conversation snapshots in chat logs and render the result as training text.

A service that logs the full history with every request stores each prefix of a conversation, so training on the
raw log oversamples the early turns. Input DataFrames have one row per turn, with the columns ``conv_id``, ``turn``,
``role`` and ``text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.columns import prefix_scan
from firmlake.operators.skew import lookup, with_group_offset
from firmlake.workspace import materialize

_HALVES = ("low", "high")


@dataclass(frozen=True)
class ChatTemplate:
    """Format of a rendered turn: ``opening`` + role + ``after_role`` + text + ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render each maximal conversation as training text.

    Returns ``conv_id``, ``part``, ``copies``, ``n_turns``, ``text`` and ``trained_spans``. The spans cover the text
    and closing marker of each turn by a trained role, for use as a loss mask. They are computed from lengths, so
    markers embedded in a message cannot inject a span. A conversation is a single row (part 0) unless its turn
    numbers reach ``part_turns``; each further range of that size becomes a new part, which bounds per-task memory.

    Texts are never truncated. Null text becomes empty and a null role becomes ``unknown``. Turns are sorted by turn
    number, nulls first, with ties broken deterministically by content. Duplicate rows are dropped. Rows with a null
    ``conv_id`` form one conversation. Empty input returns no rows, and extra columns are ignored.
    """
    deduped = lookup(
        _clean_turns(turns, part_turns),
        materialize(maximal_conversations(turns, part_turns)),
        ["conv_id"],
    )
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "digest", "role", "text"))
    )
    parts = deduped.groupBy("conv_id", "part", "copies").agg(
        sorted_turns.alias("turns")
    )

    def render_turn(turn: Column) -> Column:
        opening, after_role, closing = map(
            F.lit, (template.opening, template.after_role, template.closing)
        )
        return F.concat(opening, turn["role"], after_role, turn["text"], closing)

    def build_trained_span(turn: Column, end: Column) -> Column:
        start = end - F.length(turn["text"]) - len(template.closing)
        return F.when(
            turn["role"].isin(*template.trained_roles),
            F.struct(start.alias("start"), end.alias("end")),
        )

    end_offsets = prefix_scan(
        F.transform("turns", lambda turn: F.length(render_turn(turn)))
    )
    return parts.select(
        "conv_id",
        "part",
        "copies",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("turns", render_turn), "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_trained_span)).alias(
            "trained_spans"
        ),
    )


def maximal_conversations(turns: DataFrame, part_turns: int = 4096) -> DataFrame:
    """Return the ``conv_id`` and number of ``copies`` of each conversation that is not a prefix of a longer one.

    Conversations are compared by their sequence of roles and texts, regardless of turn numbering. Among duplicates,
    the smallest id is kept. Only 128-bit hashes are shuffled, and both sides of the anti-join are deduplicated by
    hash, so a very common prefix such as a greeting does not cause skew.
    """
    prefixes = materialize(_prefix_hashes(_clean_turns(turns, part_turns)))
    grouped_by_hash = prefixes.filter("is_last").groupBy(*_HALVES)
    conversations = grouped_by_hash.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    proper_prefixes = prefixes.filter(~F.col("is_last")).select(*_HALVES).distinct()
    return conversations.join(proper_prefixes, list(_HALVES), "left_anti").select(
        "conv_id", "copies"
    )


def _clean_turns(turns: DataFrame, part_turns: int) -> DataFrame:
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    part = F.floor(F.greatest("turn", F.lit(0)) / part_turns)
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 224).substr(1, 32)
    columns = {"part": part, "digest": digest, "role": role, "text": text}
    return turns.select(
        "conv_id", "turn", *(value.alias(name) for name, value in columns.items())
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash the conversation prefix ending at each turn, and flag the final turn with ``is_last``.

    The prefix hash is a cumulative XOR of hashes of each turn and its position. It can therefore be computed for
    each part independently and then combined with the totals of the preceding parts.
    """
    digests = materialize(turns.select("conv_id", "part", "turn", "digest").distinct())
    indexed = with_group_offset(digests, ["conv_id"], ["turn", "digest"], F.col("part"))
    position = F.col("rows_before")
    window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    hash_cols = (
        F.bit_xor(F.xxhash64(F.lit(half), position, "digest")).over(window).alias(half)
        for half in _HALVES
    )
    is_last = position == F.col("group_rows") - 1
    local_hashes = materialize(
        indexed.select(
            "conv_id", "part", position, is_last.alias("is_last"), *hash_cols
        )
    )

    preceding_parts = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = local_hashes.groupBy("conv_id", "part").agg(
        *(F.max_by(half, position).alias(half) for half in _HALVES)
    )
    carry_cols = (
        F.bit_xor(half).over(preceding_parts).alias(f"{half}_before")
        for half in _HALVES
    )
    carry_hashes = materialize(
        totals.select("conv_id", "part", *carry_cols).filter(F.col("part") > 0)
    )
    joined = lookup(local_hashes, carry_hashes, ["conv_id", "part"], "left")
    combined_cols = (
        F.col(half).bitwiseXOR(F.zeroifnull(f"{half}_before")).alias(half)
        for half in _HALVES
    )
    return joined.select("conv_id", "is_last", *combined_cols)
