"""Format pairs of conversations for preference training.

The common prefix of the chosen and rejected conversations is rendered once, as the prompt.
The remaining turns of each become a completion, with a character-level loss mask.
Only built-in Spark functions are used, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    expr,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from meterhouse.llm.joins import split_by_bloom_filter
from meterhouse.operators.columns import evaluate_once
from meterhouse.operators.joins import lookup_join
from meterhouse.scratch import materialize

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        """Render the role header that precedes a turn's text."""
        return concat(lit(self.opening), turn.role, lit(self.separator))

    def render(self, turns: Column) -> Column:
        """Render an array of turns."""
        return array_join(transform(turns, lambda turn: self._rendered(turn)), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: spans of the trained role's rendered text and ``closing``."""
        end_offsets = aggregate(
            turns,
            array(lit(0)),
            lambda acc, turn: array_append(
                acc, element_at(acc, -1) + length(self._rendered(turn))
            ),
            lambda acc: F.slice(acc, 2, size(turns)),
        )

        def build_span(turn: Column, end: Column) -> Column:
            start = end - length(turn.text) - len(self.closing)
            is_trained_role = turn.role == self.trained_role
            return when(is_trained_role, struct(start.alias("start"), end.alias("end")))

        return array_compact(zip_with(turns, end_offsets, build_span))

    def _rendered(self, turn: Column) -> Column:
        return concat(self.header(turn), turn.text, lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables with ``conv_id``, ``turn``, ``role`` and ``text``.

    Conversations are paired by ``conv_id``. The output has ``prompt_turns``, ``prompt``, the
    ``chosen`` and ``rejected`` completions, and ``chosen_mask`` and ``rejected_mask``, which hold
    half-open character spans ``[start, end)``. The prompt plus a completion is that side's full
    conversation. A pair is ``trainable`` if both masks are non-empty, which excludes identical
    and unmatched conversations.

    Turns are ordered by ``turn`` and compared by role and text. A null text is treated as empty, a
    null role defaults to the template's ``missing_role``, a null ``turn`` sorts last in the first
    part, and ties are broken by role and text. Rows are deduplicated, and ids match null-safely.

    To keep long conversations from skewing tasks, each range of ``turns_per_row`` turn numbers goes
    into its own ``part``. Concatenating a pair's parts in order yields its full texts.
    """
    turns = _normalize_turns(chosen, "chosen", template).union(
        _normalize_turns(rejected, "rejected", template)
    )
    turns = turns.withColumn("part", expr(f"greatest(turn div {turns_per_row}, 0)"))

    # Only the few multi-part pairs need a lookup of the first part in which they diverge.
    multipart_turns, _ = split_by_bloom_filter(
        turns, turns.filter("part > 0"), ["conv_id"]
    )
    divergent_parts = _count_common_prefix(multipart_turns).filter(
        "common < greatest(size(chosen), size(rejected))"
    )
    divergence_points = materialize(
        divergent_parts.groupBy("conv_id").agg(F.min("part").alias("fork"))
    )

    parts = lookup_join(
        _count_common_prefix(turns),
        divergence_points,
        ["conv_id"],
        "left",
        keys_like=turns,
    )
    parts = parts.withColumn("prompt_turns", expr("if(part > fork, 0, common)"))
    split_df = parts.select(
        "conv_id",
        "part",
        "prompt_turns",
        F.slice("chosen", 1, col("prompt_turns")).alias("shared"),
        *(
            F.slice(s, col("prompt_turns") + 1, size(s)).alias(f"{s}_rest")
            for s in SIDES
        ),
    )
    formatted_df = split_df.select(
        "conv_id",
        "part",
        "prompt_turns",
        template.render(col("shared")).alias("prompt"),
        *(template.render(col(f"{side}_rest")).alias(side) for side in SIDES),
        *(template.mask(col(f"{side}_rest")).alias(f"{side}_mask") for side in SIDES),
    )
    is_trainable = expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    return formatted_df.withColumn("trainable", is_trainable)


def _normalize_turns(df: DataFrame, side: str, template: ChatTemplate) -> DataFrame:
    return df.select(
        "conv_id",
        lit(side).alias("side"),
        col("turn").cast("bigint"),
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _count_common_prefix(turns: DataFrame) -> DataFrame:
    """Collect each part's sorted turns per side and add the common prefix length as ``common``."""
    turn = struct(isnull("turn").alias("unnumbered"), "turn", "role", "text")
    grouped_df = turns.groupBy("conv_id", "part").agg(
        *(sort_array(collect_set(when(col("side") == s, turn))).alias(s) for s in SIDES)
    )
    matches_sql = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    prefix_length = expr(
        f"int(array_position(array_append({matches_sql}, false), false)) - 1"
    )
    return evaluate_once(grouped_df, "common", prefix_length)
