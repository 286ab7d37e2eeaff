"""Deduplicate chat logs and render each conversation as training text.

Services often log the whole conversation again after every turn. A rolling hash is computed for
each prefix of turns, and an anti-join removes conversations whose full hash matches a proper prefix
of another. Only the remaining (maximal) conversations are rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    length,
    lit,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from buyerlens.functions.values import fill_missing_text
from buyerlens.llm.batches import text_or_empty
from buyerlens.operators.layout import broadcast_if_small
from buyerlens.operators.ranking import add_ranks

_PART_KEYS = ["conv_id", "part"]

# Use two 64-bit hashes per prefix, since a single hash would collide across billions of prefixes.
_HASH_HALVES = ("high", "low")

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    learnt_roles: tuple[str, ...] = ("assistant",)

    def defused(self, col_name: str) -> Column:
        """Escape template markers in a column with a zero-width space to prevent turn injection."""
        value = col(col_name)
        for marker in (self.opening, self.closing):
            escaped_marker = marker[:1] + _ZERO_WIDTH_SPACE + marker[1:]
            value = replace(value, lit(marker), lit(escaped_marker))
        return value


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 4096
) -> DataFrame:
    """Render the maximal conversations in a log of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation, with ``part`` 0. Conversations longer than ``part_turns``
    turns are split into parts handled by separate tasks; concatenating the parts in order gives the
    full text. Each row has ``n_turns``, ``n_copies`` (the number of identical logged conversations,
    of which the smallest id is kept), the rendered ``text``, and ``loss_spans``: end-exclusive code
    point ranges covering the text and closing marker of each turn to train on.

    Turn numbers are used only for ordering, with nulls last and ties broken by role and text.
    Duplicate rows count once. Null roles become ``unknown``, null texts become empty, long texts
    are not truncated, and rows with a null ``conv_id`` are dropped. Other columns are ignored, and
    empty input produces empty output.
    """
    turns = turns.where(isnotnull("conv_id")).select(
        "conv_id",
        "turn",
        fill_missing_text("role").alias("role"),
        text_or_empty().alias("text"),
    )
    long_conversations = broadcast_if_small(
        turns.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    multi_part_turns = _assign_parts(
        turns.join(long_conversations, "conv_id", "semi").distinct(), part_turns
    )
    single_part_defaults = {
        name: lit(0) for name in ("part", "later_parts", *_HASH_HALVES)
    }
    single_part_turns = turns.join(long_conversations, "conv_id", "anti").withColumns(
        single_part_defaults
    )
    turns = (
        single_part_turns.unionByName(multi_part_turns)
        .repartition(*_PART_KEYS)
        .distinct()
    )
    return _render_conversations(
        turns.join(_find_maximal_conversations(turns, part_turns), _PART_KEYS), template
    )


def _assign_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part``, the ``later_parts`` count, and the hash of all preceding parts."""
    ranked = add_ranks(turns, ["conv_id"], _turn_order()).withColumnRenamed(
        "rank", "place"
    )
    part, last_part = (
        expr(f"({name} - 1) div {part_turns}") for name in ("place", "total_rows")
    )
    ranked = ranked.withColumns({"part": part, "later_parts": last_part - part})
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_hashes = (
        ranked.groupBy(*_PART_KEYS)
        .agg(*[_rolling_hash(half).alias(half) for half in _HASH_HALVES])
        .withColumns(
            {
                half: zeroifnull(bit_xor(half).over(preceding_window))
                for half in _HASH_HALVES
            }
        )
    )
    return ranked.drop("place", "total_rows").join(preceding_hashes, _PART_KEYS)


def _find_maximal_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Return the parts and ``n_copies`` of each distinct conversation that is not a prefix of another."""
    position = col("part") * part_turns + row_number().over(_in_order())
    hash_cols = [
        _rolling_hash(half).over(_cumulative_window()).bitwiseXOR(col(half)).alias(half)
        for half in _HASH_HALVES
    ]
    is_last_turn = isnull(lead("place").over(_in_order())) & (col("later_parts") == 0)
    prefixes = turns.withColumn("place", position).select(
        *_PART_KEYS, "place", *hash_cols, is_last_turn.alias("ends")
    )
    prefix_keys = ["place", *_HASH_HALVES]
    proper_prefixes = prefixes.where(~col("ends")).select(*prefix_keys).distinct()
    return (
        prefixes.where("ends")
        .groupBy(*prefix_keys, "part")
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_copies"))
        .join(proper_prefixes, prefix_keys, "anti")
        .select("conv_id", explode(sequence(lit(0), "part")).alias("part"), "n_copies")
    )


def _render_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    header = concat(lit(template.opening), template.defused("role"), lit("\n"))
    body = concat(template.defused("text"), lit(template.closing))
    rendered_turns = turns.withColumns(
        {"body": body, "written": concat(header, body, lit("\n"))}
    )
    end_offset = F.sum(length("written")).over(_cumulative_window()) - 1
    span = struct((col("end") - length("body")).alias("start"), "end")
    loss_span = when(col("role").isin(*template.learnt_roles), span)
    sorted_turns = sort_array(collect_list(struct("end", "written")))
    return (
        rendered_turns.withColumn("end", end_offset)
        .groupBy(*_PART_KEYS)
        .agg(
            count("*").alias("n_turns"),
            F.max("n_copies").alias("n_copies"),
            array_join(sorted_turns["written"], "").alias("text"),
            sort_array(collect_list(loss_span)).alias("loss_spans"),
        )
    )


def _rolling_hash(salt: str) -> Column:
    """Hash turns together with their positions. Appending a turn updates the hash with one XOR."""
    return bit_xor(xxhash64(lit(salt), "place", "role", "text"))


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), col("text")]


def _in_order() -> WindowSpec:
    return Window.partitionBy(*_PART_KEYS).orderBy(*_turn_order())


def _cumulative_window() -> WindowSpec:
    return _in_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
