"""Format conversations as training text with a loss mask, using only native Spark expressions.

Turns are collected into sorted arrays of structs. An array aggregation merges consecutive turns with
the same role into blocks, which are then wrapped in the template's markers and concatenated.

Conversations are split into segments of consecutive turn numbers so that very long ones are
distributed across tasks. A block can span segment boundaries, so concatenating the segments in
order yields the same transcript for any segment size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lag,
    lead,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tarnwell.errors import InvalidSetting


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a block as ``start role body text joint text ... end``, one text per turn.

    The markers and the ``reserved`` strings are control strings. A control string inside a role or
    text is escaped by inserting a backslash after its first character. Occurrences that already
    contain backslashes are escaped too, which makes escaping reversible. Other text is unchanged.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    joint: str = "<|im_next|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        markers = self._controls[:4]
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise InvalidSetting(
                "a control string has at least two characters, and no backslash"
            )
        suffixes = [marker[i:] for marker in markers for i in range(len(marker))]
        overlaps = sum(
            marker.startswith(suffix) or suffix.startswith(marker)
            for marker in markers
            for suffix in suffixes
        )
        if overlaps > len(markers):
            raise InvalidSetting(
                "the four markers must not overlap each other or themselves"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._first_characters, r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._first_characters})\\", "$1")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.joint, self.end, *self.reserved

    @property
    def _first_characters(self) -> str:
        """Regex matching the first character of a control string, ignoring embedded backslashes."""
        control_pattern = "|".join(
            r"\\*+".join(map(_escape_regex, control)) for control in self._controls
        )
        first_chars = _escape_regex(
            "".join(sorted({control[0] for control in self._controls}))
        )
        return f"(?=[{first_chars}])(?={control_pattern})(?s:.)"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    segment_turns: int = 128,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``segment``, ``text`` and ``loss_spans``. Each span holds the ``start``
    (0-based, in code points within the segment) and ``length`` of a text from ``trained_roles``.
    A conversation whose turn numbers are all in ``[0, segment_turns)`` produces a single row.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    segment = coalesce(expr(f"turn div {segment_turns:d}"), lit(2**63 - 1))
    keyed_df = turns_df.select(
        struct("conv_id", segment.alias("segment")).alias("key"),
        struct(
            coalesce("turn", lit(0)).alias("turn"),
            coalesce("role", lit("")).alias("role"),
            coalesce("text", lit("")).alias("text"),
        ).alias("entry"),
    )
    segments_df = keyed_df.groupBy("key").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    blocks_df = _with_adjacent_roles(segments_df, keyed_df).withColumn(
        "blocks", _merge_same_role_turns(col("turns"), template)
    )
    pieces_df = blocks_df.select(
        "key.*", _pieces(template, trained_roles).alias("pieces")
    )
    text = array_join(
        transform(
            "pieces", lambda piece: concat(piece.before, piece.text, piece.after)
        ),
        "",
    )
    return pieces_df.select(
        "conv_id",
        "segment",
        text.alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reassemble and parse formatted segments to show each conversation as a trainer will see it.

    Returns ``conv_id``, ``text``, the original ``turns`` (role and text) and ``loss_text``, the text
    covered by the loss spans. Unlike formatting, this collects each conversation into a single row.
    """
    loss_texts = transform(
        "loss_spans", lambda span: col("text").substr(span.start + 1, span.length)
    )
    part = struct(
        "segment",
        "text",
        array_join(transform(loss_texts, template.unescape), "").alias("loss"),
    )
    grouped_df = formatted_df.groupBy("conv_id").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    conversations_df = grouped_df.select(
        "conv_id",
        array_join("parts.text", "").alias("text"),
        array_join("parts.loss", "").alias("loss_text"),
    )

    def parse_block(block: Column) -> Column:
        role = template.unescape(substring_index(block, template.body, 1))
        content = substring_index(
            substring_index(block, template.body, -1), template.end, 1
        )
        return transform(
            split(content, _escape_regex(template.joint)),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    blocks = array_remove(split("text", _escape_regex(template.start)), "")
    return conversations_df.withColumn("turns", flatten(transform(blocks, parse_block)))


def _with_adjacent_roles(segments_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
    """Add the roles preceding and following each segment. The window runs on one narrow row per segment."""
    sort_key = struct("entry.turn", "entry.role")
    boundaries_df = keyed_df.groupBy("key").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    window_spec = Window.partitionBy("key.conv_id").orderBy("key.segment")
    adjacent_df = boundaries_df.select(
        "key",
        lag("last.role").over(window_spec).alias("role_before"),
        lead("first.role").over(window_spec).alias("role_after"),
    )
    return segments_df.join(
        adjacent_df.dropna("all", subset=["role_before", "role_after"]), "key", "left"
    )


def _merge_same_role_turns(turns: Column, template: ChatTemplate) -> Column:
    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        same_role = last_block.role.eqNullSafe(turn.role)
        texts = array_append(
            when(same_role, last_block.texts).otherwise(array()),
            template.escape(turn.text),
        )
        completed_blocks = F.slice(blocks, lit(1), size(blocks) - same_role.cast("int"))
        return array_append(
            completed_blocks, struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _pieces(template: ChatTemplate, trained_roles: tuple[str, ...]) -> Column:
    """Build one struct per turn with its escaped text, surrounding markers and loss mask flag."""

    def format_block(block: Column, block_index: Column) -> Column:
        is_continuation = (block_index == 0) & block.role.eqNullSafe(col("role_before"))
        has_continuation = (block_index == size("blocks") - 1) & block.role.eqNullSafe(
            col("role_after")
        )
        header = concat(
            lit(template.start), template.escape(block.role), lit(template.body)
        )
        return transform(
            block.texts,
            lambda text, i: struct(
                when((i == 0) & ~is_continuation, header)
                .otherwise(template.joint)
                .alias("before"),
                text.alias("text"),
                when((i == size(block.texts) - 1) & ~has_continuation, template.end)
                .otherwise("")
                .alias("after"),
                block.role.isin(*trained_roles).alias("trained"),
            ),
        )

    return flatten(transform("blocks", format_block))


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc.at + F.length(piece.before)
        length = F.length(piece.text)
        span = struct(start.alias("start"), length.alias("length"))
        spans = when(piece.trained, array_append(acc.spans, span)).otherwise(acc.spans)
        return struct(
            (start + length + F.length(piece.after)).alias("at"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    return aggregate(
        pieces, struct(lit(0).alias("at"), empty_spans.alias("spans")), accumulate_spans
    ).spans


def _escape_regex(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)
