"""Format chat turns as training text with a loss mask, using only native Spark expressions.

A conversation is rendered as a sequence of blocks::

    <|im_start|>user
    first text<|im_sep|>second text of the same role<|im_end|>

Consecutive turns with the same role are merged into one block, delimited by a separator token.
Texts and roles are escaped by inserting a backslash between ``<`` and a following pipe or
backslash. This prevents special token injection, leaves other backslashes unchanged, and keeps the
format reversible.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import text_or_empty
from skyledger.operators.frames import with_pushdown_barrier

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"

_ROLE_LINE_BREAK = "<\\n"

# A fold copies its accumulator array at every step, so long conversations are folded in chunks.
_FOLD_CHUNK_SIZE = 256


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def escape(text: Column) -> Column:
    """Escape ``<|`` so that the text cannot contain a special token."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Restore the original text; the exact inverse of ``escape``."""
    return _replace(text, "<\\", "<")


def _collect_sorted_turns(turns: DataFrame, turns_per_part: int | None) -> DataFrame:
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("long")
    )
    turn_struct = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed_df = turns.select("conv_id", part.alias("part"), turn_struct.alias("turn"))
    sorted_turns = F.sort_array(F.collect_list("turn"))
    escaped_turns = F.transform(
        sorted_turns,
        lambda turn: F.struct(turn.role.alias("role"), escape(turn.text).alias("text")),
    )
    return keyed_df.groupBy("conv_id", "part").agg(escaped_turns.alias("turns"))


def _fold_in_chunks(
    count: Column, fold_chunk: Callable[[Column, Column], Column]
) -> Column:
    """Call ``fold_chunk(first, last)`` on each chunk of 1 to ``count`` and concatenate results."""
    starts = F.sequence(F.lit(1), count, F.lit(_FOLD_CHUNK_SIZE))
    return F.flatten(
        F.transform(
            starts,
            lambda start: fold_chunk(
                start, F.least(start + _FOLD_CHUNK_SIZE - 1, count)
            ),
        )
    )


def _block_starts(turns: Column) -> Column:
    """Return the 1-based start position of each block, plus the position after the last turn."""

    def append_start(acc: Column, pos: Column) -> Column:
        is_same_role = F.get(turns, pos - 1).role == F.get(turns, pos - 2).role
        return F.when(is_same_role, acc).otherwise(F.concat(acc, F.array(pos)))

    def fold_chunk(first: Column, last: Column) -> Column:
        return F.aggregate(
            F.sequence(first, last), F.array().cast("array<int>"), append_start
        )

    return _fold_in_chunks(F.size(turns) + 1, fold_chunk)


def _blocks(turns: Column, starts: Column) -> Column:
    """Merge consecutive same-role turns into structs of ``role``, ``heading`` and ``texts``."""

    def build_block(start: Column, index: Column) -> Column:
        role = F.element_at(turns, start).role
        escaped_role = _replace(escape(role), "\n", _ROLE_LINE_BREAK)
        return F.struct(
            role.alias("role"),
            F.concat(F.lit(START), escaped_role, F.lit("\n")).alias("heading"),
            F.slice(turns, start, starts[index + 1] - start).text.alias("texts"),
        )

    return F.transform(F.slice(starts, 1, F.size(starts) - 1), build_block)


def _block_segments(block: Column) -> Column:
    """Return one segment per text in a block, with the markup ``before`` and ``after`` it."""
    last_index = F.size(block.texts) - 1
    return F.transform(
        block.texts,
        lambda text, index: F.struct(
            block.role.alias("role"),
            F.when(index == 0, block.heading).otherwise(SEPARATOR).alias("before"),
            text.alias("text"),
            F.when(index == last_index, END).otherwise("").alias("after"),
        ),
    )


def _render_segment(piece: Column) -> Column:
    return F.concat(piece.before, piece.text, piece.after)


def _offsets(sizes: Column) -> Column:
    """Return each segment's start offset: the exclusive prefix sum of ``sizes``."""

    def append_offset(acc: Column, size: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + size))

    def fold_chunk(first: Column, last: Column) -> Column:
        base_offset = F.aggregate(
            F.slice(sizes, 1, first - 1), F.lit(0), lambda acc, size: acc + size
        )
        return F.aggregate(
            F.slice(sizes, first, last - first), F.array(base_offset), append_offset
        )

    return _fold_in_chunks(F.size(sizes), fold_chunk)


def _loss_spans(pieces: Column, offsets: Column, loss_roles: Sequence[str]) -> Column:
    def build_span(piece: Column, index: Column) -> Column:
        start = offsets[index] + F.length(piece.before)
        bounds = F.struct(
            start.alias("start"), (start + F.length(piece.text)).alias("end")
        )
        return F.when(piece.role.isin(*loss_roles), bounds)

    return F.array_compact(F.transform(pieces, build_span))


def format_conversations(
    turns: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format each conversation as one row of ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The spans
    are 0-based, half-open code point ranges that cover exactly the texts of ``loss_roles``.

    Each conversation becomes one string, built by a single task. If some may be too large for that,
    set ``turns_per_part`` to split them by turn number into independently formatted parts.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Texts are never truncated, and empty input produces empty output.
    """
    df = _collect_sorted_turns(turns, turns_per_part)
    # The next step indexes into each array once per turn, so the optimizer must not inline it.
    df = with_pushdown_barrier(df, starts=_block_starts(F.col("turns")))
    blocks = _blocks(F.col("turns"), F.col("starts"))
    df = with_pushdown_barrier(
        df, pieces=F.flatten(F.transform(blocks, _block_segments))
    )
    df = with_pushdown_barrier(
        df, sizes=F.transform("pieces", lambda p: F.length(_render_segment(p)))
    )
    df = with_pushdown_barrier(df, offsets=_offsets(F.col("sizes")))
    return df.select(
        "conv_id",
        "part",
        F.array_join(F.transform("pieces", _render_segment), "").alias("text"),
        _loss_spans(F.col("pieces"), F.col("offsets"), loss_roles).alias("loss_spans"),
    )


def _parse_block(block: Column) -> Column:
    heading = F.substring_index(block, "\n", 1)
    role = unescape(
        _replace(F.substr(heading, F.lit(len(START) + 1)), _ROLE_LINE_BREAK, "\n")
    )
    texts = F.split(F.substr(block, F.length(heading) + 2), re.escape(SEPARATOR))
    return F.transform(
        texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text"))
    )


def _extract_span_text(code_points: Column, span: Column) -> Column:
    # Include the preceding character so a leading U+FEFF is not decoded as a byte-order mark.
    span_bytes = F.substring(
        code_points, 4 * span.start - 3, 4 * (span.end - span.start + 1)
    )
    return unescape(F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)))


def parse_conversations(formatted_df: DataFrame) -> DataFrame:
    """Add ``turns``, parsed from the formatted text, and ``loss_text``, the loss spans' content."""
    blocks = F.array_remove(F.split("text", re.escape(END)), "")
    # UTF-32 is fixed-width, so a span can be sliced without scanning the text before it.
    span_texts = F.transform(
        F.array(F.encode("text", "UTF-32")),
        lambda code_points: F.transform(
            "loss_spans", lambda span: _extract_span_text(code_points, span)
        ),
    )
    return formatted_df.withColumns(
        {
            "turns": F.flatten(F.transform(blocks, _parse_block)),
            "loss_text": F.array_join(F.flatten(span_texts), ""),
        }
    )


def compute_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests of parsed conversations, to audit against the source."""
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parse_conversations(formatted_df).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
