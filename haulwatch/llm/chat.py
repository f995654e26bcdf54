"""Format conversations with any chat template and compute per-turn spans for the loss mask.

The template is treated as a black-box function from turns to text. It is applied to successive prefixes
of a conversation, and the text appended at each step is the new turn's span. Two more calls with
placeholder text locate the turn's text within that span. If an output does not start with the previous
one, the template rewrites history, and the placeholders are substituted into the full conversation instead.

This is quadratic in the number of turns, so long conversations are split into parts and formatted in parallel.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from haulwatch.llm import chat_template
from haulwatch.llm.chat_template import Turn
from haulwatch.llm.frames import to_valid_text, add_computed_columns
from haulwatch.operators.joins import Lookup
from haulwatch.session import checkpoint

Template = Callable[[Sequence[Turn]], str]

# Each part after the first is rendered with this many preceding turns as context, then again with half as many.
_CONTEXT_TURNS = 4
_PLACEHOLDER_TEXTS = ("a", "b")
_PART_SCHEMA = """
    formatted string,
    spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long, in_loss: boolean>>,
    rewrites_history boolean, continues boolean
"""


class Span(NamedTuple):
    """Code point offsets of a turn, including its markers, and of its text. End offsets are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """A template's output, with one span per turn."""

    formatted: str
    spans: list[Span]
    rewrites_history: bool


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 64,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per ``part_turns`` turns of a conversation: ``conv_id``, the zero-based ``part``, the
    number of ``parts``, the ``formatted`` text, and its per-turn ``spans``, with ``role`` and ``in_loss``.
    The loss mask covers the text of the ``in_loss`` turns. ``rewrites_history`` is true if a later turn
    changed earlier output. ``continues`` is true if the part can be appended to the previous one. If the
    template rewrites history or is found to depend on distant context, the part is rendered as a
    standalone conversation instead.

    Turns are ordered by ``turn`` (nulls first), then by role and text. Duplicate rows are separate turns.
    Null roles and texts are treated as empty, long texts are not truncated, and rows with a null id
    form a single conversation.
    """
    if part_turns < _CONTEXT_TURNS:
        raise ValueError(f"a part needs at least {_CONTEXT_TURNS} turns")

    def format_part(members: list[dict]) -> tuple:
        messages = [Turn(member["role"], member["text"]) for member in members]
        n_context = sum(member["is_context"] for member in members)
        continuation = (
            _render_continuation(template, messages, n_context) if n_context else None
        )
        rendering = continuation or locate_turns(template, messages[n_context:])
        spans = [
            (role, *span, role in loss_roles)
            for (role, _), span in zip(messages[n_context:], rendering.spans)
        ]
        return (
            rendering.formatted,
            spans,
            rendering.rewrites_history,
            continuation is not None,
        )

    clean_df = turns.select(
        "conv_id",
        "turn",
        to_valid_text("role").alias("role"),
        to_valid_text("text").alias("text"),
    )
    parts_df = _group_into_parts(clean_df, part_turns)
    formatted_df = add_computed_columns(
        parts_df,
        col("members"),
        lambda batch: list(zip(*map(format_part, batch.to_pylist()))),
        _PART_SCHEMA,
    )
    return formatted_df.drop("members")


def locate_turns(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render ``turns`` and compute their spans in the output. Text dropped by the template gets an empty span."""
    spans, previous = [], ""
    for count in range(1, len(turns) + 1):
        output = template(turns[:count])
        if not output.startswith(previous):
            return _locate_in_full_rendering(template, turns)
        spans.append(
            Span(
                len(previous),
                len(output),
                *_find_text_span(
                    template, turns[:count], count - 1, output, len(previous)
                ),
            )
        )
        previous = output
    return Rendering(previous, spans, False)


def digest_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute checksums of ``format_conversations`` output (default template) to reconcile with its input.

    Returns one row per conversation: ``n_turns`` and ``turns_sha256`` (over newline-terminated roles and
    texts) parsed from the formatted text; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the
    loss mask; and ``formatted_chars``. Partial hashes cannot be merged, so the parts of a long
    conversation are hashed sequentially.
    """

    def parse_part(part: dict) -> tuple:
        turns = chat_template.parse(part["formatted"])
        masked = (
            part["formatted"][span["text_start"] : span["text_end"]]
            for span in part["spans"]
            if span["in_loss"]
        )
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (
            len(turns),
            transcript,
            "".join(map(chat_template.unescape, masked)),
            len(part["formatted"]),
        )

    parsed_df = add_computed_columns(
        formatted_df,
        struct("formatted", "spans"),
        lambda parts: list(zip(*map(parse_part, parts.to_pylist()))),
        "n_turns long, transcript string, loss string, formatted_chars long",
    ).drop("formatted", "spans")
    single_part_df = parsed_df.where("parts = 1").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )
    schema = to_arrow_schema(single_part_df.schema)

    def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in parts:
                turns_hash.update(part["transcript"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss"])
                formatted_chars += part["formatted_chars"]
            row = (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch([[value] for value in row], schema=schema)

    multi_part_df = (
        parsed_df.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.union(
        multi_part_df.mapInArrow(digest_parts, single_part_df.schema)
    )


def _group_into_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per part with its sorted ``members``. Turns are counted before being collected into arrays."""
    df = df.withColumn("key", xxhash64("conv_id"))
    long_conversations = Lookup(
        df.groupBy("key").count().where(col("count") > part_turns), ["key"]
    )

    def aggregate_parts(assigned_df: DataFrame) -> DataFrame:
        members_expr = "sort_array(collect_list(struct(turn, role, text, NOT is_context, is_context))) AS members"
        return assigned_df.groupBy("conv_id", "part", "parts").agg(expr(members_expr))

    content = struct("turn", "text")
    single_part_df = aggregate_parts(
        long_conversations.join(df, content, "anti").selectExpr(
            "*", "0L AS part", "1L AS parts", "false AS is_context"
        )
    )
    if long_conversations.is_empty:
        return single_part_df
    part_expr = f"position div {part_turns}"
    context_part_expr = f"(position + {_CONTEXT_TURNS}) div {part_turns}"
    assigned_df = (
        _add_turn_positions(long_conversations.join(df, content, "semi"))
        .withColumn("parts", ceil(col("n_turns") / part_turns))
        .withColumn(
            "part",
            expr(
                f"explode(sequence({part_expr}, least({context_part_expr}, parts - 1)))"
            ),
        )
        .withColumn("is_context", expr(f"part > {part_expr}"))
    )
    return single_part_df.union(aggregate_parts(assigned_df))


def _add_turn_positions(df: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` and its conversation's ``n_turns`` using a range-partitioned sort."""
    keys = ["conv_id", "turn", "role", "text", "origin"]
    sorted_df = (
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {"block": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    block_offsets_df = (
        indexed_df.groupBy("key", "conv_id", "block")
        .agg(F.count("*").alias("turns"), F.min("row").alias("first_row"))
        .selectExpr(
            "key",
            "block",
            "first_row",
            "turns",
            "sum(turns) OVER (PARTITION BY conv_id ORDER BY block) - turns AS before",
            "sum(turns) OVER (PARTITION BY conv_id) AS n_turns",
        )
    )
    joined_df = Lookup(block_offsets_df, ["key", "block"]).join(
        indexed_df, spread_by="row"
    )
    return joined_df.where("row - first_row BETWEEN 0 AND turns - 1").withColumn(
        "position", expr("before + row - first_row")
    )


def _render_continuation(
    template: Template, turns: list[Turn], n_context: int
) -> Rendering | None:
    """Render the text appended by the turns after the first ``n_context``.

    Returns None if the template rewrites history or the appended text changes with less context.
    """
    rendering = locate_turns(template, turns)
    n_skipped = n_context // 2
    offset = rendering.spans[n_context].start
    suffix = rendering.formatted[offset:]
    if (
        rendering.rewrites_history
        or template(turns[n_skipped:]) != template(turns[n_skipped:n_context]) + suffix
    ):
        return None
    return Rendering(
        suffix,
        [Span(*(pos - offset for pos in span)) for span in rendering.spans[n_context:]],
        False,
    )


def _locate_in_full_rendering(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Compute spans from the full output. Markers between two texts are ambiguous, so they go to the later turn."""
    output, spans, start = template(turns), [], 0
    for index in range(len(turns)):
        text_start, text_end = _find_text_span(template, turns, index, output, start)
        end = len(output) if index == len(turns) - 1 else max(start, text_end)
        spans.append(Span(min(start, text_start), end, text_start, text_end))
        start = end
    return Rendering(output, spans, True)


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, output: str, fallback: int
) -> tuple[int, int]:
    """Return the span of ``output`` that depends on one turn's text, or an empty span at ``fallback`` if none does."""
    first, second = (
        template([*turns[:index], Turn(turns[index].role, text), *turns[index + 1 :]])
        for text in _PLACEHOLDER_TEXTS
    )
    if first == second == output:
        return fallback, fallback
    min_len = min(map(len, (first, second, output)))
    prefix_len = bisect_left(
        range(1, min_len + 1),
        True,
        key=lambda n: not first[:n] == second[:n] == output[:n],
    )
    suffix_len = bisect_left(
        range(1, min_len - prefix_len + 1),
        True,
        key=lambda n: not first[-n:] == second[-n:] == output[-n:],
    )
    return prefix_len, len(output) - suffix_len
