"""Render conversations as training text that is verified to parse back into the same turns.

Each conversation is first rendered verbatim and parsed. Turns that fail the round trip are escaped at increasing levels
until all pass. This prevents a message from injecting a turn and leaves harmless messages unchanged. The loss mask is
derived from the parser's offsets rather than tracked by the renderer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, floor, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voltwarden.functions.columns import alias_columns
from voltwarden.llm.batches import iter_slices, prefetch_batches, sanitize_text
from voltwarden.operators.skew import skew_aware_join

VERBATIM, CONTROL_STRINGS, CONTROL_CHARACTERS = range(3)
ROWS_PER_BATCH = 256


class Turn(NamedTuple):
    role: str
    text: str


class RenderedChat(NamedTuple):
    """A rendered conversation. ``spans`` locates each turn's text as a zero-based, half-open code point range."""

    text: str
    spans: list[tuple[int, int]]
    escaped_turns: int


class ChatTemplate:
    """The grammar ``(open role separator text close gap)*``, in which ``escape`` makes the next character literal."""

    def __init__(
        self,
        open: str = "### ",
        separator: str = ": ",
        close: str = "</turn>",
        gap: str = "\n",
        escape: str = "\\",
    ):
        if (
            not (open and separator and close)
            or len(escape) != 1
            or escape in open + separator + close
        ):
            raise ValueError(
                "A template needs three markers, and one escape character that is in none of them."
            )
        self.open = open
        self.separator = separator
        self.close = close
        self.gap = gap
        self.escape = escape
        role_markers = (escape, open, close, separator)
        text_markers = (escape, open, close)
        self.conflicts = {
            CONTROL_STRINGS: (
                _compile_alternation(role_markers),
                _compile_alternation(text_markers),
            ),
            CONTROL_CHARACTERS: (
                _compile_alternation("".join(role_markers)),
                _compile_alternation("".join(text_markers)),
            ),
        }
        header = re.escape(open) + self._field(role_markers) + re.escape(separator)
        self.turn = re.compile(
            header + self._field(text_markers) + re.escape(close + gap), re.DOTALL
        )
        self.escaped = re.compile(f"{re.escape(escape)}(.)", re.DOTALL)

    def _field(self, markers: Sequence[str]) -> str:
        """Build a regex group that captures up to the first unescaped marker, without backtracking."""
        first_chars = re.escape("".join(marker[0] for marker in markers))
        return f"((?:[^{first_chars}]++|{re.escape(self.escape)}.|(?!{_compile_alternation(markers).pattern}).)*+)"

    def unescape(self, text: str) -> str:
        """Restore the original content of an escaped field."""
        return self.escaped.sub(r"\1", text)

    def parse(self, text: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
        """Parse rendered text into turns and their text spans. Return None if it does not match the grammar."""
        turns, spans, position = [], [], 0
        while position < len(text):
            if not (match := self.turn.match(text, position)):
                return None
            turns.append(Turn(*map(self.unescape, match.groups())))
            spans.append(match.span(2))
            position = match.end()
        return turns, spans

    def render(self, turns: Sequence[Turn]) -> RenderedChat:
        """Render a conversation, raising the escape level of failing turns until the round trip is exact."""
        escape_levels = [VERBATIM] * len(turns)
        while True:
            rendered_turns = list(map(self._render_turn, turns, escape_levels))
            text = "".join(rendered_turns)
            if (parsed := self.parse(text)) and parsed[0] == list(turns):
                return RenderedChat(
                    text, parsed[1], sum(level > VERBATIM for level in escape_levels)
                )
            # A malformed turn masks later failures, so parse each turn separately to find them all in one pass.
            escapable_indices = [
                i for i, level in enumerate(escape_levels) if level < CONTROL_CHARACTERS
            ]
            failed_indices = [
                i
                for i in escapable_indices
                if (self.parse(rendered_turns[i]) or [None])[0] != [turns[i]]
            ]
            if not escapable_indices:
                raise ValueError("The template's markers cannot be told apart.")
            for i in failed_indices or escapable_indices:
                escape_levels[i] += 1

    def _render_turn(self, turn: Turn, level: int) -> str:
        role, text = turn
        if level > VERBATIM:
            role, text = (
                p.sub(lambda match: self.escape + match[0], f)
                for p, f in zip(self.conflicts[level], turn)
            )
        return f"{self.open}{role}{self.separator}{text}{self.close}{self.gap}"


def _compile_alternation(strings: Iterable[str]) -> re.Pattern:
    return re.compile("|".join(map(re.escape, strings)))


@dataclass(frozen=True)
class SegmentSettings:
    """Limits for splitting a very long conversation across multiple output rows.

    Each range of ``turns_per_part`` turn numbers forms a part, which can be processed by a separate task. Within a
    part, a new segment starts before any turn that would make the row exceed ``max_chars``.
    """

    turns_per_part: int = 1024
    max_chars: int = 1 << 18


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    loss_roles: Sequence[str] = ("assistant",),
    segmenting: SegmentSettings = SegmentSettings(),
) -> DataFrame:
    """Render conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``segment``, ``complete``, ``text``, ``loss_spans`` (covering the texts of
    ``loss_roles``) and ``escaped_turns``. A complete row holds an entire conversation. To reassemble a split
    conversation, concatenate its texts ordered by part (nulls last) and segment.

    Every input row is a turn, including duplicates. Ties on turn number are broken by role and text, and null turn
    numbers sort last. A null role or text is treated as empty, and rows with a null id form one conversation.
    """
    template = template or ChatTemplate()

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, part, is_multipart), part_rows in groupby(
            rows, itemgetter("conv_id", "part", "divided")
        ):
            part_turns = (Turn(row["role"], row["text"]) for row in part_rows)
            for segment_idx, (segment, is_last) in enumerate(
                _split_into_segments(part_turns, segmenting.max_chars)
            ):
                text, spans, escaped_turns = template.render(segment)
                loss_spans = [
                    span
                    for turn, span in zip(segment, spans)
                    if turn.role in loss_roles
                ]
                is_complete = not is_multipart and segment_idx == 0 and is_last
                yield conv_id, part, segment_idx, is_complete, text, loss_spans, escaped_turns

    part = floor(col("turn") / segmenting.turns_per_part)
    df = turns.select(
        "conv_id",
        "turn",
        *alias_columns(
            part=part, role=sanitize_text("role"), text=sanitize_text("text")
        ),
    )
    df = _flag_multipart(df).repartition("conv_id", "part")
    df = df.sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    content_ddl = "text string, loss_spans array<struct<start long, end long>>, escaped_turns long"
    return _map_partition_rows(
        df,
        render_partition,
        f"part long, segment long, complete boolean, {content_ddl}",
    )


def _flag_multipart(df: DataFrame) -> DataFrame:
    """Add ``divided``, true for multipart conversations. Ids and parts are wrapped in structs to be null-safe."""
    df = df.withColumn("conversation", struct("conv_id"))
    part = struct("part")
    multipart_df = (
        df.groupBy("conversation")
        .agg((F.min(part) != F.max(part)).alias("divided"))
        .where("divided")
    )
    return skew_aware_join(df, multipart_df, ["conversation"]).drop("conversation")


def _split_into_segments(
    turns: Iterator[Turn], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Group consecutive turns into segments sized by ``max_chars``, yielding ``(segment, is_last)`` pairs."""
    segment, segment_chars = [], 0
    for turn in turns:
        turn_chars = 1 + len(turn.role) + len(turn.text)
        if segment and segment_chars + turn_chars > max_chars:
            yield segment, False
            segment, segment_chars = [], 0
        segment.append(turn)
        segment_chars += turn_chars
    yield segment, True


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to reconcile against the source.

    Returns, per conversation: ``n_turns``; ``turns_sha256`` over each newline-terminated role and text; ``loss_chars``
    and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. Complete rows are hashed
    without a shuffle. Hashing is sequential, so a split conversation is streamed row by row through a single task.
    """
    template = template or ChatTemplate()

    def audit_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for text, spans in map(itemgetter("text", "loss_spans"), segments):
                if not (parsed := template.parse(text)):
                    raise ValueError(
                        f"Conversation {conv_id} was not rendered with this template."
                    )
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in parsed[0]
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed[0])
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    split_df = formatted.where("NOT complete").repartition("conv_id")
    split_df = split_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("part"), "segment"
    )
    df = formatted.where("complete").union(split_df)
    output_ddl = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return _map_partition_rows(
        df.select("conv_id", "text", "loss_spans"), audit_partition, output_ddl
    )


def _map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], output_ddl: str
) -> DataFrame:
    """Stream each partition in batches through ``func``, which yields ``conv_id`` and the ``output_ddl`` fields."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(output_ddl)])
    record_type = pa.struct(to_arrow_schema(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in prefetch_batches(batches)
            for row_slice in iter_slices(batch["text"])
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        while records := list(islice(results, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(records, record_type))

    return df.mapInArrow(run, schema)
