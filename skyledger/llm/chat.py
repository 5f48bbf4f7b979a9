"""Chat template formatting for conversations with typed content parts, in pure Spark SQL.

Each turn is rendered as ``<|turn|>role<|body|>parts</s>``, with parts separated by newlines. Text
parts are escaped but otherwise unchanged. Images, audio and documents are replaced by placeholders
and listed as attachments in the same order, each with the number of tokens it expands to.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.offsets import with_offsets
from skyledger.operators.skew import lookup_join
from skyledger.storage.scratch import materialize

PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int, tokens: long>"
)
TURN_START = "<|turn|>"
BODY_START = "<|body|>"
TURN_END = "</s>"

# Matches what follows "<" or "[" in a control token of this template or the common [INST] template.
_CONTROL_TOKEN_PATTERN = r"(\\*(?:\||/?s>|/?INST\]))"
# Fallback for parts with no token count: each word or other non-whitespace character is one token.
_TOKEN_PATTERN = r"[\p{L}\p{N}]+|\S"
_SEGMENT_KEY = ("conv_id", "segment", "overflow")


def escape(text: Column) -> Column:
    """Escape control tokens by inserting a backslash. Already escaped tokens get an extra one."""
    return F.regexp_replace(text, rf"([<\[]){_CONTROL_TOKEN_PATTERN}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Unescape control tokens. This is the exact inverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_CONTROL_TOKEN_PATTERN}", "$1$2")


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert plain ``conv_id, turn, role, text`` rows to turns with a single text part."""
    part = F.struct(F.lit("text"), "text", *[F.lit(None)] * 6).cast(PART_SCHEMA)
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as ``(content, n_tokens)``, with one method per part type.

    A missing size or duration counts as the smallest unit (one token or one page). A part's
    ``tokens`` field overrides any estimate.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 600

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part or type is treated as text."""
        rendered = (
            F.when(_is_text(part), self.visit_text(part))
            .when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(_placeholder("unknown", F.lit(1)))
        )
        n_tokens = F.coalesce(part["tokens"], rendered["n_tokens"])
        return _part_result(rendered["content"], n_tokens)

    def visit_text(self, part: Column) -> Column:
        """Return the escaped text and its estimated token count."""
        text = F.coalesce(part["text"], F.lit(""))
        return _part_result(escape(text), F.regexp_count(text, F.lit(_TOKEN_PATTERN)))

    def visit_image(self, part: Column) -> Column:
        """Return an image placeholder, counting one token per square patch."""
        patches_x, patches_y = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _placeholder("image", patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        """Return an audio placeholder, counting a fixed number of tokens per second."""
        return _placeholder("audio", F.ceil(part["seconds"] * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        """Return a document placeholder, counting a fixed number of tokens per page."""
        pages = F.greatest(part["pages"].cast("long"), F.lit(1))
        return _placeholder("document", pages * self.tokens_per_page)


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    segment_turns: int = 256,
) -> DataFrame:
    """Format ``conv_id, turn, role, parts`` rows, where ``parts`` is an array of ``PART_SCHEMA``.

    To keep a very long conversation from landing in a single task, the output has one row per
    ``segment`` of ``segment_turns`` turn numbers. If turn numbers are duplicated, a row holds at
    most twice that many turns, and the segment continues in further rows indexed by ``overflow``.
    Concatenating a conversation's rows in order gives the full conversation.

    Each row has ``conv_id, segment, overflow, formatted, n_tokens``, the ``loss_spans (start, end)``
    of the text parts of ``trained_role``, and ``attachments (start, type, uri, n_tokens)``. Offsets
    are zero-based code point positions in ``formatted``.

    Null roles, texts and part arrays are treated as empty. Null turn numbers sort last, rows with
    the same turn number are all kept and ordered by role and parts, and rows with null ids form one
    conversation.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    exploded = (
        _with_overflow(_assign_segments(turns, segment_turns), 2 * segment_turns)
        .withColumn(
            "turn", F.row_number().over(segment_window.orderBy("turn", "role", "parts"))
        )
        .select(
            "*",
            F.size("parts").alias("n_parts"),
            F.posexplode("parts").alias("nth", "part"),
        )
        .withColumn("visited", visitor.visit(F.col("part")))
    )

    is_first = F.col("nth") == 0
    is_last = F.col("nth") == F.col("n_parts") - 1
    header = F.concat(F.lit(TURN_START), escape(F.col("role")), F.lit(BODY_START))
    prefix = F.when(is_first, header).otherwise("\n")
    suffix = F.when(is_last, TURN_END).otherwise("")
    running_window = segment_window.orderBy("turn", "nth").rowsBetween(
        Window.unboundedPreceding, 0
    )
    positioned = (
        exploded.withColumn("piece", F.concat(prefix, "visited.content", suffix))
        .withColumn(
            "end", F.sum(F.length("piece")).over(running_window) - F.length(suffix)
        )
        .withColumn("start", F.col("end") - F.length("visited.content"))
    )

    def collect_sorted(value: Column, condition: Column = F.lit(True)) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, value)))

    is_text = _is_text(F.col("part"))
    is_trained = is_text & (F.col("role") == trained_role)
    attachment = F.struct("start", "part.type", "part.uri", "visited.n_tokens")
    # A turn's three markers, its role and each newline between parts count as one token each.
    template_tokens = F.when(is_first, 4).otherwise(1)
    return positioned.groupBy(*_SEGMENT_KEY).agg(
        F.array_join(collect_sorted(F.struct("start", "piece"))["piece"], "").alias(
            "formatted"
        ),
        F.try_sum(F.try_add("visited.n_tokens", template_tokens)).alias("n_tokens"),
        collect_sorted(F.struct("start", "end"), is_trained).alias("loss_spans"),
        collect_sorted(attachment, ~is_text).alias("attachments"),
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse formatted text into an array of unescaped ``(role, text)`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, BODY_START, 1), F.lit(len(TURN_START) + 1)
        )
        text = F.substring_index(turn, BODY_START, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_trained_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        )

    return F.array_join(F.transform(loss_spans, extract_span), "")


def conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse formatted ``segments`` and compute checksums for validation against the source.

    Returns one row per conversation with ``n_turns``, ``turns_sha256`` (over each role and text,
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the ``extract_trained_text``
    output), ``formatted_chars``, ``n_tokens`` and ``n_attachments``. A digest needs the full text,
    so each conversation is processed in a single task.
    """
    turns = parse_turns("formatted")
    lines = F.transform(
        turns, lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    segment_loss_text = extract_trained_text("formatted", "loss_spans").alias("trained")
    parsed_segment = F.struct(
        "segment", "overflow", lines.alias("lines"), segment_loss_text
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("read"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
        F.try_sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )
    all_lines = F.flatten("read.lines")
    loss_text = F.array_join("read.trained", "")
    return conversations.select(
        "conv_id",
        F.size(all_lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    parts = F.when(F.size("parts") > 0, F.col("parts")).otherwise(F.array(F.lit(None)))
    return turns.select(
        "conv_id",
        F.floor(turn / segment_turns).alias("segment"),
        turn.alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        parts.alias("parts"),
    )


def _with_overflow(turns: DataFrame, max_turns: int) -> DataFrame:
    """Add ``overflow``, the zero-based index of each chunk of ``max_turns`` turns in a segment."""
    # Struct equality is null-safe, so the conversation with a null id is split too.
    turns = turns.withColumn("place", F.struct("conv_id", "segment"))
    oversized = materialize(
        turns.groupBy("place").count().filter(F.col("count") > max_turns)
    )
    if oversized.isEmpty():
        return turns.withColumn("overflow", F.lit(0).cast("long"))

    offsets = materialize(
        with_offsets(oversized, ["place"], first=F.col("count")).drop("count")
    )
    joined = lookup_join(turns, offsets, "place", "left")
    sort_keys = ["place", "turn", "role", "parts"]
    numbered = with_offsets(
        joined.filter("first IS NOT NULL"), sort_keys, number=F.lit(1)
    )
    all_turns = numbered.unionByName(
        joined.filter("first IS NULL"), allowMissingColumns=True
    )
    return all_turns.withColumn(
        "overflow", F.expr(f"coalesce((number - first) div {max_turns}, 0)")
    )


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def _part_result(content: Column, n_tokens: Column) -> Column:
    return F.struct(content.alias("content"), n_tokens.cast("long").alias("n_tokens"))


def _placeholder(part_type: str, n_tokens: Column) -> Column:
    return _part_result(F.lit(f"<|{part_type}|>"), F.greatest(n_tokens, F.lit(1)))
