"""Chat formatting for turns made of typed content parts, using only built-in Spark functions.

Assistant turns render as ``<s>assistant\\n...</s>``, and all others as ``[INST]role\\n...[/INST]``. Image, audio and
document parts render as placeholders such as ``<|image|>``; the n-th placeholder corresponds to the n-th attachment.
Every control token starts with ``<`` or ``[``, and both are escaped in text and roles, so content cannot inject a turn.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from lotlake.functions.binding import let

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT_TYPES = ("image", "audio", "document")

ASSISTANT = "assistant"
ASSISTANT_DELIMITERS = ("<s>", "</s>")
NON_ASSISTANT_DELIMITERS = ("[INST]", "[/INST]")
TURNS_PER_SEGMENT = 256

_TEXT_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "&#10;"}


class PartVisitor(ABC):
    """Builds an expression that dispatches on part type. Null parts and unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(coalesce(part["text"], lit(""))))
        )

    @abstractmethod
    def text(self, text: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


class PartRenderer(PartVisitor):
    """Renders a part as escaped text or an attachment placeholder."""

    def text(self, text: Column) -> Column:
        return _escape(text, _TEXT_ESCAPES)

    def image(self, part: Column) -> Column:
        return lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenEstimator(PartVisitor):
    """Estimates a part's token count, using byte length for text. A null or out-of-range size counts as one unit."""

    bytes_per_token: int = 4
    tokens_per_turn: int = 4
    tile_pixels: int = 448
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1024

    def text(self, text: Column) -> Column:
        return ceil(octet_length(text) / self.bytes_per_token)

    def image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _size_to_units(part[dimension] / self.tile_pixels)
            for dimension in ("width", "height")
        )
        return tiles_x * tiles_y * self.tokens_per_tile

    def audio(self, part: Column) -> Column:
        return _size_to_units(part["seconds"]) * self.tokens_per_second

    def document(self, part: Column) -> Column:
        return _size_to_units(part["pages"]) * self.tokens_per_page


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a ``PART_SCHEMA`` struct of the given type. Omitted fields are null."""
    field_names = ("text", "uri", "width", "height", "seconds", "pages")
    if unknown := fields.keys() - set(field_names):
        raise ValueError(f"a part has no fields {sorted(unknown)}")
    return struct(
        lit(part_type), *(fields.get(name, lit(None)) for name in field_names)
    ).cast(PART_SCHEMA)


def format_segments(
    turns: DataFrame, estimator: TokenEstimator = TokenEstimator(), key: str = "conv_id"
) -> DataFrame:
    """Format rows of ``turn``, ``role`` and ``parts`` into one row per conversation and ``segment``.

    A segment spans ``TURNS_PER_SEGMENT`` turn numbers, so a typical conversation fits in one, while a very long one
    is distributed across tasks. Each output row has the ``formatted`` text, ``n_turns`` and the estimated ``n_tokens``
    including attachments. Its ``loss_spans`` cover the assistant's text parts, and its ``attachments`` have ``type``,
    ``uri`` and ``n_tokens``. Both have a zero-based ``start`` and a ``length`` in code points.

    Null turn numbers sort last, and ties are broken by role and then content. Duplicate rows are kept as separate
    turns. A null role, text or parts array is treated as empty, and rows with a null key form one conversation.
    Other columns are ignored. Empty input produces no rows.
    """
    parts = coalesce(col("parts").cast(f"array<{PART_SCHEMA}>"), array())
    rendered = turns.select(
        col(key).alias("key"),
        floor(col("turn") / TURNS_PER_SEGMENT).alias("segment"),
        "turn",
        "role",
        array_join(transform(parts, PartRenderer().visit), "").alias("body"),
        transform(parts, lambda part: _part_metadata(part, estimator)).alias("parts"),
    )

    is_assistant = col("role").eqNullSafe(ASSISTANT)
    open_tag, close_tag = (
        when(is_assistant, assistant_tag).otherwise(other_tag)
        for assistant_tag, other_tag in zip(
            ASSISTANT_DELIMITERS, NON_ASSISTANT_DELIMITERS
        )
    )
    header = concat(
        open_tag, _escape(coalesce("role", lit("")), _ROLE_ESCAPES), lit("\n")
    )
    text = concat(header, "body", close_tag)
    turn_window = Window.partitionBy("key", "segment").orderBy(
        "turn", asc_nulls_last("role"), "body", "parts"
    )
    with_end_offsets = rendered.withColumn(
        "end",
        F.sum(length(text)).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    with_part_offsets = with_end_offsets.withColumn(
        "parts",
        _with_start_offsets(col("parts"), col("end") - length(text) + length(header)),
    )

    turn = struct(
        "end",
        text.alias("formatted"),
        transform(
            F.filter(
                "parts",
                lambda part: is_assistant
                & part["type"].isNull()
                & (part["length"] > 0),
            ),
            lambda part: struct(
                part["start"].alias("start"), part["length"].alias("length")
            ),
        ).alias("loss_spans"),
        F.filter("parts", lambda part: part["type"].isNotNull()).alias("attachments"),
    )
    token_count = _array_sum(col("parts.n_tokens")) + estimator.tokens_per_turn
    aggregated = with_part_offsets.groupBy("key", "segment").agg(
        sort_array(collect_list(turn)).alias("pieces"),
        count("*").alias("n_turns"),
        F.sum(token_count).alias("n_tokens"),
    )
    return aggregated.select(
        col("key").alias(key), "segment", *_concat_pieces(), "n_turns", "n_tokens"
    )


def merge_segments(segments: DataFrame, key: str = "conv_id") -> DataFrame:
    """Concatenate segments into one row per conversation. Each conversation must fit in a single row."""
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(asc_nulls_last("segment"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offsets = segments.withColumn(
        "before", coalesce(F.sum(length("formatted")).over(preceding_window), lit(0))
    )
    shifted_spans = (
        transform(
            name, lambda span: span.withField("start", span["start"] + col("before"))
        ).alias(name)
        for name in ("loss_spans", "attachments")
    )
    aggregated = with_offsets.groupBy(key).agg(
        sort_array(collect_list(struct("before", "formatted", *shifted_spans))).alias(
            "pieces"
        ),
        F.sum("n_turns").alias("n_turns"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return aggregated.select(key, *_concat_pieces(), "n_turns", "n_tokens")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with ``role`` and ``text``. Placeholders stay in the text."""

    def parse_turn(raw_turn: Column) -> Column:
        role, text = (
            regexp_extract(raw_turn, r"(?s)^(?:<s>|\[INST\])([^\n]*)\n(.*)", group)
            for group in (1, 2)
        )
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(formatted, r"</s>|\[/INST\]"), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by ``loss_spans``."""
    substrings = transform(
        loss_spans, lambda span: substring(formatted, span["start"] + 1, span["length"])
    )
    return _unescape(array_join(substrings, ""), _TEXT_ESCAPES)


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for plain, escaped in escapes.items():
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return _escape(
        text, {escaped: plain for plain, escaped in reversed(escapes.items())}
    )


def _size_to_units(size: Column) -> Column:
    return when(size.between(1, 2**24), ceil(size)).otherwise(1)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _part_metadata(part: Column, estimator: TokenEstimator) -> Column:
    """Return a part's type, URI, token count and rendered length. The type is null except for attachments."""
    return struct(
        when(part["type"].isin(*ATTACHMENT_TYPES), part["type"]).alias("type"),
        part["uri"].alias("uri"),
        estimator.visit(part).alias("n_tokens"),
        length(PartRenderer().visit(part)).alias("length"),
    )


def _with_start_offsets(parts: Column, base_offset: Column) -> Column:
    def add_offsets(lengths: Column, start: Column) -> Column:
        return transform(
            parts,
            lambda part, i: part.withField(
                "start", start + _array_sum(F.slice(lengths, 1, i))
            ),
        )

    return let(
        parts["length"],
        lambda lengths: let(base_offset, lambda start: add_offsets(lengths, start)),
    )


def _concat_pieces() -> list[Column]:
    spans = (
        flatten(col("pieces")[name]).alias(name)
        for name in ("loss_spans", "attachments")
    )
    return [array_join("pieces.formatted", "").alias("formatted"), *spans]
