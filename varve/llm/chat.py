"""Format conversations as training text with a loss mask and a list of attachments.

A turn's content is a list of typed parts, each rendered by a visitor. Text is rendered inline.
Images, audio clips and documents become placeholders that the trainer later expands into tokens::

    <s><|role|>user<|content|>What is this?
    <|image|></s><|role|>assistant<|content|>A heron.</s>

Control strings in roles and text are escaped with a backslash after their first character, so
content cannot be mistaken for template markup. ``parse_turns`` unescapes them. Only built-in Spark
functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN = "<s>"
ROLE = "<|role|>"
CONTENT = "<|content|>"
END = "</s>"
MARKERS_PER_TURN = 3
# Separate parts so that a control string cannot form across a part boundary.
PART_SEPARATOR = "\n"

PART_TYPE = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

# Regex pairs of (first character, remainder) for each control string. Covers this template's
# markers and the instruction brackets that many tokenizers reserve.
CONTROL_STRINGS = (("<", r"\||/?s>"), (r"\[", r"/?INST\]"))


def escape(text: Column) -> Column:
    """Insert a backslash into every control string, including those already escaped."""
    pattern = "|".join(rf"{first}(?=\\*+(?:{rest}))" for first, rest in CONTROL_STRINGS)
    return F.regexp_replace(text, f"({pattern})", r"$1\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` by removing one backslash from every escaped control string."""
    pattern = "|".join(rf"{first}(?=\\++(?:{rest}))" for first, rest in CONTROL_STRINGS)
    return F.regexp_replace(text, rf"({pattern})\\", "$1")


def make_text_parts(text: Column) -> Column:
    """Build the parts array for a text-only turn."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_TYPE))


@dataclass(frozen=True)
class PartVisitor:
    """Visitor that renders each part type and computes its expanded token count.

    The fields are the token rates of the model's encoders; the text rate is an estimate. An
    attachment of unknown size counts as one patch, second or page. Override a ``visit_*`` method
    to customize these rules.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Render a part as a struct of ``type``, ``rendered``, ``uri`` and ``tokens``.

        Unknown part types are treated as text.
        """
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        tokens = F.octet_length(text) / self.bytes_per_token
        return _make_rendered_part(
            "text", escape(text), F.lit(None).cast("string"), tokens
        )

    def visit_image(self, part: Column) -> Column:
        patches_x, patches_y = (
            F.ceil(_size_or_default(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return _make_placeholder_part("image", part, patches_x * patches_y)

    def visit_audio(self, part: Column) -> Column:
        return _make_placeholder_part(
            "audio", part, _size_or_default(part["seconds"]) * self.tokens_per_second
        )

    def visit_document(self, part: Column) -> Column:
        return _make_placeholder_part(
            "document", part, _size_or_default(part["pages"]) * self.tokens_per_page
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    target_role: str = "assistant",
    segment_turns: int | None = None,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_TYPE``).

    Returns one row per ``conv_id`` and ``segment``:

    - ``formatted``: the training text.
    - ``loss_spans``: zero-based ``start`` and ``length``, in code points, of each text part from
      ``target_role``.
    - ``attachments``: ``type``, ``uri``, ``tokens`` and ``start`` of each placeholder, in order.
    - ``expanded_tokens``: the token count after placeholder expansion, including markers.

    By default each conversation is a single segment, numbered 0. Setting ``segment_turns`` splits
    it at every multiple of that turn number, which limits row size and distributes very large
    conversations across tasks.

    Each input row is a turn; duplicates are not removed. Turns are ordered by ``turn`` (nulls
    last), then by role and content. A null role, text or parts array is treated as empty, and rows
    with a null ``conv_id`` form one conversation. Other columns are dropped, and empty input
    produces empty output.
    """
    segment = (
        F.floor(F.col("turn") / segment_turns)
        if segment_turns
        else F.lit(0).cast("long")
    )
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    role = F.coalesce("role", F.lit(""))
    prepared_turns = turns.select(
        "conv_id",
        segment.alias("segment"),
        "turn",
        role.alias("role"),
        F.transform(parts, visitor.visit).alias("parts"),
    )

    header = F.concat(F.lit(ROLE), escape(F.col("role")), F.lit(CONTENT))
    rendered = F.concat(
        header, F.array_join("parts.rendered", PART_SEPARATOR), F.lit(END)
    )
    cumulative_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy(F.asc_nulls_last("turn"), "role", "parts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turn_start = (
        len(BEGIN)
        + F.sum(F.length(rendered)).over(cumulative_window)
        - F.length(rendered)
    )
    part_spans = _with_offsets(F.col("parts"), F.col("start") + F.length(header))
    is_target = F.col("role") == target_role
    turn = F.struct(
        "start",
        rendered.alias("rendered"),
        _select_struct_fields(
            F.filter(part_spans, lambda part: is_target & (part["type"] == "text")),
            "start",
            "length",
        ).alias("loss_spans"),
        _select_struct_fields(
            F.filter(part_spans, lambda part: part["type"] != "text"),
            "type",
            "uri",
            "tokens",
            "start",
        ).alias("attachments"),
    )
    tokens = _array_sum(F.col("parts.tokens")) + MARKERS_PER_TURN
    return (
        prepared_turns.withColumn("start", turn_start)
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum(tokens).alias("tokens"),
        )
        .select(
            "conv_id",
            "segment",
            F.concat(F.lit(BEGIN), F.array_join("turns.rendered", "")).alias(
                "formatted"
            ),
            F.flatten("turns.loss_spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
            (F.col("tokens") + 1).alias("expanded_tokens"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(F.substring_index(turn, CONTENT, 1), ROLE, -1)
        text = F.split_part(turn, F.lit(CONTENT), F.lit(2))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.filter(F.split(formatted, END), lambda turn: turn != ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def _make_rendered_part(
    part_type: str, rendered: Column, uri: Column, tokens: Column
) -> Column:
    return F.struct(
        F.lit(part_type).alias("type"),
        rendered.alias("rendered"),
        uri.alias("uri"),
        F.ceil(tokens).alias("tokens"),
    )


def _make_placeholder_part(part_type: str, part: Column, tokens: Column) -> Column:
    return _make_rendered_part(
        part_type, F.lit(f"<|{part_type}|>"), part["uri"], tokens
    )


def _size_or_default(size: Column) -> Column:
    is_valid = (size > 0) & (size < float("inf"))
    return F.when(is_valid, size.cast("double")).otherwise(1.0)


def _with_offsets(parts: Column, base_offset: Column) -> Column:
    """Add ``start`` and ``length`` fields to each rendered part, starting at ``base_offset``."""

    def add_offset(part: Column, index: Column) -> Column:
        prev_lengths = F.transform(
            F.slice(parts, 1, index), lambda p: F.length(p["rendered"])
        )
        start = base_offset + _array_sum(prev_lengths) + index * len(PART_SEPARATOR)
        return part.withField("start", start).withField(
            "length", F.length(part["rendered"])
        )

    return F.transform(parts, add_offset)


def _select_struct_fields(structs: Column, *names: str) -> Column:
    return F.transform(
        structs, lambda item: F.struct(*(item[name].alias(name) for name in names))
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
