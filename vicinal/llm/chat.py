"""Format conversations with typed content parts as training text.

Each turn is rendered as ``<turn ROLE>CONTENT</turn>`` followed by a newline. Text parts are
XML-escaped, which prevents marker injection and makes the original text recoverable. Image, audio
and document parts are rendered as numbered placeholders such as ``<image 1>``, which the trainer
later expands to the recorded number of tokens.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from vicinal.llm.expressions import WORD_PATTERN, column, let, text_or_empty
from vicinal.llm.frames import materialise
from vicinal.plans.ordering import number_within_groups

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "milliseconds": "int",
    "pages": "int",
}

# XML entities. Order matters: the ampersand must be escaped first and unescaped last.
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
_TURN_PATTERN = r"(?s)<turn ([^>]*)>(.*?)</turn>\n"


def escape(text: Column) -> Column:
    """XML-escape the text so that it cannot open or close a marker."""
    for char, entity in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def unescape(text: Column) -> Column:
    """Restore text escaped by :func:`escape`."""
    for char, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return text


def make_piece(
    kind: str, n_tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    """Build an output piece. One without ``text`` is an attachment, rendered as a placeholder."""
    return F.struct(
        F.lit(kind).alias("kind"),
        n_tokens.cast("long").alias("n_tokens"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts content parts to pieces with :func:`make_piece`. Subclass to support other models.

    Text token counts are approximated by word counts. An attachment with a missing or non-positive
    size defaults to the minimum for its type: one tile, one frame or one page.
    """

    tile_pixels: int = 448
    tokens_per_tile: int = 256
    milliseconds_per_token: int = 40
    tokens_per_page: int = 1024

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type, treating a null type as text."""
        kind = F.coalesce(F.lower(part["type"]), F.lit("text"))
        return (
            F.when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        text = F.coalesce(part["text"], F.lit(""))
        return make_piece(
            "text", F.regexp_count(text, F.lit(WORD_PATTERN)), text=escape(text)
        )

    def visit_image(self, part: Column) -> Column:
        tiles_x, tiles_y = (
            _count_units(part[dim], self.tile_pixels) for dim in ("width", "height")
        )
        return make_piece(
            "image", tiles_x * tiles_y * self.tokens_per_tile, uri=part["uri"]
        )

    def visit_audio(self, part: Column) -> Column:
        n_frames = _count_units(part["milliseconds"], self.milliseconds_per_token)
        return make_piece("audio", n_frames, uri=part["uri"])

    def visit_document(self, part: Column) -> Column:
        return make_piece(
            "document",
            _count_units(part["pages"], 1) * self.tokens_per_page,
            uri=part["uri"],
        )

    def visit_unknown(self, part: Column) -> Column:
        return make_piece("attachment", F.lit(1), uri=part["uri"])


def _count_units(size: Column, unit_size: int) -> Column:
    return F.greatest(F.ceil(size / unit_size), F.lit(1))


def _normalise_parts(col_name: str, data_type: DataType) -> Column:
    """Convert a text or struct-array column to an array of parts with all ``PART_FIELDS``."""

    def build_part(values: dict[str, Column]) -> Column:
        return F.struct(
            *(F.lit(values.get(f)).cast(t).alias(f) for f, t in PART_FIELDS.items())
        )

    if not isinstance(data_type, ArrayType):
        return F.array(build_part({"text": text_or_empty(col_name)}))
    fields = data_type.elementType.names
    parts = F.transform(
        column(col_name), lambda part: build_part({f: part[f] for f in fields})
    )
    return F.coalesce(parts, F.array())


def format_chats(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    *,
    content_col: str = "text",
    loss_role: str = "assistant",
    segment_turns: int | None = None,
    prompt_role: str = "user",
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and content (text or typed parts) as chats.

    Returns one row per ``conv_id`` with ``n_turns``, ``formatted``, ``loss_spans`` covering the
    text of ``loss_role``, ``attachments`` in placeholder order, ``attachment_tokens`` and
    ``n_tokens``, the length after placeholder expansion. Positions are zero-based, end-exclusive
    code point offsets; loss spans also include byte offsets.

    Each row is built in a single task and is limited to 2 GB. For very long conversations, set
    ``segment_turns`` to get one row per ``segment`` instead. Turns are bucketed by that size, and
    a new segment starts at the first ``prompt_role`` turn in each bucket after the first, so a
    response is never separated from its prompt. Positions and placeholders restart in each row.

    A null role or content is treated as empty, and texts are never truncated. Null turn numbers
    sort last. Duplicate turn numbers are all kept, with ties broken by role and content. Null ids
    are grouped into one conversation. Other columns are ignored regardless of name, and empty
    input yields empty output.
    """
    content_type = turns.select(column(content_col)).schema[0].dataType
    parts = _normalise_parts(content_col, content_type).alias("parts")
    normalised = turns.select(
        "conv_id", "turn", text_or_empty("role").alias("role"), parts
    )
    keys = ["conv_id"]
    if segment_turns is not None:
        normalised = _with_segments(normalised, segment_turns, prompt_role)
        keys = [*keys, "segment"]
    return _assemble_chats(
        _assign_positions(_flatten_turns(normalised, keys, visitor), keys),
        keys,
        loss_role,
    )


def _turn_order() -> list[Column | str]:
    return [F.asc_nulls_last("turn"), "role", "parts"]


def _with_segments(turns: DataFrame, segment_turns: int, prompt_role: str) -> DataFrame:
    """Add ``segment``, ranking turns across partitions so no task needs a whole conversation."""
    if segment_turns < 1:
        raise ValueError("segment_turns must be positive")
    keyed = turns.withColumn("chat", F.xxhash64("conv_id"))
    bucket_no = F.floor(F.col("rank") / segment_turns).alias("number")
    ranked = number_within_groups(keyed, "chat", _turn_order(), "rank")
    ranked = ranked.withColumn("run", F.struct("conv_id", bucket_no))
    can_start_segment = (F.col("role") == prompt_role) & (
        F.col("rank") >= segment_turns
    )
    buckets = ranked.groupBy("run").agg(
        F.min(F.when(can_start_segment, F.col("rank"))).alias("cut")
    )
    n_splits = F.count("cut").over(
        Window.partitionBy("run.conv_id").orderBy("run.number")
    )
    segment = F.col("n_cuts") - F.when(F.col("rank") < F.col("cut"), 1).otherwise(0)
    joined = ranked.join(buckets.withColumn("n_cuts", n_splits), "run")
    return joined.select(*turns.columns, segment.alias("segment"))


def _flatten_turns(
    turns: DataFrame, keys: list[str], visitor: PartVisitor
) -> DataFrame:
    """Explode turns into one row per marker or part, indexed by ``turn_no`` and ``piece_no``."""
    turn_window = Window.partitionBy(*keys).orderBy(*_turn_order())
    opening_marker = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    pieces = F.concat(
        F.array(make_piece("marker", F.lit(1), text=opening_marker)),
        F.transform("parts", visitor.visit),
        F.array(make_piece("marker", F.lit(1), text=F.lit("</turn>\n"))),
    )
    turn_cols = [*keys, "turn", "turn_no", "role"]
    return (
        turns.withColumn("turn_no", F.row_number().over(turn_window))
        .select(*turn_cols, F.posexplode(pieces).alias("piece_no", "piece"))
        .select(*turn_cols, "piece_no", "piece.*")
    )


def _assign_positions(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Number the attachments, and add each piece's rendered text (``shown``) and offsets."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("turn_no", "piece_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sizes = {"": F.length("shown"), "byte_": F.octet_length("shown")}
    return (
        pieces.withColumn(
            "number", F.count_if(F.isnull("text")).over(cumulative_window)
        )
        .withColumn(
            "shown", F.coalesce("text", F.format_string("<%s %d>", "kind", "number"))
        )
        .withColumns(
            {
                f"{prefix}end": F.sum(size).over(cumulative_window)
                for prefix, size in sizes.items()
            }
        )
        .withColumns(
            {
                f"{prefix}start": F.col(f"{prefix}end") - size
                for prefix, size in sizes.items()
            }
        )
    )


def _assemble_chats(pieces: DataFrame, keys: list[str], loss_role: str) -> DataFrame:
    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    is_non_empty = F.col("shown") != ""
    is_attachment = F.isnull("text")
    is_loss_target = (
        is_non_empty & (F.col("kind") == "text") & (F.col("role") == loss_role)
    )
    attachment_fields = ["number", "kind", "uri", "turn", "start", "end", "n_tokens"]
    return pieces.groupBy(*keys).agg(
        F.max("turn_no").cast("long").alias("n_turns"),
        F.concat_ws("", collect_sorted(is_non_empty, "start", "shown")["shown"]).alias(
            "formatted"
        ),
        collect_sorted(is_loss_target, "start", "end", "byte_start", "byte_end").alias(
            "loss_spans"
        ),
        collect_sorted(is_attachment, *attachment_fields).alias("attachments"),
        F.sum(F.when(is_attachment, F.col("n_tokens")).otherwise(0)).alias(
            "attachment_tokens"
        ),
        F.sum("n_tokens").alias("n_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """Parse a formatted chat into each turn's ``role`` and ``text``, keeping placeholders."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def text_under_loss(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    # Byte offsets allow direct indexing; character offsets would require a scan from the start.
    def extract_span(content: Column, span: Column) -> Column:
        start = span["byte_start"].cast("int")
        end = span["byte_end"].cast("int")
        return unescape(F.substring(content, start + 1, end - start).cast("string"))

    content = formatted.cast("binary")
    return F.concat_ws(
        "",
        let(content, lambda c: F.transform(loss_spans, lambda s: extract_span(c, s))),
    )


def chat_digests(chats: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of the turns and loss text parsed from formatted chats.

    Comparing these with the source's digests verifies that formatting neither lost nor added content.
    """
    parsed = chats.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        text_under_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def chat_round_trip(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Format all conversations, parse them back, and return digests of the parsed content."""
    turns = spark.read.parquet(f"{sf_dir}/conversations.parquet")
    return materialise(chat_digests(format_chats(turns)), output)


# DuckDB reference query that computes chat_round_trip's expected result from the source rows.
CHAT_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), parts AS (
    SELECT *, role || chr(10) || text || chr(10) AS line,
           if(role = 'assistant', text, '') AS loss,
           replace(replace(replace(role || text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS shown
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(line, '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
       sum(length(loss))::BIGINT AS loss_chars,
       sha256(string_agg(loss, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
       sum(length('<turn ></turn>' || chr(10) || shown))::BIGINT AS formatted_chars
FROM parts GROUP BY conv_id
"""
