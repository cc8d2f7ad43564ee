"""Fill-in-the-middle (FIM) transformation of training documents, using piece tables.

A *piece table* is a column of descriptors ``(buffer, start, length)`` over two immutable buffers of
UTF-8 bytes: the row's text and the concatenated sentinels. A document starts as a single
descriptor, which is split and then permuted into a FIM format; the inverse permutation restores
it. No bytes are copied until a table is rendered, and hashes are streamed over the descriptors.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the
Middle" (2022). All operations are row-wise projections, so no shuffle is needed.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, permutations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.llm.buffers import sizes_to_offsets, unpack_binary
from vicinal.llm.expressions import column, let, text_or_empty
from vicinal.llm.frames import materialise, with_struct_fields

# Matches a word with its leading whitespace, or the trailing whitespace of a text.
UNIT_PATTERN = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"

TEXT, SENTINELS = range(2)
PREFIX, MIDDLE, SUFFIX = PARTS = range(3)
FIM_FORMATS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


@dataclass(frozen=True)
class InfillSettings:
    """FIM settings: ``percent`` of documents are transformed, ``spm_percent`` of those suffix-first.

    ``sentinels`` mark the start of the prefix, middle and suffix. Split points fall between matches
    of the ``unit`` regex, which must cover any text without gaps.
    """

    percent: int = 50
    spm_percent: int = 80
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    unit: str = UNIT_PATTERN
    seed: int = 42

    def __post_init__(self) -> None:
        nested = any(a in b for a, b in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                "Sentinels that contain or overlap each other cannot be found again"
            )

    @property
    def sentinel_buffer(self) -> bytes:
        return "".join(self.sentinels).encode()

    def sentinel(self, part: int) -> Column:
        """Return the descriptor of the sentinel that precedes ``part``."""
        offsets = list(
            accumulate((len(text.encode()) for text in self.sentinels), initial=0)
        )
        return piece_descriptor(
            SENTINELS, offsets[part], offsets[part + 1] - offsets[part]
        )


def piece_descriptor(
    buffer: Column | int, start: Column | int, length: Column | int
) -> Column:
    fields = {"buffer": buffer, "start": start, "length": length}
    return F.struct(
        *(F.lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def split_first_piece(pieces: Column, n_bytes: Column) -> Column:
    """Split the first descriptor of a piece table in two at byte offset ``n_bytes``."""

    def split(pieces: Column) -> Column:
        first = pieces[0]
        head = piece_descriptor(first["buffer"], first["start"], n_bytes)
        tail = piece_descriptor(
            first["buffer"], first["start"] + n_bytes, first["length"] - n_bytes
        )
        return F.concat(F.array(head, tail), F.slice(pieces, 2, F.size(pieces)))

    return let(pieces, split)


def render_pieces(
    pieces: Column, text: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Render a piece table as a string."""

    def render_piece(piece: Column) -> Column:
        text_buffer = F.when(piece["buffer"] == TEXT, text.cast("binary"))
        buffer = text_buffer.otherwise(F.lit(settings.sentinel_buffer))
        return F.substring(buffer, piece["start"] + 1, piece["length"]).cast("string")

    return F.concat_ws("", F.transform(pieces, render_piece))


def streamed_sha256(
    pieces: Column, text: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Return the hex SHA-256 of the :func:`render_pieces` output without building the string."""
    sentinel_buffer = settings.sentinel_buffer

    def hash_batch(tables: pa.Array, texts: pa.Array) -> pa.Array:
        data, text_offsets = unpack_binary(texts)
        descriptors = list(
            zip(
                *(field.to_pylist() for field in tables.flatten().flatten()),
                strict=True,
            )
        )
        table_offsets = sizes_to_offsets(tables.value_lengths().to_numpy())
        digests = []
        for text_start, (table_start, table_end) in zip(
            text_offsets, pairwise(table_offsets), strict=False
        ):
            buffers = {TEXT: data[text_start:], SENTINELS: sentinel_buffer}
            hasher = hashlib.sha256()
            for buffer, start, length in descriptors[table_start:table_end]:
                hasher.update(buffers[buffer][start : start + length])
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return F.arrow_udf(hash_batch, "string")(pieces, text)


def fill_in_middle(
    docs: DataFrame,
    settings: InfillSettings = InfillSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split each document into prefix, middle and suffix, and reorder them into a FIM format.

    Adds ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (code points; null if plain),
    the reordered ``pieces`` and the rendered ``output``. The id seeds the split points and format.

    Null texts and ids are treated as empty strings. Texts that are empty or contain a sentinel stay
    plain, and long texts are not truncated. Equal split points give an empty middle. Duplicate rows
    produce identical output. Other columns pass through, unless a new column replaces them. Empty
    input gives an empty result.
    """
    seeded_id = F.concat(F.lit(f"{settings.seed}:"), text_or_empty(id_col))
    inputs = F.struct(
        text_or_empty(text_col).alias("text"), F.sha2(seeded_id, 256).alias("hash")
    )

    def transform(inputs: Column) -> Column:
        text = inputs["text"]
        hash_chunks = (F.substring(inputs["hash"], 1 + 8 * i, 8) for i in range(4))
        *split_draws, fim_draw, spm_draw = (
            F.conv(chunk, 16, 10).cast("long") for chunk in hash_chunks
        )
        has_sentinel = F.exists(
            F.lit(list(settings.sentinels)), lambda sentinel: text.contains(sentinel)
        )
        fim_format = (
            F.when(
                (text == "") | (fim_draw % 100 >= settings.percent) | has_sentinel,
                "plain",
            )
            .when(spm_draw % 100 < settings.spm_percent, "spm")
            .otherwise("psm")
        )
        splits = let(
            F.regexp_extract_all(text, F.lit(settings.unit), 0),
            lambda u: _choose_split_points(u, *split_draws),
        )
        return let(
            fim_format,
            lambda fmt: let(
                splits, lambda splits: _build_infill_pieces(text, splits, fmt, settings)
            ),
        )

    return with_struct_fields(docs, let(inputs, transform))


def _choose_split_points(
    units: Column, first_draw: Column, second_draw: Column
) -> Column:
    """Return ``n_units`` and the ``early`` and ``late`` split offsets, in ``chars`` and ``bytes``."""

    def offset_after(n_units: Column) -> Column:
        return let(
            F.array_join(F.slice(units, 1, n_units.cast("int")), ""),
            lambda t: F.struct(
                F.length(t).alias("chars"), F.octet_length(t).alias("bytes")
            ),
        )

    positions = [draw % (F.size(units) + 1) for draw in (first_draw, second_draw)]
    return F.struct(
        F.size(units).cast("long").alias("n_units"),
        offset_after(F.least(*positions)).alias("early"),
        offset_after(F.greatest(*positions)).alias("late"),
    )


def _build_infill_pieces(
    text: Column, splits: Column, fim_format: Column, settings: InfillSettings
) -> Column:
    middle_start = splits["early"]
    middle_end = splits["late"]
    unsplit = _single_piece_table(text)
    parts = split_first_piece(
        split_first_piece(unsplit, middle_end["bytes"]), middle_start["bytes"]
    )

    def permute(order: Sequence[int]) -> Column:
        def with_sentinels(parts: Column) -> Column:
            return F.array(
                *(d for part in order for d in (settings.sentinel(part), parts[part]))
            )

        return let(parts, with_sentinels)

    def build_result(pieces: Column) -> Column:
        return F.struct(
            splits["n_units"].alias("n_units"),
            fim_format.alias("form"),
            F.when(fim_format != "plain", middle_start["chars"])
            .cast("long")
            .alias("prefix_chars"),
            F.when(fim_format != "plain", middle_chars)
            .cast("long")
            .alias("middle_chars"),
            pieces.alias("pieces"),
            render_pieces(pieces, text, settings).alias("output"),
        )

    middle_chars = middle_end["chars"] - middle_start["chars"]
    return let(_select_by_format(fim_format, permute, unsplit), build_result)


def restore_original_pieces(
    output: Column, fim_format: Column, settings: InfillSettings = InfillSettings()
) -> Column:
    """Return a piece table for the original text, using ``output`` as the text buffer.

    The parts are located by their sentinels and reordered with the format's inverse permutation.
    """

    def invert(order: Sequence[int]) -> Column:
        def extract_parts(offsets: Column) -> Column:
            starts = [
                offsets[i] + settings.sentinel(part)["length"]
                for i, part in enumerate(order)
            ]
            pieces = [
                piece_descriptor(TEXT, start, offsets[i + 1] - start)
                for i, start in enumerate(starts)
            ]
            return F.array(*(pieces[order.index(part)] for part in PARTS))

        leading_texts = (
            F.substring_index(output, settings.sentinels[part], 1) for part in order
        )
        return let(
            F.array(*map(F.octet_length, (*leading_texts, output))), extract_parts
        )

    return _select_by_format(fim_format, invert, _single_piece_table(output))


def restore_texts(
    infilled_df: DataFrame,
    settings: InfillSettings = InfillSettings(),
    *,
    output_col: str = "output",
    form_col: str = "form",
) -> DataFrame:
    """Invert :func:`fill_in_middle`, adding the original text as a ``restored`` column.

    A null output is treated as empty, and a null or unknown format as plain.
    """
    output = text_or_empty(output_col)
    pieces = restore_original_pieces(output, column(form_col), settings)
    return infilled_df.withColumn("restored", render_pieces(pieces, output, settings))


def _single_piece_table(text: Column) -> Column:
    return F.array(piece_descriptor(TEXT, 0, F.octet_length(text)))


def _select_by_format(
    fim_format: Column, reorder: Callable[[Sequence[int]], Column], plain: Column
) -> Column:
    psm = reorder(FIM_FORMATS["psm"])
    spm = reorder(FIM_FORMATS["spm"])
    return (
        F.when(fim_format == "psm", psm).when(fim_format == "spm", spm).otherwise(plain)
    )


def piece_table_infill(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Apply FIM to about half the documents, restore them, and hash both versions."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    restored_pieces = restore_original_pieces(F.col("output"), F.col("form"))
    digests = fill_in_middle(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        streamed_sha256(F.col("pieces"), text_or_empty("text")).alias("output_sha256"),
        streamed_sha256(restored_pieces, F.col("output")).alias("restored_sha256"),
    )
    return materialise(digests, output)


# DuckDB reference query that validates piece_table_infill using plain slicing.
INFILL_DIGESTS = f"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{UNIT_PATTERN}') AS units,
           [('0x' || sha256('42:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS h
    FROM documents
), placed AS (
    SELECT *, len(units) AS n, list_sort([h[1] % (n + 1), h[2] % (n + 1)]) AS cuts,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(units[1:cuts[1]], ''), '') AS p,
           coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS m,
           coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS s
    FROM placed
)
SELECT doc_id, n, form, if(form = 'plain', NULL, length(p)) AS prefix_chars,
       if(form = 'plain', NULL, length(m)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN concat('<P>', p, '<S>', s, '<M>', m)
                        WHEN 'spm' THEN concat('<S>', s, '<P>', p, '<M>', m)
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM parts
"""
