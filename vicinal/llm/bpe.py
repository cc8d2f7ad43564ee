r"""Byte-level BPE encoding and decoding using a memory-mapped lexicon of frequent words.

1. Spark computes word counts over the whole corpus.
2. The most frequent words and their token ids are compiled into a minimal acyclic finite-state
   transducer (FST), saved as a single file that every task memory-maps.
3. Tasks look up words in the FST and fall back to exact BPE merging on a miss, so the ids match
   those of the tokenizers library. Encoding and decoding require no shuffle.

Token ids are integer arrays or, if ``packed``, the little-endian uint32 buffers that training jobs
read from disk. Pre-tokenization is a vectorised, per-batch equivalent of the standard regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import json
import os
import re
import sys
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers.pre_tokenizers import ByteLevel

from vicinal.kernels.batches import concat_ranges
from vicinal.llm.buffers import sizes_to_offsets, pack_binary, slices, unpack_binary
from vicinal.llm.expressions import column, text_or_empty
from vicinal.llm.frames import BatchConverter, convert_column, materialise
from vicinal.plans.scratch import scratch_path
from vicinal.sources.folders import Location

TOKENIZER_FILE = "byte_bpe_50k.json"

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
# Contraction suffixes that the regex matches together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_NO_MERGE = np.iinfo(np.int32).max

_END_OF_WORD = 0
# Byte b maps to input label b + 1; label 0 is reserved for end of word.
_N_LABELS = 257

_Arc = tuple[int, int, tuple[int, ...]]

# Longer words are excluded from the lexicon and, like rare words, fall back to BPE merging.
MAX_WORD_BYTES = 64

_COUNT_BUFFER_SIZE = 500_000


class PreTokenizer:
    """Splits texts into words, treating each special token as a separate word wherever it occurs.

    Unicode versions classify new characters differently. Each character's class is therefore
    probed from the tokenizers library on first use and cached, so both always split identically.
    """

    def __init__(self, special_tokens: Sequence[bytes] = ()) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._library = ByteLevel(add_prefix_space=False)
        self._classes = np.zeros(sys.maxunicode + 1, np.uint8)
        self._classify(np.arange(0x80))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split valid texts into a binary array of words and per-text offsets into that array."""
        data, offsets = unpack_binary(texts)
        special_starts, special_ends = self._find_special(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
        classes = self._byte_classes(data)
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]
        _split_trailing_whitespace(data, classes, is_hard_boundary, is_boundary)
        _join_contractions(data, is_hard_boundary, is_boundary)
        is_boundary[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        word_offsets = np.flatnonzero(is_boundary)
        return pack_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)

    def _find_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special and self._special.search(data.data):
            for start, end in zip(offsets, offsets[1:], strict=False):
                spans += [
                    match.span()
                    for match in self._special.finditer(data.data, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256].data), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        characters = data[non_ascii].tobytes().decode()
        code_points = np.frombuffer(characters.encode("utf-32-le"), "<u4")
        n_bytes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(self._classify(code_points), n_bytes)
        return classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ):
            self._classes[code_point] = _SPACE
            for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER)):
                if len(self._library.pre_tokenize_str(probe + chr(code_point))) == 1:
                    self._classes[code_point] = char_class
        return self._classes[code_points]


def _split_trailing_whitespace(
    data: np.ndarray,
    classes: np.ndarray,
    is_hard_boundary: np.ndarray,
    is_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before a word; an ASCII space joins that word."""
    is_space = classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_hard_boundary[1:-1]
    is_boundary[1:-1] &= ~(is_last_space & (data[:-1] == ord(" ")))
    is_boundary[:-2] |= is_last_space & (data[:-1] < 0x80)
    multibyte = np.flatnonzero(is_last_space & (data[:-1] >= 0x80))
    is_boundary[np.where(data[multibyte - 1] >= 0xC0, multibyte - 1, multibyte - 2)] = (
        True
    )


def _join_contractions(
    data: np.ndarray, is_hard_boundary: np.ndarray, is_boundary: np.ndarray
) -> None:
    """Join a word-initial apostrophe with its contraction suffix and end the word after it."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True


class Vocabulary(NamedTuple):
    """A BPE vocabulary stored as flat arrays, so it can be used directly from a memory-mapped file.

    ``pairs`` holds the sorted keys of mergeable id pairs, ``ranks`` their merge priorities, and
    ``merged`` the resulting token id for each rank.
    """

    spellings: np.ndarray
    spelling_bounds: np.ndarray
    special_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a local tokenizers JSON file, raising ``ValueError`` for unsupported models."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        char_to_byte = {
            character: byte for byte, character in enumerate(_bytes_to_unicode())
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes |= special_tokens
        token_bytes = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

        merges = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        rank_by_id = np.full(len(token_bytes), -1)
        np.maximum.at(rank_by_id, merged, np.arange(len(merged)))
        if (
            np.maximum(rank_by_id[left], rank_by_id[right]) >= np.arange(len(merged))
        ).any():
            raise ValueError("Every merge must come after those that make its parts")
        pair_keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        ranks = np.argsort(pair_keys).astype(np.int32)
        return cls(
            *unpack_binary(token_bytes),
            special_ids=np.array(list(special_tokens), np.int32),
            byte_ids=np.array(
                [vocab[character] for character in char_to_byte], np.int32
            ),
            pairs=pair_keys[ranks],
            ranks=ranks,
            merged=merged.astype(np.int32),
        )

    def spell(self, ids: np.ndarray) -> pa.Array:
        """Return the byte string for each token id."""
        return pack_binary(self.spellings, self.spelling_bounds).take(ids)

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Apply BPE merges to non-empty words and return their token ids.

        Each pass merges all occurrences of the lowest-ranked pair in every unfinished word. A merge
        only creates pairs of a higher rank, so this is equivalent to merging one pair at a time.
        """
        data, offsets = unpack_binary(words)
        ids = self.byte_ids[data]
        sizes = np.diff(offsets)
        active_words = np.arange(len(words))
        ranks = self._ranks_at(ids, np.arange(len(ids)))
        results = [(active_words[:0], sizes[:0], ids[:0])]
        while len(active_words):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_finished = min_ranks == _NO_MERGE
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != _NO_MERGE
            results.append(
                (active_words[is_finished], sizes[is_finished], ids[~keep_mask])
            )

            positions = _drop_overlapping_positions(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            ids[positions] = self.merged[ranks[positions]]
            keep_mask[positions + 1] = False
            is_stale = np.zeros(len(ids), bool)
            is_stale[positions] = is_stale[positions - 1] = True
            sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)[
                ~is_finished
            ]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            active_words = active_words[~is_finished]
            stale_positions = np.flatnonzero(is_stale[keep_mask])
            ranks[stale_positions] = self._ranks_at(ids, stale_positions)
        order, sizes, ids = map(np.concatenate, zip(*results, strict=True))
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids).take(
            np.argsort(order)
        )

    def _ranks_at(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pair_keys = ids[positions].astype(np.int64) << 32 | ids.take(
            positions + 1, mode="clip"
        )
        encoded_keys = pa.array(pair_keys).dictionary_encode()
        pair_keys = encoded_keys.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs, pair_keys)
        ranks = np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )
        return ranks[encoded_keys.indices.to_numpy()]


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``aaa`` merges to ``aa`` ``a``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 unchanged, the rest from U+0100 up."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or prefix space is supported"
        )


class Transducer(NamedTuple):
    """A minimal acyclic transducer from words to token ids (Mihov and Maurel, CIAA 2000).

    Each arc consumes one byte and emits zero or more ids. An id is emitted on the earliest arc
    where all words passing through agree on it. Equivalent states are then merged, so words share
    suffixes as well as prefixes. A final arc consumes the end-of-word label.

    Arcs are sorted by ``keys``, defined as ``state * 257 + label``. The start state is the last.
    """

    keys: np.ndarray
    targets: np.ndarray
    outputs: np.ndarray
    output_bounds: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> Self:
        """Build the transducer bottom-up, deduplicating states with identical arcs."""
        words = sorted(entries)
        outputs = [tuple(entries[word]) for word in words]
        prefix_lengths = [len(commonprefix(pair)) for pair in pairwise(outputs)]
        states: dict[tuple[_Arc, ...], int] = {(): 0}

        def build_state(lo: int, hi: int, depth: int, n_emitted: int) -> int:
            arcs = []
            while lo < hi:
                word, ids = words[lo], outputs[lo]
                if len(word) == depth:
                    arcs.append((_END_OF_WORD, 0, ids[n_emitted:]))
                    lo += 1
                    continue
                end = bisect_left(
                    words, word[depth] + 1, lo + 1, hi, key=lambda w: w[depth]
                )
                n_common = min(prefix_lengths[lo : end - 1], default=len(ids))
                target = build_state(lo, end, depth + 1, n_common)
                arcs.append((word[depth] + 1, target, ids[n_emitted:n_common]))
                lo = end
            return states.setdefault(tuple(arcs), len(states))

        build_state(0, len(words), 0, 0)
        keys = [
            state * _N_LABELS + arc[0] for arcs, state in states.items() for arc in arcs
        ]
        arcs = [arc for arcs in states for arc in arcs]
        return cls(
            keys=np.array(keys, np.int64),
            targets=np.array([target for _, target, _ in arcs], np.int32),
            outputs=np.array(
                [token_id for _, _, ids in arcs for token_id in ids], np.int32
            ),
            output_bounds=sizes_to_offsets([len(ids) for _, _, ids in arcs]).astype(
                np.int32
            ),
        )

    @property
    def n_states(self) -> int:
        return int(self.keys[-1]) // _N_LABELS + 1 if len(self.keys) else 1

    def translate(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of accepted words and their ids. All words advance one byte per step."""
        data, offsets = unpack_binary(words)
        labels = np.insert(data.astype(np.int16) + 1, offsets[1:], _END_OF_WORD)
        n_labels = np.diff(offsets) + 1
        path = np.zeros(len(labels), np.int32)
        accepted = np.zeros(len(words), bool)
        active_words = np.arange(len(words) if len(self.keys) else 0)
        positions = sizes_to_offsets(n_labels)[active_words]
        states = np.full(len(active_words), self.n_states - 1)
        while len(active_words):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = np.minimum(
                np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
            )
            has_arc = self.keys[arcs] == lookup_keys
            at_end = labels[positions] == _END_OF_WORD
            path[positions] = arcs
            accepted[active_words[has_arc & at_end]] = True
            still_active = has_arc & ~at_end
            active_words = active_words[still_active]
            positions = positions[still_active] + 1
            states = self.targets[arcs[still_active]].astype(np.int64)
        arc_outputs = pa.ListArray.from_arrays(self.output_bounds, self.outputs)
        emitted = arc_outputs.take(path[np.repeat(accepted, n_labels)])
        word_offsets = emitted.offsets.take(sizes_to_offsets(n_labels[accepted]))
        return accepted, pa.ListArray.from_arrays(word_offsets, emitted.values)


class LexiconFile(NamedTuple):
    """The vocabulary and transducer stored in a lexicon file."""

    vocabulary: Vocabulary
    transducer: Transducer

    def to_bytes(self) -> bytes:
        """Serialise to a single-row Arrow IPC file with one list column per array."""
        arrays = self.vocabulary._asdict() | self.transducer._asdict()
        batch = pa.record_batch({name: [values] for name, values in arrays.items()})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def mapped(cls, local_path: str) -> Self:
        """Memory-map a file as zero-copy views whose pages are shared by all local processes."""
        batch = pa.ipc.open_file(pa.memory_map(local_path)).get_batch(0)
        table_types = (Vocabulary, Transducer)
        return cls(
            *(
                table_type(*(batch[f].values.to_numpy() for f in table_type._fields))
                for table_type in table_types
            )
        )


@dataclass(frozen=True)
class Lexicon:
    """A handle to a lexicon file distributed to all executors, including those added later."""

    file_name: str

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Register a saved lexicon with Spark. File names must be unique within an application."""
        spark.sparkContext.addFile(Location(spark, path).uri())
        return cls(path.rpartition("/")[2])

    def tables(self) -> LexiconFile:
        return LexiconFile.mapped(SparkFiles.get(self.file_name))


def compile_lexicon(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    max_words: int = 100_000,
    output: str | None = None,
) -> Lexicon:
    """Compile a lexicon of up to ``max_words`` of the most frequent words in the corpus.

    The lexicon affects only encoding speed, never the token ids. It is written to ``output``, a
    new file in shared storage, or by default to the application's scratch space. Null texts have
    no words, and an input without words yields a lexicon containing only the special tokens.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.read(tokenizer_path)
    special_tokens = vocabulary.spell(vocabulary.special_ids).to_pylist()
    counts = count_words(docs, special_tokens, text_col=text_col)
    words = _get_most_frequent_words(
        counts.where(F.length("word") <= MAX_WORD_BYTES), max_words
    )
    entries = dict(
        zip(words.to_pylist(), vocabulary.merge(words).to_pylist(), strict=True)
    )
    entries |= dict(
        zip(special_tokens, vocabulary.special_ids[:, None].tolist(), strict=True)
    )
    path = output or scratch_path(spark, "lexicon")
    Location(spark, path).write_bytes(
        LexiconFile(vocabulary, Transducer.compile(entries)).to_bytes()
    )
    return Lexicon.open(spark, path)


def count_words(
    docs: DataFrame, special_tokens: Sequence[bytes] = (), *, text_col: str = "text"
) -> DataFrame:
    """Return the corpus count ``n`` of each ``word``, pre-aggregating before the shuffle."""

    def merge_counts(batch_counts: list[pa.StructArray]) -> pa.RecordBatch:
        words, counts = pa.concat_arrays(batch_counts).flatten()
        words = words.dictionary_encode()
        totals = np.bincount(words.indices.to_numpy(), counts.to_numpy())
        return pa.record_batch({"word": words.dictionary, "n": totals.astype(np.int64)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenizer = PreTokenizer(special_tokens)
        pending = []
        for batch in slices(batches, "text"):
            words, _ = pre_tokenizer.split(batch["text"])
            pending.append(words.value_counts())
            if sum(map(len, pending)) > _COUNT_BUFFER_SIZE:
                yield merge_counts(pending)
                pending = []
        if pending:
            yield merge_counts(pending)

    partial_counts = docs.select(text_or_empty(text_col).alias("text")).mapInArrow(
        count_partition, "word binary, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _get_most_frequent_words(counts: DataFrame, max_words: int) -> pa.Array:
    """Return repeated words at or above the lowest count that yields at most ``max_words``.

    The threshold comes from a histogram, so no single task has to merge every partition's top words.
    """
    repeated_words = materialise(counts.where(F.col("n") > 1))
    histogram = (
        repeated_words.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(max_words)
        .toArrow()
    )
    eligible_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= max_words
    ]
    min_count = int(eligible_counts.min(initial=np.iinfo(np.int64).max))
    return (
        repeated_words.where(F.col("n") >= min_count)
        .select("word")
        .toArrow()["word"]
        .combine_chunks()
    )


class Codec:
    """Encodes and decodes batches within a single task."""

    def __init__(self, tables: LexiconFile) -> None:
        self._vocabulary, self._transducer = tables
        self._splitter = PreTokenizer(
            self._vocabulary.spell(self._vocabulary.special_ids).to_pylist()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts by looking up each distinct word, falling back to BPE merging on a miss."""
        words, text_offsets = self._splitter.split(texts)
        words = words.dictionary_encode()
        in_lexicon, lexicon_ids = self._transducer.translate(words.dictionary)
        fallback_ids = self._vocabulary.merge(words.dictionary.filter(~in_lexicon))
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        ids_by_word = pa.concat_arrays([lexicon_ids, fallback_ids])
        packed = pack_binary(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()
        ).take(indices)
        ids, word_offsets = unpack_binary(packed.take(words.indices), np.int32)
        return pa.ListArray.from_arrays(word_offsets[text_offsets], ids)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        in_vocab = (ids >= 0) & (ids < len(self._vocabulary.spelling_bounds) - 1)
        if not in_vocab.all():
            ids = ids[in_vocab]
            offsets = sizes_to_offsets(in_vocab)[offsets]
        data, token_offsets = unpack_binary(self._vocabulary.spell(ids))
        text_bytes = pack_binary(data, token_offsets[offsets])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )


def encode_texts(
    docs: DataFrame,
    lexicon: Lexicon,
    *,
    text_col: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Replace the text column with ``ids`` and ``n_tokens``; other columns pass through.

    With ``round_trip``, the ids are also decoded into ``decoded`` in the same pass. No special
    tokens are added, but any that appear literally in a text are encoded as their ids.

    Null and empty texts produce no ids, and texts are never truncated. Rows are encoded
    independently, without deduplication. Existing columns with the same names as the output
    columns are overwritten, and empty input yields empty output.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> list[pa.Array]:
        id_lists = codec.encode(texts)
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy().astype(np.int64)
        columns = [
            pack_binary(ids.astype("<u4"), offsets) if packed else id_lists,
            pa.array(np.diff(offsets)),
        ]
        return [*columns, codec.decode(ids, offsets)] if round_trip else columns

    def make_converter() -> BatchConverter:
        return partial(encode_batch, Codec(lexicon.tables()))

    output_schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if round_trip:
        output_schema += ", decoded string"
    return convert_column(
        docs, text_col, text_or_empty(text_col), output_schema, make_converter
    )


def decode_ids(
    encoded: DataFrame, lexicon: Lexicon, *, ids_col: str = "ids"
) -> DataFrame:
    """Replace packed or array ids with the decoded ``text``; other columns pass through.

    Special tokens are kept in the text. Null or empty id lists decode to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. An existing ``text`` column is
    overwritten.
    """
    ids = column(ids_col)
    packed = encoded.select(ids).schema[0].dataType == BinaryType()

    def decode_batch(codec: Codec, values: pa.Array) -> list[pa.Array]:
        if packed:
            return [codec.decode(*unpack_binary(values, "<u4"))]
        offsets = sizes_to_offsets(values.value_lengths().to_numpy())
        return [codec.decode(values.flatten().fill_null(-1).to_numpy(), offsets)]

    def make_converter() -> BatchConverter:
        return partial(decode_batch, Codec(lexicon.tables()))

    if packed:
        ids = F.substring(ids, 1, F.length(ids) - F.length(ids) % 4)
    ids_or_empty = F.coalesce(ids, F.lit(b"") if packed else F.array())
    return convert_column(encoded, ids_col, ids_or_empty, "text string", make_converter)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the default tokenizer's path in ``directory``, falling back to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def lexicon_bpe_round_trip(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of both for comparison."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    lexicon = compile_lexicon(docs, tokenizer_path(tokenizer_dir))
    digests = encode_texts(docs, lexicon, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return materialise(digests, output)
