"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

1. Deduplicate exact copies map-side and hash-partition the distinct texts into even blocks.
2. Aggregate per-block shingle counts by hash range to get exact document frequencies. This avoids
   skew: even a shingle that occurs in a third of all texts contributes only one entry per block.
3. Split consistent weighted samples into LSH bands, and group texts that share a band into cells.
4. Verify the candidate pairs in each tile of a cell by exact weighted Jaccard similarity.
5. Compute the duplicate classes as the connected components of the verified links.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.kernels.batches import concat_ranges
from vicinal.kernels.bits import hash64
from vicinal.llm.buffers import (
    sizes_to_offsets,
    hash_words,
    is_non_whitespace,
    lowercase_and_pad,
    pack_binary,
    unpack_binary,
)
from vicinal.llm.expressions import column, text_digest, text_or_empty
from vicinal.llm.frames import (
    skew_safe_left_join,
    filter_documents_by_keys,
    materialise,
)
from vicinal.llm.tiles import (
    TILE_COLUMNS,
    pair_adjacent_slices,
    covering_tiles,
    min_connected_node,
)
from vicinal.operators.components import connected_components
from vicinal.plans.sizing import partition_count
from vicinal.plans.skew import salted_join

BLOCK_BYTES = 2 << 20
SLICE_TEXTS = 512
KEYS_PER_SLICE = 400_000
# Maximum number of hash ranges per block, and of blocks per range. At this limit a row still
# packs several shingles, which is cheaper than adding another aggregation level.
FAN_OUT = 32_768
# Clusters spanning more slices than this are pruned by similarity bounds before comparison.
MIN_COMPETING_SLICES = 4

_ROW_OVERHEAD_BYTES = 64
# Prevent rounding errors from dropping a pair whose similarity is exactly the threshold.
_TOLERANCE = 1e-9
_BOUND_TOLERANCE = 1e-5
_DOMINANT_CLUSTER_SHARE = 0.9
_PARTIAL_COUNTS_SCHEMA = "block long, range int, hashes binary, counts binary"
_FREQUENCIES_SCHEMA = "block long, range int, frequencies binary"
_SKETCH_SCHEMA = (
    "text_key binary, node long, bands array<long>, share double, total double, keys binary,"
    " weights binary"
)

_TABLE_BITS = 12
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashSettings:
    """Shingling and MinHash LSH parameters.

    With the defaults, a pair at the threshold shares a band with probability 0.99995.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_samples: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.n_bands, self.band_samples
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and sizes must be positive"
            )


def near_duplicate_classes(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into classes of transitively similar texts.

    Each shingle of lower-cased words is weighted by its count in the text times
    ``1 + log((N + 1) / n)``, where n of the N distinct texts contain it, so exact copies do not
    affect similarities. The logarithm has base N + 1, so the rarest shingle has about twice the
    weight of the most common one at any corpus size. With a fixed base, a large enough group of
    near duplicates would down-weight its shared shingles and go undetected.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its class),
    ``class_size``, ``kept`` (true for one document per class), ``n_rows`` and ``text_key``.

    Null texts are treated as empty, and all texts without words form one class. Texts are never
    truncated, and the threshold is inclusive. Rows with the same id and text count as one document
    with ``n_rows`` rows. Null ids sort last, and ties between ids are broken by the smaller
    ``text_key``. Other columns are ignored regardless of their names, and an empty input returns an
    empty result.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    documents = materialise(
        texts.groupBy("doc_id", text_digest(F.col("text")).alias("text_key")).agg(
            F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
        )
    )
    text_stats = materialise(
        documents.groupBy("text_key").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("n_docs"),
            F.max("n_bytes").alias("n_bytes"),
        )
    )
    n_texts, n_bytes = text_stats.agg(F.count("*"), F.sum("n_bytes")).first()
    n_blocks = math.ceil(((n_bytes or 1) + n_texts * _ROW_OVERHEAD_BYTES) / BLOCK_BYTES)
    sketches = materialise(
        _build_sketches(_blocks(texts, n_blocks), n_blocks, n_texts, settings)
    )
    components = _find_components(sketches, settings.threshold).join(sketches, "node")
    return _assign_class_representatives(
        documents, text_stats, components.select("text_key", "component")
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per class from :func:`near_duplicate_classes`, with all its columns.

    If the kept document has duplicate rows, an arbitrary one of them is retained.
    """
    classes = near_duplicate_classes(docs, settings, id_col=id_col, text_col=text_col)
    duplicate_keys = materialise(
        classes.where(~F.col("kept") | (F.col("n_rows") > 1)).select(
            "doc_id", "text_key", "kept"
        )
    )
    unique_docs = filter_documents_by_keys(
        docs, duplicate_keys, "left_anti", id_col, text_col
    )
    if duplicate_keys.where(F.col("kept")).count() == 0:
        return unique_docs
    repeated_docs = filter_documents_by_keys(
        docs, duplicate_keys.where(F.col("kept")), "left_semi", id_col, text_col
    )
    rows = repeated_docs.select(
        F.struct("*").alias("row"),
        text_digest(text_or_empty(text_col)).alias("text_key"),
    )
    return unique_docs.union(rows.dropDuplicates(["text_key"]).select("row.*"))


def _blocks(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each distinct text to a ``block``, deduplicating map-side before the shuffle."""
    block = F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block")
    blocks = texts.groupBy(block).agg(F.collect_set("text").alias("texts"))
    return blocks.select("block", F.explode("texts").alias("text"))


def _compute_document_frequencies(
    blocks: DataFrame, n_blocks: int, width: int
) -> DataFrame:
    """Return the document frequency of each shingle, packed per ``block`` and hash ``range``.

    The ``frequencies`` are in hash order, so the hashes do not need to be shuffled back.
    """
    n_ranges = _choose_fan_out(n_blocks)

    def count_block(block: pa.Table) -> pa.Table:
        hashes = Shingles.of(block["text"], width).hashes
        starts, counts = find_runs(hashes)
        return _pack_partial_counts(block["block"][0], hashes[starts], counts, n_ranges)

    return _tree_aggregate_counts(
        blocks.groupBy("block").applyInArrow(count_block, _PARTIAL_COUNTS_SCHEMA),
        n_blocks,
        n_ranges,
    )


def _choose_fan_out(n_blocks: int) -> int:
    """Return the smallest fan-out that needs no more aggregation levels than ``FAN_OUT``."""
    if n_blocks <= FAN_OUT:
        return n_blocks
    return math.ceil(n_blocks ** (1 / math.ceil(math.log(n_blocks, FAN_OUT))))


def _pack_partial_counts(
    block: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.Table:
    """Pack a block's sorted distinct hashes and their counts into one row per hash range."""
    range_ids = (hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
    starts, sizes = find_runs(range_ids)
    return pa.table(
        {
            "block": pa.repeat(block, len(sizes)),
            "range": range_ids[starts].astype(np.int32),
            "hashes": pack_binary(hashes, sizes_to_offsets(sizes)),
            "counts": pack_binary(counts.astype(np.float32), sizes_to_offsets(sizes)),
        }
    )


def _tree_aggregate_counts(
    partial_counts: DataFrame, n_blocks: int, n_ranges: int
) -> DataFrame:
    """For each row of partial counts, return the totals of its hashes across all blocks.

    With more than ``FAN_OUT`` blocks, groups of blocks are pre-aggregated and become the blocks of
    the next level, which uses finer ranges. This keeps rows packed and tasks small at any scale.
    """

    def sum_counts(partials: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = unpack_binary(partials["hashes"], np.uint64)
        return hashes, sum_counts_by_key(
            hashes, unpack_binary(partials["counts"], np.float32)[0]
        )

    def pack_frequencies(partials: pa.Table, frequencies: np.ndarray) -> pa.Table:
        packed = pack_binary(
            frequencies, unpack_binary(partials["hashes"], np.uint64)[1]
        )
        return partials.select(["block", "range"]).append_column("frequencies", packed)

    def merge_counts(partials: pa.Table) -> pa.Table:
        hashes, sums = sum_counts(partials)
        unique_hashes, first_indices = np.unique(hashes, return_index=True)
        return _pack_partial_counts(
            partials["group"][0], unique_hashes, sums[first_indices], n_ranges * n_parts
        )

    def propagate_totals(partials: pa.Table, totals: pa.Table) -> pa.Table:
        _, inverse = np.unique(
            unpack_binary(partials["hashes"], np.uint64)[0], return_inverse=True
        )
        frequencies, _ = unpack_binary(
            totals.sort_by("part")["frequencies"], np.float32
        )
        return pack_frequencies(partials, frequencies[inverse])

    if n_blocks <= FAN_OUT:
        by_range = partial_counts.repartitionById(
            min(n_ranges, partition_count(partial_counts)), "range"
        )
        return by_range.groupBy("range").applyInArrow(
            lambda t: pack_frequencies(t, sum_counts(t)[1]), _FREQUENCIES_SCHEMA
        )
    n_groups = math.ceil(n_blocks / _choose_fan_out(n_blocks))
    n_parts = _choose_fan_out(n_groups)
    keys = ("group", "range")
    partial_counts = materialise(
        partial_counts.withColumn("group", F.col("block") % n_groups)
    )
    merged = partial_counts.groupBy(*keys).applyInArrow(
        merge_counts, _PARTIAL_COUNTS_SCHEMA
    )
    totals = _tree_aggregate_counts(merged, n_groups, n_ranges * n_parts).toDF(
        "group", "part", "frequencies"
    )
    totals = totals.withColumn("range", F.floor(F.col("part") / n_parts).cast("int"))
    grouped_hashes = partial_counts.drop("counts").groupBy(*keys)
    return grouped_hashes.cogroup(totals.groupBy(*keys)).applyInArrow(
        propagate_totals, _FREQUENCIES_SCHEMA
    )


def _build_sketches(
    blocks: DataFrame, n_blocks: int, n_texts: int, settings: MinHashSettings
) -> DataFrame:
    """Compute the LSH bands and shared shingles of each text that could have a near duplicate.

    ``share`` is the fraction of a text's weight in shingles that also occur in other texts. It is
    an upper bound on similarity, so texts whose share is below the threshold are safely pruned.
    """

    def sketch_block(block: pa.Table, doc_frequencies: pa.Table) -> pa.Table:
        block = block.sort_by("text_key")
        hashes, rows, counts = Shingles.of(block["text"], settings.shingle_words)
        frequencies, _ = unpack_binary(
            doc_frequencies.sort_by("range")["frequencies"], np.float32
        )
        frequencies = np.repeat(frequencies, find_runs(hashes)[1])
        idf = 2 - np.log(frequencies) / math.log(1 + n_texts)
        weights = counts * idf
        totals = np.bincount(rows, weights)
        shared_fraction = np.bincount(rows, weights * (frequencies > 1)) / totals
        is_candidate = shared_fraction >= settings.threshold - _TOLERANCE

        indices = np.flatnonzero(is_candidate[rows])
        indices = indices[np.argsort(rows[indices], kind="stable")]
        sampler = WeightedMinHashSampler(
            settings.n_bands * settings.band_samples, settings.seed
        )
        bands, keys, key_weights = [], [], []
        for text_indices in np.split(indices, find_runs(rows[indices])[0])[1:]:
            shared = text_indices[frequencies[text_indices] > 1]
            bands.append(
                band_keys(
                    sampler.sample(hashes[text_indices], weights[text_indices]),
                    settings.n_bands,
                )
            )
            keys.append(occurrence_keys(hashes[shared], counts[shared]).tobytes())
            key_weights.append(np.repeat(idf[shared], counts[shared]).tobytes())
        return pa.table(
            {
                "text_key": block["text_key"].filter(is_candidate),
                "node": (block["block"][0].as_py() << 32)
                + np.flatnonzero(is_candidate),
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "share": shared_fraction[is_candidate],
                "total": totals[is_candidate],
                "keys": pa.array(keys, pa.binary()),
                "weights": pa.array(key_weights, pa.binary()),
            }
        )

    doc_frequencies = _compute_document_frequencies(
        blocks, n_blocks, settings.shingle_words
    ).groupBy("block")
    keyed_texts = blocks.toDF("block", "text").withColumn(
        "text_key", text_digest(F.col("text"))
    )
    return (
        keyed_texts.groupBy("block")
        .cogroup(doc_frequencies)
        .applyInArrow(sketch_block, _SKETCH_SCHEMA)
    )


def _cells(sketches: DataFrame) -> DataFrame:
    """Return the ``cell``, ``node`` and ``load`` of texts that share an LSH band.

    Buckets with the same minimum node are merged into one cell, which avoids repeated comparisons
    of texts that share many bands.
    """
    load = F.greatest(
        F.lit(1 / SLICE_TEXTS), F.length("weights") / (4 * KEYS_PER_SLICE)
    )
    node_bands = sketches.select(
        "node", load.alias("load"), F.explode("bands").alias("band")
    )
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("cell"), F.count("*").alias("size")
    )
    members = salted_join(node_bands, buckets.where(F.col("size") > 1), "band", "node")
    return members.select("cell", "node", "load").distinct()


def _verify_links(tiles: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Return links that connect the similar texts in each tile, at most one per tile row."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        keys, offsets = unpack_binary(tile["keys"], np.uint64)
        weights, _ = unpack_binary(tile["weights"], np.float32)
        similarity = weighted_jaccard(keys, weights, offsets, tile["total"].to_numpy())
        nodes = tile["node"].to_numpy()
        roots = min_connected_node(
            nodes, *np.triu(similarity >= threshold - _TOLERANCE, 1).nonzero()
        )
        return pa.table({"src": nodes, "dst": roots}).filter(nodes != roots)

    tile_sketches = tiles.select(*TILE_COLUMNS, "node").join(
        sketches.drop("text_key", "bands", "share"), "node"
    )
    return tile_sketches.groupBy(*TILE_COLUMNS).applyInArrow(
        verify_tile, "src long, dst long"
    )


def _find_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified link.

    The first pass fully resolves small cells and links the dominant cluster of each large cell in
    linear time. The second compares a large cell's remaining texts with all of its members. Texts
    built on one template can also form the dominant cluster (``clan`` -1): two texts whose
    ``share`` is below 2t / (1 + t) have too much unique content to reach a similarity of t, so they
    need not be compared either.
    """
    members = materialise(_cells(sketches))
    cell_sizes = members.groupBy("cell").agg(F.ceil(F.sum("load")).alias("n_slices"))
    large_cells = materialise(cell_sizes.where(F.col("n_slices") > 2))
    links = _verify_links(
        pair_adjacent_slices(members, large_cells), sketches, threshold
    )
    components = materialise(connected_components(links))
    if large_cells.count() == 0:
        return components
    large_cell_members = salted_join(
        members, large_cells.select("cell"), "cell", "node"
    )
    has_low_share = F.col("share") < 2 * threshold / (1 + threshold) - 2 * _TOLERANCE
    cluster_id = F.coalesce("component", F.when(has_low_share, -1)).alias("clan")
    clusters = sketches.join(components, "node", "left").select("node", cluster_id)
    candidates = _split_multi_cluster_cells(
        materialise(large_cell_members.join(clusters, "node")), sketches, threshold
    )
    second_pass_links = _verify_links(covering_tiles(candidates), sketches, threshold)
    return materialise(connected_components(second_pass_links.union(components)))


def _split_multi_cluster_cells(
    members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Split cells with several large clusters, without separating any pair that could link.

    Each member is compared with a pivot from the largest cluster (``clan``). The intersection of
    two texts is at most one text's overlap with the pivot plus the smaller ``extra``, their
    shareable weight outside the pivot. Most of the cluster moves to a new cell, along with a copy
    of any other member that this bound cannot rule out. The rest of the cell is then split again.
    """
    resolved_dfs, columns = [], members.columns
    while (cells_to_split := materialise(_find_multi_cluster_cells(members))).count():
        with_pivots = skew_safe_left_join(members, cells_to_split, "cell", "node")
        resolved_dfs.append(with_pivots.where(F.isnull("pivot")))
        overlaps = materialise(
            _compute_pivot_overlaps(
                with_pivots.dropna(subset="pivot"), cells_to_split, sketches
            )
        )
        core_bounds = (
            overlaps.where(F.col("in_core"))
            .groupBy("cell")
            .agg(F.percentile_approx("extra", _DOMINANT_CLUSTER_SHARE), F.min("total"))
            .toDF("cell", "most_extra", "least_total")
        )
        with_bounds = skew_safe_left_join(
            overlaps, materialise(core_bounds), "cell", "node"
        )
        is_core_inlier = F.col("in_core") & (F.col("extra") <= F.col("most_extra"))
        max_intersection = F.col("overlap") + F.least("extra", "most_extra")
        min_union = F.col("least_total") + F.col("total") - max_intersection
        may_match_core = ~F.col("in_core") & (
            max_intersection >= (threshold - _BOUND_TOLERANCE) * min_union
        )
        new_cell = F.xxhash64("cell", F.lit(len(resolved_dfs)))
        resolved_dfs.append(
            with_bounds.where(is_core_inlier | may_match_core).withColumn(
                "cell", new_cell
            )
        )
        members = with_bounds.where(~is_core_inlier).select(columns)
    return reduce(DataFrame.union, (df.select(columns) for df in resolved_dfs), members)


def _find_multi_cluster_cells(members: DataFrame) -> DataFrame:
    """Find cells that contain several large clusters.

    Returns each cell's ``n_slices``, its largest cluster (``core``) and that cluster's ``pivot``.
    """
    clusters = members.groupBy("cell", "clan").agg(
        F.sum("load").alias("load"), F.min("node").alias("pivot")
    )
    is_large = F.isnotnull("clan") & (F.col("load") > MIN_COMPETING_SLICES)
    cells = clusters.groupBy("cell").agg(
        F.ceil(F.sum("load")).alias("n_slices"),
        F.count_if(is_large).alias("n_rivals"),
        F.max(
            F.when(is_large, F.struct("load", F.col("clan").alias("core"), "pivot"))
        ).alias("top"),
    )
    return cells.where(F.col("n_rivals") > 1).select(
        "cell", "n_slices", "top.core", "top.pivot"
    )


def _compute_pivot_overlaps(
    members: DataFrame, cells: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Split each member's shared weight into ``overlap`` with its cell's pivot and ``extra``."""

    def compute_overlaps(texts: pa.Table) -> pa.Table:
        is_pivot = texts["in_core"].is_null()
        keys, offsets = unpack_binary(texts["keys"], np.uint64)
        weights, _ = unpack_binary(texts["weights"], np.float32)
        in_pivot = np.isin(
            keys, unpack_binary(texts["keys"].filter(is_pivot), np.uint64)[0]
        )
        rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
        result = texts.select(passthrough_cols)
        for name, mask in ("overlap", in_pivot), ("extra", ~in_pivot):
            result = result.append_column(
                name, [np.bincount(rows, weights * mask, len(texts))]
            )
        return result.filter(texts["in_core"].is_valid())

    in_core = F.col("clan").eqNullSafe(F.col("core"))
    member_slice = F.pmod(F.xxhash64("node"), "n_slices")
    all_slices = F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    pivots = cells.select(
        "cell", F.col("pivot").alias("node"), all_slices.alias("slice")
    )
    slice_sketches = (
        members.withColumns({"in_core": in_core, "slice": member_slice})
        .unionByName(pivots, allowMissingColumns=True)
        .join(sketches.select("node", "total", "keys", "weights"), "node")
    )
    passthrough_cols = ["cell", "node", "load", "clan", "in_core", "total"]
    schema = (
        slice_sketches.select(passthrough_cols)
        .schema.add("overlap", "double")
        .add("extra", "double")
    )
    return slice_sketches.groupBy("cell", "slice").applyInArrow(
        compute_overlaps, schema.toNullable()
    )


def _assign_class_representatives(
    documents: DataFrame, text_stats: DataFrame, components: DataFrame
) -> DataFrame:
    """Pick each class's representative from its distinct texts and join it to every document."""
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_key")
    members = text_stats.join(components, "text_key", "left").where(
        (F.col("n_docs") > 1) | F.col("component").isNotNull()
    )
    group_key = F.coalesce(F.col("component").cast("string"), F.hex("text_key")).alias(
        "group"
    )
    members = materialise(
        members.select("text_key", "n_docs", group_key, sort_key.alias("rank"))
    )
    representatives = members.groupBy("group").agg(
        F.min("rank").alias("leader"), F.sum("n_docs").alias("class_size")
    )
    text_classes = salted_join(
        members, materialise(representatives), "group", "text_key"
    )
    text_classes = text_classes.select("text_key", "leader", "class_size")
    representative = F.coalesce("leader", sort_key)
    return salted_join(documents, text_classes, "text_key", "doc_id", "left").select(
        "doc_id",
        representative["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        representative.eqNullSafe(sort_key).alias("kept"),
        "n_rows",
        "text_key",
    )


class Shingles(NamedTuple):
    """Shingle counts, one per (text, distinct shingle), sorted by ``hashes`` and then ``rows``."""

    hashes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> Self:
        """Build lower-cased word shingles. A text shorter than ``width`` words yields just one."""
        data, offsets = lowercase_and_pad(texts)
        word_hashes, offsets = hash_words(data, offsets, is_non_whitespace(data))
        sizes = np.maximum(np.diff(offsets), width)
        starts = sizes_to_offsets(sizes)[:-1]
        padded = np.zeros(sizes.sum(), np.uint64)
        padded[concat_ranges(starts, np.diff(offsets))] = word_hashes
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes = hash64(hashes + padded[shift : shift + len(hashes)])
        hashes = hashes[concat_ranges(starts, sizes - width + 1)]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        rows = np.repeat(np.arange(len(sizes)), sizes - width + 1)[order]
        run_starts, counts = find_runs(hashes, rows)
        return cls(hashes[run_starts], rows[run_starts], counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs over which all key arrays are constant."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return, for each entry, the total count of all entries with the same key."""
    order = np.argsort(keys, kind="stable")
    starts, lengths = find_runs(keys[order])
    totals = np.empty(len(keys), np.float32)
    totals[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.float64), lengths
    )
    return totals


class WeightedMinHashSampler:
    """Improved consistent weighted sampling (Ioffe, ICDM 2010).

    Two weighted sets yield the same sample with a probability equal to their weighted Jaccard
    similarity. Each sample needs three random variates per shingle. These come from seeded lookup
    tables, each indexed by different bits of the shingle's hash, which avoids computing five
    logarithms per shingle and sample.
    """

    def __init__(self, n_samples: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << _TABLE_BITS, n_samples)
        self._r = rng.gamma(2, size=shape).astype(np.float32)
        self._log_c = np.log(rng.gamma(2, size=shape)).astype(np.float32)
        self._beta = rng.random(shape, np.float32)

    def sample(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: per sample, a hash of the chosen shingle and quantised weight."""
        sample_ids = np.arange(self._r.shape[1])
        min_log_a = np.full(len(sample_ids), np.inf)
        signature = np.zeros(len(sample_ids), np.uint64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            r, log_c, beta = (
                table[
                    (hashes[batch] >> np.uint64(i * _TABLE_BITS))
                    % np.uint64(len(table))
                ]
                for i, table in enumerate((self._r, self._log_c, self._beta))
            )
            level = np.floor(np.log(weights[batch, None], dtype=np.float32) / r + beta)
            log_a = log_c - r * (level - beta + 1)
            best = log_a.argmin(axis=0)
            is_new_min = log_a[best, sample_ids] < min_log_a
            batch_samples = hashes[batch][best] + level[best, sample_ids].astype(
                np.int64
            ).view(np.uint64)
            min_log_a[is_new_min], signature[is_new_min] = (
                log_a[best, sample_ids][is_new_min],
                batch_samples[is_new_min],
            )
        return signature


def band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of a signature, together with its band number, into an LSH bucket key."""
    keys = hash64(np.arange(1, n_bands + 1))
    for sample in signature.reshape(-1, n_bands):
        keys = hash64(keys + sample)
    return keys.view(np.int64)


def occurrence_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a distinct key for each occurrence of each shingle.

    For any shingle, the number of keys two texts share is the smaller of their counts. This reduces
    the sum of minima in weighted Jaccard similarity to a plain weighted intersection.
    """
    return np.repeat(hashes, counts) + hash64(concat_ranges(0, counts))


def weighted_jaccard(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise weighted Jaccard similarities between rows of weighted keys.

    A row only needs to list keys that another row might share; ``totals`` holds each row's full
    weight, including omitted keys. The diagonal of the result is not meaningful.
    """
    n_rows = len(totals)
    order = np.argsort(keys, kind="stable")
    _, lengths = find_runs(keys[order])
    shared = order[np.repeat(lengths > 1, lengths)]
    lengths = lengths[lengths > 1]
    rows = np.repeat(np.arange(n_rows), np.diff(offsets))[shared]
    columns = np.repeat(np.arange(len(lengths)), lengths)
    sqrt_weights = np.sqrt(weights[shared], dtype=np.float64)
    column_offsets = sizes_to_offsets(lengths)
    intersection = np.zeros((n_rows, n_rows))
    for start in range(0, len(lengths), _COLUMN_BATCH_SIZE):
        stop = min(start + _COLUMN_BATCH_SIZE, len(lengths))
        batch = slice(column_offsets[start], column_offsets[stop])
        dense = np.zeros((n_rows, stop - start))
        dense[rows[batch], columns[batch] - start] = sqrt_weights[batch]
        intersection += dense @ dense.T
    return intersection / (totals[:, None] + totals - intersection)


def weighted_minhash_classes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, and flag the one to keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    classes = near_duplicate_classes(docs).select(
        "doc_id", "class_id", "class_size", "kept"
    )
    return materialise(classes, output)
