"""Near-duplicate embedding detection using learned binary codes and multi-index hashing.

Identical vectors are deduplicated first. Each distinct vector is indexed in several hash tables,
keyed by substrings of its code, and only a fixed-length check code is shuffled into those tables.
Full vectors are joined back for entries with a candidate within the Hamming radius, and candidates
are verified by double-precision cosine similarity. A pair is counted only in the first table where
it collides, so links within a dense cluster can be counted without materialising the pairs.

The codes are learned with iterative quantisation (ITQ; Gong and Lazebnik, CVPR 2011).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinal.kernels.batches import rebatch, to_matrix, to_vector_column
from vicinal.llm.buffers import sizes_to_offsets
from vicinal.llm.expressions import column, uniform
from vicinal.llm.frames import skew_safe_left_join, materialise
from vicinal.llm.tiles import TILE_COLUMNS, covering_tiles, min_connected_node
from vicinal.operators.components import connected_components
from vicinal.plans.ordering import top_rows_per_group
from vicinal.plans.skew import salted_join

CHECK_BITS = 256
MAX_CLIQUES = 4096
# A tile emits explicit candidate pairs only if it has at most this many per row involved in a pair.
MAX_LISTED_PAIRS_PER_ROW = 8

_ROTATION_DIMS = 128
_CALIBRATION_PAIRS = 1024
_HOT_BUCKET_BATCH_SIZE = 128
_SAMPLE_ROWS_PER_HOT_BUCKET = 32
_ROTATION_ITERATIONS = 25
# Centring balances the bits but widens angles; with this cap on the norm they at most double.
_MAX_CENTRE_NORM = 0.5
_MIN_CLIQUE_ROWS = 8
_ROW_BATCH_SIZE = 512
_NODE_COLUMNS = ["node", "n_copies", "vector"]
_LINK_SCHEMA = "node long, n_links long, root long"

SLICE_VECTORS = 512
BUCKET_VECTORS = 256
MIN_KEY_BITS = 4


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflowing on large values. Zero rows remain zero."""
    eps = np.finfo(np.float64).smallest_subnormal
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), eps)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), eps)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation that aligns centred points with the vertices of the binary hypercube.

    Alternates between assigning points to their nearest vertices and solving for the rotation that
    best fits those assignments (the orthogonal Procrustes problem).
    """
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.where(points @ rotation > 0, 1.0, -1.0))
        rotation = u @ vt
    return rotation


def _learn_hyperplanes(
    centred: np.ndarray, n_planes: int, rng: np.random.Generator
) -> np.ndarray:
    """Return ``n_planes`` hyperplane normals, learning as many rotations as needed.

    Each rotation is learned in its own random subspace. These subspaces mix all dimensions evenly,
    so the Hamming distance between two vectors does not depend on which dimensions they differ in.
    """
    dims, planes = centred.shape[1], []
    for _ in range(0, n_planes, width := min(dims, _ROTATION_DIMS)):
        subspace, _ = np.linalg.qr(rng.standard_normal((dims, width)))
        planes.append(subspace @ learn_rotation(centred @ subspace, rng))
    return np.hstack(planes)[:, :n_planes]


def _generate_calibration_pairs(
    unit_vectors: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate synthetic pairs whose cosine similarity equals the threshold.

    Each sampled anchor gets two neighbours: one offset in a random direction, and one offset along
    the difference between two data points.
    """
    anchors, a, b = unit_vectors[
        rng.integers(len(unit_vectors), size=(3, _CALIBRATION_PAIRS))
    ]
    noise = rng.standard_normal(anchors.shape)
    anchors = np.vstack([anchors, anchors])
    offsets = np.vstack([noise, a - b + 1e-6 * noise])
    offsets = normalise_rows(
        offsets - anchors * (offsets * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, threshold * anchors + math.sqrt(1 - threshold**2) * offsets


@dataclass(frozen=True)
class Codebook:
    """Hyperplanes that hash a vector to a check code and ``n_tables`` keys of ``key_bits`` bits.

    Two codes form a candidate pair if they share a key in any table and their check codes are
    within Hamming distance ``radius``. ``cliques`` holds the centres of dense clusters. All vectors
    within half the threshold angle of the same centre are linked, so they need no comparison.
    """

    threshold: float
    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    n_tables: int
    radius: int
    cliques: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        threshold: float,
        key_bits: int,
        recall: float,
        seed: int,
    ) -> Self:
        """Fit enough tables that a pair at the threshold collides with probability ``recall``.

        The bit-flip probability for such a pair is estimated from calibration pairs. A ``recall``
        of 1 gives a single table with an empty key, making every pair a candidate.
        """
        cliques, sample = _find_dense_clusters(normalise_rows(sample), threshold)
        centre, rng = sample.mean(axis=0), np.random.default_rng(seed)
        centre /= max(np.linalg.norm(centre) / _MAX_CENTRE_NORM, 1)
        check_planes = _learn_hyperplanes(sample - centre, CHECK_BITS, rng)
        if recall == 1:
            return cls(threshold, centre, check_planes, 0, 1, CHECK_BITS, cliques)

        anchors, neighbours = (
            normalise_rows(x - centre)
            for x in _generate_calibration_pairs(sample, threshold, rng)
        )
        n_flips = ((anchors @ check_planes > 0) != (neighbours @ check_planes > 0)).sum(
            axis=1
        )
        angles = np.arccos((anchors * neighbours).sum(axis=1).clip(-1, 1))
        flip_rates = n_flips.reshape(2, -1).mean(axis=1) / CHECK_BITS
        flip_prob = max(*flip_rates, np.quantile(angles, 0.99) / math.pi, 1e-3)
        n_tables = math.ceil(
            math.log(1 - recall) / math.log1p(-((1 - flip_prob) ** key_bits))
        )
        stddev = math.sqrt(CHECK_BITS * flip_prob * (1 - flip_prob))
        z_score = max(math.sqrt(-3 * math.log(1 - recall)), 4)
        radius = max(
            math.ceil(CHECK_BITS * flip_prob + z_score * stddev), n_flips.max()
        )
        key_planes = _learn_hyperplanes(
            sample - centre, 64 * math.ceil(n_tables * key_bits / 64), rng
        )
        planes = np.hstack([check_planes, key_planes])
        return cls(threshold, centre, planes, key_bits, n_tables, radius, cliques)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the codes as rows of 64-bit words, and each vector's clique id (-1 if none).

        Vectors whose length differs from the sample's are zero-padded and folded to that length by
        summing components modulo the sample's dimension.
        """
        unit_vectors = normalise_rows(vectors)
        dims = len(self.centre)
        clique_ids = np.full(len(unit_vectors), -1)
        if unit_vectors.shape[1] != dims:
            padded = np.pad(unit_vectors, ((0, 0), (0, -unit_vectors.shape[1] % dims)))
            unit_vectors = normalise_rows(
                padded.reshape(len(unit_vectors), -1, dims).sum(axis=1)
            )
        elif len(self.cliques):
            in_clique = _within_half_angle(unit_vectors, self.cliques, self.threshold)
            clique_ids = np.where(in_clique.any(axis=1), in_clique.argmax(axis=1), -1)
        return (
            np.packbits((unit_vectors - self.centre) @ self.planes > 0, axis=1).view(
                np.int64
            ),
            clique_ids,
        )

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in each hash table."""
        n_bits = self.n_tables * self.key_bits
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[:, CHECK_BITS:][:, :n_bits]
        bits_by_table = bits.reshape(len(codes), self.n_tables, self.key_bits)
        return bits_by_table @ (1 << np.arange(self.key_bits))

    def within_radius(self, check_codes: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the check codes that are within the Hamming radius."""
        distances = np.zeros((len(check_codes),) * 2, np.uint16)
        for word in check_codes.T.astype(np.uint64):
            distances += np.bitwise_count(word[:, None] ^ word)
        return distances <= self.radius

    def first_tables(
        self, vectors: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the first table in which each pair of rows ``a[i]`` and ``b[i]`` collides."""
        first_table = np.full(len(a), self.n_tables)
        unmatched = np.arange(len(a))
        for table, keys in enumerate(self.keys(self.encode(vectors)[0]).T):
            collides = keys[a[unmatched]] == keys[b[unmatched]]
            first_table[unmatched[collides]] = table
            unmatched = unmatched[~collides]
        return first_table


def _within_half_angle(
    unit_vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    return unit_vectors @ centres.T > math.sqrt((1 + threshold) / 2) + 1e-9


def _find_dense_clusters(
    unit_vectors: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest clusters' centres, and the rows with each cluster reduced to its centre."""
    blocks = np.split(
        unit_vectors, range(_ROW_BATCH_SIZE, len(unit_vectors), _ROW_BATCH_SIZE)
    )
    adjacency = np.vstack([block @ unit_vectors.T >= threshold for block in blocks])
    degrees = adjacency.sum(axis=1)
    unassigned = np.ones(len(unit_vectors), bool)
    centres = []
    while len(centres) < MAX_CLIQUES and degrees.max() >= _MIN_CLIQUE_ROWS:
        in_cluster = adjacency[degrees.argmax()] & unassigned
        centres.append(unit_vectors[in_cluster].mean(axis=0))
        degrees -= adjacency[in_cluster].sum(axis=0)
        unassigned &= ~in_cluster
    centres = normalise_rows(np.reshape(centres, (len(centres), unit_vectors.shape[1])))
    return centres, np.vstack([centres, unit_vectors[unassigned]])


@dataclass(frozen=True)
class CodeSettings:
    """Configuration for near-duplicate search.

    ``recall`` is the target probability of finding a pair whose cosine similarity equals
    ``threshold``. A ``recall`` of 1 runs an exact search that compares all pairs, tile by tile. The
    rotations are fitted on at most ``sample_rows`` distinct vectors.
    """

    threshold: float = 0.95
    recall: float = 0.999
    sample_rows: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0.8 <= self.threshold <= 1 and 0 < self.recall <= 1 and self.sample_rows > 0
        ):
            raise ValueError(
                "Expected a threshold in [0.8, 1], a recall in (0, 1] and a sample"
            )


def link_embeddings(
    vectors: DataFrame,
    settings: CodeSettings = CodeSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity meets the threshold and find the connected components.

    Key length grows with the input to keep bucket sizes stable, and hash tables are added to
    maintain recall. Pairs below the threshold are never linked. Returns one row per input row with
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked;
    other vectors link only to vectors of the same length. Duplicate rows link to each other. A row
    with a null id is linked as usual but never kept. Other columns are ignored regardless of their
    names, and empty input gives an empty result.
    """
    df = vectors.select(
        column(id_col).alias("vec_id"), column(vector_col).alias("vector")
    )
    df = df.withColumn("vector_key", _vector_key(F.col("vector")))
    nodes = materialise(
        df.where(F.col("vector_key").isNotNull())
        .groupBy("vector_key", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    codebook = fit_codebook(nodes, settings)
    codes = _encode_with_cliques(nodes, codebook)
    candidates = materialise(_retrieve_candidates(explode_hash_tables(codes), codebook))
    pair_links = _rerank_pairs(
        candidates.where(F.isnotnull("partners")), nodes, codebook
    )
    tile_links = _rerank_tiles(candidates.where(F.isnull("partners")), nodes, codebook)
    components = _assign_components(
        nodes, materialise(pair_links.union(tile_links).union(_clique_links(codes)))
    )
    component_id = F.coalesce("component_id", "vec_id")
    return salted_join(
        df.drop("vector"), components, "vector_key", "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def link_with_audit(
    vectors: DataFrame,
    settings: CodeSettings = CodeSettings(),
    *,
    least_recall: float = 0.95,
    **columns: str,
) -> tuple[DataFrame, float | None]:
    """Return the materialised result of :func:`link_embeddings` and its :func:`audit_recall`.

    While the audited recall is below ``least_recall``, the search is retried with twice as many
    hash tables, eventually falling back to an exact search.
    """
    while True:
        links = materialise(link_embeddings(vectors, settings, **columns))
        recall = audit_recall(vectors, links, settings, **columns)
        if recall is None or recall >= least_recall or settings.recall == 1:
            return links, recall
        settings = replace(settings, recall=1 - (1 - settings.recall) ** 2)


def audit_recall(
    vectors: DataFrame,
    links: DataFrame,
    settings: CodeSettings = CodeSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    n_queries: int = 1000,
) -> float | None:
    """Estimate the recall of ``links`` on a random sample of up to ``n_queries`` rows.

    The sampled rows are compared with all other rows by brute force in a single scan. Ids must be
    unique. Returns None if the sampled rows have no true links.
    """
    df = vectors.select(
        column(id_col).alias("vec_id"), column(vector_col).alias("vector")
    )
    df = df.where(_vector_key(F.col("vector")).isNotNull()).withColumn(
        "dims", F.size("vector")
    )
    sample_key = uniform(F.lit(settings.seed), F.col("vec_id"))
    sampled_df = df.where(sample_key < n_queries / max(df.count(), 1)).join(
        links, "vec_id"
    )
    sample = (
        sampled_df.orderBy(sample_key)
        .limit(n_queries)
        .select("dims", "vector", "n_links")
        .toArrow()
    )
    queries = {
        dims: normalise_rows(to_matrix(group["vector"]))
        for dims, group in _group_by_dims(sample)
    }

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, SLICE_VECTORS):
            for dims, group in _group_by_dims(chunk):
                if dims in queries:
                    cosines = (
                        normalise_rows(to_matrix(group["vector"])) @ queries[dims].T
                    )
                    yield pa.record_batch(
                        {"n": [np.count_nonzero(cosines >= settings.threshold)]}
                    )

    (n_matches,) = (
        df.drop("vec_id").mapInArrow(count_matches, "n long").agg(F.sum("n")).first()
    )
    n_true_links = (n_matches or 0) - len(sample)
    return (
        pc.sum(sample["n_links"]).as_py() / n_true_links if n_true_links > 0 else None
    )


def _group_by_dims(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    for dims in pc.unique(rows["dims"]):
        yield dims.as_py(), rows.filter(pc.equal(rows["dims"], dims))


def _vector_key(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    key = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), key)


def fit_codebook(nodes: DataFrame, settings: CodeSettings) -> Codebook:
    """Fit a codebook to deduplicated vectors, sampling those with the most common length."""
    dim_counts = nodes.groupBy(F.size("vector").alias("dims")).count()
    dims, n_rows = dim_counts.orderBy(F.desc("count"), "dims").first() or (1, 1)
    sample_key = uniform(F.lit(settings.seed), F.col("vector"))
    sampled_df = nodes.where(
        (F.size("vector") == dims) & (sample_key < 2 * settings.sample_rows / n_rows)
    )
    sample = (
        sampled_df.orderBy(sample_key)
        .limit(settings.sample_rows)
        .select("vector")
        .toArrow()["vector"]
    )
    key_bits = max(math.ceil(math.log2(n_rows / BUCKET_VECTORS)), MIN_KEY_BITS)
    points = to_matrix(sample) if len(sample) else np.ones((1, dims))
    return Codebook.fit(
        points, settings.threshold, key_bits, settings.recall, settings.seed
    )


def _encode_nodes(nodes: DataFrame, codebook: Codebook) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, _ROW_BATCH_SIZE):
            for _, group in _group_by_dims(chunk):
                codes, clique_ids = codebook.encode(to_matrix(group["vector"]))
                yield from (
                    group.drop_columns("vector")
                    .append_column("clan", pa.array(clique_ids, mask=clique_ids < 0))
                    .append_column(
                        "check", to_vector_column(codes[:, : CHECK_BITS // 64])
                    )
                    .append_column("keys", to_vector_column(codebook.keys(codes)))
                    .to_batches()
                )

    return nodes.select(
        "node", "n_copies", F.size("vector").alias("dims"), "vector"
    ).mapInArrow(
        encode,
        "node long, n_copies long, dims int, clan long, check array<long>, keys array<long>",
    )


def _encode_with_cliques(nodes: DataFrame, codebook: Codebook) -> DataFrame:
    """Encode and materialise the nodes, adding cliques for dense clusters that the sample missed.

    A cluster can be too small a fraction of the data to appear in the sample and still create a hot
    bucket in the first hash table. Sampling a few rows from that bucket is enough to detect it.
    """
    codes = materialise(_encode_nodes(nodes, codebook))
    n_hot_buckets = _HOT_BUCKET_BATCH_SIZE
    while (
        n_hot_buckets == _HOT_BUCKET_BATCH_SIZE and len(codebook.cliques) < MAX_CLIQUES
    ):
        unassigned_df = codes.where(
            F.isnull("clan") & (F.col("dims") == len(codebook.centre))
        )
        unassigned_df = unassigned_df.select("node", F.col("keys")[0].alias("key"))
        bucket_sizes = (
            unassigned_df.groupBy("key")
            .count()
            .where(F.col("count") > 2 * SLICE_VECTORS)
        )
        hot_buckets = dict(
            bucket_sizes.orderBy(F.desc("count"), "key").take(_HOT_BUCKET_BATCH_SIZE)
        )
        if not (n_hot_buckets := len(hot_buckets)):
            break
        members = unassigned_df.where(F.col("key").isin(*hot_buckets))
        sampled_df = top_rows_per_group(
            members, ["key"], [F.xxhash64("node")], _SAMPLE_ROWS_PER_HOT_BUCKET
        )
        unit_vectors = normalise_rows(
            to_matrix(
                sampled_df.join(nodes, "node").select("vector").toArrow()["vector"]
            )
        )
        centres, _ = _find_dense_clusters(unit_vectors, codebook.threshold)
        clique_sizes = _within_half_angle(
            unit_vectors, centres, codebook.threshold
        ).sum(axis=0)
        if not len(new_cliques := centres[clique_sizes >= _MIN_CLIQUE_ROWS]):
            break
        codebook = replace(
            codebook, cliques=np.vstack([codebook.cliques, new_cliques])[:MAX_CLIQUES]
        )
        codes = materialise(_encode_nodes(nodes, codebook))
    return codes


def explode_hash_tables(codes: DataFrame) -> DataFrame:
    """Return one fixed-size row per code and hash table, with ``cell`` identifying its bucket."""
    return codes.select("*", F.posexplode("keys").alias("table", "key")).select(
        F.concat_ws(":", "dims", "table", "key").alias("cell"),
        F.lit(1 / SLICE_VECTORS).alias("load"),
        *("node", "table", "clan", "check"),
    )


def _find_candidate_pairs(tile: pa.Table, codebook: Codebook) -> tuple[np.ndarray, ...]:
    """Return row indices of this tile's candidate pairs; no other tile in its table has them."""
    slice_ids = tile["slice"].to_numpy()
    clique_ids = tile["clan"].fill_null(-1).to_numpy()
    rank = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else slice_ids
    should_compare = (rank[:, None] < rank) & (
        (clique_ids[:, None] != clique_ids) | (clique_ids < 0)
    )
    return np.nonzero(
        should_compare & codebook.within_radius(to_matrix(tile["check"], np.int64))
    )


def _retrieve_candidates(entries: DataFrame, codebook: Codebook) -> DataFrame:
    """Split the hash tables into tiles and return the rows that have a candidate in their tile.

    In sparse tiles, each row lists its candidates in ``partners``, so a pair that collides in many
    tables fetches its vectors only once. In dense tiles, ``partners`` is null and the whole tile is
    verified together.
    """

    def filter_candidates(tile: pa.Table) -> pa.Table:
        a, b = _find_candidate_pairs(tile, codebook)
        n_partners = np.bincount(a, minlength=len(tile))
        has_candidate = n_partners + np.bincount(b, minlength=len(tile)) > 0
        if len(a) > MAX_LISTED_PAIRS_PER_ROW * has_candidate.sum():
            null_partners = pa.nulls(len(tile), pa.list_(pa.int64()))
            return tile.append_column("partners", null_partners).filter(has_candidate)
        offsets = np.int32(sizes_to_offsets(n_partners))
        partners = tile["node"].to_numpy()[b]
        partner_lists = pa.ListArray.from_arrays(offsets, partners)
        return tile.append_column("partners", partner_lists).filter(n_partners > 0)

    tiles = covering_tiles(entries)
    schema = tiles.withColumn("partners", F.array("node")).schema.toNullable()
    return tiles.groupBy(*TILE_COLUMNS).applyInArrow(filter_candidates, schema)


def _summarise_links(rows: pa.Table, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return ``n_links`` and ``root`` for each ``node`` on the edges from rows ``a`` to ``b``."""
    node_ids = rows["node"].to_numpy()
    n_copies = rows["n_copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    np.add.at(n_links, np.concatenate([a, b]), n_copies[np.concatenate([b, a])])
    summary = pa.table(
        {
            "node": node_ids,
            "n_links": n_links,
            "root": min_connected_node(node_ids, a, b),
        }
    )
    return summary.filter(n_links > 0)


def _rerank_tiles(tiles: DataFrame, nodes: DataFrame, codebook: Codebook) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        (a, b), vectors = _find_candidate_pairs(tile, codebook), to_matrix(
            tile["vector"]
        )
        unit_vectors = normalise_rows(vectors)
        is_linked = (unit_vectors @ unit_vectors.T)[a, b] >= codebook.threshold
        is_linked &= codebook.first_tables(vectors, a, b) == tile["table"][0].as_py()
        return _summarise_links(tile, a[is_linked], b[is_linked])

    joined_df = tiles.drop("partners").join(nodes.select(*_NODE_COLUMNS), "node")
    return joined_df.groupBy(*TILE_COLUMNS).applyInArrow(verify_tile, _LINK_SCHEMA)


def _rerank_pairs(
    candidates: DataFrame, nodes: DataFrame, codebook: Codebook
) -> DataFrame:
    other_cols = [f"other_{name}" for name in _NODE_COLUMNS]

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs in chain.from_iterable(
            map(_group_by_dims, rebatch(batches, _ROW_BATCH_SIZE))
        ):
            sides = (
                pa.table(pairs.select(cols).columns, _NODE_COLUMNS)
                for cols in (_NODE_COLUMNS, other_cols)
            )
            rows, (a, b) = pa.concat_tables(sides), np.arange(2 * len(pairs)).reshape(
                2, -1
            )
            unit_vectors = normalise_rows(vectors := to_matrix(rows["vector"]))
            is_linked = (unit_vectors[a] * unit_vectors[b]).sum(
                axis=1
            ) >= codebook.threshold
            is_linked &= (
                codebook.first_tables(vectors, a, b) == pairs["table"].to_numpy()
            )
            yield from _summarise_links(rows, a[is_linked], b[is_linked]).to_batches()

    collisions = candidates.select(
        "table", "node", F.explode("partners").alias("partner")
    )
    pairs = collisions.groupBy(
        F.least("node", "partner"), F.greatest("node", "partner")
    ).min("table")
    joined_df = pairs.toDF("node", "other_node", "table").join(
        nodes.select(*_NODE_COLUMNS), "node"
    )
    joined_df = joined_df.join(
        nodes.select(*_NODE_COLUMNS).toDF(*other_cols), "other_node"
    )
    return joined_df.withColumn("dims", F.size("vector")).mapInArrow(
        verify_pairs, _LINK_SCHEMA
    )


def _clique_links(codes: DataFrame) -> DataFrame:
    """Derive the link counts within each clique from its size, without comparing vectors."""
    members = codes.where(F.col("clan").isNotNull())
    cliques = members.groupBy("clan").agg(
        F.sum("n_copies").alias("size"), F.min("node").alias("root")
    )
    joined_df = skew_safe_left_join(members, materialise(cliques), "clan", "node")
    return joined_df.select(
        "node", (F.col("size") - F.col("n_copies")).alias("n_links"), "root"
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``vector_key`` with links or duplicates."""
    edges = (
        links.where(F.col("node") != F.col("root"))
        .select(F.col("node").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    joined_df = nodes.join(
        link_counts.join(connected_components(edges), "node"), "node", "left"
    )
    members = materialise(
        joined_df.where(
            (F.col("n_copies") > 1) | F.col("component").isNotNull()
        ).select(
            "vector_key",
            "first_id",
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled_df = salted_join(members, component_ids, "component", "vector_key")
    return labelled_df.select("vector_key", "n_links", "component_id")


def quantised_embedding_links(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Count each embedding's near duplicates and flag one row to keep per connected component.

    ``audited_recall`` is the recall measured on a sample, or null if the sample has no true links.
    """
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    links, recall = link_with_audit(vectors, CodeSettings(threshold=0.95))
    return materialise(
        links.withColumn("audited_recall", F.lit(recall).cast("double")), output
    )


# Brute-force DuckDB reference query for validating quantised_embedding_links.
EMBEDDING_LINKS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vec FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vec) = len(b.vec) THEN list_cosine_similarity(a.vec, b.vec) >= 0.95 END
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reach.vec_id, links.other FROM reach JOIN links ON links.vec_id = reach.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept,
       (SELECT max(1.0::DOUBLE) FROM links) AS audited_recall
FROM reach GROUP BY vec_id
"""
