"""Co-locate each probe with the entries immediately before and after its key.

Entries are range-partitioned by ``(key, id)`` into sections of similar size, following Zhang, Li
and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (2012). Sections overlap
slightly, so each probe needs only its own section and one shuffle serves any number of probes.

Section boundaries come from *markers*, a sorted subset of the entries. Markers are real entries,
so a range that spans enough markers is guaranteed to hold enough entries. This ensures that the
overlaps are wide enough, and allows pruning the middle of a long run of equal keys, which no
probe can match.

Sections can also be persisted. Probes are then routed to them without reshuffling the entries.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.steps import get_key_literal, step_function
from vicinal.kernels.batches import to_sortable_keys
from vicinal.plans.ordering import NumberedRows, number_rows
from vicinal.plans.sizing import sample_fraction, task_count
from vicinal.plans.tasks import (
    cogroup_by_task,
    compute_replica_counts,
    group_by_task,
    piece_count,
)
from vicinal.plans.visits import visit
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location

MIN_SECTION_ROWS = 5_000
# A Python worker holds several copies of its section at once, and there is one worker per core.
MAX_SECTION_BYTES = 16 << 20
MAX_MARK_BYTES = 256 << 20
# Target and minimum ratios of section length to overlap length when markers are sampled.
WANTED_OVERLAP_RATIO = 64
MIN_OVERLAP_RATIO = 8
MIN_MARK_SPACING = 256

_MAX_SCAN_RANGES = 32
_MIN_THINNING_FRACTION = 1 / 16

# Hashing distributes sections unevenly; several sections per bucket reduce the skew.
SECTIONS_PER_BUCKET = 4


def max_marker_count(dims: int) -> int:
    """Return the maximum number of markers to collect. A key takes 8 bytes, more at high dims."""
    return MAX_MARK_BYTES // (8 + max(8, 2 * dims))


def marker_interval(n_entries: int, dims: int) -> int:
    """Return the number of entries per marker."""
    return max(MIN_MARK_SPACING, math.ceil(n_entries / max_marker_count(dims)))


def section_count(
    entries: DataFrame, n_entries: int, dims: int, n_matches: int = 0
) -> int:
    """Return a section count that balances the matches and fits each section in task memory."""
    row_limits = (MIN_SECTION_ROWS, MAX_SECTION_BYTES // (24 + 8 * dims))
    return piece_count(n_entries, row_limits, n_matches, task_count(entries))


@dataclass(frozen=True)
class Marks:
    """The sorted ``key`` and ``id`` of marker entries, at least ``spacing`` positions apart."""

    entries: pa.Table
    spacing: int

    @classmethod
    def of(cls, entries: pa.Table, spacing: int = 1) -> "Marks":
        sort_keys = [("key", "ascending"), ("id", "ascending")]
        return cls(entries.select(["key", "id"]).sort_by(sort_keys), spacing)

    @classmethod
    def evenly_spaced(cls, numbered_rows: NumberedRows, dims: int) -> "Marks":
        """Select markers at regular positions, which needs far fewer than random sampling."""
        spacing = marker_interval(numbered_rows.n_rows, dims)
        markers_df = numbered_rows.rows.where(F.col("position") % spacing == 0)
        return cls.of(markers_df.select("key", "id").toArrow(), spacing)

    @classmethod
    def by_sorting(cls, entries: DataFrame, dims: int) -> "Marks":
        """Select evenly spaced markers from unnumbered entries, at the cost of sorting the keys."""
        return cls.evenly_spaced(
            number_rows(entries.select("key", "id"), ["key", "id"]), dims
        )

    @staticmethod
    def share_to_sample(
        n_entries: int, n_sections: int, reach: int, dims: int
    ) -> float:
        """Return the fraction of entries to sample as markers, or 0 if too many are needed."""
        total_overlap = n_sections * reach
        if total_overlap * MIN_OVERLAP_RATIO > max_marker_count(dims):
            return 0.0
        target_markers = min(
            total_overlap * WANTED_OVERLAP_RATIO, max_marker_count(dims)
        )
        return sample_fraction(target_markers, n_entries)


class Sections:
    """Overlapping key ranges that include ``reach`` entries below and above any probe's key.

    The first and last ``reach`` entries of a run of equal keys are also included.
    """

    def __init__(self, markers: Marks, reach: int, n_sections: int) -> None:
        self._marks = markers.entries
        self._keys = keys = to_sortable_keys(markers.entries["key"])
        self._stride = stride = math.ceil(reach / markers.spacing)
        mid_run_indices = (
            np.flatnonzero(keys[: -2 * stride] == keys[2 * stride :]) + stride
        )
        retained_keys = np.delete(keys, mid_run_indices)
        self._section_marks = max(
            math.ceil(len(retained_keys) / n_sections), 2 * stride
        )
        self.cuts = np.unique(retained_keys[self._section_marks :: self._section_marks])

    def meet(
        self,
        probes: DataFrame,
        entries: DataFrame,
        sampled_keys: pa.ChunkedArray,
        n_matches: int,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup probes and entries by section and apply ``search_fn`` to each group.

        ``sampled_keys``, a sample of the probe keys, estimates the distribution of ``n_matches``. A
        hot section is replicated, and its probes are hashed across the replicas by ``query_id``.
        """
        boundaries, replica_counts = self._share_out(
            to_sortable_keys(sampled_keys), n_matches, task_count(entries)
        )
        routed_probes = probes.withColumn(
            "_task", _assign_probe_task("query_id", boundaries, replica_counts)
        )
        replicated_entries = self._thinned(entries).withColumn(
            "_task", F.explode(self._tasks(boundaries, replica_counts))
        )
        return cogroup_by_task(
            routed_probes,
            replicated_entries,
            int(replica_counts.sum()),
            search_fn,
            schema,
        )

    def meet_themselves(
        self,
        entries: DataFrame,
        n_matches: int,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Self-join variant of :meth:`meet`: one shuffled row serves as both probe and entry."""
        boundaries, replica_counts = self._share_out(
            self._keys, n_matches, task_count(entries)
        )
        # Lookups in one projection share one Python worker.
        routing_cols = {
            "_own": _assign_probe_task("id", boundaries, replica_counts),
            "_all": self._tasks(boundaries, replica_counts),
        }
        routed_df = self._with_spare(entries).withColumns(routing_cols)
        tasks = F.when(F.col("_spare"), F.array("_own")).otherwise(F.col("_all"))
        role = (
            F.when(F.col("_spare"), -1)
            .when(F.col("_task") == F.col("_own"), 0)
            .otherwise(1)
        )
        # The array is never empty. A plain explode would check that and compute every key twice.
        routed_df = routed_df.withColumn("_task", F.explode_outer(tasks))
        routed_df = routed_df.select(*entries.columns, "_task", role.alias("_role"))

        def search_section(section: pa.Table) -> pa.Table:
            # Role -1 is probe only, 1 is entry only, and 0 is both.
            role = section["_role"].to_numpy()
            probes = section.filter(role <= 0).rename_columns({"id": "query_id"})
            return search_fn(probes, section.filter(role >= 0))

        return group_by_task(routed_df, int(replica_counts.sum())).applyInArrow(
            search_section, schema
        )

    def numbered(self, entries: DataFrame) -> DataFrame:
        """Return the entries that a probe could match, once per ``section`` they belong to."""
        section_ids = self._tasks(self.cuts, np.ones(len(self.cuts) + 1, np.int64))
        return self._thinned(entries).withColumn("section", F.explode(section_ids))

    def near(self, probe_keys: pa.ChunkedArray) -> Column:
        """Build a predicate that keeps at least all entries these probes could match.

        The widest gaps use plain comparisons, so that a scan of sorted files can skip row groups.
        """
        lows, highs = self._surroundings(np.sort(to_sortable_keys(probe_keys)))
        gap_starts = np.r_[0, highs]
        gap_ends = np.r_[lows, len(self._keys) - 1]
        gap_starts, gap_ends = (
            gap_starts[gap_starts < gap_ends],
            gap_ends[gap_starts < gap_ends],
        )
        if (gap_ends - gap_starts).sum() < len(self._keys) / 2:
            return F.lit(True)
        start_keys = self._keys[gap_starts]
        end_keys = self._keys[gap_ends]
        key, pushdown_filter = F.col("key"), F.lit(True)
        for gap in np.argsort(gap_starts - gap_ends)[:_MAX_SCAN_RANGES]:
            pushdown_filter &= (key <= get_key_literal(start_keys, gap)) | (
                key >= get_key_literal(end_keys, gap)
            )
        if len(start_keys) <= _MAX_SCAN_RANGES:
            return pushdown_filter
        counts = np.arange(len(start_keys) + 1)
        n_gaps_started = step_function("key", start_keys, counts, "left")
        return pushdown_filter & (
            n_gaps_started <= step_function("key", end_keys, counts, "right")
        )

    def _share_out(
        self, sampled_keys: np.ndarray, n_matches: int, n_cores: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return section boundaries and replica counts that balance the sampled probe load."""
        boundaries = self._cuts_around_hot_keys(sampled_keys)
        section_ids = np.searchsorted(boundaries, sampled_keys, "right")
        load_fractions = np.bincount(section_ids, minlength=len(boundaries) + 1) / max(
            len(section_ids), 1
        )
        return boundaries, compute_replica_counts(load_fractions * n_matches, n_cores)

    def _tasks(self, boundaries: np.ndarray, replica_counts: np.ndarray) -> Column:
        """Return an entry's task ids: all replicas of every section whose range covers its key."""
        last_task_ids = np.cumsum(replica_counts) - 1
        starts, ends = self._surroundings(boundaries)
        starts = self._keys[starts[starts >= 0]]
        ends = self._keys[ends[ends < len(self._keys)]]
        first_task = step_function(
            "key", ends, last_task_ids - replica_counts + 1, "left"
        )
        last_task = step_function(
            "key", starts, last_task_ids[-len(starts) - 1 :], "right"
        )
        return F.sequence(first_task, last_task)

    def _cuts_around_hot_keys(self, sampled_keys: np.ndarray) -> np.ndarray:
        """Isolate each hot key in a small section that is cheap to replicate.

        A key is hot if it has more than half the probes of an average section.
        """
        keys, counts = np.unique(sampled_keys, return_counts=True)
        hot_keys = keys[counts > len(sampled_keys) / (len(self.cuts) + 1) / 2]
        successors = np.searchsorted(self._keys, hot_keys, "right")
        successors = self._keys[successors[successors < len(self._keys)]]
        return np.unique(np.concatenate([self.cuts, hot_keys, successors]))

    def _surroundings(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the marker indices bounding each key's search window; they may be out of range."""
        left, right = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return left - 1 - self._stride, right + self._stride

    def _thinned(self, entries: DataFrame) -> DataFrame:
        return self._with_spare(entries).where(~F.col("_spare")).drop("_spare")

    def _with_spare(self, entries: DataFrame) -> DataFrame:
        """Flag the middle of long equal-key runs as ``_spare``; they are few enough to broadcast."""
        _, run_starts, run_lengths = np.unique(
            self._keys, return_index=True, return_counts=True
        )
        is_long = (
            run_lengths
            > 2 * self._stride + 1 + _MIN_THINNING_FRACTION * self._section_marks
        )
        if not is_long.any():
            return entries.withColumn("_spare", F.lit(False))
        runs = self._marks.take(run_starts[is_long] + self._stride).rename_columns(
            ["_run", "_after"]
        )
        upper_ids = self._marks["id"].take(
            run_starts[is_long] + run_lengths[is_long] - 1 - self._stride
        )
        runs = entries.sparkSession.createDataFrame(
            runs.append_column("_before", upper_ids)
        )
        joined_df = entries.join(
            F.broadcast(runs), F.col("key") == F.col("_run"), "left"
        )
        is_mid_run = (F.col("id") > F.col("_after")) & (F.col("id") < F.col("_before"))
        return joined_df.select(
            *entries.columns, F.coalesce(is_mid_run, F.lit(False)).alias("_spare")
        )


def _assign_probe_task(
    id_column: str, boundaries: np.ndarray, replica_counts: np.ndarray
) -> Column:
    """Return a probe's task id: one replica of its section, chosen by hashing the probe id."""
    replica_index = F.pmod(
        F.hash(id_column), step_function("key", boundaries, replica_counts, "right")
    )
    return (
        step_function(
            "key", boundaries, np.cumsum(replica_counts) - replica_counts, "right"
        )
        + replica_index
    )


@dataclass(frozen=True)
class StoredSections:
    """Persisted entries bucketed by ``section``. Sections overlap by the marker spacing.

    ``amendments`` are changes applied at query time; see :func:`vicinal.plans.visits.visit`.
    """

    buckets: Buckets
    cuts: np.ndarray
    amendments: DataFrame | None = None

    @classmethod
    def save(
        cls, entries: DataFrame, markers: Marks, n_buckets: int, folder: Location
    ) -> "StoredSections":
        sections = Sections(markers, markers.spacing, n_buckets * SECTIONS_PER_BUCKET)
        buckets = Buckets.save(
            sections.numbered(entries), "section", n_buckets, folder / "buckets"
        )
        np.save(buffer := io.BytesIO(), sections.cuts)
        (folder / "cuts.npy").write_bytes(buffer.getvalue())
        return cls(buckets, sections.cuts)

    @classmethod
    def open(cls, folder: Location) -> "StoredSections":
        boundaries = np.load(io.BytesIO((folder / "cuts.npy").read_bytes()))
        return cls(Buckets.open(folder / "buckets"), boundaries)

    def locate(self, probes: DataFrame) -> DataFrame:
        """Add the ``section`` that contains each probe's ``key``."""
        section_ids = np.arange(len(self.cuts) + 1)
        return probes.withColumn(
            "section", step_function("key", self.cuts, section_ids, "right")
        )

    def meet(
        self,
        probes: DataFrame,
        cost: int,
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``search_fn`` to the located probes and entries of each section that has probes.

        Only sections with too many probes for one task are shuffled, to replicate them.
        """
        return visit(
            self.buckets, probes, "query_id", cost, search_fn, schema, self.amendments
        )
