"""Persisted curve sections that support inserts and deletes without being rewritten.

The sorted entries are split into equal-sized *key ranges* (the ``stretch`` column), and a section
spans consecutive key ranges (see :mod:`vicinal.plans.sections`). Updates are shuffled to the
affected sections together with the probes. Deletes can exhaust the overlap between sections, or
the ends of a long run of equal keys whose middle was pruned. Delete counts per key range identify
exactly where, so only the missing ranges are read from the sorted entries and added to the updates.
"""

import io
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinal.functions.steps import step_function
from vicinal.kernels.batches import to_sortable_keys
from vicinal.plans.ordering import NumberedRows, top_rows_per_group
from vicinal.plans.scratch import checkpoint_to_parquet
from vicinal.plans.sections import (
    SECTIONS_PER_BUCKET,
    Marks,
    Sections,
    StoredSections,
    section_count,
)
from vicinal.plans.visits import INSERT, REMOVE, RESTORE
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location

MAX_AMENDMENTS_PER_SECTION = 2_000_000

_MAX_SCAN_RANGES = 32


class Cover(NamedTuple):
    """The ``first`` and ``last`` section containing each key range; none if ``first > last``."""

    first: np.ndarray
    last: np.ndarray

    def sections(self) -> Column:
        """Return an array column of the sections that contain the row's key range."""
        cuts = np.flatnonzero(np.diff(self.first) | np.diff(self.last)) + 1
        first, last = (
            step_function("stretch", cuts, arr[np.r_[0, cuts]], "right") for arr in self
        )
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())

    def beyond(self, other: "Cover") -> np.ndarray:
        """Return the key ranges assigned to a section that does not contain them in ``other``."""
        is_wider = (self.first < other.first) | (self.last > other.last)
        return np.flatnonzero((self.first <= self.last) & is_wider)


class KeyRanges(NamedTuple):
    """The start key and saved row count of each key range, and the section boundary keys."""

    keys: np.ndarray
    sizes: np.ndarray
    cuts: np.ndarray

    @property
    def spacing(self) -> int:
        return int(self.sizes.max(initial=1))

    def saved_cover(self) -> Cover:
        return self.cover(self.sizes, self.spacing)

    def cover(self, sizes: np.ndarray, reach: int) -> Cover:
        """Assign key ranges to sections so any probe finds ``reach`` entries on either side.

        ``sizes`` holds the current row count of each key range.
        """
        offsets = np.r_[0, np.cumsum(sizes)]
        indices = np.arange(max(len(sizes), 1))
        lower, upper = self._overlaps(sizes, reach)
        first = np.searchsorted(upper, indices)
        last = np.searchsorted(lower, indices, "right")
        run_start, run_end = (
            np.searchsorted(self.keys, self.keys, s) for s in ("left", "right")
        )
        n_ties = np.minimum(
            offsets[:-1] - offsets[run_start], offsets[run_end - 1] - offsets[1:]
        )
        last[np.flatnonzero(n_ties >= reach)] = -1
        return Cover(first, last)

    def sections_by_key(self, sizes: np.ndarray, reach: int) -> Column:
        """Return the sections in which a probe could reach a new entry with the row's ``key``."""
        lower, upper = self._overlaps(sizes, reach)
        start_keys = self.keys[lower[lower >= 0]]
        end_keys = self.keys[upper[upper + 1 < len(sizes)] + 1]
        section_ids = np.arange(len(self.cuts) + 1)
        last = step_function(
            "key", start_keys, section_ids[-len(start_keys) - 1 :], "right"
        )
        return F.sequence(step_function("key", end_keys, section_ids, "left"), last)

    def _overlaps(self, sizes: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last key range that each pair of adjacent sections must share."""
        offsets = np.r_[0, np.cumsum(sizes)]
        split_ranges = (np.searchsorted(self.keys, self.cuts) - 1).clip(0)
        lower = np.searchsorted(offsets, offsets[split_ranges] - reach, "right") - 1
        return lower, np.searchsorted(offsets, offsets[split_ranges + 1] + reach) - 1


@dataclass(frozen=True)
class MutableSections:
    """A folder of entries bucketed by section, with an id-to-key-range lookup bucketed by id."""

    folder: Location

    @classmethod
    def save(cls, entries: NumberedRows, dims: int, folder: Location) -> Self:
        marks = Marks.evenly_spaced(entries, dims)
        n_buckets = section_count(entries.rows, entries.n_rows, dims)
        cuts = Sections(marks, marks.spacing, n_buckets * SECTIONS_PER_BUCKET).cuts
        sizes = np.diff(
            np.arange(0, entries.n_rows, marks.spacing), append=entries.n_rows
        )
        key_ranges = KeyRanges(to_sortable_keys(marks.entries["key"]), sizes, cuts)
        rows = _with_key_range(entries.rows, key_ranges)
        section_rows = _explode_sections(rows, key_ranges.saved_cover().sections())
        Buckets.save(section_rows, "section", n_buckets, folder / "buckets")
        Buckets.save(rows.select("id", "stretch"), "id", n_buckets, folder / "places")
        np.savez(buffer := io.BytesIO(), **key_ranges._asdict())
        (folder / "stretches.npz").write_bytes(buffer.getvalue())
        return cls(folder)

    def unchanged(self, entries: DataFrame, reach: int) -> StoredSections | None:
        """Like :meth:`changed` with no updates; widens the overlaps if ``reach`` exceeds them."""
        if reach > (key_ranges := self._stretches()).spacing:
            return self.changed(entries, entries.limit(0), entries.limit(0), reach)
        return StoredSections(Buckets.open(self.folder / "buckets"), key_ranges.cuts)

    def changed(
        self, entries: DataFrame, deletes: DataFrame, inserts: DataFrame, reach: int
    ) -> StoredSections | None:
        """Return the sections with ``deletes`` (distinct ids) and ``inserts`` (entries) applied.

        ``entries`` are the saved entries with their ``position``. Returns None if any section would
        get more than ``MAX_AMENDMENTS_PER_SECTION`` updates and so needs repartitioning.
        """
        key_ranges = self._stretches()
        id_lookup = Buckets.open(self.folder / "places")
        deleted = checkpoint_to_parquet(
            id_lookup.matching(deletes).join(deletes.select("id"), "id")
        )
        delete_counts = deleted.groupBy("stretch").count().toArrow()
        sizes = key_ranges.sizes.copy()
        sizes[delete_counts["stretch"].to_numpy()] -= delete_counts["count"].to_numpy()
        saved = key_ranges.saved_cover()
        required = key_ranges.cover(sizes, reach)

        ends = (
            top_rows_per_group(inserts, ["key"], [by("id")], reach)
            for by in (F.asc, F.desc)
        )
        reachable = (
            next(ends)
            .union(next(ends))
            .select("round_no", "key", "id", "vec")
            .distinct()
        )
        updates = {
            INSERT: _explode_sections(
                reachable, key_ranges.sections_by_key(sizes, reach)
            ),
            REMOVE: deleted.select(
                "id", F.explode(required.sections()).alias("section")
            ),
        }
        if len(
            missing_ranges := np.intersect1d(
                required.beyond(saved), np.flatnonzero(sizes)
            )
        ):
            new_sections = F.array_except(required.sections(), saved.sections())
            candidates = entries.where(
                _position_range_filter(missing_ranges, key_ranges.spacing)
            )
            updates[RESTORE] = _explode_sections(
                _with_key_range(candidates, key_ranges), new_sections
            )
        amendments, *others = (
            df.withColumn("_amendment", F.lit(op)) for op, df in updates.items()
        )
        for other in others:
            amendments = amendments.unionByName(other, allowMissingColumns=True)
        amendments = checkpoint_to_parquet(amendments)
        (max_count,) = amendments.groupBy("section").count().agg(F.max("count")).first()
        if (max_count or 0) > MAX_AMENDMENTS_PER_SECTION:
            return None
        return StoredSections(
            Buckets.open(self.folder / "buckets"), key_ranges.cuts, amendments
        )

    def _stretches(self) -> KeyRanges:
        return KeyRanges(
            **np.load(io.BytesIO((self.folder / "stretches.npz").read_bytes()))
        )


def _with_key_range(entries: DataFrame, key_ranges: KeyRanges) -> DataFrame:
    return entries.withColumn(
        "stretch", F.floor(F.col("position") / key_ranges.spacing)
    )


def _explode_sections(entries: DataFrame, sections: Column) -> DataFrame:
    return entries.select(
        "round_no", "key", "id", "vec", F.explode(sections).alias("section")
    )


def _position_range_filter(range_ids: np.ndarray, spacing: int) -> Column:
    """Cover the key ranges with a few ``position`` predicates so the scan can skip row groups."""
    widest_gaps = np.sort(np.argsort(-np.diff(range_ids))[: _MAX_SCAN_RANGES - 1]) + 1
    predicate = F.lit(False)
    for run in np.split(range_ids, widest_gaps):
        predicate |= F.col("position").between(
            int(run[0]) * spacing, int(run[-1] + 1) * spacing - 1
        )
    return predicate
