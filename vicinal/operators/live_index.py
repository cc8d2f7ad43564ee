"""A persistent search index that supports inserts, updates and deletes.

Rewriting a large index for every small batch would be too expensive, so the index uses
merge-on-read. Each batch writes only its effective changes, which readers apply on top of the
latest snapshot. Both are compacted into a new snapshot once enough changes have accumulated.

A snapshot contains ``entries``, sorted by key; ``sections``, which allow searching the entries
without shuffling them; and ``versions``, the latest change for every point that has ever changed.
Deleted points remain in ``versions`` as tombstones, so that a late-arriving older change cannot
restore them.
"""

import math
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.operators.changes import CHANGE_COLUMNS, effective_changes, latest_changes
from vicinal.operators.curve_join import WindowSearch, nearest_candidates, build_probes
from vicinal.operators.curves import Curves
from vicinal.plans.ordering import number_rows, sort_globally
from vicinal.plans.scratch import checkpoint, checkpoint_to_parquet
from vicinal.plans.sections import StoredSections
from vicinal.plans.stretches import MutableSections
from vicinal.sources.buckets import Buckets
from vicinal.sources.folders import Location
from vicinal.sources.parts import PartTable

MAX_PENDING_PARTS = 16
VERSIONS_PER_BUCKET = 1_000_000

_MANIFEST_FILE = "curves.json"


class LiveIndex:
    """An index stored in a directory. Snapshot ``n`` includes change batches numbered below ``n``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        root = Location(spark, path)
        manifest = (root / _MANIFEST_FILE).read_json()
        self.curves = Curves.from_dict(manifest)
        self._sectioned = manifest.get("sectioned", False)
        self._spark = spark
        self._snapshots = PartTable(spark, (root / "snapshots").path)
        self._changes = PartTable(spark, (root / "changes").path)

    @classmethod
    def create(
        cls, points: DataFrame, curves: Curves, path: str, *, sectioned: bool = True
    ) -> "LiveIndex":
        """Write the initial index to a new directory.

        With ``sectioned=False`` the index is cheaper to maintain, but every search shuffles it.
        """
        root = Location(points.sparkSession, path)
        root.require_absent()
        (root / _MANIFEST_FILE).write_json(asdict(curves) | {"sectioned": sectioned})
        index = cls(points.sparkSession, path)
        initial_rows = points.select(
            "id",
            F.lit(None).cast("timestamp").alias("changed_at"),
            F.lit(None).cast("long").alias("change_id"),
            "vec",
        )
        index._save_snapshot(0, index._keyed(initial_rows), initial_rows.limit(0))
        return index

    def read(self) -> DataFrame:
        """Return the current entries, one row per round and point.

        Rows include ``round_no``, ``z``, ``id``, ``vec`` and the point's latest change.
        """
        return self._with_pending(self._entries().drop("position"))

    def knn_join(
        self, queries: DataFrame, k: int, *, include_equal: bool = True
    ) -> DataFrame:
        """Return the same result as :func:`vicinal.knn_join` on the current points.

        Only the queries and pending changes are shuffled, and a small batch reads only the sections
        it needs. If a section has accumulated more changes than one task can handle, the points
        are repartitioned for this search.
        """
        search = WindowSearch(self.curves, k, include_equal, shortlist=True)
        if self._sectioned and (sections := self._current_sections(search.reach)):
            probes = build_probes(queries, self.curves, sections)
            return nearest_candidates(
                search.candidates_in_sections(probes, sections), k
            )
        points = self.read().where(F.col("round_no") == 0).select("id", "vec")
        return nearest_candidates(
            search.candidates(queries, checkpoint_to_parquet(points)), k
        )

    def merge(self, changes: DataFrame, max_pending_share: float = 0.0) -> None:
        """Merge a batch of changes into the index.

        Compaction runs if the ratio of pending changes to points exceeds ``max_pending_share``.
        Changes that the index already reflects are dropped first, so merging is idempotent.
        """
        applied = self._versions().matching(changes)
        pending = self._pending()
        effective = effective_changes(changes, applied)
        if pending:
            effective = effective_changes(effective, self._changes.read(pending))
        effective = checkpoint(effective)
        if not effective.isEmpty():
            batch_no = pending[-1] + 1 if pending else self._snapshot_no()
            if consolidate := len(pending) >= MAX_PENDING_PARTS:
                effective = latest_changes(
                    effective.unionByName(self._changes.read(pending))
                )
            self._changes.add(batch_no, effective, whole=consolidate)
        if self._n_pending() > max_pending_share * self._n_points():
            self._compact()

    def _compact(self) -> None:
        previous_snapshot_no = self._snapshot_no()
        pending = self._pending()
        versions = latest_changes(
            self._versions().rows.unionByName(self._changes.read(pending))
        )
        self._save_snapshot(pending[-1] + 1, self.read(), checkpoint(versions))
        self._changes.retire_before(previous_snapshot_no)

    def _save_snapshot(
        self, snapshot_no: int, entries: DataFrame, versions: DataFrame
    ) -> None:
        sort_cols = ["round_no", "key", "id"]
        with self._snapshots.adding(snapshot_no, whole=True) as (folder, metadata):
            if self._sectioned:
                numbered = number_rows(entries, sort_cols)
                MutableSections.save(
                    numbered, self.curves.grid.dims, folder / "sections"
                )
                sorted_entries = numbered.rows.sortWithinPartitions(
                    "round_no", "position"
                )
            else:
                sorted_entries = sort_globally(entries, sort_cols)
            path = (folder / "entries").path
            sorted_entries.write.partitionBy("round_no").parquet(path)
            saved_entries = folder.spark.read.schema(sorted_entries.schema).parquet(
                path
            )
            n_entries = saved_entries.count()
            n_buckets = math.ceil(versions.count() / VERSIONS_PER_BUCKET)
            Buckets.save(
                versions.select(*CHANGE_COLUMNS), "id", n_buckets, folder / "versions"
            )
            metadata["n_points"] = n_entries // self.curves.n_rounds
            metadata["schema"] = saved_entries.schema.jsonValue()

    def _snapshot_no(self) -> int:
        return self._snapshots.parts()[-1]

    def _n_points(self) -> int:
        return self._snapshots.record(self._snapshot_no())["n_points"]

    def _entries(self) -> DataFrame:
        snapshot_no = self._snapshot_no()
        schema = StructType.fromJson(self._snapshots.record(snapshot_no)["schema"])
        folder = self._snapshots.folder(snapshot_no) / "entries"
        return self._spark.read.schema(schema).parquet(folder.path)

    def _current_sections(self, reach: int) -> StoredSections | None:
        sections = MutableSections(
            self._snapshots.folder(self._snapshot_no()) / "sections"
        )
        if not (pending := self._pending()):
            return sections.unchanged(self._entries(), reach)
        latest = checkpoint_to_parquet(latest_changes(self._changes.read(pending)))
        upserts = self._keyed(latest.dropna(subset="vec"))
        return sections.changed(self._entries(), latest, upserts, reach)

    def _versions(self) -> Buckets:
        return Buckets.open(self._snapshots.folder(self._snapshot_no()) / "versions")

    def _pending(self) -> list[int]:
        snapshot_no = self._snapshot_no()
        return [
            batch_no for batch_no in self._changes.current() if batch_no >= snapshot_no
        ]

    def _n_pending(self) -> int:
        pending = self._pending()
        return self._changes.read(pending).count() if pending else 0

    def _with_pending(self, entries: DataFrame) -> DataFrame:
        if not (pending := self._pending()):
            return entries
        latest = latest_changes(self._changes.read(pending))
        unchanged = entries.join(latest.select("id"), "id", "left_anti")
        return unchanged.unionByName(self._keyed(latest.dropna(subset="vec")))

    def _keyed(self, rows: DataFrame) -> DataFrame:
        keyed = self.curves.keyed(rows, "vec")
        return keyed.withColumn("z", self.curves.z_of(F.col("key")))
