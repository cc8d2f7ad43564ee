"""Approximate nearest-neighbour joins along shifted Z-order curves.

In each round, a query's candidates are the ``k`` points on either side of it in ``(z, id)``
order; if one side has too few, the other makes up the difference. Spark computes the keys of both
tables for all rounds and shuffles them once into curve sections (see
:mod:`vicinal.plans.sections`), where a task looks up each query's window. A query is therefore
compared with ``2k`` points per round regardless of local density, and a second shuffle merges the
candidates from all rounds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vicinal.functions.vectors import Grid, arithmetic_type, raise_on_overflow
from vicinal.kernels.matches import cast_costs
from vicinal.kernels.windows import iter_candidate_windows
from vicinal.operators.curves import Curves, random_shifts, validate_k, side_quota
from vicinal.operators.points import measure_grid
from vicinal.plans.ordering import rank_probes_among_rows
from vicinal.plans.scratch import checkpoint
from vicinal.plans.sections import (
    Marks,
    Sections,
    StoredSections,
    max_marker_count,
    section_count,
)
from vicinal.plans.sizing import (
    JoinSizes,
    partitions_of,
    sample_fraction,
    ensure_parallelism,
)

MAX_LISTED_PROBES = 1_000_000

_SAMPLED_PROBES_PER_SECTION = 250
_FIRST_STAGE_ROUNDS = 4


@dataclass(frozen=True)
class WindowSearch:
    """Candidate search over a window around each query on each curve.

    Attributes:
        include_equal: Put points equal to the query first on the upper side; otherwise skip them.
        exclude_self: Skip the point with the query's id and vector, without using a window slot.
        shortlist: Keep only the ``k`` nearest points per window, which is enough for ranking.
        on: The integer vector column used to compute keys; distances always use ``vec``.
    """

    curves: Curves
    k: int
    include_equal: bool = True
    exclude_self: bool = False
    shortlist: bool = False
    on: str = "vec"

    def __post_init__(self) -> None:
        validate_k(self.k)

    @property
    def reach(self) -> int:
        """Maximum number of positions a window can extend from the query along a curve."""
        return 2 * self.k + 1

    @property
    def cost(self) -> int:
        """Estimated task cost of one probe, in matches: its vector plus its output values."""
        dims = self.curves.grid.dims
        return dims + self.reach * (2 if self.shortlist else 4 + dims)

    def candidates(
        self,
        queries: DataFrame,
        points: DataFrame,
        rounds: Sequence[int] | None = None,
        sizes: JoinSizes | None = None,
    ) -> DataFrame:
        """Return each query's candidates for the given ``rounds``, or for all rounds by default.

        Columns: ``query_id``, ``round_no``, ``id`` and ``dist_sq``. Unless ``shortlist`` is set,
        the result also has the candidate's unshifted ``vec``, its ``side`` and its ``side_rank``,
        which counts from 1 outward from the query. Passing the table ``sizes`` avoids a scan.
        """
        rounds = rounds or range(self.curves.n_rounds)
        dims = self.curves.grid.dims
        combined = points.select("id", self.on)
        combined = combined.unionByName(
            queries.select(self.on), allowMissingColumns=True
        )
        if sizes:
            point_stats = sizes.n_points, sizes.point_partitions
            query_stats = sizes.n_queries, sizes.query_partitions
        else:
            sides = (F.col("id").isNotNull(), F.col("id").isNull())
            counts = (F.struct(F.count_if(side), partitions_of(side)) for side in sides)
            point_stats, query_stats = (
                combined.withColumn("_part", F.spark_partition_id())
                .agg(*counts)
                .first()
            )
        n_entries = point_stats[0] * len(rounds)
        n_probes = query_stats[0] * len(rounds)
        entries = self._keyed(
            ensure_parallelism(points, "id", *point_stats), "id", rounds
        )
        probes = self._keyed(
            ensure_parallelism(queries, "query_id", *query_stats), "query_id", rounds
        )

        n_sections = section_count(entries, n_entries, dims, n_probes * self.cost)
        marker_fraction = Marks.share_to_sample(n_entries, n_sections, self.reach, dims)
        probe_fraction = self._probe_share(n_sections, n_probes)
        fraction = F.when(F.col("id").isNull(), probe_fraction).otherwise(
            marker_fraction
        )
        sample = self.curves.keyed(
            combined.where(F.rand(0) < fraction), self.on, rounds
        )
        sample = sample.select("key", "id").toArrow()
        markers = (
            Marks.of(sample.drop_null())
            if marker_fraction
            else Marks.by_sorting(entries, dims)
        )

        sections = Sections(markers, self.reach, n_sections)
        probe_keys = sample["key"].filter(sample["id"].is_null())
        map_sections = partial(
            sections.meet, probes, entries, probe_keys, n_probes * self.cost
        )
        return self._match(probes, entries, map_sections)

    def own_candidates(self, points: DataFrame) -> DataFrame:
        """Self-join version of :meth:`candidates` that keys and shuffles the points only once."""
        partition_ids = points.select(F.spark_partition_id().alias("_part"))
        point_stats = partition_ids.agg(
            F.count("*"), partitions_of(F.lit(True))
        ).first()
        entries = self._keyed(
            ensure_parallelism(points, "id", *point_stats), "id", None
        )
        n_entries = point_stats[0] * self.curves.n_rounds
        dims = self.curves.grid.dims
        n_matches = n_entries * self.cost
        n_sections = section_count(entries, n_entries, dims, n_matches)
        if fraction := Marks.share_to_sample(n_entries, n_sections, self.reach, dims):
            sample = self.curves.keyed(points.where(F.rand(0) < fraction), self.on)
            markers = Marks.of(sample.select("key", "id").toArrow())
        else:
            markers = Marks.by_sorting(entries, dims)
        sections = Sections(markers, self.reach, n_sections)
        probes = entries.withColumnRenamed("id", "query_id")
        return self._match(
            probes, entries, partial(sections.meet_themselves, entries, n_matches)
        )

    def candidates_in_sections(
        self, probes: DataFrame, sections: StoredSections
    ) -> DataFrame:
        """Return the candidates in stored sections for probes from :func:`build_probes`.

        The sections must overlap by at least :attr:`reach`.
        """
        map_sections = partial(sections.meet, probes, self.cost)
        return self._match(probes, sections.buckets.rows, map_sections)

    def candidates_in_index(
        self, probes: DataFrame, entries: DataFrame, n_entries: int, markers: Marks
    ) -> DataFrame:
        """Like :meth:`candidates`, for inputs that already have ``round_no`` and ``key``.

        For a small batch, only the key ranges around its queries are read and shuffled.
        """
        probes = probes.select("round_no", "key", "query_id", "vec")
        dims = self.curves.grid.dims
        entries = entries.select("round_no", "key", "id", "vec")
        n_probes = probes.count()
        n_sections = section_count(entries, n_entries, dims, n_probes * self.cost)
        sections = Sections(markers, self.reach, n_sections)
        if n_probes <= min(MAX_LISTED_PROBES, len(markers.entries)):
            keys = probes.select("key").toArrow()
            entries = entries.where(sections.near(keys["key"]))
        else:
            fraction = self._probe_share(n_sections, n_probes)
            keys = probes.select("key").sample(fraction=fraction, seed=0).toArrow()
        map_sections = partial(
            sections.meet, probes, entries, keys["key"], n_probes * self.cost
        )
        return self._match(probes, entries, map_sections)

    def _keyed(
        self, df: DataFrame, id_column: str, rounds: Sequence[int] | None
    ) -> DataFrame:
        return self.curves.keyed(df, self.on, rounds).select(
            "round_no", "key", id_column, "vec"
        )

    def _probe_share(self, n_sections: int, n_probes: int) -> float:
        sample_size = min(
            n_sections * _SAMPLED_PROBES_PER_SECTION,
            max_marker_count(self.curves.grid.dims),
        )
        return sample_fraction(sample_size, n_probes)

    def _match(
        self,
        probes: DataFrame,
        entries: DataFrame,
        map_sections: Callable[..., DataFrame],
    ) -> DataFrame:
        """Return the candidates in each probe's window.

        ``map_sections`` applies a function with a given output schema to every section.
        """
        fields = [
            probes.schema["query_id"],
            probes.schema["round_no"],
            entries.schema["id"],
        ]
        dtype = arithmetic_type(probes, entries)
        schema = StructType(fields).add("dist_sq", dtype)
        if not self.shortlist:
            schema.add(entries.schema["vec"]).add("step", "long")
        matches = map_sections(
            partial(_search_section, self, dtype), schema.toNullable()
        )
        matches = matches.withColumn("dist_sq", raise_on_overflow("dist_sq", dtype))
        if self.shortlist:
            return matches
        return (
            matches.withColumn(
                "side", F.when(F.col("step") < 0, "lower").otherwise("upper")
            )
            .withColumn("side_rank", F.abs("step").cast("int"))
            .drop("step")
        )


def _search_section(
    search: WindowSearch, dtype: str, probes: pa.Table, section: pa.Table
) -> pa.Table:
    if not probes.num_rows or not section.num_rows:
        return pa.table({})
    section, parts = section.sort_by("id"), []
    window_args = (search.k, search.include_equal, search.exclude_self)
    for batch, matches, offsets in iter_candidate_windows(
        probes, section, *window_args
    ):
        if search.shortlist:
            matches, extra_cols = matches.best(np.full(len(batch), search.k)), {}
        else:
            extra_cols = {"vec": section["vec"].take(matches.point), "step": offsets}
        query_cols = {
            name: batch[name].take(matches.query) for name in ("query_id", "round_no")
        }
        match_cols = {
            "id": section["id"].take(matches.point),
            "dist_sq": cast_costs(matches.dist_sq, dtype),
        }
        parts.append(pa.table(query_cols | match_cols | extra_cols))
    return pa.concat_tables(parts)


def build_probes(
    queries: DataFrame, curves: Curves, sections: StoredSections
) -> DataFrame:
    """Return one row per query and round, with its ``key`` and ``section``. Supports streaming."""
    return sections.locate(curves.keyed(queries.select("query_id", "vec"), "vec"))


def nearest_candidates(
    candidates: DataFrame, k: int, point_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a bounded number of candidates per query and return the ``k`` nearest."""
    result_cols = ["id", "dist_sq", *point_cols]
    deduplicated = (
        candidates.select("query_id", *result_cols).repartition("query_id").distinct()
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("dist_sq", "id"))
    return deduplicated.select("query_id", rank.alias("rank"), *result_cols).where(
        F.col("rank") <= k
    )


def pool_candidates(candidates: DataFrame) -> DataFrame:
    """Deduplicate each query's candidates across rounds, adding ``first_round`` and ``n_rounds``."""
    return candidates.groupBy("query_id", "id", "vec", "dist_sq").agg(
        F.min("round_no").alias("first_round"),
        F.count("*").cast("int").alias("n_rounds"),
    )


def knn_join(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    curves: Curves | int = 4,
    *,
    include_equal: bool = True,
    sizes: JoinSizes | None = None,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest points, using candidates from all rounds.

    If ``curves`` is an integer, the grid is computed from both tables and that many random shifts
    are generated. Passing ``sizes`` from :func:`vicinal.measure_tables` avoids a scan.
    """
    if not isinstance(curves, Curves):
        grid = measure_grid(queries, points) or Grid(1, 0)
        curves = Curves(grid, random_shifts(grid.dims, curves))
    search = WindowSearch(curves, k, include_equal, shortlist=True)
    return nearest_candidates(search.candidates(queries, points, sizes=sizes), k)


def knn_self_join(
    points: DataFrame, k: int, curves: Curves, *, on: str = "vec"
) -> DataFrame:
    """Return each point's approximate ``k`` nearest neighbours, excluding itself.

    For floating-point vectors, set ``on`` to the column holding their grid positions.
    """
    search = WindowSearch(curves, k, exclude_self=True, shortlist=True, on=on)
    return nearest_candidates(search.own_candidates(points), k)


def knn_join_until_stable(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    curves: Curves,
    *,
    include_equal: bool = True,
) -> DataFrame:
    """Like :func:`knn_join`, but stop each query once a round leaves its result unchanged.

    ``last_round`` is that round, or the final one if the query never converges. Rounds run in
    stages of doubling length (0-3, 4-7, 8-15, ...), and only unconverged queries enter the next
    stage.
    """
    search = WindowSearch(curves, k, include_equal, shortlist=True)
    finished = []
    previous_best = None
    start_round = 0
    while start_round < curves.n_rounds:
        stage = range(
            start_round, min(max(2 * start_round, _FIRST_STAGE_ROUNDS), curves.n_rounds)
        )
        candidates = search.candidates(queries, points, stage)
        candidates = candidates.select("query_id", "dist_sq", "id", "round_no")
        merged = (
            candidates
            if previous_best is None
            else candidates.unionByName(previous_best)
        )
        state = checkpoint(_get_stage_results(merged, k, stage, curves.n_rounds - 1))
        finished.append(state.where(F.col("last_round").isNotNull()))
        unconverged = state.where(F.col("last_round").isNull())
        start_round = stage.stop
        if unconverged.isEmpty():
            break
        queries = checkpoint(
            queries.join(unconverged.select("query_id"), "query_id", "left_semi")
        )
        previous_best = unconverged.select("query_id", F.inline("answer"))
    results = reduce(DataFrame.union, finished)
    exploded = results.select("*", F.posexplode("answer").alias("place", "best"))
    return exploded.select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "best.id",
        "best.dist_sq",
        "last_round",
    )


def _get_stage_results(
    candidates: DataFrame, k: int, stage: range, final_round: int
) -> DataFrame:
    """Return each query's ``answer`` as of ``last_round``, or the stage's end if that is null."""

    def top_k_as_of(round_no: Column | int) -> Column:
        return F.slice(
            F.filter("pool", lambda candidate: candidate["round_no"] <= round_no), 1, k
        )

    def should_stop(round_no: int) -> Column:
        if round_no == final_round:
            return F.lit(True)
        return ~F.array_contains(top_k_as_of(round_no)["round_no"], round_no)

    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "dist_sq", "id")
        .agg(F.min("round_no").alias("round_no"))
        .groupBy("query_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("dist_sq", "id", "round_no"))).alias(
                "pool"
            )
        )
        .withColumn(
            "last_round",
            F.coalesce(
                *(F.when(should_stop(round_no), round_no) for round_no in stage)
            ),
        )
        .withColumn("answer", top_k_as_of(F.coalesce("last_round", F.lit(stage[-1]))))
        .drop("pool")
    )


def side_counts(queries: DataFrame, points: DataFrame, k: int, grid: Grid) -> DataFrame:
    """Count the points below, equal to and above each query on the unshifted curve.

    ``lower_quota`` and ``upper_quota`` are the number of candidates taken from each side by a
    window that skips equal points.
    """
    curve = Curves.unshifted(grid)
    entries = curve.keyed(points, "vec").select("key", "id")
    key_bounds = F.explode(F.array("key", curve.next_key(F.col("key"))))
    probes = (
        curve.keyed(queries, "vec").select(key_bounds, "query_id").toDF("key", "id")
    )
    ranked_entries, ranked_probes = rank_probes_among_rows(entries, probes, "key", "id")
    n_below = F.min("position")
    n_above = ranked_entries.n_rows - F.max("position")
    return ranked_probes.rows.groupBy(F.col("id").alias("query_id")).agg(
        n_below.alias("n_below"),
        (F.max("position") - n_below).alias("n_equal"),
        n_above.alias("n_above"),
        side_quota(n_below, n_above, k).alias("lower_quota"),
        side_quota(n_above, n_below, k).alias("upper_quota"),
    )
