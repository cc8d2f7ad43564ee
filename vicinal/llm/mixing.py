"""Corpus mixing to target weights over a hierarchy of domains, languages and sources.

The token budget is allocated top-down. Each node splits its budget among its children by weight,
and a child's shortfall is redistributed to its siblings. It passes to the parent's siblings only
once they are all exhausted. Each leaf then samples its documents in seeded random order, epoch by
epoch, until its budget is met. All aggregations run on a narrow table of token counts; the
documents themselves are only filtered against one cut-off per leaf.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vicinal.llm.expressions import (
    WORD_PATTERN,
    column,
    text_digest,
    mapped,
    text_or_empty,
    uniform,
)
from vicinal.llm.frames import skew_safe_left_join, materialise

STRETCHES_PER_PASS = 128


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column that identifies its nodes, and their relative weights.

    If ``groups`` is set, it maps column values to nodes, with unmapped values assigned to
    ``default_group``. Weights are looked up by node path, such as ``books/fr``, then by name, such
    as ``fr``, and fall back to ``default``. A weight of 0 excludes the node and its descendants.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    groups: Mapping[str, str] | None = None
    default_group: str = "other"

    def __post_init__(self) -> None:
        if min(self.default, *self.weights.values(), 0) < 0:
            raise ValueError("Weights cannot be negative")

    def node(self) -> Column:
        value = text_or_empty(self.column)
        return (
            value
            if self.groups is None
            else mapped(value, self.groups, self.default_group)
        )

    def weight(self, path: Column) -> Column:
        weights = {name: float(weight) for name, weight in self.weights.items()}
        weight_by_name = mapped(F.element_at(path, -1), weights, float(self.default))
        return F.coalesce(
            mapped(F.array_join(path, "/"), weights, None), weight_by_name
        )


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration. The budget is ``total_tokens`` if set, else ``share`` of all tokens."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs <= 0
            or min(self.share, self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, positive epochs and a budget of 0 or more"
            )


def allocate_leaf_budgets(leaves_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` and ``supply`` of tokens.

    Leaves with no tokens or zero weight are dropped. If the total budget exceeds ``max_epochs`` of
    the remaining supply, it is not met and every leaf is capped at exactly that many epochs.
    """
    total_budget = recipe.total_tokens
    if total_budget is None:
        total_budget = recipe.share * (leaves_df.agg(F.sum("supply")).first()[0] or 0)
    eligible_df = leaves_df.where(F.col("supply") > 0)
    for depth, level in enumerate(recipe.levels, 1):
        eligible_df = eligible_df.where(level.weight(F.slice("path", 1, depth)) > 0)

    budgets_df = None
    for depth, level in enumerate(recipe.levels, 1):
        nodes_df = eligible_df.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            (F.sum("supply") * float(recipe.max_epochs)).alias("capacity")
        )
        nodes_df = nodes_df.withColumns(
            {
                "weight": level.weight(F.col("path")),
                "parent": F.slice("path", 1, depth - 1),
            }
        )
        if budgets_df is None:
            nodes_df = nodes_df.withColumn("available", F.lit(float(total_budget)))
        else:
            nodes_df = nodes_df.join(budgets_df.toDF("parent", "available"), "parent")
        budgets_df = _allocate_sibling_budgets(nodes_df)
    return eligible_df.join(budgets_df, "path").withColumn(
        "budget", F.round("budget").cast("long")
    )


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Allocate ``available`` by water-filling: each node gets ``min(capacity, rate * weight)``.

    Siblings saturate in order of capacity per weight. Assuming that all earlier siblings are
    saturated gives a lower bound on the rate, which is exact for the first unsaturated one.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_capacity = F.sum("capacity").over(running_window) - F.col("capacity")
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    rates_df = nodes_df.withColumn(
        "rate", (F.col("available") - preceding_capacity) / remaining_weight
    )
    budget = F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight"))
    return rates_df.select("path", budget.alias("budget"))


def identity(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Return the hash of id and text that determines a document's position in every epoch."""
    return F.xxhash64(column(id_col), text_or_empty(text_col))


def _epoch_sort_key(seed: int, epoch_col: str) -> Column:
    return uniform(F.lit(seed), F.col(epoch_col), F.col("identity"))


def _compute_epoch_cutoffs(
    sizes: DataFrame, plan_df: DataFrame, seed: int
) -> DataFrame:
    """Find each leaf's ``last_place``, the sort key at which its partial epoch meets the budget.

    To avoid sorting a leaf, its key range is split into ``STRETCHES_PER_PASS`` buckets. A running
    token total finds the bucket containing the cut-off, and the next pass subdivides only that one.
    Each window partition thus holds at most about that many rows, regardless of leaf size. If
    duplicate rows tie at the cut-off and only some are required, ``n_needed`` gives the count.
    """

    def find_cutoff_bucket(df: DataFrame, bucket_col: str) -> DataFrame:
        totals_df = df.groupBy("leaf", "rest", bucket_col).agg(
            F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy("leaf").orderBy(bucket_col)
        )
        remaining_df = totals_df.withColumn(
            "rest", F.col("rest") - running_total + F.col("n_tokens")
        )
        return remaining_df.where(
            (F.col("rest") > 0) & (F.col("rest") <= F.col("n_tokens"))
        )

    candidates_df = skew_safe_left_join(sizes, plan_df, "leaf", "identity").where(
        F.col("rest") > 0
    )
    sort_key = _epoch_sort_key(seed, "full_epochs").alias("place")
    candidates_df = candidates_df.select("leaf", "rest", "n_tokens", sort_key)
    (max_leaf_docs,) = plan_df.agg(F.max("n_docs")).first()
    for depth in range(1, math.ceil(math.log(max_leaf_docs or 1, STRETCHES_PER_PASS))):
        bucket_id = F.floor(F.col("place") * STRETCHES_PER_PASS**depth).alias("number")
        candidates_df = candidates_df.withColumn("stretch", F.struct("leaf", bucket_id))
        cutoff_buckets_df = materialise(
            find_cutoff_bucket(candidates_df, "stretch").select("stretch", "rest")
        )
        candidates_df = materialise(
            skew_safe_left_join(
                candidates_df.drop("rest"), cutoff_buckets_df, "stretch", "place"
            ).where(F.col("rest") > 0)
        )
    n_needed = F.ceil(
        F.col("rest").cast("double") * F.col("n_rows") / F.col("n_tokens")
    )
    n_needed = F.when(n_needed < F.col("n_rows"), n_needed).alias("n_needed")
    cutoff = F.col("place").alias("last_place")
    return find_cutoff_bucket(candidates_df, "place").select("leaf", cutoff, n_needed)


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokens_col: str | None = None,
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per document and ``epoch``.

    Epochs start at 0, and ``place`` in [0, 1) is a document's sort key within the epoch. Token
    counts come from ``tokens_col`` and default to word counts. Documents are never truncated, so a
    leaf may exceed its budget by less than the size of its last document. The result depends on
    the rows and the seed, not on partitioning.

    Null node names are treated as empty strings. Null texts and null or negative counts are 0
    tokens. Rows with the same id and text, including null ids, are each counted and share a sort
    key; if the cut-off falls among them, one is repeated as often as needed. All columns pass
    through, except that ``epoch`` and ``place`` are replaced. Empty input gives an empty result.
    """
    text = text_or_empty(text_col)
    n_tokens = (
        column(tokens_col) if tokens_col else F.regexp_count(text, F.lit(WORD_PATTERN))
    )
    path = F.array(*(level.node() for level in recipe.levels))
    keyed_df = docs.select(
        F.struct("*").alias("row"),
        path.alias("path"),
        text_digest(F.to_json(path)).alias("leaf"),
        identity(id_col, text_col).alias("identity"),
        F.greatest(n_tokens.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    sizes = materialise(keyed_df.drop("row"))
    leaves_df = sizes.groupBy("leaf", "path").agg(
        F.sum("n_tokens").alias("supply"), F.count("*").alias("n_docs")
    )
    plan_df = materialise(
        allocate_leaf_budgets(materialise(leaves_df), recipe).select(
            "leaf",
            "n_docs",
            F.call_function("div", "budget", "supply").alias("full_epochs"),
            (F.col("budget") % F.col("supply")).alias("rest"),
        )
    )
    cutoffs_df = _compute_epoch_cutoffs(sizes, plan_df, recipe.seed)
    limits_df = materialise(
        plan_df.select("leaf", "full_epochs").join(cutoffs_df, "leaf", "left")
    )
    sampled_df = (
        skew_safe_left_join(
            keyed_df.select("row", "leaf", "identity"), limits_df, "leaf", "identity"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "full_epochs")))
        .withColumn("place", _epoch_sort_key(recipe.seed, "epoch"))
        .where(
            (F.col("epoch") < F.col("full_epochs"))
            | (F.col("place") <= F.col("last_place"))
        )
    )
    if limits_df.where(F.isnotnull("n_needed")).count():
        at_cutoff = (F.col("epoch") == F.col("full_epochs")) & (
            F.col("place") == F.col("last_place")
        )
        has_excess_ties = F.isnotnull("n_needed") & at_cutoff
        copy_no = F.explode(F.sequence(F.lit(1), "n_needed"))
        trimmed_ties_df = (
            sampled_df.where(has_excess_ties)
            .dropDuplicates(["leaf"])
            .withColumn("copy_no", copy_no)
        )
        sampled_df = sampled_df.where(~has_excess_ties).unionByName(
            trimmed_ties_df.drop("copy_no")
        )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("place", F.col("place"))
    )
    return sampled_df.select(row.alias("row")).select("row.*")


def with_reading_order(mixed_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Recompute ``epoch`` and ``place`` for a mix that retains only each row's :func:`identity`.

    The source documents must be unique on id and text, so that a row's n-th copy is from epoch n.
    """
    epoch = (
        F.row_number()
        .over(Window.partitionBy("identity").orderBy("identity"))
        .cast("long")
        - 1
    )
    sort_key = _epoch_sort_key(recipe.seed, "epoch")
    return mixed_df.withColumn("epoch", epoch).withColumn("place", sort_key)


# Curated sources are few and heavily weighted, so they are upsampled; all others count as web text.
SOURCE_DOMAINS = {
    "src1": "books",
    "src2": "books",
    "src3": "reference",
    "src4": "reference",
    "src5": "reference",
    "src6": "forums",
    "src7": "forums",
    "src8": "forums",
}
RECIPE = Recipe(
    levels=(
        Level(
            "source",
            {"web": 0.45, "books": 0.2, "reference": 0.25, "forums": 0.1},
            groups=SOURCE_DOMAINS,
            default_group="web",
        ),
        Level("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.05),
        Level("source"),
    ),
    share=0.8,
    max_epochs=2,
)


def hierarchical_mix(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """List the documents sampled by ``RECIPE``, with their epochs and sort keys."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    domain = RECIPE.levels[0].node().alias("domain")
    mixed_df = mix_sources(docs, RECIPE).select(
        "doc_id", domain, "lang", "source", "epoch", "place"
    )
    return materialise(mixed_df, output)
