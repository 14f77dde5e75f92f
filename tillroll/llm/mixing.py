"""Sample a training mixture with target weights over a tree of domains, languages and sources.

The token budget is allocated top-down, with each node splitting its share among its children by
weight. A child is capped at its capacity, and any shortfall is redistributed to its siblings. The
shortfall moves up to the siblings of a subtree's root only when the whole subtree is exhausted.

Each leaf then streams its documents over successive epochs, with a new seeded shuffle per epoch.
The mixture takes tokens from the start of that stream until the leaf's budget is reached.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from tillroll.llm.corpus import Corpus
from tillroll.llm.scratch import ScratchDir
from tillroll.llm.words import WORD_PATTERN
from tillroll.operators.relational import skew_join

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and sampling limits for a training mixture.

    ``weights`` maps a level to the weights of its names, relative to their siblings. Unlisted and
    null names default to 1, and a weight of 0 excludes a branch. ``tokens`` is the total budget and
    defaults to the corpus token count. Each document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if unknown := set(self.weights) - set(LEVELS):
            raise ValueError(
                f"Weights belong to one of {LEVELS}, not to {sorted(unknown)}"
            )
        if any(
            weight < 0 for level in self.weights.values() for weight in level.values()
        ):
            raise ValueError("A weight cannot be negative")

    def weight(self, level: str) -> Column:
        level_weights = self.weights.get(level, {})
        names = lit(list(level_weights)).cast("array<string>")
        weights = lit([float(weight) for weight in level_weights.values()]).cast(
            "array<double>"
        )
        return coalesce(map_from_arrays(names, weights)[col(level)], lit(1.0))


def mix_sources(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row per sampled document and epoch.

    ``docs`` has ``doc_id``, ``text``, ``domain``, ``lang`` and ``source``. ``n_tokens`` defaults to
    the word count. Returns ``doc_id``, the three levels, a zero-based ``epoch``, the ``offset`` in
    the leaf's stream, ``n_tokens`` and ``tokens_taken``, which can be below ``n_tokens`` only in a
    leaf's last row. Results are deterministic for a given seed, regardless of partitioning.

    Texts that are null or have no words have no tokens and are never sampled; long texts are
    counted in full. A null name forms its own node, and hash ties are broken by id. Empty input
    returns no rows. See :meth:`Corpus.of` for null ids, duplicate ids and extra columns.
    """
    token_count = (
        regexp_count("text", lit(WORD_PATTERN)) if n_tokens is None else n_tokens
    )
    level_cols = (col(level).cast("string") for level in LEVELS)
    corpus = Corpus.of(docs, *level_cols, token_count.cast("long").alias("n_tokens"))
    with ScratchDir(docs.sparkSession, "mixture") as scratch:
        doc_sizes_df = scratch.store(corpus.docs.drop("text")).filter("n_tokens > 0")
        leaf_totals_df = doc_sizes_df.groupBy(*LEVELS).agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("stock")
        )
        leaves_df = scratch.store(
            allocate_leaf_budgets(scratch.store(leaf_totals_df), config)
        )
        return scratch.keep(_sample_within_budget(doc_sizes_df, leaves_df, config.seed))


def allocate_leaf_budgets(leaves_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's token ``budget``, rounded down, given its available tokens in ``stock``."""
    is_included = least(*map(config.weight, LEVELS)) > 0
    leaves_df = leaves_df.withColumns(
        {
            "root": lit(0),
            "capacity": when(is_included, col("stock") * config.max_epochs),
        }
    )
    budgets_df = None
    for depth, level in enumerate(LEVELS):
        parent_keys = ["root", *LEVELS[:depth]]
        nodes_df = leaves_df.groupBy(*parent_keys, level).agg(
            F.sum("capacity").alias("capacity"), F.sum("stock").alias("stock")
        )
        if budgets_df is None:
            total_tokens = F.sum("stock").over(Window.partitionBy(*parent_keys))
            nodes_df = nodes_df.withColumn(
                "budget", coalesce(lit(config.tokens), total_tokens)
            )
        else:
            nodes_df = skew_join(nodes_df, budgets_df, *parent_keys)
        nodes_df = nodes_df.filter("capacity > 0").withColumn(
            "weight", config.weight(level)
        )
        budgets_df = _allocate_sibling_budgets(nodes_df, parent_keys, level)
    rounded_budget = coalesce(floor(col("budget") + 1e-6), lit(0))
    budgeted_df = skew_join(
        leaves_df.drop("root", "capacity"), budgets_df.drop("root"), *LEVELS, how="left"
    )
    return budgeted_df.withColumn("budget", rounded_budget)


def _allocate_sibling_budgets(
    nodes_df: DataFrame, parent_keys: list[str], level: str
) -> DataFrame:
    """Allocate by water-filling: each node gets its weight times a common rate, up to its capacity.

    Siblings saturate in order of capacity per weight. Each node gives a candidate rate by assuming
    all earlier nodes are saturated. No candidate is too high and one is exact, so the max is used.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    saturation_window = sibling_window.orderBy(col("capacity") / col("weight"), level)
    used_capacity = F.sum("capacity").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.sum("weight").over(
        sibling_window.orderBy(expr("-capacity / weight"), desc(level))
    )
    rates_df = nodes_df.withColumn(
        "rate", (col("budget") - coalesce(used_capacity, lit(0))) / remaining_weight
    )
    allocation = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    return rates_df.select(*parent_keys, level, allocation.alias("budget"))


def _sample_within_budget(
    doc_sizes_df: DataFrame, leaves_df: DataFrame, seed: int
) -> DataFrame:
    """Return the rows of each leaf's stream that start within its token budget.

    Each epoch is bucketed by the leading bits of a seeded hash. Offsets are cumulative sums across
    buckets and then within each, so a window holds about sqrt(n) rows for a leaf of n documents.
    """
    epochs = expr("sequence(0, int((budget - 1) div stock))")
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "epoch", "doc_id"), 32)
    candidates_df = (
        skew_join(doc_sizes_df, leaves_df.filter("budget > 0"), *LEVELS)
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", sort_hash)
        .withColumn("slot", shiftright(col("draw") * ceil(sqrt("documents")), 32))
    )
    bucket_keys = [*LEVELS, "epoch", "slot"]
    buckets_df = candidates_df.groupBy(*bucket_keys, "budget").agg(
        F.sum("n_tokens").alias("tokens")
    )
    leaf_cumsum = F.sum("tokens").over(
        Window.partitionBy(*LEVELS).orderBy("epoch", "slot")
    )
    buckets_df = buckets_df.withColumn("opens", leaf_cumsum - col("tokens")).filter(
        "opens < budget"
    )

    bucket_cumsum = F.sum("n_tokens").over(
        Window.partitionBy(*bucket_keys).orderBy("draw", "doc_id")
    )
    offsets_df = skew_join(
        candidates_df, buckets_df.select(*bucket_keys, "opens"), *bucket_keys
    )
    offsets_df = offsets_df.withColumn(
        "offset", col("opens") + bucket_cumsum - col("n_tokens")
    )
    tokens_taken = least("n_tokens", col("budget") - col("offset")).alias(
        "tokens_taken"
    )
    sampled_df = offsets_df.select(
        "doc_id", *LEVELS, "epoch", "offset", "n_tokens", tokens_taken
    )
    return sampled_df.filter("tokens_taken > 0")
