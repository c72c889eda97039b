"""Mixing data sources to target weights by hierarchical token budget allocation.

Documents are assigned to the leaves of a tree whose levels are typically domain, language and source. The token budget
is allocated top-down in proportion to sibling weights. Budget that exceeds a node's capacity is redistributed to its
siblings, and only the excess over their combined capacity goes to the parent's siblings. Each leaf then samples its
documents over successive epochs, each with its own seeded order, until its budget is exhausted.

Texts are never shuffled or sorted: the plan stores, for each leaf, the sampling threshold at which its last epoch ends.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lurelens.llm.documents import pack_documents
from lurelens.llm.words import word_count
from lurelens.operators.lookup import look_up
from lurelens.operators.ordering import running_sums
from lurelens.sources.scratch import materialize, materialize_result


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the tree: the column that names a document's node, and the relative weights of sibling nodes.

    Null is a valid node name. Unlisted names default to the weight ``other``; a weight of 0 excludes a subtree.
    """

    name: Column
    weights: Mapping[str | None, float] = field(default_factory=dict)
    other: float = 1.0

    def __post_init__(self) -> None:
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")

    def weight_of(self, name: Column) -> Column:
        weight = F.when(F.lit(False), 0.0)
        for key, value in self.weights.items():
            weight = weight.when(name.eqNullSafe(key), float(value))
        return weight.otherwise(float(self.other))


@dataclass(frozen=True)
class MixtureConfig:
    """The tree levels and target size of a mixture: ``tokens`` if set, otherwise ``share`` of the corpus's tokens.

    Each leaf is capped at ``max_epochs`` epochs, so the mixture is below its target size if every leaf is exhausted.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def leaf(self) -> Column:
        return F.array(*(level.name.cast("string") for level in self.levels)).alias(
            "leaf"
        )

    def draw(self) -> Column:
        """Return the seeded hash that orders documents in their leaf's final, partial epoch."""
        return F.xxhash64(F.lit(self.seed), "whole_epochs", "identity")


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("identity")


def _allocate_sibling_budgets(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Allocate the same number of tokens per unit of weight to all siblings, capped at each node's capacity.

    Siblings are exhausted in order of capacity per unit of weight. Assuming the first k are exhausted gives a rate for
    the rest that is a lower bound on the true rate and is exact for some k, so the maximum over k is the true rate.
    """
    sum_cols = {"capacity_so_far": "capacity", "weight_so_far": "weight"}
    running_totals = running_sums(nodes, ["parent"], ["scarcity", "node"], sum_cols)
    parents = parents.selectExpr("node AS parent", "capacity - budget AS unused")
    rates = look_up(running_totals, parents, "parent").groupBy("parent")
    rates = rates.agg(F.expr("max((capacity_so_far - unused) / weight_so_far) AS rate"))
    return look_up(nodes, rates, "parent").selectExpr(
        "node", "capacity", "least(capacity, rate * weight) AS budget"
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a token ``budget`` column to a materialized table of available ``tokens`` per ``leaf``."""
    weights = [
        level.weight_of(F.col("leaf")[depth])
        for depth, level in enumerate(config.levels)
    ]
    is_included = F.array_min(F.array(*weights)) > 0
    leaves = leaf_totals.withColumn(
        "capacity",
        F.when(is_included, F.col("tokens") * float(config.max_epochs)).otherwise(0.0),
    )
    target_tokens = (
        F.sum("tokens") * float(config.share)
        if config.tokens is None
        else F.lit(config.tokens)
    )
    budgets = leaves.groupBy(F.slice("leaf", 1, 0).alias("node")).agg(
        F.sum("capacity").alias("capacity"),
        F.least(F.sum("capacity"), target_tokens).alias("budget"),
    )
    for depth, weight in enumerate(weights):
        path_cols = [
            F.slice("leaf", 1, depth).alias("parent"),
            F.slice("leaf", 1, depth + 1).alias("node"),
        ]
        nodes = leaves.filter("capacity > 0").groupBy(
            *path_cols, weight.alias("weight")
        )
        nodes = nodes.agg(F.sum("capacity").alias("capacity")).selectExpr(
            "*", "weight / capacity AS scarcity"
        )
        budgets = _allocate_sibling_budgets(materialize(nodes), budgets)
    leaf_budgets = leaf_totals.join(
        budgets.selectExpr("node AS leaf", "budget"), "leaf", "left"
    )
    return leaf_budgets.withColumn(
        "budget", F.expr("bigint(round(coalesce(budget, 0)))")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's ``order_col`` value where cumulative tokens reach ``remainder``, and the budget left for it."""
    totals = df.groupBy("leaf", "remainder", order_col).agg(
        F.sum("n_tokens").alias("own")
    )
    cumulative_tokens = F.sum("own").over(Window.partitionBy("leaf").orderBy(order_col))
    remaining = totals.withColumn(
        "remainder", F.col("remainder") - cumulative_tokens + F.col("own")
    )
    return remaining.filter("remainder > 0 AND remainder <= own").select(
        "leaf", order_col, "remainder"
    )


def _find_sampling_thresholds(
    doc_lengths: DataFrame, epochs: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return the sampling hash of the last document in each leaf's partial epoch.

    A leaf's n hashes are split into about sqrt(n) range buckets. Only the bucket totals are sorted, followed by the
    hashes in the bucket where the budget runs out, so no task sorts more than about sqrt(n) rows of any leaf.
    """
    candidates = look_up(
        doc_lengths, epochs.filter("remainder > 0"), "leaf"
    ).withColumn("draw", config.draw())
    candidates = candidates.withColumn(
        "stretch", F.expr("shiftright(draw, 63 - int(log2(documents) / 2))")
    )
    cutoff_buckets = _find_budget_cutoff(candidates, "stretch").withColumnRenamed(
        "stretch", "last_stretch"
    )
    boundary_docs = look_up(
        candidates.drop("remainder"), cutoff_buckets, "leaf"
    ).filter("stretch = last_stretch")
    return _find_budget_cutoff(boundary_docs, "draw").selectExpr(
        "leaf", "draw AS last_draw"
    )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per ``leaf`` with its ``documents``, ``tokens``, ``budget``, ``whole_epochs`` and ``last_draw``.

    ``token_count`` is a document's length and defaults to its word count; null and negative lengths count as 0.
    """
    length = (
        F.greatest(word_count() if token_count is None else token_count, F.lit(0))
        .cast("bigint")
        .alias("n_tokens")
    )

    def build_plan() -> DataFrame:
        doc_lengths = materialize(docs.select(config.leaf(), _document_hash(), length))
        leaf_totals = doc_lengths.groupBy("leaf").agg(
            F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
        epochs = allocate_leaf_budgets(materialize(leaf_totals), config).selectExpr(
            "*",
            "int(budget div greatest(tokens, 1)) AS whole_epochs",
            "budget % greatest(tokens, 1) AS remainder",
        )
        epochs = materialize(epochs)
        return epochs.drop("remainder").join(
            _find_sampling_thresholds(doc_lengths, epochs, config), "leaf", "left"
        )

    return materialize_result(docs.sparkSession, build_plan)


def mix_documents(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled copy: the full input row as ``document``, ``leaf``, ``budget`` and 0-based ``epoch``.

    Documents are never truncated, so a leaf may exceed its budget by less than the length of its last document. Rows
    with the same id and text all count towards the budget and are included or excluded together. Empty texts use no
    budget, and a leaf with only empty texts is excluded.
    """
    docs_with_plan = look_up(
        pack_documents(docs, config.leaf(), _document_hash()),
        plan_mixture(docs, config, token_count),
        "leaf",
    )
    num_copies = F.col("whole_epochs") + F.when(
        config.draw() <= F.col("last_draw"), 1
    ).otherwise(0)
    epoch = F.explode(F.sequence(F.lit(0), num_copies - 1)).alias("epoch")
    return docs_with_plan.filter(num_copies > 0).select(
        "document", "leaf", "budget", epoch
    )
