"""Sample a corpus to target mixture weights with hierarchical token budgets, using only Spark SQL functions.

Each level of the budget tree is a column, such as domain, language or source. A node splits its budget among its
children by weight. A child's shortfall is redistributed to its siblings, and only the amount they cannot cover
propagates to the parent's siblings. Each leaf then samples its documents epoch by epoch, with a different seeded order
per epoch, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from caseflow.llm.frames import materialize_lookup, sanitize_text, with_lookup
from caseflow.operators.keyed import broadcast_if_small, lookup_join, union_by_name
from caseflow.operators.ordered import GroupSum, RunningSum, with_window_measures
from caseflow.session import checkpointed

# Weights are stored in millionths and multiplied as integer-valued decimals, so budgets sum exactly at any scale.
_WEIGHT_UNIT = 1_000_000
_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
# The most significant byte of the epoch sort key determines its range bucket.
_RANGE_BUCKET_SHIFT = 56


@dataclass(frozen=True)
class Level:
    """A level of the budget tree: a column and the weights of its values relative to their siblings.

    Unlisted values, including null, get the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if any(
            weight != 0 and not weight >= 1 / _WEIGHT_UNIT
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be 0 or at least a millionth"
            )

    def weight_of(self, value: Column) -> Column:
        weight_cases = [
            when(value == name, round(weight * _WEIGHT_UNIT))
            for name, weight in self.weights.items()
        ]
        return coalesce(*weight_cases, lit(round(self.default * _WEIGHT_UNIT))).cast(
            "long"
        )


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0


def sample_mixture(
    docs: DataFrame, mixture: Mixture, token_count: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch, with a zero-based ``epoch``, ``n_tokens`` and ``leaf_budget``.

    ``token_count`` gives each document's size and defaults to its word count. Documents are never truncated: in its
    final epoch, a leaf takes the prefix of documents closest to its budget, preferring the shorter one on a tie. Rows
    with the same id and text are sampled together. Documents with no tokens are never sampled. If the corpus cannot
    fill the budget within ``max_epochs``, all of it is repeated that many times; an empty corpus yields no rows. Nulls
    in a level's column form their own branch. Other columns are preserved unless an added column has the same name.

    Leaves are never fully sorted or collected: a token count histogram locates the cutoff used to filter documents.
    """
    n_tokens = (
        regexp_count(sanitize_text(), lit(r"\S+"))
        if token_count is None
        else token_count
    )
    sized_docs = docs.withColumn("n_tokens", n_tokens.cast("long"))
    leaf_key = array(*[col(level.column).cast("string") for level in mixture.levels])
    doc_hash = xxhash64("doc_id", "text")
    doc_sizes = checkpointed(
        sized_docs.select(leaf_key.alias("key"), doc_hash.alias("identity"), "n_tokens")
    )
    leaf_plans = materialize_lookup(
        _plan_leaf_epochs(doc_sizes.filter(col("n_tokens") > 0), mixture)
    )

    def build_sampling_columns(plan: Column) -> dict[str, Column]:
        sort_key = _epoch_sort_key(doc_hash, plan["full_epochs"], mixture)
        in_partial_epoch = when(plan["taken"], sort_key <= plan["turn"]).otherwise(
            sort_key < plan["turn"]
        )
        n_epochs = plan["full_epochs"] + when(in_partial_epoch, 1).otherwise(0)
        return {
            "leaf_budget": plan["budget"],
            "epoch": when(n_epochs > 0, sequence(lit(0), n_epochs - 1)),
        }

    docs_with_epochs = with_lookup(
        sized_docs, leaf_key, leaf_plans, build_sampling_columns
    )
    return docs_with_epochs.withColumn(
        "epoch", explode(when(col("n_tokens") > 0, col("epoch")))
    )


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Return ``(key, budget)`` for each leaf with nonzero weight, given its path ``key`` and ``available`` tokens."""
    path = col("key")
    has_weight = (
        least(
            lit(1),
            *[
                level.weight_of(path[depth])
                for depth, level in enumerate(mixture.levels)
            ],
        )
        > 0
    )
    capacity = col("available") * mixture.max_epochs
    available_tokens, total_capacity = (
        total or 0
        for total in leaves.agg(
            F.sum("available"), F.sum(when(has_weight, capacity))
        ).first()
    )
    target_tokens = (
        round(available_tokens * mixture.corpus_share)
        if mixture.total_tokens is None
        else mixture.total_tokens
    )
    ancestors = union_by_name(
        leaves.filter(has_weight).select(
            F.slice(path, 1, depth + 1).alias("key"),
            F.slice(path, 1, depth).alias("parent"),
            level.weight_of(path[depth]).alias("weight"),
            capacity.alias("capacity"),
        )
        for depth, level in enumerate(mixture.levels)
    )
    nodes = checkpointed(
        ancestors.groupBy("key", "parent", "weight").agg(
            F.sum("capacity").alias("capacity")
        )
    )
    ordered_nodes = checkpointed(_order_for_allocation(nodes))
    budgets = None
    for depth in range(len(mixture.levels)):
        children = ordered_nodes.filter(size("parent") == depth)
        if budgets is None:
            children = children.withColumn(
                "pool", lit(max(0, min(target_tokens, total_capacity))).cast("long")
            )
        else:
            children = with_lookup(
                children,
                col("parent"),
                budgets,
                lambda parent: {"pool": parent["budget"]},
            )
        budgets = checkpointed(_allocate_to_children(children))
    return budgets


def _order_for_allocation(nodes: DataFrame) -> DataFrame:
    """Add running sums and the total weight over siblings, ordered by capacity-to-weight ratio."""
    return with_window_measures(
        nodes,
        ["parent"],
        [col("capacity") / col("weight"), "key"],
        capacity_through=RunningSum(col("capacity")),
        weight_through=RunningSum(col("weight")),
        all_weight=GroupSum(col("weight")),
    )


def _allocate_to_children(children: DataFrame) -> DataFrame:
    """Split each parent's ``pool`` by weight, capping children at their capacity and redistributing the excess."""
    weight = col("weight")
    capacity = col("capacity")
    cumulative_weight = col("weight_through")
    remaining_pool = col("pool") - col("capacity_through") + capacity
    remaining_weight = col("all_weight") - cumulative_weight + weight
    flagged_children = children.withColumn(
        "short",
        capacity.cast(_EXACT_DECIMAL_TYPE) * remaining_weight
        <= remaining_pool.cast(_EXACT_DECIMAL_TYPE) * weight,
    )
    capped_totals = (
        flagged_children.filter("short")
        .groupBy(col("parent").alias("key"))
        .agg(F.sum("capacity").alias("tokens"), F.sum("weight").alias("weight"))
    )

    def compute_budget(capped: Column) -> dict[str, Column]:
        remaining_budget = col("pool") - zeroifnull(capped["tokens"])
        capped_weight = zeroifnull(capped["weight"])

        def cumulative_share(running_weight: Column) -> Column:
            return call_function(
                "div",
                remaining_budget.cast(_EXACT_DECIMAL_TYPE)
                * (running_weight - capped_weight),
                col("all_weight") - capped_weight,
            )

        share = cumulative_share(cumulative_weight) - cumulative_share(
            cumulative_weight - weight
        )
        return {"budget": when(col("short"), capacity).otherwise(share)}

    return with_lookup(
        flagged_children, col("parent"), capped_totals, compute_budget
    ).select("key", "budget")


def _epoch_sort_key(doc_hash: Column, epoch: Column, mixture: Mixture) -> Column:
    """Return the seeded hash that orders a document within an epoch."""
    return xxhash64(lit(mixture.seed), epoch, doc_hash)


def _plan_leaf_epochs(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each leaf's ``budget``, number of ``full_epochs`` and cutoff in the final partial epoch."""
    leaves = checkpointed(
        doc_sizes.groupBy("key").agg(F.sum("n_tokens").alias("available"))
    )
    epoch_plans = checkpointed(
        leaves.join(allocate_leaf_budgets(leaves, mixture), "key").select(
            "key",
            "budget",
            expr("int(budget div available)").alias("full_epochs"),
            (col("budget") % col("available")).alias("rest"),
        )
    )

    def build_partial_epoch_columns(plan: Column) -> dict[str, Column]:
        return {
            "turn": _epoch_sort_key(col("identity"), plan["full_epochs"], mixture),
            "rest": plan["rest"],
        }

    partial_epoch_docs = with_lookup(
        doc_sizes,
        col("key"),
        broadcast_if_small(epoch_plans),
        build_partial_epoch_columns,
    ).filter(col("rest") > 0)
    return epoch_plans.join(_find_cutoffs(partial_epoch_docs), "key", "left")


def _find_cutoffs(partial_epoch_docs: DataFrame) -> DataFrame:
    """Find each leaf's cutoff sort key (``turn``) and whether the cutoff is inclusive (``taken``).

    Token sums over 256 range buckets show where the remaining budget (``rest``) runs out; only that bucket is sorted.
    """

    def find_boundary(df: DataFrame, order_col: str) -> DataFrame:
        """Return the ``order_col`` group that exhausts each leaf's budget, with ``rest`` as of the group's start."""
        group_totals = df.groupBy("key", "rest", order_col).agg(
            F.sum("n_tokens").alias("n_tokens")
        )
        running_totals = with_window_measures(
            checkpointed(group_totals),
            ["key"],
            [order_col],
            through=RunningSum(col("n_tokens")),
        )
        remaining_budgets = running_totals.withColumn(
            "rest", col("rest") - col("through") + col("n_tokens")
        )
        return remaining_budgets.filter(col("rest").between(1, col("n_tokens")))

    bucketed_docs = partial_epoch_docs.withColumn(
        "stretch", shiftright("turn", _RANGE_BUCKET_SHIFT)
    )
    cutoff_buckets = materialize_lookup(
        find_boundary(bucketed_docs, "stretch").select("key", "stretch", "rest")
    )
    candidates = lookup_join(
        bucketed_docs.drop("rest"), cutoff_buckets, ["key", "stretch"], "inner"
    )
    return find_boundary(candidates, "turn").select(
        "key", "turn", (2 * col("rest") > col("n_tokens")).alias("taken")
    )
