"""Mix sources to target weights by allocating token budgets over a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. Budget that exceeds a child's capacity is
redistributed to its siblings, and goes to other branches only once all siblings are exhausted. Each
leaf then samples its documents in seeded epochs until it reaches its budget.

Only token counts are shuffled. A leaf's sample is defined by a number of full epochs and a sampling
key cutoff, which are applied to each document in its existing partition.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    element_at,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from feedmill.llm.corpus import text_or_empty
from feedmill.operators.lookup import lookup_join
from feedmill.workspace import Stage, scratch_tables, stage_table

# Weights are scaled by this factor and rounded to integers so that budgets sum exactly.
_UNITS_PER_WEIGHT = 1_000_000


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy. The SQL expression ``key`` gives the node name, with null mapped to ``""``.

    ``weights`` are relative among siblings and rounded to six decimal places. They are keyed by node name
    or by full path (a tuple of names), which takes precedence. A weight of 0 excludes a branch.
    """

    key: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, path: Column) -> Column:
        """Return the scaled integer weight of this level's node at ``path``, an array of node names."""
        lookups = []
        for key_type, lookup_key in ((tuple, path), (str, element_at(path, -1))):
            if overrides := {
                name: weight
                for name, weight in self.weights.items()
                if isinstance(name, key_type)
            }:
                names = lit(
                    [list(name) if key_type is tuple else name for name in overrides]
                )
                lookups.append(
                    try_element_at(
                        map_from_arrays(names, lit([*map(float, overrides.values())])),
                        lookup_key,
                    )
                )
        return F.round(
            coalesce(*lookups, lit(float(self.default_weight))) * _UNITS_PER_WEIGHT
        ).cast("bigint")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. The target size is ``budget`` tokens or, if unset, ``share`` times the total token count.

    Each document is sampled at most ``max_epochs`` times. ``tokens`` is the SQL expression for a document's
    size and defaults to its word count; null or negative sizes count as 0.
    """

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    tokens: str = r"regexp_count(text, '\\S+')"

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative."
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, epoch_column: str | None = "epoch"
) -> DataFrame:
    """Sample ``docs`` to the target weights, returning each row once for every epoch in which it is selected.

    The zero-based epoch is written to ``epoch_column``, replacing any existing column of that name.

    Each leaf contributes the shortest prefix of its epochs that reaches its budget, so it overshoots by less
    than one document. An epoch is ordered by a hash of the seed, epoch and id, or the text if the id is null.
    Rows with the same id all count toward the budget and are sampled together. If the documents can't fill
    the budget, each is used ``max_epochs`` times. Leaves with no tokens and empty inputs produce no rows.
    """
    with scratch_tables(docs.sparkSession, "mixing") as stage:
        sizes = stage(_get_document_sizes(docs, config))
        cutoffs = _compute_sampling_cutoffs(
            sizes,
            stage(_allocate_leaf_budgets(sizes, config, stage)),
            config.seed,
            stage,
        )
        cutoffs = stage_table(cutoffs, "mixture")
    keyed_docs = docs.select(
        *_path_and_identity_columns(config), struct("*").alias("row")
    )
    repeat_count = col("epochs") + coalesce(
        (_sampling_key(config.seed) <= col("last_draw")).cast("int"), lit(0)
    )
    docs_with_cutoffs = lookup_join(keyed_docs, cutoffs, ["path"], "identity")
    sampled_docs = docs_with_cutoffs.select(
        "row", posexplode(array_repeat("epochs", repeat_count))
    )
    if epoch_column:
        sampled_docs = sampled_docs.withColumn(
            "row", col("row").withField(epoch_column, col("pos"))
        )
    return sampled_docs.select("row.*")


def compute_leaf_budgets(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's ``path``, its ``documents`` and ``tokens`` counts, and its allocated ``budget``."""
    with scratch_tables(docs.sparkSession, "mixing") as stage:
        return stage_table(
            _allocate_leaf_budgets(_get_document_sizes(docs, config), config, stage),
            "budgets",
        )


def _path_and_identity_columns(config: MixtureConfig) -> list[Column]:
    node_names = [
        coalesce(expr(level.key).cast("string"), lit("")) for level in config.levels
    ]
    identity = coalesce(col("doc_id").cast("bigint"), xxhash64(text_or_empty()))
    return [array(*node_names).alias("path"), identity.alias("identity")]


def _get_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    return docs.select(
        *_path_and_identity_columns(config),
        greatest(expr(config.tokens).cast("bigint"), lit(0)).alias("tokens"),
    )


def _sampling_key(seed: int) -> Column:
    """Return a document's sort key within the partial epoch that follows its leaf's full ``epochs``."""
    return xxhash64(lit(seed).cast("bigint"), "epochs", "identity")


def _allocate_leaf_budgets(
    sizes: DataFrame, config: MixtureConfig, stage: Stage
) -> DataFrame:
    leaves = stage(
        sizes.groupBy("path").agg(
            count("*").alias("documents"), F.sum("tokens").alias("tokens")
        )
    )
    budget = config.budget
    if budget is None:
        budget = round(
            config.share * leaves.selectExpr("coalesce(sum(tokens), 0)").first()[0]
        )

    eligible_leaves = leaves.filter("tokens > 0")
    for depth, level in enumerate(config.levels, 1):
        eligible_leaves = eligible_leaves.filter(
            level.weight(F.slice("path", 1, depth)) > 0
        )
    allocations = None
    for depth, level in enumerate(config.levels, 1):
        nodes = (
            eligible_leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg((F.sum("tokens") * config.max_epochs).alias("capacity"))
            .withColumns(
                {
                    "weight": level.weight(col("path")),
                    "parent": F.slice("path", 1, depth - 1),
                }
            )
        )
        if allocations is None:
            nodes = nodes.withColumn("to_share", lit(int(budget)).cast("bigint"))
        else:
            nodes = nodes.join(
                allocations.toDF("parent", "to_share").hint("merge"), "parent"
            )
        allocations = _allocate_sibling_budgets(nodes)
    return leaves.join(allocations, "path", "left").fillna({"budget": 0})


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: cap saturated nodes at their capacity and split the remaining budget by weight."""
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(col("capacity") / col("weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight = col("weight")
    capacity = col("capacity")
    is_saturated = col("runs_out")

    def multiply_exact(left: Column, right: Column) -> Column:
        return left.cast("decimal(19, 0)") * right.cast("decimal(18, 0)")

    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    remaining_budget = col("to_share") - F.sum(capacity).over(running_window) + capacity
    flagged_nodes = nodes.withColumn(
        "runs_out",
        multiply_exact(capacity, remaining_weight)
        <= multiply_exact(remaining_budget, weight),
    )

    unsaturated_weight = when(is_saturated, 0).otherwise(weight)
    unsaturated_budget = col("to_share") - F.sum(
        when(is_saturated, capacity).otherwise(0)
    ).over(sibling_window)

    def weight_to_tokens(weight_sum: Column) -> Column:
        return call_function(
            "div",
            multiply_exact(unsaturated_budget, weight_sum),
            F.sum(unsaturated_weight).over(sibling_window),
        )

    # Round the running total rather than each share so that no tokens are lost.
    cumulative_weight = F.sum(unsaturated_weight).over(running_window)
    share = weight_to_tokens(cumulative_weight) - weight_to_tokens(
        cumulative_weight - weight
    )
    return flagged_nodes.select(
        "path",
        when(is_saturated, capacity).otherwise(least(share, capacity)).alias("budget"),
    )


def _compute_sampling_cutoffs(
    sizes: DataFrame, budgets: DataFrame, seed: int, stage: Stage
) -> DataFrame:
    """Compute each leaf's full ``epochs`` and the sampling key cutoff (``last_draw``) of its partial epoch, if any.

    The sampling keys of a leaf with n documents are split into about sqrt(n) range slices. Per-slice token
    totals identify the slice in which the budget is reached, so only that slice has to be sorted.
    """
    leaf_targets = budgets.filter("budget > 0").selectExpr(
        "path",
        "int(budget DIV tokens) AS epochs",
        "budget % tokens AS wanted",
        "ceil(sqrt(documents)) AS slices",
    )
    candidates = lookup_join(
        sizes, leaf_targets.filter("wanted > 0"), ["path"], "identity"
    ).withColumn("draw", _sampling_key(seed))
    candidates = candidates.withColumn(
        "slice", floor(col("draw") / 2.0**64 * col("slices"))
    )
    cutoff_slices = stage(_find_cumulative_cutoff(candidates, "slice"))
    cutoff_keys = _find_cumulative_cutoff(
        lookup_join(
            candidates.drop("wanted"), cutoff_slices, ["path", "slice"], "identity"
        ),
        "draw",
    )
    return leaf_targets.select("path", "epochs").join(
        cutoff_keys.selectExpr("path", "draw AS last_draw"), "path", "left"
    )


def _find_cumulative_cutoff(candidates: DataFrame, order_column: str) -> DataFrame:
    """For each path, find the ``order_column`` value at which the cumulative token count reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    token_totals = candidates.groupBy("path", "wanted", order_column).agg(
        F.sum("tokens").alias("tokens")
    )
    remaining_tokens = expr(
        f"wanted - sum(tokens) OVER (PARTITION BY path ORDER BY {order_column}) + tokens"
    )
    return (
        token_totals.withColumn("wanted", remaining_tokens)
        .filter("wanted BETWEEN 1 AND tokens")
        .drop("tokens")
    )
