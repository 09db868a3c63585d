from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from feedmill.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_sources,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

SIZED_DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, domain string, source string, n bigint"
)


def budgets(
    spark, leaf_tokens: dict[tuple, int], levels: list[MixtureLevel], **config_kwargs
) -> dict[tuple, int]:
    docs = spark.createDataFrame(
        [(id, "", *leaf, n) for id, (leaf, n) in enumerate(leaf_tokens.items())],
        SIZED_DOCUMENTS_SCHEMA,
    )
    budgets_df = compute_leaf_budgets(
        docs, MixtureConfig(levels, tokens="n", **config_kwargs)
    )
    return {tuple(row.path): row.budget for row in budgets_df.collect()}


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    leaf_tokens = {
        ("a", "x"): 10,
        ("a", "y"): 1000,
        ("b", "x"): 1000,
        ("b", "y"): 1000,
        ("c", "x"): 20,
        ("c", "y"): 30,
    }
    levels = [MixtureLevel("domain"), MixtureLevel("source", {"y": 1, ("b", "y"): 3})]
    assert budgets(spark, leaf_tokens, levels, budget=900, max_epochs=2) == {
        **{("a", "x"): 20, ("a", "y"): 380},
        **{("b", "x"): 100, ("b", "y"): 300},
        **{("c", "x"): 40, ("c", "y"): 60},
    }


def test_large_budgets_sum_exactly_and_exclude_zero_weight_branches(spark):
    leaf_tokens = {
        ("a", "x"): 10**15,
        ("b", "x"): 10**15,
        (None, "x"): 10**15,
        ("d", "banned"): 10**15,
    }
    actual = budgets(
        spark,
        leaf_tokens,
        [MixtureLevel("domain"), MixtureLevel("source", {"banned": 0})],
        budget=10**15,
    )
    assert actual.pop(("d", "banned")) == 0
    assert sorted(actual.values()) == [10**15 // 3, 10**15 // 3, 10**15 // 3 + 1]


def test_samples_each_leaf_in_epoch_order_until_budget_is_reached(
    spark, many_partitions
):
    rng = random.Random(9)
    leaves = rng.choices(
        [("a", "hot"), ("a", "x"), ("b", "x"), ("b", None)], [12, 3, 1, 1], k=1500
    )
    rows = [
        (id, "", *leaf, rng.choice([0, 1, 5, 40, 300]))
        for id, leaf in enumerate(leaves)
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SIZED_DOCUMENTS_SCHEMA))
    config = MixtureConfig(
        [MixtureLevel("domain", {"a": 3}), MixtureLevel("source")],
        max_epochs=4,
        seed=5,
        tokens="n",
    )

    epochs_df = docs.select("*", explode(sequence(lit(0), lit(3))).alias("epoch"))
    ordered_rows = epochs_df.orderBy(
        "epoch", expr("xxhash64(5L, epoch, doc_id)")
    ).collect()
    remaining_budgets = {
        tuple(row.path): row.budget
        for row in compute_leaf_budgets(docs, config).collect()
    }
    assert sum(remaining_budgets.values()) == sum(row[-1] for row in rows)
    expected = []
    for row in ordered_rows:
        if remaining_budgets[leaf := (row.domain, row.source or "")] > 0:
            remaining_budgets[leaf] -= row.n
            expected.append(row)
    assert max(row.epoch for row in expected) >= 2
    assert Counter(mix_sources(docs.repartition(5), config).collect()) == Counter(
        expected
    )


def test_samples_all_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    docs = documents(spark, EDGE_CASE_TEXTS, [None, None, 1, 1, 2, 3, 4, 5]).withColumn(
        "epoch", lit("theirs")
    )
    mixed_df = mix_sources(
        docs,
        MixtureConfig([MixtureLevel("NULL")], share=10, max_epochs=2),
        epoch_column=None,
    )
    assert Counter(mixed_df.collect()) == Counter(docs.collect() * 2)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            documents(spark, []), MixtureConfig([MixtureLevel("'all'")])
        ).count()
        == 0
    )


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
