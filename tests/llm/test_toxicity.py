from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm.queries import toxicity_scores
from feedmill.llm.toxicity import (
    FeatureConfig,
    TrainingConfig,
    drop_toxic,
    fit_ftrl,
    score_toxicity,
    train_toxicity,
)
from feedmill.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import compute_roc_auc

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_synthetic_examples(count: int) -> tuple[list[str], list[int]]:
    """Return texts and labels where only the skip-gram ``you <word> zork`` is toxic; all texts contain both words."""
    rng = random.Random(7)
    vocabulary = generate_random_words(rng, 300)
    labels = [int(rng.random() < 0.3) for _ in range(count)]
    templates = ("{} zork {} {} {} {} you {}", "{} {} you {} zork {} {} {}")
    return [
        templates[label].format(*rng.choices(vocabulary, k=6)) for label in labels
    ], labels


def test_sharded_training_learns_skip_gram_regardless_of_partitioning(
    spark, many_partitions
):
    texts, labels = generate_synthetic_examples(900)
    docs = with_conflicting_columns(documents(spark, texts))
    training_config = TrainingConfig(max_examples=500, shard_bytes=8000)
    labels_df = spark.createDataFrame(
        [*enumerate(labels[:600]), (0, labels[0]), (700, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(docs, labels_df, training=training_config)
    assert len(model.slots) < 100

    non_toxic_df = drop_toxic(docs.where("doc_id >= 600"), model)
    assert non_toxic_df.columns == docs.columns
    assert {row.doc_id for row in non_toxic_df.collect()} == {
        id for id in range(600, 900) if not labels[id]
    }
    retrained_model = train_toxicity(
        docs.repartition(5), labels_df.repartition(2), training=training_config
    )
    assert np.array_equal(retrained_model.weights, model.weights)

    scores = score_toxicity(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.toxicity < 0.5 for row in scores
    )


def test_fit_ftrl_matches_published_update_rule():
    texts, labels = generate_synthetic_examples(60)
    feature_config = FeatureConfig(hash_bits=10)
    training_config = TrainingConfig(epochs=2, alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    offsets, feature_indices, values = feature_config.of(pa.array(texts))
    features_per_text = zip(
        np.split(feature_indices, offsets[1:]),
        np.split(values.astype(float), offsets[1:]),
    )
    vectors = [dict(zip(*pair)) for pair in features_per_text]
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i: int) -> float:
        return (
            0.0
            if abs(z[i]) <= 0.3
            else (math.copysign(0.3, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    rng = np.random.default_rng(training_config.seed)
    for example in [*rng.permutation(60), *rng.permutation(60)]:
        error = (
            1
            / (
                1
                + math.exp(-sum(get_weight(i) * x for i, x in vectors[example].items()))
            )
            - labels[example]
        )
        for i, x in vectors[example].items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * get_weight(i)
            n[i] += (error * x) ** 2
    fitted_weights = dict(
        zip(
            *fit_ftrl(
                pa.array(texts), np.array(labels, bool), feature_config, training_config
            )
        )
    )
    assert fitted_weights == pytest.approx(
        {i: get_weight(i) for i in z if get_weight(i)}, abs=1e-4
    )


def test_empty_training_set_flags_no_documents(spark):
    docs = documents(spark, ["some text"])
    model = train_toxicity(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert drop_toxic(docs, model).count() == 1
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_toxicity_query_meets_held_out_auc_accuracy_and_false_positive_targets(
    spark, tables
):
    scores = toxicity_scores(spark, tables).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(id).encode()) % 5 == 0 for id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all()
    held_out = scores[scores.held_out].merge(
        read_table(spark, tables, "labels").toPandas()
    )
    assert compute_roc_auc(held_out.toxic, held_out.score) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.92
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.03
