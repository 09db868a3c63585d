"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013): each feature has its own learning
rate, and an L1 penalty keeps most weights at exactly zero. Executors each fit a shard of the examples,
and their sparse weights are averaged into the final model, which is broadcast for scoring.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from feedmill.llm.arrays import change_mask, mix64, chunk_texts
from feedmill.llm.corpus import valid_utf8_text
from feedmill.llm.memory import release_memory, iter_with_memory_release
from feedmill.llm.words import Words
from feedmill.workspace import scratch_tables

_CHUNK_BYTES = 1 << 18
_BIAS_SLOT = 0


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings that map a text to a sparse vector of ``2 ** hash_bits`` slots.

    Words are lowercased runs of letters and digits. Each entry of ``grams`` lists a feature's word offsets:
    ``(0, 1)`` is a bigram, and ``(0, 2)`` skips one word. Unigrams are also truncated to each length in
    ``stem_letters``, so that inflected forms share a weight. A feature's value is the square root of its
    count divided by the text's word count, which normalises scores for text length.
    """

    hash_bits: int = 22
    grams: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_letters: tuple[int, ...] = (5, 7)

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= 24:
            raise ValueError("A model has between 2 and 2 ** 24 slots.")

    def of(
        self, texts: pa.Array, slot_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Vectorise non-null ``texts`` into start offsets, slots and values. Every vector includes the bias.

        ``slot_mask`` is an optional boolean mask of the slots to count.
        """
        words = Words(
            pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
        )
        word_hashes = words.hashes()
        text_ids = words.owners << self.hash_bits
        templates = [(word_hashes, offsets) for offsets in self.grams] + [
            (words.hashes(n), (0,)) for n in self.stem_letters
        ]
        keys = [np.arange(len(texts)) << self.hash_bits | _BIAS_SLOT]
        for template_id, (hashes, offsets) in enumerate(templates):
            num_grams = max(len(hashes) - offsets[-1], 0)
            gram_hashes = np.full(num_grams, template_id, np.uint64)
            for offset in offsets:
                gram_hashes = mix64(gram_hashes + hashes[offset : offset + num_grams])
            slots = (gram_hashes >> (64 - self.hash_bits)).view(np.int64)
            keep_mask = text_ids[:num_grams] == text_ids[offsets[-1] :]
            if slot_mask is not None:
                keep_mask &= slot_mask[slots]
            keys.append(text_ids[:num_grams][keep_mask] | slots[keep_mask])
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_ids = keys >> self.hash_bits
        slots = (keys & ((1 << self.hash_bits) - 1)).astype(np.int32)
        values = np.sqrt(
            counts / np.maximum(words.counts, 1)[text_ids], dtype=np.float32
        )
        values[slots == _BIAS_SLOT] = 1
        return np.flatnonzero(change_mask(text_ids)), slots, values


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, sharding and FTRL hyperparameters for training.

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. They are partitioned into
    shards of about ``shard_bytes`` of text, and training makes ``epochs`` passes over each shard. A feature's
    learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of its squared gradients.
    """

    max_examples: int = 50_000
    shard_bytes: int = 16 << 20
    epochs: int = 5
    alpha: float = 20.0
    beta: float = 0.01
    l1: float = 0.5
    l2: float = 0.0
    seed: int = 0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sparse logistic regression model, stored as its non-zero ``weights`` and their ``slots``."""

    features: FeatureConfig
    slots: np.ndarray
    weights: np.ndarray

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is toxic. Null or empty text is scored by the bias alone."""
        features = self.features
        broadcast_model = spark.sparkContext.broadcast((self.slots, self.weights))

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(1 << features.hash_bits, np.float32)
            np.put(weights, *broadcast_model.value)
            has_weight = weights != 0

            def compute_margins(texts: pa.Array) -> np.ndarray:
                starts, slots, values = features.of(texts, has_weight)
                return np.add.reduceat(weights[slots] * values, starts, dtype=float)

            for texts in iter_with_memory_release(batches):
                margins = [
                    compute_margins(texts[chunk])
                    for chunk in chunk_texts(texts, _CHUNK_BYTES)
                ]
                yield pa.array(_sigmoid(np.concatenate(margins)))

        return toxicity(valid_utf8_text())


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the texts in ``docs``, using ``labels`` with the columns ``doc_id`` and ``toxic`` (0 or 1).

    Labels with a null in either column are ignored, and an id with several labels is toxic if any of them is.
    Identical texts are deduplicated so that they carry no extra weight. With no examples, every text scores
    close to 0. The model is independent of row order and partitioning.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Prefilter by sample key to bound the input of the task that applies the limit, however many labels there are.
    sample_key = xxhash64(lit(training.seed), "doc_id") / 2.0**64 + 0.5
    candidate_labels = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * training.max_examples + 1000
    )
    sampled_labels = candidate_labels.orderBy(sample_key, "doc_id").limit(
        training.max_examples
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("text").combine_chunks()
        release_memory()
        slots, weights = fit_ftrl(
            shard["text"].chunk(0), shard["toxic"].to_numpy(), features, training
        )
        release_memory()
        return pa.table({"slot": slots, "weight": weights * len(shard)})

    with scratch_tables(docs.sparkSession, "toxicity") as stage:
        labelled_df = docs.select("doc_id", valid_utf8_text().alias("text")).join(
            broadcast(sampled_labels), "doc_id"
        )
        examples_df = stage(
            labelled_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        )
        num_examples, total_bytes = examples_df.selectExpr(
            "count(*)", "sum(octet_length(text) + 1)"
        ).first()
        if not num_examples:
            return ToxicityModel(features, np.array([_BIAS_SLOT]), np.array([-20.0]))
        num_shards = math.ceil(total_bytes / training.shard_bytes)
        sharded_df = examples_df.withColumn(
            "shard", pmod(xxhash64("text"), lit(num_shards)).cast("int")
        )
        weights_df = (
            sharded_df.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(fit_shard, "slot int, weight double")
        )
        weight_sum = F.sum(col("weight").cast("decimal(28, 9)")).cast("double")
        model = (
            weights_df.groupBy("slot")
            .agg((weight_sum / num_examples).alias("weight"))
            .toArrow()
            .sort_by("slot")
        )
    return ToxicityModel(features, model["slot"].to_numpy(), model["weight"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each row's text, replacing any existing column of that name."""
    return docs.withColumn("toxicity", model.score(docs.sparkSession))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity is below ``threshold``, leaving the schema unchanged."""
    return docs.filter(model.score(docs.sparkSession) < threshold)


def fit_ftrl(
    texts: pa.Array,
    labels: np.ndarray,
    features: FeatureConfig,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regression with FTRL-proximal and return the slots and values of the non-zero weights."""
    examples = []
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        starts, slots, values = features.of(texts[chunk])
        examples += [
            (slots[start:end], values[start:end])
            for start, end in itertools.pairwise([*starts, len(slots)])
        ]

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-training.l1, training.l1)
        return -soft_thresholded / (
            (training.beta + sqrt_n) / training.alpha + training.l2
        )

    # Per-slot accumulators: z and sqrt(n) in the paper's notation.
    all_z, all_sqrt_n = np.zeros((2, 1 << features.hash_bits), np.float32)
    rng = np.random.default_rng(training.seed)
    for _ in range(training.epochs):
        for example_idx in rng.permutation(len(examples)):
            slots, values = examples[example_idx]
            z, sqrt_n = all_z[slots], all_sqrt_n[slots]
            weights = compute_weights(z, sqrt_n)
            gradients = (_sigmoid(weights @ values) - labels[example_idx]) * values
            new_sqrt_n = np.sqrt(sqrt_n * sqrt_n + gradients * gradients)
            all_z[slots] = (
                z + gradients - (new_sqrt_n - sqrt_n) / training.alpha * weights
            )
            all_sqrt_n[slots] = new_sqrt_n
    slots = np.flatnonzero(np.abs(all_z) > training.l1).astype(np.int32)
    return slots, compute_weights(all_z[slots], all_sqrt_n[slots]).astype(float)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
