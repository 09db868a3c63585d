"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last filters rows and preserves the input
schema. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.llm.exact_duplicates import drop_exact_duplicates
from feedmill.llm.mixing import MixtureConfig, mix_sources
from feedmill.llm.near_duplicates import drop_near_duplicates
from feedmill.llm.queries import (
    MIXTURE_LEVELS,
    load_byte_pair_ranks,
    round_trip_tokens,
    fit_toxicity_model,
)
from feedmill.llm.shingles import SimilarityConfig
from feedmill.llm.toxicity import drop_toxic
from feedmill.sources.tables import read_repartitioned
from feedmill.workspace import stage_table

# Documents are sampled without replacement, so the weights only take effect if the mixture is smaller than its input.
MIXTURE = MixtureConfig(MIXTURE_LEVELS, share=0.8, max_epochs=1)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, including fully identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by ID, then keep the lowest ID among texts sharing 80% of their 5-word shingles. Keep null IDs."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% by word count, approximating the target weights. A null language or source forms its own group."""
    return mix_sources(docs, MIXTURE, epoch_column=None)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, token count, and digests of the tokens and their decoded bytes."""
    return round_trip_tokens(docs, load_byte_pair_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs
