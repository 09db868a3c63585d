"""Queries that apply each corpus operator to a full table in the ``tables`` directory."""

from __future__ import annotations

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from feedmill.llm.byte_pairs import encode_and_decode, read_ranks
from feedmill.llm.corpus import text_or_empty
from feedmill.llm.exact_duplicates import exact_duplicates, remove_whitespace
from feedmill.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from feedmill.llm.near_duplicates import near_duplicate_groups
from feedmill.llm.repeats import remove_repeats
from feedmill.llm.secret_scan import PATTERNS, scan_secrets, format_spans
from feedmill.llm.shingles import SimilarityConfig
from feedmill.llm.token_counts import UnigramVocabulary, count_tokens
from feedmill.llm.top_k import quantise, top_k_search
from feedmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from feedmill.sources.tables import read_repartitioned, read_table

BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
SENTENCE_PIECES = "piece_bpe_32k.model"

# Target weights for the training mixture. Unlisted sources default to the web domain.
MIXTURE_LEVELS = (
    MixtureLevel(
        """CASE WHEN source IN ('src1', 'src2', 'src3') THEN 'books'
                WHEN source IN ('src4', 'src5', 'src6', 'src7', 'src8') THEN 'news'
                ELSE 'web' END""",
        {"books": 0.25, "news": 0.25, "web": 0.5},
    ),
    MixtureLevel(
        "lang", {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, default_weight=0.05
    ),
    MixtureLevel("source"),
)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find the top 20 other vectors by inner product."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", quantise(col("embedding")).alias("vector")
    )
    return top_k_search(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, skip_own_id=True
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Transitively group documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    return near_duplicate_groups(
        _read_documents(spark, tables), SimilarityConfig(shingle_words=4, percent=80)
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal counts and a digest of what remains."""
    return remove_repeats(_read_documents(spark, tables), window=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def byte_pair_round_trip(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return round_trip_tokens(
        _read_documents(spark, tables), load_byte_pair_ranks(tokenizer_dir)
    ).drop("token_ids")


def unigram_token_counts(
    spark: SparkSession, tables: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _tokenizer_file(tokenizer_dir, SENTENCE_PIECES)
    )
    return count_tokens(_read_documents(spark, tables), vocabulary).select(
        "doc_id", "lang", "source", "n_tokens"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of the 20% holdout set."""
    return score_toxicity(
        _read_documents(spark, tables), fit_toxicity_model(spark, tables)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def exact_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    digest = sha2(remove_whitespace(text_or_empty()), 256)
    return exact_duplicates(
        _read_documents(spark, tables), carry={"text_sha256": digest}
    )


def training_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Resample the corpus to the target weights, with its word count as the budget and at most three epochs."""
    return mix_sources(
        _read_documents(spark, tables), MixtureConfig(MIXTURE_LEVELS, max_epochs=3)
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a digest of known-pattern matches, plus all secret spans."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    kinds = [rule.kind for rule in PATTERNS]
    return scan_secrets(_read_documents(spark, tables)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_secrets(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def fit_toxicity_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """Train the toxicity model on the ``documents`` and ``labels`` tables, excluding the holdout set."""
    labels = read_table(spark, tables, "labels").filter(~_is_held_out())
    return train_toxicity(read_table(spark, tables, "documents"), labels)


def load_byte_pair_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(_tokenizer_file(tokenizer_dir, BYTE_PAIR_RANKS))


def round_trip_tokens(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode and decode each row, returning ``token_ids``, their count, and digests of the ids and decoded bytes."""
    return encode_and_decode(docs, ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_repartitioned(spark, tables, "documents")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _tokenizer_file(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
