"""Small synthetic corpora for tests."""

from __future__ import annotations

import os
import random
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "row",
        "rows",
        "wanted",
        "size",
        "digest",
        "length",
        "kept",
        "identity",
        "tokens",
        "epochs",
    ),
    *(
        "pos",
        "found",
        "numbers",
        "state",
        "m",
        "words",
        "bytes",
        "edges",
        "score",
        "a.b",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "\x00  ",
    "𝔘nicode 🙂 é 漢字",
    "x" * 70_000,
    "ab " * 40_000,
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a three-partition document DataFrame from ``texts``, with IDs starting at 0 unless ``ids`` is given."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else list(ids), pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7)))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: list[str], edit_count: int
) -> list[str]:
    """Return a copy of ``words`` with ``edit_count`` randomly chosen entries replaced by random words."""
    edited_words = list(words)
    for index, word in zip(
        rng.sample(range(len(words)), edit_count),
        generate_random_words(rng, edit_count),
    ):
        edited_words[index] = word
    return edited_words


def read_document_texts(tables_dir: str) -> dict[int, str]:
    rows = pq.read_table(f"{tables_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
