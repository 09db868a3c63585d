from __future__ import annotations

import hashlib
import random

import pytest

from corpus_pipeline import STAGES, run
from feedmill.workspace import stage_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_random_words,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN = range(300)
TOXIC = range(300, 400)
EXACT_COPIES = range(400, 420)
NEAR_COPIES = range(420, 440)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write synthetic document and label tables, with ``zork`` as the toxic term, and return their directory."""
    rng = random.Random(11)
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    vocabulary = generate_random_words(rng, 400)
    word_lists = [rng.choices(vocabulary, k=100) for _ in CLEAN]
    word_lists += [
        rng.sample([*rng.choices(vocabulary, k=94), *["zork"] * 6], 100) for _ in TOXIC
    ]
    word_lists += word_lists[: len(EXACT_COPIES)] + [
        replace_random_words(rng, words, 1) for words in word_lists[: len(NEAR_COPIES)]
    ]
    rows = [
        (id, " ".join(words), ("en", "de")[id % 2], "src0", 0)
        for id, words in enumerate(word_lists)
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(id, int(id in TOXIC)) for id in range(len(word_lists)) if id % 3]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return corpus_dir


def test_stages_filter_expected_rows_and_pass_through_edge_case_rows_and_columns(
    spark, corpus
):
    edge_cases = [
        (1000 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_cases = spark.createDataFrame(
        [*edge_cases, edge_cases[3], (None, "no id", None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus}/documents.parquet").union(edge_cases)
    )
    ids_by_stage = {}
    for name, stage in STAGES:
        input_columns, docs = docs.columns, stage_table(
            stage(spark, docs, corpus), name
        )
        ids_by_stage[name] = sorted(
            (row.doc_id for row in docs.select("doc_id").collect()), key=str
        )
        assert docs.columns == input_columns or name == STAGES[-1][0]

    edge_case_ids = [None, *range(1002, 1008)]
    assert ids_by_stage["toxicity"] == sorted(
        [*CLEAN, *EXACT_COPIES, *NEAR_COPIES, *edge_case_ids, 1000, 1001, 1003], key=str
    )
    assert ids_by_stage["exact_dedup"] == sorted(
        [*CLEAN, *NEAR_COPIES, *edge_case_ids], key=str
    )
    assert ids_by_stage["near_dedup"] == sorted([*CLEAN, *edge_case_ids], key=str)
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["near_dedup"])
    assert ids_by_stage["bpe_encoding"] == ids_by_stage["mixing"]


def test_pipeline_outputs_tokenized_mixture_of_clean_documents(spark, corpus):
    texts = dict(
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = run(spark, corpus).collect()
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        for row in rows
    )
    # The English quota exceeds the available data, so German fills the rest of the 80% budget.
    assert [sum(row.doc_id in CLEAN[start::2] for row in rows) for start in (0, 1)] == [
        150,
        90,
    ]
    assert len(rows) == 240


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, corpus, stage):
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), corpus).collect()
        == []
    )
