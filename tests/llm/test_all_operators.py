"""Tests shared by all operators: malformed input, physical plan checks, and the CLI."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from feedmill import workspace
from feedmill.llm.__main__ import main
from feedmill.llm.byte_pairs import encode_texts
from feedmill.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from feedmill.llm.license_scan import scan_licenses
from feedmill.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from feedmill.llm.near_duplicates import drop_near_duplicates
from feedmill.llm.repeats import remove_repeats
from feedmill.llm.secret_scan import scan_secrets
from feedmill.llm.token_counts import UnigramVocabulary, count_tokens
from feedmill.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import documents, generate_random_words, with_conflicting_columns
from tests.support import physical_plan


def scored(docs: DataFrame) -> DataFrame:
    return score_toxicity(
        docs,
        train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id = 1) AS toxic")),
    )


# Name -> (operator, expected row count for the malformed input, whether it runs without Python UDFs).
OPERATORS = {
    "licences": (scan_licenses, 4, True),
    "exact groups": (exact_duplicates, 6, True),
    "exact duplicates": (drop_exact_duplicates, 4, True),
    "secrets": (scan_secrets, 6, True),
    "mixing": (
        lambda docs: mix_sources(docs, MixtureConfig([MixtureLevel("path")])),
        6,
        True,
    ),
    "near duplicates": (drop_near_duplicates, 5, False),
    "repeats": (remove_repeats, 4, False),
    "byte pairs": (
        lambda docs: encode_texts(docs, {bytes([byte]): byte for byte in range(256)}),
        6,
        False,
    ),
    "token counts": (
        lambda docs: count_tokens(
            docs, UnigramVocabulary({"a": -1.0}, byte_fallback=True)
        ),
        6,
        False,
    ),
    "toxicity": (scored, 6, False),
}


@pytest.fixture(scope="module")
def hostile(spark) -> DataFrame:
    """Build malformed input with invalid UTF-8, a very large text, nulls, a duplicate row, and edge-case columns."""
    large_text = " ".join(generate_random_words(random.Random(4), 200_000))
    docs = documents(
        spark,
        ["license ?", "license ?", large_text, None, "?", None],
        [1, 1, 2, 3, 4, None],
    )
    column_exprs = {
        "doc_id": col("doc_id").cast("int"),
        "text": expr("replace(text, '?', string(X'C3FF'))"),
        "path": lit(None).cast("string"),
        "tags": expr("map('k', array(1))"),
    }
    return workspace.stage_table(
        with_conflicting_columns(docs.withColumns(column_exprs)), "hostile"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_malformed_rows_without_cross_join(hostile, name):
    operator, expected_count, is_native = OPERATORS[name]
    with mock.patch.object(
        workspace, "store_table", wraps=workspace.store_table
    ) as store_spy:
        result_df = operator(hostile)
    assert workspace.stage_table(result_df, "result").count() == expected_count
    plans = "".join(
        map(
            physical_plan,
            [result_df, *(call.args[0] for call in store_spy.call_args_list)],
        )
    )
    assert "NestedLoop" not in plans and "Cartesian" not in plans
    assert ("Arrow" not in plans and "Python" not in plans) == is_native


def test_cli_writes_query_result(spark, tmp_path):
    documents(spark, ["a b", "ab", "c"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    main(
        [
            "exact_duplicate_documents",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).filter("kept").count() == 2
