from __future__ import annotations

import random
import re
from collections import defaultdict
from unittest import mock

import pytest

from feedmill.llm import corpus
from feedmill.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import to_sorted_rows


@pytest.mark.parametrize("most_broadcast_ids", [0, corpus.MOST_BROADCAST_IDS])
def test_duplicate_groups_match_full_text_comparison(
    spark, many_partitions, most_broadcast_ids
):
    rng = random.Random(8)
    texts = ["".join(rng.choices("aA🙂 \v ", k=rng.randint(0, 7))) for _ in range(600)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["hot copy"] * 300,
        "x" * 69_999 + "y",
    ]
    groups = defaultdict(list)
    for id, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), id))
    expected = [
        (id, min(group)[1], len(group), id == min(group)[1])
        for group in groups.values()
        for _, id in group
    ]
    with mock.patch.object(corpus, "MOST_BROADCAST_IDS", most_broadcast_ids):
        result_df = exact_duplicates(
            with_conflicting_columns(documents(spark, texts)), prefix_characters=2
        )
    assert to_sorted_rows(result_df) == sorted(expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    expected_rows = [
        (None, "lone"),
        (None, "same"),
        (1, "a b"),
        (2, "other"),
        (3, "tie"),
        (4, None),
    ]
    duplicate_rows = [
        (None, "same"),
        (1, "a b"),
        (1, "ab"),
        (2, "ab"),
        (None, "tie"),
        (5, ""),
    ]
    ids, texts = zip(*duplicate_rows, *expected_rows)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected_rows
    assert to_sorted_rows(exact_duplicates(docs).groupBy("kept").count()) == [
        (False, 6),
        (True, 6),
    ]


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
