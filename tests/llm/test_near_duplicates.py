from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from feedmill.llm.near_duplicates import (
    TilingConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from feedmill.llm.shingles import ShingleSets, SimilarityConfig, compute_fast_sketches
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def brute_force_near_duplicates(
    texts: list[str | None], shingle_size: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        } - {()}

    shingle_sets, groups = list(map(extract_shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            groups[i] != groups[j]
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (id, len(shingle_sets[id]), group, id == group)
        for id, group in enumerate(groups)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate a large near-threshold cluster, a transitive chain, a shared passage, duplicates and small clusters."""
    rng = random.Random(3)
    base = generate_random_words(rng, 120)
    passage = generate_random_words(rng, 70)
    chain_words = generate_random_words(rng, 400)
    word_lists = [
        replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(150)
    ]
    word_lists += [replace_random_words(rng, words, 1) for words in word_lists[:40]]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [
        passage + generate_random_words(rng, rng.randint(3, 40)) for _ in range(120)
    ]
    word_lists += [replace_random_words(rng, words, 1) for words in word_lists[-25:]]
    for words in (generate_random_words(rng, rng.randint(3, 90)) for _ in range(40)):
        word_lists += [
            words,
            [word.upper() for word in words],
            replace_random_words(rng, words, 1),
            replace_random_words(rng, words, 2),
        ]
    texts = [rng.choice([" ", "\n", " \t\v"]).join(words) for words in word_lists] + [
        *EDGE_CASE_TEXTS * 2,
        "É",
        "é",
        "ab " * 9,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, tiling",
    [(5, TilingConfig()), (4, TilingConfig(bucket_documents=3, block_shingles=2000))],
)
def test_groups_match_brute_force_pairwise_comparison(
    spark, many_partitions, texts, size, tiling
):
    docs = with_conflicting_columns(documents(spark, texts))
    assert to_sorted_rows(
        near_duplicate_groups(docs, SimilarityConfig(size), tiling)
    ) == brute_force_near_duplicates(texts, size)


def test_similarity_threshold_is_inclusive():
    words = generate_random_words(random.Random(0), 100)
    for prefix_length, expected_groups in ((80, [0, 0]), (79, [0, 1])):
        texts = pa.array([" ".join(words), " ".join(words[:prefix_length])])
        assert (
            ShingleSets(texts, SimilarityConfig(shingle_words=1))
            .linked_groups()
            .tolist()
            == expected_groups
        )


@pytest.mark.parametrize("size", [1, 5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    num_pairs, offset = 60, size // 5
    elements = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, size + offset), np.uint64
    )
    sets = elements[:, :size], elements[:, offset:]
    left_sketches, right_sketches = (
        compute_fast_sketches(np.full(num_pairs, size), members.ravel(), 200)
        for members in sets
    )
    assert (left_sketches != np.iinfo(np.uint64).max).all()
    estimates = (left_sketches == right_sketches).mean(axis=1)
    jaccard = (size - offset) / (size + offset)
    assert (
        abs(estimates.mean() - jaccard) < 0.015
        and abs(estimates - jaccard).max() < 0.12
    )


def test_deduplicates_by_group_and_id_and_preserves_null_id_rows(spark):
    texts = [
        "a b c d e f",
        "a b c d e f",
        "A B C D E F",
        "a b c d e f",
        None,
        None,
        "other",
    ]
    docs = with_conflicting_columns(documents(spark, texts, [1, 1, 2, None, 3, 4, 5]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in to_sorted_rows(deduplicated_df)] == [None, 1, 3, 4, 5]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
