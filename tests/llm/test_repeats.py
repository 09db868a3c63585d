from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedmill.llm.queries import repeated_passages
from feedmill.llm.repeats import remove_repeats
from feedmill.llm.suffixes import find_repeated_suffixes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_random_words,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def brute_force_repeats(texts: dict[int, str | None], window: int) -> list[tuple]:
    encoded_texts = {id: (text or "").encode() for id, text in texts.items()}
    counts = Counter(
        text[i : i + window]
        for text in encoded_texts.values()
        for i in range(len(text) - window + 1)
    )
    rows = []
    for id, text in sorted(encoded_texts.items()):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        rows.append(
            (
                id,
                len(text),
                spans,
                bytes(
                    byte for byte, is_repeat in zip(text, repeat_mask) if not is_repeat
                ),
            )
        )
    return rows


@pytest.mark.parametrize(
    "window, windows_per_anchor", [(200, 1 << 19), (200, 150), (13, 40), (1, 1 << 19)]
)
def test_remove_repeats_matches_brute_force(
    spark, many_partitions, window, windows_per_anchor
):
    rng = random.Random(window)

    def make_text(num_words: int) -> str:
        return " ".join(generate_random_words(rng, num_words))

    passage = make_text(80)
    intra_doc_repeat = make_text(50)
    base_words = generate_random_words(rng, 300)
    boundary_text = make_text(200)
    texts = [
        f"{make_text(rng.randint(0, 60))}{passage[rng.randint(0, 9) :]}é{make_text(30)}"
        for _ in range(60)
    ]
    texts += [
        " ".join(replace_random_words(rng, base_words, rng.randint(0, 5)))
        for _ in range(20)
    ]
    texts += [
        f"{intra_doc_repeat}|{make_text(40)}#{intra_doc_repeat}",
        "q" * 200,
        "r" * 201,
        "stu" * 68,
        make_text(20_000),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"<{boundary_text[:199]}>",
        f"({boundary_text[:199]})",
        f"<{boundary_text[300:500]}>",
        f"({boundary_text[300:500]})",
    ]
    texts += [boundary_text[600:700], boundary_text[700:800], boundary_text[600:800]]
    texts += ["".join(rng.choices("01", [40, 1], k=900)) for _ in range(10)]
    result_df = remove_repeats(
        with_conflicting_columns(documents(spark, texts)), window, windows_per_anchor
    )
    assert to_sorted_rows(result_df) == brute_force_repeats(
        dict(enumerate(texts)), window
    )


@pytest.mark.parametrize("depth", [3, 8, 11])
def test_radix_sort_compares_suffixes_only_up_to_depth(depth):
    text = bytes(random.Random(depth).choices(b"\x00\xff", k=600))
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    actual = find_repeated_suffixes(
        np.frombuffer(text, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows)),
        depth,
    )
    repeat_offsets = [
        start for start, window in enumerate(windows) if windows.count(window) > 1
    ]
    assert actual.tolist() == sorted(repeat_offsets, key=windows.__getitem__)


def test_counts_duplicate_rows_once_and_drops_null_ids(spark):
    docs = documents(spark, ["abcdefgh"] * 3, [1, 1, None])
    assert to_sorted_rows(remove_repeats(docs, window=4)) == [(1, 8, [], b"abcdefgh")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_passages_query_hashes_remaining_bytes(spark, small_tables):
    assert to_sorted_rows(repeated_passages(spark, small_tables)) == [
        (
            id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for id, size, spans, remaining_bytes in brute_force_repeats(
            read_document_texts(small_tables), 200
        )
    ]
