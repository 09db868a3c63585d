from __future__ import annotations

import hashlib
import itertools
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from feedmill.llm.byte_pairs import (
    BytePairEncoder,
    RankQueue,
    decode_tokens,
    encode_texts,
)
from feedmill.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer
from feedmill.llm.queries import load_byte_pair_ranks, byte_pair_round_trip
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan, to_sorted_rows


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_byte_pair_ranks()


def encode_with_reference_tokenizer(
    ranks: dict[bytes, int], texts: list[str]
) -> list[list[int]]:
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return list(map(encoding.encode_ordinary, texts))


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks):
    texts = [*EDGE_CASE_TEXTS, "it's  <|endoftext|>\r\n\n 12345 \x1c x  ", "one"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)])
    )
    rows = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    assert [row.token_ids for row in rows] == encode_with_reference_tokenizer(
        ranks, [row.text or "" for row in rows]
    )
    assert all(row.decoded == (row.text or "").encode() for row in rows)


def test_all_characters_and_long_pre_tokens_match_tiktoken(ranks):
    rng = random.Random(5)
    characters = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "".join(f"a{c}1 {c}{c} ." for c in batch)
        for batch in itertools.batched(characters, 5000)
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=60_000)),
        " " * 30_001,
        "ab" * 20_000,
        "漢" * 9_999,
    ]
    assert BytePairEncoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(ranks, texts)


@pytest.mark.parametrize("seed", range(12))
def test_arbitrary_merge_ranks_match_tiktoken(seed):
    """With random ranks, a merge can create a lower-ranked pair, which never happens with a trained vocabulary."""
    rng = random.Random(seed)
    candidates = [
        bytes(letters)
        for size in range(2, 6)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(candidates, 40)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = [
        "".join(rng.choices("ab ", [9, 5, 1], k=rng.randint(0, 80))) for _ in range(60)
    ]
    assert BytePairEncoder(ranks).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(ranks, texts)


def test_character_class_split_matches_regex_split():
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("'''   \n\u2003strevmldS1.é½", k=rng.randint(0, 9)))
        for _ in range(30_000)
    ]
    char_class_splitter = PreTokenizer()
    regex_splitter = PreTokenizer(f"({SPLIT_PATTERN})")
    for batch in (
        pa.array(texts)[7:],
        pa.array([""]),
        pa.array(["'"]),
        pa.array([" ", "", "a"]),
    ):
        assert (
            char_class_splitter.split(batch).to_pylist()
            == regex_splitter.split(batch).to_pylist()
        )


def test_rank_queue_pops_lowest_rank_across_bitmap_levels():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, -1, 4096, 64, 63]), np.arange(6))
    assert queue.pop()[0] == 63
    queue.push(np.array([0]), np.array([9]))
    popped = [
        (rank, sorted(positions)) for rank, positions in (queue.pop() for _ in range(4))
    ]
    assert popped == [(0, [9]), (64, [1, 4]), (4096, [3]), (299_999, [0])]
    assert not queue


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = enumerate([[ranks[b"a"], ranks[b"\xff"]], [], None, [None], [-1], [10**6]])
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "id int, token_ids array<int>"), ranks
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        b"a\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_tokens(encode_texts(documents(spark, []), ranks), ranks).collect() == []
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, tables, ranks):
    def compute_sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_document_texts(tables)
    result_df = byte_pair_round_trip(spark, tables)
    assert physical_plan(result_df).count("both_ways(") == 1
    assert to_sorted_rows(result_df) == sorted(
        (
            doc_id,
            len(token_ids),
            compute_sha256(",".join(map(str, token_ids))),
            compute_sha256(texts[doc_id]),
        )
        for doc_id, token_ids in zip(
            texts, encode_with_reference_tokenizer(ranks, list(texts.values()))
        )
    )
