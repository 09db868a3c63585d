from __future__ import annotations

import itertools

import pyarrow as pa

from feedmill.llm.arrays import hash_bytes
from feedmill.llm.words import Words


def test_hashes_differ_when_any_byte_or_length_differs():
    texts = [
        bytes(text)
        for size in range(1, 18)
        for text in itertools.product(b"\x00\x80", repeat=size)
    ]
    assert len(set(hash_bytes(pa.array(texts)).tolist())) == len(texts)


def test_word_hash_is_independent_of_context():
    expected_hashes = Words(pa.array(["straße"])).hashes().tolist()
    assert (
        Words(pa.array(["x", "a-much-longer-word straße\tmore"])).hashes().tolist()[2:3]
        == expected_hashes
    )
    assert (
        Words(pa.array(["straßenbahn"])).hashes(letters=6).tolist() == expected_hashes
    )
    assert Words(pa.array(["", " "])).hashes().tolist() == []
