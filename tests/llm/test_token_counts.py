from __future__ import annotations

import itertools
import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers.models import Unigram

from feedmill.llm.queries import SENTENCE_PIECES, unigram_token_counts
from feedmill.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    get_tokenizer_path,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary() -> UnigramVocabulary:
    return UnigramVocabulary.from_sentencepiece(get_tokenizer_path(SENTENCE_PIECES))


def count_reference_tokens(
    vocabulary: UnigramVocabulary, texts: list[str]
) -> list[int]:
    min_score = min(vocabulary.scores.values())
    reserved_pieces = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = Unigram(
        [*reserved_pieces, *vocabulary.scores.items()], 0, vocabulary.byte_fallback
    )
    return [len(model.tokenize(vocabulary.normalise(text))) for text in texts]


def test_edge_case_counts_match_reference_tokenizer(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "  two  spaces\n\tand 3.14, e.g. ▁x_y ", "one"]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)])
    )
    rows = count_tokens(docs, vocabulary).collect()
    assert len(rows) == len(texts)
    assert [row.n_tokens for row in rows] == count_reference_tokens(
        vocabulary, [row.text or "" for row in rows]
    )


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("letters", ["ab", "ab.", "ab▁"])
@pytest.mark.parametrize("seed", range(4))
def test_counts_match_reference_tokenizer_with_ties_and_unknown_characters(
    seed, letters, byte_fallback
):
    """Scoring pieces roughly by length creates many tied segmentations with different token counts."""
    rng = random.Random(seed)
    candidates = [
        "".join(piece)
        for size in range(1, 5)
        for piece in itertools.product(letters, repeat=size)
    ]
    pieces = [*rng.sample(candidates, len(candidates) // 2), "▁a", *["▁"] * (seed % 2)]
    vocabulary = UnigramVocabulary(
        {p: -float(len(p) + rng.choice([0, 0, 1])) for p in pieces}, byte_fallback
    )
    texts = [
        "".join(rng.choices("ab▁.é", [8, 8, 2, 1, 1], k=rng.randint(0, 40)))
        for _ in range(300)
    ]
    assert TokenCounter(vocabulary).count(
        pa.array(texts)
    ).tolist() == count_reference_tokens(vocabulary, texts)


def test_full_text_counts_match_sentencepiece_unigram_mode(small_tables, tmp_path):
    # SentencePiece sums in float32, where the single-space score would cause precision loss. The appended bytes set the model type.
    model_bytes = get_tokenizer_path(SENTENCE_PIECES).read_bytes()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        model_bytes.replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + b"\x12\x02\x18\x01"
    )
    texts = [
        *read_document_texts(small_tables).values(),
        *filter(None, EDGE_CASE_TEXTS),
    ]
    counts = TokenCounter(UnigramVocabulary.from_sentencepiece(path)).count(
        pa.array(texts)
    )
    assert list(counts) == list(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=str(path)).encode(texts),
        )
    )


def test_handles_empty_input_and_empty_strings(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
    assert TokenCounter(vocabulary).count(pa.array(["", ""])).tolist() == [0, 0]


def test_token_counts_query_matches_reference_tokenizer(
    spark, small_tables, vocabulary
):
    texts = read_document_texts(small_tables)
    actual = dict(
        unigram_token_counts(spark, small_tables).select("doc_id", "n_tokens").collect()
    )
    assert actual == dict(
        zip(texts, count_reference_tokens(vocabulary, list(texts.values())))
    )
