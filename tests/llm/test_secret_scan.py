from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from feedmill.llm.queries import document_secrets
from feedmill.llm.secret_scan import CHARACTER_CLASSES, max_window_entropy, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import physical_plan

# All credentials in this file are fake test data.
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_expected_secret_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_detection_matches_reference_regex_search(spark):
    rng = random.Random(10)
    key_names = ("TOKEN", "api_key", "to\N{KELVIN SIGN}en", "ſecret")
    fragments = (
        *key_names,
        "=",
        " : ",
        '"',
        " ",
        "🙂",
        "AKIA",
        "ABCDEF123456",
        "0f" * 8,
        "abc",
        "\n",
    )
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefghij",
        "passwd=1234567 passwd=12345678",
        "é secret=hunter2222\n" * 5000,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)])
    )
    rows = scan_secrets(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            tuple(span) for span in row.secrets if span.kind in SECRET_PATTERNS
        ] == find_expected_secret_spans(row.text or "")


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_max_window_entropy_matches_brute_force(spark, characters):
    rng, width = random.Random(0), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[: rng.randint(1, 66)], k=width + n))
        for n in range(60)
    ]

    def compute_entropy(window: str) -> float:
        return -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )

    for text, actual in (
        documents(spark, texts)
        .selectExpr("text", max_window_entropy("text", characters))
        .collect()
    ):
        expected = max(
            compute_entropy(text[start : start + width])
            for start in range(len(text) - width + 1)
        )
        assert actual == pytest.approx(expected, abs=1e-8)


def test_flags_high_entropy_strings_unless_allowlisted_and_always_flags_patterns(spark):
    key = "q7Zp/3xK9mW+tB2vLd8RfY5c"
    expected = {
        f"é {key} ": [("entropy_base64", 2, 26)],
        "A" * 100 + key + "A" * 100: [("entropy_base64", 0, 224)],
        "9F3A7C1E5B2D8046F1A9C3E7": [("entropy_hex", 0, 24)],
        key[:-1]: [],
        f"{key}EXAMPLE": [],
        "TheQuickBrownFoxJumpsOverLazyDog": [],
        "src/quick/JUMBO/vexing_waltz-2048": [],
        "token=dummy-q7Zp3xK9mWtB2vLd8RfY5c": [("assign", 0, 34)],
        "0" * 32: [("hex", 0, 32)],
    }
    rows = scan_secrets(documents(spark, expected)).collect()
    assert {row.text: list(map(tuple, row.secrets)) for row in rows} == expected
    assert (
        scan_secrets(documents(spark, [f"{key}EXAMPLE"]), allow_list=()).first().secrets
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_document_secrets_query_reports_spans_without_python_udfs(spark, tables):
    result_df = document_secrets(spark, tables)
    texts = read_document_texts(tables)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result_df))
    for row in result_df.collect():
        spans = find_expected_secret_spans(texts.pop(row.doc_id))
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
    assert not texts
