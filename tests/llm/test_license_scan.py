from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import pytest

from feedmill.llm.license_scan import scan_licenses
from feedmill.llm.license_templates import TEMPLATES
from tests.llm.corpora import with_conflicting_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"


def format_as_comment(text: str) -> str:
    return "\n".join(f" * {line.strip()}" for line in text.splitlines())


def test_license_is_declared_or_inherited_from_nearest_ancestor(spark, many_partitions):
    # The copyright holders and projects are fictional.
    bsd = f"Copyright (c) 2020, Acme Inc.\nAll rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][0]}"
    apache = f"/*\n * Copyright 2021 Acme\n{format_as_comment(TEMPLATES['Apache-2.0'][0])}\n */\n\nint main() {{}}"
    long_text = (
        "some prose\n" * 30_000
        + "This work is licenced under the GNU General Public License, version 2."
    )
    expected = {
        ("a/LICENSE", f"Copyright 2019 Jo Doe\n\n{TEMPLATES['MIT'][0]}"): (
            "MIT",
            "license_file",
            None,
        ),
        ("a/src/deep/x.c", "int x;"): ("MIT", "inherited", "a"),
        ("/a//./src/licenses.py", "Reads the license key."): ("MIT", "inherited", "a"),
        ("a/src/empty.c", None): ("MIT", "inherited", "a"),
        ("a/src/main.c", apache): ("Apache-2.0", "header", None),
        ("a/src/tagged.c", "// SPDX-License-Identifier: LGPL-2.1\nint y;"): (
            "LGPL-2.1",
            "header",
            None,
        ),
        ("a/vendor/COPYING.txt", bsd): ("BSD-3-Clause", "license_file", None),
        ("a/vendor/lib/y.c", ""): ("BSD-3-Clause", "inherited", "a/vendor"),
        ("a/vendor2/z.c", ""): ("MIT", "inherited", "a"),
        ("a/closed/LICENCE.md", "Ask us first."): ("NOASSERTION", "license_file", None),
        ("a/closed/w.c", ""): ("NOASSERTION", "inherited", "a/closed"),
        ("b/LICENSE-MIT", "Released under the MIT License."): (
            "MIT",
            "license_file",
            None,
        ),
        ("b/LICENSE-BSD", TEMPLATES["BSD-2-Clause"][0]): (
            "BSD-2-Clause",
            "license_file",
            None,
        ),
        ("b/lib.rs", ""): ("BSD-2-Clause AND MIT", "inherited", "b"),
        ("c/book.txt", long_text): ("GPL-2.0", "header", None),
        ("c/photo.txt", "A lake.\nLicensed under CC BY-NC 4.0."): (
            "CC-BY-NC-4.0",
            "header",
            None,
        ),
        ("c/other.txt", "Licensed under the Frobnitz License."): (None, None, None),
        (None, "All rights reserved."): (
            "LicenseRef-All-Rights-Reserved",
            "header",
            None,
        ),
        (None, None): (None, None, None),
    }
    rows = [(id, *file) for id, file in enumerate(expected)]
    files_df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, rows[0], (None, "c/LICENSE", "MIT License")], FILES_SCHEMA
        )
    )
    actual = sorted(scan_licenses(files_df).collect())
    assert [(row.license, row.origin, row.inherited_from) for row in actual] == list(
        expected.values()
    )


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": ["license to copy and copy again"],
        "B": ["license to read", "permission to read"],
    }
    text = "A license to copy, and to read"

    def count_terms(text: str) -> Counter:
        words = re.findall("[a-z]+", text.lower())
        return Counter([*words, *itertools.pairwise(words)])

    def vectorize(text: str) -> dict:
        def compute_idf(term) -> float:
            return 1 + math.log(
                3
                / (
                    1
                    + sum(
                        any(term in count_terms(t) for t in texts)
                        for texts in templates.values()
                    )
                )
            )

        weights = {
            term: (1 + math.log(count)) * compute_idf(term)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine, license = max(
        (
            sum(
                weight * vectorize(text).get(term, 0)
                for term, weight in vectorize(variant).items()
            ),
            license,
        )
        for license, variants in templates.items()
        for variant in variants
    )
    files_df = spark.createDataFrame(
        [(1, "LICENSE", text), (2, "src/x", "")], FILES_SCHEMA
    )
    declared_row, inherited_row = sorted(
        scan_licenses(files_df, templates, least_similarity=0.1).collect()
    )
    assert (declared_row.license, declared_row.similarity) == (
        license,
        pytest.approx(cosine, abs=1e-6),
    )
    assert (inherited_row.license, inherited_row.inherited_from) == (license, "")


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_SCHEMA)).count() == 0
