"""Detect the license of every file in a directory tree using only built-in Spark expressions.

Headers and license files are matched to templates by cosine similarity of their sparse TF-IDF vectors.
A file that declares no license inherits one from the nearest enclosing directory with a license file.

Terms are word unigrams and bigrams. IDF is computed over the licenses rather than the corpus, so a
text's match does not depend on the other files in the scan, and a header shared by many files is
scored only once.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    length,
    lit,
    ln,
    max_by,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    unhex,
    when,
)

from feedmill.functions.sql_text import let, quote_text
from feedmill.llm.corpus import deduplicate_by_id, text_or_empty
from feedmill.llm.license_templates import TEMPLATES
from feedmill.operators.lookup import lookup_join
from feedmill.workspace import scratch_tables, stage_table

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*+(\.\d++)*+)?(\.(txt|md|rst|lesser))?\z"
_LICENSING_WORDS = (
    "(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut"
)
_WORDS = r"""regexp_extract_all(
    regexp_replace(replace(lower(text), 'licence', 'license'), r'(?<=\d)\.0\b', ''), r'\p{L}+|\d+(?:\.\d+)?', 0)"""
_TERMS = let(
    "words",
    _WORDS,
    "concat(words, array_compact(transform(words, (w, i) -> w || ' ' || get(words, i + 1))))",
)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    least_similarity: float = 0.6,
) -> DataFrame:
    """Detect the license of each document in ``files``, which must have a slash-separated ``path`` column.

    ``templates`` maps each license to its template texts. A *header* is any line or paragraph containing a
    licensing keyword, anywhere in the text; files named like ``LICENSE`` are also matched in full.
    If a file has several matches, the one that accounts for the most text is used.

    Returns ``doc_id``, ``path``, ``license``, ``origin`` (``license_file``, ``header`` or ``inherited``),
    ``similarity`` (of the file's own match) and ``inherited_from`` (a directory), with nulls where they
    don't apply. A license file that matches no template is reported as ``NOASSERTION``, and multiple
    licenses in one directory are joined with ``AND``. A file with null or empty text can only inherit a
    license, and a file with a null path cannot inherit. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    if not any(templates.values()):
        raise ValueError("A scan needs a template.")
    files = deduplicate_by_id(
        files.select("doc_id", "path", text_or_empty().alias("text")).filter(
            "doc_id IS NOT NULL"
        )
    )
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    files = files.withColumns(
        {
            "is_license_file": coalesce(col("path").rlike(_LICENSE_FILE), lit(False)),
            "directory": array_join(
                F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))), "/"
            ),
        }
    )
    with scratch_tables(files.sparkSession, "licenses") as stage:
        vocabulary = stage(_build_vocabulary(files.sparkSession, templates))
        passages = stage(_extract_passages(files))
        best_matches = stage(
            _find_best_matches(
                passages.select("text").distinct(),
                vocabulary,
                len(templates),
                least_similarity,
            )
        )
        matched_passages = lookup_join(
            passages.select("doc_id", _passage_digest()),
            best_matches,
            ["passage"],
            "doc_id",
        )
        file_matches = (
            matched_passages.groupBy("doc_id")
            .agg(F.max("best").alias("best"))
            .select("doc_id", "best.*")
            .drop("evidence")
        )
        file_licenses = files.drop("text").join(
            file_matches.hint("merge"), "doc_id", "left"
        )
        declared_license = coalesce(
            "license", when(col("is_license_file"), UNRECOGNISED)
        )
        file_licenses = stage_table(
            file_licenses.withColumn("license", declared_license), "declared-licenses"
        )
        licensed_dirs = file_licenses.filter("is_license_file").groupBy(
            col("directory").alias("inherited_from")
        )
        licensed_dirs = stage(
            licensed_dirs.agg(
                array_join(sort_array(collect_set("license")), " AND ").alias(
                    "inherited"
                )
            )
        )
        inherited_licenses = stage_table(
            _find_nearest_licensed_ancestor(file_licenses, licensed_dirs),
            "inherited-licenses",
        )
    return lookup_join(
        file_licenses, inherited_licenses, ["directory"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, inherited) AS license",
        """CASE WHEN is_license_file THEN 'license_file'
                WHEN license IS NOT NULL THEN 'header'
                WHEN inherited IS NOT NULL THEN 'inherited' END AS origin""",
        "similarity",
        "if(license IS NULL, inherited_from, NULL) AS inherited_from",
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract the passages of each file to match against the templates."""
    full_text = when(col("is_license_file"), array("text")).otherwise(array())
    parts = concat(split("text", r"\n[ \t\r]*\n"), split("text", "\n"))
    passages = array_distinct(
        concat(full_text, F.filter(parts, lambda part: part.rlike(_LICENSING_WORDS)))
    )
    candidate_files = files.filter(
        col("is_license_file") | col("text").rlike(_LICENSING_WORDS)
    )
    return candidate_files.select("doc_id", explode(passages).alias("text"))


def _passage_digest() -> Column:
    return unhex(sha2("text", 256)).alias("passage")


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    terms = texts.selectExpr(*keys, f"explode({_TERMS}) AS term")
    return terms.groupBy(*keys, "term").agg((1 + ln(count("*"))).alias("frequency"))


def _inverse_document_frequency(
    document_frequency: Column, num_licenses: int
) -> Column:
    return 1 + math.log(1 + num_licenses) - ln(1 + document_frequency)


def _build_vocabulary(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of each template ``term``, its IDF (``rarity``) and its L2-normalized ``postings``."""
    license_texts = [
        (license, text) for license, texts in templates.items() for text in texts
    ]
    rows = ", ".join(
        f"({n}, {quote_text(license)}, {quote_text(text)})"
        for n, (license, text) in enumerate(license_texts)
    )
    texts = spark.sql(
        f"SELECT * FROM VALUES {rows} AS wordings(template, license, text)"
    )
    idf = _inverse_document_frequency(
        size(collect_set("license").over(Window.partitionBy("term"))), len(templates)
    )
    terms = _term_frequencies(texts.coalesce(1), "template", "license").withColumn(
        "rarity", idf
    )
    weight = col("frequency") * col("rarity")
    terms = terms.withColumn(
        "weight",
        weight / sqrt(F.sum(weight * weight).over(Window.partitionBy("template"))),
    )
    postings = collect_list(struct("template", "license", "weight"))
    return terms.groupBy("term").agg(
        first("rarity").alias("rarity"), postings.alias("postings")
    )


def _find_best_matches(
    passages: DataFrame,
    vocabulary: DataFrame,
    num_licenses: int,
    least_similarity: float,
) -> DataFrame:
    """Find the ``best`` match per ``passage``. Every grouping key includes the passage, so one shuffle is enough."""
    terms = _term_frequencies(
        passages.select("text", _passage_digest()).repartition("passage"), "passage"
    )
    weighted_terms = lookup_join(
        terms, vocabulary, ["term"], "passage", "left"
    ).withColumn(
        "own_weight",
        col("frequency")
        * coalesce("rarity", _inverse_document_frequency(lit(0), num_licenses)),
    )
    norm = sqrt(F.sum(col("own_weight") ** 2).over(Window.partitionBy("passage")))
    similarities = (
        weighted_terms.withColumn("norm", norm)
        .select("passage", "own_weight", "norm", inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(
            F.sum(col("own_weight") * col("weight")).alias("product"),
            first("norm").alias("norm"),
        )
        # Round so that floating-point summation order does not affect tie-breaking.
        .selectExpr(
            "*",
            "round(product / norm, 6) AS similarity",
            "round(product, 6) AS evidence",
        )
        .filter(col("similarity") >= least_similarity)
    )
    return similarities.groupBy("passage").agg(
        expr("max(struct(evidence, similarity, license)) AS best")
    )


def _find_nearest_licensed_ancestor(
    files: DataFrame, licensed_dirs: DataFrame
) -> DataFrame:
    """For each ``directory`` in ``files``, find its nearest ancestor in ``licensed_dirs``, which may be itself."""
    depths = "sequence(0, size(split(directory, '/')))"
    ancestors = (
        files.select("directory")
        .dropna()
        .distinct()
        .selectExpr(
            "directory",
            f"explode(transform({depths}, depth -> substring_index(directory, '/', depth))) AS inherited_from",
        )
    )
    nearest = max_by(struct("inherited_from", "inherited"), length("inherited_from"))
    licensed_ancestors = lookup_join(
        ancestors, licensed_dirs, ["inherited_from"], "directory"
    )
    return (
        licensed_ancestors.groupBy("directory")
        .agg(nearest.alias("nearest"))
        .select("directory", "nearest.*")
    )
