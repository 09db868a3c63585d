"""Secret detection using only built-in Spark expressions, with no shuffle.

Known secret formats are matched by regex. Unknown formats are detected by entropy: a window
slides over each long run of characters from one class, and the run is reported if any window's
Shannon entropy reaches a threshold and no allow list pattern matches the run.
"""

from __future__ import annotations

import itertools
import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, expr, transform

from feedmill.functions.sql_text import let, quote_text

# Fixed-point scale for sums of c * log2(c), to avoid floating-point drift over long runs.
_UNITS_PER_BIT = 1 << 32


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags matches of the Java regex ``pattern`` whose ``group`` has at least ``least_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags high-entropy runs of ``alphabet`` characters.

    A run is flagged if any ``window`` consecutive characters have at least ``least_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    least_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, least_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        least_bits=4.0,
    ),
)

ALLOW_LIST = (
    # Placeholders.
    "(?i)example|sample|dummy|placeholder|changeme",
    # Sequential letters or digits.
    "(?i)abcdefgh|01234567",
    # Plain numbers.
    r"^\d++$",
    # UUIDs.
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Words, and identifiers and paths that are made of words.
    r"^(?:[A-Z]?[a-z]{2,}+|(?<![A-Za-z\d])(?:[A-Z]++|\d++)(?![A-Za-z\d])|[/_-])++$",
)


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` array column to ``docs``, replacing any existing column of that name.

    Each secret has a ``kind`` and zero-based ``start`` and ``end`` (exclusive) offsets in code points.
    Secrets are sorted by start, then by rule order. Matches of one kind are leftmost and non-overlapping,
    and a match rejected as too short still consumes its text. ``allow_list`` contains Java regexes that
    suppress any high-entropy run they are found in; it never suppresses matches of ``patterns``.

    Rows are scanned independently, regardless of ID. Null and empty texts have no secrets.
    """
    detectors = [(rule.kind, _pattern_matches(rule)) for rule in patterns]
    detectors += [
        (char_class.kind, _high_entropy_matches(char_class, allow_list))
        for char_class in classes
    ]
    if not detectors:
        raise ValueError("A scan needs a pattern or a character class.")
    spans = ", ".join(
        f"transform({matches}, m -> named_struct('start', m.start, 'order', {order}, 'end', m.end))"
        for order, (_, matches) in enumerate(detectors)
    )
    kinds = ", ".join(quote_text(kind) for kind, _ in detectors)
    secret_struct = f"named_struct('kind', array({kinds})[span.order], 'start', span.start, 'end', span.end)"
    return docs.withColumn(
        "secrets",
        expr(f"transform(sort_array(concat({spans})), span -> {secret_struct})"),
    )


def format_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def max_window_entropy(text_expr: str, char_class: CharacterClass) -> str:
    """Build Spark SQL for the maximum sliding-window entropy of ``text_expr``, in bits per character.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Each step
    incrementally updates the counts and the sum for the characters entering and leaving the window.
    """
    window = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    deltas = f"array({', '.join(f'{curr - prev}L' for prev, curr in itertools.pairwise(terms))})"
    entering = "symbols[place]"
    leaving = f"get(symbols, place - {window})"
    total = f"""state.total
        + {deltas}[state.counts[{entering}] - int({entering} <=> {leaving})]
        - coalesce(get({deltas}, get(state.counts, {leaving}) - 1), 0)"""
    min_total = f"""aggregate(
        sequence(0, size(symbols) - 1),
        named_struct('counts', array_repeat(0, {len(char_class.alphabet)}), 'total', 0L, 'lowest', {terms[-1]}L),
        (state, place) -> named_struct(
            'counts', transform(state.counts, (n, symbol) -> n + int(symbol = {entering}) - int(symbol <=> {leaving})),
            'total', {total},
            'lowest', if(place < {window - 1}, state.lowest, least(state.lowest, {total}))),
        state -> state.lowest)"""
    symbols = f"transform(split({text_expr}, ''), letter -> instr({quote_text(char_class.alphabet)}, letter) - 1)"
    return f"(log2({window}) - {let('symbols', symbols, min_total)} / {window * _UNITS_PER_BIT}D)"


def _pattern_matches(rule: SecretPattern) -> str:
    group_text = (
        f"regexp_extract(m.text, {quote_text(rule.pattern)}, {rule.group})"
        if rule.group
        else "m.text"
    )
    return f"filter({_matches_with_offsets(rule.pattern)}, m -> length({group_text}) >= {rule.least_length})"


def _high_entropy_matches(char_class: CharacterClass, allow_list: Sequence[str]) -> str:
    candidates = _matches_with_offsets(
        f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    conditions = [f"NOT m.text RLIKE {quote_text(pattern)}" for pattern in allow_list]
    conditions.append(
        f"{max_window_entropy('m.text', char_class)} >= {float(char_class.least_bits)}D"
    )
    return f"filter({candidates}, m -> {' AND '.join(conditions)})"


def _matches_with_offsets(pattern: str) -> str:
    """Build Spark SQL for the matches in the ``text`` column, as structs of ``text``, ``start`` and ``end``.

    Spark returns matches without offsets, so these are derived from the lengths of the matches and gaps.
    """
    gaps = f"if(size(found) = 0, array(), slice(split(text, {quote_text(pattern)}), 1, size(found)))"
    ends = _prefix_sums(
        f"zip_with({gaps}, found, (gap, hit) -> length(gap) + length(hit))"
    )
    match_struct = "named_struct('text', hit, 'start', stop - length(hit), 'end', stop)"
    matches = f"regexp_extract_all(coalesce(text, ''), {quote_text(pattern)}, 0)"
    return let(
        "found", matches, f"zip_with(found, {ends}, (hit, stop) -> {match_struct})"
    )


def _prefix_sums(array_expr: str) -> str:
    """Build Spark SQL for prefix sums using stride doubling. Appending to an array in a fold would be quadratic."""
    return let(
        "numbers",
        array_expr,
        """aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers, (sums, step) ->
            transform(sums, (total, i) -> total + coalesce(get(sums, i - shiftleft(1, step)), 0)))""",
    )
