"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand``, the results don't depend on partitioning or task retries.
Different labels produce independent values.
"""

from __future__ import annotations

from feedmill.functions.sql_text import quote_text


def seeded_randint(upper_bound: int, seed: int, label: str, key_column: str) -> str:
    """Return a Spark SQL expression that hashes ``key_column`` to a uniform integer in ``[0, upper_bound)``."""
    return f"pmod(xxhash64(xxhash64({int(seed)}L, {quote_text(label)}), {key_column}), {int(upper_bound)})"
