"""Operators that prepare a text corpus for training language models.

They take *documents*: any DataFrame with an integer ``doc_id`` and a ``text`` column. Null text is treated
as empty, and other columns are ignored or passed through regardless of their names. Nothing
else in the library imports this package.

Joins against staged tables with one row per key rely on adaptive query execution (AQE) to split
skewed partitions, so AQE must stay enabled.
"""
