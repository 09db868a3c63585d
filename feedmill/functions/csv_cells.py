"""Split CSV lines into cells.

``from_csv`` requires a known column count and treats empty and missing cells the same. Files
with varying layouts need to distinguish the two.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf",({_QUOTED}(?=,|\z)|[^,]*+)"
_FULLY_QUOTED = rf"\A{_QUOTED}\z"
_UNCLOSED_QUOTE = rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def split_cells(line: Column) -> Column:
    """Split ``line`` into an array of cells.

    Enclosing quotes are stripped and doubled quotes inside them are unescaped. Spaces and backslashes
    are treated as literals, as are quotes in a cell that isn't properly quoted.
    """
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether ``line`` ends inside a quoted cell. An opening quote must be the cell's first character."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE)


def _unquote(cell: Column) -> Column:
    content = substring(cell, 2, length(cell) - 2)
    return when(
        cell.rlike(_FULLY_QUOTED), replace(content, lit('""'), lit('"'))
    ).otherwise(cell)
