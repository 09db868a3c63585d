"""Helpers for building Spark SQL expressions as strings.

An expression derived from a nested schema has thousands of nodes. A SQL string reaches the JVM in one
call, whereas the ``Column`` API would make several calls per node.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def named_struct(members: Mapping[str, str]) -> str:
    return f"named_struct({', '.join(f'{quote_text(name)}, {value}' for name, value in members.items())})"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matching_labels(conditions: Iterable[tuple[str, str]]) -> str:
    """Build an array of the labels whose condition is true, sorted by code point."""
    labels = [
        f"if({condition}, array({quote_text(label)}), array())"
        for label, condition in sorted(conditions)
    ]
    return (
        f"concat({', '.join(labels)})" if labels else "cast(array() AS array<string>)"
    )


def finite_or_null(number: str) -> str:
    """Return ``number``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"if(abs({number}) < double('inf'), {number}, NULL)"


def percent_decode(text: str) -> str:
    """Decode the ``%XX`` escapes in ``text``, preserving plus signs."""
    return f"if(contains({text}, '%'), url_decode(replace({text}, '+', '%2B')), {text})"
