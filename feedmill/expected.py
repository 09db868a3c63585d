"""DuckDB reference queries that compute the expected results for tests.

Each statement is stored in a ``sql`` directory next to the code under test and reads the landing tables
as views. A ``-- uses: a, b`` directive includes the named files as common table expressions.
``$macro(column)`` expands to one of the SQL macros below. Timestamps are timezone-naive, in UTC.
"""

from __future__ import annotations

import re
from pathlib import Path

_DATE = r"\d{4}-\d\d?-\d\d?"
_TIME = r"([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
_SQL_MACROS = {
    "clock_time": rf"""CASE WHEN regexp_full_match(@, '{_DATE}[ \t]+{_TIME}') AND @ NOT LIKE '0000%'
        THEN try_strptime(regexp_replace(@, '[ \t]+', ' '), '%Y-%m-%d %H:%M:%S') END""",
    "date": f"""CASE WHEN regexp_full_match(@, '{_DATE}') AND @ NOT LIKE '0000%'
        THEN try_strptime(@, '%Y-%m-%d')::DATE END""",
    "millis_of_day": f"""CASE WHEN regexp_full_match(@, '{_TIME}')
        THEN epoch_ms(try_strptime('1970-01-01 ' || @, '%Y-%m-%d %H:%M:%S'))::INTEGER END""",
    "feed_time": r"""CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\+00:00Z|Z|[+-]\d\d:[0-5]\d)')
        THEN try_strptime(@[1:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
            try_cast(@[20:22] AS INTEGER) * 60 + try_cast(@[20] || @[24:25] AS INTEGER), 0)) END""",
    "is_integer": r"regexp_full_match(@, ' *[+-]?\d+ *')",
    "is_number": r"regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')",
    "is_missing": """(@ IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
        'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))""",
    # DuckDB's parser also accepts NaN, infinities, trailing commas and duplicate keys, so reject them explicitly.
    "json": r"""CASE WHEN json_valid(@)
        AND NOT regexp_matches(regexp_replace(@, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
        AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(if(json_valid(@), @, 'null')))
        THEN @::JSON END""",
    "utc": "make_timestamp(epoch_us(@))",
}


def statement_names() -> set[str]:
    return set(_find_sql_files())


def expected_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies included and macros expanded."""
    sql_files = _find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text("utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    statement = "WITH RECURSIVE\n" + ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return expand_macros(f"{statement}\nSELECT * FROM {name}")


def expand_macros(statement: str) -> str:
    """Expand each ``$macro(column)`` call in ``statement``."""
    return re.sub(
        r"\$(\w+)\(([\w.]+)\)",
        lambda match: f"({_SQL_MACROS[match[1]].replace('@', match[2])})",
        statement,
    )


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
