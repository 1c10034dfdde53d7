"""DuckDB expressions that restate the column functions, for writing reference SQL.

Reference SQL states what a query returns in another engine; tests run it over
the same tables and compare results with the DataFrame version.
"""

from __future__ import annotations

SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT"}


def lenient_sql(expr: str, sql_type: str = "BIGINT") -> str:
    """The lenient integer rule."""
    return (f"TRY_CAST(NULLIF(regexp_extract({expr}, '^\\s*([+-]?[0-9]+)(\\.[0-9]*)?\\s*$', 1), '') "
            f"AS {sql_type})")


def unquote_sql(expr: str) -> str:
    """A raw CSV token without its enclosing quotes, inner doubled quotes undone."""
    return (f"CASE WHEN {expr} LIKE '\"%\"' AND length({expr}) >= 2 "
            f"THEN replace(substr({expr}, 2, length({expr}) - 2), '\"\"', '\"') ELSE {expr} END")


def bom_sql(expr: str) -> str:
    """Without one leading byte-order mark."""
    return f"CASE WHEN starts_with({expr}, chr(65279)) THEN substr({expr}, 2) ELSE {expr} END"


def strip_cr_sql(expr: str) -> str:
    """Without one trailing carriage return."""
    return f"CASE WHEN ends_with({expr}, chr(13)) THEN left({expr}, length({expr}) - 1) ELSE {expr} END"


def tokens_sql(expr: str) -> str:
    """Raw CSV tokens of a line."""
    return f"""regexp_extract_all(',' || {expr}, ',("[^"]*(?:""[^"]*)*"|[^,]*)', 1)"""


def token_sql(tokens: str, position: str) -> str:
    """Unquoted field at a 1-based position; NULL when absent or empty."""
    return f"NULLIF({unquote_sql(f'{tokens}[{position}]')}, '')"


def field_sql(name: str, data_type: str, tokens: str = "tokens") -> str:
    """A typed canonical column read from ``tokens`` at ``pos_<name>``."""
    raw = token_sql(tokens, f"pos_{name}")
    if data_type == "string":
        return f"{raw} AS {name}"
    return f"{lenient_sql(raw, SQL_TYPES[data_type])} AS {name}"
