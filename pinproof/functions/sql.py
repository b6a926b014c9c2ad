"""Helpers for building Spark SQL expression strings."""


def let_sql(name: str, value: str, body: str) -> str:
    """Build a let binding: evaluate ``value`` once and expose it to ``body`` as ``name``.

    Spark would otherwise re-evaluate an expensive expression at each use in a branch or lambda.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def text_sql(text: str) -> str:
    """Quote arbitrary text as a SQL string literal, escaping special characters."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
