"""Quoting helpers for validation rules and field paths, which are configured as SQL strings."""

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping quotes and preventing variable substitution."""
    return "'" + text.translate(_ESCAPES) + "'"
