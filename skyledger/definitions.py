"""Reference SQL definitions of the queries, in the DuckDB dialect.

The files live in the ``sql`` directory next to each package's queries and are written for clarity, not
scale. They read the input tables as views and can include another definition with ``${name}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition and recursively expand its includes."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: "\n" + load_sql_definition(match[1]), sql
    )
