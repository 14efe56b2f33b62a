"""Persistent views in the Spark catalog that let any session query a table by name."""

import re
from os.path import commonprefix

from skyledger.functions.sql import quoted
from skyledger.sources.table import Table, is_own


def _build_glob_pattern(paths: list[str]) -> str:
    escaped_paths = [re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path) for path in paths]
    parent_dir = commonprefix(escaped_paths).rpartition("/")[0] + "/"
    return (
        parent_dir
        + "{"
        + ",".join(path.removeprefix(parent_dir) for path in escaped_paths)
        + "}"
    )


def refresh_view(database: str, table: Table) -> None:
    """Create or replace the table's view over its active paths. Every file must contain all of the table's columns."""
    manifest = table.manifest()
    column_names = [quoted(name) for name in manifest.schema.names]
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in manifest.schema
    )
    selects = [f"SELECT {', '.join(null_exprs)} WHERE false"]
    for is_managed in (True, False):
        if paths := table.locate(
            [path for path in manifest.paths if is_own(path) == is_managed]
        ):
            selects.append(
                f"SELECT {', '.join(column_names)} FROM parquet.{quoted(_build_glob_pattern(paths))}"
            )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(table.name)} AS {' UNION ALL '.join(selects)}"
    )
