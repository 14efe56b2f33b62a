"""Rewrite the rare JSON documents that Spark cannot parse directly into columns, without losing values.

For duplicate keys, the last value is kept. Values nested too deeply become JSON strings. Values at paths without
a column move to a map from JSON Pointer to serialized value.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.functions.json_text import decode_object, stringify_deep_json
from skyledger.operators.json_census import MAX_COLUMN_DEPTH, Seen, sanitize_name

OTHER_MEMBERS = "other_members"

_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.string(), OTHER_MEMBERS: pa.map_(pa.string(), pa.string())}
)


def _extract_unmapped_values(
    container: dict | list, node: Seen, pointer: str = ""
) -> Iterator[tuple[str, str]]:
    """Yield the values that have no column and null them in place. Recursion is bounded by the schema depth."""
    is_array = isinstance(container, list)
    for key, value in list(enumerate(container) if is_array else container.items()):
        name = sanitize_name(str(key))
        child = node.element if is_array else node.members.get(name)
        child_pointer = f"{pointer}/{name.replace('~', '~0').replace('/', '~1')}"
        if child is None and value is not None:
            container[key] = None
            yield child_pointer, json.dumps(value)
        elif isinstance(value, dict | list):
            yield from _extract_unmapped_values(value, child, child_pointer)


def _rewrite_document(
    text: str | None, schema_tree: Seen
) -> tuple[str | None, dict[str, str] | None]:
    try:
        depth_limited_json = stringify_deep_json(text or "", MAX_COLUMN_DEPTH)
    except ValueError:
        return None, None
    decoded = decode_object(depth_limited_json)
    if decoded is None:
        return None, None
    unmapped = dict(_extract_unmapped_values(decoded.members, schema_tree))
    return (
        json.dumps(decoded.members)
        if unmapped or decoded.repeats_a_name
        else depth_limited_json
    ), unmapped or None


def rewrite_json(json_col: str, schema_tree: Seen) -> Column:
    """Return a struct of ``text`` (the JSON rewritten to fit the schema, or null if not an object) and ``other_members``."""

    @F.arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                _rewrite_document(document, schema_tree)
                for document in documents.to_pylist()
            ],
            _REWRITE_RESULT_TYPE,
        )

    return rewrite(json_col)
