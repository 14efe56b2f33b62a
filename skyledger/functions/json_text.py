"""Strict JSON parsing for cases where the Spark and Python parsers are lenient."""

import json
import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Random key that cannot collide with keys in the input.
_SENTINEL = f"seal_{uuid.uuid4().hex}"

# Reader options that disable Spark's JSON extensions, including its reserved corrupt-record field name.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"no_{_SENTINEL}",
}

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_BIGINT_LENGTH_PATTERN = re.compile("[0-9]{19}")
_LEVELS_PER_CHUNK = 100

# A quote after a word character always closes a string, unless the JSON is already malformed at that point.
_NAME_SEPARATOR_PATTERN = r':(?<=\w":) ?'
# Placeholders for unescaped string prefixes, fractional numbers and small integers.
_VALUE_PLACEHOLDERS = {
    r'"[^"\\\x00-\x1f]*+': '"',
    r"-?(?:0|[1-9]\d*+)\.\d++": "0.0",
    r"-?(?:0|[1-9]\d{0,17}+)(?!\d)": "0",
}

# Type names that schema_of_variant reports for each data type.
_VARIANT_TYPES = {
    "struct": "OBJECT",
    "double": "DECIMAL|DOUBLE",
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "string": "STRING",
}


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Returns false for null.

    Spark stops parsing at an object's closing brace and ignores trailing content. To detect it, the text is wrapped
    in an array followed by a sentinel, and is valid only if the sentinel parses as the second and last element.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":true}}]'))
    items = F.from_json(
        wrapped, f"array<struct<{_SENTINEL}: boolean>>", STRICT_JSON_OPTIONS
    )
    return items.eqNullSafe(
        F.array(*(F.struct(F.lit(flag).alias(_SENTINEL)) for flag in (None, True)))
    )


def mask_json_values(text: Column | str) -> Column:
    """Replace simple field values with placeholders, making most responses from one service identical.

    Keys and value types are preserved, and the result is well-formed if and only if the input is.
    """
    for pattern, placeholder in _VALUE_PLACEHOLDERS.items():
        text = F.regexp_replace(
            text, _NAME_SEPARATOR_PATTERN + pattern, f":{placeholder}"
        )
    return text


def is_variant_type(value: Column, *type_names: str) -> Column:
    """Check whether a VARIANT has one of the given types. ``1.0`` is a double and ``"1"`` is a string."""
    return F.schema_of_variant(value).rlike(
        f"^({'|'.join(_VARIANT_TYPES[type_name] for type_name in type_names)})"
    )


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse_bigint_or_double(digits: str) -> int | float:
    return (
        int(digits)
        if len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
        else float(digits)
    )


def _replace_nested_json(
    text: str, levels: int, replace_chunk: Callable[[str, str], str]
) -> str:
    """Split JSON into chunks that are ``levels`` deep and replace all but the root chunk, innermost first.

    ``replace_chunk`` receives each chunk and, for direct children of the root chunk, its full original text.
    """
    fragment_stack = [[]]
    starts = []
    depth = 0
    cursor = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        if token[0] in "[{":
            if depth > 0 and depth % levels == 0:
                fragment_stack[-1].append(text[cursor : token.start()])
                fragment_stack.append([])
                starts.append(cursor := token.start())
            depth += 1
        elif token[0] in "]}":
            depth -= 1
            if depth > 0 and depth % levels == 0:
                chunk = "".join([*fragment_stack.pop(), text[cursor : token.end()]])
                start, cursor = starts.pop(), token.end()
                fragment_stack[-1].append(
                    replace_chunk(chunk, "" if starts else text[start:cursor])
                )
    if starts:
        raise ValueError("a bracket is never closed")
    return "".join([*fragment_stack[0], text[cursor:]])


def stringify_deep_json(text: str, levels: int) -> str:
    """Replace objects and arrays nested deeper than ``levels`` with strings containing their original JSON.

    They are validated a few levels at a time to avoid a stack overflow. Raises ValueError if one is malformed.
    """

    def stringify_chunk(chunk: str, original_text: str) -> str:
        json.loads(chunk, parse_constant=_reject_constant)
        return json.dumps(original_text)

    return _replace_nested_json(text, levels, stringify_chunk)


class DecodedObject(NamedTuple):
    """A decoded JSON object and whether it contained duplicate keys. The last value of a duplicate key is kept."""

    members: dict
    repeats_a_name: bool


def decode_object(
    text: str | None, levels: int | None = _LEVELS_PER_CHUNK
) -> DecodedObject | None:
    """Decode exactly one well-formed JSON object, or return None. Intended for executor-side code.

    Input that exceeds Python's recursion limit is first passed through ``stringify_deep_json`` at depth ``levels``.
    If ``levels`` is None, it is fully decoded in chunks instead.
    """
    duplicate_flags, decoded_chunks = [], []

    def build_object(pairs: list[tuple]) -> dict | list:
        if decoded_chunks and pairs and pairs[0][0] == _SENTINEL:
            return decoded_chunks[pairs[0][1]]
        members = dict(pairs)
        duplicate_flags.append(len(members) < len(pairs))
        return members

    def decode(source: str):
        parse_int = (
            _parse_bigint_or_double if _BIGINT_LENGTH_PATTERN.search(source) else None
        )
        return json.loads(
            source,
            object_pairs_hook=build_object,
            parse_int=parse_int,
            parse_constant=_reject_constant,
        )

    def store_chunk(chunk: str, _: str) -> str:
        decoded_chunks.append(decode(chunk))
        return json.dumps({_SENTINEL: len(decoded_chunks) - 1})

    try:
        try:
            value = decode(text or "")
        except RecursionError:
            value = decode(
                stringify_deep_json(text, levels)
                if levels
                else _replace_nested_json(text, _LEVELS_PER_CHUNK, store_chunk)
            )
    except ValueError:
        return None
    return (
        DecodedObject(value, any(duplicate_flags)) if isinstance(value, dict) else None
    )
