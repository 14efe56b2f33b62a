"""How JSON members map to the columns of a table whose schema only ever grows.

A column never changes its type, so files written long ago stay readable under today's schema. A
value that does not fit its member's column goes to a sibling named after the value's *form*:
``cloud`` keeps the whole numbers, ``cloud__double`` the fractions and ``cloud__string`` an "n/a".
Members that cannot be column names as they are (odd characters, a name taken apart from case) get a
checksum suffix.
"""

import re
import zlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from skyledger.functions.sql import quoted

ARRAY_PREFIX = "array_of_"


class Field(NamedTuple):
    """A flat column, its type (bigint, double, string or boolean) and its dotted JSON path."""

    name: str
    type: str
    path: str


def build_nested_schema(fields: Iterable[Field]) -> str:
    """The DDL of the nested columns that hold the fields."""
    beneath: dict[str, list[Field]] = {}
    for field in fields:
        member, _, rest = field.path.partition(".")
        beneath.setdefault(member, []).append(field._replace(path=rest))
    types = {
        member: (
            f"struct<{build_nested_schema(inner)}>" if inner[0].path else inner[0].type
        )
        for member, inner in beneath.items()
    }
    return ", ".join(
        f"{quoted(member)} {type_name}" for member, type_name in types.items()
    )


def get_json_type(data_type: DataType) -> str:
    """The form of JSON value that a column holds, such as ``double`` or ``array_of_struct``."""
    if isinstance(data_type, ArrayType):
        return ARRAY_PREFIX + get_json_type(data_type.elementType)
    if isinstance(data_type, IntegralType):
        return "bigint"
    if isinstance(data_type, FractionalType):
        return "double"
    return data_type.typeName()


def is_compatible_type(form: str, column_form: str) -> bool:
    """Whole numbers also fit doubles, and an empty list (a bare ``array_of_``) fits any list."""
    return column_form.startswith(form) or column_form == form.replace(
        "bigint", "double"
    )


def get_candidate_column_names(member: str, form: str) -> list[str]:
    """The names that a member's column of one form may have, the plainest first."""
    stems = [
        f"{re.sub('[^A-Za-z0-9]', '_', member)}__{zlib.crc32(member.encode()):08x}"
    ]
    if re.fullmatch("[A-Za-z0-9_]+", member) and "__" not in member:
        stems.insert(0, member)
    return [name for stem in stems for name in (stem, f"{stem}__{form}")]


def get_member_columns(
    member: str, columns: Sequence[StructField]
) -> list[StructField]:
    """Those of the columns that belong to a member."""
    return [
        c
        for c in columns
        if c.name in get_candidate_column_names(member, get_json_type(c.dataType))
    ]


def has_column(schema: StructType, steps: Sequence[str | None]) -> bool:
    """Whether a schema has a place for the values that member names, and None for an element, lead to."""
    found: list[DataType] = [schema]
    for step in steps:
        if step is None:
            found = [
                parent.elementType for parent in found if isinstance(parent, ArrayType)
            ]
        else:
            structs = (parent for parent in found if isinstance(parent, StructType))
            found = [
                column.dataType
                for parent in structs
                for column in get_member_columns(step, parent.fields)
            ]
        if not found:
            return False
    return True


def count_columns(data_type: DataType) -> int:
    """The members and list elements of a type, at all levels."""
    if isinstance(data_type, ArrayType):
        return 1 + count_columns(data_type.elementType)
    if isinstance(data_type, StructType):
        return sum(1 + count_columns(column.dataType) for column in data_type)
    return 0


def _find_columns_at_path(schema: StructType, path: str) -> list[tuple[str, str]]:
    """The SQL name and form of each column at a dotted path."""
    found: list[tuple[list[str], DataType]] = [([], schema)]
    for member in path.split("."):
        found = [
            ([*names, quoted(column.name)], column.dataType)
            for names, parent in found
            if isinstance(parent, StructType)
            for column in get_member_columns(member, parent.fields)
        ]
    return [(".".join(names), get_json_type(data_type)) for names, data_type in found]


def _build_field_column(schema: StructType, field: Field) -> Column:
    holders = [
        name
        for name, form in _find_columns_at_path(schema, field.path)
        if is_compatible_type(form, field.type)
    ]
    return F.expr(
        f"CAST(coalesce({', '.join(holders) or 'NULL'}) AS {field.type}) AS {quoted(field.name)}"
    )


def build_field_columns(nested: DataFrame, fields: Iterable[Field]) -> list[Column]:
    """The fields as flat columns. A value is null if it is of another type or its path is unknown."""
    schema = nested.schema
    return [_build_field_column(schema, field) for field in fields]


def array_length_at_path(nested: DataFrame, path: str) -> Column:
    """The length of the list at a path; null if there is no list."""
    lengths = [
        F.array_size(name)
        for name, form in _find_columns_at_path(nested.schema, path)
        if form.startswith(ARRAY_PREFIX)
    ]
    return F.coalesce(*lengths, F.lit(None)).cast("bigint")
