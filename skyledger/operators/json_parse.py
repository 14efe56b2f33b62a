"""Parse JSON strings into typed columns without coercing or losing values.

Parsing uses ``from_json``. Only members with mixed types are read as VARIANT and then split into
typed columns, which is several times more expensive per value.
"""

import re
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from skyledger.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    is_variant_type,
)
from skyledger.functions.sql import quoted
from skyledger.operators.json_census import Seen, profile_paths
from skyledger.operators.json_columns import (
    ARRAY_PREFIX,
    Field,
    get_candidate_column_names,
    get_member_columns,
    is_compatible_type,
    get_json_type,
    build_nested_schema,
)
from skyledger.operators.json_rewrite import OTHER_MEMBERS, rewrite_json

# A column with this name would shadow Spark's file metadata column.
_FILE_METADATA = "_metadata"

# In order of precedence: if a new member has several types, the first gets the unsuffixed column name.
_TYPES = {
    "struct": StructType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
# Parquet cannot store an empty struct, so an object without values gets this null placeholder member.
_PLACEHOLDER_MEMBERS = {"_empty": Seen({"boolean"})}


class _Member(NamedTuple):
    """A JSON object member, its observed types, and the existing or new columns that store its values."""

    name: str
    seen: Seen
    columns: list[StructField]


class _ReadPlan(NamedTuple):
    """A value's read type, the same type with target column names, and an optional function to split its VARIANTs."""

    as_sent: DataType
    renamed: DataType
    sort_variants: Callable[[Column], Column] | None = None


def _get_possible_json_types(node: Seen | None) -> list[str]:
    """Return the possible JSON types at a path. A path with doubles may also contain integers."""
    if node is None:
        return []
    type_names = node.kinds | ({"bigint"} if "double" in node.kinds else set())
    array_types = (
        [
            ARRAY_PREFIX + json_type
            for json_type in (*_get_possible_json_types(node.element), "")
        ]
        if "array" in type_names
        else []
    )
    return [
        *array_types,
        *(type_name for type_name in _TYPES if type_name in type_names),
    ]


def _to_spark_type(json_type: str) -> DataType:
    if json_type.startswith(ARRAY_PREFIX):
        return ArrayType(_to_spark_type(json_type.removeprefix(ARRAY_PREFIX)))
    return _TYPES[json_type or "struct"]


def _resolve_members(
    node: Seen | None, stored: StructType, reserved_names: Collection[str] = ()
) -> list[_Member]:
    """Map each non-null member of an object to existing or new columns that cover all of its JSON types."""
    non_null_members = {
        name: child
        for name, child in (node.members if node else {}).items()
        if child.kinds
    }
    available_columns = [
        column for column in stored.fields if column.name not in reserved_names
    ]
    used_names = {name.lower() for name in (*stored.names, *reserved_names)}
    members = []
    for name, child in sorted((non_null_members or _PLACEHOLDER_MEMBERS).items()):
        columns, json_types = get_member_columns(
            name, available_columns
        ), _get_possible_json_types(child)
        for json_type in json_types:
            if not any(
                is_compatible_type(json_type, get_json_type(column.dataType))
                for column in columns
            ):
                new_name = next(
                    candidate
                    for candidate in get_candidate_column_names(name, json_type)
                    if candidate.lower() not in used_names
                )
                used_names.add(new_name.lower())
                columns.append(StructField(new_name, _to_spark_type(json_type)))
        target_columns = [
            column
            for column in columns
            if any(
                is_compatible_type(json_type, get_json_type(column.dataType))
                for json_type in json_types
            )
        ]
        members.append(_Member(name, child, target_columns))
    return members


def _get_variant_member(value: Column, name: str) -> Column:
    if re.fullmatch("[A-Za-z0-9_]+", name):
        return F.variant_get(value, f"$.{name}", "variant")
    return F.try_element_at(value.try_cast("map<string, variant>"), F.lit(name))


def _from_variant(
    value: Column, node: Seen | None, stored: DataType, widen_integers: bool = True
) -> Column:
    """Convert a VARIANT to the ``stored`` type, returning null on a type mismatch."""
    if isinstance(stored, ArrayType):
        items = value.try_cast("array<variant>")
        return F.transform(
            items,
            lambda item: _from_variant(item, node and node.element, stored.elementType),
        )
    if isinstance(stored, StructType):
        columns = {}
        for member in _resolve_members(node, stored):
            columns |= _split_variant(_get_variant_member(value, member.name), member)
        return F.when(
            is_variant_type(value, "struct"),
            F.struct(*(column.alias(name) for name, column in columns.items())),
        )
    json_type = get_json_type(stored)
    accepted_types = (
        (json_type, "bigint")
        if json_type == "double" and widen_integers
        else (json_type,)
    )
    return F.when(
        is_variant_type(value, *accepted_types), value.try_cast(stored.simpleString())
    )


def _split_variant(value: Column, member: _Member) -> dict[str, Column]:
    """Split a VARIANT into the member's columns, keyed by name. Integers widen to double only if none is a bigint."""
    widen_integers = all(
        get_json_type(column.dataType) != "bigint" for column in member.columns
    )
    return {
        column.name: _from_variant(value, member.seen, column.dataType, widen_integers)
        for column in member.columns
    }


def _plan_object_read(members: Sequence[_Member]) -> _ReadPlan:
    read_schema = StructType()
    renamed_schema = StructType()
    mixed_type_members, nested_splitters = {}, {}
    for member in members:
        first_column, *sibling_columns = member.columns
        plan = (
            _ReadPlan(VariantType(), VariantType())
            if sibling_columns
            else _plan_value_read(member.seen, first_column.dataType)
        )
        read_schema.add(member.name, plan.as_sent)
        renamed_schema.add(first_column.name, plan.renamed)
        if sibling_columns:
            mixed_type_members[first_column.name] = member
        elif plan.sort_variants:
            nested_splitters[first_column.name] = plan.sort_variants

    def split_variants(parsed: Column) -> Column:
        columns = {
            name: split_nested(parsed[name])
            for name, split_nested in nested_splitters.items()
        }
        for name, member in mixed_type_members.items():
            columns |= _split_variant(parsed[name], member)
        for name, column in columns.items():
            parsed = parsed.withField(quoted(name), column)
        return parsed

    return _ReadPlan(
        read_schema,
        renamed_schema,
        split_variants if mixed_type_members or nested_splitters else None,
    )


def _plan_value_read(node: Seen | None, stored: DataType) -> _ReadPlan:
    """Build the read plan for a member whose values all fit a single column of the ``stored`` type."""
    if isinstance(stored, StructType):
        return _plan_object_read(_resolve_members(node, stored))
    if isinstance(stored, ArrayType):
        read_type, renamed_type, split_item = _plan_value_read(
            node and node.element, stored.elementType
        )
        split_items = split_item and (lambda items: F.transform(items, split_item))
        return _ReadPlan(ArrayType(read_type), ArrayType(renamed_type), split_items)
    return _ReadPlan(stored, stored)


def parse_objects(
    df: DataFrame, json_col: str, stored: StructType | None = None
) -> DataFrame:
    """Add a ``parsed`` flag and a column for every top-level member in ``json_col``, preserving nesting.

    The new columns are type-compatible with ``stored``, the target table's schema. Rows that are not
    well-formed JSON objects are kept, with ``parsed`` false and null values. No document is rejected:
    values that exceed the table's column limits go to the ``other_members`` map.
    """
    stored = stored or StructType()
    root, is_directly_readable = profile_paths(df, json_col, stored)
    if is_directly_readable:
        readable_json = F.col(json_col)
        base_columns = [*df.columns, "parsed"]
    else:
        readable_json = F.col("_rewritten.text")
        base_columns = [*df.columns, "parsed", F.col(f"_rewritten.{OTHER_MEMBERS}")]
    reserved_names = [*df.columns, "parsed", OTHER_MEMBERS, _FILE_METADATA]
    normalized_df = (
        df
        if is_directly_readable
        else df.withColumn("_rewritten", rewrite_json(json_col, root))
    )
    validated_df = normalized_df.withColumn("parsed", is_json_object(readable_json))
    if not root.members:
        return validated_df.select(*base_columns)
    read_schema, renamed_schema, split_variants = _plan_object_read(
        _resolve_members(root, stored, reserved_names)
    )
    valid_json = F.when(F.col("parsed"), readable_json)
    parsed_df = validated_df.withColumn(
        "_object",
        F.from_json(valid_json, read_schema, STRICT_JSON_OPTIONS).cast(renamed_schema),
    )
    if split_variants:
        parsed_df = parsed_df.withColumn("_object", split_variants(F.col("_object")))
    return parsed_df.select(*base_columns, "_object.*")


def extract_fields(
    df: DataFrame,
    json_col: str,
    fields: Sequence[Field],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Select ``passthrough_columns`` and the given fields of ``json_col``, in one pass and without a shuffle.

    A missing or mistyped value becomes null without affecting the other fields. ``from_json`` handles
    this for numbers but would coerce any value to a string, so string fields are read as VARIANT.
    """
    schema = build_nested_schema(
        field._replace(type="variant") if field.type == "string" else field
        for field in fields
    )

    def flatten_field(field: Field) -> Column:
        value = F.col(f"_object.{field.path}")
        return (
            _from_variant(value, None, StringType())
            if field.type == "string"
            else value
        ).alias(field.name)

    parsed = F.from_json(
        F.when(is_json_object(json_col), F.col(json_col)), schema, STRICT_JSON_OPTIONS
    )
    return df.withColumn("_object", parsed).select(
        *passthrough_columns, *map(flatten_field, fields)
    )
