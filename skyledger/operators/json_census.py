"""Profile the paths and value types in a column of JSON documents.

Spark's schema inference neither counts paths nor reports mixed types. Instead, Spark masks the documents' values and
Python decodes each distinct shape once per Arrow batch. Each batch is aggregated to one row per path before any shuffle.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.json_text import decode_object, mask_json_values
from skyledger.operators.json_columns import count_columns, has_column
from skyledger.session import checkpoint_eagerly

# Anything nested deeper than this is stored in a table as a single JSON string.
MAX_COLUMN_DEPTH = 12
# An object with more members than this is assumed to use data as keys, so its members get no new columns.
MAX_MEMBERS = 200
# Column budget per table. A write may add paths up to a quarter of the remaining budget. Some need several columns.
MOST_COLUMNS = 2000

_TYPE_NAMES = {
    dict: "struct",
    list: "array",
    float: "double",
    int: "bigint",
    bool: "boolean",
    str: "string",
}
_STRING_LIST_TYPE = pa.list_(pa.string())
_PATH_COUNT_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "steps": _STRING_LIST_TYPE,
        "kinds": _STRING_LIST_TYPE,
        "texts": pa.int64(),
        "votes": pa.int64(),
        "stored": pa.bool_(),
    }
)


def sanitize_name(name: str | None) -> str | None:
    """Replace lone surrogates in a name, which JSON can represent but UTF-8 cannot."""
    return name and name.encode(errors="replace").decode()


def _extract_structure(document: dict, levels: int | None) -> frozenset[tuple]:
    """Return the path steps, width flag, member names and child types of each object and array.

    A step is a member name, or None for an array element. The flag is true if no object on the path
    exceeds ``MAX_MEMBERS``.
    """
    containers, stack = set(), [((), True, document)]
    while stack:
        steps, within_member_limit, value = stack.pop()
        names, children = (
            (tuple(value), value.values()) if type(value) is dict else ((), value)
        )
        types, within_member_limit = (
            tuple(map(type, children)),
            within_member_limit and len(names) <= MAX_MEMBERS,
        )
        containers.add(
            (steps, within_member_limit, names, types if names else frozenset(types))
        )
        if (levels is None or len(steps) + 1 < levels) and (
            dict in types or list in types
        ):
            entries = zip(names or repeat(None), children, types)
            stack += [
                ((*steps, sanitize_name(name)), within_member_limit, child)
                for name, child, child_type in entries
                if child_type in (dict, list)
            ]
    return frozenset(containers)


def _iter_paths(
    structure: frozenset[tuple], has_duplicate_keys: bool, levels: int | None
) -> Iterator[tuple[tuple, str | None, bool]]:
    """Yield each value's path steps, type and width flag. Yield the root only if Spark cannot read the JSON as is."""
    if has_duplicate_keys:
        yield (), "struct", True
    for steps, within_member_limit, names, types in structure:
        for name, value_type in zip(names or repeat(None), types):
            if value_type in (dict, list) and len(steps) + 1 == levels:
                value_type = str
                yield (), "struct", True
            yield (*steps, sanitize_name(name)), _TYPE_NAMES.get(
                value_type
            ), within_member_limit


def _count_paths(
    batches: Iterator[pa.RecordBatch], levels: int | None, stored: StructType
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        structure_counts = Counter()
        for (group, shape), count in Counter(
            zip(batch["group"].to_pylist(), batch["shape"].to_pylist())
        ).items():
            if decoded := decode_object(shape, levels):
                structure_counts[
                    group,
                    _extract_structure(decoded.members, levels),
                    decoded.repeats_a_name,
                ] += count
        types_by_path, document_counts, eligible_counts = (
            defaultdict(set),
            Counter(),
            Counter(),
        )
        for (group, *structure), count in structure_counts.items():
            paths = list(_iter_paths(*structure, levels))
            for steps, type_name, _ in paths:
                types_by_path[group, steps].add(type_name)
            document_counts.update(
                {(group, steps): count for steps, type_name, _ in paths if type_name}
            )
            eligible_counts.update(
                {
                    (group, steps): count
                    for steps, type_name, within_member_limit in paths
                    if type_name and within_member_limit
                }
            )
        rows = (
            (
                group,
                steps,
                sorted(type_names - {None}),
                document_counts[group, steps],
                eligible_counts[group, steps],
                has_column(stored, steps),
            )
            for (group, steps), type_names in types_by_path.items()
        )
        yield pa.RecordBatch.from_pylist(
            [dict(zip(_PATH_COUNT_SCHEMA.names, row)) for row in rows],
            _PATH_COUNT_SCHEMA,
        )


def _compute_path_counts(
    df: DataFrame,
    text: str,
    levels: int | None,
    stored: StructType,
    by: str | None = None,
) -> DataFrame:
    """Return one row per batch, ``group`` and path (``steps``), with its types (``kinds``) and whether it is ``stored``.

    ``texts`` counts the documents with a value at the path, and ``votes`` those in which it is eligible for a column.
    If ``levels`` is None, path depth is unlimited.
    """
    shapes_df = df.select(by or F.lit(""), mask_json_values(text)).toDF(
        "group", "shape"
    )
    return shapes_df.mapInArrow(
        partial(_count_paths, levels=levels, stored=stored),
        from_arrow_schema(_PATH_COUNT_SCHEMA),
    )


def _collect_distinct_types() -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set("kinds"))))


def _format_path(steps: Column) -> Column:
    segments = F.transform(steps, lambda step: F.concat(F.lit("."), step))
    return F.substr(F.array_join(segments, "", null_replacement="[]"), F.lit(2))


def describe_paths(df: DataFrame, text: str, by: str | None = None) -> DataFrame:
    """Infer a merged schema for all well-formed objects in ``text``, optionally grouped by the string column ``by``.

    Returns ``path`` (dot-separated names, with ``[]`` for array elements), ``data_type`` and
    ``texts``, the number of rows with a value at the path. Mixed integers and floats widen to
    ``double``. Any other mix, or an all-null path, becomes ``string`` and its descendants are omitted.
    """
    types = _collect_distinct_types()
    data_type = F.when(F.size(types) == 1, types[0]).when(
        types == F.lit(["bigint", "double"]), "double"
    )
    paths_df = checkpoint_eagerly(
        _compute_path_counts(df, text, None, StructType(), by)
        .where(F.size("steps") > 0)
        .groupBy("group", _format_path(F.col("steps")).alias("path"))
        .agg(
            data_type.otherwise("string").alias("data_type"),
            F.sum("texts").alias("texts"),
            F.min("steps").alias("steps"),
            (
                F.arrays_overlap(types, F.lit(["array", "struct"]))
                & (F.size(types) > 1)
            ).alias("hides"),
        )
    )
    conflicts_df = paths_df.where("hides")
    conflict_depths = conflicts_df.agg(F.collect_set(F.size("steps"))).scalar()
    descendants_df = (
        paths_df.withColumn("depths", conflict_depths)
        .withColumn("depth", F.explode("depths"))
        .where(F.col("depth") < F.size("steps"))
        .withColumn("above", _format_path(F.slice("steps", 1, F.col("depth"))))
        .join(
            conflicts_df.select("group", F.col("path").alias("above")),
            ["group", "above"],
            "left_semi",
        )
    )
    pruned_df = paths_df.join(descendants_df, ["group", "path"], "left_anti").drop(
        "steps", "hides"
    )
    return pruned_df.withColumnRenamed("group", by) if by else pruned_df.drop("group")


@dataclass
class Seen:
    """A schema tree node that holds the value types observed at a path and its child nodes."""

    kinds: set[str] = field(default_factory=set)
    members: dict[str, "Seen"] = field(default_factory=dict)
    element: "Seen | None" = None

    def at(self, steps: Sequence[str | None]) -> "Seen":
        """Return the node at the given path, creating any missing nodes."""
        node = self
        for step in steps:
            if step is None:
                node.element = node.element or Seen()
                node = node.element
            else:
                node = node.members.setdefault(step, Seen())
        return node


class PathProfile(NamedTuple):
    """The paths selected as columns, and whether Spark can read every value into them without rewriting the JSON."""

    root: Seen
    regular: bool


def profile_paths(df: DataFrame, text: str, stored: StructType) -> PathProfile:
    """Select the paths in ``text`` to store as columns: existing ones, then the most frequent within the budget.

    Ranking runs in Spark, so the number of paths collected to the driver is bounded by the column limit.
    """
    num_columns = count_columns(stored)
    max_new_paths = max(MOST_COLUMNS - num_columns, 0) // 4
    ranked_paths = (
        _compute_path_counts(df, text, MAX_COLUMN_DEPTH, stored)
        .where(F.col("texts") > 0)
        .groupBy("steps", "stored")
        .agg(_collect_distinct_types().alias("kinds"), F.sum("votes").alias("votes"))
        .orderBy(F.desc("stored"), F.desc("votes"), F.size("steps"), "steps")
        .take(num_columns + max_new_paths + 1)
    )
    existing_paths = [path for path in ranked_paths if path.stored and path.steps]
    selected_paths = (
        existing_paths
        + [path for path in ranked_paths if path.votes and not path.stored][
            :max_new_paths
        ]
    )
    root = Seen({"struct"})
    for path in selected_paths:
        root.at(path.steps).kinds.update(path.kinds)
    return PathProfile(root, regular=len(selected_paths) == len(ranked_paths))
