"""Tests for JSON schema inference, strict parsing and schema evolution."""

import json
import random

import pytest

from skyledger.functions.json_text import (
    decode_object,
    stringify_deep_json,
    mask_json_values,
)
from skyledger.operators import json_census
from skyledger.operators.json_columns import (
    Field,
    count_columns,
    build_field_columns,
    array_length_at_path,
)
from skyledger.operators.json_parse import extract_fields
from skyledger.plans.bronze import ingest_payloads
from skyledger.plans.warehouse import Warehouse
from skyledger.reports.profiles import payload_schema, schema_drift
from skyledger.sources.inputs import read_payload_files
from skyledger.sources.upkeep import compact, count_files
from skyledger.streaming.jobs import LiveWarehouse
from skyledger.streaming.replay import run_available_now, watch_folder
from skyledger.weather import PAYLOAD_SCHEMA
from tests.builders import at, make_df, make_raw_payloads_df
from tests.compare import collect_dicts, values

FIELDS = [
    Field("whole", "bigint", "a.whole"),
    Field("number", "double", "a.number"),
    Field("text", "string", "a.b.text"),
]
EDGE_CASE_NUMBERS = [7, -0, 7.0, 7.5, 1e300, 2**63 - 1, 2**63]
EDGE_CASE_VALUES = [
    *EDGE_CASE_NUMBERS,
    "7",
    "",
    "NaN",
    "ä\n",
    True,
    None,
    [],
    [1],
    {},
    {"text": "x"},
    [{}],
]

# Synthetic pathological payloads. Each also contains ordinary values.
VALID_JSON_FRAGMENT = '"current": {"temp_c": 2.5, "last_updated_epoch": 5}'
WIDE_OBJECT = {f"k/{i}": i for i in range(10_001)}
PATHOLOGICAL_PAYLOADS = [
    f"{{{VALID_JSON_FRAGMENT}, {json.dumps(WIDE_OBJECT)[1:]}",
    *(
        f"{{{VALID_JSON_FRAGMENT}, " + '"a": {' * depth + '"b": 1' + "}" * (depth + 1)
        for depth in (500, 1200)
    ),
    f'{{{VALID_JSON_FRAGMENT}, "l": {"[" * 50_000}{"]" * 50_000}}}',
    '{"current": {"temp_c": 2.5, "last_updated_epoch": 5, "uv": 1, "uv": 2}}',
]


def _get_expected_value(document, field: Field):
    """Return a field's expected value from a decoded document, or None if it is missing or does not fit the type."""
    for name in field.path.split("."):
        document = document.get(name) if isinstance(document, dict) else None
    if field.type == "double":
        return float(document) if type(document) in (int, float) else None
    if field.type == "bigint":
        return document if type(document) is int and document < 2**63 else None
    return document if isinstance(document, str) else None


def _make_edge_case_documents() -> list[dict]:
    rng = random.Random(2)
    documents = [
        {"a": {"whole": v, "number": v, "b": {"text": v}}} for v in EDGE_CASE_VALUES
    ]
    documents += [
        {"a": {"b": v, "whole": 1, "number": 2.5}} for v in EDGE_CASE_VALUES
    ] + [{"a": v} for v in EDGE_CASE_VALUES]
    for _ in range(200):
        members = [
            (name, rng.choice(EDGE_CASE_VALUES))
            for name in ("whole", "number", "b", "Whole", "other")
        ]
        documents.append({"a": dict(rng.sample(members, 4))})
    return documents


def _get_value_types(value):
    if isinstance(value, dict):
        return {name: _get_value_types(member) for name, member in value.items()}
    return (
        list(map(_get_value_types, value)) if isinstance(value, list) else type(value)
    )


def test_payloads_differing_only_in_values_are_identical_after_masking(spark):
    texts = [
        '{"a": {"n": -12, "x": 3.25, "s": "Alba"}}',
        '{"a": {"n": 0, "x": -0.5, "s": "Brïg: 7"}}',
    ]
    assert (
        values(make_raw_payloads_df(spark, *texts), mask_json_values("json_str"))
        == ['{"a": {"n":0, "x":0.0, "s":""}}'] * 2
    )


def test_masking_preserves_keys_types_and_parse_errors(spark):
    def get_structure(text: str):
        decoded = decode_object(text)
        return decoded and (_get_value_types(decoded.members), decoded.repeats_a_name)

    # Synthetic payloads with JSON-like syntax inside strings, plus deliberately corrupted copies.
    tricky_document = {
        "a": 'b": 1.5, "c": "',
        'd":': [":", ": 1", "x"],
        "e\\": 10**18,
        "f": -(10**19),
        "g": 1.5e-9,
    }
    texts = [
        json.dumps(document)
        for document in [tricky_document] * 50 + _make_edge_case_documents()
    ] + ['{"a": 1, "a": 2}']
    rng = random.Random(0)
    for text in texts * 40:
        offset = rng.randrange(len(text))
        texts.append(
            text[:offset]
            + rng.choice(["", *'":\\ 0.-e\n\t,{]a'])
            + text[offset + rng.randrange(2) :]
        )
    masked_pairs = values(
        make_raw_payloads_df(spark, *texts), "json_str", mask_json_values("json_str")
    )
    assert [
        text
        for text, masked in masked_pairs
        if get_structure(text) != get_structure(masked)
    ] == []
    assert 0.1 < sum(get_structure(text) is None for text in texts) / len(texts) < 0.9


def test_type_mismatch_yields_null_without_affecting_other_fields(spark):
    documents = _make_edge_case_documents()
    flattened_df = extract_fields(
        make_raw_payloads_df(spark, *map(json.dumps, documents)),
        "json_str",
        FIELDS,
        ["payload_id"],
    )
    assert values(flattened_df, "*") == [
        (i, *(_get_expected_value(d, field) for field in FIELDS))
        for i, d in enumerate(documents)
    ]


def test_malformed_json_yields_no_partial_results(spark):
    # Synthetic, deliberately malformed payloads.
    malformed = [
        '{"a": {"whole": 1, "number": 2',
        '{"a": {"whole": 1}} and more',
        '[{"a": {"whole": 1}}]',
        None,
    ]
    payloads_df = make_raw_payloads_df(spark, *malformed)
    assert set(values(extract_fields(payloads_df, "json_str", FIELDS), "*")) == {
        (None, None, None)
    }


def test_bronze_preserves_value_types_regardless_of_initial_schema(spark, warehouse):
    initial_document = {"a": {"whole": 1, "number": "n/a", "b": 3}}
    later_documents = _make_edge_case_documents()
    ingest_payloads(
        warehouse.bronze,
        make_raw_payloads_df(spark, json.dumps(initial_document), batch=1),
    )
    ingest_payloads(
        warehouse.bronze,
        make_raw_payloads_df(spark, *map(json.dumps, later_documents), batch=2),
    )
    bronze_df = warehouse.bronze.read()
    actual = values(
        bronze_df, "batch_id", "payload_id", *build_field_columns(bronze_df, FIELDS)
    )
    assert [row[2:] for row in actual] == [
        tuple(_get_expected_value(d, field) for field in FIELDS)
        for d in (initial_document, *later_documents)
    ]


def test_schema_evolution_adds_fields_and_preserves_existing_values(spark, warehouse):
    batches = [
        '{"current": {"uv": 1, "cloud": 40}, "alerts": []}',
        '{"current": {"uv": 1.5, "cloud": 40.5, "air": {"o3": 2}},'
        ' "alerts": [{"level": 1}, {"note": "x"}], "tags": ["a"]}',
        '{"current": {"cloud": "n/a", "air": {"o3": 2.5}}, "alerts": [7, {"level": 2}], "tags": []}',
    ]
    for batch, text in enumerate(batches):
        ingest_payloads(
            warehouse.bronze, make_raw_payloads_df(spark, text, batch=batch)
        )
    bronze_df = warehouse.bronze.read()
    fields = [
        Field(path, "double", f"current.{path}") for path in ("uv", "cloud", "air.o3")
    ]
    extra_columns = [
        "alerts.level",
        array_length_at_path(bronze_df, "alerts"),
        "tags",
        "current.cloud__string",
    ]
    assert values(
        bronze_df, "batch_id", *build_field_columns(bronze_df, fields), *extra_columns
    ) == [
        ("b0", 1.0, 40.0, None, [], 0, None, None),
        ("b1", 1.5, 40.5, 2.0, [1, None], 2, ["a"], None),
        ("b2", None, None, 2.5, [None, 2], 2, [], "n/a"),
    ]


def test_fields_with_invalid_or_reserved_column_names_are_stored(spark, warehouse):
    names = [
        "temp",
        "Temp",
        "batch_id",
        "RAW_JSON",
        "a.b",
        "it's `odd` ${x}",
        "",
        "temp__double",
    ]
    names += ["_metadata", "_corrupt_record", "_object", "__part"]
    document = {name: i for i, name in enumerate(names, 100)}
    mixed_type_payloads = [
        json.dumps(document | {"inner": inner}) for inner in (document, "text")
    ]
    ingest_payloads(warehouse.bronze, make_raw_payloads_df(spark, *mixed_type_payloads))
    (row,) = collect_dicts(warehouse.bronze.read().filter("payload_id = 0"))
    assert row["batch_id"] == "b1"
    for record in (row, row["inner"]):
        assert sorted(
            v for v in record.values() if type(v) is int and v >= 100
        ) == sorted(document.values())


def test_ingestion_retains_malformed_payloads_and_is_idempotent(spark, warehouse):
    # Synthetic payloads, some deliberately malformed.
    payloads_df = make_raw_payloads_df(spark, "{oops", None, "{}", "{}")
    for _ in range(2):
        ingest_payloads(warehouse.bronze, payloads_df)
    assert values(
        warehouse.bronze.read(), "payload_id", "raw_json", "parsed", "location.name"
    ) == [
        (0, "{oops", False, None),
        (1, None, False, None),
        (2, "{}", True, None),
        (3, "{}", True, None),
    ]


def test_empty_input_writes_nothing(spark, warehouse, tmp_path):
    ingest_payloads(warehouse.bronze, make_raw_payloads_df(spark))
    assert not list(tmp_path.iterdir())


def test_ingests_payloads_from_json_files(spark, warehouse, tmp_path):
    (tmp_path / "landed").mkdir()
    for name in ("Alba", "Brig"):
        (tmp_path / "landed" / f"{name}.json").write_text(
            json.dumps({"location": {"name": name}}, indent=2)
        )
    ingest_payloads(
        warehouse.bronze, read_payload_files(spark, str(tmp_path / "landed"), "b7")
    )
    assert values(warehouse.bronze.read(), "location.name", "batch_id") == [
        ("Alba", "b7"),
        ("Brig", "b7"),
    ]


def test_infers_merged_schema_across_payloads(spark):
    payloads_df = make_raw_payloads_df(
        spark,
        '{"n": 1, "x": 1, "big": 1, "mix": {"hidden": 1}, "l": [{"k": 1}, {"k": 2}], "none": null, "N": true}',
        '{"n": 2, "x": 1.0, "big": 9223372036854775808, "mix": 3, "l": [], "odd": [1, "a", {"hidden": 1}], "e": {}}',
        '{"n": 0, "n": 3, "l": [null], "deep": [[1e2]]}',
        '{"cut": 1',
    )
    assert values(payload_schema(payloads_df), "*") == [
        ("N", "boolean", 1),
        ("big", "double", 2),
        ("deep", "array", 1),
        ("deep[]", "array", 1),
        ("deep[][]", "double", 1),
        ("e", "struct", 1),
        ("l", "array", 3),
        ("l[]", "struct", 1),
        ("l[].k", "bigint", 1),
        ("mix", "string", 2),
        ("n", "bigint", 3),
        ("none", "string", 0),
        ("odd", "array", 1),
        ("odd[]", "string", 1),
        ("x", "double", 2),
    ]


def test_schema_drift_compares_each_batch_with_previous_parseable_batch(spark):
    payloads_df = make_raw_payloads_df(spark, '{"a": 1, "s": {"x": 1}}', batch=1)
    later_batches = [
        make_raw_payloads_df(spark, text, batch=n)
        for n, text in enumerate(["<html>", '{"a": 1.5}', "{}", '{"b": []}'], 2)
    ]
    for batch_df in later_batches:
        payloads_df = batch_df.union(payloads_df)
    assert values(schema_drift(payloads_df), "*") == [
        ("b3", "a", "retyped", "bigint", "double"),
        ("b3", "s", "removed", "struct", None),
        ("b3", "s.x", "removed", "bigint", None),
        ("b4", "a", "removed", "double", None),
        ("b5", "b", "added", None, "array"),
    ]


@pytest.mark.parametrize("arrival", ["together", "apart", "streamed"])
def test_pathological_payloads_do_not_fail_ingestion_or_affect_other_rows(
    spark, warehouse, tmp_path, arrival
):
    payloads_df = make_raw_payloads_df(
        spark, *PATHOLOGICAL_PAYLOADS, '{"current": "n/a"}', '{"fresh": {"x": 7}}'
    )
    if arrival == "streamed":
        payloads_df.write.parquet(f"{tmp_path}/landed")
        run_available_now(
            LiveWarehouse(warehouse).ingest_payloads(
                watch_folder(spark, f"{tmp_path}/landed", PAYLOAD_SCHEMA)
            )
        )
    else:
        for predicate in (
            ["true"]
            if arrival == "together"
            else ["payload_id = 4", "payload_id < 4", "payload_id > 4"]
        ):
            ingest_payloads(warehouse.bronze, payloads_df.filter(predicate))

    bronze_df = warehouse.bronze.read()
    fields = [
        Field(path, "double", path)
        for path in ("current.temp_c", "current.uv", "fresh.x")
    ]
    assert values(
        bronze_df,
        "payload_id",
        "parsed",
        "current.last_updated_epoch",
        *build_field_columns(bronze_df, fields),
    ) == [
        *((payload_id, True, 5, 2.5, None, None) for payload_id in range(4)),
        (4, True, 5, 2.5, 2.0, None),
        (5, True, None, None, None, None),
        (6, True, None, None, None, 7.0),
    ]
    overflow_fields = dict(values(bronze_df, "explode(other_members)"))
    assert overflow_fields == {f"/k~1{i}": str(i) for i in WIDE_OBJECT.values()}
    (nested_json,) = values(
        bronze_df.filter("payload_id = 2"), ".".join("a" * json_census.MAX_COLUMN_DEPTH)
    )
    assert (
        PATHOLOGICAL_PAYLOADS[2].endswith(
            nested_json + "}" * json_census.MAX_COLUMN_DEPTH
        )
        and '"b": 1' in nested_json
    )


def test_dynamic_keys_do_not_exceed_column_limit_or_displace_common_fields(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(json_census, "MOST_COLUMNS", 70)
    for batch in (1, 2):
        texts = [
            json.dumps(
                {"ids": {f"id{batch}x{payload_id}": [payload_id]}, f"zone{batch}": 1}
            )
            for payload_id in range(100)
        ]
        ingest_payloads(
            warehouse.bronze, make_raw_payloads_df(spark, *texts, batch=batch)
        )
    assert count_columns(warehouse.bronze.schema()) <= 70
    for row in collect_dicts(warehouse.bronze.read()):
        batch, payload_id = row["batch_id"][1], row["payload_id"]
        name = f"id{batch}x{payload_id}"
        overflow_fields = dict(row["other_members"] or [])
        assert row[f"zone{batch}"] == 1
        allowed_overflow = (
            {f"/ids/{name}": f"[{payload_id}]"},
            {f"/ids/{name}/0": str(payload_id)},
        )
        assert (
            row["ids"].get(name) == [payload_id] or overflow_fields in allowed_overflow
        )


def test_schema_includes_all_paths_of_deeply_nested_objects(spark):
    paths = values(
        payload_schema(make_raw_payloads_df(spark, PATHOLOGICAL_PAYLOADS[2])),
        "path",
        "data_type",
    )
    assert len(paths) == 1204
    assert ("a." * 1200 + "b", "bigint") in paths


def test_schema_includes_all_paths_of_deeply_nested_arrays(spark):
    text = '{"a": [' * 800 + '{"b": 1}' + "]}" * 800
    paths = dict(
        values(payload_schema(make_raw_payloads_df(spark, text)), "path", "data_type")
    )
    assert len(paths) == 1601
    assert paths["a[]." * 800 + "b"] == "bigint" and "string" not in paths.values()


def test_fully_decodes_json_nested_beyond_recursion_limit():
    text = (
        '{"e": {}, "a": [0, ' * 25_000
        + '{"b": 1, "b": 9223372036854775808}'
        + "]}" * 25_000
    )
    value, has_duplicate_keys = decode_object(text, None)
    for _ in range(25_000):
        assert value["e"] == {}
        _, value = value["a"]
    assert has_duplicate_keys and type(value["b"]) is float
    # Synthetic, deliberately malformed JSON.
    assert decode_object(text.replace('"b": 1', '"b": NaN'), None) is None


def test_stringify_deep_json_preserves_and_validates_nested_content():
    assert json.loads(stringify_deep_json('{"a": [[ {"b": [["]\\""]]} ], 1]}', 2)) == {
        "a": ['[ {"b": [["]\\""]]} ]', 1]
    }
    # Synthetic, deliberately malformed JSON.
    for malformed in (
        "[[[[[[1,]]]]]]",
        "[[[[[[NaN]]]]]]",
        "[[[[[[1}]]]]]",
        "[[[[[[1]]",
    ):
        with pytest.raises(ValueError):
            stringify_deep_json(malformed, 2)


def test_payload_redelivered_on_later_day_is_deduplicated(spark, warehouse):
    for hours in (0, 72):
        payloads_df = make_df(spark, PAYLOAD_SCHEMA, (1, "b1", at(hours), "{}"))
        ingest_payloads(Warehouse(spark, warehouse.root).bronze, payloads_df)
    assert values(warehouse.bronze.read(), "ingestion_timestamp") == [at(0)]


def test_compaction_handles_name_collision_with_spark_metadata_column(spark, warehouse):
    payloads_df = make_raw_payloads_df(spark, *['{"_metadata": {"x": 1}}'] * 2)
    for payload_id in (0, 1):
        ingest_payloads(
            warehouse.bronze, payloads_df.filter(f"payload_id = {payload_id}")
        )
    compact(warehouse.bronze)
    assert (
        count_files(warehouse.bronze, warehouse.bronze.manifest().paths),
        warehouse.bronze.read().count(),
    ) == (1, 2)
