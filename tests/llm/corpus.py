"""Builders for small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)
# Names that collide with the operators' internal or output columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "doc",
    "digest",
    "copy",
    "copies",
    "at",
    "block",
    "bits",
    "number",
    "deleted",
    "_range",
    "odd.name",
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, adding a column per ``COLLIDING_COLUMNS`` name."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_columns = (F.lit("extra").alias(name) for name in COLLIDING_COLUMNS)
    return (
        spark.createDataFrame(table).select("*", *extra_columns).repartition(partitions)
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text with about ten words per sentence."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocab_size)}{'.' * (rng.random() < 0.1)}"
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and empty texts, whitespace variants, multibyte characters, null IDs, and duplicate IDs and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "Two\tWORDS"),
        (9006, "ÉÀ éà İ 😀😀 no break here \x00 \x1c\x85"),
        (-7, generate_text(-7, 60)),
        (None, generate_text(9007, 60)),
        (None, None),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9009, 60)),
        (9010, generate_text(9010, 60)),
        (9010, generate_text(9010, 60)),
    ]


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        zip(
            *(
                column.to_pylist()
                for column in df.select(*columns or "*").toArrow().columns
            )
        )
    )
