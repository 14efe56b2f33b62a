"""Allow and block rules for URLs, matched by a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and a path is a prefix of all its subpaths. The keys
with a given prefix form an interval, and any two such intervals are nested or disjoint. A single pass over the sorted
rules and keys, with a stack of open intervals, therefore finds every match. One pass matches hosts and a second matches
paths. Rules are shuffled like the URLs, so rule lists can be arbitrarily large, even for a single host.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.tables import hash_sample, staged, unwrap_rows
from skyledger.llm.text import null_to_empty

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SAMPLES_PER_RANGE = 30
# This byte never occurs in UTF-8, so appending it to a prefix gives the upper bound of that prefix's interval.
_MAX_KEY_SENTINEL = b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from ``(verdict, host, path)`` tuples."""
    return spark.createDataFrame(
        list(rules), "verdict string, host string, path string"
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stack: list[bytes] = []
    for batch in batches:
        keys, prefixes = [], []
        for key, is_prefix in zip(
            batch["key"].to_pylist(), batch["is_prefix"].to_pylist()
        ):
            while stack and not key.startswith(stack[-1]):
                stack.pop()
            if is_prefix:
                stack.append(key)
            else:
                keys += [key] * len(stack)
                prefixes += stack
        yield pa.record_batch(
            {
                "key": pa.array(keys, pa.string()),
                "prefix": pa.array(prefixes, pa.string()),
            }
        )


def prefix_join(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each distinct ``key`` to every distinct ``prefix`` it starts with. Each input has a single string column.

    The key space is range-partitioned into roughly equal row counts. Each key goes to one partition, and each prefix
    is replicated to every partition that its interval overlaps.
    """

    def tag_entries(df: DataFrame, is_prefix: bool) -> DataFrame:
        return df.toDF("key").select(
            F.col("key").cast("binary"), F.lit(is_prefix).alias("is_prefix")
        )

    entries = staged(
        tag_entries(keys, False).union(tag_entries(prefixes, True)).distinct()
    )
    num_ranges = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = hash_sample(entries, "key", num_ranges * _SAMPLES_PER_RANGE).collect()
    boundaries = sorted(bytes(row.key) for row in sample)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            range_ids = [
                range(
                    bisect_right(boundaries, key),
                    bisect_right(
                        boundaries, key + _MAX_KEY_SENTINEL if is_prefix else key
                    )
                    + 1,
                )
                for key, is_prefix in zip(
                    batch["key"].to_pylist(), batch["is_prefix"].to_pylist()
                )
            ]
            yield batch.append_column(
                "ranges", pa.array(map(list, range_ids), pa.list_(pa.int32()))
            )

    return (
        entries.mapInArrow(
            assign_ranges, "key binary, is_prefix boolean, ranges array<int>"
        )
        .select(F.explode("ranges").alias("range"), "key", "is_prefix")
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", F.desc("is_prefix"))
        .mapInArrow(_match_sorted_prefixes, "key string, prefix string")
    )


def _host_key(host: Column) -> Column:
    """Reverse ``www.example.org`` to ``org.example.www.``. The trailing dot stops ``example`` matching ``examples``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: str, path: str) -> Column:
    return F.concat(host_key, F.lit("/"), path)


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, _UPPER, _UPPER.lower())


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and add a ``claim`` priority struct. The highest value takes precedence."""
    if not rules.filter(
        ~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    ).isEmpty():
        raise ValueError(f"every rule's verdict must be {ALLOW} or {BLOCK}")
    host = F.col("host")
    rule = F.concat("host", "path")
    priority = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    return staged(
        rules.filter(host.isNotNull())
        .groupBy(_ascii_lower(host).alias("host"), null_to_empty("path").alias("path"))
        .agg(
            F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("rule_host", _host_key(host))
        .select(
            "rule_host",
            _path_key("rule_host", "path").alias("rule_key"),
            priority.alias("claim"),
        )
    )


def evaluate_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` parsed from each row's ``url``, its best matching ``rule`` and the ``verdict``.

    A rule has a ``verdict``, ``host`` and ``path``. It matches its host and all subdomains when its path is a prefix of
    the URL's path. Precedence goes to the longest combined host and path, then the longer host, then block over allow.
    Unmatched URLs get a null rule and the default verdict. Rules with a null host are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Duplicate rows are preserved, and the four
    output columns replace any existing columns of the same name. Empty input returns no rows.
    """
    rules = _canonicalize_rules(rules)
    # Truncate paths to the longest rule path, so paths that differ only beyond that length are matched once.
    max_path_length = (
        rules.agg(F.max(F.col("claim.length") - F.col("claim.host_length"))).first()[0]
        or 0
    )
    url = null_to_empty("row.url")
    parsed = (
        pages.select(F.struct("*").alias("row"))
        .withColumns(
            {
                "host": _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1)),
                "path": F.regexp_extract(url, _URL_PATTERN, 2),
            }
        )
        .withColumns(
            {
                "host_key": _host_key(F.col("host")),
                "stem": F.substring("path", 1, max_path_length),
            }
        )
    )
    url_keys = staged(parsed.select("host_key", "stem").distinct())
    host_matches = prefix_join(
        url_keys.select("host_key"), rules.select("rule_host")
    ).toDF("host_key", "rule_host")
    probes = staged(
        url_keys.join(staged(host_matches), "host_key").withColumn(
            "probe", _path_key("rule_host", "stem")
        )
    )
    path_matches = prefix_join(probes.select("probe"), rules.select("rule_key")).toDF(
        "probe", "rule_key"
    )
    matched_rules = probes.join(staged(path_matches), "probe").join(rules, "rule_key")
    best_matches = staged(
        matched_rules.groupBy("host_key", "stem").agg(F.max("claim").alias("winner"))
    )
    return unwrap_rows(
        parsed.join(best_matches, ["host_key", "stem"], "left"),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("winner.rule"),
        verdict=F.coalesce("winner.verdict", F.lit(default)),
    )
