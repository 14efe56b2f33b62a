import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.definitions import load_sql_definition
from skyledger.llm import queries
from skyledger.llm.url_filter import evaluate_url_rules, prefix_join, create_rule_table
from tests.compare import assert_df_equal, run_sql, values
from tests.llm.corpus import make_documents_df, sort_rows, collect_sorted_tuples

# All URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "HTTP://WWW.Example.NET/en/A?x=/de/#y",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://notexample.net/en/",
    "http://example.net:8080/en/",
    "http://example.net./",
    "http://example.com?next=http://example.com/de/",
    "http://a.b.example.com/de/\nmore",
    "http://internet/",
    "http://É.org/fr/é",
    f"http://{'a.' * 5000}org/fr/{'b' * 100_000}",
    "http://net/",
]


def make_pages_df(spark, urls):
    return make_documents_df(spark, [(None, url) for url in urls]).withColumnRenamed(
        "text", "url"
    )


def reference_filter_decision(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_prefix_join_matches_keys_across_range_partitions(spark):
    rng = random.Random(0)
    keys, prefixes = (
        ["".join(rng.choices("ab😀￿", k=rng.randrange(7))) for _ in range(600)]
        for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame([(text,) for text in texts], "value string")
        for texts in (keys, prefixes)
    )
    expected = sorted(
        {(key, prefix) for key in keys for prefix in prefixes if key.startswith(prefix)}
    )
    assert values(prefix_join(*input_dfs), "key", "prefix") == expected


def test_edge_case_urls_match_reference(spark):
    pages_df = make_pages_df(spark, EDGE_CASE_URLS).withColumns(
        {"host": F.lit(1), "stem": F.lit(2)}
    )
    evaluated_df = evaluate_url_rules(
        pages_df, create_rule_table(spark, queries.URL_RULES)
    )
    assert evaluated_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    expected = sort_rows(
        reference_filter_decision(url, queries.URL_RULES) for url in EDGE_CASE_URLS
    )
    assert (
        collect_sorted_tuples(evaluated_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_nested_tied_and_conflicting_rules_match_reference(spark, many_partitions):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/y"], k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    urls = ["https://" + "".join(generate_host_and_path()) for _ in range(1000)]
    evaluated_df = evaluate_url_rules(
        make_pages_df(spark, urls), create_rule_table(spark, rules)
    )
    expected = sort_rows(reference_filter_decision(url, rules) for url in urls)
    assert (
        collect_sorted_tuples(evaluated_df, "url", "host", "path", "rule", "verdict")
        == expected
    )


def test_falls_back_to_default_verdict_without_valid_rules(spark):
    evaluated_df = evaluate_url_rules(
        make_pages_df(spark, ["http://net/"]),
        create_rule_table(spark, [("allow", None, "/")]),
        default="block",
    )
    assert values(evaluated_df, "rule", "verdict") == [(None, "block")]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        evaluate_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, [("deny", "net", "/")])
        )


def test_url_verdicts_query_matches_sql_definition(spark, data_dir):
    assert_df_equal(
        queries.url_verdicts(spark, data_dir),
        run_sql(data_dir, load_sql_definition("url_verdicts")),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_url_rules(
            make_pages_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ).count()
        == 0
    )
