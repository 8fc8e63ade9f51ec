"""Test the URL range join against brute-force rule matching. All hosts are fictitious."""

from random import Random

import pytest

from loanloom.llm import queries
from loanloom.llm.url_filter import RULE_SCHEMA, apply_url_rules, parse_urls
from tests.llm.corpora import assert_matches_sql
from tests.results import sort_rows


def make_pages_df(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string").coalesce(2)
    return df.selectExpr("*", "'extra' AS host", "'extra' AS verdict", "0 AS row")


def test_parse_urls_extracts_host_and_path(spark):
    cases = {
        "HTTP://Ünï.Shop.TEST/A/b?q=/x#y": ("Ünï.shop.test", "/A/b"),
        "x://me@a.test:80#/a": ("me@a.test:80", ""),
        "x://a.test/b://c\nd": ("a.test", "/b://c\nd"),
        "file:///etc": ("", "/etc"),
        "a.test/b": ("", ""),
        None: ("", ""),
    }
    actual = sort_rows(parse_urls(make_pages_df(spark, enumerate(cases))))
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize("ranges", [1, 23])
def test_longest_matching_rule_applies_regardless_of_partitioning(
    spark, configure, ranges
):
    configure("spark.sql.shuffle.partitions", ranges)
    rng = Random(ranges)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é", "b"], k=rng.randint(1, 4)))
        path = "/" + "".join(rng.choices("/aé\U0001f600", k=rng.randint(0, 4)))
        return host, path if rng.random() < 0.9 else ""

    rules = [
        (*generate_host_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    host_paths = (
        [generate_host_path() for _ in range(2000)]
        + [("a.b", "/a")] * 1000
        + [("a." * 5000 + "b", "/" * 9000)]
    )
    ids = [None, 7, *range(2, len(host_paths))]

    def expected_match(host: str, path: str) -> tuple:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best = max(
            matches, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]), default=None
        )
        return (best[0] + best[1], best[2]) if best else (None, "block")

    invalid_rules = [(None, "/", "allow"), ("", "", "allow"), ("a", "/", None)]
    pages_df = make_pages_df(
        spark, zip(ids, (f"x://{host}{path}?q" for host, path in host_paths))
    )
    actual_df = apply_url_rules(
        pages_df,
        spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA),
        default="block",
    )
    assert sort_rows(actual_df) == sort_rows(
        (n, *parts, *expected_match(*parts)) for n, parts in zip(ids, host_paths)
    )


def test_handles_empty_rules_or_pages(spark):
    no_rules_df, one_rule_df = (
        spark.createDataFrame(rules, RULE_SCHEMA)
        for rules in ([], [("test", None, "block")])
    )
    pages_df = make_pages_df(spark, [(1, "x://a.test"), (2, None)])
    assert [
        row.verdict for row in apply_url_rules(pages_df, no_rules_df).collect()
    ] == ["allow", "allow"]
    assert sort_rows(apply_url_rules(pages_df, one_rule_df)) == [
        (1, "a.test", "", "test", "block"),
        (2, "", "", None, "allow"),
    ]
    assert apply_url_rules(make_pages_df(spark, []), one_rule_df).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), medium_dir, queries.URL_VERDICTS_SQL
    )
