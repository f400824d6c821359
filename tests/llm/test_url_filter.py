"""Check URL verdicts against a linear scan of the rules, and the Bloom cascade against exact set membership."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from surgewatch.llm.bloom_cascade import BloomCascade
from surgewatch.llm.queries import URL_RULES
from surgewatch.llm.url_filter import create_url_rules, with_verdicts
from tests.helpers import assert_same_rows
from tests.llm.prose import table

RULES_SCHEMA = "verdict string, host string, path string"


def reference_url_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
    matching_rules = [
        (len(h + p), len(h), v, h + p) for v, h, p in host_rules if path.startswith(p)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return url, host, path, rule, verdict


def test_handles_edge_case_urls_without_joins_shuffles_or_python_udfs(spark):
    urls = [
        None,
        None,
        "",
        "example.com/en/",
        "://",
        "http://com",
        "http://com/",
        "http://xexample.com/en/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/a",
        "http://a.www.example.com/en/",
        "http://example.com/EN/",
        "http://.net/es/",
    ]
    urls += [
        "http://example.com?/en/",
        "http://a.net#/es/",
        "http://a.net:80/es/",
        "http://É.net/fr/\né?x#y",
    ]
    urls += [
        "x?u=http://a.net/es/://b.com/",
        "http://" + "a." * 50_000 + "net/fr/" + "b" * 100_000,
    ]
    pages = table(spark, [(url,) for url in urls], "url string").withColumns(
        {"host": F.lit(1), "best": F.lit(2)}
    )
    result = with_verdicts(pages, create_url_rules(spark, URL_RULES))
    assert_same_rows(
        result.filter("best = 2").drop("best"),
        [reference_url_verdict(url, URL_RULES) for url in urls],
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        result._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 128], ids=["one cascade", "several cascades"]
)
def test_many_overlapping_rules(spark, max_bytes):
    rng = random.Random(0)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab", "c"], repeat=size)
    ]
    paths = ["", "/", "/a", "/a/", "/ab", "/b/c"]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts), rng.choice(paths))
        for _ in range(200)
    ]
    urls = [f"http://{host}{path}" for host in hosts for path in [*paths, "/zzzzzz"]]
    edge_case_rules = [
        ("block", "C.C", None),
        (None, "a", ""),
        ("block", None, "/"),
        ("maybe", "b", ""),
    ]
    pages = table(spark, [(url,) for url in urls], "url string")
    result = with_verdicts(
        pages,
        table(spark, rules * 2 + edge_case_rules, RULES_SCHEMA),
        max_bytes=max_bytes,
    )
    assert any("judged-pages" in file for file in result.inputFiles()) == (
        max_bytes == 128
    )
    assert_same_rows(
        result,
        [reference_url_verdict(url, [*rules, ("block", "c.c", "")]) for url in urls],
    )


def test_bloom_cascade_eliminates_false_positives(spark):
    universe = spark.range(100_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(universe.filter("id % 20 = 0"), universe)
    assert (
        len(cascade.levels) > 3
        and sum(8 * len(level.words) for level in cascade.levels) < 2 * 5000
    )
    assert universe.filter(cascade.levels[0].accepts(F.col("key"))).count() > 6000
    assert universe.filter(
        cascade.contains(F.col("key")) != F.expr("id % 20 = 0")
    ).isEmpty()
    with pytest.raises(ValueError, match="more than 1000 bytes"):
        BloomCascade.build(universe, universe, max_bytes=1000)


def test_empty_tables(spark):
    pages = table(spark, [("http://a.com/",)], "url string")
    assert (
        with_verdicts(pages.limit(0), create_url_rules(spark, URL_RULES)).collect()
        == []
    )
    without_rules = with_verdicts(pages, create_url_rules(spark, []), default="block")
    assert_same_rows(without_rules, [("http://a.com/", "a.com", "/", None, "block")])
