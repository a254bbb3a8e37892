from __future__ import annotations

import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sellby.llm import queries
from sellby.llm.bloom_cascade import BloomCascade
from sellby.llm.scratch import Scratch
from sellby.llm.url_filter import apply_url_rules
from tests.llm.support import documents, collect_result_rows, read_sample_rows
from tests.support import make_df, sample_dir, values

RULE_SCHEMA = "verdict string, host string, path string"


def brute_force_url_filter(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return host, path, rule, verdict


def test_bloom_cascade_is_exact_over_universe_despite_filter_false_positives(spark):
    members_df, universe_df = (
        spark.range(0, n, 1, 2).selectExpr("concat('key ', id % 6000) AS key")
        for n in (2_000, 7_000)
    )
    with Scratch(spark, "test") as scratch:
        cascade = BloomCascade.build(
            members_df, universe_df, 7_000, scratch, min_probes=2
        )
    assert len(cascade.filters) > 3
    assert sum(bitset.nbytes for _, bitset in cascade.filters) < 2 * 2_000
    assert cascade.contains(pa.array(f"key {n}" for n in range(6_000))).tolist() == [
        n < 2_000 for n in range(6_000)
    ]


@pytest.mark.parametrize(("rules_at_once", "default"), [(100, "allow"), (6, "block")])
def test_verdicts_match_brute_force(spread_spark, rules_at_once, default):
    rules = [
        *queries.URL_RULES,
        ("allow", "net", "/es/"),
        ("block", "test", ""),
        ("block", "org", "/en/1"),
    ]
    rules += [("allow", "abc.org", "/")]
    hosts = [
        "com",
        "xcom",
        "example.com",
        "WWW.Example.COM",
        "a.www.example.com",
        "badexample.com",
        "example.com:80",
    ]
    hosts += [
        "example.com.",
        ".net",
        "É.test",
        "abc.org",
        "",
        "a." * 3_000 + "example.net",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/en/1?x#y",
        "/EN/",
        "?/en/",
        "#/es/",
        "/es/\n",
        "/x://y.com/",
    ]
    suffixes += ["/fr/" + "é" * 9_000]
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        *(f"http://{host}{suffix}" for host, suffix in product(hosts, suffixes)),
    ]
    pages_df = documents(spread_spark, [(None, url) for url in urls * 2]).withColumn(
        "host", F.lit("old")
    )
    actual = collect_result_rows(
        apply_url_rules(
            pages_df,
            make_df(spread_spark, RULE_SCHEMA, rules),
            default,
            "text",
            rules_at_once,
        )
    )
    assert len(actual) == 2 * len(urls)
    for row in actual:
        assert (
            row["host"],
            row["path"],
            row["rule"],
            row["verdict"],
        ) == brute_force_url_filter(row["text"], rules, default)


def test_uses_default_verdict_without_rules_and_rejects_invalid_rules(spark):
    pages_df = make_df(spark, "url string", [("http://example.com/",)])
    assert values(
        apply_url_rules(pages_df, make_df(spark, RULE_SCHEMA, [])), "rule", "verdict"
    ) == [(None, "allow")]
    with pytest.raises(ValueError, match="3 rules"):
        apply_url_rules(
            pages_df,
            make_df(
                spark,
                RULE_SCHEMA,
                [("block", None, "/"), ("deny", "com", "/"), ("block", "com", "en")],
            ),
        )


def test_url_verdicts_query_classifies_sample_pages_without_join(spark):
    verdicts_df = queries.url_verdicts(spark, sample_dir("sf0.01"))
    pages = sorted(read_sample_rows("pages", "page_id", "url", scale="sf0.01"))
    assert values(verdicts_df) == [
        (page_id, *brute_force_url_filter(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert not re.search(
        "Join|Exchange|html",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
