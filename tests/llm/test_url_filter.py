import re

import pytest
from pyspark.sql.functions import format_string, lit, spark_partition_id

from buysignal.llm.queries import SITE_RULES, url_verdicts
from buysignal.llm.url_filter import (
    RULE_SCHEMA,
    BLOCKED_HOST_RULES,
    BLOCKED_HOST_KEYWORDS,
    _join_candidate_rules,
    _compile_rules,
    _build_rule_index,
    filter_urls,
)
from buysignal.sources.tables import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    assert_preserves_columns,
    collect_by_id,
    sample_folder,
    read_sample_rows,
    with_conflicting_columns,
)

URLS = [
    *(None, "", "example.org/es/", "://", "http://", "http:///es/"),
    *("HTTP://WWW.Example.ORG/es/1", "x://example.org/ES/"),
    *(
        "http://example.org",
        "http://example.org/",
        "http://example.org?/es/",
        "http://example.org#/es/",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/19?x",
        "http://example.org/en/2",
        "http://badexample.org/es/",
    ),
    *(
        "http://example.org:80/es/",
        "http://example.org.evil.com/es/",
        "http://.org/",
        "http://org/",
        "http://xorg/",
    ),
    *(
        "http://a.com/de/x",
        "http://a.com/dex",
        "http://a.com/fr/://b.org/",
        "http://É.com/de/\n😀",
        "http://a.org\n/",
    ),
    *("http://a.com/de/x", "http://" + "a." * 50_000 + "com/de/" + "b/" * 50_000),
]


def judge(spark, urls: list, rules: list) -> list:
    pages_df = create_local_df(spark, "page_id long, url string", enumerate(urls))
    return (
        filter_urls(pages_df, create_local_df(spark, RULE_SCHEMA, rules))
        .orderBy("page_id")
        .collect()
    )


def test_site_rules_match_brute_force_with_and_without_broadcast(any_spark):
    expected = [brute_force.match_site_rule(url, SITE_RULES) for url in URLS]
    rows = judge(any_spark, URLS, SITE_RULES * 2)
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        (*e[:3], e[3] or "allow") for e in expected
    ]


def test_rules_handle_wildcards_token_boundaries_nulls_and_ties(spark):
    rules = [
        *BLOCKED_HOST_RULES,
        ("cdn*.net", "/*/a+b.js", "block", None),
        (None, "/tie", "allow", 0),
        (None, "/tie", "block", 0),
        ("casino.org", None, "allow", 5),
        ("ignored.com", "", None, 9),
    ]
    cases = {
        "http://casino-win.example.com/": "*^casino^*",
        "http://occasino.com/casino": None,
        "http://www.casino.org": "casino.org",
        "http://x.cdn7.net/v/2/a+b.js?1": "cdn*.net/*/a+b.js",
        "http://cdn7.net/v/aab.js": None,
        "http://ignored.com/ties": "*/tie",
    }
    rows = judge(spark, list(cases), rules)
    assert [row.rule for row in rows] == list(cases.values())
    assert [row.verdict for row in rows] == [
        "block",
        "allow",
        "allow",
        "block",
        "allow",
        "block",
    ]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    urls_df = create_local_df(
        spark,
        "host string, path string",
        [("a.org", "/en/1"), ("b.org", "/en/1"), ("c.org", "/1")],
    )
    rules = [
        (host, path, "block", 0)
        for host, path in [("org", "/en/1"), ("a.org", "/"), ("z.org", "")]
    ]
    index_df, _ = _build_rule_index(
        _compile_rules(create_local_df(spark, RULE_SCHEMA, rules)), urls_df
    )
    assert {row.rule: row.token for row in index_df.collect()} == {
        "org/en/1": "en",
        "a.org/": "a",
    }


def test_rule_join_avoids_skew_on_hot_tokens(spark):
    session = spark.newSession()
    settings = {
        "sql.shuffle.partitions": 12,
        "sql.adaptive.enabled": False,
        "sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in (settings | {"buysignal.broadcastRows": 3}).items():
        session.conf.set(f"spark.{name}", value)
    rules = [(f"site{i}.com", "/", "block", 0) for i in range(0, 3000, 10)]
    rules += [("com", "/", "allow", 0), (None, None, "allow", 0)]
    urls_df = session.range(3000).select(
        format_string("site%d.com", "id").alias("host"), lit("/").alias("path")
    )
    candidates_df = _join_candidate_rules(
        urls_df,
        *_build_rule_index(
            _compile_rules(create_local_df(session, RULE_SCHEMA, rules)), urls_df
        ),
    )
    partition_sizes = [
        size
        for _, size in candidates_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6300 and max(partition_sizes) < 2.5 * 6300 / 12


@pytest.mark.parametrize("urls, rules", [([], SITE_RULES), (["http://a.org/"], [])])
def test_handles_empty_tables(spark, urls, rules):
    assert [(row.rule, row.verdict) for row in judge(spark, urls, rules)] == [
        (None, "allow")
    ] * len(urls)


def test_preserves_columns(spark):
    pages_df = create_local_df(
        spark, "url string, host int, verdict int", [("http://a.org/", 1, 2)]
    )
    result = filter_urls(
        with_conflicting_columns(pages_df),
        create_local_df(spark, RULE_SCHEMA, SITE_RULES),
    )
    assert_preserves_columns(result)
    assert result.select("host", "verdict").first() == ("a.org", "allow")


def test_url_verdicts_query_classifies_every_page(spark):
    rows_by_id = collect_by_id(url_verdicts(spark, sample_folder()), "page_id")
    pages = read_sample_rows("pages")
    assert len(rows_by_id) == len(pages)
    for page in pages:
        row, (host, path, rule, verdict) = rows_by_id[
            page["page_id"]
        ], brute_force.match_site_rule(page["url"], SITE_RULES)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        matched_keywords = set(re.findall("[a-z0-9]+", host)) & set(
            BLOCKED_HOST_KEYWORDS
        )
        assert row.verdict == (verdict or ("block" if matched_keywords else "allow"))
