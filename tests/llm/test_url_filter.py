"""Tests for URL filter rules and host reputation."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from staffcast.llm import queries
from staffcast.llm.url_filter import Rule, UrlFilter, beta_lower_bound
from staffcast.sources.tables import literal_table
from tests.llm.support import (
    collect_multiset,
    uses_python_udf,
    read_sample_rows,
    with_conflicting_columns,
)


def table(spark, rows):
    schema = "page_id bigint, url string, is_bad boolean"
    return with_conflicting_columns(literal_table(spark, rows, schema))


def labelled(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [
        (0, f"http://{host}/", is_bad)
        for is_bad in [True] * n_bad + [False] * n_good + [None]
    ]


def test_parses_edge_case_urls_and_applies_longest_matching_rule(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=ftp://a.com/de/": ("example.org", "", None, "allow"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "://com/de/\n"
        + "x" * 50_000: ("com", "/de/\n" + "x" * 50_000, "com/de/", "block"),
    }
    pages_df = table(spark, [(None, url, None) for url in cases] * 2)
    url_filter = UrlFilter(queries.URL_RULES)
    verdicts_df = url_filter.judge(pages_df, url_filter.reputation(pages_df))
    assert not uses_python_udf(verdicts_df)
    assert collect_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == Counter([*cases.values()] * 2)


def test_block_rule_takes_precedence_on_tie(spark):
    pages_df = table(spark, [(1, "http://a.org/", None)])
    url_filter = UrlFilter([Rule("block", "org"), Rule("allow", "org")])
    assert (
        url_filter.judge(pages_df, url_filter.reputation(pages_df)).first().verdict
        == "block"
    )


def test_hosts_with_few_labels_inherit_domain_reputation(spark, either_size):
    rows = [row for i in range(8) for row in labelled(f"h{i}.spam.co.uk", 19, 1)]
    rows += [
        row for i in range(24) for row in labelled(f"h{i}.fine{i % 4}.co.uk", 1, 19)
    ]
    rows += labelled("new.spam.co.uk", 0, 0) + labelled("honest.spam.co.uk", 5, 300)
    rows += labelled("unlucky.fine0.co.uk", 1, 0) + labelled("me@10.0.0.1:80", 0, 0)
    pages_df = table(spark, rows)
    url_filter = UrlFilter([Rule("allow", "h0.spam.co.uk")], 0.2)
    reputation_df = url_filter.reputation(pages_df)
    hosts = {row.host: row for row in reputation_df.collect()}
    unlabelled_host = hosts["new.spam.co.uk"]
    assert (unlabelled_host.domain, unlabelled_host.suffix) == ("spam.co.uk", "co.uk")
    assert hosts["me@10.0.0.1:80"].domain == "10.0.0.1"
    blocked_df = url_filter.judge(pages_df, reputation_df).filter("verdict = 'block'")
    expected = {"new.spam.co.uk", *(f"h{i}.spam.co.uk" for i in range(1, 8))}
    assert {row.host for row in blocked_df.collect()} == expected


def test_posterior_recovers_known_beta_prior(spark):
    rng = np.random.default_rng(6)
    n_bad = rng.binomial(20, rng.beta(3, 9, 1500))
    rows = [
        row
        for i, n in enumerate(n_bad)
        for row in labelled(f"h{i}.site.com", n, 20 - n)
    ]
    for host in UrlFilter().reputation(table(spark, rows)).collect():
        assert host.bad_rate == pytest.approx((host.n_bad + 3) / (20 + 12), abs=0.02)


def test_lower_bound_matches_posterior_quantile(spark):
    shape_values = [0.001, 0.1, 0.5, 1.2, 3.0, 40.0, 2000.0]
    rng = np.random.default_rng(11)
    shape_pairs = [(a, b) for a in shape_values for b in shape_values if a + b >= 2]
    posteriors_df = literal_table(spark, shape_pairs, "a double, b double")
    bound = beta_lower_bound(posteriors_df.a, posteriors_df.b, 0.95)
    for a, b, actual in posteriors_df.withColumn("bound", bound).collect():
        expected = np.quantile(rng.beta(a, b, 500_000), 0.05)
        assert actual == pytest.approx(expected, abs=0.005), (a, b)


def test_blocks_only_outlier_host_given_many_labels(spark):
    pages_df = spark.range(400_000).selectExpr(
        "id AS page_id",
        "concat('http://h', id % 200, '.site.com/') AS url",
        "pmod(hash(id), 100) < if(id % 200 = 0, 40, 20) AS is_bad",
    )
    blocked_df = UrlFilter().reputation(pages_df).filter("blocked")
    assert [row.host for row in blocked_df.collect()] == ["h0.site.com"]


def test_sample_page_verdicts_match_rules(spark, large):
    results_by_page_id = {
        row.page_id: row for row in queries.url_filter(spark, large.path).collect()
    }
    for page in read_sample_rows(large, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matches = [r for r in queries.URL_RULES if f".{host}".endswith(f".{r.host}")]
        matches = sorted(
            (r for r in matches if path.startswith(r.path)), key=lambda r: len(r.name)
        )
        actual = results_by_page_id.pop(page["page_id"])
        assert (actual.host, actual.path, actual.rule) == (
            host,
            path,
            matches[-1].name if matches else None,
        )
        assert not matches or actual.verdict == matches[-1].verdict
    assert not results_by_page_id


def test_handles_empty_table(spark):
    pages_df = table(spark, [])
    assert UrlFilter().judge(pages_df, UrlFilter().reputation(pages_df)).collect() == []
