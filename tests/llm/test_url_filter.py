"""Test URL rules on hand-written cases and reputation scores on synthetic hosts with known bad-page rates."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tabtrail.llm.queries import URL_RULES, url_verdicts
from tabtrail.llm.url_filter import UrlRule, filter_urls, compute_host_reputations
from tests.comparison import assert_rows
from tests.llm.corpora import get_physical_plan, read_rows, table

OUTCOMES_SCHEMA = "url string, bad boolean"


def labelled(host, n_bad, n_good):
    return [(f"https://{host}/{i}", i < n_bad) for i in range(n_bad + n_good)]


def urls(spark, values):
    return table(spark, [(url,) for url in values], "url string")


def test_applies_longest_matching_rule_and_handles_edge_cases(spark):
    cases = [
        (
            "https://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/a://b/c", "com", "/de/a://b/c", "com/de/", "block"),
        ("http://É.com:80/DE/\n1", "É.com:80", "/DE/\n1", None, "allow"),
        (
            "http://a.com/fr/" + "x" * 100_000,
            "a.com",
            "/fr/" + "x" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = urls(spark, [case[0] for case in cases])
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "site", "verdict", "bad", "bad_share"], lit(1))
    )
    result_df = filter_urls(
        pages_df,
        compute_host_reputations(pages_df, table(spark, [], OUTCOMES_SCHEMA)),
        URL_RULES,
    )
    assert_rows(result_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert (
        filter_urls(
            pages_df.limit(0),
            compute_host_reputations(
                pages_df.limit(0), table(spark, [], OUTCOMES_SCHEMA)
            ),
        ).count()
        == 0
    )


def test_host_reputation_uses_domain_level_prior(spark):
    outcomes = [
        row
        for i in range(20)
        for subdomain in "ab"
        for row in labelled(f"{subdomain}.good{i}.com", 1, 9)
    ]
    outcomes += [
        row for subdomain in "abc" for row in labelled(f"{subdomain}.spam.co.uk", 19, 1)
    ]
    outcomes += (
        labelled("shop.co.uk", 0, 30) + labelled("c.good0.com", 1, 0) + [(None, None)]
    )
    expected = {
        "https://a.spam.co.uk/": "block",
        "https://new.spam.co.uk/": "block",
        "https://user@A.spam.co.uk.:8080/": "block",
        "https://b.spam.co.uk/vetted/1": "allow",
        "https://shop.co.uk/": "allow",
        "https://c.good0.com/": "allow",
        "https://10.0.0.1/": "allow",
    }
    pages_df = urls(spark, expected)
    reputations_df = compute_host_reputations(
        pages_df, table(spark, outcomes, OUTCOMES_SCHEMA)
    )
    result_df = filter_urls(
        pages_df, reputations_df, [UrlRule("allow", "spam.co.uk", "/vetted/")]
    )
    assert dict(result_df.select("url", "verdict").collect()) == expected
    hierarchy_by_site = {
        row.site: (row.domain, row.suffix) for row in reputations_df.collect()
    }
    assert hierarchy_by_site["new.spam.co.uk"] == ("spam.co.uk", "co.uk")
    assert hierarchy_by_site["10.0.0.1"] == ("10.0.0.1", "")


def test_shrinkage_recovers_true_beta_prior(spark):
    rng = np.random.default_rng(3)
    true_rates = rng.beta(2, 6, 600)
    bad_counts = rng.binomial(12, true_rates)
    outcomes_df = table(
        spark,
        [
            row
            for i, n_bad in enumerate(bad_counts)
            for row in labelled(f"h{i}.one.net", int(n_bad), 12 - n_bad)
        ],
        OUTCOMES_SCHEMA,
    )
    estimate_by_site = dict(
        compute_host_reputations(outcomes_df, outcomes_df)
        .select("site", "bad_share")
        .collect()
    )
    estimates = np.array([estimate_by_site[f"h{i}.one.net"] for i in range(600)])
    assert estimates == pytest.approx((bad_counts + 2) / (12 + 8), abs=0.04)
    assert (
        np.square(estimates - true_rates).mean()
        < 0.75 * np.square(bad_counts / 12 - true_rates).mean()
    )


def test_classifies_all_pages_without_python_udfs(spark, data_dir):
    result_df = url_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    expected = [
        (page_id, url.split("/")[2])
        for page_id, url in read_rows(data_dir, "pages", "page_id", "url")
    ]
    assert_rows(result_df.select("page_id", "host"), expected)
