"""Tests for column expressions against manually computed values."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql.functions import col

from tabtrail.functions import text, times, urls
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import assert_rows


def assert_function_outputs(
    spark, function, cases: dict, input_type: str = "string"
) -> None:
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"given {input_type}"
    )
    assert_rows(input_df.select("given", function(col("given"))), list(cases.items()))


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


def test_url_domain_preserves_case_port_and_user(spark):
    cases = {
        "https://Guest@Docs.example:8443/a b/{c}|?q": "Guest@Docs.example:8443",
        "//cdn.example#top": "cdn.example",
        "http://[::1]:80/": "[::1]:80",
        **dict.fromkeys(
            [
                "http://[::1",
                "file:///a",
                "about:blank",
                " https://a.example",
                "a.example/b",
                "",
                None,
            ]
        ),
    }
    assert_function_outputs(spark, urls.url_domain, cases)


def test_normalize_domain_applies_each_step_once(spark):
    cases = {
        "\xa0 HTTPS://WWW.Docs.Example:443//\t": "docs.example",
        "www.www.a.example": "www.a.example",
        "http://https://a.example": "https://a.example",
        "a.example:80:81": "a.example:80",
        "a.example:80/path/": "a.example:80/path",
        "a.example /": "a.example ",
        "É.Example.": "é.example.",
        "www": "www",
        **dict.fromkeys(["www.", "https://", ":80", "///", " ", "", None]),
    }
    assert_function_outputs(spark, urls.normalize_domain, cases)


def test_normalize_domain_handles_plain_domains_and_variants_consistently(spark):
    variants = [
        "a.example\u2003",
        "\x85a.example",
        "a.example\n",
        "www.a.example/",
        "a.example:1",
    ]
    cases = {
        **dict.fromkeys(
            ["a.example", "A.Example", "WWW.a.example", *variants], "a.example"
        ),
        **{
            site: site
            for site in (
                "a",
                "~a~",
                "a b.example",
                "a\nb",
                "wwwa.example",
                "bücher.example",
                "a.é",
            )
        },
        "www. a": " a",
        "WWW.": None,
    }
    assert_function_outputs(spark, urls.normalize_domain, cases)


def test_url_origin_keeps_only_scheme_host_and_port(spark):
    # The username and password are dummy values.
    cases = {
        "HTTP://ann:p@ss@Host.example:81/a@b": "HTTP://Host.example:81",
        "a://h?x=@y": "a://h",
        "about:blank": None,
    }
    assert_function_outputs(spark, urls.url_origin, cases)


def test_path_token_depends_only_on_path_and_secret(spark):
    cases = [
        "https://a.example/Inbox?q=1",
        "ftp://b.example/Inbox#x",
        "/Inbox",
        "https://a.example/inbox",
        "a://h/?/x",
    ]
    df = create_local_dataframe(spark, [(url,) for url in cases], "url string")
    unkeyed, keyed = zip(
        *df.select(urls.path_token("url"), urls.path_token("url", "made-up")).collect(),
        strict=True,
    )
    assert unkeyed[0] == unkeyed[1] == unkeyed[2] != unkeyed[3]
    assert unkeyed[4] is None
    assert keyed[0] == keyed[1] != unkeyed[0]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        ".5": 0.5,
        "5.": 5.0,
        "+8e+03": 8000.0,
        " -1E-2\n": -0.01,
        "1.7e308": 1.7e308,
    }
    invalid = [
        "1e999",
        "NaN",
        "inf",
        "12d",
        "0x1p3",
        "1,5",
        "8 MB",
        "١",
        "\xa01",
        ".",
        "",
        None,
    ]
    assert_function_outputs(spark, text.parse_number, valid | dict.fromkeys(invalid))


def test_parse_instant_supports_three_date_formats_and_utc_offsets(spark):
    valid = {
        "2025-03-04 10:00:00": utc(2025, 3, 4, 10),
        " 2025/03/04T10:00:00.5Z\t": utc(2025, 3, 4, 10, 0, 0, 500_000),
        "03/04/2025 10:00:00.000001+05:30": utc(2025, 3, 4, 4, 30, 0, 1),
        "2024-02-29T23:00:00-04:00": utc(2024, 3, 1, 3),
    }
    out_of_range = ["2025-02-29 10:00:00", "2025-03-04 24:00:00", "13/04/2025 10:00:00"]
    invalid = [*out_of_range, "2025-03-04", "2025-03-04 10:00:00 Z"]
    assert_function_outputs(
        spark, text.parse_instant, valid | dict.fromkeys([*invalid, "", None])
    )


def test_from_browser_time_preserves_microsecond_precision(spark):
    cases = {
        11_644_473_600_000_000: utc(1970, 1, 1),
        13_385_520_000_000_001: utc(2025, 3, 4, 0, 0, 0, 1),
        -(2**63): None,
    }
    assert_function_outputs(spark, times.from_browser_time, cases, "bigint")


def test_date_parts_use_utc_before_and_after_epoch(spark):
    post_epoch = utc(2025, 3, 9, 23, 59, 59, 999_999)
    pre_epoch = utc(1969, 12, 31, 0, 30)
    assert_function_outputs(
        spark, times.utc_hour, {post_epoch: 23, pre_epoch: 0}, "timestamp"
    )
    assert_function_outputs(
        spark, times.utc_weekday, {post_epoch: 6, pre_epoch: 2}, "timestamp"
    )
    assert_function_outputs(
        spark,
        times.utc_date,
        {post_epoch: date(2025, 3, 9), pre_epoch: date(1969, 12, 31)},
        "timestamp",
    )


def test_time_of_day_boundaries(spark):
    labels = (
        ["Night"] * 5
        + ["Morning"] * 7
        + ["Afternoon"] * 5
        + ["Evening"] * 5
        + ["Night"] * 2
    )
    assert_function_outputs(spark, times.time_of_day, dict(enumerate(labels)), "bigint")
