import pytest
from pyspark.sql.functions import col

from loanmart.llm.host_reputation import UrlRule, with_url_verdicts
from loanmart.llm.queries import URL_RULES, url_verdicts
from loanmart.llm.urls import domain_and_suffix
from loanmart.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import table, with_conflicting_columns


def compute_url_verdicts(spark, urls, outcomes=(), rules=()):
    pages_df = table(spark, [(None, url) for url in urls], "page_id long, url string")
    pages_df = with_conflicting_columns(
        pages_df, "host", "rule", "domain", "bad", "bad_rate", "trials"
    )
    return with_url_verdicts(
        pages_df, table(spark, outcomes, "url string, bad boolean"), rules
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_host = f"Ü{'x' * 100_000}.example.com"
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q=/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?a=http://b.org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("://org/fr/\nx#top", "org", "/fr/\nx", "org/fr/", "allow"),
        ("http://abc.org/fr/", "abc.org", "/fr/", "abc.org", "block"),
        (f"http://{long_host}/de/", long_host, "/de/", "example.com/de/", "block"),
        *((url, "", "", None, "allow") for url in (None, None, "", "example.net/")),
    ]
    rules = [*URL_RULES, UrlRule("block", "abc.org", "")]
    verdicts_df = compute_url_verdicts(spark, [row[0] for row in expected], rules=rules)
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict").collect(), expected
    )


def test_reputation_propagates_from_suffix_and_domain_to_hosts(spark):
    # Synthetic hosts mapped to (bad page count, total page count).
    host_counts = {
        f"{host}.good{n}.com": (n % 3, 20) for n in range(10) for host in "ab"
    }
    host_counts |= {f"{host}.farm.com": (19, 20) for host in "abcd"}
    host_counts |= {f"www.shady{n}.biz": (20, 20) for n in range(6)}
    host_counts |= {
        "unlucky.good1.com": (1, 1),
        "hacked.good2.com": (190, 200),
        "only.shop.biz": (0, 60),
    }
    outcomes = [
        (f"http://{host}/{page}", page < bad_count)
        for host, (bad_count, total_count) in host_counts.items()
        for page in range(total_count)
    ]
    expected = {
        "http://a.good1.com/": "allow",
        "http://unlucky.good1.com/": "allow",
        "http://unseen.com/": "allow",
        "http://unseen.biz/": "allow",
        "http://only.shop.biz/": "allow",
        "http://a.farm.com/about": "allow",
        "http://a.farm.com/": "block",
        "http://unseen.farm.com/": "block",
        "http://hacked.good2.com/": "block",
    }
    outcomes += [(None, True), ("http://unseen.com/", None)]
    actual = compute_url_verdicts(
        spark, expected, outcomes, [UrlRule("allow", "farm.com", "/about")]
    ).collect()
    assert {row.url: row.verdict for row in actual} == expected
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in actual)
    # A suffix with mixed outcomes raises an unseen domain's bad rate, but not enough to block it.
    bad_rates = {row.host: row.bad_rate for row in actual}
    assert bad_rates["unseen.biz"] > 0.6 > bad_rates["unseen.com"]


def test_extracts_registered_domain_and_suffix(spark):
    expected = [
        ("a.b.example.com", "example.com", "com"),
        ("me@www.example.co.uk.:8080", "example.co.uk", "co.uk"),
        ("x.team.pages.example", "team.pages.example", "pages.example"),
        ("192.0.2.1:80", "192.0.2.1", ""),
        ("localhost", "localhost", "localhost"),
        ("", "", ""),
    ]
    hosts_df = table(spark, [row[:1] for row in expected], "host string")
    domains_df = hosts_df.select(
        "host", *domain_and_suffix(col("host"), ["pages.example"])
    )
    assert_same_rows(domains_df.collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_url_verdicts(spark, []).collect() == []


def test_url_rule_rejects_invalid_action():
    with pytest.raises(ValueError):
        UrlRule("deny", "example.com")


def test_url_verdicts_returns_one_row_per_page(spark, small_tables):
    actual = url_verdicts(spark, small_tables).collect()
    assert len(actual) == read_table(spark, small_tables, "pages").count()
    assert {row.verdict for row in actual if row.rule == "net/"} == {"block"}
