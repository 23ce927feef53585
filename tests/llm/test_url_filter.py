"""Test URL rules and host reputation, using synthetic URLs and pages."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from riskloom.llm import url_filter
from tests.llm.corpus import to_multiset, create_df, add_conflicting_columns

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("Tie.org", "/", "allow"),
    ("org", "/long", "block"),
    ("net", "/", "block"),
    (None, None, None),
]


def run_url_filter(spark, urls, outcomes=(), rules=RULES):
    return url_filter.classify_urls(
        add_conflicting_columns(
            create_df(spark, [(url,) for url in urls], "url string")
        ),
        create_df(spark, outcomes, "url string, bad boolean"),
        create_df(spark, rules, "host string, path string, verdict string"),
    )


def make_host_outcomes(host: str, n_bad: int, n_good: int) -> list[tuple]:
    return [(f"https://{host}/{n}", n < n_bad) for n in range(n_bad + n_good)]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "x" * 100_000
    expected = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://a.net/", "example.net", "", None, "allow"),
        ("ftp://É.planet#/", "É.planet", "", None, "allow"),
        ("http://tie.org/long", "tie.org", "/long", "org/long", "block"),
        ("http://u:p@[::1]:80/a\nb", "u:p@[::1]:80", "/a\nb", None, "allow"),
        (f"x://..{long_path}", "..", long_path, None, "allow"),
        ("file:///etc", "", "/etc", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    verdicts = run_url_filter(spark, [row[0] for row in expected])
    assert to_multiset(
        verdicts.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)


def test_hosts_with_few_observations_shrink_toward_domain_prior(spark, as_if_large):
    outcomes = [(None, True), ("https://unknown.com/", None)]
    for n in range(12):
        outcomes += make_host_outcomes(f"h{n}.farm.co.uk", 19, 1) + make_host_outcomes(
            f"www.s{n}.co.uk", 1, 29
        )
        outcomes += make_host_outcomes(f"h{n}.paper.com", 0, 20) + make_host_outcomes(
            f"s{n}.junk", 20, 0
        )
    outcomes += make_host_outcomes("unlucky.paper.com", 1, 0)
    blocked = ["h1.farm.co.uk", "new.farm.co.uk:8080", "new.junk"]
    allowed = ["new.co.uk", "unlucky.paper.com", "new.paper.com", "10.0.0.1"]
    verdicts = run_url_filter(
        spark, [f"https://{host}" for host in blocked + allowed], outcomes
    )
    assert to_multiset(
        verdicts.filter("verdict = 'block'").select("host")
    ) == to_multiset(zip(blocked))


def test_host_with_many_observations_uses_own_reputation_unless_rule_matches(spark):
    outcomes = make_host_outcomes("hacked.example.net", 300, 0)
    for n in range(12):
        outcomes += make_host_outcomes(f"h{n}.example.net", 0, 200)
    urls = [
        "http://hacked.example.net",
        "http://hacked.example.net/en/",
        "http://h1.example.net",
    ]
    verdicts = run_url_filter(spark, urls, outcomes).select("url", "verdict")
    assert to_multiset(verdicts) == to_multiset(zip(urls, ["block", "allow", "allow"]))


def test_estimates_prior_strength_from_host_counts(spark):
    rng = np.random.default_rng(0)
    means = np.repeat(rng.uniform(0.1, 0.6, 1_000), 4)
    bad_counts = rng.binomial(30, rng.beta(10 * means, 10 * (1 - means))).tolist()
    rows = [(i // 4, 30, n_bad) for i, n_bad in enumerate(bad_counts)]
    hosts = create_df(spark, rows, "domain int, n int, n_bad int")
    assert url_filter._estimate_prior_strength(hosts, "domain") == pytest.approx(
        10, rel=0.1
    )


@pytest.mark.parametrize(
    ("alpha", "beta"), [(0.97, 0.03), (5.0, 5.0), (3.0, 90.0), (7e9, 6e9)]
)
def test_lower_bound_approximates_beta_quantile(spark, alpha, beta):
    bound = spark.range(1).select(
        url_filter.beta_lower_bound(lit(alpha), lit(beta), 0.95)
    )
    samples = np.random.default_rng(0).beta(alpha, beta, 200_000)
    assert bound.first()[0] == pytest.approx(np.quantile(samples, 0.05), rel=0.02)


def test_labels_pages_by_url_and_visible_text(spark):
    pages = [
        (
            "http://a.org/alphabets",
            "<script>a&&b||c</script><p>Plain &amp; fine</p>",
            False,
        ),
        ("http://a.org/1", "<p>WIN!! NOW!!</p>", True),
        ("http://free-bets.org/", None, True),
        ("http://a.org/2", "<style>never closed", None),
        (None, None, None),
    ]
    labelled = url_filter.label_pages(
        create_df(spark, pages, "url string, html string")
    )
    assert to_multiset(labelled) == to_multiset((url, bad) for url, _, bad in pages)


def test_handles_empty_pages_and_rules(spark):
    assert not to_multiset(run_url_filter(spark, [], rules=[]))
