import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from teamscore.llm import url_filter
from teamscore.llm.url_filter import (
    UrlRule,
    beta_lower_bound,
    compute_host_reputation,
    is_junk_page,
    classify_urls,
)
from tests.llm.support import frame, with_clashing_columns

OUTCOMES = "url string, bad boolean"
PAGES = "page_id long, url string"


def make_host_outcomes(host, bad_count, good_count):
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


@pytest.fixture(scope="module")
def reputation(spark):
    rows = [
        row
        for site in range(30)
        for subdomain in "ab"
        for row in make_host_outcomes(f"{subdomain}.site{site}.test", site % 3, 30)
    ]
    rows += [
        row
        for subdomain in range(8)
        for row in make_host_outcomes(f"{subdomain}.spam.test", 19, 1)
    ]
    rows += make_host_outcomes("unlucky.site0.test", 2, 0) + make_host_outcomes(
        "young.spam.test", 2, 0
    )
    rows += make_host_outcomes("hacked.site1.test", 40, 2)
    rows += [
        (url, None)
        for url in (
            "http://new.spam.test",
            "http://me@a.shop.co.uk.:80",
            "http://10.0.0.1/",
            None,
        )
    ]
    return compute_host_reputation(with_clashing_columns(frame(spark, rows, OUTCOMES)))


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark, reputation):
    expected = {
        "0.spam.test": "block",
        "young.spam.test": "block",
        "hacked.site1.test": "block",
        "a.site1.test": "allow",
        "unlucky.site0.test": "allow",
        "never.seen": "allow",
    }
    classified_df = classify_urls(
        frame(spark, [(1, f"https://{host}/x") for host in expected], PAGES), reputation
    )
    assert dict(classified_df.select("host", "verdict").collect()) == expected


def test_unlabelled_host_inherits_domain_bad_rate(spark, reputation):
    assert (
        classify_urls(frame(spark, [(1, "http://new.spam.test")], PAGES), reputation)
        .first()
        .bad_rate
        > 0.7
    )


def test_registered_domains(reputation):
    domains = dict(reputation.rows.select("host", "domain").collect())
    assert [domains[host] for host in ("me@a.shop.co.uk.:80", "10.0.0.1", "")] == [
        "shop.co.uk",
        "10.0.0.1",
        "",
    ]


def test_public_suffix_list_supports_wildcards_exceptions_and_comments(spark):
    suffix_lines = [
        "// a comment",
        "",
        "io",
        "github.io",
        "co.id  trailing words",
        "*.ck",
        "!www.ck",
    ]
    expected = {
        "a.me.github.io": "me.github.io",
        "github.io": "github.io",
        "www.toko.co.id": "toko.co.id",
        "a.shop.any.ck": "shop.any.ck",
        "a.b.www.ck": "www.ck",
        "a.shop.co.uk": "co.uk",
    }
    outcomes_df = frame(
        spark, [(f"http://{host}/", None) for host in expected], OUTCOMES
    )
    actual = compute_host_reputation(
        outcomes_df, frame(spark, list(zip(suffix_lines)), "value string")
    )
    assert dict(actual.rows.select("host", "domain").collect()) == expected


def test_posteriors_match_reference_tree_traversal(spark, monkeypatch):
    def compute_evidence(path):
        """Return a node's bad and good page counts, and the discounted counts it contributes to its parent."""
        children = {
            host[: len(path) + 1] for host in page_counts if host[: len(path)] == path
        }
        counts = (
            page_counts[path]
            if path in page_counts
            else sum(compute_evidence(child)[1] for child in children)
        )
        return counts, counts * 8 / (7 + counts.sum())

    def compute_posterior(path):
        counts, discounted_counts = compute_evidence(path)
        if not path:
            return counts + 1
        leave_one_out = compute_posterior(path[:-1]) - discounted_counts
        return counts + leave_one_out * 7 / (leave_one_out.sum() + 8)

    monkeypatch.setattr(url_filter, "_prior_strength", lambda groups, parent: 7.0)
    rng = np.random.default_rng(0)
    page_counts = {
        (f"s{n % 2}", f"d{n % 6}", f"h{n}"): rng.integers((0, 1), 9) for n in range(20)
    }
    path_by_host = {".".join(reversed(path)): path for path in page_counts}
    rows = [
        row
        for host, path in path_by_host.items()
        for row in make_host_outcomes(host, *page_counts[path].tolist())
    ]
    actual = compute_host_reputation(frame(spark, rows, OUTCOMES)).rows.collect()
    assert {row.host: [row.alpha, row.beta] for row in actual} == {
        host: pytest.approx(compute_posterior(path).tolist())
        for host, path in path_by_host.items()
    }


def test_first_rule_takes_precedence_among_equal_length_rules(spark, reputation):
    pages_df = frame(spark, [(1, "http://a.test/x/")], PAGES)
    rules = [UrlRule("block", "a.test"), UrlRule("allow", "test", "/x/")]
    assert [
        classify_urls(pages_df, reputation, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_recovers_prior_strength_from_simulated_data(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 80, 3000)
    bad_counts = rng.binomial(sizes, rng.beta(0.2 * 25, 0.8 * 25, len(sizes)))
    rows = [
        (i % 20, float(size), float(bad_count))
        for i, (size, bad_count) in enumerate(zip(sizes, bad_counts))
    ]
    groups_df = frame(spark, rows, "domain int, labelled double, bad double")
    assert url_filter._prior_strength(groups_df, ["domain"]) == pytest.approx(
        25, rel=0.15
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (2.0, 2.0),
        (3.0, 40.0),
        (40.0, 3.0),
        (5.0, 1.0),
        (500.0, 900.0),
        (0.01, 5.0),
        (5.0, 0.01),
    ]
    bounds_df = frame(spark, shapes, "a double, b double").withColumn(
        "floor", beta_lower_bound(col("a"), col("b"), 0.95)
    )
    for alpha, beta, lower_bound in bounds_df.collect():
        quantile = np.quantile(
            np.random.default_rng(0).beta(alpha, beta, 400_000), 0.05
        )
        assert (
            lower_bound == pytest.approx(quantile, abs=0.01)
            if min(alpha, beta) >= 1
            else lower_bound <= quantile
        )


def test_detects_junk_pages(spark):
    expected = {
        "<p>Plain words &amp; more</p><script>a=b||c||d||e</script>": False,
        "<p>WIN!! NOW$$$ here</p>": True,
        "<script" * 20_000: None,
        "<p> </p>": None,
        None: None,
    }
    actual_df = frame(spark, list(zip(expected)), "html string").select(
        "html", is_junk_page(col("html"))
    )
    assert dict(actual_df.collect()) == expected


def test_empty_tables(spark):
    empty_reputation = compute_host_reputation(frame(spark, [], OUTCOMES))
    assert (
        classify_urls(frame(spark, [(1, "http://a.test/")], PAGES), empty_reputation)
        .first()
        .verdict
        == "allow"
    )
    assert classify_urls(frame(spark, [], PAGES), empty_reputation).count() == 0
