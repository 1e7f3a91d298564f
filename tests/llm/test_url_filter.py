import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df_with_conflicting_columns
from trackmill.llm import queries
from trackmill.llm.url_filter import UrlRule, filter_urls, propagate_trust
from trackmill.workspace import create_constant_table

# All hosts and pages are synthetic test data.
PAGES_SCHEMA = "url string, html string"


def links(*hosts: str) -> str:
    return "".join(
        f'<p><a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.COM/en/1?x=/#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://b.example.com?to=http://c.net/es/",
            "b.example.com",
            "",
            None,
            "allow",
        ),
        ("x://É.net/es/\nmore", "É.net", "/es/\nmore", "net/es/", "block"),
        ("http://d.net:80/es/", "d.net:80", "/es/", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    verdicts_df = filter_urls(
        make_df_with_conflicting_columns(
            spark, [(row[0], None) for row in expected], PAGES_SCHEMA
        ),
        queries.URL_RULES,
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_trust_propagates_forward_and_distrust_backward(spark):
    ignored_links = '<!-- <a href="//bad.test"> --><script>"<a href=//bad.test>"</script><a rel="nofollow" href="//bad.test">'
    pages = {
        "good.test": links("vouched.test", "VOUCHED.test", "good.test"),
        "bad.test": links("victim.test"),
        "vouched.test": links("bad.test"),
        "farm.test": "x" * 2_000_000 + "<A HREF=//bad.test>",
        "behind.test": links("farm.test"),
        "victim.test": ignored_links + '<a href="/bad.test">',
    }
    pages_df = make_df_with_conflicting_columns(
        spark,
        [(f"https://{host}/", html) for host, html in pages.items()],
        PAGES_SCHEMA,
    )
    rules = [
        UrlRule("allow", "good.test"),
        UrlRule("allow", "bad.test"),
        UrlRule("block", "bad.test"),
    ]
    assert_same_rows(
        filter_urls(pages_df, rules, damping=0.9).select(
            "host", "verdict", "trust", "distrust"
        ),
        [
            ("good.test", "allow", 1.0, 0.405),
            ("bad.test", "block", 0.81, 1.0),
            ("vouched.test", "allow", 0.9, 0.45),
            ("farm.test", "block", 0.0, 0.45),
            ("behind.test", "block", 0.0, 0.405),
            ("victim.test", "allow", 0.729, 0.0),
        ],
    )


def test_high_in_degree_does_not_dilute_distrust(spark):
    blocked = {f"farm{i}.test": links("bad.test") for i in range(3000)}
    blocked |= {"bad.test": "", "behind.test": links("farm0.test")}
    allowed = {
        "good.test": links("vouched.test"),
        "vouched.test": links("bad.test"),
        "directory.test": links("bad.test", *(f"other{i}.test" for i in range(9))),
    }
    pages_df = make_df_with_conflicting_columns(
        spark,
        [(f"https://{host}/", html) for host, html in (blocked | allowed).items()],
        PAGES_SCHEMA,
    )
    verdicts_df = filter_urls(
        pages_df, [UrlRule("allow", "good.test"), UrlRule("block", "bad.test")]
    )
    expected = dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")
    assert_same_rows(verdicts_df.select("host", "verdict"), expected.items())


@pytest.mark.usefixtures("as_if_large")
def test_scores_solve_the_pagerank_equations(spark):
    rng = np.random.default_rng(0)
    adjacency = rng.random((50, 50)) < 0.06
    adjacency[1:, 0] = True
    seeds = rng.random((50, 2)) * (rng.random((50, 2)) < 0.2)
    edges_df = create_constant_table(
        spark, np.argwhere(adjacency).tolist(), "host long, target long"
    )
    seeds_df = create_constant_table(
        spark,
        zip(range(50), *seeds.T, strict=True),
        "host long, trust double, distrust double",
    )
    actual = np.zeros((50, 2))
    for host, *scores in propagate_trust(
        edges_df, seeds_df, damping=0.2, steps=6
    ).collect():
        actual[host] = scores
    for column, matrix in enumerate([adjacency, adjacency.T]):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(50) - 0.2 * transition_matrix.T, seeds[:, column]
        )
        assert actual[:, column] == pytest.approx(expected, abs=1e-4)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        filter_urls(
            make_df_with_conflicting_columns(spark, [], PAGES_SCHEMA), []
        ).collect()
        == []
    )


def test_query_returns_verdict_for_every_page(spark, small_data):
    verdicts_df = queries.url_verdicts(spark, small_data)
    assert_same_rows(
        verdicts_df.select("page_id"),
        queries.read_corpus_table(spark, small_data, "pages").select("page_id"),
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(
        row.verdict == verdict_by_rule[row.rule]
        for row in verdicts_df.dropna().collect()
    )
