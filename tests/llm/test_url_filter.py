"""Tests for URL parsing, explicit rules and template tree fitting. All sites are synthetic."""

import pytest

from boomgate.llm import queries
from boomgate.llm.url_filter import (
    ALLOW,
    Rule,
    TreeSettings,
    fit_template_tree,
    with_url_verdicts,
)
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import write_corpus

SECTIONS = ["news", "sport", "arts", "travel", "food"]


@pytest.fixture(scope="module")
def tree(spark):
    rows = [
        (f"http://a.example/{section}/{n}.html", n % 10 > 0)
        for section in SECTIONS
        for n in range(40)
    ]
    rows += [
        (f"http://a.example/{section}/print/{n}", False)
        for section in SECTIONS
        for n in range(4)
    ]
    rows += [(f"http://a.example/tag/{'x' * n}", n % 10 == 0) for n in range(1, 60)]
    rows += [(f"http://b.example/tag/{n}/deep/er/still", True) for n in range(300)]
    rows += [(f"http://spam.example/buy-cheap-pills-{n}", False) for n in range(30)]
    rows += [
        ("http://once.example/page", False),
        ("http://a.example/news/1.html", None),
        (None, False),
    ]
    return fit_template_tree(
        make_df(spark, {"url": "string", "good": "boolean"}, rows),
        TreeSettings(levels=3),
    )


def test_unseen_urls_inherit_template_verdict(spark, tree):
    expected = {
        "http://a.example/news/777.html": ("/*/*", "allow"),
        "http://a.example/science/8.html": ("/*/*", "allow"),
        # Four bad pages per section are too few to block, but the merged sections have twenty.
        "http://A.example/science/print/9": ("/*/print/{n}", "block"),
        "http://a.example/tag/unseen": ("/tag/*", "block"),
        "http://a.example/tag/kept": ("/tag/*", "allow"),
        "http://a.example": ("", "allow"),
        "http://b.example/tag/5/deep/other": ("/tag/{n}/deep", "allow"),
        "http://spam.example/win-a-free-phone": ("/{slug}", "block"),
        "http://spam.example/about": ("", "block"),
        "http://once.example/page": ("/page", "allow"),
        "http://new.example/tag/x": ("", "allow"),
        None: ("", "allow"),
    }
    verdicts_df = with_url_verdicts(
        make_df(spark, {"url": "string"}, zip(expected)),
        tree,
        [Rule(ALLOW, "example", "/tag/k")],
    )
    assert {
        row.url: (row.template, row.verdict) for row in verdicts_df.collect()
    } == expected


def test_purity_is_smoothed_and_pages_are_counted_once(tree):
    expected_purity = pytest.approx(5 * tree.prior / 35)
    actual = collect_sorted_tuples(
        tree.nodes.filter("host = 'spam.example'"), "level", "n_pages", "purity"
    )
    assert actual == [(0, 30, expected_purity), (1, 30, expected_purity)]


def test_url_verdicts_parses_urls_and_applies_longest_matching_rule(spark, tmp_path):
    cases = [
        (
            "https://Blog.EXAMPLE.net/en/1?x=/y#z",
            "blog.example.net",
            "/en/1",
            "example.net/en/",
        ),
        ("http://example.net/EN/1", "example.net", "/EN/1", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://net/", "net", "/", "net/"),
        ("http://example.net?to=/en/", "example.net", "", None),
        ("http://planet/en/", "planet", "/en/", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        (
            "x://example.com/de/a\nb://c",
            "example.com",
            "/de/a\nb://c",
            "example.com/de/",
        ),
        ("http://example.com/de", "example.com", "/de", None),
        ("://É.org/fr/" + "a/" * 5000, "É.org", "/fr/" + "a/" * 5000, "org/fr/"),
        *[(url, "", "", None) for url in ("example.net/en/", "", None, None)],
    ]
    pages = [(page_id, url) for page_id, (url, *_) in enumerate(cases)]
    actual = sorted(
        queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages)).collect()
    )
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert [row[1:4] for row in actual] == [case[1:] for case in cases]
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.purity < 0.5 else "allow")
        for row in actual
    )
