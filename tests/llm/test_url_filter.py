"""Tests for URL filter rules and path templates. All hosts and URLs are synthetic."""

from pyspark.sql.functions import col

from filmstrata.llm.queries import URL_RULES
from filmstrata.llm.url_filter import classify_urls, learn_templates
from filmstrata.session import create_metadata_df
from tests.llm.support import SYLLABLES, with_clashing_columns
from tests.support import sort_rows, collect_sorted

# Maps each URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://A.Example.NET/en/7?x=/de/": (
        "a.example.net",
        "/en/7",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/7": ("example.net", "/EN/7", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "https://example.net": ("example.net", "", None, "allow"),
    "https://example.net:80/#/a": ("example.net:80", "/", None, "allow"),
    "https://magnet/a": ("magnet", "/a", None, "allow"),
    "x://ÉX.org/fr/\nb://net/": ("Éx.org", "/fr/\nb://net/", "org/fr/", "allow"),
    "://example.com/de/"
    + "a/" * 5000: ("example.com", "/de/" + "a/" * 5000, "example.com/de/", "block"),
    "example.net/a": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, rows):
    return create_metadata_df(spark, rows, "url string, is_bad boolean")


def test_applies_longest_matching_rule_with_edge_cases_and_column_name_collisions(
    spark,
):
    tree = learn_templates(pages(spark, []), col("is_bad"))
    input_df = with_clashing_columns(
        pages(spark, [(url, None) for url in URL_RULE_CASES] * 2)
    )
    result_df = classify_urls(input_df, tree, URL_RULES).select(
        "url", "host", "path", "rule", "verdict", "segments"
    )
    assert collect_sorted(result_df) == sort_rows(
        [(url, *expected, "extra") for url, expected in URL_RULE_CASES.items()] * 2
    )
    assert classify_urls(pages(spark, []), tree).isEmpty()


def test_merges_similar_branches_and_blocks_low_quality_templates(spark):
    sections = {"news": 10, "sport": 10, "arts": 10, "food": 10, "cars": 10, "tips": 10}
    rows = [
        (f"https://a.test/{name}/{n}.html", n % interval == 0)
        for name, interval in sections.items()
        for n in range(60)
    ]
    rows += [(f"https://a.test/tag/{slug}", True) for slug in SYLLABLES] + [
        ("https://a.test/once/more/here", True)
    ]
    rows += [(f"https://spam.test/{n}/offer", True) for n in range(30)]
    rows += [("https://b.test/tag/ba", None), (None, True)]
    tree = learn_templates(with_clashing_columns(pages(spark, rows)), col("is_bad"))

    expected = {
        "https://a.test/news/999.html": ("/*/*", "allow"),
        "https://a.test/travel/1.html": ("/*/*", "allow"),
        "https://a.test/tag/never-seen": ("/tag/*", "block"),
        "https://a.test/once/more/here": ("/*/*/*", "allow"),
        "https://spam.test/0a1b2c3d-4e5f-6a7b/offer/": ("/#/offer", "block"),
        "https://spam.test/a/b/c/d/e": ("/*/*/*/*/*", "block"),
        "https://b.test/tag/ba": ("/*/*", "allow"),
    }
    result_df = classify_urls(pages(spark, [(url, None) for url in expected]), tree)
    assert {
        url: tuple(rest)
        for url, *rest in collect_sorted(result_df.select("url", "template", "verdict"))
    } == expected
