"""URL filter tests. All URLs are synthetic test data."""

import random
import re

import pytest

from giftloom.llm import queries
from giftloom.llm.__main__ import main
from giftloom.llm.url_filter import Rule, TermBlocklist, classify_urls
from giftloom.runtime import create_local_df
from tests.llm.support import get_final_plan, with_conflicting_columns
from tests.support import collect_sorted_rows, sample_data_dir


def run_url_filter(spark, urls, *options):
    pages = with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id long, url string"),
        "host",
        "hits",
        "best",
    )
    return classify_urls(pages, *options).orderBy("page_id").collect()


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "https://example.net:80/x": ("example.net:80", "/x", None, "allow"),
        "https://internet/": ("internet", "/", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "x\n://É.example.com/de/\n1": (
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "http://porn.example.org/fr/": ("porn.example.org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, cases, queries.SITE_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_soft_terms_meeting_weight_threshold(
    spark,
):
    cases = {
        "http://a.example/XXX/1": (["xxx"], [], "block"),
        "http://a.example/%70orn4u": (["porn"], [], "block"),
        "http://a.example/?q=no_-prescription": (["no prescription"], [], "block"),
        "http://essex.example/specialist/alphabet": ([], [], "allow"),
        "http://casino.example/casino/casino": ([], ["casino"], "allow"),
        "http://casino.example/bonus": ([], ["bonus", "casino"], "block"),
        "http://a.example/buy-hot-tea": ([], ["buy", "hot"], "allow"),
        "http://a.example/" + "long/" * 100_000 + "warez": (["warez"], [], "block"),
    }
    assert [
        (row.strict_terms, row.soft_terms, row.verdict)
        for row in run_url_filter(spark, cases)
    ] == list(cases.values())


def test_overlapping_terms_match_per_term_regex_search(spark):
    rng = random.Random(0)
    weights = {"a": 0.25, "ab": 0.5, "b a": 1.0, "bab": 2.0}
    urls = ["".join(rng.choices("ab-1", k=12)) for _ in range(400)]
    for url, row in zip(
        urls, run_url_filter(spark, urls, (), TermBlocklist([], weights))
    ):
        expected_terms = [
            term
            for term in weights
            if re.search(f"(?<![ab]){term.replace(' ', '-+')}(?![ab])", url)
        ]
        assert (row.soft_terms, row.soft_weight) == (
            expected_terms,
            sum(map(weights.get, expected_terms)),
        )
        assert (row.verdict == "block") == (
            len(expected_terms) >= 2 and row.soft_weight >= 1
        )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule("allow", "x.example", "/"), Rule("block", "example", "/ab")]
    assert (
        run_url_filter(spark, ["http://x.example/ab"], rules, TermBlocklist([], {}))[
            0
        ].rule
        == "example/ab"
    )
    with pytest.raises(ValueError):
        run_url_filter(spark, [], [Rule("maybe", "example")])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    pages = create_local_df(
        spark, [(None, "xxx"), (1, "a"), (1, "a")], "page_id long, url string"
    )
    assert collect_sorted_rows(classify_urls(pages).select("page_id", "verdict")) == [
        (None, "block"),
        (1, "allow"),
        (1, "allow"),
    ]
    assert run_url_filter(spark, []) == []


def test_query_searches_once_avoids_shuffle_and_prunes_html_column(spark):
    verdicts = queries.url_verdicts(spark, sample_data_dir("sf0.01"))
    plan = get_final_plan(verdicts)
    assert "Exchange" not in plan and "html" not in plan and plan.count("search(") == 1
    assert verdicts.count() == 250


def test_cli_writes_verdicts(spark, tmp_path):
    main(
        [
            "url_verdicts",
            "--data",
            sample_data_dir("sf0.001"),
            "--output",
            str(tmp_path / "verdicts"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "verdicts"))
        .filter("verdict IN ('allow', 'block')")
        .count()
        == 50
    )
