"""Tests for URL filtering with site rules and a blocklist. All URLs are synthetic."""

import re
from random import Random

import pytest

from shelfrank.llm.__main__ import main
from shelfrank.llm.queries import SITE_RULES
from shelfrank.llm.url_filter import SiteRule, classify_urls, with_bloom_filter_hits
from tests.llm.corpus import to_sorted_tuples, create_dataframe, with_clashing_columns

PAGES = "page_id bigint, url string"
LIST = "url string"

RULE_MATCH_CASES = [
    (
        "https://Example.NET/en/a?x#y",
        "example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://a.b.example.net/EN/", "a.b.example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.net?q=/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://a.net:8080/", "a.net:8080", "/", None, "allow"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    (
        "x://É.example.com/de/http://b.org/fr/",
        "É.example.com",
        "/de/http://b.org/fr/",
        "example.com/de/",
        "block",
    ),
    (
        "://org/fr/" + "a\n" * 200_000,
        "org",
        "/fr/" + "a\n" * 200_000,
        "org/fr/",
        "allow",
    ),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    pages_df = with_clashing_columns(
        create_dataframe(spark, enumerate(case[0] for case in RULE_MATCH_CASES), PAGES)
    )
    blocklist_df = create_dataframe(
        spark, [(RULE_MATCH_CASES[0][0],), (None,), ("",), ("example.net/",)], LIST
    )
    actual_df = classify_urls(
        pages_df, with_clashing_columns(blocklist_df), SITE_RULES
    ).drop("listed")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in enumerate(RULE_MATCH_CASES)
    )


def test_rules_match_brute_force_on_random_urls(spark):
    rng, expected = Random(0), []
    parts = (
        ["http://", "", "://"],
        ["", "a.", "my"],
        ["", "example.", "EXAMPLE."],
        ["net", "com", "org", "net."],
    )
    parts += (["", "/", "/en/", "/de/", "/fr/", "/fr"], ["", "x", "?/en/", "#/"])
    urls = ["".join(map(rng.choice, parts)) for _ in range(1000)]
    for page_id, url in enumerate(urls):
        host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
        matching_rules = [
            (site + prefix, verdict)
            for verdict, site, prefix in SITE_RULES
            if f".{host.lower()}".endswith(f".{site}") and path.startswith(prefix)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        expected.append((page_id, host.lower(), path, *longest_match))
    actual_df = classify_urls(
        create_dataframe(spark, enumerate(urls), PAGES),
        create_dataframe(spark, [], LIST),
        SITE_RULES,
    )
    assert to_sorted_tuples(actual_df.drop("listed")) == to_sorted_tuples(expected)


def test_blocklist_matches_on_canonical_url(spark):
    equivalent_urls = [
        "http://bad.example/x?a=1&b=2",
        "https://me@WWW.Bad.example.:443/x/?b=2&utm_source=feed&a=1#top",
    ]
    other_urls = [
        "http://bad.example/x",
        "http://bad.example/X?a=1&b=2",
        "http://m.bad.example/x?a=1&b=2",
    ]
    rows = [*enumerate(equivalent_urls + other_urls), *[(None, equivalent_urls[0])] * 2]
    actual_df = classify_urls(
        create_dataframe(spark, rows, PAGES),
        create_dataframe(spark, [(equivalent_urls[0],)] * 2, LIST),
    ).select("page_id", "verdict")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (page_id, "block" if url in equivalent_urls else "allow")
        for page_id, url in rows
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).selectExpr(
        "id", "concat('site.example/', id) AS canonical"
    )
    hits_df = with_bloom_filter_hits(
        urls_df, urls_df.filter("id < 3200"), blocks=100
    ).filter("possible_hit")
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 3200)", "count_if(id >= 3200)"
    ).first()
    assert true_positives == 3200 and false_positives < 100


def test_join_removes_saturated_bloom_filter_false_positives_without_python_udfs(
    spark, spread_out
):
    pages_df = spark.range(3000).selectExpr(
        "id AS page_id", "concat('http://site.example/', id) AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("page_id % 3 = 0"), max_filter_bytes=64
    )
    assert sorted(
        row.page_id for row in classified_df.collect() if row.verdict == "block"
    ) == list(range(0, 3000, 3))
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    empty_df = create_dataframe(spark, [], PAGES)
    assert classify_urls(empty_df, empty_df, SITE_RULES).collect() == []
    assert (
        classify_urls(
            create_dataframe(spark, [(1, "http://a.example/")], PAGES), empty_df
        )
        .first()
        .verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_urls(empty_df, empty_df, [SiteRule("maybe", "net", "/")])


def test_cli_accepts_text_blocklist(spark, tmp_path):
    rows = [(1, "http://bad.example/"), (2, "http://good.example/")]
    create_dataframe(spark, rows, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    (tmp_path / "list.txt").write_text("https://www.bad.example\n")
    main(
        [
            "page_verdicts",
            f"--input={tmp_path}",
            f"--output={tmp_path}/out",
            f"--blocklist={tmp_path}/list.txt",
        ]
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out").select("page_id", "verdict")
    ) == [(1, "block"), (2, "allow")]
