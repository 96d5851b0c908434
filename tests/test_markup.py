"""Tests for element lookup within a page. All markup, valid or malformed, is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfrank.functions.markup import DOCUMENT_ROOT, Page
from tests import by_hand

FRAGMENTS = [
    *(
        "<div>",
        "</div>",
        "<DIV Class='a b' id=1>",
        '<div title="x > y" class="b">',
        "<div/>",
        "</DIV >",
    ),
    *(
        "<span class=a>",
        "</span>",
        "<br>",
        "</br>",
        "<img class=a/>",
        "</p>",
        "<div id class = 'a' id=2>",
    ),
    *(
        "text",
        " 1 < 2 ",
        "&amp;&euro;&#8364;",
        "<!-- <div class=a> -->",
        "<script>'<div>'</script>",
        "<!DOCTYPE html>",
    ),
]


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_lookups_match_reference_parse_tree(html):
    page, tree = Page(html), by_hand.tree(html)
    actual = [
        (
            page.attribute(div, "id"),
            page.text(div),
            page.text(page.last(div, "span", "class", "a")),
        )
        for div in page.all(DOCUMENT_ROOT, "div")
    ]
    assert actual == [
        (div["id"], div.text, div.last("span", cls="a").text)
        for div in tree.select("div")
    ]
    assert len(page.all(DOCUMENT_ROOT, "div", "class", "a")) == len(
        tree.select("div", cls="a")
    )


def test_lookups_on_missing_element_return_empty_results():
    page = Page("<p>text")
    assert (
        page.all(None, "p"),
        page.first(None, "p"),
        page.attribute(None, "id"),
        page.text(None),
    ) == ([], None, None, None)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        (
            "/go?id=4&currency=EUR&region=fr&param=1&copy=2",
            "/go?id=4&currency=EUR&region=fr&param=1&copy=2",
        ),
        ("/go?a=1&amp;copy=2&#38;b=&#xE9;&eacute;", "/go?a=1&copy=2&b=éé"),
        ("&copy 2017 &notit; &amp", "© 2017 &notit; &"),
    ],
)
def test_query_parameter_is_not_decoded_as_html_entity(written, meant):
    page = Page(f'<a href="{written}">')
    assert page.attribute(page.first(DOCUMENT_ROOT, "a"), "href") == meant


def test_unquoted_attribute_keeps_trailing_slash():
    page = Page("<a href=/catalog/>name</a>")
    link = page.first(DOCUMENT_ROOT, "a")
    assert (page.attribute(link, "href"), page.text(link)) == ("/catalog/", "name")


@pytest.mark.parametrize("ending", ['<a href="x', "<!-- <a>", "<script><a>", "</t"])
def test_truncated_markup_preserves_preceding_text(ending):
    page = Page(f"<td>value{ending}")
    assert (
        page.text(page.first(DOCUMENT_ROOT, "td")) == "value"
        and page.all(DOCUMENT_ROOT, "a") == []
    )


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<script ", "<li></b>", "<"]
)
def test_pathological_pages_parse_in_linear_time(piece):
    start = time.process_time()
    Page(piece * 100_000)
    assert time.process_time() - start < 10
