"""Arrow UDFs that extract fields from the `html` column for each page type.

Each extractor takes the pages' SparkSession (the active one by default) and limits its Arrow batch size.
"""

import re
from collections.abc import Callable
from itertools import batched
from typing import Any
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from shelfrank.functions.markup import DOCUMENT_ROOT, Page
from shelfrank.session import limit_batch_bytes

_RESULT_BATCH_SIZE = 128
_SCORE_CELL_STYLE = "text-align: center"
_ABSOLUTE_URL = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")


def _string_struct_type(*names: str) -> pa.DataType:
    return pa.struct([(name, pa.string()) for name in names])


def _parse_pages(
    parse_fn: Callable[..., Any], return_type: pa.DataType, *columns: pa.Array
) -> pa.Array:
    """Parse pages lazily and convert results in small batches, as Python objects use far more memory than Arrow."""
    rows = ([value.as_py() for value in row] for row in zip(*columns))
    results = (
        None if html is None else parse_fn(Page(html), *extra_args)
        for html, *extra_args in rows
    )
    chunks = [
        pa.array(batch, return_type) for batch in batched(results, _RESULT_BATCH_SIZE)
    ]
    return pa.chunked_array(chunks, return_type).combine_chunks()


def _extract_from_html(
    spark: SparkSession | None,
    parse_fn: Callable[..., Any],
    return_type: pa.DataType,
    *extra_columns: str,
) -> Column:
    """Apply `parse_fn(page, *extra_args)` to each row's parsed `html`, returning null for failed fetches."""

    def read_batch(*columns: pa.Array) -> pa.Array:
        results = _parse_pages(parse_fn, return_type, *columns)
        pa.default_memory_pool().release_unused()
        return results

    limit_batch_bytes(spark or SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and parse each page twice.
    extractor = arrow_udf(read_batch, from_arrow_type(return_type)).asNondeterministic()
    return extractor("html", *extra_columns)


def _parse_result_page(page: Page) -> tuple:
    blocks = [
        (
            page.attribute(block, "id"),
            page.attribute(page.first(block, "a", "class", "white"), "href"),
            page.attribute(
                page.first(page.first(block, "div", "class", "gallery"), "a"), "href"
            ),
            page.text(page.first(block, "a", "class", "go")),
        )
        for block in page.all(DOCUMENT_ROOT, "div", "class", "product")
    ]
    return (
        page.attribute(page.last(DOCUMENT_ROOT, "a", "aria-label", "Next"), "rel"),
        blocks,
    )


def extract_result_page(spark: SparkSession | None = None) -> Column:
    """Extract `last_arrow` (the `rel` attribute of the last-page link) and the raw product `blocks`."""
    block_type = _string_struct_type("product_id", "href", "image_url", "price_text")
    return _extract_from_html(
        spark,
        _parse_result_page,
        pa.struct([("last_arrow", pa.string()), ("blocks", pa.list_(block_type))]),
    )


def _parse_spec_cells(page: Page) -> list[tuple[str, str | None]]:
    return [
        (page.text(header), page.text(page.first(row, "td")))
        for row in page.all(page.first(DOCUMENT_ROOT, "div", "id", "specs"), "tr")
        if (header := page.first(row, "th", "scope", "row")) is not None
    ]


def extract_spec_cells(spark: SparkSession | None = None) -> Column:
    """Extract `raw_label` and `raw_value` from each labelled row of the spec tables."""
    return _extract_from_html(
        spark,
        _parse_spec_cells,
        pa.list_(_string_struct_type("raw_label", "raw_value")),
    )


def _resolve_url(url: str, href: str | None) -> str | None:
    if href is None or _ABSOLUTE_URL.match(href):
        return href
    try:
        return urljoin(url, href)
    except ValueError:
        return None


def _parse_offer(page: Page, url: str) -> tuple | None:
    results = page.first(DOCUMENT_ROOT, "div", "id", "results")
    offer = page.first(
        page.first(results, "div", "class", "panel"), "div", "class", "row"
    )
    if offer is None:
        return None
    href = page.attribute(page.first(offer, "a", "class", "price"), "href")
    return page.attribute(page.last(offer, "img"), "alt"), _resolve_url(url, href)


def extract_first_offer(spark: SparkSession | None = None) -> Column:
    """Extract the `seller` and `offer_url` (resolved against `url`) of a product page's first offer."""
    return _extract_from_html(
        spark, _parse_offer, _string_struct_type("seller", "offer_url"), "url"
    )


def _parse_score_cells(page: Page) -> tuple:
    cells = page.all(DOCUMENT_ROOT, "td", "style", _SCORE_CELL_STYLE) or [None]
    return page.text(page.first(cells[0], "span")), page.text(
        page.first(cells[-1], "span")
    )


def extract_score_cells(spark: SparkSession | None = None) -> Column:
    """Extract a benchmark page's `first_cell` and `last_cell` scores as strings."""
    return _extract_from_html(
        spark, _parse_score_cells, _string_struct_type("first_cell", "last_cell")
    )
