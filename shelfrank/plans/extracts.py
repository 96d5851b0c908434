"""Incremental spec sheet extraction, cached by page content digest.

`page_index` has a narrow row for each successful fetch, with the page's SHA-256, and ingests each file
in the page store once. `page_extracts` caches the parsed sheet for every digest requested so far.
A page is therefore parsed only if it is requested, is the latest for its URL, and is not already cached.
"""

from pyspark.sql import DataFrame

from shelfrank.operators import specs
from shelfrank.operators.addresses import (
    ADDRESS_COLUMNS,
    prune_to_files,
    read_rows_by_address,
    with_address,
)
from shelfrank.operators.joins import broadcast_materialized_if_small
from shelfrank.operators.ordering import newest
from shelfrank.operators.pages import FETCH_ORDER, get_latest_fetches
from shelfrank.session import (
    repartition_small_input,
    materialize_as_parquet,
    settle_counted,
)
from shelfrank.sources.saved import AppendedTable
from shelfrank.sources.schemas import (
    BINARY,
    LONG,
    TEXT,
    TEXT_MAP,
    TIMESTAMP_NTZ,
    schema,
)
from shelfrank.sources.workspace import Workspace

_INDEX_SCHEMA = schema(
    url=TEXT,
    fetched_at=TIMESTAMP_NTZ,
    fetch_id=LONG,
    file_path=TEXT,
    row_index=LONG,
    file_state=LONG,
    digest=BINARY,
)
_EXTRACTS_SCHEMA = schema(digest=BINARY, specs=TEXT_MAP)

_DIGEST_EXPR = "unhex(sha2(html, 256)) AS digest"
_FILE_STATE_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file_state"


def refresh_fetch_index(workspace: Workspace) -> DataFrame:
    """Update and return the fetch index, excluding stale rows from replaced or deleted files."""
    workspace.check("detail_pages")
    index = AppendedTable(workspace.spark, workspace.path("page_index"), _INDEX_SCHEMA)
    source_files = workspace.spark.read.load(
        workspace.source_path("detail_pages"), "binaryFile"
    )
    file_states = materialize_as_parquet(
        source_files.selectExpr("_metadata.file_path", _FILE_STATE_EXPR)
    )
    fingerprint = file_states.selectExpr(
        "hex(coalesce(bit_xor(file_state), 0))"
    ).first()[0]
    if not index.find(fingerprint):
        new_files = materialize_as_parquet(
            file_states.join(
                index.read().select("file_state").distinct(), "file_state", "left_anti"
            )
        )
        pages = with_address(
            prune_to_files(workspace.source("detail_pages"), new_files)
        ).filter("html IS NOT NULL")
        entries = pages.selectExpr(
            "url", *FETCH_ORDER, *ADDRESS_COLUMNS, _FILE_STATE_EXPR, _DIGEST_EXPR
        )
        index.save(
            entries.join(
                broadcast_materialized_if_small(new_files.select("file_state")),
                "file_state",
            ),
            fingerprint,
        )
    return index.read().join(
        broadcast_materialized_if_small(file_states.select("file_state")), "file_state"
    )


def extract_sheets_incrementally(
    workspace: Workspace, target_urls: DataFrame | None = None
) -> DataFrame:
    """Return the `specs` of each URL's latest page, if non-empty, optionally limited to `target_urls`.

    Only uncached pages are parsed, and their sheets are added to the cache.
    """
    extracts = AppendedTable(
        workspace.spark, workspace.path("page_extracts"), _EXTRACTS_SCHEMA
    )
    latest_pages = materialize_as_parquet(
        get_latest_fetches(
            refresh_fetch_index(workspace),
            ["digest", *ADDRESS_COLUMNS],
            wanted=target_urls,
        )
    )
    unique_pages = newest(latest_pages, ["digest"], ADDRESS_COLUMNS, ADDRESS_COLUMNS)
    uncached, uncached_count = settle_counted(
        unique_pages.join(extracts.read(), "digest", "left_anti")
    )
    if uncached_count:
        new_pages = repartition_small_input(
            read_rows_by_address(workspace.source("detail_pages"), uncached).select(
                "html"
            )
        )
        extracts.save(specs.parse_sheets(new_pages.selectExpr(_DIGEST_EXPR, "html")))
    return (
        latest_pages.join(extracts.read(), "digest")
        .filter("size(specs) > 0")
        .select("url", "specs")
    )


def get_page_sheets(
    workspace: Workspace, target_urls: DataFrame | None = None
) -> DataFrame:
    """Return sheets via `extract_sheets_incrementally`, or parse them in one pass if no later run could reuse the cache."""
    if workspace.is_kept:
        return extract_sheets_incrementally(workspace, target_urls)
    return specs.get_latest_sheets(workspace.source("detail_pages"), target_urls)
