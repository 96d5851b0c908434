"""Jobs minimize how much page store data is shuffled, parsed and rewritten. All pages are synthetic."""

import os
import re
from datetime import UTC, datetime, timedelta

import pytest

from shelfrank.operators import addresses
from shelfrank.plans import crawl, refresh, top_up
from shelfrank.plans.steps import extraction
from shelfrank.sources.schemas import INPUT_SCHEMAS, SPEC_LABELS
from shelfrank.sources.workspace import Workspace
from tests import by_hand
from tests.support import (
    assert_rows,
    read_table,
    sum_scan_metric,
    compute_reference_rows,
    stopped_before_commit,
    write_tables,
)

NOON = datetime(2017, 7, 1, 12)


def make_detail_page(fetch_id, url, **specs):
    rows = "".join(
        f"<tr><th scope=row>{label}</th><td>{value}</td></tr>"
        for label, value in specs.items()
    )
    return (
        fetch_id,
        url,
        NOON + timedelta(minutes=fetch_id),
        f"<div id=specs>{rows}" if specs else None,
    )


@pytest.fixture
def folders(tmp_path):
    listing = [(f"p{n}", f"u{n}", None, 500, 9) for n in (1, 2, 3)]
    return (
        write_tables(
            tmp_path / "my pages", current_listing=listing, listing_history=[]
        ),
        tmp_path / "out",
    )


@pytest.fixture
def deliver(folders, tmp_path):
    """Return a function that writes fetches to a named Parquet file in the page store."""

    def write_fetches(name, *fetches):
        store = tmp_path / "my pages" / "detail_pages.parquet"
        store.mkdir(exist_ok=True)
        write_tables(tmp_path, detail_pages=fetches)
        (store / f"{name}.parquet").write_bytes(
            (tmp_path / "detail_pages.parquet").read_bytes()
        )

    return write_fetches


def count_rows_per_version(spark, folders, table_name):
    """Return the row count of each version of a table."""
    table = Workspace(spark, *folders).table(table_name)
    return [table.read_version(version).count() for version in table.versions]


def test_page_lookup_does_not_shuffle_or_checkpoint_html(
    spark, folders, deliver, plan, monkeypatch
):
    deliver(
        "a",
        make_detail_page(1, "u1", a=1),
        latest := make_detail_page(2, "u1", a=2),
        latest,
        make_detail_page(3, "u1"),
        make_detail_page(4, "u2"),
    )
    persisted_dfs, df_class = [], type(spark.range(0))
    for method, wrap in (("checkpoint", lambda spy: spy), ("write", property)):
        original = getattr(getattr(df_class, method), "fget", getattr(df_class, method))
        monkeypatch.setattr(
            df_class,
            method,
            wrap(
                lambda df, original=original: persisted_dfs.append(df) or original(df)
            ),
        )
    pages = extraction.page_lookup(spark, *folders)
    assert_rows(
        pages,
        [
            ("u1", "p1", 2, latest[-1]),
            ("u2", "p2", None, None),
            ("u3", "p3", None, None),
        ],
    )
    assert persisted_dfs and not any("html" in df.columns for df in persisted_dfs)
    nodes = [
        node
        for df in (*persisted_dfs, pages)
        for node in plan(df, "formatted").split("\n\n")
    ]
    html_operators = {
        re.match(r"\s*\(\d+\) (\w+)", node)[1] for node in nodes if "html#" in node
    }
    assert "Scan" in html_operators and not any(
        re.search("Aggregate|Exchange|Sort", name) for name in html_operators
    )


def test_indexed_file_of_superseded_pages_is_not_reread(
    spark, folders, deliver, tmp_path
):
    deliver("a", latest := make_detail_page(3, "u1", a=3))
    deliver("b", make_detail_page(1, "u1", a=1), make_detail_page(2, "gone", a=2))
    extraction.page_lookup(spark, *folders)
    # Zero out the file so that any read would fail, preserving its size and modification time.
    superseded = tmp_path / "my pages" / "detail_pages.parquet" / "b.parquet"
    file_stat = superseded.stat()
    superseded.write_bytes(bytes(file_stat.st_size))
    os.utime(superseded, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    deliver("c", new_page := make_detail_page(4, "u2", a=4))
    pages = extraction.page_lookup(spark, *folders).select("product_id", "html")
    assert_rows(pages, [("p1", latest[-1]), ("p2", new_page[-1]), ("p3", None)])
    assert count_rows_per_version(spark, folders, "page_index") == [3, 1]


@pytest.mark.parametrize("kept", [False, True])
def test_page_lookup_returns_latest_page_before_cutoff(spark, folders, deliver, kept):
    deliver(
        "a",
        make_detail_page(1, "u1", a=1),
        make_detail_page(2, "u1"),
        make_detail_page(3, "u1", a=3),
        make_detail_page(4, "u2", a=4),
    )
    cutoff_ts = int(NOON.replace(tzinfo=UTC).timestamp()) + 180
    pages = extraction.page_lookup(
        spark, folders[0], folders[1] if kept else None, before=cutoff_ts
    )
    assert_rows(
        pages.select("product_id", "fetch_id"), [("p1", 1), ("p2", None), ("p3", None)]
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_read_rows_by_address_finds_rows_and_prunes_files(
    spark, folders, deliver, configure, monkeypatch, limit
):
    for file_index in range(3):
        deliver(
            file_index,
            *(make_detail_page(200 * file_index + n, "u") for n in range(200)),
        )
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(addresses, "_MOST_BROADCAST_WORDS", limit)
    monkeypatch.setattr(addresses, "_MOST_NAMED_FILES", limit)
    scan = Workspace(spark, *folders).source("detail_pages")
    fetch_ids = (200, 263, 264, 399)
    matched_df = addresses.read_rows_by_address(
        scan, addresses.with_address(scan).filter(f"fetch_id IN {fetch_ids}")
    ).select("fetch_id")
    assert_rows(matched_df, zip(fetch_ids))
    assert sum_scan_metric(matched_df, "numOutputRows") == 3 + (200 if limit else 600)


def test_rerun_parses_only_new_page(spark, folders, deliver):
    deliver(
        "a",
        make_detail_page(1, "u1", Poids=1),
        make_detail_page(2, "u1", Poids=2),
        make_detail_page(3, "u2", Poids=3),
        make_detail_page(4, "gone", Poids=4),
    )
    with stopped_before_commit("page_extracts", 1):
        refresh.refresh_specs(spark, *folders)
    refresh.refresh_specs(spark, *folders)
    write_tables(
        folders[0],
        current_listing=[(f"p{n}", f"u{n}", None, 400, 10) for n in (1, 2, 3)],
    )
    refresh.refresh_specs(spark, *folders)
    deliver(
        "b",
        make_detail_page(5, "u1", Poids=2),
        make_detail_page(6, "u2", Poids=6),
        make_detail_page(7, "u3", Poids=6),
        make_detail_page(8, "u2"),
    )
    weights = refresh.refresh_specs(spark, *folders).select(
        "product_id", "price", "poids"
    )
    assert_rows(weights, [("p1", 400.0, "2"), ("p2", 400.0, "6"), ("p3", 400.0, "6")])
    assert (
        count_rows_per_version(spark, folders, "page_extracts"),
        count_rows_per_version(spark, folders, "page_index"),
    ) == ([2, 1], [4, 3])


def test_overwriting_file_invalidates_its_previous_pages(spark, folders, deliver):
    deliver("a", make_detail_page(1, "u1", Poids=1))
    deliver("b", make_detail_page(2, "u1", Poids=2), make_detail_page(3, "u2", Poids=3))
    crawl.spec_extract(spark, *folders)
    deliver("b", make_detail_page(3, "u2", Poids=3))
    assert_rows(
        crawl.spec_extract(spark, *folders),
        [("u1", "poids", "1"), ("u2", "poids", "3")],
    )


def test_stored_extracts_match_reference_parser(spark, tables, tmp_path):
    expected = [
        (url, *pair)
        for url, sheet in by_hand.extract_sheets_by_url(tables).items()
        for pair in sheet.items()
    ]
    assert_rows(crawl.spec_extract(spark, tables, tmp_path), expected)


def test_new_spec_label_rewrites_only_changed_products(spark, folders, deliver):
    deliver(
        "a",
        make_detail_page(1, "u1", Poids=1),
        make_detail_page(2, "u2", Poids=2, Ancien="x"),
    )
    refresh.widen_spec_table(spark, *folders)
    deliver(
        "b",
        make_detail_page(
            3, "u2", **{"Poids": 2, "Version": "b", "Wi-Fi, `5` GHz": "oui"}
        ),
    )
    write_tables(
        folders[0], current_listing=[(f"p{n}", f"u{n}", None, 400, 10) for n in (1, 2)]
    )
    with stopped_before_commit("wide_spec_members", 2):
        refresh.widen_spec_table(spark, *folders)
    wide_df = refresh.wide_spec_table(Workspace(spark, *folders))
    assert wide_df.columns[5:] == ["poids", "version", "wi-fi,_`5`_ghz"]
    assert_rows(
        wide_df,
        [
            ("p1", "u1", None, 400.0, 10, "1", None, None),
            ("p2", "u2", None, 400.0, 10, "2", "b", "oui"),
        ],
    )
    assert count_rows_per_version(spark, folders, "wide_specs") == [3, 1]


def run_incremental_refresh(tables, folder):
    """Return the expected rows of an incremental refresh and a folder with the expected spec sheets and scores."""
    listing = by_hand.get_latest_listing(tables)
    sheets_by_url = by_hand.extract_sheets_by_url(tables)
    sheets = {row.product_id: vars(row) for row in read_table(tables, "spec_sheets")}
    sources = {}
    for product, url, *_ in listing:
        parsed_specs = dict(
            zip(SPEC_LABELS, by_hand.get_spec_values(sheets_by_url.get(url, {})))
        )
        if any(sheets.get(product, {}).get(name) is not None for name in SPEC_LABELS):
            sources[product] = "stored"
        elif any(value is not None for value in parsed_specs.values()):
            sources[product], sheets[product] = (
                "page",
                sheets.get(product, {"product_id": product}) | parsed_specs,
            )
    table_rows = {"spec_sheets": sheets.values(), "current_listing": listing}
    chip_results = []
    for table, column in (
        ("cpu_scores", "processeur"),
        ("gpu_scores", "puce_graphique_dediee"),
    ):
        chip_names = [sheets.get(row[0], {}).get(column) for row in listing]
        scores = dict(vars(row).values() for row in read_table(tables, table))
        unscored = {
            name for name in chip_names if name is not None and not scores.get(name)
        }
        scores |= {
            name: score for name, _, score in getattr(by_hand, table)(tables, unscored)
        }
        table_rows[table] = scores.items()
        chip_results.append(
            [(scores.get(name), name in unscored) for name in chip_names]
        )
    history = [
        *compute_reference_rows(tables, "counted_prices"),
        *read_table(tables, "current_listing"),
    ]
    table_rows["listing_history"] = [
        (n, row.product_id, "u", None, row.price, n, NOON)
        for n, row in enumerate(history)
    ]
    expected_tables = write_tables(
        folder, **dict.fromkeys(INPUT_SCHEMAS, ()) | table_rows
    )
    totals = {
        row.product_id: (row.total, row.score)
        for row in compute_reference_rows(expected_tables, "score_catalog")
    }
    rows = [
        (
            product,
            sources.get(product, "none"),
            cpu[0],
            gpu[0],
            cpu[1] + gpu[1],
            *totals.get(product, (None, None)),
        )
        for (product, *_), cpu, gpu in zip(listing, *chip_results)
    ]
    return rows, expected_tables


@pytest.mark.also_on_sample
def test_incremental_refresh_fills_only_missing_data_and_is_idempotent(
    spark, tables, tmp_path
):
    (expected, expected_tables), folders = run_incremental_refresh(
        tables, tmp_path / "plain"
    ), (tables, tmp_path / "out")
    for _ in range(2):
        assert_rows(top_up.top_up_catalog(spark, *folders), expected)
    workspace = Workspace(spark, *folders)
    for name in ("spec_sheets", "cpu_scores", "gpu_scores"):
        assert_rows(
            workspace.current(name),
            [vars(row).values() for row in read_table(expected_tables, name)],
        )
    parsed_counts = count_rows_per_version(spark, folders, "page_extracts")
    assert len(parsed_counts) <= 1 and sum(parsed_counts) <= sum(
        row[1] != "stored" for row in expected
    )
    urls = {row[0]: row[1] for row in by_hand.get_latest_listing(tables)}
    to_fetch = (
        workspace.table("top_up_frontier")
        .read()
        .filter("kind = 'detail'")
        .select("url")
    )
    assert_rows(to_fetch, {(urls[row[0]],) for row in expected if row[1] == "none"})
