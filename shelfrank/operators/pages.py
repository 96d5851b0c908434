"""Deduplicate fetch attempts, look up pages, and compute crawl health metrics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfrank.functions.sql import to_columns, literal
from shelfrank.functions.times import hour_start
from shelfrank.operators.addresses import (
    ADDRESS_COLUMNS,
    read_rows_by_address,
    with_address,
)
from shelfrank.operators.joins import skew_safe_join, broadcast_materialized_if_small
from shelfrank.operators.ordering import newest
from shelfrank.session import (
    repartition_small_input,
    checkpoint_reliably,
    materialize_as_parquet,
)

FETCH_ORDER = ("fetched_at", "fetch_id")


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Filter to fetches that returned HTML, repartitioning small inputs for parsing."""
    return repartition_small_input(fetches.filter("html IS NOT NULL"))


def get_latest_fetches(
    parsed_pages: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = ("url",),
    wanted: DataFrame | None = None,
) -> DataFrame:
    """Return `fetch_id` and `columns` from each page's latest fetch, optionally only for pages in `wanted`.

    Callers parse the pages first. This wastes some work on the few superseded fetches, but only the
    small extracted fields are shuffled, never the raw HTML.
    """
    latest = newest(parsed_pages, by, FETCH_ORDER, ["fetch_id", *columns])
    return (
        latest
        if wanted is None
        else latest.join(wanted.select(*by).distinct(), list(by), "left_semi")
    )


def build_fetch_index(fetches: DataFrame) -> DataFrame:
    """Return the `url`, timestamp, ID and row address of each successful fetch in a scan of the page store."""
    return (
        with_address(fetches)
        .filter("html IS NOT NULL")
        .select("url", *FETCH_ORDER, *ADDRESS_COLUMNS)
    )


def look_up_pages(
    wanted: DataFrame, fetches: DataFrame, fetch_index: DataFrame
) -> DataFrame:
    """Add the latest `fetch_id` and `html` for each `url` in `wanted`, or nulls if no fetch succeeded.

    `fetches` is a scan of the page store, and `fetch_index` holds the eligible rows of `build_fetch_index`.
    The latest fetch is selected from the index, so no aggregate or checkpoint contains HTML, files with
    no selected fetch are skipped, and superseded or unrequested pages are filtered out during the scan.
    """
    selected = materialize_as_parquet(
        skew_safe_join(wanted, get_latest_fetches(fetch_index, ADDRESS_COLUMNS), "url")
    )
    pages = read_rows_by_address(
        fetches, selected.filter("fetch_id IS NOT NULL")
    ).select(*ADDRESS_COLUMNS, "html")
    unmatched = selected.filter("fetch_id IS NULL").selectExpr(
        "*", "string(NULL) AS html"
    )
    return unmatched.unionByName(
        pages.join(broadcast_materialized_if_small(selected), ADDRESS_COLUMNS)
    ).drop(*ADDRESS_COLUMNS)


def with_attempt_counts(
    pages: DataFrame, fetches: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each page's number of fetch `attempts`, including failed ones."""
    attempt_counts = fetches.groupBy(*by).agg(expr("count(DISTINCT fetch_id) AS tried"))
    return pages.join(attempt_counts, list(by), "left").selectExpr(
        "* EXCEPT (tried)", "coalesce(tried, 0) AS attempts"
    )


def hourly_health(page_stores: Mapping[str, DataFrame]) -> DataFrame:
    """Count attempts, failures, and failures recovered within an hour, per page store and hour.

    A failure is recovered if the URL's last success in the same hour follows it, or its first success in the
    next hour is at most an hour later. Keeping two timestamps per URL and hour avoids a range join of all attempts.
    """
    tagged_fetches = [
        fetches.selectExpr(
            f"{literal(source)} AS source",
            "fetch_id",
            "url",
            "fetched_at",
            "html IS NULL AS failed",
        )
        for source, fetches in page_stores.items()
    ]
    attempts = checkpoint_reliably(
        reduce(DataFrame.unionByName, tagged_fetches)
        .distinct()
        .selectExpr("* EXCEPT (fetch_id)", f"{hour_start('fetched_at')} AS hour_start")
    )
    join_keys = ["source", "url", "hour_start"]
    successes = (
        attempts.filter("NOT failed")
        .selectExpr(
            "source",
            "url",
            "fetched_at",
            "posexplode(array(hour_start, hour_start - INTERVAL 1 HOUR))",
        )
        .groupBy("source", "url", expr("col AS hour_start"))
        .agg(
            *to_columns(
                "max(fetched_at) FILTER (WHERE pos = 0) AS last_in_hour",
                "min(fetched_at) FILTER (WHERE pos = 1) AS first_in_next_hour",
            )
        )
    )
    recoveries = (
        skew_safe_join(attempts.filter("failed"), successes, join_keys, "inner")
        .filter(
            "last_in_hour > fetched_at OR first_in_next_hour <= fetched_at + INTERVAL 1 HOUR"
        )
        .groupBy("source", "hour_start")
        .agg(expr("count(*) AS recovered"))
    )
    hourly_counts = attempts.groupBy("source", "hour_start").agg(
        *to_columns(
            "count(*) AS attempts",
            "count_if(failed) AS failures",
            "count(DISTINCT url) AS urls",
        )
    )
    return hourly_counts.join(recoveries, ["source", "hour_start"], "left").selectExpr(
        "* EXCEPT (recovered)",
        "coalesce(recovered, 0) AS recovered",
        "failures / attempts AS failure_rate",
    )
