"""Tests for order-dependent operators on groups that span several partitions."""

import random
from statistics import median

import pytest

from shelfrank.operators import dominance, ordering
from shelfrank.operators.listings import expected_pages
from shelfrank.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    schema,
    create_small_dataframe,
)
from tests.support import assert_rows, group_by_key

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = [
        *["hot"] * 300,
        *(f"{rng.choice('az')}{rng.randrange(30)}" for _ in range(100)),
    ]
    rng.shuffle(keys)
    return [
        (key, row_id, rng.choice([None, *[float(rng.randrange(400))] * 9]))
        for row_id, key in enumerate(keys)
    ]


@pytest.fixture
def frame(spark, rows):
    return create_small_dataframe(
        spark, rows, schema(key=TEXT, id=LONG, value=DOUBLE)
    ).repartition(3)


def test_number_rows(frame, rows):
    expected = [(*row, number) for number, row in enumerate(sorted(rows), start=1)]
    assert_rows(ordering.number_rows(frame, ["key", "id"], "number"), expected)


@pytest.mark.parametrize("by", [["key"], []])
@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_is_independent_of_window_group_limit_threshold(
    frame, rows, configure, by, threshold
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    groups = group_by_key(reversed(rows), lambda row: row[: len(by)]).values()
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:3], start=1)
    ]
    top_df = ordering.top_n(frame, by, ["-id"], 3, "place")
    assert_rows(top_df, expected)
    assert top_df.dtypes[-1] == ("place", "int")


def test_with_preceding_min(frame, rows):
    expected = [
        (
            *row,
            min(
                (
                    value
                    for key, _, value in rows[: row[1]]
                    if key == row[0] and value is not None
                ),
                default=None,
            ),
        )
        for row in rows
    ]
    assert_rows(
        ordering.with_preceding_min(frame, "key", ["id"], "value", "low"), expected
    )


def test_weighted_medians(frame, rows):
    groups = group_by_key(
        (row for row in rows if row[2] is not None for _ in range(1 + row[1] % 3)),
        lambda row: row[0],
    )
    expected = [
        (key, median(value for _, _, value in group)) for key, group in groups.items()
    ]
    assert_rows(
        ordering.exact_medians(frame, "key", "value", "middle", weight="1 + id % 3"),
        expected,
    )


def test_expected_pages_generates_each_page_of_large_catalog_once(spark):
    counts = create_small_dataframe(
        spark,
        [(1, "big/", 20_001), (1, "none/", 0)],
        schema(crawl_ts=LONG, catalog_url=TEXT, last_page=INT),
    )
    summary = expected_pages(counts).selectExpr(
        "count(*)", "count(DISTINCT page_no)", "min(page_no)", "max(page_no)"
    )
    assert_rows(summary, [(20_001, 20_001, 1, 20_001)])


def test_value_tiers_with_price_correlated_specs_and_large_pareto_front(spark):
    rng = random.Random(4)
    specs = [
        (rng.randrange(40), rng.randrange(9), rng.randrange(20) / 2) for _ in range(300)
    ]
    products = [
        (f"p{index}", float(sum(spec) + rng.randrange(1, 12)), *spec)
        for index, spec in enumerate(specs + specs[:40])
    ]
    products_df = create_small_dataframe(
        spark,
        products,
        schema(
            product_id=TEXT,
            price=DOUBLE,
            cpu_benchmark=LONG,
            gpu_benchmark=LONG,
            ram_gb=DOUBLE,
        ),
    )

    def dominates(left, right):
        return (
            left[1:] != right[1:]
            and left[1] <= right[1]
            and all(a >= b for a, b in zip(left[2:], right[2:]))
        )

    expected, remaining = [], set(products)
    for tier in (1, 2, 3):
        front = {
            product
            for product in remaining
            if not any(dominates(other, product) for other in remaining)
        }
        expected += [(product, tier, *values) for product, *values in front]
        remaining -= front
    assert_rows(dominance.value_tiers(products_df, 3), expected)
