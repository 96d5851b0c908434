"""Tests that the spec sheet similarity join avoids broadcasts, which would collect its tables on the driver."""

import pytest

from shelfrank.operators.duplicates import near_duplicates
from shelfrank.sources.schemas import INPUT_SCHEMAS
from tests.support import assert_rows, write_tables


@pytest.mark.parametrize("direct_limit", [64, 1])
def test_no_sheets_or_buckets_are_broadcast(
    spark, tmp_path, monkeypatch, plan, direct_limit
):
    sheet = dict.fromkeys(INPUT_SCHEMAS["spec_sheets"].names, "same")
    rows = [
        sheet | {"product_id": "a"},
        sheet | {"product_id": "b"},
        sheet | {"product_id": "c", "usb": "other"},
    ]
    sheets_df = spark.read.parquet(
        f"{write_tables(tmp_path, spec_sheets=rows)}/spec_sheets.parquet"
    )
    plans, checkpoint = [], type(sheets_df).checkpoint
    monkeypatch.setattr(
        type(sheets_df),
        "checkpoint",
        lambda df: plans.append(plan(df)) or checkpoint(df),
    )
    pairs_df = near_duplicates(sheets_df, direct_limit)
    assert "Broadcast" not in "".join([*plans, plan(pairs_df)])
    assert_rows(pairs_df, [("a", "b", 1.0), ("a", "c", 17 / 19), ("b", "c", 17 / 19)])
