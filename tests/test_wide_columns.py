"""Tests for pivoting spec sheets with many labels to wide format."""

from shelfrank.operators.specs import spec_columns


def test_many_labels_share_one_map_lookup_expression(spark, plan):
    sheets_df = spark.range(2).selectExpr(
        "id", "IF(id = 0, map('l3', 'x', 'l79', '', 'other', 'y'), NULL) AS specs"
    )
    wide_df = spec_columns(
        sheets_df, {f"c.{index}": f"l{index}" for index in range(80)}
    )
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in wide_df.collect()
    ]
    assert len(wide_df.columns) == 81 and non_null_fields == [
        {"id": 0, "c.3": "x", "c.79": ""},
        {"id": 1},
    ]
    assert plan(wide_df).count("element_at") == 1
