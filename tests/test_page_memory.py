"""Tests for Python worker memory usage during page parsing. All pages are synthetic."""

import tracemalloc

import pyarrow as pa

from shelfrank.functions import extractors

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_page_batch_is_never_fully_materialized_as_python_objects(spark, monkeypatch):
    udf_funcs, arrow_udf = [], extractors.F.arrow_udf
    monkeypatch.setattr(
        extractors.F,
        "arrow_udf",
        lambda func, dtype: udf_funcs.append(func) or arrow_udf(func, dtype),
    )
    extractors.extract_spec_cells()
    values = [f"{number} € " * 300 for number in range(3000)]
    pages = pa.array(
        [
            *(
                f"<div id=specs><tr><th scope=row>Prix</th><td>{value}"
                for value in values
            ),
            None,
        ]
    )
    tracemalloc.start()
    try:
        cells = udf_funcs[0](pages)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cells.to_pylist() == [
        *([{"raw_label": "Prix", "raw_value": value}] for value in values),
        None,
    ]
    assert peak_bytes < pages.nbytes / 4


def test_arrow_batch_size_defaults_to_8_mib_unless_configured(spark, configure):
    configure({BATCH_SETTING: "1m"})
    extractors.extract_result_page()
    assert spark.conf.get(BATCH_SETTING) == "1m"
    spark.conf.unset(BATCH_SETTING)
    extractors.extract_result_page()
    assert spark.conf.get(BATCH_SETTING) == str(8 * 2**20)
