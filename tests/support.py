"""Test helpers for writing small input datasets and comparing results."""

import functools
import math
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shelfrank.plans.sql import load_statements
from shelfrank.sources.files import Files
from shelfrank.sources.schemas import INPUT_SCHEMAS


def write_tables(folder, **tables):
    """Write input tables as Parquet. Rows are dicts (omitted columns are null) or tuples with every column."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(INPUT_SCHEMAS[name].names, row, strict=True))
            )
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(INPUT_SCHEMAS[name])),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def read_table(folder, name):
    """Read an input table as `SimpleNamespace` rows, replacing non-finite prices with None."""
    rows = [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    ]
    for row in rows:
        if getattr(row, "price", None) is not None and not math.isfinite(row.price):
            row.price = None
    return rows


@functools.cache
def stated(folder, name):
    """Run the reference SQL query `name` in DuckDB over an input folder and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(load_statements()[name]))


def compute_reference_rows(folder, name):
    """Return the result of the reference SQL query `name` as `SimpleNamespace` rows."""
    return [SimpleNamespace(**row) for row in stated(folder, name).to_pylist()]


def group_by_key(rows, key):
    """Group `rows` into a dict of lists keyed by `key(row)`."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_rows(result, expected):
    """Assert that a DataFrame or list contains exactly the expected tuples, in any order."""
    actual = sorted(
        map(tuple, result if isinstance(result, list) else result.collect()),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def assert_table(df, expected):
    """Assert that a DataFrame has the same columns, types and rows as an Arrow table."""
    assert [(field.name, field.type) for field in to_arrow_schema(df.schema)] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(df, [row.values() for row in expected.to_pylist()])


@contextmanager
def stopped_before_commit(table, version):
    """Expect the job inside to stop with that version of `table` written but not committed."""
    original_mark = Files.mark

    def mark_or_fail(fs, path):
        if f"/{table}/_commits/{version:06d}" in path:
            raise OSError("stopped for the test")
        original_mark(fs, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Files, "mark", mark_or_fail)
        yield


def count_table_versions(folder):
    """Count the committed versions of each table in an output folder."""
    return Counter(marker.parents[1].name for marker in folder.glob("*/_commits/0*"))


def sum_scan_metric(df, name):
    """Sum a metric over the Parquet scans of `df`, which must already have been collected with AQE disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(
        scan.metrics().apply(name).value()
        for scan in scans
        if scan.metrics().contains(name)
    )
