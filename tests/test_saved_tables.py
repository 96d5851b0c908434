"""Tests for saved tables, the workspace and the shared folder."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfrank.sources import backups
from shelfrank.sources.keyed_csv import KeyedCsvTable
from shelfrank.sources.saved import KeyedTable, PartitionedTable, SavedTable
from shelfrank.sources.schemas import (
    LONG,
    TEXT,
    SchemaError,
    schema,
    create_small_dataframe,
)
from shelfrank.sources.workspace import Workspace
from tests.support import assert_rows

KEY_VALUE_SCHEMA = schema(key=LONG, value=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(spark, rows, KEY_VALUE_SCHEMA)


def test_failed_write_is_never_read_or_reused(spark, pairs, tmp_path):
    with pytest.raises(Exception, match="stopped"):
        SavedTable(spark, str(tmp_path)).save(
            pairs((1, "a")).selectExpr("key", "string(raise_error('stopped')) AS value")
        )
    pairs((2, "written but not committed")).write.parquet(
        str(tmp_path / "version=1"), "append"
    )
    table = SavedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_rows(table.materialize(lambda: pairs((3, "c"))), [(3, "c")])


def test_materialize_recomputes_only_when_forced_and_keeps_timestamped_backup(
    spark, pairs, tmp_path
):
    SavedTable(spark, str(tmp_path)).save(pairs((1, "old")))
    table = SavedTable(spark, str(tmp_path))
    assert_rows(table.materialize(lambda: pytest.fail("computed")), [(1, "old")])
    assert_rows(table.materialize(lambda: pairs((1, "new")), force=True), [(1, "new")])
    assert_rows(table.read_version(table.versions[0]), [(1, "old")])
    assert table.versions[0].saved_at.endswith("Z")


def test_save_overwrites_only_affected_partitions(spark, pairs, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "key")
    assert_rows(table.read(), [])
    table.save(pairs((1, "a"), (2, "b"), (2, "c")))
    table.save(pairs((2, "d")))
    assert table.read().dtypes == [("key", "bigint"), ("value", "string")]
    assert_rows(table.read(), [(1, "a"), (2, "d")])


def test_upserts_replace_all_rows_of_a_key_across_compactions(spark, pairs, tmp_path):
    for batch in [
        [(1, "a"), (1, "b"), (2, "c")],
        [(3, "d"), (3, "e")],
        [(1, "f")],
        [],
        [(4, "g")],
    ]:
        table = KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=3
        )
        table.save(pairs(*batch))
    assert_rows(table.read(), [(1, "f"), (2, "c"), (3, "d"), (3, "e"), (4, "g")])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_keyed_csv_has_unnamed_key_column_and_escapes_quotes(spark, pairs, tmp_path):
    KeyedCsvTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).save(
        pairs((1, '15.6", mat'), (2, ""))
    )
    [file] = tmp_path.glob("version=1/*.csv")
    assert file.read_text() == ',value\n1,"15.6"", mat"\n2,\n'


def test_backups_can_be_read_directly_from_folder(spark, tmp_path):
    (tmp_path / "listing_7.csv").write_text(",url,prix\np1,u,9.5\n")
    records_df = backups.read_backup_folder(spark, str(tmp_path))
    assert_rows(
        records_df.select("snapshot_ts", "product_id", "image_url", "price"),
        [(7, "p1", None, 9.5)],
    )


def test_schema_error_reports_mismatched_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"cpu_benchmark": ["fast"]}), tmp_path / "cpu_scores.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="cpu_name should be string but is missing; cpu_benchmark should be bigint",
    ):
        Workspace(spark, tmp_path).check("cpu_scores")
