"""Tests for reading CSV files across input splits. The malformed records are synthetic."""

import csv
import gzip
import io
from pathlib import Path
from random import Random

import pytest

from shelfrank.plans import prices, storage
from shelfrank.plans.steps.tables import snapshot_scan
from shelfrank.sources import backups, csv_folder, csv_records
from shelfrank.sources.csv_records import split_fields, read_records
from shelfrank.sources.schemas import INPUT_SCHEMAS, SchemaError, create_small_dataframe
from tests import awkward
from tests.support import assert_rows, write_tables

FIELDS = [
    "",
    "p1",
    "é漢",
    '15.6" x',
    '""',
    '"a,b"',
    '"one\ntwo"',
    '"\r\n\r\n"',
    '"say ""hi""\n,p9,""u"",1\n"',
    "9.5",
]


@pytest.fixture
def split_every(configure):
    def set_split_size(num_bytes):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": str(num_bytes),
                "spark.sql.files.maxPartitionNum": "8",
            }
        )
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    return set_split_size


def generate_large_backup(seed, num_records):
    rng = Random(seed)
    lines = [",url,image_url,prix\n"]
    for _ in range(num_records):
        lines.append(",".join(rng.choices(FIELDS, k=rng.choice([4, 4, 4, 4, 3, 5, 0]))))
        lines.append(rng.choice(["\n", "\r\n"]))
    return "".join(lines) + 'p2,"' + "a line longer than a range\n" * 200 + '",,1\n'


@pytest.mark.parametrize("range_bytes", [5, 64])
def test_split_reads_match_sequential_csv_reader_on_random_text(
    spark, tmp_path, split_every, range_bytes
):
    rng, expected = Random(range_bytes), []
    for file_no in range(12):
        text = (
            "".join(
                rng.choices(['"', '"', ",", "\n", "\r\n", "a", "é"], k=20 * file_no)
            )
            + "z"
        )
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())
        records = filter(None, csv.reader(io.StringIO(text, newline="")))
        expected += [
            (f"{file_no}.csv", record_no, fields)
            for record_no, fields in enumerate(records, start=1)
        ]
    split_every(range_bytes)
    rows = (
        read_records(spark, str(tmp_path))
        .filter("NOT oversized")
        .drop("oversized")
        .collect()
    )
    actual = [
        (Path(path).name, record_no, *csv.reader(io.StringIO(text, newline="")))
        for path, record_no, text in rows
    ]
    assert_rows(actual, expected)


def test_parallel_backup_read_matches_whole_file_rows_and_quarantine(
    spark, tmp_path, split_every
):
    files = [
        ("listing_9.csv", generate_large_backup(0, 3000)),
        *awkward.tables()["backup_files"],
    ]
    for name, text in files:
        (tmp_path / Path(name).name).write_bytes(text.encode())
    unsplit_df = backups.parse_backup_records(
        backups.filter_listing_backups(
            create_small_dataframe(spark, files, INPUT_SCHEMAS["backup_files"])
        )
    )
    expected = unsplit_df.drop("file_path").collect()
    assert {row.reason for row in expected} == {
        None,
        "no_id",
        "too_few_fields",
        "too_many_fields",
    }
    split_every(1000)
    partition_ids_df = spark.read.text(
        str(tmp_path / "listing_9.csv"), lineSep="\n"
    ).selectExpr("spark_partition_id()")
    assert partition_ids_df.distinct().count() >= 8
    assert_rows(
        backups.read_backup_folder(spark, str(tmp_path)).drop("file_path"), expected
    )


def test_lines_after_unclosed_quote_are_quarantined_in_their_input_partitions(
    spark, tmp_path, split_every, monkeypatch
):
    monkeypatch.setattr(csv_records, "MOST_RECORD_BYTES", len('p1,"two\nlines",1'))
    unclosed_lines = ['p2,"cut short', *(f"p{n},u,{n}" for n in range(3, 2000))]
    (tmp_path / "listing_1.csv").write_text(
        "\n".join([",url,prix", 'p1,"two\nlines",1', *unclosed_lines])
    )
    (tmp_path / "listing_2.csv").write_text("\n".join(unclosed_lines[:5]))
    split_every(1000)
    rows = (
        backups.read_backup_folder(spark, str(tmp_path))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    quarantined_rows = [row for row in rows if row.reason]
    assert [(row.product_id, row.url, row.price) for row in rows if not row.reason] == [
        ("p1", "two\nlines", 1.0)
    ]
    expected = [
        (ts, line, "oversized")
        for ts, lines in [(1, unclosed_lines), (2, unclosed_lines[:5])]
        for line in lines
    ]
    assert_rows(
        [(row.snapshot_ts, row.record, row.reason) for row in quarantined_rows],
        expected,
    )
    assert len({row.task for row in quarantined_rows if row.snapshot_ts == 1}) > 2


def test_unclosed_quote_is_quarantined_in_table_data_and_raises_in_header(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MOST_RECORD_BYTES", 8)
    layout = csv_folder.FolderLayout(cpu_scores="cpu.csv")
    csv_path = tmp_path / "cpu.csv"
    csv_path.write_text(',cpu_benchmark\nfast,9\n"slow,1\nslower,0\n')
    valid_df, quarantined_df, _ = csv_folder.read_table(
        spark, str(tmp_path), "cpu_scores", layout
    )
    assert_rows(valid_df, [("fast", 9)])
    assert_rows(
        quarantined_df.drop("file_path"),
        [('"slow,1', "oversized"), ("slower,0", "oversized")],
    )
    csv_path.write_text(',"cpu_benchmark\nfast,9\n')
    with pytest.raises(SchemaError, match="cpu.csv is oversized"):
        csv_folder.read_table(spark, str(tmp_path), "cpu_scores", layout)


def test_reads_gzip_file_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "table.csv.gz").write_bytes(
        gzip.compress('\ufeff,note\r\np1,"a\r\n""b"""\r\n'.encode())
    )
    fields_df = read_records(spark, str(tmp_path)).selectExpr(
        "record_no", split_fields("record")
    )
    assert_rows(fields_df, [(1, ["", "note"]), (2, ["p1", 'a\r\n"b"'])])


def test_backup_files_are_imported_once_and_included_in_historical_min_price(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", current_listing=[("p1", "u", None, 10, 9)], listing_history=[]
    )
    io_dirs = (input_dir, tmp_path / "out")
    backup_dir = tmp_path / "old backups"
    backup_dir.mkdir()
    for snapshot_ts, price in [(2, 70), (1, 50)]:
        storage.consolidate_price_history(spark, *io_dirs)
        (backup_dir / f"listing_{snapshot_ts}.csv").write_text(
            f',url,prix\np1,"two\nlines",{price}\np2\n'
        )
        imported_df = storage.import_listing_backups(spark, *io_dirs, backup_dir)
    assert_rows(
        imported_df.select("snapshot_ts", "url"), [(1, "two\nlines"), (2, "two\nlines")]
    )
    assert_rows(prices.historical_min_price(spark, *io_dirs), [("p1", 10.0, 50.0, 2)])
    assert_rows(
        snapshot_scan(spark, *io_dirs, backup_dir), [(1, 1, 2, 1), (2, 1, 2, 1)]
    )
