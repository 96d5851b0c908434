"""CSV data folders containing four cached tables and timestamped listing backups at any depth.

A table is a single file or a folder of files in keyed CSV format. Columns are resolved by header, using
either the names in `INPUT_SCHEMAS` or the site's own labels. Any order and extra columns are allowed.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import to_columns, literal, alias_exprs
from shelfrank.functions.text import (
    parse_integer,
    number,
    normalize_spec_label,
    replace_matches,
)
from shelfrank.operators.ordering import newest
from shelfrank.session import checkpoint_reliably, materialize_as_parquet
from shelfrank.sources import backups
from shelfrank.sources.csv_records import split_fields, escape_glob, read_records
from shelfrank.sources.files import Files, open_task_filesystem
from shelfrank.sources.schemas import (
    DOUBLE,
    INPUT_SCHEMAS,
    LONG,
    SPEC_LABELS,
    TEXT,
    SchemaError,
)

TABLES = ("current_listing", "spec_sheets", "cpu_scores", "gpu_scores")

_SITE_LABELS = {**SPEC_LABELS, "price": "prix"}
# A score table with one of these columns is keyed by row number, and that column holds the chip name.
_CHIP_LABELS = {
    "cpu_name": SPEC_LABELS["processeur"],
    "gpu_name": SPEC_LABELS["puce_graphique_dediee"],
}
_OPTIONAL_COLUMNS = ("snapshot_ts", "remarques")
_SAFE_FOLDER_PATTERN = re.compile(r"(?:[A-Za-z0-9][A-Za-z0-9_-]*(?:/|\Z))*")


@dataclass(frozen=True)
class FolderLayout:
    """Table file names and backup prefix for a data folder.

    With `open_specs`, the spec table may have any columns scraped from the site, under the site's labels,
    and missing columns are read as null. Otherwise it must have all the declared columns.
    """

    current_listing: str = "current_listing.csv"
    spec_sheets: str = "spec_sheets.csv"
    cpu_scores: str = "cpu_scores.csv"
    gpu_scores: str = "gpu_scores.csv"
    backup_prefix: str = backups.DEFAULT_BACKUP_PREFIX
    open_specs: bool = False


class CsvTable(NamedTuple):
    """A parsed table: typed `rows`, `bad` records with their `file_path` and `reason`, and the normalized `header`."""

    rows: DataFrame
    bad: DataFrame
    header: list[str]


def _parse_integer(text: str) -> str:
    """Build SQL to parse an integer, accepting values like '812.0' from tools that store integers as floats."""
    return parse_integer(replace_matches(text, r"\.0*\s*\z", ""), "BIGINT")


_PARSERS_BY_TYPE = {TEXT: str, DOUBLE: number, LONG: _parse_integer}


def _read_header(name: str, records_df: DataFrame) -> list[str]:
    labels_expr = f"transform({split_fields('record')}, heading -> coalesce({normalize_spec_label('heading')}, ''))"
    headers_df = records_df.filter("record_no = 1").selectExpr(
        "file_path", f"IF(oversized, NULL, {labels_expr}) AS labels"
    )
    variants = (
        headers_df.groupBy("labels")
        .agg(*to_columns("min(file_path) AS file_path"))
        .take(2)
    )
    if oversized_paths := [
        variant.file_path for variant in variants if variant.labels is None
    ]:
        raise SchemaError(
            f"{name}: the header of {oversized_paths[0]} is oversized; is a quote left open?"
        )
    if len(variants) > 1:
        raise SchemaError(
            f"{name}: the header of {variants[0].file_path} differs from that of {variants[1].file_path}"
        )
    if not variants or variants[0].labels[0]:
        raise SchemaError(
            f"{name}: the header should begin with an unnamed column for the key"
        )
    return variants[0].labels


def _field_expr(header: list[str], label: str) -> str:
    """Build SQL for the field named `label`. If several headers normalize to it, use the last non-empty value."""
    indices = [
        index for index, header_label in enumerate(header) if header_label == label
    ]
    values = [f"nullif(fields[{index}], '')" for index in reversed(indices)]
    return f"coalesce({', '.join(values)})" if values else "string(NULL)"


def _build_typed_columns(
    name: str, header: list[str], allow_missing: bool
) -> dict[str, str]:
    key_field, *value_fields = INPUT_SCHEMAS[name]
    chip_label = _CHIP_LABELS.get(key_field.name)
    columns = {
        key_field.name: (
            _field_expr(header, chip_label) if chip_label in header else "fields[0]"
        )
    }
    for field in value_fields:
        label = _SITE_LABELS.get(field.name, field.name)
        if label not in header and not allow_missing:
            label = field.name
            if label not in (*header, *_OPTIONAL_COLUMNS):
                raise SchemaError(f"{name}: the header lacks {field.name}")
        columns[field.name] = _PARSERS_BY_TYPE[field.dataType](
            _field_expr(header, label)
        )
    return columns


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    layout: FolderLayout = FolderLayout(),
    labels: Iterable[str] = (),
) -> CsvTable:
    """Read one table; raises `SchemaError` if a column is missing or headers differ between files.

    Empty fields and unparseable numbers become null. A record is invalid if it is oversized, has no key, or
    its field count differs from the header's. Records are deduplicated by key, keeping the last one. The spec
    table also gets a `specs` map with the values of the columns named in `labels`.
    """
    records_df = read_records(spark, f"{folder}/{getattr(layout, name)}")
    has_specs = name == "spec_sheets"
    header = _read_header(name, records_df)
    columns = _build_typed_columns(name, header, has_specs and layout.open_specs)
    if has_specs:
        entries = ", ".join(
            f"{literal(label)}, {_field_expr(header, label)}"
            for label in dict.fromkeys(labels)
        )
        columns["specs"] = f"CAST(map({entries}) AS MAP<STRING, STRING>)"
    reason_expr = f"""CASE WHEN oversized THEN 'oversized'
                      WHEN size(fields) <> {len(header)} THEN 'wrong_field_count'
                      WHEN fields[0] = '' THEN 'no_id' END"""
    validated_df = records_df.filter("record_no > 1").selectExpr(
        "*", f"{split_fields('record')} AS fields", f"{reason_expr} AS reason"
    )
    typed_df = checkpoint_reliably(
        validated_df.selectExpr(
            "* EXCEPT (record, fields)",
            "IF(reason IS NULL, NULL, record) AS record",
            f"IF(reason IS NULL, struct({', '.join(alias_exprs(columns))}), NULL) AS typed",
        )
    )
    key_column, *value_columns = columns
    valid_df = typed_df.filter("reason IS NULL").select(
        "file_path", "record_no", "typed.*"
    )
    deduplicated_df = materialize_as_parquet(
        newest(valid_df, [key_column], ["file_path", "record_no"], value_columns)
    )
    return CsvTable(
        deduplicated_df,
        typed_df.filter("reason IS NOT NULL").select(backups.QUARANTINE_SCHEMA.names),
        header,
    )


def find_skipped_files(
    spark: SparkSession, folder: str, layout: FolderLayout
) -> DataFrame:
    """Return the `file_path` and skip `reason` of each non-empty CSV file that is neither a table nor a backup."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.[cC][sS][vV]*"
    )
    files_df = reader.load(escape_glob(folder), "binaryFile")
    table_paths = (
        Files(spark, folder).qualified(f"{folder}/{getattr(layout, name)}")
        for name in TABLES
    )
    is_table_file = " OR ".join(
        f"startswith(path || '/', {literal(f'{table_path}/')})"
        for table_path in table_paths
    )
    non_table_df = files_df.filter(f"NOT ({is_table_file})").selectExpr(
        "path AS file_path"
    )
    return non_table_df.selectExpr(
        "*", f"{backups.skip_reason_expr(layout.backup_prefix)} AS reason"
    ).filter("reason IS NOT NULL")


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = open_task_filesystem(folder)
    for batch in batches:
        for file_path, text in zip(batch["file_path"].to_pylist(), batch["csv_text"]):
            parent, _, name = file_path.rpartition("/")
            if not _SAFE_FOLDER_PATTERN.fullmatch(file_path.removesuffix(name)):
                parent = hashlib.sha256(file_path.encode()).hexdigest()
            if not name.strip("."):
                parent = ""
                name = hashlib.sha256(file_path.encode()).hexdigest()
            fs.create_dir(f"{root}/{parent}")
            with fs.open_output_stream(
                f"{root}/{parent}".rstrip("/") + f"/{name}", compression=None
            ) as file:
                file.write(text.as_buffer())
        yield batch.select(["file_path"])


def write_backups(files: DataFrame, folder: str) -> int:
    """Write each (`file_path`, `csv_text`) row as a file under a new `folder` and return the file count.

    Parent directories that could allow path traversal, or that Spark would not list, are replaced with
    a hash. Writes are idempotent, so task retries are safe.
    """
    write_partition = partial(
        _write_files, folder=Files(files.sparkSession, folder).for_tasks(folder)
    )
    return files.mapInArrow(write_partition, "file_path string").count()
