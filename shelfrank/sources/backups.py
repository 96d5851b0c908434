"""Read timestamped CSV backups of the listing from a folder or a table of file contents.

Column layouts vary between files and some records are malformed, which Spark's CSV reader cannot
report per file. Each record is therefore parsed using its own file's header.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.functions.sql import literal
from shelfrank.functions.text import extract_first_match, number
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.sources.csv_records import (
    split_fields,
    escape_glob,
    read_records,
    split_records,
)
from shelfrank.sources.schemas import DOUBLE, LONG, TEXT, schema

IMPORTED_SCHEMA = schema(
    file_path=TEXT,
    snapshot_ts=LONG,
    product_id=TEXT,
    url=TEXT,
    image_url=TEXT,
    price=DOUBLE,
)
QUARANTINE_SCHEMA = schema(file_path=TEXT, record=TEXT, reason=TEXT)

DEFAULT_BACKUP_PREFIX = "listing"

_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_TIMESTAMP_DIGITS_EXPR = extract_first_match("file_path", r"_([0-9]+)\.csv\z")
_SNAPSHOT_TS_EXPR = f"try_cast({_TIMESTAMP_DIGITS_EXPR} AS BIGINT)"


def skip_reason_expr(prefix: str) -> str:
    """Build SQL for the reason to skip `file_path`, or null if it is a backup named `<prefix>..._<time>.csv`."""
    return f"""CASE WHEN NOT startswith({_FILE_NAME_EXPR}, {literal(prefix)}) THEN 'other_prefix'
                    WHEN {_SNAPSHOT_TS_EXPR} IS NULL THEN 'no_time_in_name' END"""


def filter_listing_backups(files_df: DataFrame) -> DataFrame:
    """Filter to listing backups and add `snapshot_ts`, parsed from the file name suffix."""
    return files_df.filter(
        f"{skip_reason_expr(DEFAULT_BACKUP_PREFIX)} IS NULL"
    ).selectExpr("*", f"{_SNAPSHOT_TS_EXPR} AS snapshot_ts")


def _with_field_positions(files_df: DataFrame, header_expr: str) -> DataFrame:
    """Add the header's field count and the index of each column to extract."""
    columns = ("url", "image_url", "prix")
    return files_df.selectExpr(
        "*", f"{split_fields(header_expr)} AS header"
    ).selectExpr(
        "* EXCEPT (header)",
        "size(header) AS field_count",
        *(
            f"int(array_position(header, {literal(name)})) - 1 AS {name}_at"
            for name in columns
        ),
    )


def _parse_records(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr("*", f"{split_fields('record')} AS fields").selectExpr(
        "file_path",
        "snapshot_ts",
        "nullif(get(fields, 0), '') AS product_id",
        "nullif(get(fields, url_at), '') AS url",
        "nullif(get(fields, image_url_at), '') AS image_url",
        f"{number('get(fields, prix_at)')} AS price",
        """CASE WHEN oversized THEN 'oversized'
                WHEN size(fields) < field_count THEN 'too_few_fields'
                WHEN size(fields) > field_count THEN 'too_many_fields'
                WHEN get(fields, 0) = '' THEN 'no_id' END AS reason""",
        "IF(reason IS NULL, NULL, record) AS record",
    )


def parse_backup_records(backups_df: DataFrame) -> DataFrame:
    """Parse `filter_listing_backups` output into one typed row per record, with a `reason` for invalid records."""
    files_df = backups_df.selectExpr(
        "file_path", "snapshot_ts", f"{split_records('csv_text')} AS records"
    )
    layouts_df = _with_field_positions(files_df, "get(records, 0)").selectExpr(
        "*", "FALSE AS oversized"
    )
    return _parse_records(
        layouts_df.selectExpr(
            "* EXCEPT (records)", "posexplode(records) AS (line, record)"
        ).filter("line > 0")
    )


def _build_backup_glob(prefix: str) -> str:
    return f"{escape_glob(prefix)}*[0-9].csv"


def list_backup_folder(
    spark: SparkSession, folder: str, prefix: str = DEFAULT_BACKUP_PREFIX
) -> DataFrame:
    """Recursively list the `file_path` of each backup in `folder` without opening the files."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=_build_backup_glob(prefix)
    )
    files_df = reader.load(escape_glob(folder), "binaryFile").select(
        "_metadata.file_path"
    )
    return files_df.filter(f"{_SNAPSHOT_TS_EXPR} IS NOT NULL")


def read_backup_folder(
    spark: SparkSession,
    folder: str,
    prefix: str = DEFAULT_BACKUP_PREFIX,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read the backups under `folder`, optionally restricted to the files in `only`.

    The output matches `parse_backup_records`, and large files are split across tasks. Every line of an
    oversized record is invalid. This includes an oversized header, which is treated as having no column names.
    """
    records_df = read_records(spark, folder, _build_backup_glob(prefix), only)
    columns = (
        "file_path",
        f"{_SNAPSHOT_TS_EXPR} AS snapshot_ts",
        "IF(oversized, '', record) AS record",
    )
    headers_df = records_df.filter("record_no = 1").selectExpr(*columns).distinct()
    selected_df = (
        headers_df.filter("snapshot_ts IS NOT NULL")
        if only is None
        else headers_df.join(only, "file_path", "left_semi")
    )
    layouts_df = _with_field_positions(selected_df, "record").drop("record")
    return _parse_records(
        records_df.filter("record_no > 1 OR oversized").join(
            broadcast_if_small(layouts_df), "file_path"
        )
    )
