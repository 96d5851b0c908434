"""Late materialization: filter a Parquet scan on narrow columns, then read wide columns for the selected rows.

A row's address is its file path and row index within that file, which also distinguishes duplicate rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfrank.functions.sql import to_columns, literal
from shelfrank.session import settle_counted

ADDRESS_COLUMNS = ["file_path", "row_index"]

_MOST_NAMED_FILES = 10_000
# Each 24-byte bitmap entry covers 64 consecutive rows, so this is 48 MB for up to 128 million rows.
_MOST_BROADCAST_WORDS = 2_000_000
_BITMAP_KEY_EXPRS = ("xxhash64(file_path) AS _file", "row_index DIV 64 AS _word")


def with_address(scan: DataFrame) -> DataFrame:
    """Add each row's `file_path` and `row_index`."""
    return scan.selectExpr("*", "_metadata.file_path", "_metadata.row_index")


def prune_to_files(scan: DataFrame, wanted: DataFrame) -> DataFrame:
    """Prune the scan to the files containing the `wanted` rows, unless there are too many to list in a query plan."""
    paths = wanted.select("file_path").distinct().take(_MOST_NAMED_FILES + 1)
    if len(paths) > _MOST_NAMED_FILES:
        return scan
    return scan.filter(
        f"_metadata.file_path IN ({', '.join(literal(row.file_path) for row in paths) or 'NULL'})"
    )


def read_rows_by_address(scan: DataFrame, addresses: DataFrame) -> DataFrame:
    """Read each row at the materialized `addresses` once, including its address columns.

    The addresses are broadcast as a bitmap to avoid shuffling wide rows. A bitmap too large to
    broadcast falls back to a shuffle join, whose keys cannot be skewed.
    """
    bitmask_agg = expr("bit_or(shiftleft(1L, int(row_index % 64))) AS _bits")
    bitmap_words, word_count = settle_counted(
        addresses.groupBy(*to_columns(*_BITMAP_KEY_EXPRS)).agg(bitmask_agg)
    )
    pruned_df = with_address(prune_to_files(scan, addresses))
    bitmap = (
        broadcast(bitmap_words)
        if word_count <= _MOST_BROADCAST_WORDS
        else bitmap_words.hint("shuffle_hash")
    )
    joined_df = pruned_df.selectExpr("*", *_BITMAP_KEY_EXPRS).join(
        bitmap, ["_file", "_word"]
    )
    return joined_df.filter("getbit(_bits, int(row_index % 64)) = 1").select(
        pruned_df.columns
    )
