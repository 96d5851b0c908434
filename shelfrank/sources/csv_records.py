"""Parallel parsing of CSV files whose quoted values may contain line breaks.

Spark's CSV reader reads a multiline file in a single task, since a line alone does not show whether it starts
inside quotes. This module uses the text reader to split files into byte ranges as usual, and then:

1. Tracks each range's quote state twice, assuming it starts outside a quoted value and assuming it starts inside.
2. Runs a prefix scan over each file's ranges to resolve their actual start states.
3. Shuffles and concatenates only the lines of multiline records. Single-line records are not shuffled.

A quote opens a value only at the start of a field, so a stray inch mark does not affect quote parity. An unclosed
quote would turn the rest of the file into one row in one task, so records are only assembled up to a size limit.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from shelfrank.functions.sql import to_columns, literal
from shelfrank.functions.text import extract_all_matches, replace_matches
from shelfrank.operators.addresses import prune_to_files
from shelfrank.operators.joins import (
    broadcast_materialized_if_small,
    broadcast_if_small,
)
from shelfrank.session import materialize_as_parquet, settle_counted

MOST_RECORD_BYTES = 64 * 2**20

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,]*+'
_FIELD_IN_TEXT_PATTERN = (
    rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
)
_RECORD_IN_TEXT_PATTERN = (
    rf"(?!\r?\n|\r?\z){_FIELD_IN_TEXT_PATTERN}(?:,{_FIELD_IN_TEXT_PATTERN})*+"
)
_UNCLOSED_QUOTE_PATTERN = literal(
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)

# Whether a line starts and ends inside quotes, and the running count of records started in its range.
_PARSE_STATE_TYPE = "struct<continued: boolean, open: boolean, records: bigint>"


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that `name` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def split_records(text: str) -> str:
    """Build SQL that splits CSV text into records, skipping blank lines."""
    return extract_all_matches(text, _RECORD_IN_TEXT_PATTERN, 0)


def split_fields(record: str) -> str:
    """Build SQL that splits a record into unquoted fields."""
    stripped = replace_matches("field", f'^"({_QUOTED_TEXT_PATTERN})"?', "$1")
    unquoted = f"""IF(startswith(field, '"'), replace({stripped}, '""', '"'), field)"""
    raw_fields = extract_all_matches(f"',' || {record}", f",({_FIELD_PATTERN})")
    return f"""IF(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, ','))"""


def _compute_parse_states(
    opens_quote: np.ndarray,
    stays_open: np.ndarray,
    non_blank: np.ndarray,
    starts_inside: bool,
    records_before: int,
) -> pa.Array:
    """Compute each line's parse state.

    A line preserves, toggles or resets the quote state, so parity is counted from the most recent reset.
    """
    parity = np.logical_xor.accumulate(opens_quote & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens_quote == stays_open, np.arange(len(opens_quote)), -1)
    )
    is_open = (
        np.where(last_reset < 0, starts_inside, (opens_quote ^ parity)[last_reset])
        ^ parity
    )
    is_continuation = np.append(starts_inside, is_open[:-1])
    record_counts = records_before + np.cumsum(non_blank & ~is_continuation)
    return pa.StructArray.from_arrays(
        [is_continuation, is_open, record_counts], ["continued", "open", "records"]
    )


def _track_quote_state(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Yield each line's parse state for both start states. A task receives lines in file order, one range at a time."""
    current_range_id = None
    for batch in batches:
        range_ids, *flags = (column.to_numpy(zero_copy_only=False) for column in batch)
        boundaries = np.flatnonzero(range_ids[1:] != range_ids[:-1]) + 1
        for range_id, *range_flags in zip(
            range_ids[[0, *boundaries]], *(np.split(flag, boundaries) for flag in flags)
        ):
            if range_id != current_range_id:
                current_range_id, start_states = range_id, [(False, 0), (True, 0)]
            parse_states = [
                _compute_parse_states(*range_flags, *state) for state in start_states
            ]
            start_states = [
                (states[-1]["open"].as_py(), states[-1]["records"].as_py())
                for states in parse_states
            ]
            yield pa.StructArray.from_arrays(parse_states, ["outside", "inside"])


def _read_lines(files_df: DataFrame) -> DataFrame:
    quote_state_udf = arrow_udf(
        _track_quote_state, f"outside {_PARSE_STATE_TYPE}, inside {_PARSE_STATE_TYPE}"
    ).asNondeterministic()
    flags = to_columns(
        f"""contains(text, '"') AND text RLIKE {_UNCLOSED_QUOTE_PATTERN}""",
        f"""NOT contains(text, '"') OR '"' || text RLIKE {_UNCLOSED_QUOTE_PATTERN}""",
        r"text NOT IN ('', '\r')",
    )
    lines_df = files_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS range_start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS range_id",
        "monotonically_increasing_id() AS line",
        "value AS text",
    )
    return lines_df.withColumn(
        "readings", quote_state_udf("range_id", *flags)
    ).selectExpr("* EXCEPT (readings)", "readings.*")


def _compute_range_start_states(lines_df: DataFrame) -> DataFrame:
    """Compute each range's initial quote state (`starts_inside`) and record offset in its file (`records_before`)."""
    window = "OVER (PARTITION BY file_path ORDER BY range_start)"
    end_state_aggs = to_columns(
        "max_by(outside.open, line) AS opens",
        "max_by(inside.open, line) AS stays",
        "max(outside.records) AS from_outside",
        "max(inside.records) AS from_inside",
    )
    last_reset = f"coalesce(last(IF(opens = stays, opens <> flipped, NULL), TRUE) {window}, FALSE)"
    return (
        lines_df.groupBy("file_path", "range_start", "range_id")
        .agg(*end_state_aggs)
        .selectExpr("*", f"count_if(opens AND NOT stays) {window} % 2 = 1 AS flipped")
        .selectExpr("*", f"{last_reset} <> flipped AS ends_inside")
        .selectExpr("*", f"lag(ends_inside, 1, FALSE) {window} AS starts_inside")
        .selectExpr("*", "IF(starts_inside, from_inside, from_outside) AS records")
        .selectExpr(
            "range_id",
            "starts_inside",
            f"sum(records) {window} - records AS records_before",
        )
    )


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records. Sizes are summed first to detect oversized records without aggregating text."""
    keys = ["file_path", "record_no"]
    sizes_df = lines_df.groupBy(keys).agg(
        expr("sum(octet_length(record) + 1) - 1 AS bytes")
    )
    oversized_keys_df, oversized_count = settle_counted(
        sizes_df.filter(f"bytes > {MOST_RECORD_BYTES}").select(keys)
    )
    record_aggs = to_columns(
        r"listagg(record, '\n') WITHIN GROUP (ORDER BY range_start, line) AS record",
        "FALSE AS oversized",
    )
    if not oversized_count:
        return lines_df.groupBy(keys).agg(*record_aggs)
    oversized_keys_df = broadcast_materialized_if_small(oversized_keys_df)
    oversized_lines_df = lines_df.join(oversized_keys_df, keys, "left_semi").selectExpr(
        *keys, "record", "TRUE AS oversized"
    )
    return (
        lines_df.join(oversized_keys_df, keys, "left_anti")
        .groupBy(keys)
        .agg(*record_aggs)
        .union(oversized_lines_df)
    )


def read_records(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*",
    needed: DataFrame | None = None,
) -> DataFrame:
    """Read each `record`, with its `file_path` and `record_no`, from files at or under `path` that match a glob.

    Records are numbered from 1 in each file. Lines end in LF or CRLF, blank lines are skipped, and an
    unclosed quote extends to the end of the file. A multiline record larger than `MOST_RECORD_BYTES`
    is flagged `oversized` and returned as one row per line. Files are scanned once. If `needed` lists
    the required `file_path` values, other files may be pruned from the scan.
    """
    files_df = spark.read.text(
        escape_glob(path),
        lineSep="\n",
        recursiveFileLookup=True,
        pathGlobFilter=name_pattern,
    )
    lines_df = materialize_as_parquet(
        _read_lines(files_df if needed is None else prune_to_files(files_df, needed))
    )
    numbered_df = (
        lines_df.join(
            broadcast_if_small(_compute_range_start_states(lines_df)), "range_id"
        )
        .selectExpr("*", "IF(starts_inside, inside, outside) AS reading")
        .selectExpr(
            "*",
            "records_before + reading.records AS record_no",
            "reading.continued OR reading.open AS is_part",
            r"IF(endswith(text, '\r') AND NOT reading.open, left(text, length(text) - 1), text) AS record",
        )
    )
    single_line_df = numbered_df.filter("NOT is_part AND record <> ''")
    multiline_df = _assemble_multiline_records(numbered_df.filter("is_part"))
    return single_line_df.selectExpr(
        "file_path", "record_no", "record", "FALSE AS oversized"
    ).union(multiline_df)
