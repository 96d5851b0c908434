"""Skew-safe, order-dependent operations that avoid shuffling an entire group to one task.

`order_by` is a list of SQL expressions, all sorted ascending; negate a number to sort it descending.
"""

from collections.abc import Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfrank.functions.sql import array, to_columns, literal
from shelfrank.operators.joins import broadcast_if_small
from shelfrank.session import checkpoint_reliably

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above them.
_ROW_BITS = 33
_ROWS_PER_SORT = 500_000
_GROUP_BUCKETS = 4096


def newest(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `columns` from each group's last row according to `order_by`, preserving null values.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    latest_expr = (
        f"max_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS winner"
    )
    return df.groupBy(*by).agg(expr(latest_expr)).selectExpr(*by, "winner.*")


def get_latest_records_at_scale(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    in_ranges: bool = False,
) -> DataFrame:
    """Return the latest record per group, like `newest`, for a scan of a large, highly compressed table.

    That aggregate sorts each task's entire input, both before and after the shuffle. This version counts
    rows per hash bucket of the group key, then repartitions into enough tasks to keep each sort small. A
    bucket with a hot key would overload its task, so it is rebalanced across several tasks instead.

    `in_ranges` uses range partitioning on `by` instead of hash partitioning. This costs a sampling scan,
    but a table partitioned by the first column of `by` can then be written without another shuffle.
    """
    bucketed = df.selectExpr(
        "*", f"pmod(xxhash64({', '.join(by)}), {_GROUP_BUCKETS}) AS _bucket"
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    total_rows = sum(bucket_sizes.values())
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(total_rows / _ROWS_PER_SORT),
    )
    skewed_buckets = [
        bucket
        for bucket, size in bucket_sizes.items()
        if size > total_rows / _GROUP_BUCKETS + total_rows / num_partitions
    ]

    def repartition_by_key(input_df: DataFrame) -> DataFrame:
        return (
            input_df.repartitionByRange(num_partitions, *by)
            if in_ranges
            else input_df.repartition(num_partitions, *by)
        )

    if not skewed_buckets:
        return newest(repartition_by_key(df), by, order_by, columns)
    is_skewed = f"_bucket IN ({', '.join(map(literal, skewed_buckets))})"
    non_skewed = repartition_by_key(bucketed.filter(f"NOT {is_skewed}"))
    # Add a salt: Spark splits by compressed size, and a hot key's rows compress so well that millions would stay together.
    salt_expr = f"pmod(xxhash64({', '.join(order_by)}), {num_partitions}) AS _lane"
    rebalanced = (
        bucketed.filter(is_skewed)
        .selectExpr("*", salt_expr)
        .hint("rebalance", "_bucket", "_lane")
    )
    return newest(non_skewed, by, order_by, columns).unionByName(
        newest(rebalanced, by, order_by, columns)
    )


def window_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest per-group row limit that Spark applies within each task before a shuffle."""
    return (
        int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
        - 1
    )


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows per group, or overall if `by` is empty, numbered from 1 in `output_col`.

    Up to the window group limit threshold, Spark keeps only `limit` rows per group in each task
    before the shuffle. For larger limits, rows are numbered across range partitions instead.
    """
    if limit <= window_group_limit_threshold(df):
        candidates = df if by else df.orderBy(*to_columns(*order_by)).limit(limit)
        partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
        numbered = candidates.selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY {', '.join(order_by)}) AS {output_col}",
        )
    elif by:
        numbered = number_rows_per_group(df, by, order_by, output_col)
    else:
        numbered = number_rows(df, order_by, output_col)
    return numbered.filter(f"{output_col} <= {limit}").withColumn(
        output_col, expr(f"int({output_col})")
    )


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number according to `order_by`, which must have no ties.

    Each range partition numbers its own rows; only one count per partition is collected.
    """
    sorted_df = checkpoint_reliably(
        df.orderBy(*to_columns(*order_by)).selectExpr(
            "*", "monotonically_increasing_id() AS _place"
        )
    )
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    partition_offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number = f"{array(map(literal, partition_offsets))}[{partition_id}] + _place % {1 << _ROW_BITS}"
    return sorted_df.selectExpr("* EXCEPT (_place)", f"{row_number} AS {output_col}")


def number_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows like `number_rows`, restarting at 1 in each group. Supports groups of any size."""
    numbered = number_rows(
        df.selectExpr("*", f"struct({', '.join(by)}) AS _group"),
        ["_group", *order_by],
        "_overall",
    )
    group_offsets = numbered.groupBy("_group").agg(expr("min(_overall) AS _start"))
    joined = numbered.join(broadcast_if_small(group_offsets), "_group")
    return joined.selectExpr(*df.columns, f"_overall - _start + 1 AS {output_col}")


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` evenly on `order_by` and checkpoint it with the partition ID in `_slice`."""
    return checkpoint_reliably(
        df.repartitionByRange(*to_columns(*order_by)).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )


def with_preceding_min(
    df: DataFrame, key: str, order_by: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add the minimum `value` over the preceding rows with the same non-null `key`.

    A hot key spans many range partitions. Each evaluates its own window and combines the result
    with the minimum from the preceding partitions.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    partitioned = _range_partition(df, [key, *order_by])
    preceding_mins = (
        partitioned.groupBy(key, "_slice")
        .agg(expr(f"min({value}) AS low"))
        .selectExpr(
            key,
            "_slice",
            f"min(low) OVER (PARTITION BY {key} ORDER BY _slice {preceding_frame}) AS _carried",
        )
        .filter("_carried IS NOT NULL")
    )
    local_min = f"min({value}) OVER (PARTITION BY {key}, _slice ORDER BY {', '.join(order_by)} {preceding_frame})"
    # Only a partition's first key can appear in earlier partitions, so at most one row per partition is broadcast.
    joined = partitioned.join(broadcast(preceding_mins), [key, "_slice"], "left")
    return joined.selectExpr(
        *df.columns, f"least(_carried, {local_min}) AS {output_col}"
    )


def exact_medians(
    df: DataFrame, key: str, value: str, output_col: str, weight: str = "1"
) -> DataFrame:
    """Compute the exact median of the non-null values per `key`, for groups of any size.

    The built-in `median` buffers a group's values in one task. This version range-partitions the value
    counts and searches only the one or two partitions containing each group's median. Wrap multiple or
    nullable grouping columns in a struct `key`.
    """
    value_counts = (
        df.filter(f"{value} IS NOT NULL")
        .groupBy(key, value)
        .agg(expr(f"sum({weight}) AS copies"))
    )
    partitioned = _range_partition(value_counts, [key, value])

    def contains_median(cumulative_count: str, size: str) -> str:
        return f"2 * {cumulative_count} >= group_size AND 2 * ({cumulative_count} - {size}) <= group_size"

    median_partitions = (
        partitioned.groupBy(key, "_slice")
        .agg(expr("sum(copies) AS slice_size"))
        .selectExpr(
            "*",
            f"sum(slice_size) OVER (PARTITION BY {key} ORDER BY _slice) AS slice_end",
            f"sum(slice_size) OVER (PARTITION BY {key}) AS group_size",
        )
        .filter(contains_median("slice_end", "slice_size"))
    )
    running_count = f"sum(copies) OVER (PARTITION BY {key}, _slice ORDER BY {value})"
    return (
        partitioned.join(median_partitions, [key, "_slice"])
        .selectExpr("*", f"slice_end - slice_size + {running_count} AS value_end")
        .filter(contains_median("value_end", "copies"))
        .groupBy(key)
        .agg(expr(f"avg({value}) AS {output_col}"))
    )
