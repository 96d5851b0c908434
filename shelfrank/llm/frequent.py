"""Frequency thresholds for selecting the most frequent rows of a count table to broadcast."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def estimate_count_threshold(counts_df: DataFrame, max_rows: int) -> int:
    """Estimate the lowest `count` threshold met by at most `max_rows` rows. Return 1 if all rows fit.

    The estimate uses a histogram of each count's four most significant bits (fewer than 500 bins),
    which avoids sorting the table.
    """
    shift_expr = "greatest(length(bin(count)) - 4, 0)"
    bin_end = expr(f"shiftleft(shiftright(count, {shift_expr}) + 1, {shift_expr})")
    histogram = sorted(counts_df.groupBy(bin_end).count().collect(), reverse=True)
    cumulative_counts = accumulate(num_rows for _, num_rows in histogram)
    return next(
        (
            end
            for (end, _), total in zip(histogram, cumulative_counts)
            if total > max_rows
        ),
        1,
    )
