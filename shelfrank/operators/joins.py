"""Skew-safe joins against computed lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfrank.functions.sql import to_columns
from shelfrank.session import checkpoint_reliably

MAX_BROADCAST_ROWS = 200_000

_USED_SALTS_AGG = "collect_set(_lane) AS _lanes"


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose join key may be heavily skewed, to a lookup with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come straight from a shuffle,
    which an aggregate on the join key prevents. Checkpointing the lookup gives it a shuffle of its
    own; a lookup that turns out to be small is still broadcast.
    """
    return df.join(checkpoint_reliably(lookup), on, how)


def broadcast_materialized_if_small(lookup: DataFrame) -> DataFrame:
    """Mark a materialized lookup of fixed-width rows for broadcast if it has at most `MAX_BROADCAST_ROWS` rows."""
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Checkpoint `lookup`, then apply `broadcast_materialized_if_small`."""
    return broadcast_materialized_if_small(checkpoint_reliably(lookup))


def num_salt_buckets(df: DataFrame) -> int:
    """Return the number of salt buckets for a hot key: one per shuffle partition."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.selectExpr(
        "*", f"int(pmod(xxhash64({salt_by}), {num_salt_buckets(df)})) AS _lane"
    )


def _explode_salts(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (_lanes)", "explode(_lanes) AS _lane")


def with_group_totals(
    df: DataFrame,
    by: Sequence[str],
    salt_by: str,
    totals: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add each group's `totals` (SQL aggregates) to its rows, keeping the groups that satisfy `having`.

    A window would put a whole group in one task. Instead, rows are salted by `salt_by`, and a group's
    totals are copied only to the salt buckets it has rows in, so small groups are not replicated.
    `df` is read twice, and rows with a null in `by` are dropped.
    """
    salted = _with_salt(df, salt_by)
    groups = (
        salted.groupBy(*by).agg(*to_columns(*totals, _USED_SALTS_AGG)).filter(having)
    )
    return salted.join(_explode_salts(groups), [*by, "_lane"]).drop("_lane")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_by: str,
    how: str = "inner",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup with one row per key, salting the join key by `salt_by`.

    Each lookup row is replicated only to the salt buckets that need it. Those are found by reading
    `df` a second time, or from `keys`, a cheaper table with the same keys and salts.
    """
    used_salts = (
        _with_salt(df if keys is None else keys, salt_by)
        .groupBy(on)
        .agg(expr(_USED_SALTS_AGG))
    )
    return (
        _with_salt(df, salt_by)
        .join(_explode_salts(used_salts.join(lookup, on)), [on, "_lane"], how)
        .drop("_lane")
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    on: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Avoid skew by using a broadcast join if the lookup is small and a salted join otherwise."""
    if lookup_row_count <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), on, how)
    return salted_join(df, lookup, on, salt_by, how)
