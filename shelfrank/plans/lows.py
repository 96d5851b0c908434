"""Minimum prices as of a listing, computed from a rollup of older snapshots plus the partitions after it.

A rollup aggregates the consolidated history up to a cutoff into one row per product. Its label contains
the cutoff and a digest of the covered snapshot states, so a late-arriving row invalidates only the rollups
that cover its snapshot. Readers use the latest valid rollup that ends before their listing, and the next
rollup is built incrementally from it. Routine runs therefore scale with product count, not history length.
"""

from collections.abc import Mapping
from math import inf

from pyspark.sql import DataFrame

from shelfrank.functions.sql import literal
from shelfrank.functions.times import SECONDS_PER_DAY
from shelfrank.operators import history
from shelfrank.plans import past
from shelfrank.sources.schemas import DOUBLE, LONG, TEXT, schema, create_small_dataframe
from shelfrank.sources.workspace import Workspace

ROLLUP_TABLE = "price_low_rollups"
# Approximate maximum lateness of observations. Later arrivals are still included, but require a larger scan.
ROLLUP_LAG_DAYS = 21

_MIN_PRICES_SCHEMA = schema(product_id=TEXT, price=DOUBLE, priced=LONG)


def _build_rollup_label(
    workspace: Workspace, states: Mapping[int, str], cutoff_ts: int
) -> str:
    return f"{cutoff_ts}_{workspace.stamp(settings=sorted(state for state in states.items() if state[0] <= cutoff_ts))}"


def _find_latest_rollup(
    workspace: Workspace, states: Mapping[int, str], before: float
) -> tuple[float, DataFrame | None]:
    """Return the cutoff and rows of the latest valid rollup ending earlier than `before`, or `(-inf, None)`."""
    table = workspace.table(ROLLUP_TABLE)
    candidates = (
        (int(version.label.partition("_")[0]), version) for version in table.versions
    )
    for cutoff_ts, version in sorted(candidates, reverse=True):
        if cutoff_ts < before and version.label == _build_rollup_label(
            workspace, states, cutoff_ts
        ):
            return cutoff_ts, table.read_version(version, _MIN_PRICES_SCHEMA)
    return -inf, None


def _read_prices_between(
    workspace: Workspace, states: Mapping[int, str], after: float, before: float
) -> DataFrame:
    table = past.get_snapshot_table(workspace, past.PRICE_HISTORY)
    return table.read_partitions(ts for ts in states if after < ts < before)


def _union_with_rollup(rollup: DataFrame | None, prices: DataFrame) -> DataFrame:
    partial_mins = history.single_lows(prices)
    return partial_mins if rollup is None else partial_mins.unionByName(rollup)


def roll_up_min_prices(
    workspace: Workspace, settled_days: float = ROLLUP_LAG_DAYS, now: int | None = None
) -> DataFrame:
    """Save and return the minimum prices of consolidated snapshots more than `settled_days` older than `now`.

    `now` defaults to the current listing's latest snapshot timestamp.
    """
    states = past.read_snapshot_states(workspace)
    if now is None:
        now = (
            workspace.current("current_listing")
            .selectExpr("max(snapshot_ts)")
            .first()[0]
        )
    cutoff_ts = max(
        (
            ts
            for ts in states
            if now is not None and ts < now - settled_days * SECONDS_PER_DAY
        ),
        default=None,
    )
    if cutoff_ts is None:
        return create_small_dataframe(workspace.spark, [], _MIN_PRICES_SCHEMA)

    def build_rollup() -> DataFrame:
        rollup_ts, rollup = _find_latest_rollup(workspace, states, cutoff_ts)
        return history.merge_partial_min_prices(
            _union_with_rollup(
                rollup,
                _read_prices_between(workspace, states, rollup_ts, cutoff_ts + 1),
            )
        )

    return workspace.table(ROLLUP_TABLE).save_once(
        _build_rollup_label(workspace, states, cutoff_ts), build_rollup
    )


def get_partial_lows_before(
    workspace: Workspace, listing: DataFrame, before: float = inf
) -> DataFrame:
    """Return partial minimums covering each consolidated price earlier than `listing` and `before` exactly once."""
    states = past.read_snapshot_states(workspace)
    rollup_ts = -inf
    rollup = None
    if workspace.is_saved(ROLLUP_TABLE):
        min_listing_ts = listing.selectExpr("min(snapshot_ts)").first()[0]
        rollup_ts, rollup = _find_latest_rollup(
            workspace,
            states,
            before if min_listing_ts is None else min(before, min_listing_ts),
        )
    return _union_with_rollup(
        rollup,
        history.filter_before_listing(
            _read_prices_between(workspace, states, rollup_ts, before), listing
        ),
    )


def get_listing_partial_lows(
    workspace: Workspace, before: int | None = None
) -> DataFrame:
    """Return partial minimums covering each of the current listing's historical prices exactly once.

    If `before` is given, only earlier snapshots are included.
    """
    if past.is_consolidated(workspace):
        return get_partial_lows_before(
            workspace,
            workspace.current("current_listing"),
            inf if before is None else before,
        )
    prices = past.read_archived_prices(workspace)
    return history.single_lows(
        prices if before is None else prices.filter(f"snapshot_ts < {literal(before)}")
    )


def get_archived_lows(workspace: Workspace) -> DataFrame:
    """Return historical prices that include each product's minimum.

    An up-to-date minimum price table avoids a full scan of the input history.
    """
    if workspace.is_current(
        past.MIN_PRICES_TABLE, "listing_history"
    ) and not past.is_consolidated(workspace):
        min_prices = workspace.table(past.MIN_PRICES_TABLE).read()
        return past.union_stored_observations(
            workspace, min_prices.selectExpr("product_id", "price_min AS price")
        )
    return get_listing_partial_lows(workspace)
