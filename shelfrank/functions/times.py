"""SQL expressions for UTC dates and times, independent of the session time zone."""

SECONDS_PER_DAY = 86_400
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_date(epoch_seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(int(floor({epoch_seconds} / {SECONDS_PER_DAY})))"


def format_month(date: str) -> str:
    """Format a date or TIMESTAMP_NTZ as 'YYYY-MM'."""
    return f"substring_index(string(date({date})), '-', 2)"


def week_start(date: str) -> str:
    """Return the Monday on or before `date`."""
    return f"date_sub({date}, weekday({date}))"


def hour_start(timestamp: str) -> str:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return f"(CAST(date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"
