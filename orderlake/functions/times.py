"""Helpers for dates, UTC timestamps without a time zone (TIMESTAMP_NTZ) and run IDs.

Many of Spark's time functions first convert to the session time zone, which shifts times that fall into a
daylight-saving gap. These expressions avoid those functions.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    make_dt_interval,
    month,
    pmod,
    regexp_replace,
    substring_index,
    translate,
    when,
    year,
)

# A run ID is the run's UTC time to the minute, formatted so that IDs sort chronologically.
RUN_ID_FORMAT = "%Y-%m-%d-%H-%M"
_RUN_ID_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})-([0-9]{2})-([0-9]{2})\z"
_EPOCH = datetime(1970, 1, 1)


def to_naive_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive `moment` is assumed to be UTC."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A naive `moment` is assumed to be UTC."""
    return lit(to_naive_utc(moment).isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds elapsed between two TIMESTAMP_NTZ values, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def epoch_seconds(moment: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to Unix epoch seconds, rounded down."""
    return floor(seconds_between(timestamp_literal(_EPOCH), moment)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a TIMESTAMP_NTZ."""
    return timestamp_literal(_EPOCH) + make_dt_interval(secs=seconds)


def floor_to_seconds(moment: Column, interval_seconds: int = 1) -> Column:
    """Round a TIMESTAMP_NTZ down to the start of its epoch-aligned interval."""
    elapsed = epoch_seconds(moment)
    return from_epoch_seconds(elapsed - pmod(elapsed, lit(interval_seconds)))


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def make_run_id(moment: datetime | None = None) -> str:
    """Return the run ID for `moment`, which defaults to now. A naive `moment` is assumed to be UTC."""
    return to_naive_utc(moment or datetime.now(timezone.utc)).strftime(RUN_ID_FORMAT)


def run_id_to_datetime(run_id: str) -> datetime | None:
    """Parse a run ID as a datetime. Return None unless it is a valid time in the exact run ID format."""
    try:
        parsed = datetime.strptime(run_id, RUN_ID_FORMAT)
    except ValueError:
        return None
    return parsed if make_run_id(parsed) == run_id else None


def format_run_id(moment: Column) -> Column:
    """Format a TIMESTAMP_NTZ as a run ID."""
    minute_prefix = substring_index(moment.cast("string"), ":", 2)
    return translate(minute_prefix, " :", "--")


def parse_run_id(run_id: Column) -> Column:
    """Parse a run ID as a TIMESTAMP_NTZ. Return null unless it is a valid time in the exact run ID format."""
    timestamp_str = when(
        run_id.rlike(_RUN_ID_PATTERN),
        regexp_replace(run_id, _RUN_ID_PATTERN, "$1 $2:$3"),
    )
    return timestamp_str.try_cast("timestamp_ntz")
