"""Incremental load helpers to split input into batches and compare a batch with a much larger stored table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from orderlake.functions.times import epoch_seconds, from_epoch_seconds
from orderlake.operators.joins import join_on_keys
from orderlake.operators.sizes import is_small


def time_span(df: DataFrame, time_col: str) -> list[int]:
    """Return the min and max of a date or timestamp column in whole epoch seconds, or [] if it has no values."""
    bounds = df.agg(
        *[
            epoch_seconds(agg_fn(time_col).cast("timestamp_ntz"))
            for agg_fn in (F.min, F.max)
        ]
    ).first()
    return [bound for bound in bounds if bound is not None]


def period_boundaries(timestamps: Sequence[int], num_periods: int) -> list[int]:
    """Return the starts of equal-length periods covering `timestamps` (epoch seconds), then the latest timestamp."""
    if num_periods < 1:
        raise ValueError(f"cannot cut a span into {num_periods} periods")
    if not timestamps:
        return []
    start, end = min(timestamps), max(timestamps)
    return [
        *sorted(
            {
                start + (end + 1 - start) * period // num_periods
                for period in range(num_periods)
            }
        ),
        end,
    ]


def period_filters(time_col: str, boundaries: list[int]) -> list[Column]:
    """Return a filter per period of `period_boundaries`. Each row matches exactly one; null times match the first."""
    lower_bounds = [
        col(time_col) >= from_epoch_seconds(lit(boundary))
        for boundary in boundaries[1:-1]
    ]
    upper_bounds = [col(time_col).isNull() | ~condition for condition in lower_bounds]
    return [
        lower & upper
        for lower, upper in zip([lit(True), *lower_bounds], [*upper_bounds, lit(True)])
    ]


def prune_to_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prune stored rows that cannot match a batch key, where this is possible without a shuffle.

    When keys increase over time, filtering on the batch's min and max key lets the scan skip all older files. A small
    batch is also applied as a semi join. Unmatched rows may remain, so this is only a pre-filter for a later join.
    """
    if is_small(stored):
        return stored
    batch_keys = batch.select(key)
    min_key, max_key = batch_keys.agg(F.min(key), F.max(key)).first()
    in_range = stored.filter(col(key).between(lit(min_key), lit(max_key)))
    return (
        join_on_keys(in_range, batch_keys.distinct(), key, "semi")
        if is_small(batch)
        else in_range
    )


def unseen_rows(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Deduplicate the batch by key and return the rows whose key is not in `stored`."""
    return join_on_keys(
        batch.dropDuplicates([key]),
        prune_to_batch_keys(stored.select(key), batch, key),
        key,
        "anti",
    )
