"""Monitor live feeds for inactivity. An active period (spell) is a run of arrivals with no gap over the freshness limit.

Each feed is a stream of session windows over `landed_at`. The watermark evicts closed windows from Spark's state store
to Parquet, so the state holds only a few rows. After each call, the closed windows and those still in the state store are
published together. The watermark drops late data, so a feed is replayed if its active periods do not cover all its rows.
"""

import hashlib
import itertools
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lead,
    least,
    lit,
    session_window,
    timestamp_micros,
    unix_micros,
    year,
)
from pyspark.sql.types import StructType

from orderlake.functions.times import seconds_between, timestamp_literal
from orderlake.operators.frames import with_labels, union_all
from orderlake.plans.model import Model
from orderlake.quality.checks import MAX_AGE_HOURS
from orderlake.quality.gate import report_columns
from orderlake.session import map_concurrently, clone_session
from orderlake.sources.catalog import SourceLike, as_source
from orderlake.sources.files import Folder
from orderlake.sources.warehouse import Snapshot, Warehouse
from orderlake.streaming.intake import (
    STREAM_INPUTS,
    FILE_OPTIONS,
    backfill,
    landing_folder,
)

FEEDS = ("order_feed", "customer_feed", "line_export")

# How far behind a feed's latest arrival a row may land without causing a replay.
_ALLOWED_LATENESS = "7 days"
_STREAM_SETTINGS = {
    # Watermarks need instants, and in UTC every timestamp_ntz value maps to exactly one.
    "spark.sql.session.timeZone": "UTC",
    # Each task merges its sessions locally before the shuffle, so one state partition is enough for a feed of any size.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_SESSION_WINDOW_SCHEMA = (
    "session_window struct<start: timestamp, end: timestamp>, count long"
)
_ACTIVE_PERIOD_SCHEMA = "first_landed_at timestamp_ntz, last_landed_at timestamp_ntz, row_count long, silence_seconds long"


def _table(feed: str) -> str:
    return f"{feed}_spells"


def _run_session_window_stream(
    session: SparkSession, feed: str, files: Folder, stream: Folder, gap_micros: int
) -> DataFrame:
    """Run a feed's stream over its new files and return all its session windows, both closed and open."""
    arrivals_df = (
        session.readStream.schema(STREAM_INPUTS[feed].schema)
        .options(**FILE_OPTIONS)
        .parquet(files.path)
    )
    watermarked_df = arrivals_df.select(
        col("landed_at").cast("timestamp")
    ).withWatermark("landed_at", _ALLOWED_LATENESS)
    # Session windows require a grouping key. Windows split at a year boundary are merged afterwards.
    windows_df = watermarked_df.groupBy(
        year("landed_at"), session_window("landed_at", f"{gap_micros} microseconds")
    ).count()
    output_path = f"{stream.path}/finished"
    checkpoint_path = f"{stream.path}/checkpoint"
    writer = windows_df.select("session_window", "count").writeStream.trigger(
        availableNow=True
    )
    writer.start(
        output_path, format="parquet", checkpointLocation=checkpoint_path
    ).awaitTermination()
    open_windows_df = (
        session.read.format("statestore")
        .load(checkpoint_path)
        .select("value.session_window", "value.count")
    )
    return (
        session.read.schema(_SESSION_WINDOW_SCHEMA)
        .parquet(output_path)
        .union(open_windows_df)
    )


def _merge_session_windows(windows_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge overlapping or adjacent session windows into active periods.

    The sort runs in a single task: each window spans at least the gap duration, so there are few of them.
    """
    window_spec = Window.orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = windows_df.select("session_window.*", "count").withColumn(
        "is_first", col("start") > max_previous_end
    )
    numbered_df = flagged_df.withColumn("spell", count_if("is_first").over(window_spec))
    periods_df = numbered_df.groupBy("spell").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("count")
    )
    first_landed_at = col("start").cast("timestamp_ntz")
    last_landed_at = timestamp_micros(unix_micros("end") - gap_micros).cast(
        "timestamp_ntz"
    )
    silence_seconds = floor(
        seconds_between(last_landed_at, lead(first_landed_at).over(window_spec))
    ).cast("long")
    return periods_df.select(
        first_landed_at, last_landed_at, "sum(count)", silence_seconds
    ).toDF(*StructType.fromDDL(_ACTIVE_PERIOD_SCHEMA).names)


def update_spells(
    warehouse: Warehouse, landing: str, max_gap_hours: float, feed: str
) -> None:
    """Update a feed's stored active periods from the files under `<landing>/<feed>`, which must all be retained."""
    session = clone_session(warehouse.spark, _STREAM_SETTINGS)
    files = landing_folder(warehouse.spark, landing, feed)
    gap_micros = round(max_gap_hours * 3600 * 10**6)
    stream_name = f"{_table(feed)}-{hashlib.sha256(f'{files.uri()} {gap_micros}'.encode()).hexdigest()[:12]}"
    landed_count = (
        session.read.schema(STREAM_INPUTS[feed].schema)
        .options(**FILE_OPTIONS)
        .parquet(files.path)
        .count()
    )
    with warehouse.change() as transaction:
        for replay in itertools.count(transaction.note(f"{stream_name}.replays", 0)):
            stream = Folder(session, f"{warehouse.root}/streams/{stream_name}-{replay}")
            is_resumed = stream.exists()
            if not (landed_count or is_resumed):
                return
            windows_df = _run_session_window_stream(
                session, feed, files, stream, gap_micros
            )
            periods_df = transaction.replace(
                _table(feed), _merge_session_windows(windows_df, gap_micros)
            )
            if (periods_df.agg(F.sum("row_count")).first()[0] or 0) >= landed_count:
                break
            if not is_resumed:
                raise ValueError(
                    f"some rows under {files.path} have no landed_at, or one before 1970"
                )
        transaction.set_note(f"{stream_name}.replays", replay)


def _read_feed_active_periods(snapshot: Snapshot, feed: str) -> DataFrame:
    return snapshot.read_or_empty(_table(feed), _ACTIVE_PERIOD_SCHEMA)


def read_active_periods(snapshot: Snapshot) -> DataFrame:
    """Return every feed's active periods, including the latest, with row counts and whole seconds of silence after each."""
    return union_all(
        with_labels(_read_feed_active_periods(snapshot, feed), feed=feed)
        for feed in FEEDS
    )


def watch_feeds(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str,
    max_gap_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Scheduler entry point: update the active periods from the landing folder given as `source`."""
    warehouse = Warehouse(spark, warehouse_root)
    map_concurrently(
        spark,
        partial(update_spells, warehouse, as_source(source).location, max_gap_hours),
        FEEDS,
    )
    return read_active_periods(warehouse.snapshot())


def check_feed_silence(
    spark: SparkSession,
    source: SourceLike,
    as_of: datetime,
    max_age_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Report how many hours each feed in the `source` warehouse has been silent at `as_of`; 0 during an active period.

    A feed with no arrivals by then fails the check.
    """
    snapshot = Warehouse(spark, as_source(source).location).snapshot()
    as_of_ts = timestamp_literal(as_of)

    def build_report(feed: str) -> DataFrame:
        started_periods_df = _read_feed_active_periods(snapshot, feed).filter(
            col("first_landed_at") <= as_of_ts
        )
        last_active_df = started_periods_df.agg(
            F.max(least("last_landed_at", as_of_ts)).alias("silent_since")
        )
        silent_hours = (
            seconds_between(col("silent_since"), as_of_ts).cast("double") / 3600
        )
        return last_active_df.select(
            *report_columns("silence", lit(feed), silent_hours, max_age_hours),
            "silent_since",
        )

    return union_all(map(build_report, FEEDS))


def stream_feed_silences(
    spark: SparkSession,
    source: SourceLike,
    warehouse_root: str | None = None,
    deliveries: int = 3,
    max_gap_hours: float = MAX_AGE_HOURS,
) -> DataFrame:
    """Backfill each feed's active periods, and the gaps between them, from the archived feeds."""
    model = Model(spark, source, *FEEDS)
    warehouse = Warehouse(spark, warehouse_root)
    for landing, _ in backfill(
        warehouse, "feed_spells", {feed: model.raw(feed) for feed in FEEDS}, deliveries
    ):
        watch_feeds(spark, landing, warehouse.root, max_gap_hours)
    return read_active_periods(warehouse.snapshot())
