"""Jobs that compute measures per user and sliding window, before thresholds, and their underlying data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicksieve.config import Settings, Windows
from clicksieve.functions.measures import (
    CLICK_RATE,
    CLICK_GAP_VARIANCE,
    MEAN_DELAY,
    MEAN_GAP,
)
from clicksieve.functions.times import DAY, HOUR, utc_date
from clicksieve.operators import evidence
from clicksieve.operators.rollup import (
    SLOT_SCHEMA,
    compute_measures_from_slots,
    roll_up,
)
from clicksieve.operators.summaries import (
    compute_all_measures,
    compute_measure,
    build_basic_summaries,
)
from clicksieve.schemas import USER_WINDOW_FIELDS
from clicksieve.sinks.tables import read_table, write_partitioned
from clicksieve.sources.tables import read_events, read_site_events
from clicksieve.storage import new_scratch_path

SITE_WINDOWS = Windows(DAY, 4 * HOUR)
SHIFT_WINDOWS = Windows(6 * HOUR, HOUR)


def sliding_window_counts(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Count clicks and displays per user and window, including windows with only clicks."""
    return build_basic_summaries(read_events(spark, data_dir), windows).select(
        *USER_WINDOW_FIELDS, "clicks", "displays"
    )


def window_ctr(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Clicks per display, for every user and window with a display."""
    return compute_measure(CLICK_RATE, read_events(spark, data_dir), windows)


def window_avg_click_gap(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute the time from first to last click divided by the click count, per user and window."""
    return compute_measure(MEAN_GAP, read_events(spark, data_dir), windows)


def window_avg_click_delay(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute the mean delay between a click and the preceding display, per user and window."""
    return compute_measure(MEAN_DELAY, read_events(spark, data_dir), windows)


def window_click_gap_variance(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Compute the click gap variance per user and window, or -1 if there is only one click."""
    return compute_measure(CLICK_GAP_VARIANCE, read_events(spark, data_dir), windows)


def window_measures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    windows: Windows = Windows(),
) -> DataFrame:
    """Write all four measures per user and window to a new table, partitioned by window end date."""
    measures = compute_all_measures(read_events(spark, data_dir), windows)
    return _write_by_date(
        measures, output or new_scratch_path(spark, "measures"), "window_end"
    )


def five_minute_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write five-minute aggregates per user to a new date-partitioned table, for computing longer windows."""
    return _write_by_date(
        roll_up(read_events(spark, data_dir)),
        output or new_scratch_path(spark, "rollup"),
        "slot_start",
    )


def rollup_window_measures(
    spark: SparkSession,
    data_dir: str,
    rollup: str | None = None,
    windows: Windows = SHIFT_WINDOWS,
) -> DataFrame:
    """Compute CTR, mean click gap and gap variance from the rollup over six-hour windows to detect slow bots.

    ``rollup`` is the output directory of ``five_minute_rollup``. Raw events are read only if it is omitted,
    to build a new rollup.
    """
    slots = (
        read_table(spark, SLOT_SCHEMA, rollup).drop("date")
        if rollup
        else five_minute_rollup(spark, data_dir)
    )
    return compute_measures_from_slots(slots, windows)


def site_event_measures(
    spark: SparkSession, data_dir: str, windows: Windows = SITE_WINDOWS
) -> DataFrame:
    """Compute all four measures on the general site log, using one-day windows because its traffic is sparse."""
    return compute_all_measures(
        read_site_events(spark, data_dir), windows, keys=["user_id"]
    )


def window_event_timelines(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return per-second click and display counts for each CTR anomaly."""
    return evidence.ctr_timelines(read_events(spark, data_dir), settings)


def window_click_gaps(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Return the gaps between consecutive clicks per window, which underlie the mean gap and variance measures."""
    return evidence.click_gaps(read_events(spark, data_dir), windows)


def window_click_delays(
    spark: SparkSession, data_dir: str, windows: Windows = Windows()
) -> DataFrame:
    """Return each click with the display used to measure its delay, per window."""
    return evidence.click_delays(read_events(spark, data_dir), windows)


def _write_by_date(df: DataFrame, path: str, epoch_col: str) -> DataFrame:
    write_partitioned(
        df.selectExpr("*", f"{utc_date(epoch_col)} AS date"), path, ["date"]
    )
    return read_table(df.sparkSession, df.schema, path).drop("date")
