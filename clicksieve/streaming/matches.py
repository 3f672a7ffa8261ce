"""Streaming join of clicks to displays of the same impression, regardless of arrival order.

Impression events are deduplicated by impression, event type and second, and stored in ``sightings``. Only new
events produce matches, so a replayed click costs only a state lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clicksieve.functions.events import IS_CLICK
from clicksieve.functions.times import DAY, MINUTE, floor_to, utc_date
from clicksieve.operators.decode import decode
from clicksieve.operators.frames import null_safe_anti_join
from clicksieve.operators.impressions import IMPRESSION_KEYS
from clicksieve.session import get_shuffle_partitions
from clicksieve.sinks.ledger import EventStateStore
from clicksieve.sinks.tables import append_missing, read_table
from clicksieve.storage import StoragePath, cached
from clicksieve.streaming.runner import Job, run_each_batch

MAX_DELAY_SECONDS = 1800
RETENTION_SECONDS = 7 * DAY

MATCH_FIELDS = (*IMPRESSION_KEYS, "display_second", "click_second")
MATCH_SCHEMA = "uid string, impression_id string, display_second bigint, click_second bigint, delay bigint"
IMPRESSION_EVENT_FIELDS = (*IMPRESSION_KEYS, "is_click", "event_second")
IMPRESSION_EVENT_SCHEMA = "uid string, impression_id string, is_click boolean, event_second bigint, received_at timestamp"


def find_new_matches(
    batch_events: DataFrame,
    stored_events: DataFrame,
    max_delay: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Return the matches involving at least one event from ``batch_events`` that is not in ``stored_events``.

    A click matches a display of the same uid and impression up to ``max_delay`` seconds before it.
    """
    new_events = null_safe_anti_join(
        batch_events, stored_events, IMPRESSION_EVENT_FIELDS
    )
    return _join_clicks_to_displays(
        new_events, new_events.unionByName(stored_events), max_delay
    ).unionByName(_join_clicks_to_displays(stored_events, new_events, max_delay))


def _join_clicks_to_displays(
    click_source: DataFrame, display_source: DataFrame, max_delay: int
) -> DataFrame:
    """Join time-bucketed arrays of event times, then repartition by impression and click minute before exploding."""
    bucket_seconds = max(max_delay, MINUTE)
    buckets_expr = f"sequence({floor_to(f'minute - {max_delay}', bucket_seconds)}, minute + {MINUTE - 1}, {bucket_seconds}L)"
    clicks = (
        click_source.filter("is_click")
        .groupBy(
            *IMPRESSION_KEYS, expr(f"{floor_to('event_second', MINUTE)} AS minute")
        )
        .agg(expr("collect_set(event_second) AS clicks"))
        .selectExpr("*", f"explode({buckets_expr}) AS span")
    )
    displays = (
        display_source.filter("NOT is_click")
        .groupBy(
            *IMPRESSION_KEYS,
            expr(f"{floor_to('event_second', bucket_seconds)} AS span"),
        )
        .agg(expr("collect_set(event_second) AS displays"))
    )
    matching_displays_expr = (
        f"filter(displays, shown -> click_second - shown BETWEEN 0 AND {max_delay})"
    )
    return (
        clicks.join(displays, [*IMPRESSION_KEYS, "span"])
        .repartition(
            get_shuffle_partitions(clicks.sparkSession), *IMPRESSION_KEYS, "minute"
        )
        .selectExpr(*IMPRESSION_KEYS, "displays", "explode(clicks) AS click_second")
        .selectExpr(
            *IMPRESSION_KEYS,
            f"explode({matching_displays_expr}) AS display_second",
            "click_second",
        )
        .selectExpr("*", "click_second - display_second AS delay")
    )


def start_matching(
    messages: DataFrame,
    output: str,
    max_delay: int = MAX_DELAY_SECONDS,
    retention: int = RETENTION_SECONDS,
    every: int | None = None,
) -> Job:
    """Append each distinct match once to ``matches``, as soon as both of its events have arrived.

    Events expire from state after ``retention`` seconds of broker time. Incoming events can be matched regardless
    of their age, and client timestamps do not affect state retention.
    """
    state_store = EventStateStore(
        messages.sparkSession, f"{output}/sightings", IMPRESSION_EVENT_SCHEMA, retention
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        deduplicated = batch.groupBy(*IMPRESSION_EVENT_FIELDS).agg(
            expr("min(received_at) AS received_at")
        )
        with cached(deduplicated) as batch_events, cached(
            state_store.recall(batch_events, IMPRESSION_KEYS, max_delay)
        ) as stored_events:
            matches = find_new_matches(
                batch_events, stored_events, max_delay
            ).withColumn("click_date", expr(utc_date("click_second")))
            append_missing(
                matches,
                f"{output}/matches",
                MATCH_FIELDS,
                "click_date",
                "click_second",
                gather=False,
            )
            # Update state last, so a batch that fails before this point finds its matches again on replay.
            state_store.add(
                null_safe_anti_join(
                    batch_events, stored_events, IMPRESSION_EVENT_FIELDS
                )
            )

    StoragePath(messages.sparkSession, f"{output}/matches").make_folder()
    events = (
        decode(messages)
        .filter("impression_id IS NOT NULL")
        .withColumn("is_click", expr(IS_CLICK))
    )
    return run_each_batch(
        events.select(*IMPRESSION_EVENT_FIELDS, "received_at"),
        process_batch,
        f"{output}/checkpoints/matches",
        every,
    )


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    return read_table(spark, MATCH_SCHEMA, f"{output}/matches").select(
        *MATCH_FIELDS, "delay"
    )
