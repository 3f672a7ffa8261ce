"""Validation, deduplication and incremental updates for the event archive and its anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from clicksieve import schemas
from clicksieve.config import CTR, Settings
from clicksieve.functions.events import MERGED_COUNTS
from clicksieve.functions.rules import RULES
from clicksieve.functions.times import HOUR, RECEIVED_SECOND, utc_date
from clicksieve.operators.skew import split_by_overlap
from clicksieve.operators.sliding import BlockLayout
from clicksieve.operators.summaries import BY_USER, count_per_pane
from clicksieve.schemas import EVENT_FIELDS, USER_WINDOW_FIELDS
from clicksieve.storage import materialize

# Maps each type in the event schema to the stored types it can be read from.
_COMPATIBLE_TYPES = {
    "string": StringType,
    "bigint": IntegralType,
    "timestamp": (TimestampType, TimestampNTZType),
}


def validate_schema(schema: StructType) -> None:
    """Raise a ``ValueError`` listing any event columns that are missing or have an incompatible type."""
    actual_types = {field.name: field.dataType for field in schema}
    errors = []
    for expected in StructType.fromDDL(schemas.ARCHIVED_EVENT):
        actual = actual_types.get(expected.name)
        if actual is None:
            errors.append(f"{expected.name} is missing")
        elif not isinstance(
            actual, _COMPATIBLE_TYPES[expected.dataType.simpleString()]
        ):
            errors.append(
                f"{expected.name} is {actual.simpleString()}, not {expected.dataType.simpleString()}"
            )
    if errors:
        raise ValueError(
            f"the archive does not fit the event schema: {'; '.join(errors)}"
        )


def quality_by_day(archive: DataFrame, clock_tolerance: int = 5) -> DataFrame:
    """Count unusable rows, unknown event types, duplicates, and future-dated or late events per arrival date."""
    metric_exprs = {
        "unusable": "if(uid IS NULL OR event_second IS NULL, copies, 0)",
        "odd_type": "if(event_type IN ('click', 'display'), 0, copies)",
        "repeated": "copies - 1",
        "ahead": "ahead",
        "behind": "behind",
    }
    event_counts = archive.groupBy(
        F.expr(f"{utc_date(RECEIVED_SECOND)} AS received_date"), *EVENT_FIELDS
    ).agg(
        F.expr("count(*) AS copies"),
        F.expr(
            f"count_if(event_second > {RECEIVED_SECOND} + {clock_tolerance}) AS ahead"
        ),
        F.expr(
            f"count_if(event_second < {RECEIVED_SECOND} - {clock_tolerance}) AS behind"
        ),
    )
    return event_counts.groupBy("received_date").agg(
        F.expr("sum(copies) AS row_count"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()),
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Select the event fields and drop duplicate deliveries."""
    return events.select(*EVENT_FIELDS).distinct()


def deduplicate_arrivals(events: DataFrame, origin: str) -> DataFrame:
    """Deduplicate events, keeping the earliest ``received_at`` and adding the source name as ``origin``."""
    deduplicated = events.groupBy(*EVENT_FIELDS).agg(
        F.expr("min(received_at) AS received_at")
    )
    return deduplicated.withColumn("origin", lit(origin))


def get_arrival_upserts(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the rows to upsert so that ``stored`` reflects ``arrivals``; both come from ``deduplicate_arrivals``.

    These are new events, plus existing ones that arrived earlier than recorded or from another origin. Both
    inputs are scanned more than once, so that only potentially overlapping events need to be shuffled.
    """
    inserts, arrivals, stored = split_by_overlap(arrivals, stored, EVENT_FIELDS)
    join_condition = " AND ".join(
        f"new.{field} <=> old.{field}" for field in EVENT_FIELDS
    )
    received_at = "least(old.received_at, new.received_at)"
    origin = "if(old.origin != new.origin, 'both', new.origin)"
    return (
        arrivals.alias("new")
        .join(stored.alias("old"), F.expr(join_condition), "left")
        .filter(f"NOT (old.received_at <=> {received_at} AND old.origin <=> {origin})")
        .selectExpr(
            *(f"new.{field}" for field in EVENT_FIELDS),
            f"{received_at} AS received_at",
            f"{origin} AS origin",
        )
        .unionByName(inserts)
    )


def recompute_ctr_anomalies(
    old_events: DataFrame, new_events: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Re-evaluate each window with a new event, using all its events. ``value`` is null if it is not anomalous.

    Old events are shuffled only for the hours around new events, and their counts are aggregated into windows only
    when they are close in time to a new event for the same uid.
    """
    windows = settings.windows
    time_bucket = f"floor(second / {windows.size})"
    new_panes = materialize(
        count_per_pane(new_events, windows).selectExpr(
            "uid", "second", "clicks", "displays", "true AS touched"
        )
    )
    affected_buckets = new_panes.selectExpr(
        "uid", f"explode(sequence({time_bucket} - 1, {time_bucket} + 1)) AS stretch"
    )
    old_panes = (
        count_per_pane(
            _filter_to_nearby_hours(old_events, new_panes, 2 * windows.size), windows
        )
        .selectExpr("*", f"{time_bucket} AS stretch", "false AS touched")
        .join(affected_buckets, ["uid", "stretch"], "left_semi")
    )
    layout = BlockLayout(BY_USER, windows)
    panes = layout.gather(new_panes.unionByName(old_panes.select(*new_panes.columns)))
    counts = layout.aggregate(
        panes, [*MERGED_COUNTS, "any(touched) AS touched"]
    ).filter("touched")
    return counts.select(
        *USER_WINDOW_FIELDS,
        RULES[CTR].abnormal_value(settings.thresholds).alias("value"),
    )


def _filter_to_nearby_hours(
    events: DataFrame, reference_times: DataFrame, margin_seconds: int
) -> DataFrame:
    """Keep events whose hour comes within ``margin_seconds`` of any ``second`` in ``reference_times``."""
    hour_range = f"sequence(floor((second - {margin_seconds}) / {HOUR}), floor((second + {margin_seconds}) / {HOUR}))"
    # 32-bit timestamps span only 1.2 million hours, which bounds the broadcast size.
    hours = broadcast(
        reference_times.selectExpr(f"explode({hour_range}) AS hour").distinct()
    )
    return events.join(
        hours, F.expr(f"floor(event_second / {HOUR}) = hour"), "left_semi"
    )


def get_anomaly_changes(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return recomputed windows whose ``value`` differs from the stored one. Null marks an anomaly for deletion."""
    joined = recomputed.join(
        stored.withColumnRenamed("value", "old_value"), list(USER_WINDOW_FIELDS), "left"
    )
    return joined.filter("NOT (value <=> old_value)").drop("old_value")


def compare_anomalies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two snapshots of an anomaly table, returning each row's old value, new value and ``change_type``."""
    change_type = """
        CASE WHEN old_value IS NULL THEN 'inserted'
             WHEN new_value IS NULL THEN 'deleted'
             WHEN old_value != new_value THEN 'updated'
             ELSE 'unchanged'
        END"""
    old = before.withColumnRenamed("value", "old_value")
    new = after.withColumnRenamed("value", "new_value")
    return old.join(new, list(USER_WINDOW_FIELDS), "full").selectExpr(
        "*", f"{change_type} AS change_type"
    )
