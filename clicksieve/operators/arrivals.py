"""Compute the maximum event time seen before each arrival, without sorting the events.

The running maximum of event time is a step function of arrival time. Event times are whole seconds, so there is
about one step per second regardless of traffic volume. The steps are computed from aggregates, and each event is
range-joined to the few steps in its arrival-time bucket (``tick``). A bulk load puts many steps in one bucket,
which is then split into sub-buckets (``part``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clicksieve.functions.times import HOUR, floor_to
from clicksieve.operators.skew import broadcast_if_small, with_running_aggregate
from clicksieve.storage import materialize

# Arrival times are in microseconds here.
MICROS_PER_SECOND = 1_000_000
TICK_MICROS = 10 * MICROS_PER_SECOND

STEPS_PER_PART = 16


def with_prior_max_event_time(events: DataFrame, **extra_exprs: str) -> DataFrame:
    """Add ``newest_before``, the maximum event time of all strictly earlier arrivals, or null if there are none.

    ``extra_exprs`` maps additional column names to SQL expressions whose prior maximum is computed the same way.
    """
    arrival_sql = "unix_micros(received_at)"
    result = arrivals = events.selectExpr(
        "*",
        f"{arrival_sql} AS arrival",
        f"{floor_to(arrival_sql, TICK_MICROS)} AS tick",
    )
    for name, time_sql in {"newest_before": "event_second", **extra_exprs}.items():
        steps = materialize(_running_max_steps(arrivals, time_sql))
        skewed_ticks = materialize(
            steps.filter("parts > 1").select("tick", "parts").distinct()
        )
        result = (
            result.join(broadcast_if_small(skewed_ticks), "tick", "left")
            .selectExpr("*", f"{_part_index_sql('arrival')} AS part")
            .join(broadcast_if_small(steps.drop("parts")), ["tick", "part"])
            .filter("arrival >= since AND arrival < until")
            .selectExpr(
                *result.columns, f"bigint(if(arrival = since, below, height)) AS {name}"
            )
        )
    return result.drop("arrival", "tick")


def _running_max_steps(arrivals: DataFrame, time_sql: str) -> DataFrame:
    """Return the steps per tick and part: an arrival at ``since`` raises the maximum from ``below`` to ``height``."""
    first_seen = (
        arrivals.groupBy("tick", expr(f"{time_sql} AS newest"))
        .agg(expr("min(arrival) AS since"))
        .selectExpr("*", f"{floor_to('tick', HOUR * MICROS_PER_SECOND)} AS hour")
    )
    return (
        with_running_aggregate(
            first_seen, "max", ["newest"], order="since, newest DESC", chunk="hour"
        )
        .groupBy("hour", "tick", expr("greatest(newest, newest_before) AS height"))
        .agg(
            expr("min(since) AS since"),
            expr(
                "if(every(newest_before IS NOT NULL), min(newest_before), NULL) AS below"
            ),
        )
        .selectExpr(
            "* EXCEPT (hour)",
            f"nvl(lead(since) OVER (PARTITION BY hour, tick ORDER BY since), tick + {TICK_MICROS}) AS until",
            f"ceil(count(*) OVER (PARTITION BY hour, tick) / {STEPS_PER_PART}) AS parts",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_part_index_sql('since')}, {_part_index_sql('until - 1')})) AS part",
        )
    )


def _part_index_sql(arrival_sql: str) -> str:
    return f"(({arrival_sql} - tick) * nvl(parts, 1) div {TICK_MICROS})"
