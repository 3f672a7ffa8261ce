"""Compute click gaps and delays in streaming windows, where window functions cannot be used to order rows.

An open window keeps a *histogram* (the ``tally`` column) of click and display counts per second. When the window
closes, the histogram is reduced in time order to a fixed-size *digest*. Digests of consecutive time intervals
can be merged into the digest of the combined interval.

Clicks up to an interval's first display are *early* and those after its last display are *trailing*; with no
display they are both. Their delays depend on neighbouring intervals, so their counts and time sums are retained.
"""

from __future__ import annotations

from typing import NamedTuple

from clicksieve.functions.events import IS_CLICK
from clicksieve.functions.times import DAY

# Maximum event-time range that one histogram may cover.
HISTOGRAM_SECONDS = DAY

# Histogram key. Sorts by time, with clicks before displays within the same second.
HISTOGRAM_ITEM = f"event_second * 2L + if({IS_CLICK}, 0, 1) AS item"

# A frequent-items sketch with a counter for every possible item never evicts one, so approx_top_k is exact here.
# It is the only built-in aggregate that gives an exact histogram with partial aggregation across tasks.
HISTOGRAM_AGG = (
    f"approx_top_k(item, {2 * HISTOGRAM_SECONDS}, {2 * HISTOGRAM_SECONDS}) AS tally"
)


class _Digest(NamedTuple):
    """Mergeable aggregation state with one SQL expression per field. The defaults represent an empty interval.

    Time sums are doubles, which are exact for integers below 2^53 and cannot overflow at high event volumes.
    """

    first_click: str = "bigint(NULL)"
    last_click: str = "bigint(NULL)"
    gap_squares: str = "0D"
    first_display: str = "bigint(NULL)"
    last_display: str = "bigint(NULL)"
    early_clicks: str = "0L"
    early_times: str = "0D"
    trailing_clicks: str = "0L"
    trailing_times: str = "0D"
    inner_delays: str = "0D"

    @classmethod
    def held_in(cls, struct_expr: str) -> _Digest:
        return cls(*(f"{struct_expr}.{field}" for field in cls._fields))

    def followed_by(self, later: _Digest) -> _Digest:
        gap = f"double({later.first_click} - {self.last_click})"
        boundary_clicks = f"double({self.trailing_clicks} + {later.early_clicks})"
        boundary_delays = f"{self.trailing_times} + {later.early_times} - {boundary_clicks} * {self.last_display}"
        no_earlier_display = f"{self.first_display} IS NULL"
        no_later_display = f"{later.first_display} IS NULL"
        new_delays = (
            f"if({no_earlier_display} OR {no_later_display}, 0D, {boundary_delays})"
        )
        return _Digest(
            first_click=f"coalesce({self.first_click}, {later.first_click})",
            last_click=f"coalesce({later.last_click}, {self.last_click})",
            gap_squares=f"coalesce({self.gap_squares} + {gap} * {gap}, {self.gap_squares}) + {later.gap_squares}",
            first_display=f"coalesce({self.first_display}, {later.first_display})",
            last_display=f"coalesce({later.last_display}, {self.last_display})",
            early_clicks=f"{self.early_clicks} + if({no_earlier_display}, {later.early_clicks}, 0L)",
            early_times=f"{self.early_times} + if({no_earlier_display}, {later.early_times}, 0D)",
            trailing_clicks=f"{later.trailing_clicks} + if({no_later_display}, {self.trailing_clicks}, 0L)",
            trailing_times=f"{later.trailing_times} + if({no_later_display}, {self.trailing_times}, 0D)",
            inner_delays=f"{self.inner_delays} + ({later.inner_delays} + {new_delays})",
        )

    def later_by(self, seconds: str) -> _Digest:
        """Shift all times forward by ``seconds``, rebasing the digest to an earlier origin."""
        time_fields = ("first_click", "last_click", "first_display", "last_display")
        return self._replace(
            **{field: f"({getattr(self, field)} + {seconds})" for field in time_fields},
            early_times=f"({self.early_times} + {self.early_clicks} * double({seconds}))",
            trailing_times=f"({self.trailing_times} + {self.trailing_clicks} * double({seconds}))",
        )

    def as_struct(self) -> str:
        return f"struct({', '.join(f'{value} AS {field}' for field, value in self._asdict().items())})"


def histogram_to_digest(histogram: str, origin: str) -> str:
    """Return SQL that reduces a histogram to a digest with times relative to ``origin``."""
    relative_time = f"(shiftright(entry.item, 1) - {origin})"
    time_sum = f"entry.count * double({relative_time})"
    display_digest = _Digest(first_display=relative_time, last_display=relative_time)
    click_digest = _Digest(
        first_click=relative_time,
        last_click=relative_time,
        early_clicks="entry.count",
        early_times=time_sum,
        trailing_clicks="entry.count",
        trailing_times=time_sum,
    )
    acc = _Digest.held_in("so_far")
    after_clicks = acc.followed_by(click_digest).as_struct()
    after_displays = acc.followed_by(display_digest).as_struct()
    merge_sql = (
        f"(so_far, entry) -> if((entry.item & 1) = 0, {after_clicks}, {after_displays})"
    )
    return f"aggregate(sort_array({histogram}), {_Digest().as_struct()}, {merge_sql})"


def merge_digests(interval_digests: str, offset: str = "0L") -> str:
    """Return SQL that merges an array of (``stretch``, ``digest``) pairs, ordered by ``stretch``.

    ``offset`` is the number of seconds from the result's origin to the origin of each ``entry``.
    """
    merge_sql = (
        _Digest.held_in("so_far")
        .followed_by(_Digest.held_in("entry.digest").later_by(offset))
        .as_struct()
    )
    return f"aggregate(sort_array({interval_digests}), {_Digest().as_struct()}, (so_far, entry) -> {merge_sql})"


# Ordered summary columns, derived from a complete window's ``digest``, ``clicks`` and ``displays``.
DIGEST_SUMS = (
    "digest.gap_squares AS gap_square_sum",
    "if(displays >= 2, clicks - digest.trailing_clicks, 0) AS timed_clicks",
    "digest.inner_delays + (digest.early_times - digest.early_clicks * double(digest.first_display)) AS delay_sum",
)
