"""The four window measures, defined as SQL expressions over a window summary.

A summary has ``clicks``, ``displays``, ``first_click`` and ``last_click``. An ordered summary adds
``gap_square_sum`` (over the gaps between consecutive clicks), ``timed_clicks`` and ``delay_sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Measure:
    """A SQL formula and whether it needs time-ordered events (``ordered``) or only clicks (``clicks_only``)."""

    name: str
    formula: str
    ordered: bool
    clicks_only: bool

    def column(self, alias: str | None = None) -> Column:
        return expr(f"{self.formula} AS {alias or self.name}")


def gap_variance_sql(count: str) -> str:
    """Return SQL for the population variance of the click gaps, zero-padded to ``count`` values.

    The gaps sum to ``last_click - first_click``. Using whole numbers and a single division prevents a variance
    of exactly 1 from being rounded to slightly less.
    """
    return f"try_divide(({count}) * gap_square_sum - pow(last_click - first_click, 2), pow({count}, 2))"


CLICK_RATE = Measure(
    "ctr", "try_divide(clicks, displays)", ordered=False, clicks_only=False
)

# Both gap measures assign the last click a gap of 0, so n clicks have n gaps.
MEAN_GAP = Measure(
    "avg_time_diff",
    "try_divide(last_click - first_click, clicks)",
    ordered=False,
    clicks_only=True,
)
CLICK_GAP_VARIANCE = Measure(
    "var_time_diff",
    f"if(clicks = 1, -1D, {gap_variance_sql('clicks')})",
    ordered=True,
    clicks_only=True,
)

# The mean gap, or null when it is 0 (a single click, or all clicks in the same second).
POSITIVE_GAP = f"nullif({MEAN_GAP.formula}, 0)"

MEAN_DELAY = Measure(
    "avg_click_delay",
    "try_divide(delay_sum, timed_clicks)",
    ordered=True,
    clicks_only=False,
)

MEASURES = (CLICK_RATE, MEAN_GAP, CLICK_GAP_VARIANCE, MEAN_DELAY)
