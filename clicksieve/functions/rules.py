"""Anomaly detection rules. All threshold comparisons are strict."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when

from clicksieve.config import (
    CLICK_DELAY,
    CLICK_GAP,
    CTR,
    GAP_VARIANCE,
    Settings,
    Thresholds,
)
from clicksieve.functions.measures import (
    CLICK_RATE,
    CLICK_GAP_VARIANCE,
    MEAN_DELAY,
    MEAN_GAP,
    Measure,
)


@dataclass(frozen=True)
class Rule:
    """A predicate that compares one measure against a named threshold."""

    kind: str
    measure: Measure
    threshold: str
    test: Callable[[Column, Column | float], Column]

    def fires_at(self, threshold: Column | float) -> Column:
        """Return whether a window summary violates the rule; false if the measure or threshold is null."""
        return coalesce(self.test(expr(self.measure.formula), threshold), lit(False))

    def fires(self, thresholds: Thresholds) -> Column:
        return self.fires_at(float(getattr(thresholds, self.threshold)))

    def abnormal_value(self, thresholds: Thresholds) -> Column:
        """Return the measure's value if it violates the rule, otherwise null."""
        return when(self.fires(thresholds), expr(self.measure.formula))


# A mean gap of 0 and a variance of -1 are sentinels for an undefined measure. The delay has no lower bound:
# a click before any display is as suspicious as a click immediately after one.
RULES = {
    rule.kind: rule
    for rule in (
        Rule(CTR, CLICK_RATE, "ctr_above", lambda value, threshold: value > threshold),
        Rule(
            CLICK_GAP,
            MEAN_GAP,
            "gap_below",
            lambda value, threshold: (value > 0) & (value < threshold),
        ),
        Rule(
            CLICK_DELAY,
            MEAN_DELAY,
            "delay_below",
            lambda value, threshold: value < threshold,
        ),
        Rule(
            GAP_VARIANCE,
            CLICK_GAP_VARIANCE,
            "variance_below",
            lambda value, threshold: (value >= 0) & (value < threshold),
        ),
    )
}


def get_active_rules(settings: Settings) -> list[Rule]:
    return [RULES[kind] for kind in settings.kinds]


def get_required_measures(settings: Settings) -> list[Measure]:
    return [rule.measure for rule in get_active_rules(settings)]
