"""Settings shared by the batch and streaming jobs. All durations are in seconds."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

# Anomaly kinds, as they appear in result rows and directory names.
CTR = "ctr"
CLICK_GAP = "avg_time_diff"
CLICK_DELAY = "click_delay"
GAP_VARIANCE = "var_time_diff"

DEFAULT_KINDS = (CTR, CLICK_GAP, CLICK_DELAY)
ALL_KINDS = (*DEFAULT_KINDS, GAP_VARIANCE)


class Clock(Enum):
    """Time semantics for assigning streaming events to windows. Measures always use event time."""

    EVENT = "event"
    ARRIVAL = "arrival"
    WALL = "wall"


@dataclass(frozen=True, order=True)
class Windows:
    """Half-open sliding windows of ``size`` seconds that start at every multiple of ``slide``."""

    size: int = 1800
    slide: int = 300

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"windows need 0 < slide <= size, got slide={self.slide} and size={self.size}"
            )


@dataclass(frozen=True)
class Thresholds:
    """Anomaly threshold for each measure. The typical human click-through rate is about 10%."""

    ctr_above: float = 0.3
    gap_below: float = 1.5
    delay_below: float = 2.0
    variance_below: float = 1.0


@dataclass(frozen=True)
class Settings:
    """Detector configuration. ``lateness``, ``clock`` and ``panes`` apply only to streaming jobs.

    With ``panes``, events are pre-aggregated per pane (the interval between two window starts) and windows are
    built from these partial aggregates. This saves work when users have many events per pane, but an event that
    arrives after its pane has closed is dropped from all of its windows, including those that are still open.
    """

    windows: Windows = Windows()
    thresholds: Thresholds = Thresholds()
    kinds: tuple[str, ...] = DEFAULT_KINDS
    lateness: int = 5
    clock: Clock = Clock.EVENT
    panes: bool = False

    def __post_init__(self) -> None:
        if not self.kinds or len(set(self.kinds) & set(ALL_KINDS)) != len(self.kinds):
            raise ValueError(
                f"kinds must be one or more of {ALL_KINDS} without repeats, got {self.kinds}"
            )
        if self.lateness < 0:
            raise ValueError(f"lateness cannot be negative, got {self.lateness}")

    def only(self, *kinds: str) -> Settings:
        """Return a copy of these settings with only the given rules enabled."""
        return replace(self, kinds=kinds)

    def with_variance(self) -> Settings:
        """Return these settings with the optional variance rule enabled."""
        return (
            self if GAP_VARIANCE in self.kinds else self.only(*self.kinds, GAP_VARIANCE)
        )


@dataclass(frozen=True)
class RollingPolicy:
    """Rollover limits for anomaly files. Defaults to 10 minutes of age, 5 idle minutes or 1 GiB.

    Every trigger closes the files it writes, so a streaming job meets both time limits by triggering at
    least that often. Within a trigger, files roll over by size.
    """

    max_age: int = 600
    max_idle: int = 300
    max_bytes: int = 1024**3

    def __post_init__(self) -> None:
        if min(self.max_age, self.max_idle, self.max_bytes) <= 0:
            raise ValueError(f"rolling limits must be positive, got {self}")

    @property
    def interval(self) -> int:
        """The longest trigger interval that satisfies both time limits."""
        return min(self.max_age, self.max_idle)
