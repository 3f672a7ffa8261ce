"""Find abnormal ad-click behaviour in streams and archives of click and display events."""

from clicksieve.config import Clock, RollingPolicy, Settings, Thresholds, Windows

__all__ = ["Clock", "RollingPolicy", "Settings", "Thresholds", "Windows"]
