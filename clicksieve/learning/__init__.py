"""Thresholds, scores and clusters learned from traffic data and manual fraud labels."""
