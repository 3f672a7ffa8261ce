"""Expressions for date and time arithmetic, measures, rules and anomaly serialization."""
