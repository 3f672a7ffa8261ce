"""Format and parse anomalies as ``(uid,value)`` text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
)

# Writes ``uid`` verbatim and ``value`` in its shortest decimal form, e.g. ``(u1,0.5)`` or ``(u1,5.0E-4)``.
ANOMALY_LINE = "concat('(', uid, ',', string(value), ')')"

# The uid may contain any character, so match greedily up to the last comma.
LINE_PATTERN = r"(?s)\A\((.*),(-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)\)\z"


def escape_line(line: str) -> Column:
    r"""Escape ``\n``, ``\r`` and backslashes so that a uid cannot inject a line or spoof another uid."""
    escaped = col(line)
    for character, escape_sequence in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        escaped = replace(escaped, lit(character), lit(escape_sequence))
    return escaped


def unescape_line(line: str) -> Column:
    """Reverse the escaping applied by ``escape_line``."""

    def unescape_line_breaks(part: Column) -> Column:
        return replace(replace(part, lit(r"\n"), lit("\n")), lit(r"\r"), lit("\r"))

    return array_join(transform(split(line, r"\\\\"), unescape_line_breaks), "\\")


def is_anomaly_line(line: str) -> Column:
    return col(line).rlike(LINE_PATTERN)


def line_fields(line: str) -> Column:
    """Parse an anomaly line into a struct of ``uid`` and ``value``."""
    uid, value = (regexp_extract(line, LINE_PATTERN, group) for group in (1, 2))
    return struct(uid.alias("uid"), value.try_cast("double").alias("value"))
