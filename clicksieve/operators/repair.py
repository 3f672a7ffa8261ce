"""Recover events from messages rejected only because of their timestamp format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract,
    rpad,
    substr,
    when,
)

from clicksieve.operators.decode import parse, extract_raw_timestamp
from clicksieve.schemas import EVENT_FIELDS, POSITION_FIELDS

# Epoch milliseconds passed this value in 2001; epoch seconds will not reach it for about 30,000 years.
MIN_EPOCH_MILLIS = 10**12

_NUMBER_PATTERN = r"\A(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"
_UTC_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"
)


def repair_timestamps(quarantined: DataFrame) -> DataFrame:
    """Add a ``repaired`` flag and the five event columns, which are null if the message cannot be repaired.

    Accepts numbers with a fraction or exponent, digit strings, epoch milliseconds, and UTC timestamps formatted
    exactly like ``2025-03-13T08:05:09Z``. Values are floored to seconds and must then fit in 32 bits.
    """
    messages = quarantined.select(*POSITION_FIELDS, "received_at", "payload")
    text = col("text")
    is_string = col("is_string")
    parsed = (
        parse(messages)
        .select("*", inline(array(extract_raw_timestamp("payload"))))
        .withColumn(
            "number",
            when(~is_string | text.rlike(_DIGITS_PATTERN), _floor_numeric_string(text)),
        )
        .withColumn(
            "instant",
            when(
                is_string & text.rlike(_UTC_TIMESTAMP_PATTERN),
                text.try_cast("timestamp"),
            ),
        )
    )
    epoch_seconds = f"coalesce(if(number >= {MIN_EPOCH_MILLIS}, number div 1000, number), unix_seconds(instant))"
    normalized = parsed.withColumn(
        "event_second", expr(f"bigint(try_cast({epoch_seconds} AS int))")
    )
    flagged = normalized.withColumn(
        "repaired", expr("reason <=> 'bad_timestamp' AND event_second IS NOT NULL")
    )
    field_exprs = (f"if(repaired, {field}, NULL) AS {field}" for field in EVENT_FIELDS)
    return flagged.selectExpr(*messages.columns, "reason", "repaired", *field_exprs)


def _floor_numeric_string(text: Column) -> Column:
    """Floor a numeric string to a bigint (null on overflow). Works on digits, as a double would round .999... up."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = concat(integer_part, fraction)
    shifted_point = length(integer_part) + coalesce(exponent.try_cast("double"), lit(0))
    decimal_point = greatest(least(shifted_point, length(digits) + 20), lit(0)).cast(
        "int"
    )
    magnitude = concat(lit("0"), rpad(digits, decimal_point, "0")).try_cast("bigint")
    has_fraction = substr(digits, decimal_point + 1).rlike("[1-9]")
    return when(sign == "-", -magnitude - has_fraction.cast("int")).when(
        integer_part != "", magnitude
    )
