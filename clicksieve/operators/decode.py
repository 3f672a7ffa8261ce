"""Decode raw payloads into typed events.

A payload is valid if it is exactly one standard JSON object in UTF-8 whose top-level ``eventType`` and
``uid`` are strings and whose ``timestamp`` is a 32-bit integer. ``ip`` and ``impressionId`` are kept when
they are strings.
"""

from __future__ import annotations

from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    split,
    struct,
)

# JSON fields mapped to output columns, in the order producers usually write them.
JSON_FIELD_TO_COLUMN = {
    "eventType": "event_type",
    "uid": "uid",
    "timestamp": "event_second",
    "ip": "ip",
    "impressionId": "impression_id",
}

# The fast path matches payloads with exactly these fields and plain values, which are always valid. Listing the
# characters in the class enables a table lookup, which is faster than matching several ranges.
_PLAIN_STRING = f'"([{ascii_letters}{digits}._:-]*)"'
_PLAIN_SECOND = "(1[0-9]{9}|20[0-9]{8})"
_FAST_PATH_FIELDS = (
    f'"{field}": ?{_PLAIN_SECOND if field == "timestamp" else _PLAIN_STRING}'
    for field in JSON_FIELD_TO_COLUMN
)
_FAST_PATH_PATTERN = rf"\A\{{{', ?'.join(_FAST_PATH_FIELDS)}\}}\z"
_MATCHES_FAST_PATH = f"usual[{list(JSON_FIELD_TO_COLUMN).index('timestamp')}] != ''"

# ``from_json`` coerces values of any type to strings and ignores content after the first value. To distinguish
# real strings, every string in the payload, including keys, is prefixed with an underscore. To detect trailing
# content, the payload is wrapped in an array and followed by a sentinel object (``seal``). The sentinel's key
# has no underscore, so a payload cannot forge it, and it is only found if the payload is a single value.
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRING_OR_NUMBER = r'(?s)"((?:[^"\\]++|\\.)*+)"?|(-?[0-9][-+.0-9eE]*+)'
_BEFORE_PAYLOAD = '{"items":['
_AFTER_PAYLOAD = ',{"seal":true}]}'
_ITEM_SCHEMA = f"struct<{', '.join(f'_{field} string' for field in JSON_FIELD_TO_COLUMN)}, seal boolean>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "bad",
}
_IS_VALID_JSON_OBJECT = """
    is_valid_utf8(string(payload)) AND sealed.bad IS NULL
    AND get(sealed.items, 0) IS NOT NULL AND get(sealed.items, 1).seal IS TRUE"""

_REJECT_REASON = """
    CASE WHEN nvl(length(payload), 0) = 0 THEN 'empty'
         WHEN NOT is_object THEN 'not_json_object'
         WHEN event_type IS NULL THEN 'bad_event_type'
         WHEN uid IS NULL THEN 'bad_uid'
         WHEN event_second IS NULL THEN 'bad_timestamp'
    END"""


def parse(messages: DataFrame) -> DataFrame:
    """Add the five event columns and ``reason``, the first validation error or null for a valid message.

    Nearly all payloads take the fast path, where one regex validates and extracts the fields at a fraction of
    the cost of strict parsing. The rest fall back to the JSON parser.
    """
    fields_sql = ", ".join(
        f"{_field_value_sql(field)} AS {column}"
        for field, column in JSON_FIELD_TO_COLUMN.items()
    )
    return (
        messages.withColumn("usual", _extract_fast_path_values(expr("string(payload)")))
        .withColumn(
            "sealed",
            _parse_with_sentinel(
                expr(f"if({_MATCHES_FAST_PATH}, NULL, string(payload))")
            ),
        )
        # The generator blocks predicate pushdown, so downstream filters do not parse the payload again.
        .selectExpr(
            "*",
            f"inline(array(struct({fields_sql}, {_MATCHES_FAST_PATH} OR {_IS_VALID_JSON_OBJECT} AS is_object)))",
        )
        .selectExpr(
            *messages.columns,
            *JSON_FIELD_TO_COLUMN.values(),
            f"{_REJECT_REASON} AS reason",
        )
    )


def decode(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid messages with the payload replaced by event columns.

    Invalid messages are dropped. With ``strict``, they fail the job, reporting their topic, partition and offset.
    """
    raise_error_sql = """raise_error(format_string(
        'invalid message in topic %s, partition %d, offset %d: %s', topic, partition_no, log_offset, reason))"""
    predicate = (
        f"if(reason IS NULL, true, {raise_error_sql})" if strict else "reason IS NULL"
    )
    return parse(messages).filter(predicate).drop("payload", "reason")


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that cannot be decoded, with their original columns and a rejection ``reason``."""
    slow_path_messages = messages.filter(
        ~expr("nvl(string(payload), '')").rlike(_FAST_PATH_PATTERN)
    )
    return (
        parse(slow_path_messages)
        .filter("reason IS NOT NULL")
        .select(*messages.columns, "reason")
    )


def extract_raw_timestamp(payload_col: str) -> Column:
    """Extract a JSON object payload's timestamp as a struct of its exact ``text`` and an ``is_string`` flag."""
    tagged_value = get(
        _parse_with_sentinel(col(payload_col).cast("string"), quote_numbers=True)[
            "items"
        ],
        0,
    )["_timestamp"]
    return struct(
        regexp_replace(tagged_value, r"\A_", "").alias("text"),
        tagged_value.startswith("_").alias("is_string"),
    )


def _extract_fast_path_values(text: Column) -> Column:
    """Return the five field values if ``text`` matches the fast-path pattern, otherwise five empty strings."""
    group_refs = ",".join(
        f"${index}" for index in range(1, len(JSON_FIELD_TO_COLUMN) + 1)
    )
    return split(
        regexp_replace(text, rf"{_FAST_PATH_PATTERN}|\A(?s:.*)", group_refs), ","
    )


def _parse_with_sentinel(text: Column, quote_numbers: bool = False) -> Column:
    tagged_json = regexp_replace(text, _STRING_TOKEN, '"_$1')
    if quote_numbers:
        tagged_json = regexp_replace(tagged_json, _STRING_OR_NUMBER, '"$1$2"')
    wrapped_json = concat(lit(_BEFORE_PAYLOAD), tagged_json, lit(_AFTER_PAYLOAD))
    return from_json(
        wrapped_json,
        lit(f"items array<{_ITEM_SCHEMA}>, bad string"),
        _STRICT_JSON_OPTIONS,
    )


def _field_value_sql(field: str) -> str:
    """Return SQL for a field's value, which is null if the field has the wrong JSON type."""
    fast_path_sql = f"usual[{list(JSON_FIELD_TO_COLUMN).index(field)}]"
    parsed_sql = f"get(sealed.items, 0)._{field}"
    if field == "timestamp":
        return f"bigint(try_cast(if({_MATCHES_FAST_PATH}, {fast_path_sql}, {parsed_sql}) AS int))"
    return f"CASE WHEN {_MATCHES_FAST_PATH} THEN {fast_path_sql} WHEN startswith({parsed_sql}, '_') THEN substr({parsed_sql}, 2) END"
