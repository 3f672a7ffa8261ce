"""SQL expressions for classifying and aggregating click and display events."""

# Only an exact match is a click. Any other event type, including null, is a display.
IS_CLICK = "(event_type <=> 'click')"

# Aggregates over raw events. The click span is null if there are no clicks.
EVENT_COUNTS = (
    f"count_if({IS_CLICK}) AS clicks",
    f"count_if(NOT {IS_CLICK}) AS displays",
)
CLICK_SPAN = (
    f"min(if({IS_CLICK}, event_second, NULL)) AS first_click",
    f"max(if({IS_CLICK}, event_second, NULL)) AS last_click",
)

# Equivalent aggregates for merging pre-aggregated rows.
MERGED_COUNTS = ("sum(clicks) AS clicks", "sum(displays) AS displays")
MERGED_SPAN = ("min(first_click) AS first_click", "max(last_click) AS last_click")
