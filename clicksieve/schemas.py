"""Schemas for the data that the jobs read and write."""

EVENT_FIELDS = ("uid", "event_type", "event_second", "ip", "impression_id")
POSITION_FIELDS = ("topic", "partition_no", "log_offset")
WINDOW_FIELDS = ("window_start", "window_end")
USER_WINDOW_FIELDS = ("uid", *WINDOW_FIELDS)

EVENT = "uid string, event_type string, event_second bigint, ip string, impression_id string"
POSITION = "topic string, partition_no bigint, log_offset bigint"
USER_WINDOW = "uid string, window_start bigint, window_end bigint"

ARCHIVED_EVENT = f"{EVENT}, received_at timestamp"
TOPIC_FILE = (
    "partition_no bigint, log_offset bigint, received_at timestamp, payload binary"
)
OFFSET_COMMIT = "group_id string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp"
VERDICT = "uid string, is_bot boolean, held_out boolean"
CANDIDATE_SETTING = (
    "setting_id bigint, setting_name string, window_seconds int, slide_seconds int, "
    "ctr_above double, gap_below double, delay_below double"
)

ANOMALY = f"{USER_WINDOW}, kind string, value double"
WINDOW_VALUE = f"{USER_WINDOW}, value double"
QUARANTINED_MESSAGE = f"{POSITION}, received_at timestamp, payload binary, reason string, received_date date"
