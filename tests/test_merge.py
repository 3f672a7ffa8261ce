"""Tests for merging large event tables: shuffle volume, and correctness when unmatched rows bypass the join."""

from __future__ import annotations

from random import Random

import pytest

from clicksieve.operators.skew import split_by_overlap
from clicksieve.plans import archive
from tests.support import (
    MIDNIGHT_EPOCH_SECONDS,
    create_arrow_table,
    instant,
    to_sorted_rows,
    make_user_events,
    write_tables,
)


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written so far by all jobs in the session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_merge_shuffles_most_events_only_once(spark, tmp_path, output):
    # Use long, random synthetic impression IDs so that they dominate the shuffle size.
    rng, id_bytes = Random(1), 2000
    events = [
        make_user_events(
            "a", [second], impression_id=rng.randbytes(id_bytes // 2).hex()
        )[0]
        for second in range(600)
    ]
    earlier_duplicate = events[0]._replace(
        received_at=instant(MIDNIGHT_EPOCH_SECONDS - 1)
    )
    messages = [
        (0, offset, event.received_at, event.payload)
        for offset, event in enumerate([earlier_duplicate, *events[300:]])
    ]
    data_dir = write_tables(tmp_path, ad_events=events[:300], click_messages=messages)

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    merged = to_sorted_rows(
        archive.merge_messages_into_archive(spark, data_dir, output)
    )
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 1.5 * id_bytes * len(
        events
    )
    assert [row[:-1] for row in merged] == to_sorted_rows(
        create_arrow_table("ad_events", [earlier_duplicate, *events[1:]])
    )
    assert [row[-1] for row in merged] == ["both"] + ["archive"] * 299 + [
        "messages"
    ] * 300


@pytest.mark.parametrize(
    "limit, parts",
    [
        (2, [["a"], ["b", None], ["b", None]]),
        (1, [[], ["a", "b", None], ["b", "c", None]]),
    ],
)
def test_splits_out_unmatched_rows_only_when_overlap_is_within_limit(
    spark, limit, parts
):
    left_df, right_df = (
        spark.sql(f"SELECT explode(array('b', NULL, '{unmatched_key}')) AS key")
        for unmatched_key in "ac"
    )
    assert [
        [key for (key,) in to_sorted_rows(split_df)]
        for split_df in split_by_overlap(left_df, right_df, ["key"], limit)
    ] == parts
