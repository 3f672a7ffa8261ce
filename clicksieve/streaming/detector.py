"""Streaming anomaly detection over the message topics.

All output and state is stored under one directory. Reusing that directory resumes the previous run::

    lines/<kind>/<bucket>/part-*.txt    one "(uid,value)" line per anomaly
    anomalies/                          the same anomalies with their windows, as Parquet
    quarantine/                         messages that could not be decoded
    checkpoints/                        source offsets and open window state
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicksieve import schemas
from clicksieve.config import RollingPolicy, Settings
from clicksieve.operators.decode import decode, invalid_messages
from clicksieve.sinks.lines import write_anomaly_lines
from clicksieve.sinks.quarantine import quarantine
from clicksieve.sinks.tables import append_batch, read_table
from clicksieve.storage import StoragePath
from clicksieve.streaming.runner import Job, run_each_batch
from clicksieve.streaming.windows import detect_stream_anomalies

INVALID_POLICIES = ("quarantine", "skip", "fail")


def start_detection(
    messages: DataFrame,
    output: str,
    settings: Settings = Settings(),
    rolling: RollingPolicy = RollingPolicy(),
    every: int | None = None,
    on_invalid: str = "quarantine",
    drain: bool = False,
    escape: bool = False,
) -> Job:
    """Start the detector on a message stream from Kafka or from files.

    ``every`` is the trigger interval in seconds; if omitted, the job processes the available data and stops.
    ``on_invalid`` is ``quarantine``, ``skip`` or ``fail``. ``drain`` makes this the final run of a wall-clock job:
    it closes all windows after one micro-batch, so the source must not have a per-trigger limit. ``escape``
    keeps each anomaly on one line of text even if its uid contains line breaks.
    """
    if on_invalid not in INVALID_POLICIES:
        raise ValueError(
            f"on_invalid must be one of {INVALID_POLICIES}, got {on_invalid!r}"
        )
    if every and every > rolling.interval:
        raise ValueError(
            f"a trigger every {every} seconds cannot close files within {rolling.interval} seconds"
        )
    if every is not None and drain:
        raise ValueError("only a run that ends can be drained")

    def write_lines(anomalies: DataFrame, batch_id: int) -> None:
        write_anomaly_lines(anomalies, f"{output}/lines", batch_id, rolling, escape)

    StoragePath(messages.sparkSession, f"{output}/lines").make_folder()
    events = decode(messages, strict=on_invalid == "fail")
    job = start_anomaly_writer(events, output, settings, write_lines, every, drain)
    return (
        job + start_quarantine(messages, output, every)
        if on_invalid == "quarantine"
        else job
    )


def start_anomaly_writer(
    events: DataFrame,
    output: str,
    settings: Settings,
    on_batch_written: Callable[[DataFrame, int], None],
    every: int | None = None,
    drain: bool = False,
) -> Job:
    """Append a stream's anomalies to the Parquet table and call ``on_batch_written`` for each non-empty batch.

    A batch replayed after a restart invokes the callback again with the same batch ID and identical rows.
    """
    spark = events.sparkSession
    anomalies = detect_stream_anomalies(events, settings, drain)
    run_no = _record_run(
        StoragePath(spark, f"{output}/checkpoints/runs"), settings, drain
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_path := append_batch(
            batch.withColumn("run_no", lit(run_no)), f"{output}/anomalies", batch_id
        ):
            on_batch_written(read_table(spark, schemas.ANOMALY, batch_path), batch_id)

    StoragePath(spark, f"{output}/anomalies").make_folder()
    return run_each_batch(
        anomalies, process_batch, f"{output}/checkpoints/anomalies", every
    )


def start_quarantine(messages: DataFrame, output: str, every: int | None = None) -> Job:
    """Write a stream's invalid messages to the quarantine table."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine(batch, f"{output}/quarantine")

    StoragePath(messages.sparkSession, f"{output}/quarantine").make_folder()
    return run_each_batch(
        invalid_messages(messages),
        process_batch,
        f"{output}/checkpoints/quarantine",
        every,
    )


def read_anomalies(spark: SparkSession, output: str) -> DataFrame:
    """Read the detected anomalies, each with the 1-based ``run_no`` of the run that closed its window."""
    return read_table(
        spark, f"{schemas.ANOMALY}, run_no int", f"{output}/anomalies"
    ).drop("batch")


def _record_run(runs_dir: StoragePath, settings: Settings, drain: bool) -> int:
    """Record this run and return its number. Thresholds and lateness may change between runs; state layout may not."""
    state_config = f"{settings.windows}, kinds={sorted(settings.kinds)}, clock={settings.clock.value}, panes={settings.panes}"
    last_run_no = len(runs_dir.names())
    if (
        last_run_no
        and (last_config := (runs_dir / str(last_run_no)).read_text()) != state_config
    ):
        raise ValueError(
            f"the last run ({last_config}) cannot be resumed with {state_config}; use a new output folder"
        )
    runs_dir.add_text_file(str(last_run_no + 1), "drained" if drain else state_config)
    return last_run_no + 1
