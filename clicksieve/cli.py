"""Command-line interface. See ``python -m clicksieve --help``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

import clicksieve
from clicksieve import plans
from clicksieve.config import (
    ALL_KINDS,
    Clock,
    RollingPolicy,
    Settings,
    Thresholds,
    Windows,
)
from clicksieve.plans.detection import replay_dumps
from clicksieve.plans.files import compact_anomaly_files, import_anomaly_lines
from clicksieve.session import build_session
from clicksieve.sources.topics import Broker
from clicksieve.streaming.detector import INVALID_POLICIES, start_detection
from clicksieve.streaming.takeover import open_message_stream

# Job-specific options, as name -> (type, help text).
_JOB_OPTIONS = {
    "output": (str, "folder for what the job stores"),
    "group": (str, "consumer group, for the takeover and the jobs on offsets"),
    "models": (str, "folder of stored models, for stored_model_scores"),
    "rollup": (str, "folder of a stored rollup, for rollup_window_measures"),
    "quarantined": (
        str,
        "folder of a stored quarantine, for repair_quarantined_messages",
    ),
    "batch_seconds": (int, "arrival time that one batch covers, for late_event_stream"),
    "horizon": (int, "seconds for which dedupe_events_stream remembers an event"),
    "retention": (int, "seconds for which impression_match_stream remembers an event"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    result_df = arguments.action(spark or build_session(), arguments)
    if result_df is not None and arguments.save:
        result_df.write.parquet(arguments.save)
    elif result_df is not None:
        result_df.show(truncate=60)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``clicksieve.plans`` that take a ``data_dir``, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{module.name}")
        for module in iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and "data_dir" in _get_parameter_defaults(function)
    }


def _detect(spark: SparkSession, arguments: Namespace) -> None:
    broker_options = dict(option.split("=", 1) for option in arguments.broker_option)
    source = (
        Broker(arguments.broker, extra_options=broker_options)
        if arguments.broker
        else arguments.data
    )
    partitions = {
        topic: int(count)
        for topic, count in (spec.split("=") for spec in arguments.partitions)
    }
    messages_df = open_message_stream(
        spark, source, arguments.output, arguments.group, arguments.commits, partitions
    )
    settings = _build_settings(arguments, Settings())
    rolling_policy = _apply_overrides(RollingPolicy(), arguments)
    stream_options = _get_provided_options(arguments, "every", "on_invalid", "escape")
    if (
        late_rows := start_detection(
            messages_df, arguments.output, settings, rolling_policy, **stream_options
        )
        .wait()
        .late_rows()
    ):
        print(f"dropped {late_rows} late updates to windows that had closed")


def _run(spark: SparkSession, arguments: Namespace) -> DataFrame:
    job = jobs()[arguments.job]
    defaults = _get_parameter_defaults(job)
    options = _get_provided_options(arguments, *_JOB_OPTIONS, "escape")
    if "windows" in defaults:
        options["windows"] = _apply_overrides(defaults["windows"], arguments)
    settings = _build_settings(
        arguments, defaults.get("settings", Settings(options.get("windows", Windows())))
    )
    if "settings" in defaults or settings != Settings(
        options.get("windows", Windows())
    ):
        options["settings"] = settings
    if "variance" in defaults and arguments.kinds:
        options["variance"] = False
    try:
        inspect.signature(job).bind(spark, arguments.data, **options)
    except TypeError as error:
        raise SystemExit(f"{arguments.job}: {error}") from error
    return job(spark, arguments.data, **options)


def _replay(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return replay_dumps(
        spark,
        arguments.dumps,
        arguments.rejects,
        _build_settings(arguments, Settings()),
    )


def _import(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return import_anomaly_lines(
        spark, arguments.lines, arguments.rejects, bool(arguments.escape)
    )


def _compact(spark: SparkSession, arguments: Namespace) -> DataFrame:
    return compact_anomaly_files(spark, arguments.lines, arguments.output)


def _get_parameter_defaults(function: Callable) -> dict[str, object]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }


def _get_provided_options(arguments: Namespace, *names: str) -> dict[str, object]:
    return {
        name: value
        for name, value in vars(arguments).items()
        if name in names and value is not None
    }


def _apply_overrides[T](defaults: T, arguments: Namespace) -> T:
    """Return a copy of the ``defaults`` dataclass with command-line overrides applied."""
    return replace(
        defaults,
        **_get_provided_options(arguments, *(field.name for field in fields(defaults))),
    )


def _build_settings(arguments: Namespace, defaults: Settings) -> Settings:
    windows = _apply_overrides(defaults.windows, arguments)
    thresholds = _apply_overrides(defaults.thresholds, arguments)
    return replace(
        _apply_overrides(defaults, arguments), windows=windows, thresholds=thresholds
    )


def _build_parser() -> ArgumentParser:
    rules_parser = ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--window", dest="size", type=int, help="window length in seconds"
    )
    rules_parser.add_argument("--slide", type=int, help="seconds between window starts")
    rules_parser.add_argument(
        "--lateness", type=int, help="seconds that a window stays open past its end"
    )
    rules_parser.add_argument(
        "--kinds",
        type=lambda text: tuple(text.split(",")),
        help=f"some of {','.join(ALL_KINDS)}",
    )
    for threshold in fields(Thresholds):
        rules_parser.add_argument(
            f"--{threshold.name.replace('_', '-')}",
            type=float,
            help=f"default {threshold.default}",
        )
    save_parser = ArgumentParser(add_help=False)
    save_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    escape_parser = ArgumentParser(add_help=False)
    escape_parser.add_argument(
        "--escape",
        action="store_const",
        const=True,
        help="line breaks in uids are spelled out in files",
    )

    parser = ArgumentParser(prog="clicksieve", description=clicksieve.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' can start")

    detect_parser = subparsers.add_parser(
        "detect",
        parents=[rules_parser, escape_parser],
        help="run the streaming detector",
    )
    source_group = detect_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--broker", help="Kafka bootstrap servers")
    source_group.add_argument("--data", help="folder with the message tables")
    detect_parser.add_argument(
        "--broker-option", action="append", default=[], metavar="KEY=VALUE"
    )
    detect_parser.add_argument(
        "--group", help="at the first start, begin where this consumer group stopped"
    )
    detect_parser.add_argument(
        "--commits", help="folder with the commit table, if it is not the one of --data"
    )
    detect_parser.add_argument(
        "--partitions",
        action="append",
        default=[],
        metavar="TOPIC=COUNT",
        help="for a takeover",
    )
    detect_parser.add_argument(
        "--output",
        required=True,
        help="folder for results and checkpoints; reuse it to resume",
    )
    detect_parser.add_argument(
        "--every",
        type=int,
        help="trigger interval in seconds; without it, catch up and end",
    )
    detect_parser.add_argument(
        "--clock", type=Clock, metavar="|".join(clock.value for clock in Clock)
    )
    detect_parser.add_argument(
        "--panes", action="store_const", const=True, help="for dense, punctual traffic"
    )
    detect_parser.add_argument(
        "--on-invalid", choices=INVALID_POLICIES, default="quarantine"
    )
    detect_parser.add_argument("--max-file-bytes", dest="max_bytes", type=int)
    detect_parser.set_defaults(action=_detect)

    run_parser = subparsers.add_parser(
        "run",
        parents=[rules_parser, save_parser, escape_parser],
        help="run a ready-made job on a data folder",
    )
    run_parser.add_argument("job", choices=jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder with the tables")
    for name, (option_type, help_text) in _JOB_OPTIONS.items():
        run_parser.add_argument(
            f"--{name.replace('_', '-')}", type=option_type, help=help_text
        )
    run_parser.set_defaults(action=_run)

    replay_parser = subparsers.add_parser(
        "replay",
        parents=[rules_parser, save_parser],
        help="detect anomalies in JSON-lines dumps",
    )
    replay_parser.add_argument("dumps", nargs="+", help="folders of dumps")
    replay_parser.add_argument(
        "--rejects", required=True, help="new folder for lines that cannot be decoded"
    )
    replay_parser.set_defaults(action=_replay)

    import_parser = subparsers.add_parser(
        "import",
        parents=[save_parser, escape_parser],
        help="sum up anomaly lines per user",
    )
    import_parser.add_argument("lines", help="folder of anomaly lines")
    import_parser.add_argument(
        "--rejects", required=True, help="new folder for malformed lines"
    )
    import_parser.set_defaults(action=_import)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[save_parser],
        help="merge small anomaly files into large ones",
    )
    compact_parser.add_argument("lines", help="folder of anomaly lines")
    compact_parser.add_argument(
        "--output",
        required=True,
        help="folder for the merged files; reuse it to continue",
    )
    compact_parser.set_defaults(action=_compact)
    return parser
