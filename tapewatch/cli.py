"""Command-line interface: ``python -m tapewatch <job> --option value ...``.

Options are generated from each job function's parameters and the fields of its config dataclasses.
"""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any, get_args, get_origin

from pyspark.sql.streaming import StreamingQuery

from tapewatch.jobs import (
    archive,
    backtests,
    datasets,
    detection,
    snapshots,
    training,
    wash,
)
from tapewatch.session import build_session
from tapewatch.streaming import detector, feed, reconcile, trackers

JOBS = (
    datasets.import_matrices,
    datasets.import_replays,
    datasets.export_matrices,
    datasets.export_replays,
    datasets.convert_matrices,
    datasets.inject_spoofing,
    datasets.build_features,
    datasets.publish_replays,
    training.train_filter,
    training.train_from_matrices,
    backtests.backtest_episodes,
    backtests.tune_thresholds,
    archive.archive_feed,
    detection.detect_books,
    snapshots.store_captures,
    snapshots.fetch_snapshot,
    snapshots.reanalyse_snapshots,
    wash.report_wash_trading,
    wash.report_daily_circles,
    feed.collect_feed,
    feed.track_feed_totals,
    detector.watch_depth,
    detector.watch_feed,
    detector.watch_replays,
    reconcile.record_live_books,
    reconcile.reconcile_live_books,
    trackers.drain_backlog,
    trackers.record_event_books,
    trackers.record_window_books,
    trackers.record_late_events,
    trackers.track_published_levels,
    trackers.track_latest_captures,
    trackers.track_order_books,
    trackers.track_communities,
)


def _get_cli_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return the job's parameters after the SparkSession, excluding keyword-only ones meant for Python callers."""
    _, *parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    value_type = (get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if default is inspect.Parameter.empty:
        parser.add_argument(f"--{name.replace('_', '-')}", required=True, **kwargs)
    else:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help=f"default: {default}",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapewatch", description="Order-book and trade surveillance on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job)
        # A field shared by two config dataclasses, such as the seed, maps to a single option that sets both.
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=doc.splitlines()[0],
            description=doc,
            conflict_handler="resolve",
        )
        subparser.set_defaults(job=job)
        for parameter in _get_cli_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))

    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if dataclasses.is_dataclass(parameter.default):
            return type(parameter.default)(
                **{name: options[name] for name in vars(parameter.default)}
            )
        return options[parameter.name]

    job = options["job"]
    result = job(build_session(), *map(resolve_argument, _get_cli_parameters(job)))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, dict):
        print(json.dumps(result, indent=2, default=str))
