"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import dataclasses
import inspect
import signal
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from threading import Event
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from signalflow import named_queries
from signalflow.bulk import exporting, importing, restoring
from signalflow.flows import hosts
from signalflow.flows import streams as flow_streams
from signalflow.flows.panels import flow_panel
from signalflow.operators.ip_ranges import store_range_index
from signalflow.posts import country_model, live_totals, place_recognition
from signalflow.posts import jobs as post_jobs
from signalflow.posts import streams as post_streams
from signalflow.profiles import jobs as profile_jobs
from signalflow.session import build_session
from signalflow.sources import lines, tables
from signalflow.streaming import relay
from signalflow.weblogs import enrichment, visitors
from signalflow.weblogs.panels import web_dashboard, web_panel

COMMANDS: dict[str, Callable[..., Any]] = {
    "list-queries": named_queries.describe_queries,
    "query": named_queries.run_query,
    "ingest-posts": post_streams.ingest_posts,
    "store-messages": post_streams.store_messages,
    "index-messages": post_streams.index_messages,
    "count-messages": post_streams.count_messages,
    "relay-messages": relay.relay_messages,
    "publish-channel": relay.publish_to,
    "keep-totals": live_totals.keep_totals,
    "read-totals": live_totals.read_totals,
    "load-post-files": post_jobs.load_post_files,
    "posts-to-totals": post_jobs.posts_to_totals,
    "top-hashtags": post_jobs.store_top_hashtags,
    "location-totals": post_jobs.store_location_totals,
    "raw-location-totals": post_jobs.raw_location_totals,
    "word-counts": post_jobs.word_counts,
    "describe-posts": post_jobs.describe_stored_posts,
    "index-stored-posts": post_jobs.index_stored_posts,
    "search-posts": post_jobs.search_posts,
    "reconcile-posts": post_jobs.reconcile_posts,
    "reject-report": post_jobs.write_reject_report,
    "infer-post-country": country_model.infer_post_country,
    "recognize-places": place_recognition.recognize_place_names,
    "resolve-locations": place_recognition.resolve_locations,
    "index-ip-ranges": store_range_index,
    "enrich-access-logs": enrichment.enrich_access_logs,
    "web-panel": web_panel,
    "web-dashboard": web_dashboard,
    "summarize-visitors": visitors.summarize_visitors,
    "visitors-between": visitors.visitors_between,
    "enrich-flows": flow_streams.enrich_flows,
    "keep-flow-traffic": flow_streams.keep_flow_traffic,
    "flow-panel": flow_panel,
    "cluster-hosts": hosts.cluster_hosts,
    "merge-updates": profile_jobs.merge_updates,
    "update-collections": profile_jobs.update_collections,
    "conditional-upsert": profile_jobs.conditional_upsert,
    "apply-guarded-changes": profile_jobs.apply_guarded_changes,
    "merge-wide-table": profile_jobs.merge_wide_table,
    "keep-profile-table": profile_jobs.keep_profile_table,
    "read-profile-table": profile_jobs.read_profile_table,
    "conform-table": profile_jobs.conform_table,
    "create-table": importing.create_table,
    "validate-csv": importing.validate_csv,
    "import-csv": importing.import_csv,
    "export-csv": exporting.export_csv,
    "restore-table": restoring.restore_table,
    "read-lines": lines.read_mixed_lines,
    "read-table": tables.read_table,
    "poll-table": tables.poll_table,
    "compact-collection": tables.compact_collection,
    "unused-parts": tables.list_unused_parts,
}


def main(
    argv: Sequence[str] | None = None,
    commands: dict[str, Callable[..., Any]] = COMMANDS,
    program: str = "signalflow",
) -> None:
    """Run a command. A DataFrame result is shown, or written to Parquet if `--output` is given."""
    options = vars(build_parser(commands, program).parse_args(argv))
    result = _call_with_options(commands[options["command"]], options)
    if not isinstance(result, DataFrame):
        if result is not None:
            print(result)
    elif options["output"]:
        result.write.parquet(options["output"])
    else:
        result.show(options["show"], truncate=False)


def build_parser(
    jobs: dict[str, Callable[..., Any]], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_options(subparser, job)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def _add_options(parser: argparse.ArgumentParser, func: Callable[..., Any]) -> None:
    """Add a CLI option for each parameter, expanding dataclasses into one option per field."""
    for name, param_type, default in _get_parameters(func):
        flag = "--" + name.replace("_", "-")
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
        elif param_type is Event:
            help_text = (
                "keep running until SIGINT or SIGTERM, then flush what is pending"
            )
            parser.add_argument(
                "--follow", dest=name, action="store_true", help=help_text
            )
        elif param_type is bool:
            parser.add_argument(flag, action="store_true")
        elif param_type is not SparkSession:
            if default is inspect.Parameter.empty:
                extra_kwargs = {"required": True}
            else:
                extra_kwargs = {"default": default, "help": "default: %(default)s"}
            parser.add_argument(flag, **_argparse_kwargs(param_type), **extra_kwargs)


def _argparse_kwargs(param_type: type) -> dict[str, Any]:
    kwargs_by_type = {
        datetime: {"type": _parse_timestamp, "metavar": "ISO_TIME"},
        date: {"type": date.fromisoformat, "metavar": "ISO_DATE"},
        timedelta: {
            "type": lambda text: timedelta(seconds=float(text)),
            "metavar": "SECONDS",
        },
        list: {"nargs": "+"},
        Sequence: {"nargs": "+"},
        dict: {
            "nargs": "+",
            "type": lambda text: text.split("=", 1),
            "metavar": "KEY=VALUE",
        },
    }
    return kwargs_by_type.get(param_type, {"type": param_type})


def _call_with_options(func: Callable[..., Any], options: dict[str, Any]) -> Any:
    kwargs = {}
    for name, param_type, _ in _get_parameters(func):
        if param_type is SparkSession:
            kwargs[name] = SparkSession.getActiveSession() or build_session(
                options["command"]
            )
        elif dataclasses.is_dataclass(param_type):
            kwargs[name] = _call_with_options(param_type, options)
        elif param_type is Event:
            kwargs[name] = _create_stop_event() if options[name] else None
        else:
            kwargs[name] = (
                dict(options[name] or ()) if param_type is dict else options[name]
            )
    return func(**kwargs)


def _get_parameters(func: Callable[..., Any]) -> list[tuple[str, type, Any]]:
    """Return (name, base type, default) per named parameter; `list[str] | None` becomes `list`."""
    parameters = []
    for name, parameter in inspect.signature(func).parameters.items():
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        if parameter.kind is not parameter.VAR_KEYWORD:
            parameters.append(
                (name, get_origin(param_type) or param_type, parameter.default)
            )
    return parameters


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _create_stop_event() -> Event:
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    return stop_event
