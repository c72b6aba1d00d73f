"""Command-line interface with one subcommand per job, plus ``query`` for named queries.

Options are generated from each job's signature, so they stay in sync. Dataclass parameters (policy,
pacing and retention) expand to one option per field. Keyword-only parameters are available only from Python.
"""

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from residua.jobs import cache, links, request_log, rules
from residua.plans.registry import get_named_queries
from residua.scratch import scratch_scope
from residua.session import build_session
from residua.sources.tables import Retention, SnapshotTable
from residua.streaming import links as link_streams
from residua.streaming import request_log as log_streams
from residua.streaming import rules as rule_streams


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query on a directory of tables. Use the ``list`` command to see available queries."""
    queries = get_named_queries()
    if name not in queries:
        raise SystemExit(f"There is no query {name!r}; the command 'list' shows them.")
    return queries[name](spark, data_dir)


COMMANDS = (
    query,
    request_log.extract_requests,
    request_log.hot_request_shapes,
    request_log.incremental_request_profile,
    request_log.daily_source_latency,
    request_log.import_daily_latency,
    request_log.merge_latency_history,
    request_log.predict_slow_requests,
    cache.recommend_cache_models,
    cache.recommend_from_export,
    cache.publish_valid_recommendations,
    cache.validation_requests,
    cache.analyze_models,
    cache.duplicate_models,
    cache.number_models,
    cache.merge_cache_catalog,
    rules.assign_accounts,
    rules.apply_link_actions,
    rules.resume_rule_calls,
    rules.load_rule_links,
    rules.distinct_rules,
    rules.attachment_history,
    links.seed_link_state,
    links.import_link_archives,
    links.refresh_link_archive,
    links.link_alerts,
    links.compact_poll_history,
    links.replay_alerts,
    log_streams.stream_cache_recommendations,
    log_streams.stream_hourly_latency,
    log_streams.stream_slow_cache_misses,
    rule_streams.stream_account_assignment,
    rule_streams.stream_rule_table,
    link_streams.stream_alerts,
    link_streams.stream_watch_from_archive,
    link_streams.stream_new_links,
    link_streams.stream_first_seen_links,
)


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target).parameters.values()
    return [
        param
        for param in parameters
        if param.name != "spark" and param.kind is not param.KEYWORD_ONLY
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for param in _get_cli_parameters(target):
        annotation = param.annotation
        if dataclasses.is_dataclass(annotation):
            _add_options(
                parser.add_argument_group(param.name, inspect.getdoc(annotation)),
                annotation,
            )
            continue
        value_type = next(iter(typing.get_args(annotation)), annotation)
        is_required = param.default is inspect.Parameter.empty
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type={datetime: datetime.fromisoformat, tuple[str, str]: _pair}.get(
                value_type, value_type
            ),
            nargs="*" if typing.get_origin(annotation) is tuple else None,
            required=is_required,
            default=param.default,
            help=None if is_required else "default: %(default)s",
        )


def _build_arguments(target: Callable, options: argparse.Namespace) -> dict:
    def resolve_value(param: inspect.Parameter):
        if dataclasses.is_dataclass(param.annotation):
            return param.annotation(**_build_arguments(param.annotation, options))
        value = getattr(options, param.name)
        return tuple(value) if isinstance(value, list) else value

    return {param.name: resolve_value(param) for param in _get_cli_parameters(target)}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="residua", description="Cache advice, rule assignment and link watch."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the named queries.")
    superseded_parser = subparsers.add_parser(
        "superseded", help="Print the folders of a snapshot table that no job needs."
    )
    superseded_parser.add_argument("--table-path", required=True)
    _add_options(superseded_parser, Retention)
    for job in COMMANDS:
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.set_defaults(job=job)
        _add_options(job_parser, job)
        result_group = job_parser.add_argument_group("result")
        result_group.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the returned rows to a new Parquet table",
        )
        result_group.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="print N rows of the result; default: 20",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query_fn in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("residua").setLevel(logging.INFO)
    spark = build_session()
    if options.command == "superseded":
        for path in SnapshotTable(spark, options.table_path).superseded(
            options.keep_versions
        ):
            print(path)
        return
    with scratch_scope():
        result = options.job(spark, **_build_arguments(options.job, options))
        if options.save_result:
            result.write.parquet(options.save_result)
            result = spark.read.schema(result.schema).parquet(options.save_result)
        if options.show:
            result.show(options.show, truncate=60)
