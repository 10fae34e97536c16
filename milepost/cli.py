"""Command-line interface: `python -m milepost COMMAND`. Exits with 2 on invalid arguments and 1 on a failed run."""

import inspect
import pkgutil
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost import queries
from milepost.functions.road import is_complete
from milepost.jobs import cleaning, incremental, report_files, retention
from milepost.jobs.backtest import run_backtest
from milepost.jobs.sorted_export import sort_exports
from milepost.jobs.word_count import COUNT_FORMATS, count_words
from milepost.rules import CONTROL_ZONE, SPEED_LIMIT_MPH, Enforcement, Zone
from milepost.schemas import TABLE_SCHEMAS
from milepost.session import build_session
from milepost.sources.files import BATCH_BYTES, read_line_stream, write_files
from milepost.sources.ledger import Ledger
from milepost.streaming import (
    deliveries,
    stop_warnings,
    traffic,
    window_analysis,
    words,
)
from milepost.streaming.feed import Feed
from milepost.streaming.intake import WatermarkedInput
from milepost.streaming.lines import receive_reports
from milepost.streaming.report_files import read_current_findings, watch_report_files
from milepost.streaming.resends import start_deduplication
from milepost.streaming.sinks import append_to_files, apply_batches

_REPORTS_SCHEMA = TABLE_SCHEMAS["position_reports"]

_BATCH_OUTPUTS = {
    "speed-fines": report_files.SPEED_FINES,
    "speed-fine-text": report_files.SPEED_FINE_TEXT,
    "average-speed-fines": report_files.AVERAGE_SPEED_FINES,
    "accident-alerts": report_files.ACCIDENT_ALERTS,
    "accident-windows": report_files.ACCIDENT_WINDOWS,
    "stationary-export": report_files.STATIONARY_EXPORT,
    "report-export": report_files.REPORT_EXPORT,
}
_STREAM_TRANSFORMS = {
    "speed-fines": lambda reports, **_: traffic.speed_fines(reports),
    "accident-alerts": traffic.accident_alerts,
    "accident-windows": traffic.accident_windows,
    "crossing-fines": traffic.crossing_fines,
    "slow-segments": traffic.slow_segments,
    "silent-vehicles": traffic.silent_vehicles,
}
_INCREMENTAL_UPDATES = {
    "report-store": incremental.update_report_store,
    "positions": incremental.update_positions,
    "zone-fines": incremental.update_zone_fines,
    "stops": incremental.update_stops,
    "accident-alerts": incremental.update_accident_alerts,
    "late-reports": deliveries.route_late_reports,
    "window-sums": deliveries.update_window_sums,
    "count-windows": deliveries.update_count_windows,
    "stop-warnings": stop_warnings.update_stop_warnings,
}
_WORD_COUNT_UPDATES = {
    "text": words.update_word_log,
    "table": words.update_running_counts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"milepost {args.command}"),
            args,
        )
    except (OSError, ValueError, PySparkException) as error:
        print(f"milepost {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `milepost.queries`, keyed by name."""
    modules = (
        import_module(f"{queries.__name__}.{info.name}")
        for info in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _analyse(spark: SparkSession, args: Namespace) -> None:
    """Write fines, accident alerts and exports from raw report files."""
    outputs = [
        _BATCH_OUTPUTS[name] for name in dict.fromkeys(args.only)
    ] or report_files.FULL_ANALYSIS
    report_files.analyse_report_files(
        spark,
        args.input,
        args.output,
        outputs,
        _build_rules(args),
        single_file=args.single_file,
        strict=args.strict,
    )


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update all findings as raw report files arrive in a directory."""
    watch_report_files(
        spark,
        args.input,
        args.output,
        _build_rules(args),
        available_now=args.catch_up,
        batch_bytes=args.batch_bytes,
    ).awaitTermination()


def _watch_windows(spark: SparkSession, args: Namespace) -> None:
    """Write speed sums, accident alerts, count windows and late reports as raw report files arrive in a directory."""
    window_analysis.watch_windows(
        spark,
        args.input,
        args.output,
        available_now=args.catch_up or args.end,
        batch_bytes=args.batch_bytes,
    ).awaitTermination()
    ledger = Ledger(spark, args.output)
    if args.end:
        window_analysis.close_all_windows(ledger)
    _print_progress(ledger)


def _findings(spark: SparkSession, args: Namespace) -> None:
    """Show or save the current findings from the output directory of `watch`."""
    _show_or_save(read_current_findings(spark, args.folder), args)


def _sort_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV exports into a single export sorted by vehicle and time, and print its path."""
    print(sort_exports(spark, args.input, args.output, single_file=args.single_file))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Stream reports from typed Parquet files or raw text lines and append fines or alerts to a directory."""

    def start_query(reports: DataFrame) -> StreamingQuery:
        return append_to_files(
            _STREAM_TRANSFORMS[args.job](reports, lateness_s=args.lateness),
            args.output,
            args.format,
        )

    source = (
        read_line_stream(spark, args.feed, args.batch_bytes)
        if args.raw
        else _read_report_stream(spark, args.feed, args)
    )
    # Speed fines are stateless, so the allowed lateness covers the full 32-bit time range.
    lateness_s = 2**32 if args.job == "speed-fines" else args.lateness
    stream_input = WatermarkedInput(
        spark, args.output, _REPORTS_SCHEMA, traffic.report_time(), lateness_s
    )
    stream_input.run(
        source,
        start_query,
        parse=receive_reports if args.raw else None,
        catch_up=args.catch_up,
        end=args.end,
    )
    _print_progress(stream_input.ledger)


def _deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate a feed of typed reports and write the result to a ledger."""
    reports = _read_report_stream(spark, args.feed, args)
    ledger = Ledger(spark, args.ledger)
    if args.lateness is None:
        start_deduplication(
            reports, ledger, available_now=args.catch_up
        ).awaitTermination()
        return
    stream_input = WatermarkedInput(
        spark, args.ledger, _REPORTS_SCHEMA, traffic.report_time(), args.lateness
    )
    stream_input.run(
        reports,
        lambda on_time: start_deduplication(on_time, ledger, args.lateness),
        catch_up=args.catch_up,
    )
    _print_late_count(stream_input.ledger)


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update stored tables from the deliveries in a Parquet table of typed reports, or from a feed."""
    ledger = Ledger(spark, args.ledger)
    update = _INCREMENTAL_UPDATES[args.job]
    if args.follow:
        reports = _read_report_stream(spark, args.reports, args)
        apply_batches(
            reports, ledger, update, available_now=args.catch_up or args.end
        ).awaitTermination()
    else:
        print(
            f"applied deliveries: {incremental.apply_deliveries(_read_reports(spark, args), ledger, update)}"
        )
    if update is deliveries.update_window_sums:
        if args.end:
            deliveries.close_window_sums(ledger)
        print(
            f"windows missed by late reports: {deliveries.count_dropped_contributions(ledger)}"
        )
    if update is stop_warnings.update_stop_warnings:
        _print_late_count(ledger)


def _clean(spark: SparkSession, args: Namespace) -> None:
    """Split a Parquet table of typed reports into valid and quarantined rows, and show the count per outcome."""
    ledger = Ledger(spark, args.ledger)
    cleaning.clean_reports(_read_reports(spark, args), ledger)
    cleaning.read_cleaning_outcomes(ledger).groupBy("outcome").count().orderBy(
        "outcome"
    ).show()


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append a Parquet table of typed reports to an archive whose retention is managed by `purge`."""
    retention.store_reports(_read_reports(spark, args), Ledger(spark, args.ledger))


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Purge expired reports not needed as evidence from an archive, and list the directories safe to delete."""
    for path in retention.purge_reports(
        Ledger(spark, args.ledger), args.retention, _build_rules(args)
    ):
        print(path)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest fine attribution for shared vehicle IDs on a Parquet table of typed reports."""
    print(
        run_backtest(
            _read_reports(spark, args).where(is_complete()),
            args.output,
            _build_rules(args).zone,
        ).summary
    )


def _count_words(spark: SparkSession, args: Namespace) -> None:
    """Count the words in text files or in lines passed on the command line."""
    counts = count_words(spark, args.input or args.lines, args.output, args.format)
    if args.show:
        counts.orderBy(counts.occurrences.desc(), "word").show()


def _stream_words(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts over a directory of text files or socket://host:port."""
    lines = words.open_line_source(spark, args.source, args.batch_bytes)
    ledger = Ledger(spark, args.output)
    if args.per_occurrence:
        query = apply_batches(
            lines,
            ledger,
            _WORD_COUNT_UPDATES[args.per_occurrence],
            available_now=args.catch_up,
        )
    else:
        query = words.start_word_count(
            lines, ledger, available_now=args.catch_up, show=args.show
        )
    query.awaitTermination()


def _top_words(spark: SparkSession, args: Namespace) -> None:
    """Rank words per five-minute window from a feed of Parquet files with `line_id`, `sent_at` and `line` columns."""
    schema = TABLE_SCHEMAS["text_lines"]
    ledger = Ledger(spark, args.ledger)
    stream_input = WatermarkedInput(
        spark, args.ledger, schema, words.sent_seconds(), args.lateness
    )
    stream_input.run(
        Feed(spark, args.feed, schema).stream(args.batch_bytes),
        lambda on_time: words.start_top_words(
            on_time, ledger, lateness_s=args.lateness
        ),
        catch_up=args.catch_up,
        end=args.end,
    )
    _print_progress(stream_input.ledger)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Show or save the result of a built-in query over a directory of stored tables."""
    _show_or_save(get_builtin_queries()[args.name](spark, args.data_dir), args)


def _read_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(_REPORTS_SCHEMA).parquet(args.reports)


def _read_report_stream(
    spark: SparkSession, feed_dir: str, args: Namespace
) -> DataFrame:
    return Feed(spark, feed_dir, _REPORTS_SCHEMA).stream(args.batch_bytes)


def _print_late_count(ledger: Ledger) -> None:
    print(f"rows set aside as late: {ledger.notes.get('n_late', 0)}")


def _print_progress(ledger: Ledger) -> None:
    _print_late_count(ledger)
    if not ledger.notes.get("ended"):
        print(
            "the input is still open; when it is complete, run with --end to release pending results"
        )


def _build_rules(args: Namespace) -> Enforcement:
    return Enforcement(args.speed_limit, Zone(*args.zone, args.zone_limit))


def _show_or_save(result: DataFrame, args: Namespace) -> None:
    if args.save:
        write_files(result, args.save, args.format)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    rules, catch_up, end, single_file, file_format, save, show = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    zone_bounds = (CONTROL_ZONE.first_seg, CONTROL_ZONE.last_seg)
    rules.add_argument(
        "--speed-limit", type=int, default=SPEED_LIMIT_MPH, metavar="MPH"
    )
    rules.add_argument(
        "--zone",
        type=int,
        nargs=2,
        default=zone_bounds,
        metavar=("FIRST_SEG", "LAST_SEG"),
    )
    rules.add_argument(
        "--zone-limit", type=int, default=CONTROL_ZONE.limit_mph, metavar="MPH"
    )
    catch_up.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once all present input is processed",
    )
    catch_up.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the input that one micro-batch takes",
    )
    end.add_argument(
        "--end",
        action="store_true",
        help="the input is complete: process it, close all windows and stop",
    )
    single_file.add_argument(
        "--single-file",
        action="store_true",
        help="write plain files instead of folders",
    )
    file_format.add_argument("--format", choices=COUNT_FORMATS, default="parquet")
    save.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result instead of showing its first rows",
    )
    show.add_argument(
        "--show", action="store_true", help="also print the highest counts"
    )

    parser = ArgumentParser(prog="milepost")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, /, *parents: ArgumentParser, **positionals: object
    ) -> ArgumentParser:
        """Register a subcommand. `positionals` maps each positional argument to its choices, or None for any value."""
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional, choices in positionals.items():
            subparser.add_argument(positional, choices=choices)
        return subparser

    analyse = add_command(
        "analyse", _analyse, rules, single_file, input=None, output=None
    )
    analyse.add_argument(
        "--only",
        nargs="+",
        choices=_BATCH_OUTPUTS,
        default=[],
        help="the outputs to write",
    )
    analyse.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of quarantining it",
    )
    add_command("watch", _watch, rules, catch_up, input=None, output=None)
    add_command("watch-windows", _watch_windows, catch_up, end, input=None, output=None)
    add_command("findings", _findings, save, file_format, folder=None)
    add_command("sort-exports", _sort_exports, single_file, input=None, output=None)
    stream = add_command(
        "stream",
        _stream,
        catch_up,
        end,
        file_format,
        job=_STREAM_TRANSFORMS,
        feed=None,
        output=None,
    )
    stream.add_argument(
        "--lateness",
        type=int,
        default=traffic.LATENESS_S,
        help="seconds by which reports may be late",
    )
    stream.add_argument(
        "--raw", action="store_true", help="the feed holds text files of report lines"
    )
    deduplicate = add_command(
        "deduplicate", _deduplicate, catch_up, feed=None, ledger=None
    )
    deduplicate.add_argument(
        "--lateness",
        type=int,
        help="seconds after which a report is forgotten; default: never",
    )
    maintain = add_command(
        "maintain",
        _maintain,
        catch_up,
        end,
        job=_INCREMENTAL_UPDATES,
        reports=None,
        ledger=None,
    )
    maintain.add_argument(
        "--follow",
        action="store_true",
        help="read the reports as a feed, a step per micro-batch",
    )
    add_command("clean", _clean, reports=None, ledger=None)
    add_command("archive", _archive, reports=None, ledger=None)
    purge = add_command("purge", _purge, rules, ledger=None)
    purge.add_argument(
        "--retention",
        type=int,
        default=retention.RETENTION_S,
        help="seconds for which all is kept",
    )
    add_command("backtest", _backtest, rules, reports=None, output=None)
    word_count = add_command(
        "count-words", _count_words, file_format, show, output=None
    )
    input_group = word_count.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--input", metavar="PATH")
    input_group.add_argument("--lines", nargs="+", metavar="LINE")
    stream_words = add_command(
        "stream-words", _stream_words, catch_up, show, source=None, output=None
    )
    stream_words.add_argument(
        "--per-occurrence",
        choices=_WORD_COUNT_UPDATES,
        help="log a total for every occurrence",
    )
    top_words = add_command(
        "top-words", _top_words, catch_up, end, feed=None, ledger=None
    )
    top_words.add_argument(
        "--lateness",
        type=int,
        default=words.LATENESS_S,
        help="seconds by which lines may be late",
    )
    add_command(
        "query",
        _query,
        save,
        file_format,
        name=sorted(get_builtin_queries()),
        data_dir=None,
    )
    return parser
