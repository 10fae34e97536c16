"""Batch job that analyses raw report files and writes fines, alerts and exports to one output directory."""

import reprlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.functions.road import is_in_zone, is_speeding, is_stationary
from milepost.operators.accidents import (
    ALERT_FIELDS,
    accident_alerts,
    accident_windows,
    filter_stationary_reports,
)
from milepost.operators.parsing import (
    parse_reports,
    get_rejected_lines,
    validate_report_lines,
)
from milepost.operators.speeding import fine_lines, speed_fines
from milepost.operators.zones import average_speed_fines
from milepost.rules import ENFORCEMENT, Enforcement
from milepost.schemas import REPORT_FIELDS, REPORT_SCHEMA
from milepost.session import run_concurrently
from milepost.sources.files import read_lines, write_files
from milepost.sources.storage import Storage
from milepost.sources.workspace import cached

QUARANTINE_DIR = "quarantine"


class MalformedLineError(ValueError):
    """Raised in strict mode when a line is not a valid report."""


@dataclass(frozen=True)
class AnalysisInputs:
    """Inputs shared by all outputs: the cached subset of reports, the full report feed, and the enforcement rules."""

    selected: DataFrame
    whole_feed: DataFrame
    rules: Enforcement


@dataclass(frozen=True)
class OutputSpec:
    """Definition of an output. `selects` builds the predicate for the reports it needs in `AnalysisInputs.selected`."""

    name: str
    schema: str
    rows: Callable[[AnalysisInputs], DataFrame]
    selects: Callable[[Enforcement], Column] | None = None
    file_format: str = "csv"

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read this output back from `output_dir`."""
        return spark.read.load(
            f"{output_dir}/{self.name}", format=self.file_format, schema=self.schema
        )


SPEED_FINES = OutputSpec(
    "speedFines.csv",
    REPORT_SCHEMA,
    rows=lambda inputs: speed_fines(inputs.selected, inputs.rules.speed_limit_mph),
    selects=lambda rules: is_speeding(rules.speed_limit_mph),
)
SPEED_FINE_TEXT = OutputSpec(
    "speedFines.txt",
    "fine_line string",
    rows=lambda inputs: fine_lines(SPEED_FINES.rows(inputs)),
    selects=SPEED_FINES.selects,
    file_format="text",
)
AVERAGE_SPEED_FINES = OutputSpec(
    "averageSpeedFines.csv",
    "vid int, time1 int, time2 int, elapsed_s bigint",
    rows=lambda inputs: average_speed_fines(inputs.selected, inputs.rules.zone),
    selects=lambda rules: is_in_zone(rules.zone),
)
ACCIDENT_ALERTS = OutputSpec(
    "accidents.csv",
    ", ".join(f"{field} int" for field in ALERT_FIELDS),
    rows=lambda inputs: accident_alerts(inputs.selected, inputs.rules.accident),
    selects=lambda _: is_stationary(),
)
ACCIDENT_WINDOWS = OutputSpec(
    "accidentWindows.csv",
    "vid int, window_start bigint, time1 int, time2 int, xway int, seg int, dir int, pos int",
    rows=lambda inputs: accident_windows(
        inputs.whole_feed, inputs.rules.accident, standing=inputs.selected
    ),
    selects=lambda _: is_stationary(),
)
STATIONARY_EXPORT = OutputSpec(
    "stationaryVehicles.csv",
    REPORT_SCHEMA,
    rows=lambda inputs: filter_stationary_reports(inputs.selected),
    selects=lambda _: is_stationary(),
)
REPORT_EXPORT = OutputSpec(
    "reports.csv", REPORT_SCHEMA, rows=lambda inputs: inputs.whole_feed
)

FULL_ANALYSIS = (
    SPEED_FINES,
    AVERAGE_SPEED_FINES,
    ACCIDENT_ALERTS,
    STATIONARY_EXPORT,
    REPORT_EXPORT,
)


def analyse_report_files(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    outputs: Sequence[OutputSpec] = FULL_ANALYSIS,
    rules: Enforcement = ENFORCEMENT,
    *,
    single_file: bool = False,
    strict: bool = False,
) -> None:
    """Write `outputs` from the report files at `input_path` and quarantine malformed lines.

    Fails without writing anything if an output already exists, or if `strict` is set and a line is malformed.

    All outputs share a single scan that caches only the malformed lines and the small subset of reports they need.
    An output that needs every report rescans the files, so the full feed is never cached.
    """
    output_names = [QUARANTINE_DIR, *(output.name for output in outputs)]
    Storage(spark, output_dir).require_absent(
        *(f"{output_dir}/{name}" for name in output_names)
    )

    lines = read_lines(spark, input_path)
    cache_filter = reduce(
        or_,
        (output.selects(rules) for output in outputs if output.selects),
        ~col("is_report"),
    )
    with cached(validate_report_lines(lines).where(cache_filter)) as validated:
        rejected = get_rejected_lines(
            validated.where("NOT is_report").select(*lines.columns)
        )
        if strict and (bad_row := rejected.first()):
            raise MalformedLineError(
                f"{bad_row.file_name}: {bad_row.reason} in line {reprlib.repr(bad_row.line)}"
            )
        inputs = AnalysisInputs(
            validated.where("is_report").select(*REPORT_FIELDS),
            parse_reports(lines),
            rules,
        )

        def write(output: OutputSpec) -> None:
            write_files(
                output.rows(inputs),
                f"{output_dir}/{output.name}",
                output.file_format,
                single_file=single_file,
            )

        def write_from_cache() -> None:
            # Write the quarantine first to populate the cache.
            write_files(rejected, f"{output_dir}/{QUARANTINE_DIR}", "parquet")
            run_concurrently(
                spark, *(partial(write, output) for output in outputs if output.selects)
            )

        run_concurrently(
            spark,
            write_from_cache,
            *(partial(write, output) for output in outputs if not output.selects),
        )


def combine_findings(
    speed: DataFrame, average_speed: DataFrame, accident: DataFrame
) -> DataFrame:
    """Union the three kinds of finding into one DataFrame with columns `kind`, `vid`, `time1` and `time2`."""
    findings_by_kind = {
        "speed": speed.selectExpr("vid", "time_s AS time1", "time_s AS time2"),
        "average_speed": average_speed,
        "accident": accident,
    }
    return reduce(
        DataFrame.unionByName,
        (
            df.select(lit(kind).alias("kind"), col("vid").cast("int"), "time1", "time2")
            for kind, df in findings_by_kind.items()
        ),
    )


def read_findings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read and combine the findings written by a full analysis."""
    findings = (
        output.read(spark, output_dir)
        for output in (SPEED_FINES, AVERAGE_SPEED_FINES, ACCIDENT_ALERTS)
    )
    return combine_findings(*findings)
