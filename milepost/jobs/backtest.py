"""Run the fine attribution backtest and report its results."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from milepost.operators.backtest import backtest_attribution, backtest_summary
from milepost.rules import CONTROL_ZONE, Zone
from milepost.sources.files import write_files
from milepost.sources.storage import Storage


class BacktestResult(NamedTuple):
    """The `fines` comparison, with counts of found, missed and false fines for single-vehicle IDs after ID masking."""

    fines: DataFrame
    n_found: int
    n_missed: int
    n_false: int

    @property
    def summary(self) -> str:
        return f"fines of sound ids: {self.n_found} found, {self.n_missed} missed, {self.n_false} false"


def run_backtest(
    reports: DataFrame, output_dir: str, zone: Zone = CONTROL_ZONE
) -> BacktestResult:
    """Write the `fines` comparison and `summary.txt` to a new directory, and log the summary."""
    spark = reports.sparkSession
    fines = backtest_attribution(reports, zone)
    write_files(fines, f"{output_dir}/fines", "parquet")
    fines = spark.read.schema(fines.schema).parquet(f"{output_dir}/fines")
    result = BacktestResult(fines, *backtest_summary(fines, reports).first())
    Storage(spark, output_dir).publish_text(
        f"{output_dir}/summary.txt", f"{result.summary}\n"
    )
    logging.getLogger(__name__).info(result.summary)
    return result
