"""Helpers for building small test inputs and comparing results."""

from collections.abc import Callable, Iterable
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from milepost.rules import METRES_PER_MILE
from milepost.schemas import REPORT_FIELDS, TABLE_SCHEMAS

REPORT_COLUMNS = ("report_id", "delivery", *REPORT_FIELDS)


def make_report(
    time_s: int | None,
    vid: int | None = 1,
    spd: int | None = 0,
    pos: int = 1000,
    **overrides: int | None,
) -> dict:
    """Build a position report, by default for a stationary vehicle on highway 0. The segment is derived from `pos`."""
    defaults = {
        "delivery": 1,
        "xway": 0,
        "lane": 1,
        "dir": 0,
        "seg": pos // METRES_PER_MILE,
    }
    return {"time_s": time_s, "vid": vid, "spd": spd, "pos": pos} | defaults | overrides


def make_moving_reports(
    vid: int, start_s: int, start_m: int, spd: int, n_reports: int, **overrides: int
) -> list[dict]:
    """Build reports at 30 s intervals for a vehicle moving at constant speed."""
    step_m = spd * METRES_PER_MILE / 120 * (-1 if overrides.get("dir") else 1)
    return [
        make_report(start_s + 30 * n, vid, spd, start_m + int(n * step_m), **overrides)
        for n in range(n_reports)
    ]


def make_stationary_reports(
    vid: int, start_s: int, n_reports: int, **overrides: int
) -> list[dict]:
    """Build reports at 30 s intervals for a stationary vehicle."""
    return [make_report(start_s + 30 * n, vid, **overrides) for n in range(n_reports)]


def make_seven_stop_reports() -> list[dict]:
    """Build 120 stationary reports covering three two-vehicle collisions and one single-report stop."""
    # Vehicle ID, first report time, report count, highway, lane, direction and position.
    stops = [
        (0, 420, 21, 0, 1, 1, 88952),
        (2, 900, 18, 1, 3, 0, 73530),
        (15, 840, 20, 2, 3, 0, 34609),
        (6660, 894, 18, 1, 3, 0, 73530),
        (14759, 1058, 1, 1, 1, 1, 77836),
        (15302, 407, 22, 0, 1, 1, 88952),
        (40199, 850, 20, 2, 3, 0, 34609),
    ]
    return [
        report
        for vid, start_s, n_reports, xway, lane, direction, pos in stops
        for report in make_stationary_reports(
            vid, start_s, n_reports, xway=xway, lane=lane, dir=direction, pos=pos
        )
    ]


def create_reports_df(
    spark: SparkSession, reports: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Create a DataFrame of reports, assigning `report_id` in input order where it is absent."""
    reports_with_ids = (
        {"report_id": report_id} | report
        for report_id, report in enumerate(reports, first_id)
    )
    records = [
        tuple(report[name] for name in REPORT_COLUMNS) for report in reports_with_ids
    ]
    return table(spark, records, TABLE_SCHEMAS["position_reports"])


def table(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame from tuples, so that reading it does not start a Python worker."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    records = list(records)
    columns = {
        name: [row[index] for row in records] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def as_line(report: dict) -> str:
    return ",".join(str(report[name]) for name in REPORT_FIELDS)


def write_lines(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def delete_last_commit(output_path: str):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    commits_dir = Path(output_path, "_checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def drop_persisted_blocks(spark) -> None:
    context = spark.sparkContext._jsc
    spark_env = context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run an action and return the Spark metrics for each of its stages."""
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds})
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows it reads from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: Path) -> list[tuple]:
    """Run a SQL query in DuckDB and return tuples in the same sort order as `rows`."""
    return sorted(
        zip(*(column.to_pylist() for column in run_sql(sql, data_dir).columns)),
        key=_sort_key,
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    for field in actual.schema:
        if pa.types.is_integer(field.type):
            assert field.type == expected.schema.field(field.name).type, field.name
    (actual_exact, actual_floats), (expected_exact, expected_floats) = (
        _normalize_for_comparison(actual),
        _normalize_for_comparison(expected),
    )
    assert actual_exact == expected_exact
    for name in actual_floats:
        np.testing.assert_allclose(
            actual_floats[name],
            expected_floats[name],
            rtol=1e-7,
            atol=1e-7,
            err_msg=name,
        )


def _normalize_for_comparison(
    arrow_table: pa.Table,
) -> tuple[list[str], dict[str, np.ndarray]]:
    """Return sorted row reprs with floats replaced by null flags, and the float columns in the same row order."""
    exact_columns, float_columns = [], {}
    for name, column in zip(arrow_table.column_names, arrow_table.columns):
        if pa.types.is_floating(column.type):
            float_columns[name], column = column.to_numpy(), column.is_null()
        exact_columns.append(
            (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            ).to_pylist()
        )
    row_reprs = [repr(row) for row in zip(*exact_columns)]
    sort_indices = sorted(range(len(row_reprs)), key=row_reprs.__getitem__)
    return sorted(row_reprs), {
        name: values[sort_indices] for name, values in float_columns.items()
    }
