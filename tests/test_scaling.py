"""Tests for physical plan properties that matter at scale and for code paths that only large inputs trigger."""

import re
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from milepost.operators import parsing, stops
from milepost.operators.quality import out_of_order_reports
from milepost.operators.tracks import linked_tracks
from milepost.operators.windows import stationary_count_windows, window_speed_sums
from milepost.operators.words import running_word_counts
from milepost.plans import areas, joins
from milepost.queries import (
    accidents,
    ingest,
    quality,
    segments,
    speeding,
    tracks,
    zones,
)
from milepost.sources import workspace
from milepost.sources.tables import read_table
from tests.support import (
    assert_same_table,
    make_moving_reports,
    create_reports_df,
    run_sql,
    table,
)
from tests.test_query_sql import SQL_BY_QUERY


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def large_spark(spark, monkeypatch):
    """Return a session that simulates large inputs: broadcasts are disabled and every tile is treated as dense."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(areas, "MAX_AREAS_COMPARED", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (speeding.speed_fines, 0),
        (tracks.vehicle_track_sample, 0),
        (zones.average_speed_fines, 1),
        (zones.zone_crossers, 1),
        (tracks.window_speed_sum, 1),
        (quality.report_quality_audit, 1),
        (accidents.accident_alerts, 2),
        (tracks.resampled_tracks, 2),
        (segments.corridor_travel_times, 2),
        (accidents.vehicle_stops, 3),
        (zones.crossing_fines, 3),
        (speeding.speeding_episodes, 3),
    ],
)
def test_plan_has_single_scan_and_expected_shuffle_count(
    spark, sample_dir, query, n_shuffles
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, n_shuffles)


@pytest.mark.parametrize(
    "query, pushed",
    [
        (speeding.speed_fines, "GreaterThan(spd,90)"),
        (accidents.accident_alerts, "EqualTo(spd,0)"),
        (zones.average_speed_fines, "GreaterThanOrEqual(seg,52)"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, capsys, query, pushed
):
    query(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed in re.search("PushedFilters: (.*)", plan)[1]
    assert "delivery" not in re.search("ReadSchema: (.*)", plan)[1]


def test_filter_on_parsed_fields_does_not_reparse(spark, sample_dir):
    plan = get_executed_plan(
        parsing.parse_reports(read_table(spark, sample_dir, "report_lines")).where(
            "spd > 90 OR seg = 52"
        )
    )
    assert (plan.count("RLIKE"), plan.count("split(")) == (1, 1)


def test_running_word_counts_tokenize_once(spark, sample_dir):
    counts = running_word_counts(read_table(spark, sample_dir, "text_lines"))
    counts.toArrow()
    final_plan = get_executed_plan(counts).partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 1)


def test_incident_clustering_uses_salted_join(spark, data_dirs, monkeypatch):
    salted_join_spy = Mock(wraps=partial(joins.salted_join, rows_per_salt=1))
    monkeypatch.setattr(stops, "salted_join", salted_join_spy)
    result = accidents.incident_clusters(spark, str(data_dirs["awkward"])).toArrow()
    assert salted_join_spy.called
    assert_same_table(
        result, run_sql(SQL_BY_QUERY[accidents.incident_clusters], data_dirs["awkward"])
    )


@pytest.mark.parametrize(
    "operator",
    [
        stationary_count_windows,
        out_of_order_reports,
        linked_tracks,
        window_speed_sums,
        running_word_counts,
    ],
)
def test_hot_key_is_distributed_across_partitions(large_spark, operator):
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_spark.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = large_spark.range(300_000, numPartitions=8).selectExpr(
        "id AS report_id",
        "int(id + id % 7 * 5) AS time_s",
        "if(id % 3 = 0, 0, id div 50) AS vid",
        *(f"0 AS {name}" for name in ("spd", "xway", "lane", "dir", "seg", "pos")),
        "id AS line_id",
        "string(vid) AS line",
    )
    partition_ids = (
        operator(skewed_df)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task
    )
    assert partition_ids.value_counts(normalize=True).max() < 0.2


def test_join_side_is_broadcast_only_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lines = table(spark, [("a",)], "name string")
    for name, strategy in [("a", "BroadcastHashJoin"), ("a" * 1000, "SortMergeJoin")]:
        assert strategy in get_executed_plan(
            lines.join(
                joins.broadcast_if_small(table(spark, [(name,)], "name string")), "name"
            )
        )


def test_linking_presplit_tracks_gives_same_result_in_one_shuffle(spark):
    corrected = (
        make_moving_reports(1, 3500, 0, 60, 8)
        + make_moving_reports(1, 3560, 1700, 61, 3)
        + make_moving_reports(2, 3590, 0, 50, 3) * 2
    )
    reports = create_reports_df(spark, corrected)
    linked = linked_tracks(reports, look_ahead=True, untangled=True)
    assert get_executed_plan(linked).count("Exchange") == 1
    assert_same_table(
        linked.toArrow(), linked_tracks(reports, look_ahead=True).toArrow()
    )


def test_large_lookup_join_distributes_hot_key(large_spark, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 200)
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = large_spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = large_spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined = (
        joins.skew_safe_join(skewed_df, lookup_df, ["key"], spread_by=["id"])
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined.id) == list(range(30_000)) and joined.value.equals(
        (-joined.key).where(joined.key % 2 == 0)
    )
    assert joined.task.value_counts(normalize=True).max() < 0.2


def test_aqe_skew_join_splits_hot_tile_when_areas_cannot_be_broadcast(large_spark):
    large_spark.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    large_spark.conf.set("spark.sql.shuffle.partitions", "64")
    grid = areas.Grid([], tile_s=10, tile_m=10)
    x = when(col("id") % 3 == 0, 5).otherwise(col("id") % 10_000)
    points = large_spark.range(90_000, numPartitions=8).select(
        F.hash("id"), lit(5).alias("time_s"), x.alias("x")
    )
    tiled_areas = large_spark.range(1000).selectExpr(
        "0L AS tile_t",
        "id AS tile_x",
        "0 AS t_from",
        "9 AS t_to",
        "id * 10 AS x_from",
        "id * 10 + 9 AS x_to",
    )
    matches = grid.compare(grid.place(points), tiled_areas)
    assert matches.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(matches)


@pytest.mark.parametrize(
    "query",
    [
        accidents.accident_warnings,
        accidents.accident_slowdown,
        accidents.speed_before_accident,
        accidents.collision_pairs,
        zones.multi_zone_fines,
        zones.average_speed_evidence,
        ingest.strict_file_load,
    ],
)
def test_joins_match_reference_sql_without_broadcast(large_spark, data_dirs, query):
    result = query(large_spark, str(data_dirs["awkward"]))
    assert not re.search("Broadcast|CartesianProduct", get_executed_plan(result))
    assert_same_table(
        result.toArrow(), run_sql(SQL_BY_QUERY[query], data_dirs["awkward"])
    )


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or workspace.get_checkpoint_dir(spark)
    assert workspace.work_folder(spark, "a").startswith(checkpoint_dir)
    assert workspace.work_folder(spark, "a") != workspace.work_folder(spark, "a")


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
