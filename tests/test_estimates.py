"""Verify the error bounds of sketches and samples against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from milepost.jobs import vehicle_counts
from milepost.operators.tracks import sample_vehicles
from milepost.queries import segments, tracks, words
from milepost.queries.terms import REPORTS_CTE
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_table
from tests.support import make_report, create_reports_df, rows, fetch_sql_rows


def test_approx_distinct_vehicles_is_within_five_percent(spark, data_dir):
    sql = f"""
        WITH {REPORTS_CTE}
        SELECT xway, seg, count(*) AS n, count(DISTINCT vid) FROM reports GROUP BY ROLLUP (xway, seg) HAVING n > 0
    """
    expected = fetch_sql_rows(sql, data_dir)
    estimates = segments.approx_distinct_vehicles(spark, str(data_dir))
    actual = rows(estimates, "xway", "seg", "n_reports", "est_vehicles", "level")
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (xway, seg, _, estimate, level), (*_, n_vehicles) in zip(actual, expected):
        assert abs(estimate - n_vehicles) <= max(0.05 * n_vehicles, 2)
        assert level == (
            "network" if xway is None else "highway" if seg is None else "segment"
        )


def test_summaries_have_bounded_size_and_are_stored_once_per_delivery(spark, tmp_path):
    all_reports = spark.range(300_000).selectExpr(
        "int(id % 3) AS delivery", "0L AS xway", "0 AS seg", "id div 2 AS vid"
    )
    for reports in (all_reports.where("delivery = 0"), all_reports, all_reports):
        vehicle_counts.store_summaries(reports, Ledger(spark, str(tmp_path)))
    summaries = Ledger(spark, str(tmp_path)).read(vehicle_counts.SUMMARIES)
    assert [len(sketch) < 17_000 for (sketch,) in rows(summaries, "vehicles")] == [
        True
    ] * 3
    network = (
        vehicle_counts.estimate_vehicles(summaries).where("level = 'network'").first()
    )
    assert (network.n_reports, network.est_vehicles) == (
        300_000,
        pytest.approx(150_000, rel=0.05),
    )


def test_speed_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"WITH {REPORTS_CTE} SELECT xway, dir, seg, list_sort(list(spd)) FROM reports WHERE spd > 0 GROUP BY ALL"
    expected = fetch_sql_rows(sql, data_dir)
    actual = rows(segments.approx_speed_percentiles(spark, str(data_dir)))
    assert [row[:4] for row in actual] == [
        (*segment, len(speeds)) for *segment, speeds in expected
    ]
    for row, (*_, speeds) in zip(actual, expected):
        assert list(row[4:]) == sorted(row[4:])
        for quantile, estimate in zip((0.5, 0.85, 0.99), row[4:]):
            assert estimate in speeds
            assert bisect_left(speeds, estimate) <= (quantile + 0.01) * len(speeds)
            assert bisect_right(speeds, estimate) >= (quantile - 0.01) * len(speeds)


def test_frequent_words_include_all_heavy_hitters_and_exclude_rare_words(
    spark, data_dir
):
    exact_counts = dict(fetch_sql_rows(words.WORD_COUNTS_SQL, data_dir))
    total = sum(exact_counts.values())
    actual = rows(words.stream_frequent_words(spark, str(data_dir)))
    assert {word for word, count in exact_counts.items() if count >= total / 500} <= {
        word for word, *_ in actual
    }
    for word, estimate, total_words in actual:
        assert (
            total_words == total
            and abs(estimate - exact_counts[word]) <= total / 1000 <= exact_counts[word]
        )


def test_sample_contains_all_rows_for_sampled_vehicles(spark, data_dir):
    sample = rows(tracks.vehicle_track_sample(spark, str(data_dir)))
    sampled_vids = {row[3] for row in sample} - {None}
    assert sample == [
        row
        for row in rows(read_table(spark, str(data_dir), "position_reports"))
        if row[3] in sampled_vids
    ]


@pytest.mark.parametrize("stride", [1, 10, 2**32])
def test_sample_size_is_independent_of_id_distribution(spark, stride):
    vehicles = spark.range(0, 10_000 * stride, stride).toDF("vid")
    assert abs(sample_vehicles(vehicles).count() - 1000) <= 1.5 * math.sqrt(10_000)


def test_sample_is_deterministic_per_seed_and_grows_with_fraction(spark):
    reports = create_reports_df(
        spark, [make_report(0, vid) for vid in [*range(500), None]]
    )
    default_sample = set(rows(sample_vehicles(reports)))
    assert (
        default_sample
        == set(rows(sample_vehicles(reports.repartition(5))))
        != set(rows(sample_vehicles(reports, seed=1)))
    )
    assert default_sample < set(rows(sample_vehicles(reports, 0.3)))
    assert [sample_vehicles(reports, fraction).count() for fraction in (0, 1)] == [
        0,
        500,
    ]
