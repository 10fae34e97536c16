"""Tests that results can be recomputed after losing all executor data (shuffle files and cached blocks)."""

import pytest

from milepost.queries import accidents, files, quality, tracks, words
from tests.support import assert_same_table, drop_persisted_blocks, run_sql
from tests.test_query_sql import SQL_BY_QUERY


@pytest.mark.parametrize(
    "query",
    [
        files.sorted_export_job,
        words.running_word_count,
        quality.out_of_order_reports,
        tracks.vehicle_trips,
        accidents.incident_clusters,
    ],
)
def test_result_is_recomputed_after_executor_data_loss(spark, data_dirs, query):
    result = query(spark, str(data_dirs["awkward"]))
    result.collect()
    drop_persisted_blocks(spark)
    assert_same_table(
        result.toArrow(), run_sql(SQL_BY_QUERY[query], data_dirs["awkward"])
    )
