"""Tests that skew-safe plans match their naive equivalents. In the skewed inputs, one key holds a third of the rows."""

import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from milepost.plans import areas, joins, timeline
from milepost.plans.chains import with_chain_head
from milepost.plans.components import with_component
from milepost.plans.groups import summarise_distribution
from milepost.plans.prefix import (
    RANGE_NO,
    with_preceding_max,
    with_range_no,
    with_row_number,
)
from milepost.plans.steps import aggregate_consecutive_pairs
from tests.support import rows, table


@pytest.fixture(scope="module")
def ticks():
    """Return sorted `(key, time_s, value)` tuples, unique on `(key, time_s)`."""
    rng = random.Random(3)
    key_times = {
        (rng.choice([0, rng.randrange(1, 9), 9]), rng.randrange(-20_000, 20_000))
        for _ in range(6000)
    }
    return [(key, time_s, rng.randrange(100)) for key, time_s in sorted(key_times)]


@pytest.fixture(scope="module")
def tick_table(spark, ticks):
    return table(
        spark,
        random.Random(4).sample(ticks, len(ticks)),
        "key int, time_s int, value int",
    )


@pytest.mark.parametrize("gap_s", [1, 120, 5000])
@pytest.mark.parametrize("sessions", [timeline.sessions, timeline.slotted_sessions])
def test_sessions_are_merged_across_blocks(ticks, tick_table, sessions, gap_s):
    expected = []
    for key, time_s, value in ticks:
        if not expected or expected[-1][0] != key or time_s - expected[-1][2] > gap_s:
            expected.append((key, time_s, time_s, 0, value, value))
        _, start, _, total, first, _ = expected[-1]
        expected[-1] = (key, start, time_s, total + value, first, value)
    merge_fns = {"total": F.sum, "first": timeline.earliest, "last": timeline.latest}
    measures = {name: (col("value"), merge_fn) for name, merge_fn in merge_fns.items()}
    assert rows(sessions(tick_table, ["key"], gap_s, measures)) == expected


def test_ranges_preserve_sort_order_and_split_hot_key(tick_table):
    range_numbers = [
        range_no for *_, range_no in rows(with_range_no(tick_table, ["key", "time_s"]))
    ]
    assert range_numbers == sorted(range_numbers)
    assert max(Counter(range_numbers).values()) < len(range_numbers) / 10


def test_ranges_preserve_order_of_integers_beyond_double_precision(spark):
    boundary_values = [
        base + offset
        for base in (-(2**63), -(2**53) - 3, 2**52 - 3, 2**53 - 3, 2**63 - 6)
        for offset in range(6)
    ]
    pairs = table(
        spark,
        [(a, b) for a in boundary_values for b in (-(2**63), 0, 1, 2**63 - 1)],
        "a bigint, b bigint",
    )
    range_numbers = [
        range_no for *_, range_no in rows(with_range_no(pairs, ["a", "b"]))
    ]
    assert range_numbers == sorted(range_numbers)


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_and_preceding_max_match_single_window(tick_table, keys):
    order_by = ["time_s", "value", "key"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranged = with_range_no(tick_table, order_by)
    sparse_col = when(col("value") == 7, col("time_s"))
    assert rows(
        with_row_number(ranged, keys, order_by, "n", part=RANGE_NO), *order_by, "n"
    ) == rows(tick_table.select(*order_by, row_number().over(window)))
    assert rows(
        with_preceding_max(ranged, keys, order_by, {"high": sparse_col}, part=RANGE_NO),
        *order_by,
        "high",
    ) == rows(
        tick_table.select(
            *order_by,
            F.max(sparse_col).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )


def test_consecutive_pairs_are_aggregated_across_partitions(ticks, tick_table):
    expected = []
    for key, group in groupby(ticks, key=lambda tick: tick[0]):
        increases = [max(b - a, 0) for a, b in pairwise(value for *_, value in group)]
        expected.append((key, len(increases) + 1, sum(increases)))

    def build_measures(previous, current):
        return {
            "climb": (greatest(current["value"] - previous["value"], lit(0)), F.sum)
        }

    ranged = with_range_no(tick_table, ["time_s"])
    assert (
        rows(
            aggregate_consecutive_pairs(
                ranged, ["key"], ["time_s", "value"], build_measures, part=RANGE_NO
            )
        )
        == expected
    )


def test_percentiles_use_nearest_rank(spark):
    values = table(
        spark, [(1, n) for n in range(1, 21)] + [(2, 7)], "key int, value int"
    )
    summary = summarise_distribution(
        values, ["key"], "value", {"p50": 50, "p95": 95, "p96": 96}
    )
    assert rows(summary) == [(1, 20, 10.5, 10, 19, 20), (2, 1, 7.0, 7, 7, 7)]


def test_salted_join_matches_plain_join_and_distributes_hot_key(spark):
    left = table(spark, [(max(n - 400, 0), n) for n in range(1200)], "key int, a int")
    right = table(spark, [(max(n - 50, 0), n) for n in range(150)], "key int, b int")
    joined = joins.salted_join(left, right, ["key"], rows_per_salt=10)
    assert rows(joined) == rows(left.join(right, "key"))
    partition_sizes = [n for _, n in rows(joined.groupBy(spark_partition_id()).count())]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_connected_components_are_independent_of_tiling(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000, 1500), 500)
    edges = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(480)] + list(
        pairwise(path)
    )
    components = {node: {node} for node in range(1500)}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    tiled_edges = [
        (1, rng.randrange(-5000, 5000), rng.randrange(3), *edge) for edge in edges
    ]
    labelled = with_component(
        table(
            spark,
            [(key, node) for key in (1, 2) for node in components],
            "key int, node bigint",
        ),
        table(
            spark,
            tiled_edges,
            "key int, tile_t bigint, tile_x bigint, src bigint, dst bigint",
        ),
        ["key"],
    )
    expected = [(1, node, min(components[node])) for node in components] + [
        (2, node, node) for node in components
    ]
    assert rows(labelled, "key", "node", "component") == expected


@pytest.mark.parametrize(
    "nodes_per_tile, block_rows", [(1, 1), (7, 7), (7, 1000), (1000, 50), (1000, 1000)]
)
def test_resolves_heads_for_chains_of_any_length(spark, nodes_per_tile, block_rows):
    heads = {node: node if node < 2 else 2 if node < 7 else 7 for node in range(200)}
    links = [
        (node, None if head == node else node - 1, node // nodes_per_tile % 5)
        for node, head in heads.items()
    ]
    resolved = with_chain_head(
        table(spark, links, "node bigint, parent bigint, tile int"),
        ["tile"],
        block_rows,
    )
    assert dict(rows(resolved, "node", "head")) == heads


def test_hot_tile_with_few_areas_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 200)
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    points = table(
        session,
        [(n, n % 50, n % 16, 0) for n in range(900)],
        "id int, time_s int, x int, owner int",
    )
    schema = "t_from int, t_to int, x_from int, x_to int, area_owner int"
    boxes = table(session, [(0, 49, n, 15, n) for n in range(1, 6)], schema)
    pairs = areas.pairs_inside(points, boxes, areas.Grid([], tile_s=50, tile_m=16))
    actual = rows(pairs.select("id", "area_owner", spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (n, box) for n in range(900) for box in range(1, 6) if n % 16 >= box
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values())
        < len(actual) / 3
    )


class TestAreas:
    """Tests that direct comparison, sweep-line and a mix of both match brute-force results."""

    grid = areas.Grid(["key"], tile_s=50, tile_m=16)

    @pytest.fixture(autouse=True, params=[0, 12, 10_000])
    def crowding_limit(self, request, monkeypatch):
        monkeypatch.setattr(areas, "MAX_AREAS_COMPARED", request.param)
        monkeypatch.setattr(areas, "MAX_AREAS_PAIRED", request.param)

    @pytest.fixture
    def scene(self, spark):
        rng = random.Random(6)
        points = [
            (n, rng.randrange(2), rng.randrange(-90, 90), rng.randrange(-40, 40), n % 4)
            for n in range(1500)
        ]
        corners = [
            (rng.randrange(-100, 80), rng.choice([5, 5, rng.randrange(-50, 40)]))
            for _ in range(120)
        ]
        boxes = [
            (n, n % 2, t, t + rng.randrange(70), x, x + 15, n % 3)
            for n, (t, x) in enumerate(corners)
        ]
        expected_pairs = [
            (point, box)
            for point, box in product(points, boxes)
            if point[1] == box[1] and point[4] != box[6]
            if box[2] <= point[2] <= box[3] and box[4] <= point[3] <= box[5]
        ]
        return (
            table(spark, points, "id int, key int, time_s int, x int, owner int"),
            table(
                spark,
                boxes,
                "area int, key int, t_from int, t_to int, x_from int, x_to int, area_owner int",
            ),
            expected_pairs,
        )

    def test_pairs_points_with_containing_areas(self, scene):
        points, boxes, expected_pairs = scene
        pairs = areas.pairs_inside(points, boxes, self.grid)
        assert rows(pairs, "id", "area") == [
            (point[0], box[0]) for point, box in expected_pairs
        ]

    def test_sums_point_values_per_area(self, scene):
        points, boxes, expected_pairs = scene
        expected = Counter()
        for point, box in expected_pairs:
            expected[box[0]] += point[0]
        sums = areas.sum_points_in_areas(points, boxes, self.grid, ["area"], ["id"])
        assert Counter(dict(rows(sums))) == expected

    def test_finds_nearest_area_end(self, scene):
        points, boxes, expected_pairs = scene
        ends_by_point = defaultdict(list)
        for point, box in expected_pairs:
            ends_by_point[point[0]].append(box[5:])
        nearest = areas.find_nearest_area_end(points, boxes.drop("area"), self.grid)
        assert dict(rows(nearest, "id", "nearest")) == {
            point: min(ends) for point, ends in ends_by_point.items()
        }
