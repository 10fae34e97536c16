"""Small input tables covering edge cases. All data, including the corrupt lines, is synthetic.

Timestamps cluster around second 0, timeline block boundaries, and both ends of the 32-bit range. IDs and positions
are drawn from a small set of values, so ID collisions and overlapping positions are common.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from milepost.plans.timeline import BLOCK_TICKS
from milepost.schemas import EXPORT_HEADER, REPORT_FIELDS, TABLE_SCHEMAS
from tests.support import as_line, make_moving_reports, make_report

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_START_TIMES = (
    -BLOCK_TICKS - 400,
    -400,
    BLOCK_TICKS - 400,
    16_000,
    86_000,
    INT_MIN - 200,
    INT_MAX - 700,
)
_POSITIONS = (84_000, 84_500, 85_001, 85_002, 87_218, 92_045, -1, INT_MAX, INT_MIN)

EDGE_CASE_LINES = (
    None,
    "",
    " ",
    ",,,,,,,",
    ",,,,,,,,,,",
    "7",
    "7,,",
    "1,2,3,4,5,6,7",
    "1,2,3,4,5,6,7,",
    "1,2,95,4,5,6,7,8,",
    "1,2,95,4,5,6,7,8,,9",
    "1,2,95,4,5,6,7,8,x",
    "1,2,95,4,5,6,7,8\n",
    "1,2,95,4,5,6,7,8\r",
    "1,2,95,4,5,6,7,8,\n1,2,96,4,5,6,7,8",
    "\N{BYTE ORDER MARK}1,2,95,4,5,6,7,8",
    "+1,-2,-0,04,+05,6,7,00000000000000000000008",
    "1,2, 95,4,5,6,7,8",
    "1,2,95.0,4,5,6,7,8",
    "1,2,٩٥,4,5,6,7,8",
    '1,"2","",4,5,6,7,8',
    '1,""2"",3,4,5,6,7,8',
    '1,",3,4,5,6,7,8',
    '1,"2,3",4,5,6,7,8',
    "1,+,3,4,5,6,7,8",
    "1,2147483648,x,4,5,6,7,8",
    "1,x,2147483648,4,5,6,7,8",
    "-2147483648,2147483647,91,4,5,6,7,8",
    "1,2,3,4,5,6,7,-2147483649",
    "9223372036854775807,-9223372036854775808,3,4,5,6,7,8",
    "1,2,3,4,5,6,7,8,9223372036854775808",
    ",".join(["91"] * 5000),
    "~" * 60_000,
    ",".join(EXPORT_HEADER),
)

_TEXTS = (
    None,
    "",
    "--",
    "It's 3.5",
    "a b a",
    "İSTANBUL \N{KELVIN SIGN}",
    "Größe café_au-lait",
    "été 事故 ٣ ½ 🚗",
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir: Path, **tables: list[dict]) -> Path:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(", "))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> Path:
    rng = random.Random(seed)
    reports = generate_edge_case_reports(rng)
    lines = [as_line(report) for report in reports] + list(EDGE_CASE_LINES) * 2
    export_lines = rng.sample(lines, 300) + list(EDGE_CASE_LINES) * 2
    export_rows = [
        {"file_name": f"{n % 3}.csv", "line_no": n // 3 + 2, "line": line}
        for n, line in enumerate(export_lines)
    ]
    zones = [
        (52, 56, None, 60),
        (52, 56, None, 60),
        (53, 54, 1, 45),
        (52, 53, 2, 7),
        (56, 52, 0, 60),
        (52, 52, 0, 60),
    ]
    zones += [
        (52, None, None, 60),
        (52, 56, None, 0),
        (52, 56, 0, None),
        (INT_MIN, INT_MAX, None, 1),
        (-1, 52, 0, 60),
    ]
    return write_tables(
        output_dir,
        position_reports=reports,
        report_lines=[
            {"line_id": 3 * n - 9, "file_name": f"{n // 20}.txt", "line": s}
            for n, s in enumerate(lines)
        ],
        export_lines=export_rows + rng.sample(export_rows, 50),
        text_lines=[
            {"line_id": 7 * n - 70, "sent_at": _random_sent_at(rng), "line": _text(rng)}
            for n in range(400)
        ],
        documents=[
            {
                "doc_id": n,
                "text": _text(rng),
                "lang": rng.choice(["de", "DE", "", None]),
            }
            for n in range(80)
        ],
        stop_labels=[
            {
                "report_id": rng.choice(reports)["report_id"] + rng.choice([0, 0, 1]),
                "is_accident": label,
            }
            for label in [True, False, None] * 300
        ],
        control_zones=[
            dict(
                zip(
                    ("zone_id", "first_seg", "last_seg", "dir", "limit_mph"),
                    (zone_id, *zone),
                )
            )
            for zone_id, zone in enumerate(zones)
        ],
    )


def generate_edge_case_reports(rng: random.Random) -> list[dict]:
    reports = [
        report
        for trip_id in range(160)
        for report in _generate_trip_reports(rng, trip_id)
    ]
    # A stopped vehicle and a slow-moving vehicle in the control zone, each spanning several timeline blocks.
    reports += [make_report(30 * n - 3700, 900, 0, 85_001) for n in range(380)]
    reports += make_moving_reports(901, -3700, 83_000, 2, 380)
    # Vehicles that skip the entire zone, or most of the integer range, between two reports.
    reports += [
        make_report(10, 902, 95, 83_000),
        make_report(40, 902, 95, 92_000),
        make_report(70, 902, 95, 83_000),
    ]
    reports += [
        make_report(5, 903, INT_MAX, INT_MIN, seg=INT_MIN),
        make_report(35, 903, INT_MIN, INT_MAX, seg=INT_MAX),
    ]
    reports += [
        make_report(5, 904, 70, INT_MIN, seg=52),
        make_report(5, 904, 70, INT_MAX, seg=56),
    ]
    reports = [report for report in reports if INT_MIN <= report["time_s"] <= INT_MAX]

    for report in rng.sample(reports, 300):
        correction = rng.choice(
            [
                {},
                {},
                {"spd": 0},
                {"spd": 255},
                {"spd": -1},
                {"lane": 7},
                {"pos": 84_000},
            ]
        )
        reports.append(report | correction)
    for report in rng.sample(reports, 80):
        reports.append(report | {rng.choice(REPORT_FIELDS): None})

    reports.sort(
        key=lambda report: (report["time_s"] or 0)
        + rng.choice([0] * 12 + [100, 500, 10**5])
    )
    deliveries = (-1, 0, 2, 3, 10)
    return [
        report
        | {
            "report_id": 2**62 + 2 * index,
            "delivery": deliveries[index * len(deliveries) // len(reports)],
        }
        for index, report in enumerate(reports)
    ]


def _generate_trip_reports(rng: random.Random, trip_id: int) -> list[dict]:
    vid = rng.choice([0, 0, -5, 2**40, trip_id, trip_id, trip_id, trip_id, trip_id])
    road = {"xway": rng.choice([0, 0, 0, -3]), "dir": rng.choice([0, 0, 1, 1, 2])}
    time_s = rng.choice(_START_TIMES) + rng.choice([0, 10, 30, rng.randrange(400)])
    pos = (
        rng.randrange(80_000, 84_000)
        if road["dir"] == 0
        else rng.randrange(91_000, 95_000)
    )
    base_spd = rng.choice([20, 58, 61, 75, 90, 93])
    reports = []
    for _ in range(rng.choice([1, 2, 16, 16, 22])):
        spd = base_spd + rng.randrange(-2, 3)
        pos += spd * 13 * (1 if road["dir"] == 0 else -1)
        is_stopped = rng.random() < 0.12
        states = (
            [(0, rng.choice([pos, *_POSITIONS]))] * rng.randrange(1, 12)
            if is_stopped
            else [(spd, pos)]
        )
        for state in states:
            reports.append(
                make_report(
                    time_s, vid, *state, lane=rng.choice([0, 1, 1, 2, 3, 4]), **road
                )
            )
            time_s += rng.choice([30] * 50 + [1, 29, 31, 60, 120, 121])
    return reports


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.3:
        return rng.choice(_TEXTS)
    return " ".join(
        rng.choice(["lane", "LANE,", f"w{rng.randrange(25)}"])
        for _ in range(rng.randrange(1, 12))
    )


def _random_sent_at(rng: random.Random) -> datetime | None:
    start = datetime(rng.choice([1969, 1970, 2024]), 1, 1, tzinfo=timezone.utc)
    offset = rng.choice([0, -1, 300_000_000, 299_999_999, rng.randrange(900_000_000)])
    return None if rng.random() < 0.05 else start + timedelta(microseconds=offset)
