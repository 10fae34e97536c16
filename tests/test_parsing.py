"""Tests for parsing lines into reports or records and rejecting invalid input. The malformed lines are synthetic."""

import random
import re

import pytest

from milepost.operators import parsing
from tests.support import rows, table

# Maps each line to its eight parsed values, or to its rejection reason and cell number.
PARSE_CASES = {
    "1,2,3,4,5,6,7,8": (1, 2, 3, 4, 5, 6, 7, 8),
    "+1,-2,03,4,5,6,7,-0": (1, -2, 3, 4, 5, 6, 7, 0),
    "1,2,3,4,5,6,7,8,x": (1, 2, 3, 4, 5, 6, 7, 8),
    "1,2,3,4,5,6,7,8,": (1, 2, 3, 4, 5, 6, 7, 8),
    "-2147483648,000000000002147483647,3,4,5,6,7,8": (
        -(2**31),
        2**31 - 1,
        3,
        4,
        5,
        6,
        7,
        8,
    ),
    None: ("empty", None),
    "": ("empty", None),
    " ": ("too_few_cells", None),
    "1,2,x,4,5,6,7": ("too_few_cells", None),
    "1,2,,4,5,6,7,8": ("not_integer", 3),
    "1, 2,3,4,5,6,7,8": ("not_integer", 2),
    "1,2,3.0,4,5,6,7,8": ("not_integer", 3),
    '1,"2",3,4,5,6,7,8': ("not_integer", 2),
    "1,2,3,4,5,6,7,8\n": ("not_integer", 8),
    "1,2,3,٤,5,6,7,8": ("not_integer", 4),
    "1,2147483648,x,4,5,6,7,8": ("out_of_range", 2),
}


def create_lines_df(spark, lines):
    return table(spark, enumerate(lines), "line_id bigint, line string")


def outcomes(spark, lines):
    lines_df = create_lines_df(spark, lines)
    results = rows(parsing.parse_reports(lines_df, "line_id"))
    results += rows(
        parsing.get_rejected_lines(lines_df), "line_id", "reason", "cell_no"
    )
    assert sorted(line_id for line_id, *_ in results) == list(range(len(lines)))
    return {lines[line_id]: tuple(outcome) for line_id, *outcome in results}


def test_every_line_is_parsed_or_rejected_with_first_error(spark):
    assert outcomes(spark, list(PARSE_CASES)) == PARSE_CASES


def test_random_lines_match_python_reference_parser(spark):
    def parse_line(line):
        cells = line.split(",")[:8]
        if len(cells) < 8:
            return ("too_few_cells", None)
        for cell_no, cell in enumerate(cells, start=1):
            if not re.fullmatch("[+-]?[0-9]+", cell):
                return ("not_integer", cell_no)
            if not -(2**31) <= int(cell) < 2**31:
                return ("out_of_range", cell_no)
        return tuple(map(int, cells))

    rng = random.Random(1)
    cells = ["5", "-17", "+003"] * 12
    cells += [
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 30,
        "",
        "-",
        "1e3",
        "\t1",
        "1L",
    ]
    lines = [",".join(rng.choices(cells, k=rng.randrange(7, 11))) for _ in range(2000)]
    assert outcomes(spark, lines) == {line: parse_line(line) for line in lines}


@pytest.mark.parametrize("min_cells, short_reason", [(1, None), (8, "too_few_cells")])
def test_long_records_support_variable_width_and_64_bit_values(
    spark, min_cells, short_reason
):
    lines = ["1,+2,,,", f"{2**63 - 1}" + ",0" * 9999, f"{2**63}", "1,,2", ",,", None]
    validated = parsing.validate_long_records(create_lines_df(spark, lines), min_cells)
    actual = rows(validated, "line_id", "reason", "cells")
    assert [reason for _, reason, _ in actual] == [
        short_reason,
        None,
        "out_of_range",
        "not_integer",
        "empty",
        "empty",
    ]
    assert [cells for _, _, cells in actual[:2]] == [[1, 2], [2**63 - 1] + [0] * 9999]


def test_export_records_allow_quoted_and_empty_cells(spark):
    malformed = [
        "1,2,3,4,5,6,7,8,",
        '1,""2"",3,4,5,6,7,8',
        "1,2,3,4,5,6,7,2147483648",
        "",
        None,
    ]
    lines = create_lines_df(
        spark, [*malformed, "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos", '"1",,"",+4,5,6,7,8']
    )
    validated = parsing.validate_export_lines(lines)
    assert rows(validated.where("is_record").drop("is_record", *lines.columns)) == [
        (1, None, None, 4, 5, 6, 7, 8)
    ]
    assert rows(validated.where("NOT is_record"), *lines.columns) == list(
        enumerate(malformed)
    )
