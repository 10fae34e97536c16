"""Tests for license expressions, notices and SPDX tags. All notices are synthetic."""

import random
from pathlib import Path

import duckdb
import pytest

from milepost.llm import queries
from milepost.llm.license_expressions import FAMILIES, LicenseTerms, evaluate
from milepost.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_table, rows


def test_expression_evaluation_matches_boolean_logic():
    rng = random.Random(3)

    def generate_expression(depth):
        if depth == 0:
            return rng.choice(["mit", "gpl", "lgpl", "cc0", "proprietary"])
        expression = f"{generate_expression(rng.randrange(depth))} {rng.choice(['and', 'or'])} {generate_expression(depth - 1)}"
        return rng.choice([expression, f"({expression})"])

    for text in (generate_expression(4) for _ in range(300)):
        for max_terms in LicenseTerms:
            is_allowed = {name: terms <= max_terms for name, terms in FAMILIES.items()}
            assert (
                (evaluate(text).terms <= max_terms)
                == eval(text, is_allowed)
                == eval(evaluate(text).text.lower(), is_allowed)
            )


@pytest.mark.parametrize(
    "text, terms",
    [
        ("GPL-2.0+ WITH Classpath-exception-2.0", LicenseTerms.WEAK_COPYLEFT),
        ("MIT AND GPL-3.0-only WITH GCC-exception-3.1", LicenseTerms.WEAK_COPYLEFT),
        ("GPL-2.0-or-later with Some-exception", LicenseTerms.COPYLEFT),
        ("CC-BY-NC-SA-4.0", LicenseTerms.NON_COMMERCIAL),
        ("LicenseRef-own OR Apache-2.0", LicenseTerms.PERMISSIVE),
        ("(" * 5000 + "Mitten" + ")" * 5000, LicenseTerms.UNKNOWN),
    ],
    ids=range(6),
)
def test_classifies_license_identifiers_and_exceptions(text, terms):
    assert evaluate(text).terms == terms


@pytest.mark.parametrize(
    "text",
    [
        "",
        "MIT OR",
        "AND MIT",
        "MIT GPL",
        "(MIT",
        "MIT)",
        "()",
        "(a OR b) WITH c",
        "a/b",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate(text)


@pytest.mark.parametrize(
    "text, expression, terms",
    [
        (
            "/* é SPDX-License-Identifier: (MIT OR GPL-2.0) AND ISC */",
            "(mit OR gpl-2.0) AND isc",
            "permissive",
        ),
        (
            "(SPDX-License-Identifier: MIT). Or\n# spdx-license-identifier: MPL-2.0",
            "mit AND mpl-2.0",
            "weak_copyleft",
        ),
        ("SPDX-License-Identifier:\nMIT", "unknown", "unknown"),
        (
            "GNU General Public License, version 2, or at your option the MIT-License",
            "gpl OR mit",
            "permissive",
        ),
        ("the GNU LESSER GENERAL\n * PUBLIC LICENSE", "lgpl", "weak_copyleft"),
        ("MIT License. Pictures: CC BY-NC 4.0", "mit AND cc-by-nc", "non_commercial"),
        ("permit license, émit license, mit licenses", None, None),
    ],
    ids=range(7),
)
def test_detects_license_statements_in_text(text, expression, terms):
    result = LicenseScanner().scan(text)
    assert (result["license"], result["terms"], result["confidence"] > 0) == (
        expression,
        terms,
        terms is not None,
    )


def test_preserves_other_columns_for_edge_case_rows(spark):
    result = scan_licenses(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows("An MIT license"))
        )
    )
    assert (
        rows(result, "license", "label") == [(None, "mine")] * 7 + [("mit", "mine")] * 4
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_report_matches_reference_sql(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    words = "MIT mit Apache License license general Public lesser é İ K 7 _".split()
    keyword_texts = (
        "".join(word + rng.choice("  \n-,\xa0") for word in rng.choices(words, k=60))
        for _ in range(200)
    )
    input_rows = [
        *enumerate(
            [
                *keyword_texts,
                None,
                "",
                generate_text(1, 200_000) + " general public license",
            ]
        )
    ]
    documents(spark, input_rows, 1).write.parquet(str(tmp_path / "documents.parquet"))
    for data_dir, file_glob in (
        (tmp_path, "documents.parquet/*.parquet"),
        (Path(sample_dir), "documents.parquet"),
    ):
        with duckdb.connect() as connection:
            connection.read_parquet(str(data_dir / file_glob)).create_view("documents")
            expected = connection.sql(queries.BASE_LICENSES_SQL).to_arrow_table()
        report = queries.license_report(spark, str(data_dir)).toArrow()
        assert_same_table(report.select(expected.column_names), expected)
        assert all(
            {*row["base_labels"].split(",")} <= {"", *row["labels"].split(",")}
            for row in report.to_pylist()
        )


def test_deduplicates_licenses_in_long_expression():
    names = [f"mit-{i}" for i in range(30_000)]
    assert evaluate(" or ".join(names * 2)).text == " OR ".join(names)
