"""Tests for batch word counts."""

import pytest

from milepost.jobs.word_count import COUNT_FORMATS, count_words
from milepost.operators import words
from tests.support import rows, table, write_lines

LINES = ["Lane two, or not lane two?--It's 3.5", "", "--", "LANE closed"]
EXPECTED_COUNTS = sorted(
    {
        "lane": 3,
        "two": 2,
        "or": 1,
        "not": 1,
        "it": 1,
        "s": 1,
        "3": 1,
        "5": 1,
        "closed": 1,
    }.items()
)


def test_tokenize_matches_ascii_letters_digits_and_underscores(spark):
    lines_df = table(
        spark, [("Größe café_au-lait l'été 3.14",), (None,)], "line string"
    )
    assert rows(words.tokenize(lines_df)) == list(
        enumerate("gr e caf _au lait l t 3 14".split())
    )


def test_running_counts_are_ordered_by_line_id_then_position(spark):
    lines_df = table(spark, [(9, "b"), (-2, "a b a")], "line_id bigint, line string")
    assert rows(words.running_word_counts(lines_df)) == [
        (-2, 0, "a", 1),
        (-2, 1, "b", 1),
        (-2, 2, "a", 2),
        (9, 0, "b", 2),
    ]


def test_word_characters_are_configurable(spark):
    texts = [("fr", "L'été, l'ÉTÉ"), ("fr", "été"), (None, "été"), ("fr", None)]
    documents_df = table(spark, texts, "lang string, text string")
    counts = rows(words.word_counts_by_language(documents_df))
    assert counts == [(None, "été", 1, 1), ("fr", "l", 2, 1), ("fr", "été", 3, 2)]
    assert ("fr", "l'été", 2, 1) in rows(
        words.word_counts_by_language(documents_df, r"\p{L}'")
    )


@pytest.mark.parametrize("file_format", COUNT_FORMATS)
def test_count_words_writes_requested_format(spark, tmp_path, file_format):
    assert (
        rows(count_words(spark, LINES, str(tmp_path / "counts"), file_format))
        == EXPECTED_COUNTS
    )
    assert list((tmp_path / "counts").glob(f"part-*.{file_format}"))


def test_count_words_accepts_file_path_or_dataframe(spark, tmp_path):
    path = write_lines(tmp_path / "lines.txt", LINES)
    assert rows(count_words(spark, path, str(tmp_path / "a"))) == EXPECTED_COUNTS
    assert (
        rows(
            count_words(
                spark, table(spark, zip(LINES), "line string"), str(tmp_path / "b")
            )
        )
        == EXPECTED_COUNTS
    )
