"""Batch word count job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.words import ASCII_WORD_CHARS
from milepost.operators.words import word_counts
from milepost.sources.files import create_lines_df, read_lines, write_files

COUNT_FORMATS = ("parquet", "orc", "json", "csv")


def count_words(
    spark: SparkSession,
    source: str | DataFrame | Sequence[str],
    output_path: str,
    file_format: str = "parquet",
    word_chars: str = ASCII_WORD_CHARS,
) -> DataFrame:
    """Count the words in `source`: a path to text files, a DataFrame with a `line` column, or a list of lines.

    Writes the counts in one of `COUNT_FORMATS` and returns them read back from `output_path`.
    """
    if file_format not in COUNT_FORMATS:
        raise ValueError(
            f"counts can be written as {', '.join(COUNT_FORMATS)}, not as {file_format}"
        )
    if isinstance(source, str):
        lines = read_lines(spark, source)
    elif isinstance(source, DataFrame):
        lines = source
    else:
        lines = create_lines_df(spark, source)
    counts = word_counts(lines, word_chars)
    write_files(counts, output_path, file_format)
    return spark.read.load(output_path, format=file_format, schema=counts.schema)
