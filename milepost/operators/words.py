"""Word counts over free text, such as the operators' message feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    posexplode_outer,
    size,
)

from milepost.functions.words import ASCII_WORD_CHARS, UNICODE_WORD_CHARS, words
from milepost.plans.prefix import RANGE_NO, with_range_no, with_row_number


def tokenize(
    lines: DataFrame, *passthrough_cols: str, word_chars: str = ASCII_WORD_CHARS
) -> DataFrame:
    """Split `line` into one row per token, with its zero-based index. Supports streaming DataFrames."""
    # Plain posexplode would add a filter for empty arrays, which tokenizes every line a second time.
    tokens = posexplode_outer(words("line", word_chars)).alias("token_idx", "word")
    return lines.select(*passthrough_cols, tokens).where(col("word").isNotNull())


def word_counts(lines: DataFrame, word_chars: str = ASCII_WORD_CHARS) -> DataFrame:
    """Count the occurrences of each word. On a stream, the counts are running totals."""
    return (
        tokenize(lines, word_chars=word_chars)
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def running_word_counts(
    lines: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Return each token with its word's running count, accumulated in order of `line_id` and token index.

    Each word is numbered separately per range of lines, so even the most frequent word is spread across tasks.
    `counted` holds each word's `running_count` before these lines.
    """
    tokens = tokenize(
        with_range_no(lines, ["line_id"]), "line_id", RANGE_NO
    ).repartition("word", RANGE_NO)
    numbered_tokens = with_row_number(
        tokens,
        ["word"],
        ["line_id", "token_idx"],
        "running_count",
        part=RANGE_NO,
        counted=counted,
    )
    return numbered_tokens.select("line_id", "token_idx", "word", "running_count")


def word_counts_by_language(
    documents: DataFrame, word_chars: str = UNICODE_WORD_CHARS
) -> DataFrame:
    """Compute the occurrence count and document frequency of each word in `text`, per `lang`.

    Each document's distinct words are appended to its token array, so both counts come from one aggregation and
    document ids are never shuffled.
    """
    is_occurrence = col("pos") < col("n_words")
    return (
        documents.select("lang", words("text", word_chars).alias("words"))
        .select(
            "lang",
            size("words").alias("n_words"),
            posexplode_outer(concat("words", array_distinct("words"))).alias(
                "pos", "word"
            ),
        )
        .where(col("word").isNotNull())
        .groupBy("lang", "word")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("n_documents"),
        )
    )
