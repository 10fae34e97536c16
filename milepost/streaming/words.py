"""Word counts over an unbounded stream of lines."""

from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.event_time import CLOCK, time_window, window_start
from milepost.jobs.incremental import read_rows_for_keys
from milepost.operators.words import running_word_counts, tokenize, word_counts
from milepost.plans.groups import get_top_k_per_key
from milepost.rules import MINUTE_S, SlidingWindow
from milepost.session import run_concurrently, get_shuffle_partitions
from milepost.sources.files import BATCH_BYTES, read_line_stream
from milepost.sources.ledger import Ledger, Step, Table
from milepost.sources.workspace import materialize
from milepost.streaming.feed import with_watermark
from milepost.streaming.lines import add_line_ids
from milepost.streaming.sinks import apply_batches

# Default watermark delay. Nearly all late lines arrive within this interval.
LATENESS_S = 20 * MINUTE_S

RANKING_PERIOD_S = 5 * MINUTE_S

# A word is frequent if it accounts for at least 1 / FREQUENT_WORD_DIVISOR of all occurrences.
FREQUENT_WORD_DIVISOR = 500


def open_line_source(
    spark: SparkSession, source: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Return a streaming DataFrame of lines from a directory of text files or from `socket://host:port`.

    A socket source is read by a single task and cannot be replayed after a failure, so use it only for testing.
    """
    address = urlsplit(source)
    if address.scheme != "socket":
        return read_line_stream(spark, source, batch_bytes)
    if not address.hostname or not address.port:
        raise ValueError(f"expected socket://host:port, got {source}")
    return spark.readStream.load(
        format="socket", host=address.hostname, port=address.port
    ).toDF("line")


def _merge_by_max(total: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps each word's maximum total. Totals never decrease, so it is the latest."""
    return lambda totals: totals.groupBy("word").agg(F.max(total).alias(total))


TOTAL_LOG = Table("word_total_log", "batch_id bigint, word string, occurrences bigint")


def start_word_count(
    lines: DataFrame, ledger: Ledger, *, available_now: bool = False, show: bool = False
) -> StreamingQuery:
    """Maintain a total per word in Spark's state store, and log the totals updated by each micro-batch.

    If `show` is set, also print the highest updated totals.
    """

    def log_totals(step: Step, updated_totals: DataFrame) -> None:
        logged_totals = step.write(
            TOTAL_LOG, updated_totals.withColumn("batch_id", lit(step.id))
        )
        if show:
            logged_totals.orderBy(desc("occurrences"), "word").show()

    return apply_batches(
        word_counts(lines), ledger, log_totals, "update", available_now=available_now
    )


def read_latest_totals(ledger: Ledger) -> DataFrame:
    """Return the latest total logged by `start_word_count` for each word."""
    return _merge_by_max("occurrences")(ledger.read(TOTAL_LOG))


RUNNING_COUNTS = Table(
    "running_counts", "word string, running_count bigint, line_id bigint"
)
_WORD_TOTALS = Table(
    "word_totals",
    "word string, running_count bigint",
    merge=_merge_by_max("running_count"),
    partition="pmod(hash(word), 8)",
)


def update_running_counts(step: Step, lines: DataFrame) -> None:
    """Append a row with the running count for each word occurrence.

    If the `line_id` column is missing, IDs are assigned in arrival order. Otherwise, batches must arrive in
    `line_id` order.
    """
    if "line_id" not in lines.columns:
        lines = add_line_ids(step, lines)
    previous_totals = _WORD_TOTALS.merge(
        read_rows_for_keys(step, _WORD_TOTALS, tokenize(lines).select("word"))
    )
    counts = step.write(RUNNING_COUNTS, running_word_counts(lines, previous_totals))
    step.write(_WORD_TOTALS, _WORD_TOTALS.merge(counts))


UPDATE_LOG = Table("update_log", "update_line string", file_format="text")

# To limit skew, the updates for a frequent word are distributed across tasks in chunks of this size.
_UPDATES_PER_RUN = 100_000


def update_word_log(step: Step, lines: DataFrame) -> None:
    """Append a `(word,total)` text line for each word occurrence.

    A word's running totals are consecutive integers regardless of occurrence order, so only its count is shuffled.
    """
    counts = materialize(word_counts(lines))
    previous_totals = _WORD_TOTALS.merge(
        read_rows_for_keys(step, _WORD_TOTALS, counts.select("word"))
    )
    totals = materialize(
        counts.join(previous_totals, "word", "left").selectExpr(
            "word",
            "zeroifnull(running_count) + 1 AS first",
            "zeroifnull(running_count) + occurrences AS running_count",
        )
    )
    updates = (
        totals.withColumn(
            "first", explode(sequence("first", "running_count", lit(_UPDATES_PER_RUN)))
        )
        .repartition(get_shuffle_partitions(lines.sparkSession), "word", "first")
        .selectExpr(
            "word",
            f"explode(sequence(first, least(first + {_UPDATES_PER_RUN - 1}, running_count))) AS total",
        )
        .selectExpr("concat('(', word, ',', total, ')') AS update_line")
    )
    run_concurrently(
        lines.sparkSession,
        lambda: step.write(UPDATE_LOG, updates),
        lambda: step.write(_WORD_TOTALS, totals),
    )


TOP_WORDS = Table(
    "top_words", "window_start timestamp, rank_no int, word string, occurrences bigint"
)


def sent_seconds() -> Column:
    return unix_seconds("sent_at")


def start_top_words(
    lines: DataFrame,
    ledger: Ledger,
    k: int = 10,
    period_s: int = RANKING_PERIOD_S,
    lateness_s: int = LATENESS_S,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Write the `k` most frequent words in each tumbling window over `sent_at` once the window closes.

    The watermark finalizes all counts for a window in the same micro-batch, where they are ranked. Route a live feed
    through `milepost.streaming.intake.WatermarkedInput`, which writes lines that arrive too late to a side output.
    """
    watermarked_lines = with_watermark(
        lines, sent_seconds(), lit(True), lateness_s=lateness_s, run_out_s=period_s + 1
    )
    counts = (
        tokenize(watermarked_lines, CLOCK)
        .groupBy(time_window(SlidingWindow(period_s, period_s)), "word")
        .agg(count("*").alias("occurrences"))
        .select(
            timestamp_seconds(window_start()).alias("window_start"),
            "word",
            "occurrences",
        )
    )

    def write_top_words(step: Step, finalized_counts: DataFrame) -> None:
        step.write(
            TOP_WORDS,
            get_top_k_per_key(
                finalized_counts, ["window_start"], [desc("occurrences"), "word"], k
            ),
        )

    return apply_batches(counts, ledger, write_top_words, available_now=available_now)


WORD_COUNTERS = Table("word_counters", "word string, occurrences bigint", snapshot=True)


def update_frequent_words(
    step: Step, lines: DataFrame, one_in: int = FREQUENT_WORD_DIVISOR
) -> None:
    """Merge a batch into a Misra-Gries summary of at most `4 * one_in` counters, regardless of vocabulary size.

    On overflow, all counters are decremented by the largest count that does not fit (Agarwal et al., "Mergeable
    Summaries", 2012). A counter never overestimates the true count, and underestimates it by at most
    `total / (4 * one_in)`.
    """
    n_counters = 4 * one_in
    counts = materialize(word_counts(lines))
    step.notes["one_in"] = one_in
    step.notes["total_words"] = step.notes.get("total_words", 0) + (
        counts.agg(F.sum("occurrences")).first()[0] or 0
    )
    top_counters = (
        step.ledger.read(WORD_COUNTERS)
        .unionByName(counts)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .orderBy(desc("occurrences"), "word")
        .limit(n_counters + 1)
    )
    global_window = Window.partitionBy()
    decrement = when(
        count("*").over(global_window) > n_counters,
        F.min("occurrences").over(global_window),
    )
    updated_counters = top_counters.withColumn(
        "occurrences", col("occurrences") - decrement.otherwise(0)
    )
    step.write(WORD_COUNTERS, updated_counters.where("occurrences > 0"))


def read_frequent_words(ledger: Ledger) -> DataFrame:
    """Return all frequent words with estimated counts. Words below half the frequency threshold are never included."""
    total_words = ledger.notes.get("total_words", 0)
    one_in = ledger.notes.get("one_in", FREQUENT_WORD_DIVISOR)
    return (
        ledger.read(WORD_COUNTERS)
        .where(col("occurrences") * (2 * one_in) >= total_words)
        .select(
            "word",
            col("occurrences").alias("est_occurrences"),
            lit(total_words).cast("long").alias("total_words"),
        )
    )
