"""Word counts over the message feed and over documents, in batch and replayed as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.jobs.word_count import count_words
from milepost.operators import words
from milepost.queries.terms import TOKENS_CTE
from milepost.sources.files import sanitise_line
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_text_table
from milepost.sources.workspace import work_folder
from milepost.streaming import words as word_streams
from milepost.streaming.replay import (
    PART,
    Replay,
    assign_replay_parts,
    assign_parts_within_watermark,
)
from milepost.streaming.sinks import apply_batches


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into one row per word, with its token index."""
    return words.tokenize(read_text_table(spark, data_dir, "text_lines"), "line_id")


LINE_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, token_idx, word FROM tokens
"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch word count job and return the counts it wrote."""
    return count_words(
        spark,
        read_text_table(spark, data_dir, "text_lines"),
        work_folder(spark, "word-counts"),
    )


WORD_COUNTS_SQL = f"""
WITH {TOKENS_CTE}
SELECT word, count(*) AS occurrences FROM tokens GROUP BY word
"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a word with its running count."""
    return words.running_word_counts(read_text_table(spark, data_dir, "text_lines"))


RUNNING_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, token_idx, word, row_number() OVER (PARTITION BY word ORDER BY line_id, token_idx) AS running_count
FROM tokens
"""


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language using Unicode-aware tokenization, so accented letters do not split words."""
    return words.word_counts_by_language(read_text_table(spark, data_dir, "documents"))


UNICODE_WORD_COUNT_SQL = r"""
SELECT lang, word, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents
FROM (
    SELECT doc_id, lang,
           unnest(regexp_extract_all(lower(replace(text, chr(304), 'i' || chr(775))), '[\pL\pM\p{Nd}_]+')) AS word
    FROM documents
)
GROUP BY ALL
"""


def _replay_lines(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        assign_replay_parts(
            read_text_table(spark, data_dir, "text_lines"), col("line_id")
        )
    )


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count job and return the latest total for each word."""
    ledger = _replay_lines(spark, data_dir).through(word_streams.start_word_count)
    return word_streams.read_latest_totals(ledger)


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a word's updated running count for each occurrence in the stream."""
    ledger = _replay_lines(spark, data_dir).into_ledger(
        word_streams.update_running_counts
    )
    return ledger.read(word_streams.RUNNING_COUNTS)


WORD_UPDATES_SQL = (
    f"SELECT word, running_count, line_id FROM ({RUNNING_WORD_COUNT_SQL})"
)


def stream_word_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream plain text files and return the `(word,total)` line logged for each word occurrence."""
    lines = assign_replay_parts(
        read_text_table(spark, data_dir, "text_lines"), col("line_id")
    )
    replay = Replay(lines.select(sanitise_line(), PART), file_format="text")
    source = word_streams.open_line_source(spark, replay.feed.path)
    ledger = Ledger(spark, replay.output_dir)
    replay.play(apply_batches(source, ledger, word_streams.update_word_log))
    return ledger.read(word_streams.UPDATE_LOG)


UPDATE_LINES_SQL = f"SELECT '(' || word || ',' || running_count || ')' AS update_line FROM ({RUNNING_WORD_COUNT_SQL})"


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each five-minute tumbling window of the stream."""
    lines = read_text_table(spark, data_dir, "text_lines")
    event_time = word_streams.sent_seconds()
    replay = Replay(
        assign_parts_within_watermark(
            lines, col("line_id"), event_time, word_streams.LATENESS_S
        ),
        ends_at=event_time,
    )
    return replay.through(word_streams.start_top_words).read(word_streams.TOP_WORDS)


TOP_WORDS_SQL = f"""
WITH {TOKENS_CTE}
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word))::INT AS rank_no,
       word, occurrences
FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, make_timestamp(epoch_us(sent_at))) AS window_start, word,
           count(*) AS occurrences
    FROM tokens WHERE sent_at IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10
"""


def stream_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the stream's frequent words (heavy hitters) using fixed-size state."""
    ledger = _replay_lines(spark, data_dir).into_ledger(
        word_streams.update_frequent_words
    )
    return word_streams.read_frequent_words(ledger)
