"""Compute exact token counts, encoding very large documents in parallel as overlapping chunks.

Each chunk is encoded together with an overlap into the next chunk. The overlap is also encoded on its own, as the
next chunk would encode it. The two encodings may be misaligned at first. However, pre-tokenization is stateless and
runs left to right, and no token spans two pre-tokens, so they are identical from any shared pre-token boundary to
the end of the document. Splicing at that boundary gives the exact number of tokens the chunk adds to the text after
it, and these contributions sum to the document's token count. If there is no shared boundary, the chunk is retried
with a larger overlap, up to the end of the text if necessary.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_type
from tokenizers import Encoding

from milepost.llm.scanning import (
    sanitised_text,
    scan_as_struct,
    iter_strings,
    text_hash,
)
from milepost.llm.tokenizing import ID_BYTES, Encoder
from milepost.plans.joins import broadcast_if_small
from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import materialize

_DOCUMENT_KEY = ("doc_id", "text_hash", "n_bytes")
_OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    encoder: Encoder,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` per row, exactly as if each text were encoded in one call.

    Null and empty texts have zero bytes and tokens. Duplicate rows and rows with a null id are preserved, and other
    columns are dropped. A task encodes one chunk at a time, or one pre-token if that is longer.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    texts = docs.select(col("doc_id").cast("long"), sanitised_text(), text_hash())
    texts = texts.withColumn("n_bytes", octet_length("text").cast("long"))
    is_long = length("text") > chunk_chars
    scan_result = scan_as_struct(
        lambda batch: {"n": [len(encoder.ids(text)) // ID_BYTES for text in batch]},
        "n bigint",
    )
    short_doc_counts = texts.where(~is_long).select(
        "doc_id", "n_bytes", scan_result["n"].alias("n_tokens")
    )
    return short_doc_counts.union(
        _count_in_chunks(texts.where(is_long), encoder, chunk_chars, overlap_chars)
    )


def count_added_tokens(
    encoder: Encoder, chunk: str, overlap: str, is_end: bool
) -> int | None:
    """Count the tokens `chunk` adds to the text starting at `overlap`, or return None if the overlap is too short.

    `is_end` indicates that the overlap reaches the end of the text, which is a boundary in both encodings.
    """
    left = encoder.encode(chunk + overlap)
    right = encoder.encode(overlap)
    if is_end:
        return len(left) - len(right)
    # Leave a margin because a special token truncated at the end of the overlap would be split like ordinary text.
    margin = max(
        (
            len(token.content)
            for token in encoder.tokenizer.get_added_tokens_decoder().values()
        ),
        default=0,
    )
    left_boundaries = _stable_boundaries(left, len(chunk), len(overlap) - margin)
    right_boundaries = _stable_boundaries(right, 0, len(overlap) - margin)
    splice_offset = min(left_boundaries.keys() & right_boundaries.keys(), default=None)
    return (
        None
        if splice_offset is None
        else left_boundaries[splice_offset] - right_boundaries[splice_offset]
    )


def _stable_boundaries(
    encoding: Encoding, base_offset: int, width: int
) -> dict[int, int]:
    """Map pre-token start offsets, relative to `base_offset` and below `width`, to the number of preceding tokens.

    The last two boundaries are excluded because text beyond the encoded input could still shift them.
    """
    boundaries = []
    for token_index in range(len(encoding) - 1, 0, -1):
        start = encoding.token_to_chars(token_index)[0]
        if start < base_offset:
            break
        is_word_start = encoding.token_to_word(token_index) != encoding.token_to_word(
            token_index - 1
        )
        if (
            is_word_start
            and encoding.token_to_chars(token_index - 1)[1]
            <= start
            < base_offset + width
        ):
            boundaries.append((start - base_offset, token_index))
    return dict(boundaries[2:])


def _count_in_chunks(
    texts: DataFrame, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    attempts = []
    pending = texts.withColumn(
        "starts", sequence(lit(0), length("text") - 1, lit(chunk_chars))
    )
    while True:
        attempts.append(
            materialize(
                _count_chunk_tokens(
                    pending, encoder, chunk_chars, overlap_chars, merge=bool(attempts)
                )
            )
        )
        failed = attempts[-1].where("added IS NULL")
        if failed.count() == 0:
            break
        starts = flatten(
            collect_set(sequence("start", col("end") - 1, lit(chunk_chars)))
        )
        retries = (
            failed.groupBy("doc_id", "text_hash")
            .agg(sort_array(starts))
            .toDF("id", "hash", "starts")
        )
        pending = texts.join(
            broadcast_if_small(retries), expr("doc_id <=> id AND text_hash = hash")
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
    return (
        reduce(lambda acc, df: acc.union(df), attempts)
        .where("added IS NOT NULL")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.sum("added").alias("added"), count_if(col("start") == 0).alias("copies"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("doc_id", "n_bytes", expr("added div copies").alias("n_tokens"))
    )


def _count_chunk_tokens(
    pending: DataFrame,
    encoder: Encoder,
    chunk_chars: int,
    overlap_chars: int,
    *,
    merge: bool,
) -> DataFrame:
    """Extract the chunks at each text's `starts`, repartition them, and compute each chunk's `added` token count.

    If `merge` is set, adjacent chunks are merged to avoid re-encoding a long pre-token for every chunk it spans.
    """
    chunk_type = pa.struct(
        dict.fromkeys(_DOCUMENT_KEY, pa.int64())
        | {
            "start": pa.int32(),
            "end": pa.int32(),
            "chunk": pa.string(),
            "overlap": pa.string(),
            "is_end": pa.bool_(),
        }
    )

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(
                batch.drop_columns("text").to_pylist(), iter_strings(batch["text"])
            ):
                for start, end in _chunk_spans(
                    row["starts"], chunk_chars, len(text), merge=merge
                ):
                    overlap_end = end + overlap_chars
                    chunk = (
                        *map(row.get, _DOCUMENT_KEY),
                        start,
                        end,
                        text[start:end],
                        text[end:overlap_end],
                        overlap_end >= len(text),
                    )
                    yield pa.RecordBatch.from_struct_array(
                        pa.array([chunk], chunk_type)
                    )

    def count_batch_tokens(
        chunks: pa.Array, overlaps: pa.Array, end_flags: pa.Array
    ) -> pa.Array:
        rows = zip(iter_strings(chunks), iter_strings(overlaps), end_flags.to_pylist())
        return pa.array([count_added_tokens(encoder, *row) for row in rows], pa.int64())

    return (
        pending.select(*_DOCUMENT_KEY, "text", "starts")
        .mapInArrow(extract_chunks, from_arrow_type(chunk_type))
        .repartition(
            get_shuffle_partitions(pending.sparkSession), *_DOCUMENT_KEY, "start"
        )
        .select(
            *_DOCUMENT_KEY,
            "start",
            "end",
            arrow_udf(count_batch_tokens, "bigint")("chunk", "overlap", "is_end").alias(
                "added"
            ),
        )
    )


def _chunk_spans(
    starts: list[int], chunk_chars: int, text_chars: int, *, merge: bool
) -> list[tuple[int, int]]:
    spans = []
    for start in starts:
        end = min(start + chunk_chars, text_chars)
        spans.append(
            (
                spans.pop()[0] if merge and spans and spans[-1][1] == start else start,
                end,
            )
        )
    return spans
