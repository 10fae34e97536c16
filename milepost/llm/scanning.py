"""Helpers for applying Python functions to a text column in small batches, without a shuffle."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that a batch's per-character arrays fit in the CPU cache.
BLOCK_CHARS = 2**17

# Maps a batch of texts to named columns with one value per text.
ScanFunction = Callable[[list[str]], Mapping[str, Sequence]]


def sanitised_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def text_hash() -> Column:
    """Hash the text. Together with `doc_id`, this identifies a document even if ids are null or duplicated."""
    return xxhash64(sanitised_text()).alias("text_hash")


def temp_column_name() -> str:
    """Generate a unique name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def iter_strings(column: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Lazily decode an Arrow column into Python strings."""
    return (value.as_py() for value in column)


def batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Group consecutive texts into batches of about `BLOCK_CHARS` characters, without splitting any text."""
    batch, n_chars = [], 0
    for text in texts:
        batch.append(text)
        n_chars += len(text) + 1
        if n_chars >= BLOCK_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


class TextChunks(NamedTuple):
    """A batch of chunks, each with the index of its source text (`owners`) and its offset in that text (`starts`)."""

    texts: Sequence[str]
    owners: np.ndarray
    starts: np.ndarray


def split_at_boundaries(text: str, boundary: re.Pattern) -> Iterator[tuple[int, int]]:
    """Yield spans that cover the text, ending each at the first `boundary` match after `BLOCK_CHARS` characters."""
    start = 0
    while len(text) > start + BLOCK_CHARS and (
        match := boundary.search(text, start + BLOCK_CHARS)
    ):
        yield start, match.start()
        start = match.start()
    yield start, len(text)


def batch_text_chunks(
    texts: Iterable[str], boundary: re.Pattern, overlap: re.Pattern | None = None
) -> Iterator[TextChunks]:
    """Like `batch_texts`, but split long texts at a `boundary` to keep per-character arrays small.

    At each split, the chunk is extended by the `overlap` match and ends its batch; the remainder starts the next one.
    """
    positions = []

    def iter_chunks() -> Iterator[str]:
        for text_idx, text in enumerate(texts):
            for start, end in split_at_boundaries(text, boundary):
                positions.append((text_idx, start))
                yield text[start : overlap.match(text, end).end() if overlap else end]

    for batch in batch_texts(iter_chunks()):
        yield TextChunks(batch, *np.array(positions).T)
        positions.clear()


def with_scan_columns(
    docs: DataFrame, scan_fn: ScanFunction, schema_ddl: str
) -> DataFrame:
    """Apply `scan_fn` to the texts and add its output as the columns declared in `schema_ddl`."""
    return with_struct_fields(docs, scan_as_struct(scan_fn, schema_ddl))


def scan_as_struct(scan_fn: ScanFunction, schema_ddl: str) -> Column:
    """Return the output of `scan_fn` as a struct column matching `schema_ddl`. Only the text is sent to Python."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for text_batch in batch_texts(iter_strings(batch)):
                yield pa.RecordBatch.from_pydict(
                    scan_fn(text_batch), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return arrow_udf(scan_batches, schema).asNondeterministic()(sanitised_text())


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct)
    return (
        rows.drop(*rows.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
