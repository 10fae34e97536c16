"""Vector best-fit bin packing of documents into training sequences.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of squared piece lengths under
intra-document attention). Pieces are hash-partitioned into pools of a few thousand, each with a representative length
distribution. Each pool is packed with best-fit decreasing: pieces are placed longest first into the best open
sequence that satisfies all three limits. The packing UDF only needs lengths; token ids stay in the JVM for that step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, isqrt
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    floor,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from milepost.llm.scanning import (
    batch_texts,
    sanitised_text,
    iter_strings,
    with_struct_fields,
)
from milepost.llm.tokenizing import ID_BYTES, Encoder

# Only used to estimate the piece count, and from it the pool count, before tokenization.
_TYPICAL_BYTES_PER_TOKEN = 4


@dataclass(frozen=True)
class Capacity:
    """Capacity limits of one sequence. The attention limit defaults to the cost of one full-length piece."""

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None

    def __post_init__(self) -> None:
        if min(self.limits) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, isqrt(self.limits[2]))


@dataclass(frozen=True)
class FitStrategy:
    """Heuristic for choosing a sequence, with remaining capacity and demand normalized by the limits.

    `norm` minimizes the weighted norm of the capacity left after placement. `dot` maximizes the weighted dot product
    of remaining capacity and demand. The weights apply to tokens, documents and attention cost, in that order.
    """

    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}")


class OpenSequences:
    """Tracks up to `max_open` sequences with spare capacity in one pool, evicting the fullest to open another."""

    def __init__(
        self, capacity: Capacity, strategy: FitStrategy, max_open: int
    ) -> None:
        self._limits = np.array(capacity.limits)
        self._weights = np.array(strategy.weights) / self._limits.astype(float) ** 2
        self._rule = strategy.rule
        self._room = np.empty((3, max_open), np.int64)
        self._numbers = np.empty(max_open, np.int64)
        self._n_open = self._n_begun = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return the sequence number and offset."""
        demand = np.array([length, 1, length**2])
        feasible = np.flatnonzero(
            (self._room[:, : self._n_open] >= demand[:, None]).all(axis=0)
        )
        best = (
            feasible[self._misfit(self._room[:, feasible], demand).argmin()]
            if len(feasible)
            else self._begin()
        )
        placement = int(self._numbers[best]), int(self._limits[0] - self._room[0, best])
        self._room[:, best] -= demand
        if not self._room[:, best].all():
            self._close(best)
        return placement

    def _misfit(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        if self._rule == "norm":
            return self._weights @ (remaining - demand[:, None]) ** 2.0
        return -(self._weights * demand) @ remaining

    def _begin(self) -> int:
        if self._n_open == len(self._numbers):
            self._close(self._room[0].argmin())
        self._room[:, self._n_open], self._numbers[self._n_open] = (
            self._limits,
            self._n_begun,
        )
        self._n_open += 1
        self._n_begun += 1
        return self._n_open - 1

    def _close(self, slot: int) -> None:
        self._n_open -= 1
        self._room[:, slot], self._numbers[slot] = (
            self._room[:, self._n_open],
            self._numbers[self._n_open],
        )


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: Capacity = Capacity(),
    strategy: FitStrategy = FitStrategy(),
    *,
    eos_token_id: int = 0,
    pool_size: int = 8192,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and assign every piece a `sequence_id` and `offset`.

    Only documents longer than `capacity.longest_piece` are split. Each row also has `doc_id`, `piece` (zero-based),
    `start` (token offset in the document), `length`, `token_ids` (little-endian uint32) and their checksum `ids_crc32`;
    other input columns are dropped. A null or empty text produces only the EOS token. Duplicate rows and rows with a
    null id are packed like any other. Ties on length are broken by id, so the result is independent of partitioning
    and reproducible across task retries.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitised_text())
    estimated_pieces = (
        floor(
            octet_length("text") / (_TYPICAL_BYTES_PER_TOKEN * capacity.longest_piece)
        )
        + 1
    )
    n_pools = ceil((texts.agg(F.sum(estimated_pieces)).first()[0] or 1) / pool_size)

    def assign_sequences(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_pool, sequences = None, None
        for pools, lengths in batches:
            placements = []
            for pool, length in zip(pools.to_pylist(), lengths.to_pylist()):
                if pool != current_pool:
                    current_pool = pool
                    sequences = OpenSequences(
                        capacity, strategy, max_open=2 * pool_size
                    )
                sequence_idx, offset = sequences.place(length)
                placements.append((sequence_idx * n_pools + pool, offset))
            yield pa.array(
                placements, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
            )

    # Placement depends on earlier rows, so the optimizer must not drop the sort or push filters below the UDF.
    packing_udf = arrow_udf(
        assign_sequences, "sequence_id bigint, offset bigint"
    ).asNondeterministic()
    sorted_pieces = (
        _encode_and_split(texts, encoder, capacity.longest_piece, eos_token_id)
        .withColumn("ids_crc32", crc32("token_ids"))
        .withColumn(
            "pool", pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(n_pools))
        )
        .repartition("pool")
        .sortWithinPartitions("pool", desc("length"), "doc_id", "piece", "ids_crc32")
    )
    return with_struct_fields(sorted_pieces, packing_udf("pool", "length")).drop("pool")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and the ordered `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _encode_and_split(
    texts: DataFrame, encoder: Encoder, max_length: int, eos_token_id: int
) -> DataFrame:
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")
    piece_type = pa.struct(
        {
            "doc_id": pa.int64(),
            "piece": pa.int32(),
            "start": pa.int64(),
            "length": pa.int64(),
            "token_ids": pa.binary(),
        }
    )

    def encode_document(doc_id: int | None, text: str) -> Iterator[tuple]:
        token_bytes = encoder.ids(text) + eos_bytes
        for piece_idx, start in enumerate(
            range(0, len(token_bytes) // ID_BYTES, max_length)
        ):
            piece = token_bytes[start * ID_BYTES : (start + max_length) * ID_BYTES]
            yield doc_id, piece_idx, start, len(piece) // ID_BYTES, piece

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = iter(batch["doc_id"].to_pylist())
            for text_batch in batch_texts(iter_strings(batch["text"])):
                pieces = [
                    piece
                    for text in text_batch
                    for piece in encode_document(next(doc_ids), text)
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(pieces, piece_type))

    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )
