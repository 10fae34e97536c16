"""Tests that sequence packing respects all capacity limits, achieves high utilization, and preserves every document."""

import random
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest

from milepost.llm.packing import (
    Capacity,
    FitStrategy,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from milepost.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


@pytest.fixture
def encoder():
    return Encoder(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_places_each_piece_in_best_fit_sequence_within_capacity(rule):
    capacity = Capacity(100, 4, 3000)
    strategy = FitStrategy(rule, (1, 0.5, 0.7))
    rng = random.Random(2)
    sequences = OpenSequences(capacity, strategy, max_open=1000)
    remaining_capacities = []
    weights = strategy.weights / np.square(capacity.limits)
    for length in (rng.randint(1, capacity.longest_piece) for _ in range(300)):
        demand = np.array([length, 1, length**2])
        fit_costs = {
            sequence_id: weights
            @ ((remaining - demand) ** 2 if rule == "norm" else -remaining * demand)
            for sequence_id, remaining in enumerate(remaining_capacities)
            if (remaining >= demand).all()
        }
        sequence_id, offset = sequences.place(length)
        if fit_costs:
            assert fit_costs[sequence_id] == pytest.approx(min(fit_costs.values()))
        else:
            assert sequence_id == len(remaining_capacities)
            remaining_capacities.append(np.array(capacity.limits))
        assert offset == capacity.tokens - remaining_capacities[sequence_id][0]
        remaining_capacities[sequence_id] -= demand


def test_places_every_piece_when_max_open_is_exceeded():
    sequences = OpenSequences(Capacity(10), FitStrategy(), max_open=2)
    placements = [sequences.place(length) for length in (8, 7, 6, 4, 3, 2)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 6), (1, 7), (3, 0)]


@pytest.mark.parametrize(
    "capacity", [Capacity(128), Capacity(128, documents=3, attention=70**2)]
)
def test_packs_every_document_within_capacity(spark, encoder, capacity):
    input_rows = [
        *((n, generate_text(n, n % 70)) for n in range(300)),
        (300, generate_text(0, 9000)),
        *make_edge_case_rows(generate_text(1, 100)),
    ]
    packed = pack_documents(
        with_conflicting_columns(documents(spark, input_rows)),
        encoder,
        capacity,
        pool_size=200,
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}

    actual = Counter()
    lengths_by_sequence = defaultdict(list)
    for piece in packed.orderBy("offset").collect():
        assert piece.offset == sum(lengths_by_sequence[piece.sequence_id])
        lengths_by_sequence[piece.sequence_id].append(piece.length)
        ids = array("I", sequences[piece.sequence_id].token_ids)[
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(ids) == piece.ids_crc32
        actual[piece.doc_id, piece.piece, piece.start, tuple(ids)] += 1

    expected = Counter()
    max_length = capacity.longest_piece
    for doc_id, text in input_rows:
        ids = [*encoder.encode(text or "").ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            expected[
                doc_id, piece_index, start, tuple(ids[start : start + max_length])
            ] += 1
    assert actual == expected
    usage = np.array(
        [
            (sum(lengths), len(lengths), np.square(lengths).sum())
            for lengths in lengths_by_sequence.values()
        ]
    )
    assert (usage <= capacity.limits).all()
    assert len(usage) <= 1.1 * (usage.sum(axis=0) / capacity.limits).max()


def test_packing_is_independent_of_row_order_and_partitioning(spark, encoder):
    input_rows = [(n, generate_text(n, n % 7)) for n in range(200)]
    results = [
        rows(
            pack_documents(
                documents(spark, ordered_rows, n_partitions),
                encoder,
                Capacity(32),
                pool_size=64,
            )
        )
        for ordered_rows, n_partitions in ((input_rows, 1), (input_rows[::-1], 3))
    ]
    assert results[0] == results[1]


def test_handles_empty_input_and_rejects_invalid_settings(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).isEmpty()
    with pytest.raises(ValueError):
        Capacity(attention=0)
    with pytest.raises(ValueError):
        FitStrategy("first")
