"""Tests that order-dependent and randomized results are reproducible after all executor data is lost."""

import pytest

from milepost.llm.packing import Capacity, pack_documents
from milepost.llm.sharding import shuffle_into_shards
from milepost.llm.simhash import drop_near_duplicates
from milepost.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import documents, generate_text
from tests.support import drop_persisted_blocks


def pack(docs):
    return pack_documents(
        docs, Encoder(tokenizer_path("word_bpe_49k.json")), Capacity(64), pool_size=50
    )


def shuffle(docs):
    return shuffle_into_shards(docs, 4, bucket_bytes=2000)


@pytest.mark.parametrize("operator", [pack, shuffle, drop_near_duplicates])
def test_result_is_reproducible_after_executor_data_loss(spark, operator):
    result = operator(
        documents(
            spark,
            [(n, generate_text(n, n % 30)) for n in range(200)] + [(0, "again")] * 100,
        )
    )
    expected = sorted(result.collect())
    drop_persisted_blocks(spark)
    assert sorted(result.collect()) == expected
