"""Tests that cached and chunked tokenization exactly match tokenizing the full text."""

import json
import random
from array import array
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import scanning
from milepost.llm.token_counts import count_tokens, count_added_tokens
from milepost.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

# Characters and fragments that pre-tokenizers and normalizers treat specially.
SPECIAL_CHARS = "\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}\N{EM SPACE}\x1c\x85\xa0"
TEXT_FRAGMENTS = [
    *" \n\t\r.,'<|>=aZé7ßİΣςſЙ事🚗",
    *SPECIAL_CHARS,
    "  ",
    "'s",
    "'re",
    "the",
    "<|endoftext|>",
]
texts = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(tokenizer_path(request.param))


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(text=texts)
def test_cached_segment_ids_match_tokenizer(encoder, text):
    assert array("I", encoder.ids(text)).tolist() == encoder.encode(text).ids


def test_fast_path_characters_are_encoded_correctly_in_long_texts(encoder, monkeypatch):
    monkeypatch.setattr(scanning, "BLOCK_CHARS", 50)
    text = " ".join(
        f"{chr(code_point)}a{chr(code_point)}" for code_point in range(0x500)
    )
    assert array("I", encoder.ids(text)).tolist() == encoder.encode(text).ids


def test_added_token_count_is_none_or_exact_for_any_suffix(encoder):
    rng, n_resolved = random.Random(1), 0
    for _ in range(1500):
        chunk, overlap, suffix = (
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(1, 25)))
            for _ in range(3)
        )
        chunk_end = rng.randrange(1, len(chunk) + 1)
        overlap_end = len(chunk) + rng.randrange(len(overlap))
        text = chunk + overlap + suffix
        n_added = count_added_tokens(
            encoder, text[:chunk_end], text[chunk_end:overlap_end], is_end=False
        )
        assert n_added in (
            None,
            len(encoder.encode(text)) - len(encoder.encode(text[chunk_end:])),
        )
        n_resolved += n_added is not None
    assert n_resolved > 300


def test_token_counts_are_exact_when_overlap_must_grow(spark):
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"))
    text_with_long_runs = (
        generate_text(1, 90)
        + "ab" * 900
        + " " * 700
        + generate_text(2, 300)
        + "x" * 600
    )
    input_rows = [
        (1, generate_text(3, 20_000)),
        (2, "y" * 200),
        (3, "y" * 201),
        *make_edge_case_rows(text_with_long_runs),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    counts = count_tokens(docs, encoder, chunk_chars=200, overlap_chars=60)
    expected = [
        (doc_id, len((text or "").encode()), len(encoder.encode(text or "")))
        for doc_id, text in input_rows
    ]
    assert Counter(rows(counts)) == Counter(expected)
    assert count_added_tokens(encoder, "ab" * 100, "ab" * 30, is_end=False) is None
    assert count_tokens(documents(spark, []), encoder).isEmpty()


def test_unknown_tokenizer_disables_fast_path_and_truncation(tmp_path):
    config = json.loads(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    config["truncation"] = {"max_length": 2, "strategy": "LongestFirst", "stride": 0}
    (tmp_path / "other.json").write_text(json.dumps(config))
    custom_encoder = Encoder(str(tmp_path / "other.json"))
    standard_encoder = Encoder(tokenizer_path("byte_bpe_50k.json"))
    assert custom_encoder.ids("one, two.\nthree") == standard_encoder.ids(
        " one, two.\nthree"
    )
