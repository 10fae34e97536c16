"""End-to-end tests that the packed sequences reflect every pipeline stage.

The toxic term, benchmark item and secret are synthetic.
"""

from array import array
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from milepost.llm.queries import PACKING_TOKENIZER
from milepost.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table

BENCHMARK_ITEM = (
    "name the longest river that flows through more than four of these old countries"
)


def write_corpus(spark, output_dir, input_rows, labels):
    docs = with_conflicting_columns(documents(spark, input_rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(output_dir / "documents.parquet"))
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    table(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return docs


@pytest.fixture
def stage_inputs(monkeypatch):
    """Record the input schema of each pipeline stage."""
    schemas = []

    def wrap_with_spy(stage):
        return lambda spark, docs, data_dir: schemas.append(docs.dtypes) or stage(
            spark, docs, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, wrap_with_spy(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    return schemas


def test_filters_injected_documents_and_packs_clean_ones(spark, tmp_path, stage_inputs):
    clean_rows = [
        *((n, generate_text(n, 300)) for n in range(60)),
        (None, "no id"),
        (60, None),
        *enumerate(EDGE_CASE_TEXTS[3:], 61),
    ]
    toxic_rows = [
        (n, f"{generate_text(n, 40)} grawlix {generate_text(-n, 40)}")
        for n in range(100, 130)
    ]
    duplicate_rows = [
        (200, generate_text(1, 300).upper()),
        (201, generate_text(2, 300) + " ba"),
        (202, ""),
        clean_rows[3],
    ]
    contaminated_row = (300, f"{generate_text(300, 50)} {BENCHMARK_ITEM}")
    secret_template = (
        f"{generate_text(400, 20)} password: {{}} {generate_text(401, 20)}"
    )
    labels = [(n, int(n >= 100)) for n in [*range(60), *range(100, 125)]]
    docs = write_corpus(
        spark,
        tmp_path,
        [
            *clean_rows,
            *toxic_rows,
            *duplicate_rows,
            contaminated_row,
            (400, secret_template.format("hunter22")),
        ],
        labels,
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    encoder = Encoder(tokenizer_path(PACKING_TOKENIZER))
    expected_rows = [*clean_rows, (400, secret_template.format("[SECRET]"))]
    expected = Counter(
        (doc_id, (*encoder.encode(text or "").ids, 0)) for doc_id, text in expected_rows
    )
    assert (
        Counter((piece.doc_id, tuple(array("I", piece.token_ids))) for piece in pieces)
        == expected
    )
    assert stage_inputs == [docs.dtypes] * 5


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [(1, 1)])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
