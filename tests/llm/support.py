"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "12 + 30 = 42",
    "İSTANBUL ΟΔΟΣ Größe café e\N{COMBINING ACUTE ACCENT} 事故 🚗\0\N{NO-BREAK SPACE}x",
    "it's  <|endoftext|>  they're\r\n\r\n ",
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """bucket component_id confidence count first fingerprint hash id label language length license lot
    n_words node offset pool position record rejected salt secrets shard size slot start text_hash toxicity""".split()


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 2,
) -> DataFrame:
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        n_partitions
    )


def make_edge_case_rows(text: str) -> list[tuple[int | None, str | None]]:
    """Return rows of edge-case texts, plus `text` in duplicate rows, with a null ID, and with another text's ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-100),
        (-1, text),
        (-1, text),
        (None, text),
        (None, "x"),
        (-100, text),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "odd.name"]}
    )


def generate_text(
    seed: object,
    n_words: int,
    syllables: Sequence[str] = "ba ko ri mu te sa lo vi ne du".split(),
) -> str:
    """Generate lowercase sentences of synthetic words."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.12) for word in words)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using label propagation."""
    component_ids, edges = {node: node for node in nodes}, list(edges)
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
