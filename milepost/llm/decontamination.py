"""Detect benchmark contamination in a corpus, including items whose numbers, units and names have been changed.

Both sides are canonicalised into templates, and their windows are joined on the template hash. A bounded-size Bloom
filter prunes nearly all corpus windows before the join. Windows that align with the same item form a passage. A passage
is reported if any window matches verbatim, or if its unchanged tokens (slot or literal) exceed half a window and its
slots are consistent: values repeated in the item are also repeated in the passage, and distinct names remain distinct.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    flatten,
    max_by,
    size,
    struct,
    when,
)

from milepost.llm.scanning import (
    batch_text_chunks,
    sanitised_text,
    iter_strings,
    text_hash,
)
from milepost.llm.selection import exclude_documents
from milepost.llm.templates import NAME, PRONOUN, Lexicon, Templates, Windows
from milepost.plans.joins import broadcast_if_small, skew_safe_join
from milepost.sources.workspace import materialize

_WINDOW_COLUMNS = (
    "id bigint, text_hash bigint, template bigint, position bigint, length bigint, start bigint, end bigint, "
    "anchored boolean, fillers array<bigint>"
)
_ITEM_COLUMNS = ", kinds array<tinyint>, gaps array<bigint>, places array<bigint>"

# The Bloom filter holds 512 KB to 16 MB of 64-bit words. The low bits of a hash select a word, and the 6-bit fields
# at these offsets select three bits within that word.
_MIN_FILTER_WORDS = 2**16
_MAX_FILTER_WORDS = 2**21
_FILTER_SHIFTS = (40, 48, 56)

# Chunks of a long text overlap by this many words per window token, since a number token can span several words.
_WORDS_PER_TOKEN = 8


@dataclass(frozen=True)
class WindowSizes:
    """Match length thresholds. A passage must match `tokens` consecutive tokens, or all of a shorter item.

    An item shorter than `min_tokens` could occur anywhere by chance, so it only matches an entire document.
    """

    tokens: int = 10
    min_tokens: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.min_tokens <= self.tokens:
            raise ValueError("min_tokens must be from 1 to the tokens of a window")


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, sizes: WindowSizes = WindowSizes()
) -> DataFrame:
    """Return one row per document passage that matches an item in `benchmark` (columns `item_id` and `text`).

    Output columns: `doc_id`, `text_hash`, `item_id`, `start` and `end` (code point offsets), `n_tokens` (matched
    tokens) and `n_changed` (replaced slot values of the item). Matching ignores case, as well as whitespace and
    punctuation between tokens. A number occupies one slot, even as `3/4` or `twenty-five`; a name or unit occupies one
    per word. Null and empty texts never match on either side, and duplicate rows count once. A window shared by several
    items is attributed to the lowest id, which avoids a many-to-many join explosion on common passages. If several
    items still match the same span, the one with the fewest changes is reported.
    """
    item_windows = materialize(_build_item_windows(benchmark, sizes))
    candidates = materialize(_candidate_windows(docs, item_windows, sizes))
    matches = skew_safe_join(
        candidates,
        item_windows.drop("length"),
        ["template"],
        spread_by=["id", "position"],
    )
    # Group size is bounded: a passage has at most one window per item token, view and anchor.
    passages = (
        matches.where("item_hash IS NOT NULL")
        .withColumn(
            "changed_places",
            expr("filter(places, (place, slot) -> originals[slot] != fillers[slot])"),
        )
        .where("NOT anchored OR 2 * size(changed_places) < length")
        .groupBy(
            "id",
            "text_hash",
            "item_id",
            "item_hash",
            col("position") - col("item_position"),
        )
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            bool_or(size("fillers") == 0).alias("has_verbatim_window"),
            F.min("length").alias("window_tokens"),
            size(
                _collect_distinct_elements(
                    expr("sequence(position, position + length - 1)")
                )
            ).alias("n_tokens"),
            size(_collect_distinct_elements(col("changed_places"))).alias(
                "n_changed_tokens"
            ),
            _collect_distinct_elements(
                arrays_zip("kinds", "originals", "fillers")
            ).alias("slots"),
        )
        .withColumn("slots", F.filter("slots", lambda slot: slot["kinds"] != PRONOUN))
    )
    name_slots = F.filter("slots", lambda slot: slot["kinds"] == NAME)
    has_consistent_slots = size(array_distinct("slots.originals")) == size("slots")
    has_distinct_names = size(array_distinct(name_slots["fillers"])) == size(name_slots)
    is_variant = (
        expr("2 * (n_tokens - n_changed_tokens) > window_tokens")
        & has_consistent_slots
        & has_distinct_names
    )
    n_changed = size(
        F.filter("slots", lambda slot: slot["originals"] != slot["fillers"])
    ).alias("n_changed")
    return (
        passages.where(col("has_verbatim_window") | is_variant)
        .groupBy(col("id").alias("doc_id"), "text_hash", "start", "end")
        .agg(F.min(struct(n_changed, "item_id", "n_tokens")).alias("closest"))
        .select(
            "doc_id",
            "text_hash",
            "closest.item_id",
            "start",
            "end",
            "closest.n_tokens",
            "closest.n_changed",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, sizes: WindowSizes = WindowSizes()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `n_passages` for each input row.

    `item_id`, `n_tokens` and `n_changed` describe the longest passage, with ties broken by earliest start; they are
    null, 0 and 0 for a clean document. Rows with a null or duplicate id are each evaluated on their own text.
    """
    longest = max_by(
        struct("item_id", "n_tokens", "n_changed"),
        struct("n_tokens", -col("start"), "item_id"),
    )
    contaminated = (
        find_benchmark_passages(docs, benchmark, sizes)
        .groupBy(col("doc_id").alias("id"), col("text_hash").alias("hash"))
        .agg(count("*").alias("n_passages"), longest.alias("best"))
    )
    return (
        docs.select("doc_id", text_hash())
        .join(
            broadcast_if_small(materialize(contaminated)),
            expr("doc_id <=> id AND text_hash = hash"),
            "left",
        )
        .selectExpr(
            "doc_id",
            "n_passages IS NOT NULL AS contaminated",
            "zeroifnull(n_passages) AS n_passages",
            "best.item_id",
            "zeroifnull(best.n_tokens) AS n_tokens",
            "zeroifnull(best.n_changed) AS n_changed",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, sizes: WindowSizes = WindowSizes()
) -> DataFrame:
    """Drop the documents that contain a benchmark passage, leaving the remaining rows unchanged."""
    passages = find_benchmark_passages(docs, benchmark, sizes)
    return exclude_documents(
        docs, materialize(passages.select("doc_id", "text_hash").distinct())
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _build_item_windows(benchmark: DataFrame, sizes: WindowSizes) -> DataFrame:
    """Build the benchmark item windows, deduplicated to the first per `template` and slot repetition pattern.

    Anchored windows have too few literal tokens to match without their slot values, so one is kept per set of values.
    """

    def select_windows(
        templates: Templates,
    ) -> Iterator[tuple[Windows, dict[str, np.ndarray]]]:
        positions = templates.places(np.arange(len(templates.kinds)))
        slot_columns = {
            "kinds": templates.kinds,
            "gaps": templates.tokens.gaps(),
            "places": positions,
        }
        for windows in (
            *templates.sliding(sizes.tokens),
            *templates.whole(sizes.tokens),
        ):
            # Unless anchored, a template that is nearly all slots would match every table of figures or list of names.
            yield windows.where(
                templates.slots(windows)[0] < 0.75 * windows.lengths
            ), slot_columns
            yield from (
                (anchored, slot_columns) for anchored in templates.anchored(windows)
            )

    windows = _extract_windows(
        benchmark, "item_id", sizes, select_windows, _ITEM_COLUMNS
    )
    fields = "id AS item_id, text_hash AS item_hash, position AS item_position, kinds, places, fillers AS originals"
    grouped = windows.groupBy(
        "template", "length", "gaps", when(col("anchored"), col("fillers"))
    )
    return grouped.agg(expr(f"min(struct({fields}))").alias("first")).select(
        "template", "length", "first.*"
    )


def _candidate_windows(
    docs: DataFrame, item_windows: DataFrame, sizes: WindowSizes
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from the item templates."""
    n_templates, item_lengths = item_windows.agg(
        count("*"), collect_set("length")
    ).first()
    lengths = sorted(length for length in item_lengths if length >= sizes.min_tokens)
    n_words = min(
        max(_MIN_FILTER_WORDS, 1 << n_templates.bit_length()), _MAX_FILTER_WORDS
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(template, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    words = (
        item_windows.groupBy(col("template").bitwiseAND(n_words - 1))
        .agg(bit_or(expr(bitmask)))
        .toArrow()
    )
    bloom = np.zeros(n_words, np.int64)
    bloom[words[0].to_numpy()] = words[1].to_numpy()

    def select_windows(
        templates: Templates,
    ) -> Iterator[tuple[Windows, dict[str, np.ndarray]]]:
        for views in (
            *map(templates.sliding, lengths),
            templates.whole(sizes.min_tokens),
        ):
            for windows in (
                variant
                for view in views
                for variant in (view, *templates.anchored(view))
            ):
                for shift in _FILTER_SHIFTS:
                    hashes = windows.hashes.view(np.int64)
                    windows = windows.where(
                        np.flatnonzero(
                            bloom[hashes & (n_words - 1)] >> (hashes >> shift & 63) & 1
                        )
                    )
                yield windows, {}

    return _extract_windows(docs, "doc_id", sizes, select_windows)


def _extract_windows(
    df: DataFrame,
    id_column: str,
    sizes: WindowSizes,
    select_windows: Callable[
        [Templates], Iterator[tuple[Windows, dict[str, np.ndarray]]]
    ],
    extra_schema: str = "",
) -> DataFrame:
    """Return one row per window from `select_windows`, converting its per-token arrays to per-slot list columns."""
    lexicon = Lexicon()
    # Split long texts on whitespace into chunks that overlap by enough words to cover one window.
    whitespace = re.compile(r"\s")
    overlap = re.compile(rf"(?:[\W_]*[^\W_]+){{,{_WORDS_PER_TOKEN * sizes.tokens}}}")

    def build_batch(
        keys: pa.RecordBatch, templates: Templates, windows: Windows, token_arrays: dict
    ) -> pa.RecordBatch:
        tokens, (n_slots, slots) = templates.tokens, templates.slots(windows)
        chunk_indices = tokens.text[windows.starts]
        start, end = (
            np.array(tokens.spans(windows)) + templates.stretches.starts[chunk_indices]
        )
        offsets = pa.array(np.r_[0, n_slots.cumsum()], pa.int32())
        token_arrays = {"fillers": tokens.values.view(np.int64), **token_arrays}
        return pa.record_batch(
            {
                **{
                    name: keys[name].take(templates.stretches.owners[chunk_indices])
                    for name in ("id", "text_hash")
                },
                "template": windows.hashes.view(np.int64),
                "position": templates.places(windows.starts),
                "length": windows.lengths,
                "start": start,
                "end": end,
                "anchored": np.full(len(start), windows.anchored),
                **{
                    name: pa.ListArray.from_arrays(offsets, values[slots])
                    for name, values in token_arrays.items()
                },
            }
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = None
        for batch in batches:
            for chunks in batch_text_chunks(
                iter_strings(batch["text"]), whitespace, overlap
            ):
                templates = Templates(chunks, lexicon, templates)
                for windows, token_arrays in select_windows(templates):
                    if len(windows.starts):
                        yield build_batch(batch, templates, windows, token_arrays)

    texts = df.select(
        col(id_column).cast("long").alias("id"), text_hash(), sanitised_text()
    )
    return texts.mapInArrow(scan_partition, _WINDOW_COLUMNS + extra_schema)
