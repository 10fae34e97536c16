"""Predefined corpus queries and curation stages over a data directory.

The input tables are `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `toxic`), `benchmark` (`item_id`,
`text`) and `embeddings` (`vec_id`, `embedding`). Tokenizer files are loaded from `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from milepost.llm import decontamination, language, secret_scans, simhash, toxicity
from milepost.llm.embedding_dedup import group_near_embeddings
from milepost.llm.licenses import scan_licenses
from milepost.llm.packing import Capacity, pack_documents
from milepost.llm.sharding import write_shards
from milepost.llm.token_counts import count_tokens
from milepost.llm.tokenizing import Encoder, tokenizer_path
from milepost.llm.training import is_held_out
from milepost.sources.workspace import work_folder

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_CAPACITY = Capacity(tokens=2048)
TOKEN_LIMIT = 1024
NEAR_DUPLICATES = simhash.SimHash(shingle_words=4, max_distance=4)
MIN_COSINE = 0.95
SHARDS = 24

# Phrases that the licence report counts separately, in addition to the full scan results.
BASE_PHRASES = ("mit license", "apache license", "general public license")

# Reference SQL for the `license_report` columns that depend only on `BASE_PHRASES`.
BASE_LICENSES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), notices AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER in_order = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER in_order = 'public' AND lead(word, 2) OVER in_order = 'license'
            THEN 'gpl' END AS family
    FROM numbered WINDOW in_order AS (PARTITION BY doc_id ORDER BY place) QUALIFY family IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT family, ',' ORDER BY family), '') AS base_labels
FROM split LEFT JOIN notices USING (doc_id) GROUP BY doc_id, len(words)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_sequences(
        spark, _read_table(spark, data_dir, "documents"), data_dir
    ).drop("token_ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. Held-out documents are excluded from training."""
    docs = _read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(~is_held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte and token counts of each document."""
    counts = count_tokens(
        _read_table(spark, data_dir, "documents"),
        Encoder(tokenizer_path(COUNTING_TOKENIZER)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the resulting terms."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        _format_names(base_notices["family"]).alias("base_labels"),
        _format_names(concat(base_notices["family"], "families")).alias("labels"),
        col("confidence").alias("score"),
        "license",
        "terms",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending spans. Held-out labels are excluded from training."""
    return toxicity.score_toxicity(
        _read_table(spark, data_dir, "documents"),
        _train_toxicity_model(spark, data_dir),
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("offending_sentences"), "start", "end").alias(
            "offending_sentences"
        ),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document. The counts and digest cover rule matches; `spans` also includes model detections.

    Each span covers the full match, so an assignment's span includes its keyword.
    """
    docs = _read_table(spark, data_dir, "documents")
    kinds = lit([*secret_scans.RULES, secret_scans.LEARNED])

    def to_match_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        end = secret["end"]
        return struct(
            start.alias("start"),
            array_position(kinds, kind),
            end.alias("end"),
            kind.alias("kind"),
        )

    matches = sort_array(transform("secrets", to_match_span))
    rule_matches = F.filter(
        matches, lambda match: match["kind"] != secret_scans.LEARNED
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scans.find_secrets(docs, _train_secret_model(docs)).select(
        "doc_id",
        *map(count_secrets, secret_scans.RULES),
        sha2(_format_spans(rule_matches, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(matches, "kind", "start", "end").alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, units and names."""
    return decontamination.flag_contaminated(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.group_near_duplicates(
        _read_table(spark, data_dir, "documents"), NEAR_DUPLICATES
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts and return a manifest of the written rows."""
    written = write_shards(
        _read_table(spark, data_dir, "documents"), work_folder(spark, "shards"), SHARDS
    )
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return written.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group, with the measured recall of the search."""
    groups = group_near_embeddings(
        _read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )
    return groups.rows.withColumn("measured_recall", lit(groups.recall))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by the `toxicity_scores` model. Null texts, empty texts and duplicates are kept."""
    return toxicity.drop_toxic(docs, _train_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(docs, NEAR_DUPLICATES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts, empty texts and duplicates are kept."""
    return decontamination.drop_contaminated(
        docs, _read_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask the secrets in all documents. Null and empty texts are unchanged."""
    return secret_scans.redact_secrets(docs, _train_secret_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. A null or empty text produces only the EOS token."""
    return pack_documents(
        docs, Encoder(tokenizer_path(PACKING_TOKENIZER)), SEQUENCE_CAPACITY
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = _read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.train_toxicity_model(
        _read_table(spark, data_dir, "documents"), labels
    )


def _train_secret_model(docs: DataFrame) -> secret_scans.SecretModel:
    return secret_scans.train_secret_model(secret_scans.label_findings(docs))


def _format_names(names: Column) -> Column:
    return array_join(array_sort(array_distinct(names)), ",")


def _format_spans(spans: Column, *fields: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        ),
        ",",
    )
