"""Filter documents by key, broadcasting small key sets to avoid shuffling the text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.llm.scanning import temp_column_name, text_hash
from milepost.plans.joins import broadcast_if_small


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Drop rows whose (`doc_id`, `text_hash`) is in `doc_keys`, which should be cheap to evaluate twice."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def only(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Keep only rows whose (`doc_id`, `text_hash`) is in `doc_keys`."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    id_col = temp_column_name()
    hash_col = temp_column_name()
    join_keys = broadcast_if_small(
        doc_keys.select("doc_id", "text_hash").toDF(id_col, hash_col)
    )
    return docs.join(
        join_keys,
        col("doc_id").eqNullSafe(col(id_col)) & (text_hash() == col(hash_col)),
        how,
    )
