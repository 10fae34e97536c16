"""Curate raw documents into packed training sequences: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage is checkpointed as Parquet in the shared `spark.checkpoint.dir` directory and read back by the next, so
losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from milepost.llm import queries
from milepost.llm.packing import assemble_sequences
from milepost.session import build_session
from milepost.sources.workspace import work_folder

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("near_duplicates", queries.drop_near_duplicates),
    ("decontamination", queries.drop_contaminated),
    ("secrets", queries.redact_secrets),
    ("packing", queries.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the packed chunks with their token IDs."""
    work_dir = work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Curate a corpus and write it as packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(
        run(build_session("milepost-corpus"), args.data_dir)
    ).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
