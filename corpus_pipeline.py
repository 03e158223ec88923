"""Build packed training sequences from raw documents in five stages.

Each stage takes the session, the previous stage's output, and the data directory containing its
reference tables. All but the last preserve their input columns. See each stage's operator in
``tastemill.llm`` for how it handles null, empty, long and duplicate rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tastemill.llm import decontamination, queries, secret_scan, simhash, toxicity
from tastemill.runtime import build_session, scratch_space
from tastemill.sources.outputs import Output


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, queries.load_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.load_benchmark_items(spark, sf_dir)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, keeping all rows. Null texts and texts without secrets are unchanged."""
    return secret_scan.redact(docs, secret_scan.find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return their chunks with token ids.

    A null or empty text produces a single token id.
    """
    return queries.explode_chunks_with_checksums(queries.build_training_sequences(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet in the shared directory."""
    return run_pipeline(Output.fresh(spark, "corpus"), sf_dir)


def run_pipeline(output: Output, sf_dir: str) -> DataFrame:
    """Run all stages, writing one table per stage and a row count report to ``output``."""
    docs = queries.read_table(output.spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        with scratch_space(output.spark):
            docs = output.table(name, stage(output.spark, docs, sf_dir))
        row_counts[name] = docs.count()
    output.report(**row_counts)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="a new or empty folder")
    arguments = parser.parse_args()
    run_pipeline(Output(build_session("corpus"), arguments.output), arguments.data)
