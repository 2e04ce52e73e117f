"""Prepare a corpus for language-model training: drop toxic documents, repeated lines, near copies and benchmark
leaks, then encode what is left into tokens.

Every stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return the columns of the
documents table, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesops.llm import bpe, decontaminate, lines, simhash, toxicity
from seriesops.plans.tables import table
from seriesops.session import run_dir

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("line_dedup", lines.drop_repeated_lines),
    ("near_dedup", simhash.keep_one_of_each_group),
    ("decontamination", decontaminate.drop_leaks),
    ("tokens", bpe.encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents that pass every stage.

    Each stage's documents are written to the shared folder and read back, so that a lost executor costs one stage
    at most and each stage is planned on what is really left.
    """
    docs, folder = table(spark, data_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, data_dir)
