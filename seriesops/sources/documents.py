"""Question, knowledge-base and evaluation tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesops.sources.bars import read_declared

QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("question", T.StringType()),
    ]
)

KB_DOCS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

GOLDEN_SCHEMA = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("question", T.StringType()),
        T.StructField("expected_keywords", T.ArrayType(T.StringType())),
    ]
)


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Questions, one row per question_id (re-delivered rows are copies)."""
    return read_declared(spark, path, QUESTIONS_SCHEMA, "questions").dropDuplicates(["question_id"])


def read_kb_docs(spark: SparkSession, path: str) -> DataFrame:
    """Knowledge-base documents, one row per doc_id (re-delivered rows are copies)."""
    return read_declared(spark, path, KB_DOCS_SCHEMA, "kb_docs").dropDuplicates(["doc_id"])


def read_golden_table(spark: SparkSession, path: str) -> DataFrame:
    """Evaluation items from Parquet, checked against the declared schema."""
    return read_declared(spark, path, GOLDEN_SCHEMA, "golden_items")


def read_golden_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Evaluation items from JSON lines; a line that does not fit the schema fails the read."""
    return spark.read.schema(GOLDEN_SCHEMA).option("mode", "FAILFAST").json(path)


def with_keyword_count(items: DataFrame) -> DataFrame:
    return items.withColumn("n_keywords", F.coalesce(F.size("expected_keywords"), F.lit(0)).cast("int"))
