"""A saved retrieval index that follows its documents.

Only term counts are stored, each under the revision of its document that it was taken from. A refresh counts the terms of new
and changed documents, adds them, and replaces the short list that says which revision of each document is current. Weights
depend on all documents, so they are formed from the current counts when the index is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.operators import retrieval
from seriesops.sources import versioned

DOCUMENTS, COUNTS = "index_documents", "index_term_counts"


def refresh_index(docs: DataFrame, root: str) -> versioned.Version:
    """Bring the index under ``root`` to the state of ``docs`` (doc_id, title, content; each id once) and return its version.

    Documents that ``docs`` lacks are withdrawn. Without any change nothing is written.
    """
    spark = docs.sparkSession
    base = versioned.version(spark, root)
    text = docs.select("doc_id", retrieval.document_text(F.col("title"), F.col("content")).alias("text")).withColumn("digest", F.sha2("text", 256))
    if DOCUMENTS in base.tables:
        known = versioned.read_version(spark, root, base, DOCUMENTS)
    else:
        known = spark.createDataFrame([], "doc_id string, digest string, revision int")
    known = known.select(F.col("doc_id"), F.col("digest").alias("old_digest"), "revision")
    both = text.join(known, "doc_id", "full_outer")
    changed = ~F.col("digest").eqNullSafe(F.col("old_digest"))
    if DOCUMENTS in base.tables and both.where(changed).isEmpty():
        return base
    new = both.where(changed & F.col("digest").isNotNull())
    revision = F.lit(base.number + 1)
    current = both.where("digest is not null").select("doc_id", "digest", F.when(changed, revision).otherwise(F.col("revision")).alias("revision"))
    counts = retrieval.term_counts(new, "doc_id", F.col("text")).withColumn("revision", revision)
    return versioned.commit(spark, root, replace={DOCUMENTS: current}, append={COUNTS: counts}, base=base)


def read_index(spark: SparkSession, root: str, number: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``(postings, vocabulary)`` as ``retrieval.tfidf_index`` gives them for the documents of a version, the current one if not given."""
    at = versioned.version(spark, root, number)
    current = versioned.read_version(spark, root, at, DOCUMENTS)
    counts = versioned.read_version(spark, root, at, COUNTS).join(current.select("doc_id", "revision"), ["doc_id", "revision"], "left_semi")
    return retrieval.weigh_terms(counts.drop("revision"), current.agg(F.count("*").alias("n")).scalar())
