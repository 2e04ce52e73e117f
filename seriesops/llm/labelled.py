"""Labelled rows for the text classifiers: what they may learn from, and what is held out to test them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
#: Labelled documents that a classifier is fitted on at most, chosen by a hash of their id.
SAMPLE = 20_000


def held_out(id_col: str | Column) -> Column:
    """Whether a document belongs to the fold that no classifier learns from."""
    own = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.pmod(F.crc32(own.cast("string").cast("binary")), F.lit(FOLDS)) == 0, F.lit(False))


def training_texts(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", most: int = SAMPLE) -> DataFrame:
    """``text`` and ``label`` of labelled documents outside the held-out fold, ``most`` labels at most.

    The chosen labels are few by definition, so they are sent to the documents and no text is shuffled.
    """
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label"))
    known = known.where(F.col("label").isNotNull() & F.col("label_id").isNotNull() & ~held_out("label_id"))
    chosen = known.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(most)
    texts = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("own_id") == F.col("label_id")).select("text", "label")
