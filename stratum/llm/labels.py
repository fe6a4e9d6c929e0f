"""Labelled training rows: which documents may be learnt from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept for evaluation: one fold in five by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % FOLDS == 0


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Text and label (``y``, 0 or 1) of at most ``rows`` labelled documents that are not held out.

    The documents with the smallest hashes of their ids are taken, so reruns
    learn from the same rows.  Rows with a null id or label take no part.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("y"))
              .where(F.col("y").isin(0, 1) & ~held_out("labelled_id"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "y").limit(rows))
    texts = documents.select(F.col("doc_id").alias("labelled_id"), "text")
    return texts.join(F.broadcast(chosen), "labelled_id").select("labelled_id", "text", "y")
