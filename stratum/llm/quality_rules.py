"""Keep or drop documents by their form: two fixed rules, then boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import boosted_trees
from .labels import training_texts
from .statistics import FEATURES, features, text_counts
from .words import slices, text_bytes

LEAST_WORDS = 50
LEAST_SCORE = 0.3

# A text never gains by more symbols or more repetition.
FALLING = ("symbol_share", "exclamation_share", "same_as_previous_share", "repeat_word_share", "duplicate_line_share")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def train(documents: DataFrame, labels: DataFrame, rows: int = 10000) -> boosted_trees.Trees:
    """Fit the trees on at most ``rows`` labelled documents outside the held-out fold."""
    def described(batches):
        for batch in batches:
            for part in slices(batch):
                table = features(text_counts(*text_bytes(part.column("text"))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("labelled_id"), part.column("y"), pa.array(list(table), pa.list_(pa.float64()))],
                    names=["labelled_id", "y", "form"])

    sample = (training_texts(documents, labels, "quality", rows)
              .mapInArrow(described, "labelled_id long, y int, form array<double>").toArrow()
              .sort_by([("labelled_id", "ascending"), ("y", "ascending")]))
    form = sample["form"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return boosted_trees.fit(form, sample["y"].to_numpy(), {FEATURES.index(name): -1 for name in FALLING})


def apply_quality_rules(documents: DataFrame, trees: boosted_trees.Trees) -> DataFrame:
    """Counts, rule results and the verdict for every document.

    ``base_failed`` marks fewer than 50 words, or more than half of the words in
    repeated three-word windows.  ``kept`` is false for those, and otherwise
    true if the trees' score is at least 0.3.  A null text has no words, so it
    fails.  Other columns are ignored; repeated rows give repeated results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trees)

    def judged(batches):
        for batch in batches:
            for part in slices(batch):
                counts = text_counts(*text_bytes(part.column("text")))
                words = counts["n_words"]
                failed = (words < LEAST_WORDS) | (100 * counts["n_repeat_words"] > 50 * words)
                score = shared.value.predict(features(counts))
                columns = [part.column("doc_id"), *(pa.array(counts[name].astype(np.int64)) for name in COUNTS),
                           pa.array(failed), pa.array(~failed & (score >= LEAST_SCORE)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *COUNTS, "base_failed", "kept", "score"])

    schema = f"doc_id long, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judged, schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rules to all documents of a folder of tables."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return apply_quality_rules(documents, train(documents, spark.read.parquet(f"{folder}/labels.parquet")))
