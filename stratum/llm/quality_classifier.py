"""Document quality by a factorisation machine over words and the form of the text.

Every text becomes a sparse vector of hashed words (relative frequencies) and a
dense vector of form statistics and length.  The machine adds up single weights
and the products of all pairs of features, each pair weighted by the inner
product of two short vectors.  The sum over all pairs is half the difference
between the squared sum and the sum of squares, so scoring a text takes time
linear in its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labels import held_out, training_texts
from .statistics import FEATURES, features, text_counts
from .words import group_bounds, slices, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 14
THRESHOLD = 0.3


@dataclass
class Machine:
    """Weights: one per feature, and a short vector per feature for the pairs."""

    bias: float
    word_weights: np.ndarray
    word_vectors: np.ndarray
    form_weights: np.ndarray
    form_vectors: np.ndarray
    form_mean: np.ndarray
    form_scale: np.ndarray


def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts with their frequencies, the bounds between texts, and form statistics."""
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets)
    buckets = span_hashes(data, starts, ends, lower=True) >> np.uint64(64 - 14)
    packed = np.sort((owner.astype(np.uint64) << np.uint64(14)) | buckets)
    bounds = group_bounds(packed)
    packed, counts = packed[bounds[:-1]], np.diff(bounds)
    owner = (packed >> np.uint64(14)).astype(np.int64)
    words = np.bincount(owner, counts, len(texts))
    return ((packed & np.uint64(BUCKETS - 1)).astype(np.int64), counts / words[owner],
            np.searchsorted(owner, np.arange(len(texts) + 1)), features(text_counts(data, offsets)))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows between bounds; 0 where nothing lies between."""
    return np.diff(np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0)])[bounds], axis=0)


def forward(machine: Machine, buckets: np.ndarray, values: np.ndarray, bounds: np.ndarray,
            form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raw scores, and the summed vectors that the gradients need."""
    vectors = machine.word_vectors[buckets] * values[:, None]
    total = row_sums(vectors, bounds) + form @ machine.form_vectors
    squares = row_sums(vectors ** 2, bounds) + form ** 2 @ machine.form_vectors ** 2
    single = row_sums(machine.word_weights[buckets] * values, bounds) + form @ machine.form_weights
    return machine.bias + single + 0.5 * (total ** 2 - squares).sum(axis=1), total


def standardise(machine: Machine, form: np.ndarray) -> np.ndarray:
    return np.clip((form - machine.form_mean) / machine.form_scale, -4, 4)


def score(machine: Machine, texts: pa.Array) -> np.ndarray:
    """The likelihood, from 0 to 1, that each text is of good quality."""
    buckets, values, bounds, form = encode(texts)
    raw, _ = forward(machine, buckets, values, bounds, standardise(machine, form))
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(texts: pa.Array, y: np.ndarray, rank: int = 4, epochs: int = 12, batch: int = 256,
        rate: float = 0.02, decay: float = 1e-4, seed: int = 17) -> Machine:
    """Train on labelled texts with Adam.  Without any text, or with one label only, the machine
    answers with the smoothed share of label 1."""
    rng = np.random.default_rng(seed)
    share = (y.sum() + 1) / (len(y) + 2)
    size = len(FEATURES)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(BUCKETS), np.zeros((BUCKETS, rank)), np.zeros(size),
                      np.zeros((size, rank)), np.zeros(size), np.ones(size))
    if len(np.unique(y)) < 2:
        return machine
    parts = [encode(texts.slice(i, batch)) for i in range(0, len(texts), batch)]
    labels = [y[i:i + batch] for i in range(0, len(texts), batch)]
    form = np.concatenate([part[3] for part in parts])
    machine.form_mean, machine.form_scale = form.mean(axis=0), form.std(axis=0) + 1e-6
    machine.word_vectors = rng.normal(0, 0.05, (BUCKETS, rank))
    machine.form_vectors = rng.normal(0, 0.05, (size, rank))
    names = ("word_weights", "word_vectors", "form_weights", "form_vectors")
    moments = {name: [np.zeros_like(getattr(machine, name)) for _ in range(2)] for name in names}
    step = 0
    for _ in range(epochs):
        for k in rng.permutation(len(parts)):
            buckets, values, bounds, raw_form = parts[k]
            dense = standardise(machine, raw_form)
            raw, total = forward(machine, buckets, values, bounds, dense)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[k]) / len(raw)
            owner = np.repeat(np.arange(len(raw)), np.diff(bounds))
            by_word = error[owner] * values
            pairs = by_word[:, None] * (total[owner] - machine.word_vectors[buckets] * values[:, None])
            gradients = {
                "word_weights": np.bincount(buckets, by_word, BUCKETS),
                "word_vectors": np.column_stack([np.bincount(buckets, column, BUCKETS) for column in pairs.T]),
                "form_weights": dense.T @ error,
                "form_vectors": dense.T @ (error[:, None] * total)
                - (dense ** 2).T @ error[:, None] * machine.form_vectors}
            machine.bias -= rate * error.sum()
            step += 1
            for name in names:
                weights, (first, second) = getattr(machine, name), moments[name]
                gradient = gradients[name] + decay * weights
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient ** 2 - second)
                weights -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return machine


def train(documents: DataFrame, labels: DataFrame, rows: int = 6000) -> Machine:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""
    sample = training_texts(documents, labels, "quality", rows).toArrow().sort_by(
        [("labelled_id", "ascending"), ("y", "ascending")])
    return fit(sample["text"].combine_chunks(), sample["y"].to_numpy())


def quality_scores(documents: DataFrame, machine: Machine) -> DataFrame:
    """doc_id and score (0 to 1, higher for better text) of every document.

    The whole text counts.  A null or empty text has no words and all form
    statistics 0, and gets the score that follows from them.  Other columns,
    whatever their names, are ignored; repeated rows give repeated results.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def scored(batches):
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score(shared.value, part.column("text")))],
                                                 names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")


def keep_good_documents(documents: DataFrame, machine: Machine) -> DataFrame:
    """The rows whose text scores at least 0.3, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    def kept(batches):
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(score(shared.value, part.column("text")) >= THRESHOLD))

    return documents.mapInArrow(kept, documents.schema)


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train, then score every document and predict label 1 from a score of 0.3."""
    scores = quality_scores(documents, train(documents, labels))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder of tables for quality."""
    return classify_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                            spark.read.parquet(f"{folder}/labels.parquet"))
