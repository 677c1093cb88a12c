"""Document quality by the vote of the nearest labelled documents.

A text is described by what its writing looks like: runs of letters, capitals, digits,
symbols and line breaks, words that repeat the word before, and lengths of words.  A
singular value decomposition of labelled documents turns these counts into a few latent
dimensions.  Every document is compared with all labelled vectors (exact cosines, in
blocks), and its nearest neighbours vote, each with the weight of its similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read_table
from .tables import documents, held_out, labelled_sample, slices, text_bytes

LABELLED_PER_CLASS = 2000   # the most labelled documents taken of each class; they are broadcast
DIMENSIONS = 48
NEIGHBOURS = 15
TERMS = 2048

_LETTER, _CAPITAL, _DIGIT, _SPACE, _LINE, _WIDE = range(6)


def _classes() -> np.ndarray:
    """Byte -> class: small letter, capital, digit, blank, line break, non-ASCII, or the symbol itself."""
    table = np.zeros(256, np.uint8)
    symbols = [b for b in range(33, 127) if not chr(b).isalnum()]
    for i, b in enumerate(symbols):
        table[b] = 6 + i
    for b in range(256):
        c = chr(b)
        if b >= 128:
            table[b] = _WIDE
        elif c.isdigit():
            table[b] = _DIGIT
        elif c.isupper():
            table[b] = _CAPITAL
        elif c.islower():
            table[b] = _LETTER
        elif c == "\n":
            table[b] = _LINE
        elif b <= 32 or b == 127:
            table[b] = _SPACE
    return table


CLASSES = _classes()


def term_counts(texts: pa.Array) -> np.ndarray:
    """One row of ``TERMS`` counts for every text; an empty text has none."""
    raw, offsets = text_bytes(texts)
    n = len(offsets) - 1
    counts = np.zeros((n, TERMS), np.float32)
    if not len(raw):
        return counts
    # Arrays with an entry per byte have small types, for very long texts.
    row = np.repeat(np.arange(n, dtype=np.int32), np.diff(offsets))
    kind = CLASSES[raw]
    # Runs of one class count once, so that a word is one item however long it is.
    same_text = np.empty(len(raw), bool)
    same_text[0] = False
    same_text[1:] = row[1:] == row[:-1]
    starts = np.flatnonzero(~(same_text & np.r_[False, kind[1:] == kind[:-1]]))
    k, r = kind[starts].astype(np.int64), row[starts].astype(np.int64)
    length = np.minimum(np.diff(np.r_[starts, len(raw)]), 15)
    shape = k * 4 + np.searchsorted([2, 4, 8], length)
    triple = (shape[:-2] * 1000003 + shape[1:-1] * 8191 + k[2:] * 127) % (TERMS - 64) + 64 if len(k) > 2 else np.zeros(0, int)
    inside = r[:-2] == r[2:] if len(k) > 2 else np.zeros(0, bool)
    counts += np.bincount(r[:-2][inside] * TERMS + triple[inside], minlength=n * TERMS).reshape(n, TERMS)
    # Words equal to the one before, or to the one before that.
    blank, place = raw <= 32, np.arange(len(raw), dtype=np.int32)
    opens = ~blank & ~(same_text & np.r_[False, ~blank[:-1]])
    first = np.flatnonzero(opens)
    if len(first):
        inside_word = place - np.maximum.accumulate(np.where(opens, place, np.int32(0)))
        # One mixed number per byte value, so that only the product is as long as the text.
        mixed = np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        value = (mixed ^ (mixed >> np.uint64(29)))[raw]
        value *= inside_word.astype(np.uint64) * np.uint64(2) + np.uint64(1)
        value[blank] = 0
        word, owner = np.add.reduceat(value, first), row[first]
        for back, slot in ((1, 0), (2, 1)):
            if len(word) > back:
                equal = (word[back:] == word[:-back]) & (owner[back:] == owner[:-back])
                counts[:, slot] = 3 * np.bincount(owner[back:][equal], minlength=n)
                counts[:, slot + 2] = np.bincount(owner[back:][~equal], minlength=n)
    return counts


@dataclass(frozen=True)
class Votes:
    """Labelled latent vectors and what turns counts into such vectors."""

    weights: np.ndarray      # inverse document frequency of each term
    projection: np.ndarray   # terms x dimensions
    vectors: np.ndarray      # unit vectors of the labelled documents
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        x = _damped(counts) * self.weights @ self.projection
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among the nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.latent(counts) @ self.vectors.T
        k = min(NEIGHBOURS, cosine.shape[1])
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 8
        total = weight.sum(1)
        share = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-12)
        return np.where(total > 1e-12, np.clip(share, 0, 1), self.labels.mean())


def _damped(counts: np.ndarray) -> np.ndarray:
    """Square roots of shares, so that long texts and frequent items don't rule."""
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _count_batches(batches):
    for batch in slices(batches, 1 << 20):
        counts = term_counts(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array([c.tobytes() for c in counts], pa.binary())],
            names=["doc_id", "label", "counts"])


def fit_votes(sample: DataFrame) -> Votes:
    """Fit the latent space on a bounded sample of ``doc_id, text, label`` (0 or 1)."""
    rows = sorted(sample.mapInArrow(_count_batches, "doc_id long, label int, counts binary").collect())
    counts = np.array([np.frombuffer(r[2], np.float32) for r in rows]).reshape(len(rows), TERMS)
    labels = np.array([r[1] for r in rows], float)
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 0.2
    x = (_damped(counts) * weights).astype(np.float64)
    values, basis = np.linalg.eigh(x.T @ x)
    projection = np.ascontiguousarray(basis[:, ::-1][:, :DIMENSIONS], np.float32)
    empty = Votes(weights.astype(np.float32), projection, np.zeros((0, DIMENSIONS), np.float32), labels)
    return Votes(empty.weights, projection, empty.latent(counts).astype(np.float32), labels)


def score_quality(docs: DataFrame, votes: Votes) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document by its whole text.

    Null and empty texts have no features and get the share of label 1 among the labelled
    documents; repeated rows are scored each.  Without labelled documents all score 0.5.
    """
    shared = docs.sparkSession.sparkContext.broadcast(votes)

    def run(batches):
        for batch in slices(batches, 1 << 20):
            scores = shared.value.score(term_counts(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], names=["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def fit_on_labels(spark: SparkSession, data_dir: str) -> Votes:
    labels = read_table(spark, data_dir, "labels")
    return fit_votes(labelled_sample(documents(spark, data_dir), labels, "quality", LABELLED_PER_CLASS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document, and would it be kept?  From a score of 0.3 it is."""
    scored = score_quality(documents(spark, data_dir), fit_on_labels(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that their labelled neighbours don't reject, unchanged."""
    shared = spark.sparkContext.broadcast(fit_on_labels(spark, data_dir))

    def run(batches):
        for batch in slices(batches, 1 << 20):
            yield batch.filter(pa.array(shared.value.score(term_counts(batch["text"])) >= 0.3))
    return docs.mapInArrow(run, docs.schema)
