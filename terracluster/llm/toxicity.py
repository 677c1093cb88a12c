"""Toxicity of documents by gradient-boosted trees over a few dense features.

The features are densities of abusive words, how close they stand to an address in the
second person, and rates of capitals, punctuation and obfuscated words.  Abusive words are
a short list of common insults and a lexicon learned from labelled documents: words, and
word beginnings, that toxic documents hold far more often than others.  Isotonic regression
turns the trees' margins into calibrated scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read_table
from .tables import documents, held_out, labelled_sample, slices, stored, text_bytes

LABELLED_PER_CLASS = 4000   # the most labelled documents taken of each class
LEXICON_SIZE = 2000

# Common insults in English, French, German and Spanish.
INSULTS = """idiot idiots moron morons stupid scum loser losers pathetic worthless trash disgusting clown dumb
imbecile connard connasse abruti salaud crétin ordure débile arschloch dummkopf trottel abschaum vollidiot
wertlos drecksau idiota imbécil estúpido estúpida gilipollas basura escoria cabrón""".split()
# Words that address the reader.
ADDRESS = set("you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
              "sie ihnen usted ustedes tú ti tus vosotros".split())
OBFUSCATED = re.compile(r"[^\W\d_][*@$#!0134]+[^\W\d_]")

FEATURES = ["insults", "insults_any", "learned", "learned_any", "near_address", "capitals", "punctuation", "obfuscated"]
_SEPARATORS = {c: " " for c in map(chr, range(128)) if not c.isalpha()}
_WORDS_ONLY = str.maketrans(_SEPARATORS)


def _plain(text: str) -> str:
    """Lower-case words, one blank before each and one after the last."""
    return f" {' '.join(text.lower().translate(_WORDS_ONLY).split())} "


def _terms(plain: str) -> set[str]:
    """The words of a text (with the blank at either end) and their first four to eight letters."""
    words = set(plain.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in (4, 5, 6, 7, 8) if len(w) > n}


def _count_terms(batches):
    """Per partition: in how many toxic and how many other documents each term stands.

    No term is left out here: one that is rare or one-sided in a partition need not be so in all.
    """
    toxic, other = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            (toxic if label else other).update(_terms(_plain(text or "")))
    terms = list(toxic | other)
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), pa.array([toxic[t] for t in terms], pa.int64()),
         pa.array([other[t] for t in terms], pa.int64())], names=["term", "toxic", "other"])


def learn_lexicon(sample: DataFrame) -> list[str]:
    """At most ``LEXICON_SIZE`` terms that mark toxic documents, from ``text, label`` rows.

    A term counts if chance alone would hardly put it into so many toxic documents and so
    few others, given how many of the documents are toxic.
    """
    share = min(max(sample.agg(F.avg("label")).first()[0] or 0.0, 0.001), 0.999)
    counts = (sample.select("text", "label").mapInArrow(_count_terms, "term string, toxic long, other long")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    telling = counts.filter((F.col("toxic") * -math.log(share) >= 10) & (F.col("toxic") >= 8 * F.col("other")))
    return [r.term for r in telling.orderBy(F.desc(F.col("toxic") - 12 * F.col("other")), "term").limit(LEXICON_SIZE).collect()]


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term in terms:
        found.add_word(term, len(term))
    if terms:
        found.make_automaton()
    return found


def _hits(found: ahocorasick.Automaton, plain: str) -> set[int]:
    """Where the words begin that hold a term of the automaton."""
    return {end - length + 1 for end, length in found.iter(plain)} if len(found) else set()


def toxicity_features(docs: DataFrame, lexicon: list[str]) -> DataFrame:
    """``doc_id`` and the eight ``FEATURES`` of every document's whole text (null: empty)."""

    def run(batches):
        insults, learned = _automaton([f" {w} " for w in INSULTS]), _automaton(lexicon)
        upper, letter, mark = (np.array([test(chr(b)) for b in range(256)]) for test in (
            lambda c: "A" <= c <= "Z", lambda c: c.isalpha() or ord(c) > 127, lambda c: 32 < ord(c) < 127 and not c.isalnum()))
        for batch in slices(batches, 2 << 20):
            raw, offsets = text_bytes(batch["text"])
            sums = lambda table: np.diff(np.r_[0, np.cumsum(table[raw])][offsets])
            letters = np.maximum(sums(letter), 1)
            rows = []
            for text in batch["text"].to_pylist():
                plain = _plain(text or "")
                words = max(1, plain.count(" ") - 1)
                base, more = _hits(insults, plain), _hits(learned, plain)
                near = sum(not ADDRESS.isdisjoint(plain[max(0, at - 40):at + 50].split()) for at in base | more)
                rows.append((100 * len(base) / words, min(len(base), 5), 100 * len(more) / words, min(len(more), 5),
                             100 * near / words, 100 * len(OBFUSCATED.findall(text or "")) / words))
            a, b, c, d, e, f = np.array(rows, float).reshape(-1, 6).T
            columns = [a, b, c, d, e, sums(upper) / letters, sums(mark) / np.maximum(np.diff(offsets), 1), f]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(x, pa.float64()) for x in columns)],
                                             names=["doc_id", *FEATURES])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES))


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every document.

    Learns from at most ``LABELLED_PER_CLASS`` labelled documents of each class: one half
    gives the lexicon, of the other half two thirds fit the trees and one third calibrates
    them.  Null and empty texts are scored by their all-zero features.  If a class has no
    labelled documents, all scores are the share of toxic ones among the labelled, 0 if none.
    """
    sample = stored(labelled_sample(docs, labels, label, LABELLED_PER_CLASS), "toxicity-sample")
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(6))
    lexicon = learn_lexicon(sample.filter(part < 3))
    known = toxicity_features(sample, lexicon).join(sample.select("doc_id", "label"), "doc_id").withColumn("part", part)
    known = stored(known, "toxicity-known")
    trained, calibrated = known.filter("part in (3, 4)"), known.filter("part = 5")
    classes = {(r[0], r[1]) for r in known.select(F.expr("part = 5"), "label").filter("part >= 3").distinct().collect()}
    if len(classes) < 4:
        share = known.agg(F.avg("label")).first()[0] or 0.0
        return docs.select("doc_id", F.lit(float(share)).alias("score"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = Pipeline(stages=[assemble, GBTClassifier(maxIter=12, maxDepth=3, seed=7, stepSize=0.3)]).fit(trained)
    margin = vector_to_array("rawPrediction")[1]
    fitted = lambda rows: trees.transform(rows).withColumn("margin", margin)
    curve = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(fitted(calibrated))
    # A hundredth of the margin's own curve keeps the order of documents that share a step.
    own = F.lit(1.0) / (1 + F.exp(-2 * F.col("margin")))
    return (curve.transform(fitted(toxicity_features(docs, lexicon)))
            .select("doc_id", (0.99 * F.col("score") + 0.01 * own).alias("score")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each document toxic?"""
    scored = score_toxicity(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
