"""How text filters interact: what each one removes, in every order in which they can run.

1. Words become numbers.  Every shard of documents is turned into a sparse document-term
   matrix in CSR form over the shard's own words.  The word lists of all shards meet in the
   buckets of a dictionary, which number each distinct word once, and each shard's columns are
   renumbered.  Only a shard's word list travels to the dictionary, not every word of its texts.
2. A row's sum is the document's word count and its number of entries the count of distinct
   words: they decide two of the filters.  Letters, symbols and a digest of the text decide
   the others.
3. Documents are counted by the set of filters they fail.  All orders follow from these few
   counts, however many documents there are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from itertools import permutations
from math import factorial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read_table
from .tables import documents, slices, stored

FILTERS = "ABCDE"  # few words, few distinct words, many capitals, symbols, copy of an earlier text
MIN_WORDS = 50
MIN_DISTINCT_SHARE = 65   # percent of the words
MAX_CAPITALS_SHARE = 5    # percent of the characters
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
SHARD_BYTES = 4 << 20
BUCKET_BYTES = 32 << 20  # text whose words meet in one bucket of the dictionary

_MATRIX = ("row_ends binary, columns binary, counts binary, "
           "documents array<struct<doc_id: long, part: string, digest: binary, capitals: boolean, symbols: boolean>>")
_DOCUMENTS = pa.list_(pa.struct([("doc_id", pa.int64()), ("part", pa.string()), ("digest", pa.binary()),
                                 ("capitals", pa.bool_()), ("symbols", pa.bool_())]))
_WORDS = pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())]))


def _shard(rows, buckets: int) -> tuple:
    """The CSR matrix of some documents, over the list of their own words, dealt to buckets."""
    words: dict[bytes, int] = {}
    ends, columns, counts, about = [0], [], [], []
    for doc_id, part, text in rows:
        text = text or ""
        raw = text.encode()
        # bytes.split parts at ASCII white space only, which is what parts words here.
        row = Counter(raw.split())
        columns += [words.setdefault(w, len(words)) for w in row]
        counts += row.values()
        ends.append(len(columns))
        about.append({"doc_id": doc_id, "part": part, "digest": hashlib.blake2b(raw, digest_size=16).digest(),
                      "capitals": 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MAX_CAPITALS_SHARE * len(text),
                      "symbols": len(raw.translate(None, SYMBOLS)) < len(raw)})
    names = list(words)
    bucket = np.array([crc32(w) % buckets for w in names], np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(names), np.int32)
    place[order] = np.arange(len(names))  # columns follow the buckets, so that numbers come back in order
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    # Words hold no white space, so a line break parts them.
    parts = [{"bucket": int(bucket[o[0]]), "words": b"\n".join(names[i] for i in o)} for o in np.split(order, starts[1:]) if len(o)]
    return (parts, np.array(ends[1:], np.int64).tobytes(), place[np.array(columns, np.int64)].tobytes(),
            np.array(counts, np.int32).tobytes(), about)


def _build_shards(buckets: int):
    def run(batches):
        for batch in slices(batches, SHARD_BYTES):
            shard = _shard(zip(*(batch[c].to_pylist() for c in ("doc_id", "part", "text"))), buckets)
            kinds = (_WORDS, pa.binary(), pa.binary(), pa.binary(), _DOCUMENTS)
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(shard, kinds)],
                                             names=["words", "row_ends", "columns", "counts", "documents"])
    return run


def _numbers(table: pa.Table):
    """For each shard of one bucket, in order: its words' numbers and how many were known before."""
    numbers: dict[bytes, int] = {}
    for shard, words in sorted(zip(table["shard"].to_pylist(), table["words"].to_pylist())):
        known, words = len(numbers), words.split(b"\n")
        yield shard, words, [numbers.setdefault(w, len(numbers)) for w in words], known


def _number_words(table: pa.Table) -> pa.Table:
    rows = [(shard, np.array(found, np.int32).tobytes(), max(known, max(found) + 1)) for shard, _, found, known in _numbers(table)]
    shards, codes, sizes = zip(*rows)
    return pa.table([pa.array(shards, pa.int64()), table["bucket"], pa.array(codes, pa.binary()), pa.array(sizes, pa.int64())],
                    names=["shard", "bucket", "codes", "size"])


def _spell_words(table: pa.Table) -> pa.Table:
    fresh = [(w.decode(), n) for _, words, found, known in _numbers(table) for w, n in zip(words, found) if n >= known]
    words, numbers = zip(*fresh)
    return pa.table([pa.array([table["bucket"][0].as_py()] * len(words), pa.int32()), pa.array(words), pa.array(numbers, pa.int64())],
                    names=["bucket", "word", "number"])


def _renumber(batches):
    for batch in batches:
        for shard in batch.to_pylist():
            parts = sorted(shard["codes"] or [], key=lambda p: p["bucket"])
            numbers = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(p["codes"], np.int32) + p["before"] for p in parts)])
            columns = numbers[np.frombuffer(shard["columns"], np.int32)].tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(pa.array([x], pa.binary()) for x in (shard["row_ends"], columns, shard["counts"])),
                 pa.array([shard["documents"]], _DOCUMENTS)], names=["row_ends", "columns", "counts", "documents"])


def term_matrix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The document-term matrix of ``docs`` (``doc_id, part, text``) and its dictionary.

    The matrix has one row per shard: ``row_ends`` (int64), ``columns`` (int64 numbers of the
    dictionary) and ``counts`` (int32) as packed arrays, and ``documents`` in row order.  The
    dictionary has one row per distinct word: ``word, number``, numbers from 0 without gaps.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    shards = stored(docs.select("doc_id", "part", "text").mapInArrow(
        _build_shards(buckets), f"words array<struct<bucket: int, words: binary>>, {_MATRIX}")
                    .withColumn("shard", F.monotonically_increasing_id()), "term-shards")
    dealt = shards.select("shard", F.inline("words")).groupBy("bucket")
    coded = stored(dealt.applyInArrow(_number_words, "shard long, bucket int, codes binary, size long"), "word-numbers")
    before, ends = 0, []
    for row in coded.groupBy("bucket").agg(F.max("size").alias("size")).orderBy("bucket").collect():  # one row per bucket
        ends.append((row["bucket"], before))
        before += row["size"]
    offsets = F.broadcast(spark.createDataFrame(ends, "bucket int, before long"))
    codes = coded.join(offsets, "bucket").groupBy("shard").agg(F.collect_list(F.struct("bucket", "codes", "before")).alias("codes"))
    matrix = shards.drop("words").join(codes, "shard", "left").mapInArrow(_renumber, _MATRIX)
    dictionary = (dealt.applyInArrow(_spell_words, "bucket int, word string, number long").join(offsets, "bucket")
                  .select("word", (F.col("number") + F.col("before")).alias("number")))
    return matrix, dictionary


def _judge(batches):
    """Failed filters of every document, as bits, but for copies of earlier texts."""
    for batch in batches:
        for shard in batch.to_pylist():
            ends = np.frombuffer(shard["row_ends"], np.int64)
            distinct = np.diff(ends, prepend=0)
            totals = np.r_[0, np.cumsum(np.frombuffer(shard["counts"], np.int32), dtype=np.int64)]
            words = np.diff(totals[ends], prepend=0)
            rows = shard["documents"]
            flags = [words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_SHARE * words,
                     np.array([d["capitals"] for d in rows], bool), np.array([d["symbols"] for d in rows], bool)]
            failed = sum(f.astype(np.int32) << i for i, f in enumerate(flags))
            yield pa.RecordBatch.from_arrays(
                [pa.array([d["doc_id"] for d in rows], pa.int64()), pa.array([d["part"] for d in rows], pa.string()),
                 pa.array([d["digest"] for d in rows], pa.binary()), pa.array(failed, pa.int32())],
                names=["doc_id", "part", "digest", "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic, n``: documents by the set of filters that they fail.

    ``failed`` has bit i set for the i-th of FILTERS.  A document is good (toxic) if a row of
    ``labels`` with its id says ``quality`` (``toxic``) 1.  Copies are texts equal to one
    with a smaller ``doc_id``; rows without an id are nobody's copies.
    """
    judged = term_matrix(docs)[0].mapInArrow(_judge, "doc_id long, part string, digest binary, failed int")
    # Repeated rows merge first, so that an id stands once in each of the groups below.
    judged = judged.groupBy("doc_id", "part", "digest", "failed").agg(F.count(F.lit(1)).alias("n"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    kinds = (judged.join(known, "doc_id", "left")
             .groupBy("digest", "part", "failed", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic"))
             .agg(F.sum("n").alias("n"), F.min("doc_id").alias("first"), F.min_by("n", "doc_id").alias("n_first"),
                  F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_unnamed")))
    kinds = stored(kinds, "equal-texts")
    # One text is in few parts: its rows are few now, even if a third of all documents are copies of it.
    earliest = kinds.groupBy("digest").agg(F.min("first").alias("earliest"))
    kinds = kinds.join(earliest, "digest")
    originals = F.col("n_unnamed") + F.when(F.col("first") == F.col("earliest"), F.col("n_first")).otherwise(0)
    copy_bit = 1 << FILTERS.index("E")
    rows = F.array(F.struct(F.col("failed").alias("failed"), originals.alias("n")),
                   F.struct(F.col("failed").bitwiseOR(copy_bit).alias("failed"), (F.col("n") - originals).alias("n")))
    return (kinds.select("part", "good", "toxic", F.inline(rows)).filter("n > 0")
            .groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n")))


def all_orders(counts: DataFrame) -> DataFrame:
    """For every part, order of the filters and step: what that filter does there.

    A step is known by its filter and the set of those before it: 80 pairs, which the few
    counts of a part are summed for; then each order picks its five.
    """
    size = len(FILTERS)
    pairs = [(b, i) for i in range(size) for b in range(1 << size) if not b >> i & 1]
    steps = [("".join(FILTERS[i] for i in order), at + 1, sum(1 << j for j in order[:at]), i)
             for order in permutations(range(size)) for at, i in enumerate(order)]
    spark = counts.sparkSession
    each = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(i).alias("filter")) for b, i in pairs])).alias("pair")
    spread = counts.select("*", each).select("part", "failed", "good", "toxic", "n", "pair.before", "pair.filter")
    gone = F.col("failed").bitwiseAND(F.col("before")) != 0
    fails = F.expr("(failed >> filter) & 1 = 1")
    total = lambda condition, value=F.col("n"): F.sum(F.when(condition, value).otherwise(0))
    share = F.expr(f"n * ({factorial(size)} div bit_count(failed))")
    sums = spread.groupBy("part", "before", "filter").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(fails & (F.expr("bit_count(failed)") == 1)).alias("unique_fails"),
        total(~gone & fails & F.col("good")).alias("good_lost"), total(~gone & fails & F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
    plan = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    return sums.join(F.broadcast(plan), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How do five quality filters overlap in each source, whatever order they run in?

    Filters: A fewer than 50 words; B under 65 % distinct words; C over 5 % capitals; D a
    symbol of ``#$%&*|``; E the text of a smaller ``doc_id``.  Null texts are empty, a null
    source counts as the empty one.
    """
    docs = documents(spark, data_dir, "doc_id", "source", "text").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return all_orders(failure_counts(docs, read_table(spark, data_dir, "labels")))
