"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.75.

A size-aware join.  Small sets enumerate all subsets of the sizes that a link needs, so that
two of them link when they share one.  Large sets are found over inverted lists of their
rarest shingles.  The boundary between the two is where enumerating starts to cost more.

Before that, a count of shared shingles leaves out every document that can't have a partner,
and equal sets become one.  Each list compares its members with its first one only.  Members
that end up in different components are compared further.  A short bitmap of each set tells
without its shingles that most pairs can't link: sets differ at least where their bitmaps do.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .repeats import BUCKET_BYTES, Hashes
from .tables import documents, slices, stored, text_bytes

WORDS = 5
SAMPLE = 0.6         # share of each set, by smallest hash, whose shingles are counted first
FREQUENT = 1 << 18   # the most shingles whose frequency orders the lists; others count as rare
LARGEST_SMALL = 12   # sets above this size are never enumerated
BITMAP = 16          # 64-bit words of the bitmap of a set
CHUNK = 1 << 20

_U = np.uint64
_MIX = _U(0x9E3779B97F4A7C15)
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BLANK = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and the offsets of the texts.

    Fewer than five words make one shingle; a text without words has none.
    """
    raw, offsets = text_bytes(texts)
    n = len(offsets) - 1
    raw = _LOWER[raw]
    row = np.repeat(np.arange(n), np.diff(offsets))
    blank = _BLANK[raw]
    edge = np.r_[True, row[1:] != row[:-1]] if len(raw) else np.zeros(0, bool)
    begin = np.flatnonzero(~blank & (edge | np.r_[True, blank[:-1]])) if len(raw) else np.zeros(0, np.int64)
    end = np.flatnonzero(~blank & np.r_[edge[1:] | blank[1:], True]) + 1 if len(raw) else begin
    word, owner = Hashes(raw).of(begin, end), row[begin]
    count = np.bincount(owner, minlength=n)
    first = np.r_[0, np.cumsum(count)]
    width = np.minimum(count, WORDS)
    total = np.zeros(len(word), np.uint64)
    for i in range(WORDS):
        moved = np.zeros(len(word), np.uint64)
        moved[:max(0, len(word) - i)] = word[i:]
        total = np.where(i < width[owner], (total ^ (total >> _U(31))) * _MIX + moved, total)
    place = np.arange(len(word)) - first[owner]
    whole = place <= (count - width)[owner]
    shingle, owner = total[whole] * _MIX, owner[whole]
    shingle ^= shingle >> _U(32)
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.r_[True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])] if len(shingle) else np.zeros(0, bool)
    return shingle[new], np.r_[0, np.cumsum(np.bincount(owner[new], minlength=n))]


def _sizes(batches):
    """The size and two checksums of every set."""
    for batch in slices(batches, 1 << 18):
        sets, at = shingle_sets(batch["text"])
        sums = [np.diff(np.r_[_U(0), np.cumsum(v, dtype=np.uint64)][at]).view(np.int64) for v in
                (sets * (sets >> _U(7) | _U(1)), (sets ^ (sets >> _U(23))) * _MIX)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(at), pa.int64()), *map(pa.array, sums)],
                                         names=["doc_id", "n", "sum_a", "sum_b"])


_DEALT = "bucket int, docs binary, shingles binary, counted binary"


def _deal_samples(buckets: int):
    """Send each sampled shingle to its bucket, once per task.

    What several documents of a task share is counted at once; one entry, marked as
    ``counted``, then stands for all of them.  An entry without a shingle carries a count.
    """
    def flush(parts):
        docs, shingles = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(shingles, kind="stable")
        docs, shingles = docs[order], shingles[order]
        new = np.r_[True, shingles[1:] != shingles[:-1]]
        common = ~new | np.r_[~new[1:], False]
        known, n = np.unique(docs[common], return_counts=True)
        docs, counted, values = docs[new], common[new].astype(np.int32), shingles[new]
        docs, counted = np.r_[docs, known], np.r_[counted, -n.astype(np.int32)]
        bucket = np.r_[values >> _U(32), known.astype(np.uint64)] % _U(buckets)
        values = np.r_[values, np.zeros(len(known), np.uint64)].astype(np.uint32)
        order = np.lexsort((docs, bucket))
        docs, counted, values, bucket = docs[order], counted[order], values[order], bucket[order]
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        rows = [(int(bucket[a]), *(c[a:b].tobytes() for c in (docs, values, counted))) for a, b in zip(starts, [*starts[1:], len(docs)])]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))],
                                          names=["bucket", "docs", "shingles", "counted"])

    def run(batches):
        parts, size = [], 0
        for batch in slices(batches, 1 << 18):
            sets, at = shingle_sets(batch["text"])
            n = np.diff(at)
            sampled = np.arange(len(sets)) - np.repeat(at[:-1], n) < np.repeat(np.ceil(SAMPLE * n), n)
            if sampled.any():
                parts.append((np.repeat(batch["doc_id"].to_numpy(), n)[sampled], sets[sampled]))
                size += int(sampled.sum())
            if size >= CHUNK:
                yield flush(parts)
                parts, size = [], 0
        if parts:
            yield flush(parts)
    return run


def _count_shared(buckets: int):
    """How many of each document's shingles in this bucket others have too, dealt by document."""
    def run(table: pa.Table) -> pa.Table:
        docs, shingles, counted = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in
                                   (("docs", np.int64), ("shingles", np.uint32), ("counted", np.int32)))
        told = counted < 0
        order = np.argsort(np.where(told, -1, shingles.astype(np.int64)), kind="stable")[told.sum():]
        s = shingles[order]
        again = np.r_[False, s[1:] == s[:-1]]
        shared = (again | np.r_[again[1:], False]) & (counted[order] == 0)
        all_docs = np.r_[docs[order][shared], docs[told]]
        ids, inverse = np.unique(all_docs, return_inverse=True)
        n = np.bincount(inverse, np.r_[np.ones(shared.sum()), -counted[told]], len(ids)).astype(np.int32)
        home = ids.astype(np.uint64) % _U(buckets)
        order = np.argsort(home, kind="stable")
        ids, n, home = ids[order], n[order], home[order]
        starts = np.flatnonzero(np.r_[True, home[1:] != home[:-1]]) if len(ids) else np.zeros(0, int)
        ends = [*starts[1:], len(ids)]
        return pa.table({"home": pa.array(home[starts].astype(np.int32)), "docs": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                         "counts": pa.array([n[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})
    return run


def _add_up(table: pa.Table) -> pa.Table:
    docs, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("docs", np.int64), ("counts", np.int32)))
    ids, inverse = np.unique(docs, return_inverse=True)
    return pa.table({"doc_id": ids, "shared": np.bincount(inverse, counts, len(ids)).astype(np.int64)})


def possible_partners(docs: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, shared``: sampled shingles that other documents' samples hold too.

    Of sets of m and n shingles, m <= n, that link, at least 0.75 n are common.  Of these,
    all but 0.4 n lie in both samples of the 0.6 smallest hashes, so ``shared`` is at least
    0.35 n for a document with a partner.
    """
    dealt = docs.mapInArrow(_deal_samples(buckets), _DEALT)
    counts = dealt.groupBy("bucket").applyInArrow(_count_shared(buckets), "home int, docs binary, counts binary")
    return counts.groupBy("home").applyInArrow(_add_up, "doc_id long, shared long")


def needed(m: int, n: int) -> int:
    """The least overlap with which sets of m and n shingles link."""
    return -(-3 * (m + n) // 7)


def subset_sizes(n: int) -> list[int]:
    """The overlaps that a set of n shingles can need with any partner."""
    return sorted({needed(n, m) for m in range(-(-3 * n // 4), 4 * n // 3 + 1) if needed(n, m) <= min(m, n)})


def boundary(mean_list: float) -> int:
    """The largest set size for which enumerating subsets costs less than scanning lists."""
    fits = [n for n in range(1, LARGEST_SMALL + 1)
            if sum(comb(n, c) for c in subset_sizes(n)) <= (n - -(-3 * n // 4) + 1) * max(mean_list, 1.0)]
    return max(fits, default=0)


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * BITMAP, np.uint8)
    bits[(shingles >> _U(40)).astype(np.int64) % len(bits)] = 1
    return np.packbits(bits).view(np.int64)


def _sets(batches):
    for batch in slices(batches, 1 << 18):
        sets, at = shingle_sets(batch["text"])
        sets = [sets[a:b] for a, b in zip(at[:-1], at[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([len(x) for x in sets], pa.int64()), pa.array([_bitmap(x) for x in sets], pa.list_(pa.int64())),
             pa.array([x.tobytes() for x in sets], pa.binary())], names=["doc_id", "n", "bits", "shingles"])


def _frequencies(batches):
    """Shingles that at least three sets of a task hold, with their number."""
    parts, size = [], 0

    def flush():
        values, n = np.unique(np.concatenate(parts), return_counts=True)
        often = n >= 3
        return pa.RecordBatch.from_arrays([pa.array(values[often].view(np.int64)), pa.array(n[often], pa.int64())], names=["shingle", "n"])
    for batch in batches:
        for blob in batch["shingles"].to_pylist():
            parts.append(np.frombuffer(blob, np.uint64))
            size += len(parts[-1])
            if size >= CHUNK:
                yield flush()
                parts, size = [], 0
    if parts:
        yield flush()


def _keys(frequent: np.ndarray, often: np.ndarray, small: int):
    """Keys of the lists that a set stands in: its subsets, its rarest shingles, or both.

    Of two sets that link, the larger shares one of its rarest n - 0.75 n + 1 shingles with
    the rarest n - 6/7 n + 1 of the smaller.  ``early`` marks the latter, and all subsets.
    """
    def of(values: np.ndarray) -> tuple[np.ndarray, int]:
        n, keys = len(values), []
        if n <= small:
            for c in subset_sizes(n):
                for subset in combinations(values.tolist(), c):
                    keys.append(hash((c, *subset)))
        if n > 3 * small // 4:
            at = np.minimum(np.searchsorted(frequent, values), max(0, len(frequent) - 1))
            known = frequent[at] == values if len(frequent) else np.zeros(n, bool)
            order = np.lexsort((values, np.where(known, often[at] if len(frequent) else 0, 0)))
            rarest = values[order[:n - -(-3 * n // 4) + 1]].view(np.int64)
            return np.r_[np.array(keys, np.int64), rarest], len(keys) + n - needed(n, n) + 1
        return np.array(keys, np.int64), len(keys)

    def run(batches):
        for batch in slices(batches, 1 << 20):
            keys, early = zip(*(of(np.frombuffer(blob, np.uint64)) for blob in batch["shingles"].to_pylist()))
            n = [len(k) for k in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(np.repeat(batch["doc_id"].to_numpy(), n)),
                 pa.array(np.concatenate([np.arange(m) < e for m, e in zip(n, early)]))], names=["key", "doc_id", "early"])
    return run


def _overlaps(batches):
    for batch in batches:
        common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                  for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["total"], pa.array(common, pa.int64())],
                                         names=["a", "b", "total", "common"])


def _may_link(x: str, y: str) -> Column:
    """False if sizes or bitmaps show that two sets can't link.

    Linked sets of m and n shingles differ in (m + n) / 7 at most.
    """
    differ = sum((F.bit_count(F.col(f"{x}.bits")[i].bitwiseXOR(F.col(f"{y}.bits")[i])) for i in range(BITMAP)), F.lit(0))
    return ((4 * F.least(f"{x}.n", f"{y}.n") >= 3 * F.greatest(f"{x}.n", f"{y}.n")) & (7 * differ <= F.col(f"{x}.n") + F.col(f"{y}.n")))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs ``a, b`` of documents that link, by their whole sets."""
    x, y = (sets.select(F.col("doc_id").alias(a), F.col("shingles").alias(s)) for a, s in (("a", "x"), ("b", "y")))
    both = pairs.join(y, "b").join(x, "a").select("a", "b", ((F.length("x") + F.length("y")) / 8).cast("long").alias("total"), "x", "y")
    counted = both.mapInArrow(_overlaps, "a long, b long, total long, common long")
    return stored(counted.filter("100 * common >= 75 * (total - common)").select("a", "b"), "set-links")


def _shared_lists(lists: DataFrame) -> DataFrame:
    """The lists that can hold a link, each entry with the smallest document of its list."""
    heads = (lists.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("members"), F.max("early").alias("any_early"))
             .filter("members > 1 and any_early").select("key", "head"))
    return stored(lists.join(stored(heads, "heads"), "key"), "shared-lists")


def _first_pairs(lists: DataFrame, marks: DataFrame) -> DataFrame:
    """Every member of a list with the smallest document in it, if they may link."""
    pairs = stored(lists.filter("doc_id <> head").select(F.col("doc_id").alias("a"), F.col("head").alias("b")).distinct(), "pairs")
    return (pairs.join(marks.alias("x"), F.col("a") == F.col("x.doc_id")).join(marks.alias("y"), (F.col("b") == F.col("y.doc_id")) & _may_link("x", "y"))
            .select("a", "b"))


def _further_pairs(lists: DataFrame, found: DataFrame, marks: DataFrame) -> DataFrame:
    """Pairs from different components of one list that may link.

    In each list the members outside its largest component meet the other components of it
    that hold a set of fitting size there, the smaller of the two being early in the list;
    in such a component they meet every document.
    """
    labels = found.select(F.col("id").alias("doc_id"), "component")
    labelled = stored(marks.join(labels, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")), "labelled-sets")
    members = lists.join(labelled.select("doc_id", "component", "n"), "doc_id").select("key", "doc_id", "early", "component", "n")
    early_n = F.when(F.col("early"), F.col("n"))
    parts = stored(members.groupBy("key", "component").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id", "early")).alias("who"), F.min("n").alias("least"), F.max("n").alias("most"),
        F.min(early_n).alias("early_least"), F.max(early_n).alias("early_most")), "list-parts")
    # Lists with the same members lead to the same pairs, so one of them is enough.
    same = [F.bit_xor(F.xxhash64("who", "component")).alias("who"), F.sum("size").alias("size"), F.sum(F.hash("who")).alias("also")]
    main = (parts.groupBy("key").agg(F.count("*").alias("parts"), F.max(F.struct("size", "component"))["component"].alias("main"), *same)
            .filter("parts > 1").groupBy("parts", "main", "who", "size", "also").agg(F.min("key").alias("key")))
    main = stored(main.select("key", "main"), "main-parts")
    other = parts.join(main, "key").select("key", F.col("component").alias("other"), "least", "most", "early_least", "early_most")
    apart = members.join(main, "key").filter("component <> main").select("key", "doc_id", "early", "component", "n")
    fits = ("component <> other AND (early AND most >= n AND 3 * least <= 4 * n"
            " OR early_least <= n AND 4 * early_most >= 3 * n)")
    meets = stored(apart.join(other, "key").filter(fits).select("doc_id", "other").distinct(), "meetings")
    x = meets.join(marks, "doc_id").alias("x")
    pairs = x.join(labelled.alias("y"), (F.col("x.other") == F.col("y.component")) & _may_link("x", "y"))
    return pairs.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).distinct()


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document, by its whole text.

    Documents link when their shingle sets have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  Null texts and texts
    without words have no shingles and stay alone.  Rows without an id get no component.
    """
    docs = docs.select("doc_id", "text")
    known = docs.filter("doc_id is not null")
    sizes = stored(docs.mapInArrow(_sizes, "doc_id long, n long, sum_a long, sum_b long"), "set-sizes")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    signature = ["n", "sum_a", "sum_b"]
    classes = stored(sizes.filter("n > 0 and doc_id is not null").groupBy(*signature).agg(F.min("doc_id").alias("first")), "set-classes")
    shared = possible_partners(known, buckets)
    open_ = (classes.withColumnRenamed("first", "doc_id").join(shared, "doc_id").filter("100 * shared >= 35 * n").select("doc_id", "n"))
    open_ = stored(open_, "open-sets")
    sets = stored(known.join(open_, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text").mapInArrow(
        _sets, "doc_id long, n long, bits array<long>, shingles binary"), "sets")
    often = (sets.select("shingles").mapInArrow(_frequencies, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    frequent = often["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, often = frequent[order], often["n"].to_numpy(np.int64)[order]
    small = boundary(float(often.mean()) if len(often) else 1.0)
    lists = _shared_lists(stored(sets.mapInArrow(_keys(frequent, often, small), "key long, doc_id long, early boolean"), "lists"))
    marks = sets.select("doc_id", "n", "bits")
    links = _linked(_first_pairs(lists, marks), sets)
    found = stored(components(links), "components")
    further = _linked(_further_pairs(lists, found, marks), sets)
    if not further.isEmpty():
        found = components(links.unionByName(further))
    roots = stored(classes.join(found.withColumnRenamed("id", "first"), "first", "left")
                   .select(*signature, F.coalesce("component", "first").alias("root")), "roots")
    return sizes.join(roots, signature, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_copy_groups(documents(spark, data_dir))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies of others: of each group the smallest id stays."""
    copies = near_copy_groups(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
