"""Passages of 50 bytes or more that an earlier document holds already.

Windows of 50 bytes are grouped by an anchor and then compared by hash.  The text itself
picks the anchors: of the 16-byte strings in each window, the one with the smallest hash is
the window's anchor, so that equal windows have equal anchors.

1. Anchors are dealt by their hash.  A stretch is all windows of one anchor; where a smaller
   document holds the same stretch, all its windows repeat.  Each window reaches at least 17
   bytes to the left or right of its anchor, so different stretches can share a window only if
   they agree on one of these sides.  All others drop out.
2. Only windows of the stretches that are left are compared one by one: the hashes of a
   window's two 25-byte halves stand for all its 50 bytes.
3. Each document loses the bytes of its repeated windows.

Hashes do, since only equality counts here, not the order of the windows.  Texts are shuffled
once, by document, and both later steps read them from there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import documents, slices, text_bytes

WINDOW, GRAM, HALF = 50, 16, 25
SIDE = (WINDOW - GRAM) // 2
CHUNK = 1 << 20          # anchors gathered in a task before they are dealt out
BUCKET_BYTES = 24 << 20  # text whose anchors meet in one bucket

_U = np.uint64
ANCHOR_SHIFT = _U(24)
_MIX = _U(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)


class Hashes:
    """Hashes of any substring of some bytes, from sums of their codes times rising powers."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, raw: np.ndarray):
        if len(Hashes._powers) <= len(raw):
            size = 1 << int(len(raw) + 1).bit_length()
            inverse = pow(_BASE, -1, 1 << 64)
            for name, factor in (("_powers", _BASE), ("_inverses", inverse)):
                steps = np.full(size, factor & 0xFFFFFFFFFFFFFFFF, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.cumprod(steps, dtype=np.uint64))
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw] * Hashes._powers[:len(raw)], out=self._sums[1:], dtype=np.uint64)

    def of(self, begin, end) -> np.ndarray:
        """Mixed hashes of the substrings from ``begin`` up to ``end`` (arrays or slices)."""
        at = begin if isinstance(begin, slice) else np.asarray(begin)
        value = (self._sums[end] - self._sums[begin]) * Hashes._inverses[at]
        value ^= value >> _U(32)
        value *= _MIX
        value ^= value >> _U(29)
        return value


def stretches(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """All stretches of windows with a common anchor in the texts that ``offsets`` part.

    Returns the text's row, the first and last window start, and a key: 40 bits of the anchor's
    hash above 24 of the stretch's, with 16 further bits of that.  Then the hashes of the SIDE
    bytes before and after the anchor, 16 bits each, 0 where no window holds them all, and the
    window that starts SIDE bytes before the anchor.
    """
    size = len(raw)
    none = np.zeros(0, np.int64)
    if size < WINDOW:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint16), none.astype(np.int32), none, None
    hashes = Hashes(raw)
    grams = hashes.of(slice(0, size - GRAM + 1), slice(GRAM, size + 1))
    bits = _U(int(size).bit_length())
    place = np.arange(len(grams), dtype=np.uint64)
    least = (grams >> bits << bits) | place
    span, width = WINDOW - GRAM + 1, 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:size - WINDOW + 1], least[span - width:][:size - WINDOW + 1])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = row[:size - WINDOW + 1] == row[WINDOW - 1:]
    change = np.r_[True, least[1:] != least[:-1]] | np.r_[True, whole[1:] != whole[:-1]] \
        | np.r_[True, row[1:size - WINDOW + 1] != row[:size - WINDOW]]
    first = np.flatnonzero(change)
    last = np.r_[first[1:], len(least)] - 1
    first, last = first[whole[first]], last[whole[first]]
    anchor = (least[first] & ((_U(1) << bits) - _U(1))).astype(np.int64)
    region = hashes.of(first, last + WINDOW) ^ ((anchor - first).astype(np.uint64) * _MIX)
    key = (grams[anchor] >> ANCHOR_SHIFT << ANCHOR_SHIFT) | (region >> _U(64) - ANCHOR_SHIFT)
    left, right = first <= anchor - SIDE, last + WINDOW >= anchor + GRAM + SIDE
    sides = np.zeros((len(first), 2), np.uint16)
    sides[left, 0] = hashes.of(anchor[left] - SIDE, anchor[left]) % _U(65535) + _U(1)
    sides[right, 1] = hashes.of(anchor[right] + GRAM, anchor[right] + GRAM + SIDE) % _U(65535) + _U(1)
    return row[first], first, last, key, region.astype(np.uint16), sides.view(np.int32)[:, 0], anchor - SIDE, hashes


def _firsts(keys: tuple[np.ndarray, ...], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order by keys and document, and the start of each run of equal keys in it."""
    order = np.lexsort((docs, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        sorted_ = key[order]
        new[1:] |= sorted_[1:] != sorted_[:-1]
    return order, np.flatnonzero(new)


_DEALT = "bucket int, docs binary, keys binary, checks binary, places binary, told binary"


class _Dealer:
    """Gathers keyed entries of a task and deals them to buckets by key.

    Of entries with equal keys in a task only that of the smallest document has to meet
    others.  The rest know already that a smaller document has their key: they are marked
    ``told`` and spread by document, so that a frequent key fills no bucket.  With ``once``,
    a document's entries with equal keys count as one.
    """

    names = ["bucket", "docs", "keys", "checks", "places", "told"]

    def __init__(self, buckets: int, once: bool = False):
        self.buckets, self.once, self.parts, self.size = buckets, once, [], 0

    def add(self, docs, keys, checks, places):
        self.parts.append((docs, keys, checks, places))
        self.size += len(docs)

    def flush(self):
        if not self.size:
            return
        docs, keys, checks, places = (np.concatenate(c) for c in zip(*self.parts))
        self.parts, self.size = [], 0
        order, starts = _firsts((keys, checks), docs)
        docs, keys, checks, places = docs[order], keys[order], checks[order], places[order]
        least = np.repeat(docs[starts], np.diff(np.r_[starts, len(docs)]))
        if self.once:
            new = np.r_[True, docs[1:] != docs[:-1]]
            new[starts] = True
            docs, keys, checks, places, least = docs[new], keys[new], checks[new], places[new], least[new]
        told = docs != least
        bucket = np.where(told, docs.astype(np.uint64), keys >> _U(32)) % _U(self.buckets)
        order = np.lexsort((docs, bucket))
        docs, keys, checks, places, told, bucket = (c[order] for c in (docs, keys, checks, places, told, bucket))
        starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        rows = [(int(bucket[a]), *(c[a:b].tobytes() for c in (docs, keys, checks, places, told)))
                for a, b in zip(starts, [*starts[1:], len(docs)])]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 0 else pa.binary())
                                          for i, c in enumerate(zip(*rows))], names=self.names)


def _gathered(table: pa.Table) -> tuple[np.ndarray, ...]:
    read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
    return (read("docs", np.int64), read("keys", np.uint64), read("checks", np.uint16), read("places", np.int32),
            read("told", bool))


def _by_document(docs: np.ndarray, *columns: np.ndarray, names: list[str]) -> pa.Table:
    """One row per document with its entries of each column as binary values."""
    order = np.argsort(docs, kind="stable")
    docs, columns = docs[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]]) if len(docs) else np.zeros(0, int)
    ends = [*starts[1:], len(docs)]
    return pa.table([pa.array(docs[starts], pa.int64()), *(
        pa.array([c[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()) for c in columns)], names=["id", *names])


def _deal_stretches(buckets: int):
    def run(batches):
        dealer = _Dealer(buckets, once=True)
        for batch in slices(batches, 1 << 18):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            row, _, _, key, check, sides, _, _ = stretches(*text_bytes(batch["text"]))
            dealer.add(ids[row].astype(np.int64), key, check, sides)
            if dealer.size >= CHUNK:
                yield from dealer.flush()
        yield from dealer.flush()
    return run


def _judge_stretches(table: pa.Table) -> pa.Table:
    """For each document the keys to act on: 0 where all windows repeat, 1 or 2 where those that
    reach to the left or right of the anchor have to be compared, 3 for both."""
    docs, keys, checks, sides, told = _gathered(table)
    docs_told, keys_told, docs, keys, checks, sides = docs[told], keys[told], docs[~told], keys[~told], checks[~told], sides[~told]
    order, starts = _firsts((keys, checks), docs)
    docs, keys = docs[order], keys[order]
    sizes = np.diff(np.r_[starts, len(docs)])
    repeated = docs != np.repeat(docs[starts], sizes)
    # Different stretches of an anchor that agree on a side: the first document of each goes on.
    anchor, shared = keys[starts] >> ANCHOR_SHIFT, np.zeros(len(starts), np.uint8)
    for bit, side in enumerate(sides[order][starts].view(np.uint16).reshape(-1, 2).T):
        by_side, groups = _firsts((anchor, side), docs[starts])
        lengths = np.diff(np.r_[groups, len(by_side)])
        found = docs[starts][by_side]
        # Text that repeats itself gives one document many alike stretches; they need no other look.
        several = (found[groups] != found[groups + lengths - 1]) & (side[by_side][groups] > 0)
        shared[by_side] |= np.repeat(several, lengths).astype(np.uint8) << bit
    action = np.where(repeated, np.uint8(0), np.repeat(shared, sizes))
    said = repeated | (action > 0)
    return _by_document(np.r_[docs[said], docs_told], np.r_[keys[said], keys_told],
                        np.r_[action[said], np.zeros(len(keys_told), np.uint8)], names=["keys", "actions"])


def _joined(values: list[bytes] | None, kind) -> np.ndarray:
    return np.frombuffer(b"".join(values or []), kind)


def _texts(batch: pa.RecordBatch) -> pa.Array:
    """The texts of the documents that a batch holds as a column ``row``."""
    rows = batch["row"]
    return rows.flatten()[rows.type.get_field_index("text")]


def _known_stretches(batch: pa.RecordBatch):
    """Per row with judged stretches: its number and offset, the first and last windows of
    repeated stretches, those of windows to compare, and the hashes."""
    raw, offsets = text_bytes(_texts(batch))
    row, first, last, key, _, _, middle, hashes = stretches(raw, offsets)
    bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
    for i, (known, actions) in enumerate(zip(batch["keys"].to_pylist(), batch["actions"].to_pylist())):
        if known:
            here = slice(bounds[i], bounds[i + 1])
            known, actions = _joined(known, np.uint64), _joined(actions, np.uint8)
            gone = np.isin(key[here], known[actions == 0])
            left, right = (np.isin(key[here], known[actions & bit > 0]) & ~gone for bit in (1, 2))
            open_ = left | right
            # Windows to the left of the middle one reach further to the left of the anchor.
            begin = np.where(left, first[here], np.maximum(first[here], middle[here]))[open_]
            end = np.where(right, last[here], np.minimum(last[here], middle[here]))[open_]
            yield i, offsets[i], (first[here][gone], last[here][gone]), (begin, end), hashes


def _deal_windows(buckets: int):
    """The windows of stretches that are still open, dealt by their hashes."""
    def run(batches):
        dealer = _Dealer(buckets)
        for batch in slices(batches, 1 << 18):
            for i, offset, _, (f, end), hashes in _known_stretches(batch):
                n = end - f + 1
                if len(f):
                    at = np.repeat(f - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
                    left, right = hashes.of(at, at + HALF), hashes.of(at + HALF, at + WINDOW)
                    pair = (left ^ (left >> _U(31))) * _MIX + right
                    dealer.add(np.full(len(at), batch["doc_id"][i].as_py(), np.int64), pair * _MIX ^ (pair >> _U(32)),
                               ((left * _U(3) + right * _U(5)) >> _U(40)).astype(np.uint16), (at - offset).astype(np.int32))
            if dealer.size >= CHUNK:
                yield from dealer.flush()
        yield from dealer.flush()
    return run


def _judge_windows(lanes: int):
    """Places of repeated windows, packed for lanes that each hold whole documents."""
    def run(table: pa.Table) -> pa.Table:
        docs, keys, checks, places, told = _gathered(table)
        docs_told, places_told, docs, places = docs[told], places[told], docs[~told], places[~told]
        order, starts = _firsts((keys[~told], checks[~told]), docs)
        docs, places = docs[order], places[order]
        repeated = docs != np.repeat(docs[starts], np.diff(np.r_[starts, len(docs)]))
        docs, places = np.r_[docs[repeated], docs_told], np.r_[places[repeated], places_told]
        return _by_document(docs % lanes, docs, places, names=["docs", "places"]).rename_columns(["lane", "docs", "places"])
    return run


def _places_by_document(table: pa.Table) -> pa.Table:
    docs, places = (_joined(table[name].to_pylist(), kind) for name, kind in (("docs", np.int64), ("places", np.int32)))
    return _by_document(docs, places, names=["places"])


def covered(size: int, spans: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Maximal runs of bytes (begin, end) that spans or windows at ``places`` cover."""
    edges = np.zeros(size + 1, np.int64)
    for begin, end in ((spans[:, 0], spans[:, 1]), (places, places + WINDOW)):
        np.add.at(edges, begin, 1)
        np.add.at(edges, end, -1)
    inside = np.r_[0, (np.cumsum(edges)[:size] > 0).astype(np.int8), 0]
    change = np.flatnonzero(np.diff(inside))
    return change.reshape(-1, 2)


_REMOVED = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def _mark_repeats(batches):
    for batch in slices(batches, 1 << 20):
        places = batch["places"].to_pylist()
        sizes = np.diff(text_bytes(_texts(batch))[1])
        spans = {i: np.stack([first, last + WINDOW], 1) - offset for i, offset, (first, last), _, _ in _known_stretches(batch)}
        none = np.zeros((0, 2), np.int64)
        removed = [[{"begin": b, "end": e} for b, e in covered(n, spans.get(i, none), np.frombuffer(at or b"", np.int32)).tolist()]
                   if i in spans or at else [] for i, (n, at) in enumerate(zip(sizes, places))]
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(removed, _REMOVED)], names=["row", "removed"])


def with_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of a document) and ``removed``: the byte spans (``begin, end``) that repeat.

    A byte repeats if a 50-byte string over it also starts in a document with a smaller
    ``doc_id``; matches never cross documents and are judged on the input.  Null and short
    texts have no spans, nor have rows without an id; rows that share an id must be copies.
    """
    spark = docs.sparkSession
    known = docs.select("doc_id", "text").filter("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    meet = lambda dealt, judge, schema: dealt.groupBy("bucket").applyInArrow(judge, schema)
    judged = meet(known.mapInArrow(_deal_stretches(buckets), _DEALT), _judge_stretches, "id long, keys binary, actions binary")
    judged = judged.groupBy("id").agg(F.collect_list("keys").alias("keys"), F.collect_list("actions").alias("actions"))
    # Both joins need the same rows in the same places, so Spark shuffles the texts once for them.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row"))
    joined = rows.join(judged.hint("merge"), F.col("doc_id") == F.col("id"), "left").drop("id")
    windows = meet(joined.mapInArrow(_deal_windows(buckets), _DEALT), _judge_windows(buckets), "lane long, docs binary, places binary")
    places = windows.groupBy("lane").applyInArrow(_places_by_document, "id long, places binary")
    span = T.StructType().add("begin", "long").add("end", "long")
    schema = T.StructType().add("row", docs.schema).add("removed", T.ArrayType(span))
    return (joined.join(places.hint("merge"), F.col("doc_id") == F.col("id"), "left").drop("id")
            .mapInArrow(_mark_repeats, schema))


def find_repeats(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` and ``removed``, as by ``with_repeats``; an older ``removed`` gives way."""
    return with_repeats(docs).select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "removed"), "removed")


def without(text: str | None, removed: list[dict]) -> bytes:
    """The bytes of a text that lie in none of the removed spans."""
    raw, parts, at = (text or "").encode(), [], 0
    for span in removed:
        parts.append(raw[at:span["begin"]])
        at = span["end"]
    return b"".join([*parts, raw[at:]])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in earlier ones, and what is left without it?"""
    def run(batches):
        for batch in slices(batches, 4 << 20):
            rows = [(len((text or "").encode()), sum(s["end"] - s["begin"] for s in removed), len(removed),
                     hashlib.sha256(without(text, removed)).hexdigest())
                    for text, removed in zip(batch["text"].to_pylist(), batch["removed"].to_pylist())]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return find_repeats(documents(spark, data_dir)).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without passages of earlier ones; those with nothing left go.

    A character that a cut would split goes as a whole.  All other columns stay as they are.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([without(t, r).decode("utf-8", "ignore") for t, r in zip(texts, removed)], dtype=object)

    marked = with_repeats(docs)
    rest = F.when(F.size("removed") > 0, cut("row.text", "removed"))
    return (marked.select("row", "removed", rest.alias("rest")).filter((F.size("removed") == 0) | (F.btrim("rest") != ""))
            .select(*(F.coalesce("rest", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns)))
