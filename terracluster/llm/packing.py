"""Packing of tokenized documents into training sequences of equal length and even cost.

Attention makes a long piece dearer than its tokens alone: a piece of n tokens is taken to
cost ``LINEAR * n + QUADRATIC * n * n``.  Documents are cut into full sequences and one
remainder.  Remainders are dealt into groups of bounded size; in each group they go, dearest
first, to the cheapest sequence that still has room.  What fits nowhere whole is cut along
the room that is left, so that only the last sequence of a group can stay partly empty.
"""

from __future__ import annotations

import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, slices

LINEAR, QUADRATIC = 1.0, 1.0 / 1024
GROUP_BYTES = 12 << 20   # text whose parts are packed together, so that a group fits in a task
END_OF_DOCUMENT = 0

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splits never join a non-space to the white space after it, so these chunks can be
# encoded one by one.  The class is Unicode's White_Space, which that pattern's \s means.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")


class ChunkEncoder(dict):
    """Chunk of text -> its token ids as packed little-endian integers, remembered."""

    LIMIT = 200_000

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as f:
            content = json.load(f)
        vocab = content["model"]["vocab"]
        # The file writes each byte as a printable character; these are the bytes that stand for themselves.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(to_byte[c] for c in piece): i for piece, i in vocab.items()
                 if all(c in to_byte for c in piece) and not re.fullmatch(r"<\|.*\|>", piece)}
        self._encode = tiktoken.Encoding("chunks", pat_str=SPLIT, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        added = {token["content"]: token["id"] for token in content.get("added_tokens") or []}
        self.dtype = np.dtype("<u2" if max([*vocab.values(), *added.values()], default=0) < 65536 else "<u4")
        self._added = {token: np.array([i], self.dtype).tobytes() for token, i in added.items()}
        self._around_added = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})")

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self._encode(chunk), self.dtype).tobytes()
        if len(chunk) <= 64:
            if len(self) >= self.LIMIT:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            return b"".join(self._added.get(part) or b"".join(map(self.__getitem__, CHUNKS.findall(part)))
                            for part in self._around_added.split(text))
        return b"".join(map(self.__getitem__, CHUNKS.findall(text)))


_encoders: dict[str, ChunkEncoder] = {}


def encoder(vocabulary: str) -> ChunkEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = ChunkEncoder(vocabulary)
    return _encoders[vocabulary]


_PARTS = "doc_id long, start long, length int, doc_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, group int, sequence int, offset long"


def _cut(vocabulary: str, capacity: int):
    """Tokenize and cut into parts of ``capacity`` ids and a remainder."""
    def run(batches):
        encode = encoder(vocabulary)
        end = np.array([END_OF_DOCUMENT], encode.dtype).tobytes()
        width = len(end)
        for batch in slices(batches, 1 << 20):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = encode.encode(text or "") + end
                total = len(ids) // width
                rows += [(doc_id, at, min(capacity, total - at), total, ids[at * width:(at + capacity) * width])
                         for at in range(0, total, capacity)]
            columns = list(zip(*rows)) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])
    return run


def assign(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int, int]]]:
    """Place parts of the given lengths into sequences of ``capacity`` tokens.

    Returns for each part its pieces (begin in the part, length, sequence, offset).  Parts
    go in descending length to the cheapest sequence with room; the number of sequences is
    the least that can hold all tokens, and what finds no room whole is cut to fill gaps.
    """
    cost = lambda n: LINEAR * n + QUADRATIC * n * n
    count = -(-sum(lengths) // capacity)
    used, spent = [0] * count, [0.0] * count
    pieces: list[list[tuple[int, int, int, int]]] = [[] for _ in lengths]
    homeless = []
    # Lengths only fall, so a sequence too full for a part waits by its free room until parts are that short.
    fitting: list[tuple[float, int]] = []
    waiting: list[list[int]] = [[] for _ in range(capacity)] + [list(range(count))]
    shortest = capacity + 1
    for part in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        n = lengths[part]
        while shortest > n:
            shortest -= 1
            for s in waiting[shortest]:
                heapq.heappush(fitting, (spent[s], s))
        if not fitting:
            homeless.append(part)
            continue
        s = heapq.heappop(fitting)[1]
        pieces[part].append((0, n, s, used[s]))
        used[s] += n
        spent[s] += cost(n)
        if capacity - used[s] >= n:
            heapq.heappush(fitting, (spent[s], s))
        else:
            waiting[capacity - used[s]].append(s)
    room = sorted((s for s in range(count) if used[s] < capacity), key=lambda s: (used[s], s))
    for part in homeless:
        at = 0
        while at < lengths[part]:
            s = room[0]
            n = min(lengths[part] - at, capacity - used[s])
            pieces[part].append((at, n, s, used[s]))
            used[s] += n
            at += n
            if used[s] == capacity:
                room.pop(0)
    return pieces


def _pack(capacity: int, width: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        lengths, ids = table["length"].to_pylist(), table["ids"].to_pylist()
        start = table["start"].to_pylist()
        order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], table["doc_id"][i].as_py() or 0, start[i]))
        placed = assign([lengths[i] for i in order], capacity)
        row, begin, n, sequence, offset = (list(c) for c in zip(*(
            (i, *piece) for i, pieces in zip(order, placed) for piece in pieces)))
        wide = [np.frombuffer(ids[i], f"<u{width}")[b:b + m].astype("<u4").tobytes() for i, b, m in zip(row, begin, n)]
        return pa.table({
            "doc_id": table["doc_id"].take(row), "start": pa.array([start[i] + b for i, b in zip(row, begin)], pa.int64()),
            "length": pa.array(n, pa.int64()), "ids": pa.array(wide, pa.binary()),
            "doc_tokens": table["doc_tokens"].take(row), "group": pa.array([key[0].as_py()] * len(row), pa.int32()),
            "sequence": pa.array(sequence, pa.int32()), "offset": pa.array(offset, pa.int64())})
    return run


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    ``docs`` holds ``doc_id`` and ``text``; other columns are ignored.  A document's ids
    are those of its whole text (null counts as empty; where it holds the string of an
    added token of the vocabulary, that token's id) and a closing 0.  Returns one row per piece: ``doc_id, start`` (ids of
    the document before it), ``length, ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens, sequence_id, offset``.  Every id lies in exactly one piece and the pieces
    of a sequence follow each other from offset 0 without gaps.  Repeated documents are
    packed as often as they occur; an empty table gives no pieces.
    """
    size = docs.select(F.sum(F.octet_length("text")), F.count("*")).first()
    groups = max(1, -(-((size[0] or 0) + size[1]) // GROUP_BYTES))
    parts = docs.select("doc_id", "text").mapInArrow(_cut(vocabulary, capacity), _PARTS)
    lane = F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), F.lit(groups)).cast("int")
    width = encoder(vocabulary).dtype.itemsize
    pieces = parts.withColumn("lane", lane).groupBy("lane").applyInArrow(_pack(capacity, width), _PIECES)
    number = F.col("group").cast("long") * (1 << 32) + F.col("sequence")
    return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", number.alias("sequence_id"), "offset")


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pieces of which documents make up each training sequence of 1024 tokens?

    A checksum stands for the ids of every piece.
    """
    pieces = pack_documents(documents(spark, data_dir), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of training sequences, with their token ids."""
    return pack_documents(docs, vocabulary_file())
