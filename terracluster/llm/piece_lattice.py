"""SentencePiece encoding and decoding of whole documents over a lattice of pieces.

Every distinct word of a batch is encoded once.  The substrings of all these words, up to the
length of the longest piece, are joined to the piece table by their hash; the matches of a
word are the edges of its lattice.  The model ranks its pieces by the order of merges, so the
fold over a word's edges joins, again and again, the neighbours whose edge ranks best.  That
gives the ids of SentencePiece itself; a path of highest total score would not.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents, slices

SPACE = "▁"
# Pieces hold the space mark only at their beginning, so no piece crosses these bounds.
UNITS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NO_EDGE = np.iinfo(np.int32).max
CELLS = 1 << 22     # substrings looked up at a time
REMEMBERED = 200_000

_U = np.uint64
_FACTOR = _U(0x9E3779B97F4A7C15)


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return value ^ (value >> _U(29))


class PieceTable:
    """The pieces of a model file, by the hash of their characters."""

    def __init__(self, model: str):
        reader = sentencepiece.SentencePieceProcessor(model_file=model)
        size = reader.get_piece_size()
        self.pieces = [reader.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in range(size) if reader.is_byte(i)}
        self.values = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in range(size) if reader.is_control(i)}
        self.unknown = reader.unk_id()
        plain = [i for i in range(size) if not (reader.is_byte(i) or i in self.silent or reader.is_unknown(i) or reader.is_unused(i))]
        ranked = sorted(plain, key=lambda i: (-reader.get_score(i), i))
        self.longest = max(map(len, (self.pieces[i] for i in plain)))
        hashes = np.array([self._hash(self.pieces[i]) for i in ranked], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ranks, self.ids = hashes[order], order.astype(np.int32), np.array(ranked, np.int32)
        self.known: dict[str, bytes] = {}

    @staticmethod
    def _hash(piece: str) -> int:
        value = np.zeros(1, np.uint64)
        for c in piece:
            value = _mixed(value * _FACTOR + _U(ord(c) + 1))
        return int(value[0])

    def lattice(self, letters: np.ndarray, room: np.ndarray) -> np.ndarray:
        """Ranks of the pieces that begin at each letter, by length; ``room``: letters left in its word."""
        edges = np.full((len(letters), self.longest), NO_EDGE, np.int32)
        at, value = np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        for length in range(1, self.longest + 1):
            inside = room >= length
            at, value, room = at[inside], value[inside], room[inside]
            if not len(at):
                break
            value = _mixed(value * _FACTOR + letters[at + length - 1].astype(np.uint64) + _U(1))
            found = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            edges[at, length - 1] = np.where(self.hashes[found] == value, self.ranks[found], NO_EDGE)
        return edges

    def segment(self, words: list[str]) -> list[bytes]:
        """The ids (little-endian 32-bit) of each word, all words folded side by side."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(w) for w in words])
        ends = np.cumsum(sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        edges = self.lattice(letters, ends[word] - np.arange(len(letters)))
        begin, stop, owner = np.arange(len(letters)), np.arange(len(letters)) + 1, word
        done = []
        while len(begin):
            # Rank of the edge that joins each part with the next one of its word.
            length = np.r_[stop[1:] - begin[:-1], 1]
            joins = np.r_[(owner[1:] == owner[:-1]) & (length[:-1] <= self.longest), False]
            rank = np.where(joins, edges[begin, np.minimum(length, self.longest) - 1], NO_EDGE)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            parts = np.diff(np.r_[first, len(owner)])
            best = np.repeat(np.minimum.reduceat(rank, first), parts)
            ended = best == NO_EDGE
            if ended.any():
                done.append((begin[ended], stop[ended]))
            hit = (rank == best) & ~ended
            places = np.flatnonzero(hit)
            places = places[np.r_[True, owner[places][1:] != owner[places][:-1]]] if len(places) else places
            stop = stop.copy()
            stop[places] = stop[places + 1]
            keep = ~ended
            keep[places + 1] = False
            begin, stop, owner = begin[keep], stop[keep], owner[keep]
        begin, stop = (np.concatenate(c) for c in zip(*done))
        order = np.argsort(begin)
        begin, stop = begin[order], stop[order]
        rank = edges[begin, stop - begin - 1]
        ids = np.where(rank == NO_EDGE, -1, self.ids[np.minimum(rank, len(self.ids) - 1)]).astype("<i4")
        bounds = np.searchsorted(begin, np.r_[0, ends])
        out = [ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
        for w in np.unique(word[begin[ids < 0]]):  # letters without a piece are written as bytes
            a, b = bounds[w], bounds[w + 1]
            out[w] = np.array([i for p, known in zip(begin[a:b], ids[a:b]) for i in (
                [known] if known >= 0 else [self.bytes.get(x, self.unknown) for x in chr(letters[p]).encode("utf-8", "surrogatepass")])], "<i4").tobytes()
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, as little-endian 32-bit integers."""
        units = [UNITS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = sorted({u for text in units for u in text if u not in self.known}, key=len)
        start = 0
        while start < len(fresh):
            end, cells = start, 0
            while end < len(fresh) and (end == start or cells + len(fresh[end]) * self.longest <= CELLS):
                cells += len(fresh[end]) * self.longest
                end += 1
            self.known.update(zip(fresh[start:end], self.segment(fresh[start:end])))
            start = end
        return [b"".join(map(self.known.__getitem__, text)) for text in units]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no valid UTF-8 become replacement characters."""
        parts = [bytes([self.values[i]]) if i in self.values else b"" if i in self.silent else self.pieces[i].encode()
                 for i in ids.tolist()]
        text = b"".join(parts).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


_tables: dict[str, PieceTable] = {}


def piece_table(model: str) -> PieceTable:
    """The pieces of a model file, read once per Python worker."""
    if model not in _tables:
        _tables[model] = PieceTable(model)
    return _tables[model]


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of every whole text; null: none."""
    def run(batches):
        table = piece_table(model)
        for batch in slices(batches, 1 << 20):
            ids = table.encode([t or "" for t in batch["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary())], names=["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for, in place of any earlier ``text``."""
    encoded = encoded.drop("text")
    names = encoded.columns

    def run(batches):
        table = piece_table(model)
        for batch in slices(batches, 1 << 20):
            texts = [table.decode(np.frombuffer(ids or b"", "<i4")) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*names, "text"])
    return encoded.mapInArrow(run, encoded.select("*", F.lit("").alias("text")).schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pieces does each document have, which (as a checksum), and how long is their text?"""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(documents(spark, data_dir), model), model)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                          F.crc32("text").alias("text_crc32"))
