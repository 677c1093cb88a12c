"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry.

Codebooks are fitted by Lloyd's rounds over integer components.  The exact squared distance
of every part to its entry is kept with its code.  After the entries have moved, a part whose
own entry stayed where it was compares only the moved entries with that distance: the other
entries have lost to it before.  Parts whose entry moved are compared with all entries.
Of equally near entries the one with the lower number wins, in either case.

A codebook has ``parts x entries`` small vectors, whatever the size of the table; sums per
entry are taken in each task before they are added up.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read_table
from .tables import slices, stored
from .topk import quantised, usable

PARTS, ENTRIES, ROUNDS = 16, 64, 2
LIMIT = 1 << 26  # larger components count as this, so that sums of squares fit 64 bits
BATCH_BYTES = 4 << 20

_STATE = "id long, label int, vector binary, codes binary, distances binary"


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    out = np.zeros((len(points), len(entries)), np.int64)
    for i in range(points.shape[1]):
        out += (points[:, i, None] - entries[None, :, i]) ** 2
    return out


def nearest_entries(points: np.ndarray, entries: np.ndarray, moved: np.ndarray | None = None,
                    codes: np.ndarray | None = None, distances: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and the squared distance to it.

    With ``moved`` (one flag per entry), ``codes`` and ``distances`` hold the nearest entries
    from before the move.
    """
    if moved is None:
        codes, distances = np.zeros(len(points), np.uint8), np.zeros(len(points), np.int64)
        anew = np.ones(len(points), bool)
    else:
        codes, distances = codes.copy(), distances.copy()
        anew = moved[codes]
        active = np.flatnonzero(moved)
        rest = np.flatnonzero(~anew)
        if len(active) and len(rest):
            found = _distances(points[rest], entries[active])
            best = found.argmin(axis=1)
            least, code = found[np.arange(len(rest)), best], active[best]
            better = (least < distances[rest]) | ((least == distances[rest]) & (code < codes[rest]))
            codes[rest[better]], distances[rest[better]] = code[better], least[better]
    if anew.any():
        found = _distances(points[anew], entries)
        best = found.argmin(axis=1)
        codes[anew], distances[anew] = best, found[np.arange(len(best)), best]
    return codes, distances


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def _unpacked(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _assign(books: np.ndarray, before: np.ndarray | None):
    """Code every vector by ``books`` (parts x entries x width), from the codes by ``before`` if given."""
    parts, _, width = books.shape
    moved = None if before is None else (books != before).any(axis=2)

    def run(batches):
        for batch in slices(batches, BATCH_BYTES):
            vectors = _unpacked(batch["vector"], np.int32, parts * width).astype(np.int64)
            codes = np.zeros((len(vectors), parts), np.uint8)
            distances = np.zeros((len(vectors), parts), np.int64)
            if moved is not None:
                old_codes = _unpacked(batch["codes"], np.uint8, parts)
                old_distances = _unpacked(batch["distances"], np.int64, parts)
            for p in range(parts):
                known = () if moved is None else (moved[p], old_codes[:, p], old_distances[:, p])
                codes[:, p], distances[:, p] = nearest_entries(vectors[:, p * width:(p + 1) * width], books[p], *known)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], batch["vector"], _packed(codes), _packed(distances)],
                names=["id", "label", "vector", "codes", "distances"])
    return run


def _sums(parts: int, entries: int, width: int):
    """Per task and entry: its number of parts and the sum of each component."""
    def run(batches):
        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for batch in slices(batches, BATCH_BYTES):
            vectors = _unpacked(batch["vector"], np.int32, parts * width).astype(np.int64)
            codes = _unpacked(batch["codes"], np.uint8, parts)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(sums[p], codes[:, p], vectors[:, p * width:(p + 1) * width])
        p, e = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(counts[p, e], pa.int64()),
             pa.array(list(sums[p, e]), pa.list_(pa.int64()))], names=["part", "entry", "n", "sums"])
    return run


def _moved_books(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry at the floor of its parts' mean; entries without parts stay."""
    parts, entries, width = books.shape
    wide = lambda c: F.sum(c.cast("decimal(20,0)"))
    rows = (state.select("vector", "codes").mapInArrow(_sums(parts, entries, width), "part int, entry int, n long, sums array<long>")
            .groupBy("part", "entry").agg(F.sum("n").alias("n"), *[wide(F.col("sums")[i]).alias(f"s{i}") for i in range(width)]).collect())
    books = books.copy()
    for r in rows:
        books[r["part"], r["entry"]] = [int(r[f"s{i}"]) // r["n"] for i in range(width)]
    return books


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
               rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``id, label, codes, distances`` of every vector, and the codebooks they refer to.

    ``vectors`` has ``id`` (long), ``label`` (int) and ``vector`` (array of long); rows whose
    vector is null take no part.  Codebooks start from the vectors with the smallest ids, so a
    table with fewer vectors than ``entries`` has smaller books.  Shorter vectors are filled up
    with zeros to a common length that ``parts`` divides.  ``codes`` holds one byte and
    ``distances`` one int64 per part; an empty table gives no rows.
    """
    if not 1 <= entries <= 256:
        raise ValueError("codes of one byte tell up to 256 entries apart")
    spark = vectors.sparkSession
    vectors = vectors.filter("vector is not null").select("id", "label", "vector")
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    clamped = F.transform("vector", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x)))
    filled = F.slice(F.concat(clamped, F.array_repeat(F.lit(0).cast("long"), parts * width)), 1, parts * width)
    whole = vectors.select("id", "label", filled.alias("vector"))
    first = whole.filter("id is not null").orderBy("id", "vector").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], "id long, label int, codes binary, distances binary"), np.zeros((parts, 0, width), np.int64)
    books = np.array([r["vector"] for r in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)

    def pack(batches):
        for batch in batches:
            rows = np.asarray(batch["vector"].flatten(), np.int32).reshape(batch.num_rows, parts * width)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], _packed(rows), *[pa.nulls(len(rows), pa.binary())] * 2],
                                             names=["id", "label", "vector", "codes", "distances"])
    state, before = whole.mapInArrow(pack, _STATE), None
    for _ in range(rounds):
        state = stored(state.mapInArrow(_assign(books, before), _STATE), "vector-codes")
        before, books = books, _moved_books(state, books)
    return state.mapInArrow(_assign(books, before), _STATE).drop("vector"), books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components, comma-joined by part, entry and place."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of all embeddings, and how much they lose for each vector and label.

    Components are quantised to floor(256 x); vectors that are null or hold a null or
    non-finite component are left out.
    """
    rows = read_table(spark, data_dir, "embeddings").filter(usable("embedding"))
    codes, books = compressed(rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("int").alias("label"),
                                          quantised("embedding").alias("vector")))

    def totals(batches):
        for batch in batches:
            errors = [int(np.frombuffer(d, np.int64).sum()) for d in batch["distances"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], pa.array([c.hex() for c in batch["codes"].to_pylist()], pa.string()),
                                              pa.array(errors, pa.int64())], names=["vec_id", "label", "code", "error"])
    coded = stored(codes.mapInArrow(totals, "vec_id long, label int, code string, error long"), "coded-vectors")
    by_label = stored(coded.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
