"""Exact top-k search by inner product over integer-quantised vectors.

Queries and candidates are cut into blocks and every query block meets every candidate
block once.  Within such a pair of blocks the candidates form an inverted index: one
posting list per dimension with the candidates whose component there is not zero.  Each
query adds its weighted posting lists, dimension by dimension, to a dense array of scores;
a partition selection keeps its best k.  A final ranking merges the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..jobs.common import read_table

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 32768    # scored 64 at a time; every candidate is sent once per block


def quantised(vector: str | Column, scale: int = 256) -> Column:
    """Each component x as the integer floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))


def usable(vector: str | Column) -> Column:
    """True for vectors that are not null and hold finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def _postings(vectors: list[np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per dimension the rows with a component other than zero, and those components."""
    rows = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
    terms = np.concatenate([np.arange(len(v)) for v in vectors]) if vectors else np.zeros(0, int)
    weights = np.concatenate(vectors) if vectors else np.zeros(0, np.int64)
    there = weights != 0
    rows, terms, weights = rows[there], terms[there], weights[there]
    order = np.argsort(terms, kind="stable")
    rows, terms, weights = rows[order], terms[order], weights[order]
    cuts = np.flatnonzero(np.diff(terms)) + 1
    return {int(t[0]): (r, w) for t, r, w in
            zip(np.split(terms, cuts), np.split(rows, cuts), np.split(weights, cuts)) if len(t)}


def _best(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id; ``ids`` ascend."""
    open_ = np.flatnonzero(ids != own)
    s = scores[open_]
    if len(s) <= k:
        return open_
    least = np.partition(s, len(s) - k)[len(s) - k]
    above = open_[s > least]
    return np.concatenate([above, open_[s == least][:k - len(above)]])


def _score_blocks(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        is_query = table["is_query"].to_numpy()
        ids = table["id"].to_numpy()
        column = pa.concat_arrays(table["vector"].chunks)
        ends = np.cumsum(column.value_lengths().to_numpy())
        parts = column.flatten().fill_null(0).to_numpy()
        vectors = [parts[a:b] for a, b in zip(np.r_[0, ends], ends)]
        rows = np.flatnonzero(~is_query)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        found, postings = ids[rows], _postings([vectors[r] for r in rows])
        queries = np.flatnonzero(is_query)
        out = []
        for start in range(0, len(queries), 64):
            group = queries[start:start + 64]
            width = max((len(vectors[q]) for q in group), default=0)
            weights = np.zeros((width, len(group)), np.int64)
            for j, q in enumerate(group):
                weights[:len(vectors[q]), j] = vectors[q]
            scores = np.zeros((len(rows), len(group)), np.int64)
            for term, (at, weight) in postings.items():
                if term < width and weights[term].any():
                    scores[at] += weight[:, None] * weights[term][None, :]
            for j, q in enumerate(group):
                best = _best(found, column := np.ascontiguousarray(scores[:, j]), ids[q], k)
                out.append((np.full(len(best), ids[q]), found[best], column[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)
    return run


def _narrowest(least: int | None, most: int | None) -> str:
    """The smallest integer type that holds both numbers."""
    return next(name for name, bits in (("tinyint", 7), ("smallint", 15), ("int", 31), ("bigint", 63))
                if -(1 << bits) <= (least or 0) and (most or 0) < 1 << bits)


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for every query.

    Both inputs hold ``id`` (long) and ``vector`` (array of long).  Returns ``query_id,
    rank`` (from 1), ``vec_id, score``; ties go to the smaller id, and a query never finds
    candidates of its own id.  A query with fewer candidates gets all of them.  Rows with
    a null id or vector take no part; vectors may differ in length, missing components
    count as zero.  Empty inputs give an empty result.
    """
    there = F.col("id").isNotNull() & F.col("vector").isNotNull()
    candidates, queries = candidates.filter(there), queries.filter(there)
    facts = [F.count("*").alias("n"), F.min(F.array_min("vector")).alias("least"), F.max(F.array_max("vector")).alias("most")]
    of_candidates, of_queries = candidates.agg(*facts).first(), queries.agg(*facts).first()
    lanes = max(1, -(-of_candidates.n // CANDIDATE_BLOCK))
    blocks = max(1, -(-of_queries.n // QUERY_BLOCK))
    # Vectors are copied to every block they meet, so they travel in the smallest type.
    packed = lambda df, facts: df.select("id", F.col("vector").cast(f"array<{_narrowest(facts.least, facts.most)}>").alias("vector"))
    candidates, queries = packed(candidates, of_candidates), packed(queries, of_queries)
    spread = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    both = (candidates.select(F.lit(False).alias("is_query"), "id", "vector", spread(lanes).alias("lane"),
                              every(blocks).alias("block"))
            .unionByName(queries.select(F.lit(True).alias("is_query"), "id", "vector", every(lanes).alias("lane"),
                                        spread(blocks).alias("block"))))
    scored = both.groupBy("lane", "block").applyInArrow(_score_blocks(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five embeddings are most alike to every fiftieth one?

    Components are quantised to floor(256 x); vectors that are null or hold a null or
    non-finite component take no part.
    """
    rows = read_table(spark, data_dir, "embeddings").filter(usable("embedding"))
    vectors = rows.select(F.col("vec_id").alias("id"), quantised("embedding").alias("vector"))
    return exact_top_k(vectors, vectors.filter("id % 50 = 0"), 5)
