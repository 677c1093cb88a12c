"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import random

import numpy as np

from terracluster.llm import vector_codes as vc

VECTORS = "id long, label int, vector array<long>, codes string"


def brute_force(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[0] is None, r[0] or 0))
    width = len(rows[0][2]) // parts
    split = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[split(r[2])[p] for r in rows[:entries]] for p in range(parts)]
    near = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for r in rows:
                members.setdefault(near(split(r[2])[p], books[p])[1], []).append(split(r[2])[p])
            for e, xs in members.items():
                books[p][e] = [sum(c) // len(xs) for c in zip(*xs)]
    coded = [(r[0], r[1], [near(x, b) for x, b in zip(split(r[2]), books)]) for r in rows]
    return sorted(((i, l, bytes(e for _, e in c).hex(), [d for d, _ in c]) for i, l, c in coded), key=repr), books


def coded(spark, rows, **sizes):
    frame, books = vc.compressed(spark.createDataFrame(rows, VECTORS), **sizes)
    return sorted(((r["id"], r["label"], r["codes"].hex(), np.frombuffer(r["distances"], np.int64).tolist())
                   for r in frame.collect()), key=repr), books


def test_codes_and_books_equal_plain_rounds(spark):
    draw = random.Random(3)
    for rounds, span in ((0, 3), (1, 3), (2, 3), (3, 40)):  # a small span gives many ties
        rows = [(i, draw.choice([None, 0, 1]), [draw.randint(-span, span) for _ in range(8)], "x") for i in range(150)]
        rows += [rows[5], (500, 1, None, "x"), (501, 1, rows[0][2], "x")]
        found, books = coded(spark, rows, parts=4, entries=7, rounds=rounds)
        expected, plain = brute_force(rows, 4, 7, rounds)
        assert found == expected
        assert books.tolist() == plain


def test_few_short_and_missing_vectors(spark):
    found, books = coded(spark, [(2, None, [5, 5, 5], None), (1, None, [1], None), (None, None, [1], None)], parts=2, entries=4, rounds=1)
    assert books.tolist() == [[[1, 0], [5, 5]], [[0, 0], [5, 0]]]
    assert [(r[0], r[2], r[3]) for r in found] == [(1, "0000", [0, 0]), (2, "0101", [0, 0]), (None, "0000", [0, 0])]
    assert coded(spark, []) [0] == []


def test_huge_components_do_not_overflow(spark):
    rows = [(i, 0, [(-1) ** i * 2 ** 62] * 64, None) for i in range(4)]
    found, _ = coded(spark, rows, entries=2)
    assert [r[3] for r in found] == [[0] * 16] * 4


def test_embeddings_of_all_labels(spark, odd_dir):
    rows = vc.embedding_codes(spark, odd_dir).collect()
    table = [(r["vec_id"], r["label"], [int(np.floor(256 * float(x))) for x in r["embedding"]], None)
             for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
             if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    expected, books = brute_force(table, 16, 64, 2)
    by_label = {}
    for _, label, _, errors in expected:
        by_label[label] = by_label.get(label, 0) + sum(errors)
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in rows) == sorted(
        (i, c, sum(e), by_label[l]) for i, l, c, e in expected)
    assert {r["codebooks_sha256"] for r in rows} == {vc.books_digest(np.array(books))}
