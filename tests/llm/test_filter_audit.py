"""Filter interactions against a brute-force run of every order."""

from itertools import permutations

from terracluster.llm import filter_audit as fa

DOCS = "doc_id long, part string, text string, extra string"
LABELS = "doc_id long, quality int, toxic int"


def failures(row, rows):
    _, _, text, *_ = row
    text = text or ""
    words = text.encode().split()
    return "".join(name for name, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
        "E": any((r[2] or "") == text and r[0] is not None and row[0] is not None and r[0] < row[0] for r in rows)}.items() if fails)


def brute_force(rows, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    out = {}
    for part in {r[1] for r in rows}:
        docs = [(r[0], failures(r, rows)) for r in rows if r[1] == part]
        first = {f: 0 for f in fa.FILTERS}
        found = {}
        for order in map("".join, permutations(fa.FILTERS)):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                first[f] += len(gone)
                found[order, step] = (len(left), len(gone), sum(f in fs for _, fs in docs) - len(gone), sum(fs == f for _, fs in docs),
                                      sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
        out |= {(part, *key): (*row, first[key[0][key[1] - 1]]) for key, row in found.items()}
    return out


def audit(spark, rows, labels):
    found = fa.all_orders(fa.failure_counts(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS))).collect()
    result = {tuple(r)[:3]: tuple(r)[3:] for r in found}
    assert len(result) == len(found)
    return result


def words(n, kinds, start=0):
    return " ".join(f"w{i % kinds + start}" for i in range(n))


def test_every_order_equals_brute_force(spark):
    rows = [(1, "a", words(60, 60), None), (2, "a", words(60, 60), None), (3, "b", words(60, 60), None), (3, "b", words(60, 60), None),
            (4, "a", words(49, 49), None), (5, "a", words(50, 32), None), (6, "a", words(100, 65), None), (7, "b", "HELLO | there", None),
            (8, "", None, None), (9, "", "", None), (10, "b", "é ü\x85x " * 60, None), (11, "b", words(60, 60, 5) + " $", None),
            (None, "b", words(60, 60), None), (12, "c", words(5000, 5000) + " ABC", None), (13, "b", "A" + "b" * 19, None)]
    labels = [(1, 1, 0), (2, 1, 1), (2, 1, 1), (4, 1, None), (5, 0, 1), (7, None, 1), (3, 1, 0), (99, 1, 1)]
    assert audit(spark, rows, labels) == brute_force(rows, labels)


def test_matrix_counts_words_under_global_numbers(spark):
    import numpy as np
    texts = {1: "b a b", 2: "c b", 3: None, 4: "B\tb"}
    docs = spark.createDataFrame([(i, "s", t, None) for i, t in texts.items()], DOCS).repartition(3)
    matrix, dictionary = fa.term_matrix(docs)
    words = {r["number"]: r["word"] for r in dictionary.collect()}
    assert sorted(words) == list(range(4)) and sorted(words.values()) == ["B", "a", "b", "c"]
    found = {}
    for shard in matrix.collect():
        ends, columns = np.frombuffer(shard["row_ends"], np.int64), np.frombuffer(shard["columns"], np.int64)
        counts = np.frombuffer(shard["counts"], np.int32)
        for doc, a, b in zip(shard["documents"], [0, *ends], ends):
            found[doc["doc_id"]] = sorted(words[c] for c, n in zip(columns[a:b], counts[a:b]) for _ in range(n))
    assert found == {i: sorted((t or "").split()) for i, t in texts.items()}


def test_empty_table(spark):
    assert audit(spark, [], []) == {}
