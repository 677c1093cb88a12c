"""Each text and vector operator against a brute-force version, a round trip or held-out rows.

All texts are made up for these tests; so are the names, numbers and addresses in them.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from terracluster.llm import (licences, packing, piece_lattice, quality_votes, repeats, shingle_join, statistic_outliers,
                              surrogates, topk, toxicity)

WORDS = "river stone light under winter garden paper signal market silver quiet engine harbour window copper".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd characters, empty, short and very long texts."""
    base, passage = prose(1, 200), prose(2, 60)
    changed = base.split()
    changed[100] = "changed"
    return {0: base, 1: base, 2: " ".join(changed), 3: prose(3, 80) + " " + passage, 4: passage + "\n" + prose(4, 90),
            5: None, 6: "", 7: " \n\t ", 8: "one two three", 9: "ONE two Three", 10: "żółć 日本語 🎉 é x\x1cy  \n\n z " * 20,
            11: prose(5, 20000), 12: "same word " * 300, 13: "one two three four five", 14: passage[:49], 15: passage[:50]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "a" if i % 2 else None, 7) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_match_brute_force(docs, texts, nothing):
    first = {}
    for i, t in texts.items():
        raw = (t or "").encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
    for row in repeats.find_repeats(docs).collect():
        raw = (texts[row.doc_id] or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49):
            if first[raw[k:k + 50]] < row.doc_id:
                gone[k:k + 50] = b"\1" * 50
        assert repeats.without(row.text, [s.asDict() for s in row.removed]) == bytes(x for x, g in zip(raw, gone) if not g)
    assert repeats.find_repeats(nothing).count() == 0


def test_overlapping_passages_match_brute_force(spark):
    """Fragments around 50 bytes in changing surroundings, over few letters, in several input partitions."""
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choice("ab é") for _ in range(n))
    fragments = [letters(draw.randint(30, 70)) for _ in range(12)] + ["a" * 90]
    texts = {i: "".join(draw.choice(fragments)[draw.randint(0, 9):] + letters(draw.randint(0, 20)) for _ in range(8)) for i in range(80)}
    rows = [(i, t, "mine", "mine", "mine") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, __cut string, row string, keys string").repartition(5)
    first, kept = {}, {}
    for i, t in texts.items():
        raw = t.encode()
        for k in range(len(raw) - 49):
            first.setdefault(raw[k:k + 50], i)
        gone = {j for k in range(len(raw) - 49) if first[raw[k:k + 50]] < i for j in range(k, k + 50)}
        kept[i] = bytes(x for j, x in enumerate(raw) if j not in gone).decode("utf-8", "ignore")
    cut = repeats.cut_repeated_passages(spark, docs, "")
    assert cut.schema.names == docs.schema.names
    assert {r.doc_id: r.text for r in cut.collect()} == {i: t for i, t in kept.items() if t.strip(" ")}
    assert cut.filter("__cut = 'mine' and `row` = 'mine' and `keys` = 'mine'").count() == cut.count()


def test_near_copies_match_brute_force(docs, texts, nothing):
    sets = {}
    for i, t in texts.items():
        w = split(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0:
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copy_groups(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}
    assert shingle_join.near_copy_groups(nothing).count() == 0


def test_small_sets_share_a_subset_exactly_when_they_link():
    for m in range(1, 10):
        for n in range(m, 4 * m // 3 + 1):
            for common in range(m + 1):
                links = 100 * common >= 75 * (m + n - common)
                assert links == (common >= shingle_join.needed(m, n))
            if shingle_join.needed(m, n) <= m:
                assert shingle_join.needed(m, n) in set(shingle_join.subset_sizes(m)) & set(shingle_join.subset_sizes(n))


@pytest.mark.parametrize("small", [0, 6])
def test_linked_sets_share_an_early_key_of_the_smaller(small):
    rng = np.random.default_rng(3)
    shingles = np.sort(rng.integers(1, 2**63, 400, dtype=np.uint64))
    frequent, often = shingles[::3], rng.integers(3, 9, 134)
    rows = []
    for _ in range(300):
        n = int(rng.integers(1, 40))
        one = rng.choice(shingles, n, replace=False)
        other = np.union1d(one[rng.random(n) < 0.93], rng.choice(shingles, int(rng.integers(0, 1 + n // 8)), replace=False))
        rows += [np.sort(one), other]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(rows))), pa.array([r.tobytes() for r in rows], pa.binary())],
                                       names=["doc_id", "shingles"])
    keys = [{} for _ in rows]
    for part in shingle_join._keys(frequent, often, small)([batch]):
        for key, doc, early in zip(*(c.to_pylist() for c in part.columns)):
            keys[doc][key] = early or keys[doc].get(key, False)
    linked = 0
    for i in range(0, len(rows), 2):
        x, y = sorted((i, i + 1), key=lambda d: len(rows[d]))
        common = len(np.intersect1d(rows[x], rows[y]))
        if common and 100 * common >= 75 * (len(rows[x]) + len(rows[y]) - common):
            linked += 1
            assert any(early and key in keys[y] for key, early in keys[x].items())
    assert linked > 100


def test_packing_keeps_every_token_once(docs, texts, nothing):
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(packing.vocabulary_file())
    pieces = packing.pack_documents(docs, packing.vocabulary_file(), 256).toPandas().sort_values(["doc_id", "start"])
    for doc_id, own in pieces.groupby("doc_id"):
        ids = reference.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert set(own.doc_tokens) == {len(ids)}
    assert set(pieces.doc_id) == set(texts)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence.offset + sequence.length
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= 256
    assert packing.pack_documents(nothing, packing.vocabulary_file()).count() == 0


def test_added_tokens_have_their_own_ids():
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(packing.vocabulary_file())
    for text in ("<|endoftext|>", "one  <|endoftext|> \n two<|endoftext|><|endoftext|>", "<|endoftext| >", "a <|endoftext|"):
        ids = np.frombuffer(packing.encoder(packing.vocabulary_file()).encode(text), "<u2").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_parts_go_to_the_cheapest_sequence_with_room():
    pick = random.Random(4)
    lengths = [512] * 400 + [850] * 100 + [pick.randint(1, 500) for _ in range(600)]
    cost = lambda n: packing.LINEAR * n + packing.QUADRATIC * n * n
    count = -(-sum(lengths) // 1024)
    used, spent, whole = [0] * count, [0.0] * count, {}
    for part in sorted(range(len(lengths)), key=lambda p: (-lengths[p], p)):
        n = lengths[part]
        if fitting := [(spent[s], s) for s in range(count) if used[s] + n <= 1024]:
            s = min(fitting)[1]
            whole[part] = [(0, n, s, used[s])]
            used[s] += n
            spent[s] += cost(n)
    placed = packing.assign(lengths, 1024)
    assert {part: placed[part] for part in whole} == whole
    assert [sum(n for _, n, _, _ in pieces) for pieces in placed] == lengths


def test_pieces_equal_sentencepiece(docs, texts):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=model)
    encoded = piece_lattice.encode_documents(docs, model)
    for row in piece_lattice.decode_documents(encoded, model).collect():
        assert np.frombuffer(row.ids, "<i4").tolist() == reference.encode(texts[row.doc_id] or "")
        assert row.text == (texts[row.doc_id] or "")


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(300)} | {300: None, 301: [], 302: [0] * 6}
    rows = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in topk.exact_top_k(rows, rows.filter("id % 50 = 0"), 5).collect()}
    expected = set()
    there = {i: np.r_[v, np.zeros(6 - len(v), int)] for i, v in vectors.items() if v is not None}
    for q in (i for i in there if i % 50 == 0):
        best = sorted((-int(there[q] @ v), i) for i, v in there.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert got == expected
    odd = spark.createDataFrame([([1.0, float("nan")],), ([None],), (None,), ([0.5],)], "v array<double>")
    assert [r[0] for r in odd.select(topk.usable("v")).collect()] == [False, False, False, True]


def test_statistics_match_brute_force(docs, texts):
    for row in statistic_outliers.judge_documents(docs).collect():
        text = texts[row.doc_id] or ""
        w = split(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if split(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(inside))
        assert row.base_failed == (len(w) < 50 or 100 * len(inside) > 50 * len(w))
        assert not (row.base_failed and row.kept)


def test_licence_expressions():
    assert licences.postfix("MIT OR (Apache-2.0 AND GPL-2.0-only WITH Classpath-exception-2.0)") == [
        "MIT", "Apache-2.0", "GPL-2.0-only", "Classpath-exception-2.0", "with", "and", "or"]
    assert licences.evaluate("GPL-3.0-only OR MIT") == ({"gpl", "mit"}, 0.9)
    assert licences.evaluate("GPL-3.0-only AND MIT") == ({"gpl", "mit"}, 0.3)
    for broken in ("", "(", ")", "OR", "MIT OR", "(MIT", "MIT )", "AND (OR"):
        licences.evaluate(broken)
    found = licences._automaton()
    words, places, first, last, base, labels, score, _ = licences.scan_text(
        "Under the GNU  general-public License, or CC BY. SPDX-License-Identifier: BSD-3-Clause", found)
    assert (places, first, last, base, labels) == (2, 2, 7, "cc-by,gpl", "bsd,cc-by,gpl")
    assert licences.scan_text("", found)[:4] == (0, 0, None, None)


def test_surrogates_keep_type_and_identity(spark):
    rows = [(1, "Mrs. Smith wrote to ann@mail.example.org; John Smith called +1 (212) 555-0147."),
            (2, "ann@mail.example.org paid with 4111 1111 1111 1111 from 10.20.30.40, password=hunter22"),
            (None, "ann@mail.example.org"), (3, None), (4, ""), (5, "nothing to hide at 12 o'clock")]
    own = ["key", "Changes", "places", "kind", "value", "made", "n"]
    frame = spark.createDataFrame([(i, t, *own) for i, t in rows], "doc_id long, text string, " + ", ".join(f"{c} string" for c in own))
    changed = surrogates.replace_personal_data(frame, b"key", "n")
    assert changed.columns == frame.columns and changed.select(*own[:-1]).distinct().collect() == [tuple(own[:-1])]
    out = {r.doc_id: r for r in changed.collect()}
    gone = ["Smith", "ann@", "555-0147", "4111", "10.20.30.40", "hunter22", "John"]
    assert not any(value in (r.text or "") for r in out.values() for value in gone)
    name = re.search(r"Mrs\. (\w+)", out[1].text)[1]
    assert f" {name} called +1 (" in out[1].text
    assert out[None].text == out[2].text.split()[0] and out[None].text in out[1].text
    card = [int(c) for c in re.search(r"with ([\d ]+) from", out[2].text)[1] if c.isdigit()]
    assert surrogates._luhn(card) % 10 == 0
    assert (out[3].text, out[4].text, out[5].text) == (None, "", rows[5][1])


def test_names_are_replaced_wherever_they_stand(spark):
    # Made-up people.
    text = ("Clark was late. Emily Clark met John Smith. Smith's car was red; John paid, Emily-Clark did not. "
            "Mrs. Thomas and Mary Ann Miller saw Ann. Smithson stayed.")
    frame = spark.createDataFrame([(1, text), (2, "Smith and Emily are words here.")], "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(frame, b"key", "n").collect()}
    pattern = re.sub(r"(Clark|Emily|John|Smith|Thomas|Mary|Ann|Miller)\b", r"(?P<\1>X)", re.escape(text).replace("\\ ", " "))
    seen = set()
    pattern = re.sub(r"\(\?P<(\w+)>X\)", lambda m: f"(?P={m[1]})" if m[1] in seen else seen.add(m[1]) or rf"(?P<{m[1]}>\w+)", pattern)
    made = re.fullmatch(pattern, out[1].text).groupdict()
    assert len(set(made.values())) == len(made) == 8 and all(name != value for name, value in made.items())
    assert (out[1].n, out[2].text) == (14, "Smith and Emily are words here.")


def test_surrogates_need_the_key(spark):
    settings = {}
    for secret in (None, None, "one", "one", "two"):
        if secret:
            spark.conf.set(surrogates.KEY_SETTING, secret)
        settings.setdefault(secret, []).append(surrogates.surrogate(surrogates.surrogate_key(spark), "ssn", "123-45-6789"))
    spark.conf.unset(surrogates.KEY_SETTING)
    assert settings[None][0] != settings[None][1]
    assert settings["one"][0] == settings["one"][1] != settings["two"][0]


def test_surnames_can_be_spoken():
    # Made-up people.
    for name, form in (("Smith", "([B-W][a-z]?[aeiou]){1}([b-w]{1,2}[aeiou])+[a-z]{1,2}"), ("Иванова", "[А-Я][аеиоу]([а-я][аеиоу])+[а-я]а"),
                       ("Miller-Jones", "[A-Z][a-z]{3,}-[A-Z][a-z]{3,}")):
        assert all(re.fullmatch(form, surrogates.surrogate(bytes([i]), "surname", name)) for i in range(50))


def test_texts_full_of_entities_take_time_in_proportion():
    text = "ann@mail.example.org and 10.20.30.40, " * 20000  # made-up addresses
    assert len(list(surrogates.find_entities(text, surrogates._name_marks()))) == 40000


def test_given_names_stand_in_one_list_only():
    names = [name for some in surrogates.GIVEN_NAMES.values() for name in some]
    assert len(names) == len(set(names))


def test_shared_surrogates_are_drawn_again(spark):
    values = [(k, v) for k in ("ssn",) for v in ("123-45-6789", "987-65-4321")] + [("surname", f"L{c}") for c in "aeiou"]
    made = surrogates.assign_surrogates(spark.createDataFrame(values, "kind string, value string"), b"key").collect()
    assert len({(r.kind, r.made) for r in made}) == len(values)
    assert not {(r.kind, r.made) for r in made} & set(values)


@pytest.mark.parametrize("query, label, threshold, right", [
    (quality_votes.document_quality, "quality", 0.3, 0.95),
    (toxicity.document_toxicity, "toxic", 0.5, 0.8)])  # a few hundred toxic documents to learn four languages from
def test_held_out_documents_are_judged_well(spark, data_root, query, label, threshold, right):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = query(spark, folder).join(labels, "doc_id").filter("held_out").select("score", "predicted", label).toPandas()
    assert ((rows.score >= threshold) == (rows.predicted == 1)).all() and rows.score.between(0, 1).all()
    for value in (0, 1):
        assert (rows.predicted[rows[label] == value] == value).mean() >= right


def test_lexicon_does_not_depend_on_partitions(spark):
    # Made-up documents: "scoundrel" stands in toxic ones only, "ordinary" in as many others.
    rows = [(f"word{i} " + ("ordinary " if i % 100 < 20 else "") + ("scoundrel" if i % 2 and i % 100 < 60 else ""), i % 2)
            for i in range(400)]
    sample = spark.createDataFrame(rows, "text string, label int")
    mixed, apart = map(toxicity.learn_lexicon, (sample.repartition(1), sample.repartitionByRange(2, "label")))
    assert mixed == apart and " scoundrel " in apart and " ordinary " not in apart


def test_scores_without_labels(docs, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert {r.score for r in toxicity.score_toxicity(docs, none).collect()} == {0.0}
    votes = quality_votes.fit_votes(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert {r.score for r in quality_votes.score_quality(docs, votes).collect()} == {0.5}
