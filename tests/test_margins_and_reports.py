"""Margin passes, fit traces, written reports and cluster files against their rules in NumPy."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter
from hashlib import md5
from math import comb, sqrt

import numpy as np
import pandas as pd
import pytest

from terracluster.jobs import choices, margins, nodes, sensor, vectors
from terracluster.operators.distances import load_model
from terracluster.session import checkpoint_root
from terracluster.sources.sensor_log import FEATURES

from .test_kmeans_brute_force import _int4, brute_lloyd, hash_start, nearest


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def known(spark, data_dir):
    """Ids and vectors of the readable lines."""
    rows = vectors.parse_vector_lines(spark, data_dir).filter("valid").toPandas()
    return rows.vec_line_id.tolist(), np.array(rows.features.tolist())


def stored_centers(data_dir, name="scaled_k3"):
    table = pd.read_parquet(os.path.join(data_dir, "centers.parquet"))
    rows = table[table.model_name == name].drop_duplicates("cluster").sort_values("cluster")
    return np.array(rows.center.tolist())


def newest(spark, *name):
    """The folder that the last call wrote under this name."""
    return max(glob.glob(os.path.join(checkpoint_root(spark), "terracluster", *name, "*")), key=os.path.getmtime)


def lines_of(folder):
    return [line.rstrip("\n") for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8")]


def plain_pass(x, centers):
    """cluster, margin, band, tag and settled of every vector, by the rules."""
    width = sqrt(5) / 3
    d = ((x[:, None, :] - centers[None]) ** 2).sum(axis=2)
    order = np.argsort(d, axis=1, kind="stable")
    at = np.arange(len(x))
    margin = np.sqrt(d[at, order[:, 1]]) - np.sqrt(d[at, order[:, 0]])
    band = [next((b for b in range(3) if m <= (b + 1) * width), None) for m in margin]
    means = [x[[b == c for b in band]].mean(axis=0) for c in set(band) - {None}]
    drift = 2 * sqrt(max(((m - centers) ** 2).sum(axis=1).min() for m in means))
    tag = [None if b is None else b * width - drift for b in band]
    return [(int(c), m, b, t, t is not None and t > 0) for c, m, b, t in zip(order[:, 0], margin, band, tag)]


def check_rows(got, ids, wanted):
    ordered = lambda rows: sorted(rows, key=lambda r: tuple((v is not None, round(v, 9) if v is not None else 0) for v in r))
    got, wanted = ordered(map(tuple, got)), ordered((i, *w) for i, w in zip(ids, wanted))
    assert len(got) == len(wanted)
    for g, w in zip(got, wanted):
        assert all(a is b is None or a == pytest.approx(b, abs=1e-9) for a, b in zip(g, w)), (g, w)


def check_split(spark, name, got):
    """Both written parts together hold every row once, each on its side."""
    folder = newest(spark, name)
    for part, settled in (("settled", True), ("recheck", False)):
        rows = spark.read.parquet(f"{folder}/{part}").collect()
        assert Counter(rows) == Counter(r for r in got if r.settled == settled)


def test_bands_and_split_of_a_stored_model(spark, data_dir, known):
    ids, x = known
    wanted = plain_pass(x, stored_centers(data_dir))
    check_rows(margins.band_tags(spark, data_dir).collect(), ids, [(b, t) for _, _, b, t, _ in wanted])
    got = margins.split_settled(spark, data_dir).collect()
    check_rows(got, ids, [(c, s) for c, _, _, _, s in wanted])
    check_split(spark, "split_settled", got)


def test_margin_pass_after_a_warm_start(spark, data_dir, known):
    ids, x = known
    warm, _, _ = brute_lloyd(x, hash_start(x, 3), max_iter=1)
    got = margins.margin_pass(spark, data_dir).collect()
    check_rows(got, ids, plain_pass(x, warm))
    check_split(spark, "margin_pass", got)


def test_drift_by_id(spark, data_dir, known):
    old = stored_centers(data_dir)
    new, _, _ = brute_lloyd(known[1], old, max_iter=1)
    shift = np.sqrt(((new - old) ** 2).sum(axis=1)).max()
    assert tuple(margins.center_drift_by_id(spark, data_dir).first()) == pytest.approx((2 * shift, shift))


def test_trace_follows_every_iteration(spark, data_dir, known):
    x = known[1]
    centers = hash_start(x, 3)
    rows = vectors.kmeans_iteration_trace(spark, data_dir).orderBy("iteration").collect()
    for i, row in enumerate(rows):
        moved, _, _ = brute_lloyd(x, centers, max_iter=1)
        shift = np.sqrt(((moved - centers) ** 2).sum(axis=1)).max()
        assert row == (i + 1, pytest.approx(nearest(x, centers)[1].sum()), pytest.approx(shift, abs=1e-9))
        centers = moved
    assert len(rows) == 30 or shift <= 1e-4


@pytest.mark.parametrize("job", [vectors.cluster_report, vectors.cluster_vector_file])
def test_reports_and_member_files(spark, data_dir, known, job):
    x = known[1]
    centers, counts, cost = brute_lloyd(x, hash_start(x, 3))
    got = sorted(job(spark, data_dir).collect())
    assert [(r.cluster, r.n) for r in got] == list(enumerate(counts))
    assert np.allclose([r.center for r in got], centers, atol=1e-7) and all(r.wssse == pytest.approx(cost) for r in got)
    folder = newest(spark, job.__name__)
    report = sorted(map(json.loads, "".join(open(p).read() for p in glob.glob(f"{folder}/report/part-*")).splitlines()), key=lambda r: r["cluster"])
    assert [(r["cluster"], r["n"], r["wssse"]) for r in report] == [(r.cluster, r.n, r.wssse) for r in got]
    if "invalid_lines" in report[0]:
        assert report[0]["invalid_lines"] == vectors.quarantine_vector_lines(spark, data_dir).count()
    for c, n in enumerate(counts):
        lines = lines_of(f"{folder}/clusters/cluster={c}")
        assert lines[0] == f"=== cluster {c} ===" and len(lines) == n + 1


def test_cluster_files_read_back_as_written(spark, data_dir, known):
    x = known[1]
    labels, _ = nearest(x, stored_centers(data_dir))
    got = Counter((r.cluster, tuple(r.features)) for r in vectors.write_cluster_files(spark, data_dir).collect())
    assert got == Counter((int(c), tuple(v)) for c, v in zip(labels, x))
    for c in range(3):
        lines = lines_of(newest(spark, "write_cluster_files") + f"/cluster={c}")
        assert lines[0] == f"=== cluster {c} ===" and all(line[0] == "[" and " " not in line for line in lines[1:])


def test_vector_text_has_one_line_per_reading(spark, data_dir):
    wanted = Counter(tuple(r) for r in sensor.scale_sensor_log(spark, data_dir).select(*FEATURES).collect())
    assert Counter(tuple(r.features) for r in sensor.write_vector_text(spark, data_dir).collect()) == wanted
    lines = lines_of(newest(spark, "write_vector_text"))
    assert Counter(tuple(map(float, line.split("\t"))) for line in lines) == wanted


def test_clean_readings_leave_out_repeats_and_faults(spark, data_dir):
    raw = np.array(nodes.unique_readings(spark, data_dir).select(*FEATURES).collect(), float)
    faulty = np.isin(raw, [-999, 9999]).any(axis=1)
    x = raw[~faulty]
    lo, hi = np.minimum(x.min(axis=0), 0), np.maximum(x.max(axis=0), 0)
    got = sorted(choices.cluster_clean_readings(spark, data_dir).collect())
    folder = newest(spark, "clean_readings")
    scaled = np.array([list(map(float, line.split("\t"))) for line in lines_of(f"{folder}/vectors")])
    order = lambda m: m[np.lexsort(m.T)]
    assert np.allclose(order(scaled), order(np.floor((x - lo) / np.where(hi > lo, hi - lo, 1) * 1e4 + 0.5) / 1e4), atol=1.01e-4)
    centers, counts, _ = brute_lloyd(scaled, hash_start(scaled, 3))
    assert [r.n for r in got] == counts.tolist()
    assert np.allclose([r[2:] for r in got], lo + centers * (hi - lo), rtol=1e-6)
    reasons = Counter(r.reason for r in spark.read.parquet(f"{folder}/quarantine").collect())
    assert reasons.pop("sensor_fault", 0) == faulty.sum()
    assert sum(reasons.values()) == sensor.quarantine_log_lines(spark, data_dir).count()


def test_best_of_ten_starts(spark, data_dir, known):
    x = known[1]
    text = {",".join(str(_int4(v)) for v in row): row for row in x}
    fits = []
    for s in range(10):
        start = np.array([text[t] for t in sorted(text, key=lambda t: md5(f"{s}:{t}".encode()).hexdigest())[:3]])
        centers, _, cost = brute_lloyd(x, start)
        fits.append((nearest(x, centers)[0], cost, centers))
    rows = choices.kmeans_best_start(spark, data_dir).orderBy("start").collect()
    assert [r.cost for r in rows] == pytest.approx([cost for _, cost, _ in fits])
    best = next(r.start for r in rows if r.cost <= min(r.cost for r in rows) * (1 + 1e-9))
    assert [r.start for r in rows if r.best] == [best] and rows[best].agreement == 1
    pairs = lambda *labels: sum(comb(n, 2) for n in Counter(zip(*labels)).values())
    for row, (labels, _, _) in zip(rows, fits):
        a, b = pairs(fits[best][0]), pairs(labels)
        chance = a * b / comb(len(x), 2)
        assert row.agreement == pytest.approx((pairs(fits[best][0], labels) - chance) / ((a + b) / 2 - chance))
    model = load_model(spark.read.parquet(newest(spark, "best_start")), "best_start")
    assert np.allclose(model.centers, fits[best][2], atol=1e-7)
