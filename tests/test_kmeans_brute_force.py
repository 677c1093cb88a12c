"""Fits checked against a brute-force k-means written directly in NumPy.

The inputs are the library's own parsed or scaled vectors (checked against SQL
elsewhere); the start, the assignment and the mean update are recomputed here from
the rules alone: MD5 start keys, nearest center with the lowest id on ties, an
empty cluster keeping its center, and the 1e-4 stop rule.
"""

from __future__ import annotations

import hashlib
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from terracluster.jobs import datasets, margins, sensor, vectors
from terracluster.plans import grouped
from terracluster.plans import lloyd as km
from terracluster.plans.pruned import fit_pruned


def _int4(x: float) -> int:
    return int(Decimal(repr(float(x) * 1e4)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def hash_start(x: np.ndarray, k: int) -> np.ndarray:
    keyed = {}
    for row in x:
        key = hashlib.md5(",".join(str(_int4(v)) for v in row).encode()).hexdigest()
        keyed.setdefault(key, row)
    return np.array([keyed[key] for key in sorted(keyed)[:k]], dtype=np.float64)


def nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1), d.min(axis=1)


def brute_lloyd(x, c, max_iter=30, tol=1e-4, integer_means=False):
    c = c.copy()
    for _ in range(max_iter):
        best, _ = nearest(x, c)
        new = c.copy()
        for j in range(len(c)):
            hit = best == j
            if hit.any():
                if integer_means:
                    new[j] = np.array([sum(_int4(v) for v in x[hit, i]) for i in range(x.shape[1])]) / hit.sum() / 1e4
                else:
                    new[j] = x[hit].mean(axis=0)
        shift = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if shift <= tol:
            break
    best, dist = nearest(x, c)
    return c, np.bincount(best, minlength=len(c)), dist.sum()


def check_fit(rows, centers, counts, tol=1e-7):
    rows = sorted(rows, key=lambda r: r["cluster"])
    assert [r["cluster"] for r in rows] == list(range(len(centers)))
    for r, c, n in zip(rows, centers, counts):
        assert int(r["n"]) == int(n)
        assert np.allclose(r["center"], c, rtol=0, atol=tol)


def vector_matrix(spark, data_dir):
    parsed = vectors.parse_vector_lines(spark, data_dir).filter("valid").select("features").toPandas()
    return np.array(parsed["features"].tolist(), dtype=np.float64)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fit_kmeans_hash(spark, data_dir):
    x = vector_matrix(spark, data_dir)
    c, n, _ = brute_lloyd(x, hash_start(x, 3))
    check_fit(vectors.fit_kmeans_hash(spark, data_dir).collect(), c, n)


def test_kmeans_cost_by_k(spark, data_dir):
    x = vector_matrix(spark, data_dir)
    got = {r["k"]: r["wssse"] for r in vectors.kmeans_cost_by_k(spark, data_dir).collect()}
    assert sorted(got) == list(range(2, 9))
    for k in range(2, 9):
        _, _, cost = brute_lloyd(x, hash_start(x, k))
        assert got[k] == pytest.approx(cost, rel=1e-9, abs=1e-9)


def test_pruned_fit_matches_plain(spark, data_dir):
    x = vector_matrix(spark, data_dir)
    c, n, _ = brute_lloyd(x, hash_start(x, 3))
    check_fit(margins.fit_pruned(spark, data_dir).collect(), c, n)
    row = margins.pruned_vs_full_agreement(spark, data_dir).first()
    assert row["n_vectors"] == len(x) and row["n_disagree"] == 0


def test_fit_kmeans_given_centers(spark, data_dir):
    scaled = sensor.scale_sensor_log(spark, data_dir).toPandas()
    x = scaled[["light", "temp", "humi", "soiltemp", "soilhumi"]].to_numpy(dtype=np.float64)
    stored = pd.read_parquet(os.path.join(data_dir, "centers.parquet"))
    k6 = stored[stored["model_name"] == "scaled_k6"].drop_duplicates("cluster").sort_values("cluster")
    c, n, _ = brute_lloyd(x, np.array(k6["center"].tolist(), dtype=np.float64))
    check_fit(sensor.fit_kmeans_given_centers(spark, data_dir).collect(), c, n)


def test_kmeans_lineitem_hash(spark, data_dir):
    x = datasets.scale_lineitem_features(spark, data_dir).toPandas().to_numpy(dtype=np.float64)
    c, n, _ = brute_lloyd(x, hash_start(x, 3), max_iter=5, tol=-1.0, integer_means=True)
    check_fit(datasets.kmeans_lineitem_hash(spark, data_dir).collect(), c, n, tol=1e-12)


def _embeddings(data_dir):
    emb = pd.read_parquet(os.path.join(data_dir, "embeddings.parquet"))
    keep = emb["embedding"].map(lambda e: e is not None and len(e) == 64
                                and bool(np.isfinite(np.asarray(e, dtype=np.float64)).all()))
    emb = emb[keep]
    return np.array(emb["embedding"].map(lambda e: np.asarray(e, dtype=np.float64)).tolist()), emb["label"].to_numpy()


def test_kmeans_embeddings(spark, data_dir):
    x, _ = _embeddings(data_dir)
    c, n, _ = brute_lloyd(x, hash_start(x, 10))
    check_fit(datasets.kmeans_embeddings(spark, data_dir).collect(), c, n)


def test_embeddings_label_purity(spark, data_dir):
    x, labels = _embeddings(data_dir)
    c, _, _ = brute_lloyd(x, hash_start(x, 10))
    best, _ = nearest(x, c)
    want = {}
    for j in np.unique(best):
        members = pd.Series(labels[best == j]).dropna()
        if len(members):
            counts = members.value_counts()
            top = int(min(v for v, cnt in counts.items() if cnt == counts.max()))
            want[int(j)] = (int((best == j).sum()), top, counts.max() / (best == j).sum())
        else:
            want[int(j)] = (int((best == j).sum()), None, 0.0)
    got = {r["cluster"]: (r["n"], r["top_label"], r["purity"])
           for r in datasets.embeddings_label_purity(spark, data_dir).collect()}
    assert set(got) == set(want)
    for j, (n, top, purity) in want.items():
        assert got[j][0] == n and got[j][1] == top
        assert got[j][2] == pytest.approx(purity)


def test_kmeans_per_node(spark, data_dir):
    scaled = sensor.scale_sensor_log(spark, data_dir).toPandas()
    log = pd.read_parquet(os.path.join(data_dir, "sensor_log.parquet"), columns=["line_id", "node_id"])
    rows = scaled.merge(log.drop_duplicates("line_id"), on="line_id")
    rows = rows[rows["node_id"].notna()]
    want = {}
    for node, g in rows.groupby("node_id"):
        x = g[["light", "temp", "humi", "soiltemp", "soilhumi"]].to_numpy(dtype=np.float64)
        c, n, _ = brute_lloyd(x, hash_start(x, 2))
        for j in range(len(c)):
            want[(int(node), j)] = (c[j], int(n[j]))
    got = {(r["node_id"], r["cluster"]): (r["center"], r["n"])
           for r in datasets.kmeans_per_node(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, (c, n) in want.items():
        assert got[key][1] == n
        assert np.allclose(got[key][0], c, rtol=0, atol=1e-7)


def test_kmeans_per_node_with_spread_groups(spark, small_dir, monkeypatch):
    monkeypatch.setattr(grouped, "BROADCAST_ROWS", 0)
    test_kmeans_per_node(spark, small_dir)


def test_pruned_fit_of_wide_vectors_matches_plain(spark, small_dir):
    pts = km.prepare_points(datasets.embedding_vectors(spark, small_dir), 64)
    start = km.hash_seeds(pts, 4)
    plain, pruned = km.lloyd(pts, start), fit_pruned(pts, start, width=0.05)
    pts.unpersist()
    assert len(pruned.trace) > 1
    assert np.allclose(plain.model.centers, pruned.model.centers, rtol=0, atol=1e-9)
