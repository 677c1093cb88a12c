"""The streaming model against a brute-force replay of its update rule, the restart
law, and the laws of the randomized batch fit."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from terracluster.jobs import streams, vectors
from terracluster.operators.distances import Model
from terracluster.session import work_path
from terracluster.sources.stream_lines import labeled_point, training_vector
from terracluster.streaming import hourly, kmeans
from terracluster.streaming.kmeans import random_start

from .test_kmeans_brute_force import nearest, vector_matrix


def replay(batches, centers, weights, decay):
    """Apply the streaming update batch by batch, in NumPy."""
    c, w = centers.copy(), weights.copy()
    for x in batches:
        best, _ = nearest(x, c)
        for j in range(len(c)):
            hit = best == j
            m = int(hit.sum())
            new_w = decay * w[j] + m
            if m > 0:
                c[j] = (decay * w[j] * c[j] + x[hit].sum(axis=0)) / new_w
            w[j] = new_w
        big, small = int(np.argmax(w)), int(np.argmin(w))
        if w[small] < 1e-8 * w[big]:
            mean_w = (w[big] + w[small]) / 2.0
            w[big] = w[small] = mean_w
            x0 = c[big].copy()
            p = 1e-14 * np.maximum(np.abs(x0), 1.0)
            c[big], c[small] = x0 + p, x0 - p
    return c, w


def training_batches(spark, data_dir):
    parsed = streams.parse_training_stream(spark, data_dir).toPandas()
    lines = pd.read_parquet(os.path.join(data_dir, "train_lines.parquet"), columns=["tl_id", "file_mtime"])
    rows = parsed.merge(lines, on="tl_id")
    hour = pd.to_datetime(rows["file_mtime"], utc=True).dt.floor("h")
    rows = rows.assign(hour=hour)
    return [np.array(g["features"][g["valid"]].tolist(), dtype=np.float64).reshape(-1, 5)
            for _, g in rows.groupby("hour", sort=True)]


def stored(data_dir, name):
    c = pd.read_parquet(os.path.join(data_dir, "centers.parquet"))
    c = c[c["model_name"] == name].drop_duplicates("cluster").sort_values("cluster")
    return np.array(c["center"].tolist(), dtype=np.float64), c["weight"].to_numpy(dtype=np.float64)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def check_model(rows, centers, weights):
    rows = sorted(rows, key=lambda r: r["cluster"])
    assert [r["cluster"] for r in rows] == list(range(len(centers)))
    for r, c, w in zip(rows, centers, weights):
        assert np.allclose(r["center"], c, rtol=0, atol=1e-9)
        assert r["weight"] == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_train_stream_model(spark, data_dir):
    c0, _ = stored(data_dir, "stream_k3_fresh")
    c, w = replay(training_batches(spark, data_dir), c0, np.zeros(len(c0)), 1.0)
    check_model(streams.train_stream_model(spark, data_dir).collect(), c, w)


def test_train_stream_decay_half(spark, data_dir):
    c0, w0 = stored(data_dir, "stream_k4_warm")
    c, w = replay(training_batches(spark, data_dir), c0, w0, 0.5)
    check_model(streams.train_stream_decay_half(spark, data_dir).collect(), c, w)


def test_resume_equals_uninterrupted(spark, data_dir):
    whole = streams.train_stream_model(spark, data_dir).collect()
    resumed = streams.resume_stream_after_stop(spark, data_dir).collect()
    check_model(resumed, [r["center"] for r in sorted(whole, key=lambda r: r["cluster"])],
                [r["weight"] for r in sorted(whole, key=lambda r: r["cluster"])])


@pytest.fixture
def parted_dir(spark, small_dir, tmp_path):
    """The stream tables as folders of several files that split every hour, with one more hour
    that holds only an unreadable line made up for this test."""
    for name, key in (("train_lines", "tl_id"), ("score_lines", "sl_id")):
        lines = pd.read_parquet(os.path.join(small_dir, f"{name}.parquet"))
        bad = lines.sort_values("file_mtime").iloc[[0]].assign(line="no vector", **{key: 10**9})
        bad["file_mtime"] -= pd.Timedelta(hours=5)
        lines = pd.concat([lines, bad])
        (tmp_path / f"{name}.parquet").mkdir()
        for part in range(3):
            lines.iloc[part::3].to_parquet(
                tmp_path / f"{name}.parquet" / f"part-{part}.parquet", index=False, coerce_timestamps="us")
    centers = pd.read_parquet(os.path.join(small_dir, "centers.parquet"))
    centers.to_parquet(tmp_path / "centers.parquet", index=False)
    return str(tmp_path)


def test_tables_of_several_files_are_read_whole(spark, parted_dir):
    c0, w0 = stored(parted_dir, "stream_k4_warm")
    batches = training_batches(spark, parted_dir)
    assert len(batches[0]) == 0
    c, w = replay(batches, c0, w0, 0.5)
    check_model(streams.train_stream_decay_half(spark, parted_dir).collect(), c, w)
    sizes = streams.stream_batch_sizes(spark, parted_dir).groupBy("batch_id").agg({"m": "sum"}).collect()
    assert {r[0]: r[1] for r in sizes} == {i: len(b) for i, b in enumerate(batches)}
    scored = {r.sl_id: r.cluster for r in streams.score_stream(spark, parted_dir).collect()}
    assert scored == {r.sl_id: r.cluster for r in streams.stream_train_and_score(spark, parted_dir).collect()}
    assert len(scored) == streams.parse_scoring_stream(spark, parted_dir).filter("valid").count()


def lines_of(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return streams.training_rows(read("train_lines")).unionByName(streams.scoring_rows(read("score_lines"))).cache()


def saved_state(spark, state):
    return sorted((tuple(r) for r in hourly.hour_table(spark, state).drop("epoch").collect()), key=lambda r: r[0])


def close_to(a, b):
    return len(a) == len(b) and all(np.allclose(x, y, atol=1e-9) if isinstance(x, (list, float)) else x == y
                                    for p, q in zip(a, b) for x, y in zip(p, q))


@pytest.mark.parametrize("at_hand", [336, 1])
def test_hours_come_out_the_same_however_lines_arrive(spark, parted_dir, monkeypatch, at_hand):
    """Late lines, hours spread over triggers, triggers that run again, and hours moved to the history."""
    monkeypatch.setattr(hourly, "HOURS_AT_HAND", at_hand)
    start, lines = streams.stored_model(spark, parted_dir, "stream_k4_warm"), lines_of(spark, parted_dir)
    whole, parts = work_path(spark, "whole"), work_path(spark, "parts")
    hourly.apply_lines(lines, 0, start, 0.9, whole)
    order = F.pmod(F.hash("hour", "features"), F.lit(3))
    for epoch in range(3):
        for _ in range(2):
            hourly.apply_lines(lines.filter(order == epoch), epoch, start, 0.9, parts, f"{parts}/scores")
    expected = saved_state(spark, whole)
    assert len(expected) > 4 and close_to(saved_state(spark, parts), expected)
    assert hourly.read_scores(spark, f"{parts}/scores").count() == lines.filter("role = 'score'").count()
    with pytest.raises(RuntimeError, match="another checkpoint"):
        hourly.apply_lines(lines, 9, start, 0.9, parts)


def test_a_trigger_reads_only_its_hours(spark, small_dir):
    start, lines, state = streams.fresh_start(spark, small_dir), lines_of(spark, small_dir), work_path(spark, "reads")
    last = lines.agg(F.max("hour")).first()[0]
    hourly.apply_lines(lines.filter(F.col("hour") < last), 0, start, 1.0, state)
    read = []
    points = hourly._points
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hourly, "_points", lambda *args: read.append(args[-1]) or points(*args))
        hourly.apply_lines(lines.filter(F.col("hour") == last), 1, start, 1.0, state)
    assert read and all(hours == [last] for hours in read)


def test_scores_of_a_trigger_lie_in_one_folder(spark):
    """Forty hours of made-up points: files follow the number of triggers, and a late point scores later hours anew."""
    rows = [(role, h, h, 1.0, [h % 3 + 0.5]) for h in range(40) for role in ("train", "score")]
    lines = spark.createDataFrame(rows, "role string, id long, hour long, label double, features array<double>").cache()
    start, state = Model.of([[0.0], [2.0]], weights=[0.0, 0.0]), work_path(spark, "folders")
    whole = hourly._points(lines, state, "train", True, list(range(40)))
    assert whole.count() == 40  # new hours are learned from the lines at hand, not read back
    late = F.col("hour").isin(20, 30) & (F.col("role") == "train")
    hourly.apply_lines(lines.filter(~late), 0, start, 1.0, state, f"{state}/scores")
    hourly.apply_lines(lines.filter(late), 1, start, 1.0, state, f"{state}/scores")
    folders = sorted(f for f in os.listdir(f"{state}/scores".removeprefix("file:")) if "=" in f)
    assert folders == ["epoch=0", "epoch=1"]
    once = work_path(spark, "once")
    hourly.apply_lines(lines, 0, start, 1.0, once, f"{once}/scores")
    scores = [sorted(map(tuple, hourly.read_scores(spark, f"{s}/scores").collect())) for s in (state, once)]
    assert len(scores[0]) == 40 and close_to(*scores)


def test_restart_goes_on_after_the_last_saved_hour(spark, small_dir):
    start, state = streams.fresh_start(spark, small_dir), work_path(spark, "restart")
    with pytest.raises(StreamingQueryException, match="stopped after"):
        streams.run_training(spark, small_dir, start, 1.0, "restart", state=state, stop_after=2)
    assert [r[1] for r in saved_state(spark, state)] == [0, 1]
    learned = []
    learn = hourly.learn
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hourly, "learn", lambda points, hours, *args: learned.extend(hours) or learn(points, hours, *args))
        streams.run_training(spark, small_dir, start, 1.0, "restart", state=state)
    assert len(learned) == len(training_batches(spark, small_dir)) - 2


def test_many_hours_take_few_jobs(spark, monkeypatch):
    """Two hundred hours of made-up points, some with more decimals than exact sums hold."""
    rng = np.random.default_rng(5)
    middles = rng.random((4, 3))
    batches = [middles[rng.integers(0, 4, 20)] + rng.normal(0, 0.15, (20, 3)) for _ in range(200)]
    points = spark.createDataFrame([(3 * h, x.tolist()) for h, b in enumerate(batches) for x in b] + [(3, None)],
                                   "hour long, features array<double>").repartition(5).cache()
    start = Model.of(rng.random((3, 3)).tolist(), weights=[0.0] * 3)
    jobs, stats = [], kmeans.batch_stats
    monkeypatch.setattr(kmeans, "batch_stats", lambda *args: jobs.append(1) or stats(*args))
    learned = [x for settled in kmeans.learn(points, [3 * h for h in range(200)], start, 0.9) for x in settled.items()]
    assert [h for h, _ in learned] == [3 * h for h in range(200)]
    for i in (0, 1, 50, 199):
        c, w = replay(batches[:i + 1], np.array(start.centers), np.zeros(3), 0.9)
        model, sizes = learned[i][1]
        assert np.allclose(model.centers, c, rtol=0, atol=1e-9) and np.allclose(model.weights, w) and sum(sizes) == 20
    assert len(jobs) < 60


def test_swaying_models_take_few_jobs(spark):
    """Made-up points without any groups: with decay 0.5 the centers never settle."""
    rng = np.random.default_rng(8)
    batches = [rng.random((30, 2)).round(4) for _ in range(150)]
    points = spark.createDataFrame([(h, x.tolist()) for h, b in enumerate(batches) for x in b], "hour long, features array<double>").cache()
    start = Model.of(rng.random((4, 2)).tolist(), weights=[1.0] * 4)
    spark.sparkContext.setJobGroup("swaying", "learn")
    try:
        learned = {h: x for settled in kmeans.learn(points, list(range(150)), start, 0.5) for h, x in settled.items()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for i in (0, 70, 149):
        c, w = replay(batches[:i + 1], np.array(start.centers), np.ones(4), 0.5)
        assert np.allclose(learned[i][0].centers, c, rtol=0, atol=1e-9) and np.allclose(learned[i][0].weights, w)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("swaying")) < 12


def test_one_job_learns_many_vectors(spark):
    """Sixty thousand made-up points in 300 hours; sums beyond 64 bits come out right, too."""
    points = spark.range(60_000).selectExpr("id % 300 AS hour", "array(id % 7 / 10D, 5e14) AS features").cache()
    start = Model.of([[0.0, 0.0], [0.0, 6e14]], weights=[0.0, 0.0])
    settled = list(kmeans.learn(points, list(range(300)), start, 1.0))
    assert len(settled) == 1 and list(settled[0]) == list(range(300))
    assert sum(settled[0][299][0].weights) == pytest.approx(60_000)
    assert max(abs(c[1] / 5e14 - 1) for c in settled[0][299][0].centers) < 1e-12


def test_small_hours_share_a_job_up_to_a_million_vectors(spark):
    """Half a million made-up points in 500 hours."""
    points = spark.range(500_000).selectExpr("id % 500 AS hour", "array(id % 7 / 10D) AS features").cache()
    settled = list(kmeans.learn(points, list(range(500)), Model.of([[0.0], [0.6]], weights=[0.0, 0.0]), 1.0))
    assert [len(s) for s in settled] == [500] and sum(settled[0][499][0].weights) == pytest.approx(500_000)


@pytest.mark.parametrize("most", [1, 60])
def test_runs_of_any_length_learn_the_same(spark, small_dir, monkeypatch, most):
    """Hours that all tasks add up, and hours that one task learns in turn."""
    start, lines = streams.fresh_start(spark, small_dir), lines_of(spark, small_dir).filter("role = 'train'")
    hours = sorted(r[0] for r in lines.select("hour").distinct().collect())
    whole = [x for settled in kmeans.learn(lines, hours, start, 0.7) for x in settled.items()]
    monkeypatch.setattr(kmeans, "RUN_VECTORS", most)
    assert [x for settled in kmeans.learn(lines, hours, start, 0.7) for x in settled.items()] == whole


def scoring_points(spark, data_dir):
    """Per hour the labelled points of the scoring lines: id, label, vector."""
    parsed = streams.parse_scoring_stream(spark, data_dir).filter("valid").toPandas()
    lines = pd.read_parquet(os.path.join(data_dir, "score_lines.parquet"), columns=["sl_id", "file_mtime"])
    rows = parsed.merge(lines, on="sl_id")
    return rows.assign(hour=pd.to_datetime(rows["file_mtime"], utc=True).dt.floor("h"))


def test_scores_follow_the_replayed_model(spark, data_dir):
    """Both scoring jobs against the replay of all training hours up to the hour of each point."""
    lines = pd.read_parquet(os.path.join(data_dir, "train_lines.parquet"), columns=["file_mtime"])
    hours = sorted(pd.to_datetime(lines["file_mtime"], utc=True).dt.floor("h").unique())
    batches, (c0, _) = training_batches(spark, data_dir), stored(data_dir, "stream_k3_fresh")
    expected = {}
    for hour, rows in scoring_points(spark, data_dir).groupby("hour"):
        known = sum(h <= hour for h in hours)
        c, _ = replay(batches[:known], c0, np.zeros(len(c0)), 1.0)
        best, _ = nearest(np.array(rows["features"].tolist()), c)
        expected |= {i: (label, b) for i, label, b in zip(rows["sl_id"], rows["label"], best)}
    for job in (streams.score_stream, streams.stream_train_and_score):
        assert {r["sl_id"]: (r["label"], r["cluster"]) for r in job(spark, data_dir).collect()} == expected
    table = {(r["label"], r["cluster"]): r["n"] for r in streams.stream_label_crosstab(spark, data_dir).collect()}
    assert table == pd.Series(expected.values()).value_counts().to_dict()


def test_snapshots_follow_the_replay(spark, data_dir):
    batches, (c0, _) = training_batches(spark, data_dir), stored(data_dir, "stream_k3_fresh")
    by_batch = {}
    for r in streams.stream_model_snapshots(spark, data_dir).collect():
        by_batch.setdefault(r["batch_id"], []).append(r)
    assert sorted(by_batch) == list(range(len(batches)))
    for i, rows in by_batch.items():
        check_model(rows, *replay(batches[:i + 1], c0, np.zeros(len(c0)), 1.0))


def test_random_start_learns_all_hours(spark, small_dir):
    start = random_start(3, 5, 7)
    c, w = replay(training_batches(spark, small_dir), np.array(start.centers), np.zeros(3), 1.0)
    check_model(streams.train_stream_random_start(spark, small_dir, seed=7).collect(), c, w)


@pytest.mark.parametrize("line", ["[1d,0,0,0,0]", "[1,0,0,0,2f]", "(5,[0],[1d])", "[0x1,0,0,0,0]"])
def test_numbers_with_suffixes_are_unreadable(spark, line):
    row = spark.createDataFrame([(line, f"(1.0,{line})", f"1d,{line}")], "a string, b string, c string")
    assert row.select(training_vector("a"), labeled_point("b"), labeled_point("c")).first() == (None, None, None)


def test_a_list_is_split_once(spark):
    """Dense values, indices and sparse values: a line's lists stand once each in its expression."""
    row = spark.createDataFrame([("[1,2,3,4,5]",)], "line string").select(training_vector().alias("v"))
    assert row._jdf.queryExecution().analyzed().toString().count("split(") == 3


@pytest.mark.parametrize("line, expected", [
    ("(5,[3,0],[1e1, -.5])", [-0.5, 0.0, 0.0, 10.0, 0.0]), (" (5,[ ],[]) ", [0.0] * 5), ("[ 1,2 , 3.,4,+5]", [1.0, 2.0, 3.0, 4.0, 5.0]),
    ("(5,[0,0],[1,2])", None), ("(5,[5],[1])", None), ("(5,[99999999999],[1])", None), ("(5,[0],[1e999])", None), ("(5,[0],[])", None),
    ("(4,[0],[1])", None), ("[1,2,3,4]", None), ("[1,2,3,4,5,6]", None), ("[1,2,3,4,-1e999]", None), ("[1,2,,4,5]", None)])
def test_vectors_of_lines(spark, line, expected):
    row = spark.createDataFrame([(line, f"(1,{line.strip()})")], "a string, b string").select(training_vector("a"), labeled_point("b")["features"])
    assert tuple(row.first()) == (expected, expected)


def test_known_hours_spare_a_pass_over_the_points(spark):
    hours = spark.createDataFrame([(1,), (5,)], "hour long")
    unread = hours.select("hour", F.array(F.lit(0.0)).alias("features")).filter(F.raise_error(F.concat(F.lit("read "), "hour")).isNull())
    model = Model.of([[0.0], [1.0]])
    assert kmeans.score_as_of(unread, [None, 2], [model, model], point_hours=hours).columns == ["hour", "features", "cluster", "sqdist"]


def test_fit_kmeans_parallel_is_a_lloyd_fixed_point(spark, data_dir):
    x = vector_matrix(spark, data_dir)
    rows = sorted(vectors.fit_kmeans_parallel(spark, data_dir).collect(), key=lambda r: r["cluster"])
    assert [r["cluster"] for r in rows] == [0, 1, 2]
    c = np.array([r["center"] for r in rows], dtype=np.float64)
    assert len({tuple(v) for v in c}) == 3
    best, _ = nearest(x, c)
    assert [r["n"] for r in rows] == list(np.bincount(best, minlength=3))
    for j in range(3):
        if (best == j).any():
            assert np.linalg.norm(x[best == j].mean(axis=0) - c[j]) <= 1e-3
