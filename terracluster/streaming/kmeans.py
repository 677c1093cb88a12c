"""The arithmetic of streaming k-means: one batch's update of the model, and scoring by hour.

For a batch with decay ``a``, a cluster given ``m`` vectors with sum ``s`` gets weight
``w' = a*w + m`` and, when ``m > 0``, center ``c' = (a*w*c + s) / w'``.  A dying cluster
(least weight below 1e-8 of the greatest) is replaced by a split of the heaviest one.

The model is small (k centers) but global: every vector needs every center, and every batch
needs the model that all earlier ones leave.  So batches are learned one after the other: many
small ones in turn by one task, a large one by all tasks, which add it up with a map-side step.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import UNROLL_LIMIT, sqdist_between_sql
from ..operators.aggregates import DECIMAL_SLACK, off_whole, whole_units
from ..operators.distances import Model, nearest_sql

DYING_RATIO = 1e-8
SPLIT_SCALE = 1e-14

# The most vectors that one task learns from; an hour with more is added up by all tasks.
# A run costs a few jobs whatever its length, and its vectors fit a worker many times over:
# with five values each they take 40 MB.
RUN_VECTORS = 1 << 20


def _updater(decay: float, digits: int | None):
    """The function that applies one batch to ``ids, centers, weights`` and gives new centers and weights.

    Its ``stats`` map cluster id -> [m, exact?, sum_0, ...].  Sums arrive either as plain double
    sums or, when exact, as sums of whole units of 10^-digits; the latter are turned into
    s = sum / 10^digits.  Functions made inside others travel to the tasks whole, so these need
    no copy of this package.
    """
    def update(ids, centers, weights, stats):
        centers, weights = [list(c) for c in centers], list(weights)
        for j, cid in enumerate(ids):
            m, exact, *sums = stats.get(cid, (0, False))
            new_w = decay * weights[j] + m
            if m > 0:
                sums = [x / 10.0 ** digits if exact else x for x in sums]
                centers[j] = [(decay * weights[j] * ci + si) / new_w for ci, si in zip(centers[j], sums)]
            weights[j] = new_w
        heavy = max(range(len(weights)), key=lambda j: (weights[j], -j))
        light = min(range(len(weights)), key=lambda j: (weights[j], j))
        if weights[light] < DYING_RATIO * weights[heavy]:
            weights[heavy] = weights[light] = (weights[heavy] + weights[light]) / 2.0
            base = centers[heavy]
            centers[light] = [x - SPLIT_SCALE * max(abs(x), 1.0) for x in base]
            centers[heavy] = [x + SPLIT_SCALE * max(abs(x), 1.0) for x in base]
        return centers, weights
    return update


def _nearest(centers: str, model: Model) -> tuple[str, str]:
    """SQL of (cluster, sqdist) of the nearest of the centers that the column ``centers`` holds;
    ``model`` tells their ids and how many there are."""
    unroll = model.k * model.dim <= UNROLL_LIMIT
    dists = [sqdist_between_sql("features", f"{centers}[{j}]", model.dim if unroll else None) for j in range(model.k)]
    return nearest_sql(dists, model.ids)


def batch_stats(points: DataFrame, hour: int, model: Model, digits: int | None = 4) -> dict:
    """cluster -> [m, exact, sums...] over the ``features`` of one hour, added up by all tasks."""
    dim = model.dim
    table = points.sparkSession.createDataFrame([(hour, model.centers)], "hour long, _centers array<array<double>>", verifySchema=False).coalesce(1)
    aggs = [F.count(F.lit(1)).alias("m")]
    for i in range(dim):
        x = F.col("features").getItem(i)
        aggs.append(F.sum(x).alias(f"s{i}"))
        if digits is not None:
            aggs.append(F.sum(whole_units(x, digits)).alias(f"r{i}"))
            aggs.append(F.max(off_whole(x, digits)).alias(f"e{i}"))
    # The centers stand in the table, not in the plan as constants, so Spark compiles this once for all hours.
    rows = (points.filter(F.col("features").isNotNull()).join(F.broadcast(table), "hour")
            .select("features", F.expr(_nearest("_centers", model)[0]).alias("cluster")).groupBy("cluster").agg(*aggs).collect())
    stats = {}
    for r in rows:
        exact = digits is not None and all(r[f"e{i}"] <= DECIMAL_SLACK for i in range(dim))
        stats[r["cluster"]] = [r["m"], exact] + [r[f"r{i}"] if exact else r[f"s{i}"] for i in range(dim)]
    return stats


def _in_turn(hours: list[int], model: Model, decay: float, digits: int | None):
    """Learn small batches one after the other in one task."""
    update, ids, dim, start, slack = _updater(decay, digits), model.ids, model.dim, (model.centers, model.weights), DECIMAL_SLACK

    def stats_of(x, centers):
        """What ``batch_stats`` gives, for the vectors of a small batch."""
        centers = np.array(centers)
        sqdist = np.zeros((len(x), len(ids)))
        for i in range(dim):
            sqdist += (x[:, i:i + 1] - centers[:, i]) ** 2
        nearest, stats = sqdist.argmin(axis=1), {}
        for j, cluster in enumerate(ids):
            own = x[nearest == j]
            if len(own):
                scaled = own * 10.0 ** (digits or 0)
                units = np.rint(scaled)
                exact = digits is not None and bool((np.abs(units) < 2.0 ** 63).all() and (np.abs(scaled - units) <= slack).all())
                if not exact:
                    sums = own.sum(axis=0).tolist()
                elif np.abs(units).max() * len(own) < 2.0 ** 62:
                    sums = units.astype(np.int64).sum(axis=0).tolist()
                else:  # Python's integers hold any sum
                    sums = [sum(map(int, c)) for c in units.T.tolist()]
                stats[cluster] = [len(own), exact, *sums]
        return stats

    def run(batches):
        parts = [(b["hour"].to_numpy(), b["features"].flatten().to_numpy().reshape(-1, dim)) for b in batches if b.num_rows]
        hour, x = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros((0, dim)))
        order = np.argsort(hour, kind="stable")
        hour, x = hour[order], x[order]
        (centers, weights), rows = start, []
        for h in hours:
            a, b = np.searchsorted(hour, [h, h + 1])
            stats = stats_of(x[a:b], centers)
            centers, weights = update(ids, centers, weights, stats)
            rows.append({"hour": h, "centers": centers, "weights": weights, "sizes": [stats[c][0] if c in stats else 0 for c in ids]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("hour", pa.int64()), ("centers", pa.list_(pa.list_(pa.float64()))), ("weights", pa.list_(pa.float64())), ("sizes", pa.list_(pa.int64()))]))
    return run


def _runs(hours: list[int], sizes: dict[int, int]) -> Iterator[list[int]]:
    """Successive hours that together have ``RUN_VECTORS`` vectors at most, or a single hour."""
    run, total = [], 0
    for h in hours:
        n = sizes.get(h, 0)
        if run and total + n > RUN_VECTORS:
            yield run
            run, total = [], 0
        run.append(h)
        total += n
    if run:
        yield run


def learn(points: DataFrame, hours: list[int], start: Model, decay: float, digits: int | None = 4) -> Iterator[dict]:
    """Train over the batches ``hours`` (ascending) of ``points``; yields hour -> (model, sizes) after each job.

    The number of jobs follows the number of vectors, not that of hours, and no task gets more than
    ``RUN_VECTORS`` of them to learn from.
    """
    points, model, sizes = points.filter(F.col("features").isNotNull()), start, {}
    if len(hours) > 1:
        sizes = {r["hour"]: r["n"] for r in points.groupBy("hour").agg(F.count(F.lit(1)).alias("n")).collect()}
    for run in _runs(hours, sizes):
        if len(run) == 1:
            stats = batch_stats(points, run[0], model, digits)
            after = model.with_centers(*_updater(decay, digits)(model.ids, model.centers, model.weights, stats))
            settled = {run[0]: (after, tuple(stats[c][0] if c in stats else 0 for c in model.ids))}
        else:
            rows = (points.filter(F.col("hour").between(run[0], run[-1])).select("hour", "features").repartition(1)
                    .mapInArrow(_in_turn(run, model, decay, digits), "hour long, centers array<array<double>>, weights array<double>, sizes array<long>"))
            settled = {r["hour"]: (model.with_centers(r["centers"], r["weights"]), tuple(r["sizes"])) for r in rows.collect()}
        model = settled[run[-1]][0]
        yield settled


def score_as_of(points: DataFrame, hours: list, models: list, broadcast_limit: int = 100_000,
                point_hours: DataFrame | None = None) -> DataFrame:
    """Score ``points`` (columns ``hour``, ``features``, ...) with the model after the last
    training batch whose hour is at or before the point's hour.

    The hour -> model table has one row per distinct scoring hour; it is joined to
    the points by hour, broadcast when its size is within ``broadcast_limit`` rows,
    and distances are computed against the joined centers.  ``point_hours`` may name the
    points' ``hour`` values, and more, where that is cheaper than making the points.
    """
    spark = points.sparkSession
    score_hours = [r["hour"] for r in (points if point_hours is None else point_hours).select("hour").distinct().collect()]
    known = hours[1:]
    rows = []
    for h in score_hours:
        pos = bisect_right(known, h) if h is not None else 0
        m = models[pos]
        rows.append((h, m.centers))
    table = spark.createDataFrame(rows, "hour long, _centers array<array<double>>")
    if len(rows) <= broadcast_limit:
        table = F.broadcast(table)
    joined = points.join(table, "hour", "left")
    cluster, best = _nearest("_centers", models[0])
    return joined.select(*points.columns, F.expr(cluster).alias("cluster"), F.expr(best).alias("sqdist"))


def random_start(k: int, dim: int, seed: int = 42) -> Model:
    """k centers of independent standard normal draws, weight 0."""
    draws = np.random.default_rng(seed).standard_normal((k, dim))
    return Model.of(draws.tolist(), weights=[0.0] * k)
