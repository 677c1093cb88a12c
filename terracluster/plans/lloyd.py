"""Lloyd's k-means on a DataFrame of vectors.

Each iteration is one job: a projection that finds every row's nearest center
(centers are k x dim literals, so no join and no shuffle of rows) followed by a hash
aggregate by cluster with a map-side partial step, so only k rows per task are
shuffled.  The k new centers come back to the driver, as in MLlib, and become the
next iteration's literals; the plan never grows with the iteration count.

Wide vectors, and passes that serve several models at once, are compared with the
centers in NumPy over Arrow batches instead (``mapInArrow``), with the same partial
aggregate after it: the arithmetic is the same, but no generated stage has to be
compiled again for each iteration's new literals.

Starts: ``hash`` takes the k distinct vectors with the smallest MD5 of their integer
coordinates (deterministic whatever the partitioning), ``given`` takes a stored
model, ``parallel`` uses MLlib's randomized k-means||.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import (UNROLL_LIMIT, coord_names, nearest_center_udf, norm_of_difference,
                                 sqdists_sql, vector_key)
from ..operators.aggregates import DECIMAL_SLACK, off_whole, whole_units
from ..operators.distances import Model, nearest_expr, nearest_sql

DEFAULT_K = 3
DEFAULT_MAX_ITER = 30
DEFAULT_TOL = 1e-4


@dataclass
class FitResult:
    """Final model plus one trace row per iteration run."""
    model: Model
    trace: list[dict] = field(default_factory=list)

    @property
    def iterations(self) -> int:
        return len(self.trace)


# Rows per partition wanted for cached point sets: fewer, fuller partitions cut the
# per-task overhead of every iteration; a larger input keeps its own partitioning.
ROWS_PER_PARTITION = 200_000


@dataclass
class PointSet:
    """Cached vectors with one double column per coordinate.

    ``digits`` is set when every coordinate is a multiple of 10^-digits: sums are
    then taken over whole units of 10^-digits, as 64-bit integers, so means do not
    depend on row order or partitioning.
    """
    frame: DataFrame
    dim: int
    rows: int
    digits: int | None

    def unpersist(self) -> None:
        self.frame.unpersist()


# Vectors up to this width also get one double column per coordinate, so that
# distances are unrolled arithmetic in generated code; wider vectors stay arrays and
# each pass compares them with the centers batch by batch in NumPy.
MAX_UNROLLED_DIM = 16


def prepare_points(df: DataFrame, dim: int, features: str = "features",
                   keep: Sequence[str] = (), digits: int | None = 4) -> PointSet:
    """Cache the vectors, checking in the same pass how many rows there are and
    whether every coordinate has at most ``digits`` decimals.

    An input spread over too few partitions (one large file) or over many nearly
    empty ones is repartitioned once, round-robin, before the iterations start.
    """
    arr = F.col(features)
    names = coord_names(dim) if dim <= MAX_UNROLLED_DIM else []
    pts = df.select(*keep, arr.alias("features"), *[arr.getItem(i).alias(n) for i, n in enumerate(names)])
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    checks = [F.count(F.lit(1)).alias("n")]
    if digits is not None:
        if names:
            checks += [F.max(off_whole(F.col(n), digits)).alias(f"e{i}") for i, n in enumerate(names)]
        else:
            worst = F.aggregate(F.col("features"), F.lit(0.0),
                                lambda acc, x: F.greatest(acc, off_whole(x, digits)))
            checks.append(F.max(worst).alias("e0"))
    row = pts.agg(*checks).first()
    rows = int(row["n"])
    exact = digits
    if digits is not None and not all(row[f"e{i}"] is not None and row[f"e{i}"] <= DECIMAL_SLACK
                                      for i in range(len(names) or 1)):
        exact = None
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    current = pts.rdd.getNumPartitions()
    wanted = max(1, min(cores, -(-rows // ROWS_PER_PARTITION)))
    if current < wanted or (current > wanted and rows // max(current, 1) < ROWS_PER_PARTITION // 20):
        spread = pts.repartition(wanted).persist(StorageLevel.MEMORY_AND_DISK)
        spread.count()
        pts.unpersist()
        pts = spread
    return PointSet(pts, dim, rows, exact)


def _coords(points: DataFrame) -> list[str]:
    return [c for c in points.columns if c.startswith("_x") and c[2:].isdigit()]


def _frame(points) -> DataFrame:
    return points.frame if isinstance(points, PointSet) else points


def assignment(points, model: Model) -> tuple[Column, Column]:
    """(cluster, sqdist) expressions of the nearest center of ``model``."""
    frame = _frame(points)
    if _in_numpy({0: model}):
        udf = nearest_center_udf(model.centers, model.ids)
        return udf("features")["cluster"], udf("features")["sqdist"]
    dists = sqdists_sql("features", _coords(frame) or None, model.centers)
    return nearest_expr(dists, model.ids)


def hash_seeds(points, k: int, digits: int = 4, prefix: str = "") -> Model:
    """The k distinct vectors with the smallest MD5 key, ids 0..k-1 in key order.

    Another ``prefix`` of the hashed text gives another start.

    Each pass is an ordered limit (a per-partition top-N merged on the driver, no
    shuffle of rows) of the 4k smallest keys above the last one seen; a further
    pass is needed only when repeated vectors leave fewer than k distinct keys.
    """
    key = vector_key(F.col("features"), digits, prefix)
    keyed = _frame(points).select(key.alias("_key"), F.col("features"))
    seeds, seen, last = [], set(), None
    while len(seeds) < k:
        rest = keyed if last is None else keyed.filter(F.col("_key") > F.lit(last))
        rows = rest.orderBy("_key").limit(4 * k).collect()
        if not rows:
            break
        for r in rows:
            if r["_key"] not in seen and len(seeds) < k:
                seen.add(r["_key"])
                seeds.append([float(x) for x in r["features"]])
        last = rows[-1]["_key"]
    if not seeds:
        raise ValueError("no vectors to seed from")
    return Model.of(seeds)


def _in_numpy(models: dict) -> bool:
    """Wide vectors, or several models in one pass: compare in NumPy batches.

    Centers are literals of generated code, so each iteration compiles a new stage;
    for one narrow model that is cheap, but k x dim terms over several models make
    the compile, repeated every iteration, cost more than the pass itself.
    """
    return len(models) > 1 or any(m.dim > MAX_UNROLLED_DIM or m.k * m.dim > UNROLL_LIMIT
                                  for m in models.values())


def _wide_partials(frame: DataFrame, models: dict, keys: list, dim: int, digits: int | None,
                   with_sums: bool) -> DataFrame:
    """Per partition, one row per (model, cluster) met: members, cost and coordinate sums.

    Each Arrow batch (its vectors flattened to one matrix without a copy per row)
    is compared with every center in NumPy, summing squared
    differences from the first coordinate to the last; the lowest id wins a tie
    (ids ascend, and argmin keeps the first minimum).  Only these partial rows, at
    most k per model and partition, leave the task.
    """
    cs = [np.asarray(models[key].centers, dtype=np.float64) for key in keys]
    ids = [np.asarray(models[key].ids, dtype=np.int64) for key in keys]
    scale = None if digits is None else 10.0 ** digits
    width = cs[0].shape[1]
    sums = [f"s{i}" for i in range(dim)] if with_sums else []
    schema = "m int, cluster int, n bigint, cost double" + "".join(f", {s} {'double' if scale is None else 'bigint'}" for s in sums)

    def partial(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width)
            xs = x if scale is None else np.rint(x * scale).astype(np.int64)
            for j, c in enumerate(cs):
                d = np.zeros((x.shape[0], c.shape[0]))
                for i in range(c.shape[1]):
                    diff = x[:, i:i + 1] - c[None, :, i]
                    d += diff * diff
                best = d.argmin(axis=1)
                cost = d[np.arange(len(best)), best]
                for b in np.unique(best):
                    hit = best == b
                    cell = acc.setdefault((j, int(b)), [0, 0.0, np.zeros(dim, xs.dtype) if with_sums else None])
                    cell[0] += int(hit.sum())
                    cell[1] += float(cost[hit].sum())
                    if with_sums:
                        cell[2] = cell[2] + xs[hit].sum(axis=0)
        cells = sorted(acc.items())
        cols = {"m": pa.array([j for (j, _), _ in cells], pa.int32()),
                "cluster": pa.array([int(ids[j][b]) for (j, b), _ in cells], pa.int32()),
                "n": pa.array([v[0] for _, v in cells], pa.int64()),
                "cost": pa.array([v[1] for _, v in cells], pa.float64())}
        for i, name in enumerate(sums):
            cols[name] = pa.array([v[2][i].item() for _, v in cells], pa.float64() if scale is None else pa.int64())
        yield pa.RecordBatch.from_pydict(cols)

    parts = frame.select("features").mapInArrow(partial, schema)
    return (parts.groupBy("m", "cluster")
            .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(s).alias(s) for s in sums]))


def _wide_pass(points: PointSet, models: dict, with_sums: bool):
    keys = sorted(models)
    rows = _wide_partials(points.frame, models, keys, points.dim, points.digits, with_sums).collect()
    out = {key: {} for key in keys}
    for r in sorted(rows, key=lambda r: (r["m"], r["cluster"])):
        acc = [int(r["n"]), float(r["cost"])]
        if with_sums:
            acc += [r[f"s{i}"] for i in range(points.dim)]
        out[keys[r["m"]]][r["cluster"]] = acc
    return out


def _combined_pass(points: PointSet, models: dict, with_sums: bool = True):
    """Assign every row under every model in one pass and aggregate.

    Each row yields one (model, cluster, distance) triple per model (a ``stack``
    generator inside the same generated stage), and one hash aggregate by (model,
    cluster) with a map-side partial step serves all models: a task shuffles at
    most the sum of the k's rows.  Returns, per model key, a dict
    cluster -> [n, cost, sum_0, ..., sum_{dim-1}].
    """
    if _in_numpy(models):
        return _wide_pass(points, models, with_sums)
    frame, dim = points.frame, points.dim
    keys = sorted(models)
    xs = [F.col(c) for c in _coords(frame)]
    # Distances first, one column each; the nearest center is then picked from those
    # columns, so no distance expression is repeated inside another.
    dist_cols, pick = [], []
    for j, key in enumerate(keys):
        model = models[key]
        texts = sqdists_sql("features", _coords(frame) or None, model.centers)
        names = [f"_q{j}_{c}" for c in range(len(texts))]
        dist_cols += [F.expr(t).alias(n) for t, n in zip(texts, names)]
        cluster, best = nearest_sql(names, model.ids)
        pick += [F.expr(cluster).alias(f"_k{j}"), F.expr(best).alias(f"_d{j}")]
    n_sums = len(xs) if with_sums else 0
    coord_cols = [x.alias(f"_c{i}") for i, x in enumerate(xs)][:n_sums]
    picked = frame.select(*coord_cols, *dist_cols).select(*pick, *[f"_c{i}" for i in range(n_sums)])
    if len(keys) == 1:
        long = picked.select(F.lit(0).alias("_m"), F.col("_k0").alias("_k"), F.col("_d0").alias("_d"),
                             *[f"_c{i}" for i in range(n_sums)])
    else:
        triples = ", ".join(f"{j}, _k{j}, _d{j}" for j in range(len(keys)))
        long = picked.select(F.expr(f"stack({len(keys)}, {triples}) AS (_m, _k, _d)"),
                             *[f"_c{i}" for i in range(n_sums)])
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("_d").alias("cost")]
    for i in range(n_sums):
        value = F.col(f"_c{i}") if points.digits is None else whole_units(F.col(f"_c{i}"), points.digits)
        aggs.append(F.sum(value).alias(f"s{i}"))
    rows = long.groupBy("_m", "_k").agg(*aggs).collect()
    out = {key: {} for key in keys}
    for r in sorted(rows, key=lambda r: (r["_m"], r["_k"])):
        out[keys[r["_m"]]][r["_k"]] = ([int(r["n"]), float(r["cost"])]
                                       + [r[f"s{i}"] for i in range(n_sums)])
    return out


def _mean(acc, dim: int, digits: int | None) -> tuple[float, ...]:
    n = acc[0]
    unit = 1.0 if digits is None else 10.0 ** digits
    return tuple(acc[2 + i] / n / unit for i in range(dim))


def _step_many(points: PointSet, models: dict):
    stats = _combined_pass(points, models)
    out = {}
    for key, model in models.items():
        per = stats[key]
        centers = [_mean(per[cid], points.dim, points.digits) if cid in per else old
                   for cid, old in zip(model.ids, model.centers)]
        cost = sum(per[c][1] for c in sorted(per))
        out[key] = (model.with_centers(centers), cost)
    return out


def lloyd_step(points: PointSet, model: Model):
    """One assignment + update.  Returns (new model, cost before the move)."""
    return _step_many(points, {0: model})[0]


def lloyd_many(points: PointSet, starts: dict, max_iter: int = DEFAULT_MAX_ITER,
               tol: float = DEFAULT_TOL) -> dict:
    """Run several independent fits side by side; each stops on its own rule.

    A fit that has converged drops out of later passes.
    """
    models = dict(starts)
    traces = {key: [] for key in models}
    active = set(models)
    for it in range(1, max_iter + 1):
        if not active:
            break
        stepped = _step_many(points, {k: models[k] for k in sorted(active)})
        for key, (new, cost) in stepped.items():
            shift = max(norm_of_difference(a, b) for a, b in zip(new.centers, models[key].centers))
            traces[key].append({"iteration": it, "wssse": cost, "max_shift": shift})
            models[key] = new
            if shift <= tol:
                active.discard(key)
    return {key: FitResult(models[key], traces[key]) for key in models}


def lloyd(points: PointSet, start: Model, max_iter: int = DEFAULT_MAX_ITER,
          tol: float = DEFAULT_TOL) -> FitResult:
    """Iterate until no center moves more than ``tol`` or ``max_iter`` iterations ran.

    An empty cluster keeps its center.  ``tol=0`` runs exactly ``max_iter`` iterations
    unless the centers stop moving altogether.
    """
    return lloyd_many(points, {0: start}, max_iter, tol)[0]


def final_counts_many(points, models: dict) -> dict:
    """Per model: (members of each center, zero included; total cost), one pass for all."""
    ps = points if isinstance(points, PointSet) else PointSet(points, 0, -1, None)
    stats = _combined_pass(ps, models, with_sums=False)
    out = {}
    for key, model in models.items():
        per = stats[key]
        counts = {cid: (per[cid][0] if cid in per else 0) for cid in model.ids}
        out[key] = (counts, sum(per[c][1] for c in sorted(per)))
    return out


def final_counts(points, model: Model) -> tuple[dict[int, int], float]:
    """Members of each center (zero included) and the total cost, in one pass."""
    return final_counts_many(points, {0: model})[0]


def summary_frame(spark: SparkSession, model: Model, counts: dict[int, int],
                  cost: float | None = None) -> DataFrame:
    """``cluster, center, n[, wssse]``: one row per center in id order."""
    rows = [(int(i), [float(x) for x in c], int(counts.get(i, 0))) for i, c in zip(model.ids, model.centers)]
    schema = "cluster int, center array<double>, n bigint"
    if cost is not None:
        rows = [r + (float(cost),) for r in rows]
        schema += ", wssse double"
    return spark.createDataFrame(rows, schema)


def fit(points: PointSet, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL,
        init: str | Model = "hash", seed: int = 42) -> FitResult:
    """Fit k-means.  ``init``: ``"hash"``, ``"parallel"`` (MLlib k-means||) or a start model."""
    if isinstance(init, Model):
        return lloyd(points, init, max_iter, tol)
    if init == "hash":
        return lloyd(points, hash_seeds(points, k), max_iter, tol)
    if init == "parallel":
        return fit_parallel(points, k, max_iter, tol, seed)
    raise ValueError(f"unknown init {init!r}")


def fit_parallel(points: PointSet, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                 tol: float = DEFAULT_TOL, seed: int = 42) -> FitResult:
    """MLlib k-means with k-means|| seeding; cluster ids follow MLlib's center order."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec = _frame(points).select(array_to_vector("features").alias("v"))
    km = KMeans(featuresCol="v", k=k, maxIter=max_iter, tol=tol, seed=seed, initMode="k-means||")
    fitted = km.fit(vec)
    centers = [[float(x) for x in c] for c in fitted.clusterCenters()]
    return FitResult(Model.of(centers), [{"iteration": fitted.summary.numIter}])


def members(points, model: Model, cluster: int) -> DataFrame:
    """The rows whose nearest center is ``cluster``."""
    frame = _frame(points)
    cid, _ = assignment(frame, model)
    return frame.filter(cid == F.lit(int(cluster)))
