"""Lloyd's k-means that revisits only rows whose cluster may have changed.

At an *anchor* (a set of centers A) every row's nearest center and margin band are
computed once and cached, sorted by band within each partition, together with the
count and coordinate sums of every (cluster, band) cell.  While the centers C have
moved at most d = max_j |C_j - A_j| from the anchor, no distance has changed by more
than d, so a row whose margin exceeds 2d keeps its anchored cluster.  With band
b = greatest(ceil(margin / W) - 1, 0) the margin exceeds b * W, so whole bands with
b * W - 2d > 0 are settled: their stored sums are reused and only the lower bands
are read and reassigned.  The cache's per-batch statistics let those reads skip
the settled batches.  When more than half the rows would need a recheck, the fit
anchors again at the current centers.

With exact integer sums (coordinates with at most ``digits`` decimals) each
iteration's centers are bit-for-bit those of plain Lloyd's from the same start.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column
from pyspark.sql import functions as F

from ..functions.vectors import norm_of_difference, sqdists_sql
from ..operators.aggregates import whole_units
from ..operators.distances import Model, nearest_sql
from ..operators.margins import band_expr
from .lloyd import DEFAULT_MAX_ITER, DEFAULT_TOL, FitResult, PointSet, _coords, _mean

# A settled band's lower edge must clear the drift by this much, to absorb rounding
# in the distances.
SETTLE_SLACK = 1e-12


def _sums(points: PointSet, xs):
    return [F.sum(x if points.digits is None else whole_units(x, points.digits)).alias(f"s{i}") for i, x in enumerate(xs)]


def _stats(rows, dim: int, keys) -> dict:
    out = {}
    for r in rows:
        out[tuple(r[k] for k in keys)] = [r["n"]] + [r[f"s{i}"] for i in range(dim)]
    return out


def _coordinates(points: PointSet) -> list[Column]:
    """Every coordinate of a point; wide vectors have no column of their own for each."""
    return [F.col(c) for c in _coords(points.frame)] or [F.col("features")[i] for i in range(points.dim)]


class _Anchor:
    def __init__(self, points: PointSet, model: Model, width: float):
        frame, dim = points.frame, points.dim
        coords = _coords(frame)
        dists = sqdists_sql("features", coords, model.centers)
        pairs = [f"named_struct('d', {d}, 'id', {int(i)})" for d, i in zip(dists, model.ids)]
        ranked = F.expr("slice(array_sort(array(" + ", ".join(pairs) + ")), 1, 2)")
        with_rank = frame.select("features", *coords, ranked.alias("_r"))
        margin = F.sqrt(F.col("_r")[1]["d"]) - F.sqrt(F.col("_r")[0]["d"])
        anchored = (with_rank.select("features", *coords, F.col("_r")[0]["id"].alias("cluster"),
                                     band_expr(margin, width, bands=None).alias("band"))
                    .sortWithinPartitions("band").persist(StorageLevel.MEMORY_AND_DISK))
        xs = _coordinates(points)
        rows = anchored.groupBy("cluster", "band").agg(F.count(F.lit(1)).alias("n"), *_sums(points, xs)).collect()
        self.frame = anchored
        self.model = model
        self.cells = _stats(rows, dim, ("cluster", "band"))
        self.total = sum(v[0] for v in self.cells.values())

    def unpersist(self):
        self.frame.unpersist()


def _add(acc, vals):
    if acc is None:
        return list(vals)
    return [a + b for a, b in zip(acc, vals)]


def fit_pruned(points: PointSet, start: Model, width: float, max_iter: int = DEFAULT_MAX_ITER,
               tol: float = DEFAULT_TOL, reanchor_fraction: float = 0.5) -> FitResult:
    """Lloyd's iterations from ``start``; the trace records the rows rechecked per iteration."""
    dim = points.dim
    model, trace = start, []
    anchor = None
    try:
        for it in range(1, max_iter + 1):
            if anchor is not None:
                shift = max(norm_of_difference(c, a) for c, a in zip(model.centers, anchor.model.centers))
                drift = 2.0 * shift
                first_settled = max(0, math.floor((drift + SETTLE_SLACK) / width) + 1)
                while first_settled * width - drift <= SETTLE_SLACK:
                    first_settled += 1
                recheck_n = sum(v[0] for (c, b), v in anchor.cells.items() if b < first_settled)
            if anchor is None or recheck_n > reanchor_fraction * anchor.total:
                if anchor is not None:
                    anchor.unpersist()
                anchor = _Anchor(points, model, width)
                per = {}
                for (c, b), v in sorted(anchor.cells.items()):
                    per[c] = _add(per.get(c), v)
                rechecked, anchored = anchor.total, True
            else:
                per = {}
                for (c, b), v in sorted(anchor.cells.items()):
                    if b >= first_settled:
                        per[c] = _add(per.get(c), v)
                coords = _coords(anchor.frame)
                cluster, _ = nearest_sql(sqdists_sql("features", coords, model.centers), model.ids)
                xs = [x.alias(f"x{i}") for i, x in enumerate(_coordinates(points))]
                fresh = (anchor.frame.filter(F.col("band") < first_settled)
                         .select(F.expr(cluster).alias("cluster"), *xs)
                         .groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                                 *_sums(points, [F.col(f"x{i}") for i in range(dim)])).collect())
                for (c,), v in sorted(_stats(fresh, dim, ("cluster",)).items()):
                    per[c] = _add(per.get(c), v)
                rechecked, anchored = recheck_n, False
            centers = [_mean(_as_acc(per[cid]), dim, points.digits) if cid in per and per[cid][0] > 0 else old
                       for cid, old in zip(model.ids, model.centers)]
            new = model.with_centers(centers)
            shift = max(norm_of_difference(a, b) for a, b in zip(new.centers, model.centers))
            trace.append({"iteration": it, "rechecked": int(rechecked), "anchored": anchored, "max_shift": shift})
            model = new
            if shift <= tol:
                break
    finally:
        if anchor is not None:
            anchor.unpersist()
    return FitResult(model, trace)


def _as_acc(v):
    """[n, s0..] -> the [n, cost, s0..] layout of the Lloyd accumulator."""
    return [v[0], 0.0] + list(v[1:])
