"""Distances from every row to a small set of centers, nearest and second-nearest center.

A model has few centers (k x dim numbers), so they enter the plan as literals: the
comparison of every row with every center is a projection, with no join, no shuffle
and no row key.  Ties go to the lowest cluster id.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import sqdists_sql, sqdists_to_centers


@dataclass(frozen=True)
class Model:
    """Cluster ids (ascending) with their centers and, for streaming, weights."""
    ids: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]
    weights: tuple[float, ...] | None = None

    @staticmethod
    def of(centers: Sequence[Sequence[float]], ids: Sequence[int] | None = None,
           weights: Sequence[float] | None = None) -> "Model":
        ids = tuple(range(len(centers))) if ids is None else tuple(int(i) for i in ids)
        order = sorted(range(len(ids)), key=lambda j: ids[j])
        return Model(tuple(ids[j] for j in order),
                     tuple(tuple(float(x) for x in centers[j]) for j in order),
                     None if weights is None else tuple(float(weights[j]) for j in order))

    @property
    def k(self) -> int:
        return len(self.ids)

    @property
    def dim(self) -> int:
        return len(self.centers[0]) if self.centers else 0

    def with_centers(self, centers, weights=None) -> "Model":
        return Model(self.ids, tuple(tuple(float(x) for x in c) for c in centers),
                     self.weights if weights is None else tuple(float(w) for w in weights))


def load_model(centers: DataFrame, model_name: str) -> Model:
    """One stored model (k rows of ``cluster, center, weight``) from the centers table."""
    rows = (centers.filter(F.col("model_name") == model_name)
            .select("cluster", "center", "weight").distinct().collect())
    if not rows:
        raise ValueError(f"no model named {model_name!r}")
    return Model.of([r["center"] for r in rows], [r["cluster"] for r in rows],
                    [r["weight"] for r in rows])


def _coords(features: str, dim: int) -> list[str]:
    return [f"{features}[{i}]" for i in range(dim)]


def sqdist_exprs(model: Model, features: str = "features", coords: list[str] | None = None) -> list[Column]:
    """Squared distance to each center; ``coords`` names per-coordinate columns if present."""
    return sqdists_to_centers(features, coords or _coords(features, model.dim), model.centers)


def nearest_sql(dists: list[str], ids: Sequence[int]) -> tuple[str, str]:
    """SQL of (cluster, sqdist) of the nearest center; the lowest id wins a tie."""
    if len(dists) == 1:
        return str(int(ids[0])), dists[0]
    arr = "array(" + ", ".join(dists) + ")"
    best = f"array_min({arr})"
    pos = f"CAST(array_position({arr}, {best}) AS INT)"
    if list(ids) == list(range(len(ids))):
        return f"({pos} - 1)", best
    id_arr = "array(" + ", ".join(str(int(i)) for i in ids) + ")"
    return f"element_at({id_arr}, {pos})", best


def nearest_expr(dists: list, ids: Sequence[int]) -> tuple[Column, Column]:
    """(cluster, sqdist) of the nearest center given SQL texts of the distances."""
    cluster, best = nearest_sql(dists, ids)
    return F.expr(cluster), F.expr(best)


def sqdist_texts(model: Model, features: str = "features", coords: list[str] | None = None) -> list[str]:
    return sqdists_sql(features, coords or _coords(features, model.dim), model.centers)


def distances(df: DataFrame, model: Model, features: str = "features", out: str = "sqdists") -> DataFrame:
    """Add ``sqdists``: element i is the squared distance to the i-th center (ascending id)."""
    return df.withColumn(out, F.expr("array(" + ", ".join(sqdist_texts(model, features)) + ")"))


def assign(df: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """Add ``cluster`` (nearest center) and ``sqdist`` (squared distance to it)."""
    cluster, best = nearest_expr(sqdist_texts(model, features), model.ids)
    return df.select("*", cluster.alias("cluster"), best.alias("sqdist"))


def nearest_two(df: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """Add the nearest and second-nearest center, ranked by (squared distance, id).

    Equal centers are an ordinary tie; the model needs at least two centers.
    """
    if model.k < 2:
        raise ValueError("nearest_two needs a model with at least two centers")
    pairs = [f"named_struct('d', {d}, 'id', {int(i)})" for d, i in zip(sqdist_texts(model, features), model.ids)]
    ranked = F.expr("slice(array_sort(array(" + ", ".join(pairs) + ")), 1, 2)")
    tmp = df.withColumn("_r", ranked)
    return tmp.select(*df.columns,
                      F.col("_r")[0]["id"].alias("cluster"), F.col("_r")[0]["d"].alias("sqdist"),
                      F.col("_r")[1]["id"].alias("second"), F.col("_r")[1]["d"].alias("second_sqdist"))
