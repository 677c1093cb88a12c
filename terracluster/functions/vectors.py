"""Vector expressions: distances, keys and text forms.

A point set is a DataFrame with a ``features array<double>`` column.  For the hot
loops the coordinates are also projected to plain double columns, so that distance
arithmetic is unrolled into whole-stage generated code instead of array lambdas.
"""

from __future__ import annotations

from functools import reduce
from operator import add
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .numbers import scaled_int

COORD_PREFIX = "_x"

# Above this many (center x coordinate) terms the distance is written with array
# lambdas instead of unrolled arithmetic, to keep generated methods small.
UNROLL_LIMIT = 256


def coord_names(dim: int, prefix: str = COORD_PREFIX) -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


def with_coords(df: DataFrame, dim: int, features: str = "features",
                prefix: str = COORD_PREFIX) -> DataFrame:
    """Add one double column per coordinate of ``features``."""
    arr = F.col(features)
    return df.select("*", *[arr.getItem(i).alias(n) for i, n in enumerate(coord_names(dim, prefix))])


def double_sql(x: float) -> str:
    """A SQL double literal that reads back as exactly ``x`` (exponent form is double)."""
    return format(float(x), ".17e")


def sqdist_sql(xs: Sequence[str], center: Sequence[float]) -> str:
    """Squared Euclidean distance as SQL text, summed from the first coordinate to the last.

    The whole expression is parsed in one call, which keeps query construction cheap
    when a loop rebuilds it every iteration.
    """
    terms = []
    for x, c in zip(xs, center):
        diff = f"({x} - ({double_sql(c)}))"
        terms.append(f"{diff} * {diff}")
    return " + ".join(terms)


def sqdist_array_sql(features: str, center: Sequence[float]) -> str:
    """The same distance with array lambdas, for large k x dim."""
    return sqdist_between_sql(features, "array(" + ", ".join(double_sql(c) for c in center) + ")")


def sqdist_between_sql(a: str, b: str, dim: int | None = None) -> str:
    """Squared distance of two array columns; with ``dim`` it is written out term by term."""
    if dim is None:
        return (f"aggregate(zip_with({a}, {b}, (u, v) -> (u - v) * (u - v)), "
                f"CAST(0 AS DOUBLE), (acc, t) -> acc + t)")
    return " + ".join(f"({a}[{i}] - {b}[{i}]) * ({a}[{i}] - {b}[{i}])" for i in range(dim))


def sqdist_cols(xs: Sequence[Column], center: Sequence[float]) -> Column:
    """Squared Euclidean distance of coordinate columns to a literal center."""
    terms = [(x - F.lit(float(c))) * (x - F.lit(float(c))) for x, c in zip(xs, center)]
    return reduce(add, terms)


def sqdist_arrays(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two array columns, summed in coordinate order."""
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)),
                       F.lit(0.0), lambda acc, t: acc + t)


def center_literal(center: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(c)) for c in center])


def sqdists_sql(features: str, coords: Sequence[str] | None,
                centers: Sequence[Sequence[float]]) -> list[str]:
    """One squared-distance SQL expression per literal center."""
    dim = len(centers[0]) if centers else 0
    if coords and len(centers) * dim <= UNROLL_LIMIT:
        return [sqdist_sql(coords, c) for c in centers]
    return [sqdist_array_sql(features, c) for c in centers]


def sqdists_to_centers(features: Column | str, xs: Sequence[str] | None,
                       centers: Sequence[Sequence[float]]) -> list[Column]:
    """One squared-distance expression per center (literal centers)."""
    name = features if isinstance(features, str) else "features"
    return [F.expr(e) for e in sqdists_sql(name, xs, centers)]


def vector_key(features: Column, digits: int = 4, prefix: str = "") -> Column:
    """Lower-case hex MD5 of ``prefix`` and the coordinates as integers round(x * 10^digits), comma-joined."""
    ints = F.array_join(F.transform(features, lambda x: scaled_int(x, digits).cast("string")), ",")
    return F.md5(F.concat(F.lit(prefix), ints) if prefix else ints)


def vector_text(features: Column, sep: str = "\t") -> Column:
    """The values joined by ``sep``; each double is written in a form that reads back exactly."""
    return F.array_join(F.transform(features, lambda x: x.cast("string")), sep)


def bracket_text(features: Column) -> Column:
    """``[a,b,...]`` with no spaces, as cluster member files hold vectors."""
    return F.concat(F.lit("["), vector_text(features, ","), F.lit("]"))


def norm_of_difference(a: Sequence[float], b: Sequence[float]) -> float:
    """Euclidean distance of two small driver-side vectors (model parameters only)."""
    return sum((float(x) - float(y)) ** 2 for x, y in zip(a, b)) ** 0.5


def nearest_center_udf(centers: Sequence[Sequence[float]], ids: Sequence[int]):
    """A pandas UDF of ``features`` giving ``struct<cluster int, sqdist double>``.

    For wide vectors, where unrolled arithmetic would make generated code too large
    and array lambdas run row by row, each Arrow batch is compared with the centers
    in NumPy.  Squared distances are summed from the first coordinate to the last, as
    the SQL form does, and the lowest id wins a tie.
    """
    c = np.asarray(centers, dtype=np.float64)
    id_arr = np.asarray(ids, dtype=np.int32)

    @F.pandas_udf("struct<cluster int, sqdist double>")
    def nearest(features: pd.Series) -> pd.DataFrame:
        if len(features) == 0:
            return pd.DataFrame({"cluster": pd.Series([], dtype="int32"), "sqdist": pd.Series([], dtype="float64")})
        x = np.stack(features.to_numpy())
        d = np.zeros((x.shape[0], c.shape[0]))
        for i in range(c.shape[1]):
            diff = x[:, i:i + 1] - c[None, :, i]
            d += diff * diff
        best = d.argmin(axis=1)
        return pd.DataFrame({"cluster": id_arr[best], "sqdist": d[np.arange(len(best)), best]})

    return nearest
