"""Group means, clustering cost and center drift.

Means are hash aggregates with a partial (map-side) step: each task ships one row
per group, so a group holding a third of all rows costs no more shuffle than a
small one.  When every coordinate is a multiple of 10^-digits (as scaled readings
are) the sums are taken over exact 64-bit integers, which makes a mean independent of
row order and partitioning; otherwise plain double averages are used.  A sum that 64 bits
can't hold (of 9 * 10^14 scaled readings) fails; it is never rounded.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import norm_of_difference
from .distances import Model, assign

# A coordinate counts as having ``digits`` decimals when x * 10^digits lies this close
# to an integer.
DECIMAL_SLACK = 1e-6


def whole_units(x: Column, digits: int) -> Column:
    """x in units of 10^-digits, rounded to a long; null if there are too many for one."""
    return F.rint(x * F.lit(10.0 ** digits)).try_cast("long")


def off_whole(x: Column, digits: int) -> Column:
    """How far x lies from a whole number of units of 10^-digits, infinitely if it has too many."""
    scaled = x * F.lit(10.0 ** digits)
    return F.when(whole_units(x, digits).isNull(), F.lit(float("inf"))).otherwise(F.abs(scaled - F.rint(scaled)))


def mean_parts(xs: Sequence[Column], digits: int | None, prefix: str = "_m") -> list[Column]:
    """Aggregate columns from which ``mean_of_parts`` rebuilds exact-or-double means.

    Besides the plain sums: the sums of whole units of 10^-digits, and the largest
    distance of a value to a whole unit.
    """
    out = [F.count(F.lit(1)).alias(f"{prefix}n")]
    for i, x in enumerate(xs):
        out.append(F.sum(x).alias(f"{prefix}s{i}"))
        if digits is not None:
            out.append(F.sum(whole_units(x, digits)).alias(f"{prefix}i{i}"))
            out.append(F.max(off_whole(x, digits)).alias(f"{prefix}e{i}"))
    return out


def mean_of_parts(dim: int, digits: int | None, prefix: str = "_m") -> list[Column]:
    """Per coordinate: the exact integer mean when valid, else sum / n."""
    n = F.col(f"{prefix}n")
    out = []
    for i in range(dim):
        plain = F.col(f"{prefix}s{i}") / n
        if digits is None:
            out.append(plain)
            continue
        ints = F.col(f"{prefix}i{i}")
        ok = F.col(f"{prefix}e{i}") <= DECIMAL_SLACK
        out.append(F.when(ok, ints / n / F.lit(10.0 ** digits)).otherwise(plain))
    return out


def centroids(df: DataFrame, by: str | Sequence[str], dim: int, features: str = "features",
              digits: int | None = 4) -> DataFrame:
    """``by..., n, center``: size and mean vector of each group (empty groups have no row)."""
    keys = [by] if isinstance(by, str) else list(by)
    xs = [F.col(f"_f{i}") for i in range(dim)]
    flat = df.select(*keys, *[F.col(features).getItem(i).alias(f"_f{i}") for i in range(dim)])
    parts = flat.groupBy(*keys).agg(*mean_parts(xs, digits))
    return parts.select(*keys, F.col("_mn").alias("n"), F.array(*mean_of_parts(dim, digits)).alias("center"))


def wssse(df: DataFrame, model: Model, features: str = "features") -> DataFrame:
    """One row: ``wssse`` (total squared distance to the nearest center) and ``n``."""
    return (assign(df.select(features), model, features)
            .agg(F.sum("sqdist").alias("wssse"), F.count(F.lit(1)).alias("n")))


def drift(new: Model, old: Model, match: str = "nearest") -> float:
    """How far ``new`` lies from ``old``, as twice a largest center distance.

    ``nearest``: each new center is matched to its nearest old center (twice the
    directed Hausdorff distance).  ``id``: centers with equal ids are paired.
    """
    if match == "id":
        old_by_id = dict(zip(old.ids, old.centers))
        shift = max(norm_of_difference(c, old_by_id[i]) for i, c in zip(new.ids, new.centers))
        return 2.0 * shift
    worst = 0.0
    for c in new.centers:
        best = min(sum((a - b) * (a - b) for a, b in zip(c, o)) for o in old.centers)
        worst = max(worst, best)
    return 2.0 * worst ** 0.5
