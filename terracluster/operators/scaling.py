"""Per-feature scaling bounds and scaling to [0, 1].

The bounds are one global aggregate: each task reduces its rows to 2 x dim numbers,
so only those numbers are shuffled whatever the input size.  The resulting bounds
(2 x dim doubles) become literals of the scaling projection, which keeps the plan
flat and lets the projection run inside the scan's generated code.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import round_half_up


@dataclass(frozen=True)
class Ranges:
    """Lower and upper bound of each named feature."""
    names: tuple[str, ...]
    lo: tuple[float, ...]
    hi: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(n, float(a), float(b)) for n, a, b in zip(self.names, self.lo, self.hi)]
        return spark.createDataFrame(rows, "feature string, lo double, hi double")


def range_aggregates(names: Sequence[str], include_zero: bool = True) -> list:
    out = []
    for n in names:
        lo, hi = F.min(n), F.max(n)
        if include_zero:
            lo, hi = F.least(lo, F.lit(0.0)), F.greatest(hi, F.lit(0.0))
        out += [lo.alias(f"{n}__lo"), hi.alias(f"{n}__hi")]
    return out


def column_ranges(df: DataFrame, names: Sequence[str], include_zero: bool = True) -> Ranges:
    """Minimum and maximum per column; with ``include_zero`` the range always contains 0."""
    row = df.agg(*range_aggregates(names, include_zero)).first()
    lo = tuple(_num(row[f"{n}__lo"]) for n in names)
    hi = tuple(_num(row[f"{n}__hi"]) for n in names)
    return Ranges(tuple(names), lo, hi)


def _num(v) -> float:
    return 0.0 if v is None else float(v)


def scale_expr(name: str, lo: float, hi: float, digits: int | None = 4):
    """(x - lo) / (hi - lo) rounded half up, or 0.0 when the range is empty."""
    if hi == lo:
        return F.lit(0.0)
    value = (F.col(name) - F.lit(lo)) / F.lit(hi - lo)
    return round_half_up(value, digits) if digits is not None else value


def scale(df: DataFrame, ranges: Ranges, digits: int | None = 4) -> DataFrame:
    """Replace each ranged column by its scaled value; other columns pass through."""
    scaled = {n: scale_expr(n, lo, hi, digits).alias(n)
              for n, lo, hi in zip(ranges.names, ranges.lo, ranges.hi)}
    return df.select(*[scaled.get(c, F.col(c)) for c in df.columns])


def unscale_center(center: Sequence[float], ranges: Ranges) -> list[float]:
    """A scaled center in the original units: lo + c * (hi - lo)."""
    return [lo + c * (hi - lo) for c, lo, hi in zip(center, ranges.lo, ranges.hi)]
