"""Missing values of time series, filled from the same series shortly before and after."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 86_400   # seconds of one series that are sorted together


def values_at(rows: DataFrame, key: str, time: str, names: Sequence[str], reach: int, asked: Column | None = None) -> DataFrame:
    """One row per ``key`` and ``time`` (whole seconds) with the value of each name there.

    Values at one time act as one, their mean.  Where there is none, the value lies on the
    line between the nearest ones before and after, if both are at most ``reach`` seconds
    away; else it is null.  With ``asked``, only times at which it holds for some row are
    returned; all rows still count as neighbours.

    A series is cut into days, and what lies within reach of a day is copied to it, so that
    no task sorts more than a day of a long series.
    """
    here = F.col(time)
    block = lambda t: F.floor(t / BLOCK)
    means = rows.groupBy(key, time).agg(*[F.avg(n).alias(n) for n in names], F.max(F.lit(True) if asked is None else asked).alias("__asked"))
    # Dealt out before the windows, so that the columns they need besides are made after the shuffle.
    spread = means.withColumn("__block", F.explode(F.sequence(block(here - reach), block(here + reach)))).repartition(key, "__block")
    series = Window.partitionBy(key, "__block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The next value is the last one in descending order: a growing frame is cheap, a shrinking one is not.
    sides = [F.last(value, True).over(series.orderBy(order)).alias(f"__{side}_{what}_{n}")
             for side, order in (("before", F.asc(time)), ("after", F.desc(time))) for n in names
             for what, value in (("time", F.when(F.col(n).isNotNull(), here)), ("value", F.col(n)))]

    def value(n: str):
        t0, v0, t1, v1 = (F.col(f"__{side}_{what}_{n}") for side in ("before", "after") for what in ("time", "value"))
        near = (here - t0 <= reach) & (t1 - here <= reach)
        return F.coalesce(n, F.when(near, v0 + (v1 - v0) * (here - t0) / (t1 - t0)))
    wanted = (F.col("__block") == block(here)) & F.col("__asked")
    return spread.select("*", *sides).filter(wanted).select(key, time, *[value(n).alias(n) for n in names])
