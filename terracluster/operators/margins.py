"""Margins to the second-nearest center, margin bands, band tags and the settled split.

The margin of a row is how much closer its nearest center is than the runner-up:
sqrt(second squared distance) - sqrt(nearest).  If no center moves more than d, no
distance changes by more than d, so a row with margin above 2d cannot change
cluster.  Bands of width W group rows by margin; a band whose lower edge minus the
drift D = 2d is positive holds only settled rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def default_width(dim: int) -> float:
    """Band width sqrt(dim) / 3: three bands cover the largest possible margin of [0, 1]^dim."""
    return math.sqrt(dim) / 3.0


def narrow_width(dim: int) -> float:
    """Band width sqrt(dim) / 200, narrow enough for pruning to skip rows."""
    return math.sqrt(dim) / 200.0


def margin_expr(sqdist: str = "sqdist", second_sqdist: str = "second_sqdist") -> Column:
    return F.sqrt(second_sqdist) - F.sqrt(sqdist)


def band_expr(margin: Column, width: float, bands: int | None = 3) -> Column:
    """Band of a margin.  With ``bands``: 0 for [0, W], b for (bW, (b+1)W], null above
    the last edge (an edge goes to the lower band).  With ``bands=None``: uncapped,
    greatest(ceil(margin / W) - 1, 0)."""
    if bands is None:
        return F.greatest(F.ceil(margin / F.lit(width)) - 1, F.lit(0)).cast("int")
    expr = None
    for b in range(bands):
        edge = F.lit((b + 1) * width)
        expr = F.when(margin <= edge, F.lit(b)) if expr is None else expr.when(margin <= edge, F.lit(b))
    return expr.cast("int")


def margin_bands(df: DataFrame, width: float, bands: int | None = 3) -> DataFrame:
    """Add ``margin`` and ``band`` to rows that carry ``sqdist`` and ``second_sqdist``."""
    with_margin = df.withColumn("margin", margin_expr())
    return with_margin.withColumn("band", band_expr(F.col("margin"), width, bands))


def tag_expr(band: Column, width: float, drift: float) -> Column:
    """Lower edge of the band minus the drift; null when the band is null."""
    return band.cast("double") * F.lit(width) - F.lit(drift)


def tag_bands(df: DataFrame, width: float, drift: float) -> DataFrame:
    return df.withColumn("tag", tag_expr(F.col("band"), width, drift))


def settled_expr(tag: Column) -> Column:
    """Rows with a positive tag cannot change cluster; a null tag means recheck."""
    return F.coalesce(tag > 0, F.lit(False))


def split_settled(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(settled, recheck): each band judged alone; together they hold every row once."""
    flagged = df.withColumn("settled", settled_expr(F.col("tag")))
    return flagged.filter("settled"), flagged.filter(~F.col("settled"))
