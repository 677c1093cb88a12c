"""The optimistic margin pass: which rows cannot change cluster after the next move.

Against a warm-start model every row gets its nearest and second-nearest center, a
margin and a band of width W.  The band means are compared with the model's
centers: D = 2 * sqrt(max over band means of the least squared distance to a
center).  A band whose lower edge minus D is positive is settled.

Everything per row is a projection; the only aggregate is the band means (a few
rows), which reach the driver to give the one number D.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.aggregates import centroids
from ..operators.distances import Model, nearest_two
from ..operators.margins import margin_bands, settled_expr, tag_expr


@dataclass
class MarginPass:
    rows: DataFrame        # input columns + cluster, sqdist, second, second_sqdist, margin, band, tag, settled
    band_means: DataFrame  # band, n, center
    drift: float
    width: float


def band_drift(band_means: list, model: Model) -> float:
    """2 * sqrt of the largest least squared distance from a band mean to a model center."""
    worst = 0.0
    for center in band_means:
        best = min(sum((a - b) * (a - b) for a, b in zip(center, c)) for c in model.centers)
        worst = max(worst, best)
    return 2.0 * worst ** 0.5


def margin_pass(df: DataFrame, model: Model, width: float, features: str = "features",
                digits: int | None = 4) -> MarginPass:
    """Bands, band means, drift, tags and the settled flag for every row of ``df``."""
    banded = margin_bands(nearest_two(df, model, features), width, bands=3)
    means = centroids(banded.filter(F.col("band").isNotNull()), "band", model.dim, features, digits)
    collected = [[float(x) for x in r["center"]] for r in means.collect()]
    drift = band_drift(collected, model) if collected else 0.0
    tagged = banded.withColumn("tag", tag_expr(F.col("band"), width, drift))
    rows = tagged.withColumn("settled", settled_expr(F.col("tag")))
    return MarginPass(rows, means, drift, width)
