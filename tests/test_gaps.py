"""Values of a series at times where it has none of its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from terracluster.operators.gaps import BLOCK, values_at

HOUR = 3600


def test_only_asked_times_return_with_the_values_they_have_among_all(spark):
    night = BLOCK - HOUR   # the gap after it lies on the next day
    rows = spark.createDataFrame(
        [(1, 0, 4.0), (1, 0, None), (1, 0, 6.0), (1, night, 1.0), (1, BLOCK, None), (1, BLOCK + HOUR, 3.0),
         (1, BLOCK + 6 * HOUR, None), (2, BLOCK, 9.0), (2, BLOCK + HOUR, None)], "key long, time long, v double")
    every = {(r.key, r.time): r.v for r in values_at(rows, "key", "time", ["v"], 3 * HOUR).collect()}
    asked = {(r.key, r.time): r.v for r in values_at(rows, "key", "time", ["v"], 3 * HOUR, asked=F.col("v").isNull()).collect()}
    assert every == {(1, 0): 5.0, (1, night): 1.0, (1, BLOCK): 2.0, (1, BLOCK + HOUR): 3.0, (1, BLOCK + 6 * HOUR): None,
                     (2, BLOCK): 9.0, (2, BLOCK + HOUR): None}
    assert asked == {at: every[at] for at in [(1, 0), (1, BLOCK), (1, BLOCK + 6 * HOUR), (2, BLOCK + HOUR)]}
