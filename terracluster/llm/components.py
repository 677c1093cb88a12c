"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id that ``links`` (``a, b``) join to a smaller one.

    ``component`` is the smallest id reachable.  Each round points every id to its smallest
    neighbour, links that neighbour to the others, and jumps to the neighbour's own parent;
    paths halve, so the number of rounds grows with the logarithm of the longest.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("parent")).distinct(), "links")
    while True:
        least = stored(edges.groupBy("id").agg(F.min("parent").alias("least"), F.count("*").alias("n")), "parents")
        up = least.select(F.col("id").alias("least"), F.col("least").alias("upper"))
        if not least.filter("n > 1").count() and least.join(up, "least", "left_semi").isEmpty():
            return least.select("id", F.col("least").alias("component"))
        jumped = least.join(up, "least", "left").select("id", F.coalesce("upper", "least").alias("parent"))
        hooked = edges.join(least.filter("n > 1"), "id").filter("parent <> least").select(
            F.greatest("parent", "least").alias("id"), F.least("parent", "least").alias("parent"))
        kept = least.filter("least is not null").join(up, "least").select(F.col("least").alias("id"), F.col("upper").alias("parent"))
        edges = stored(jumped.unionByName(hooked).unionByName(kept).distinct(), "links")
