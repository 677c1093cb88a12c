"""Fits that need a decision first: which readings count, and which start is best."""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scaling import unscale_center
from ..plans import lloyd as km
from ..session import work_path
from ..sinks.files import write_table, write_vectors
from ..sources.sensor_log import FEATURES
from ..sources.vector_text import read_vector_text, valid_vectors
from .common import DIM, parsed_log, read_table, scale_all, unreadable_rows, vectors
from .nodes import first_arrivals

FAULT_VALUES = (-999.0, 9999.0)   # what a probe sends in place of a measurement that failed
SENSOR_FAULT = "sensor_fault"


def cluster_clean_readings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Which groups do real readings form, in sensor units?

    Every physical reading counts once, and none with a fault value.  Unreadable lines and
    faults are set aside with their reason; the scaled vectors are written as text files, and
    the fit reads those.  One row per cluster: ``cluster, n`` and its center's five values.
    """
    out = work_path(spark, "clean_readings")
    readings = first_arrivals(read_table(spark, data_dir, "sensor_log"))
    faulty = F.greatest(*[F.col(f).isin(*FAULT_VALUES) for f in FEATURES])
    columns = ["line_id", "file_name", "line_no"]
    write_table(readings.select(*columns, F.when(faulty, F.col("line")).alias("line"), faulty.alias("faulty"), *FEATURES), f"{out}/readings")
    readings = spark.read.parquet(f"{out}/readings")
    faults = readings.filter("faulty").select(*columns, "line", F.lit(SENSOR_FAULT).alias("reason"))
    write_table(unreadable_rows(parsed_log(spark, data_dir)).unionByName(faults), f"{out}/quarantine")
    scaled = scale_all(readings.filter("not faulty").select(*FEATURES))
    write_vectors(scaled.frame, f"{out}/vectors")
    pts = km.prepare_points(valid_vectors(read_vector_text(spark, f"{out}/vectors"), keep=()), DIM)
    try:
        model = km.fit(pts, k=k, init="hash").model
        counts, _ = km.final_counts(pts, model)
    finally:
        pts.unpersist()
    rows = [(int(i), int(counts[i]), *unscale_center(c, scaled.ranges)) for i, c in zip(model.ids, model.centers)]
    return spark.createDataFrame(rows, "cluster int, n bigint, " + ", ".join(f"{f} double" for f in FEATURES))


def adjusted_rand(table: dict[tuple[int, int], int]) -> float:
    """The adjusted Rand index of two clusterings from their shared counts; 1 where undefined."""
    rows, columns = {}, {}
    for (a, b), n in table.items():
        rows[a] = rows.get(a, 0) + n
        columns[b] = columns.get(b, 0) + n
    pairs = lambda counts: sum(comb(n, 2) for n in counts)
    both, left, right, every = pairs(table.values()), pairs(rows.values()), pairs(columns.values()), pairs([sum(rows.values())])
    # Whole numbers up to the last division, so that large tables lose nothing.
    above, below = 2 * (both * every - left * right), every * (left + right) - 2 * left * right
    return above / below if below else 1.0


def kmeans_best_start(spark: SparkSession, data_dir: str, starts: int = 10, k: int = 3) -> DataFrame:
    """How much do the groups depend on the start, and which of ten starts is best?

    All fits run side by side over one cached copy of the vectors.  The cheapest is written
    as model ``best_start``, in the layout of the ``centers`` table.  One row per start: its
    ``cost``, whether it is the ``best``, and its ``agreement`` with the best.
    """
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        fits = km.lloyd_many(pts, {s: km.hash_seeds(pts, k, prefix=f"{s}:") for s in range(starts)})
        models = {s: fit.model for s, fit in fits.items()}
        final = km.final_counts_many(pts, models)
        costs = {s: cost for s, (_, cost) in final.items()}
        least = min(costs.values())
        best = min(s for s, cost in costs.items() if cost - least <= 1e-9 * least)
        labels = pts.frame.select(*[km.assignment(pts, models[s])[0].alias(f"s{s}") for s in range(starts)])
        # Vectors with equal labels in all fits merge in their task; few kinds are left for the pairs.
        kinds = labels.groupBy(*labels.columns).agg(F.count(F.lit(1)).alias("n"))
        pairs = kinds.select(F.col(f"s{best}").alias("a"), "n", F.posexplode(F.array(*labels.columns)).alias("start", "b"))
        shared = {s: {} for s in range(starts)}
        for row in pairs.groupBy("start", "a", "b").agg(F.sum("n").alias("n")).collect():
            shared[row["start"]][row["a"], row["b"]] = row["n"]
    finally:
        pts.unpersist()
    model = [("best_start", int(i), [float(x) for x in c], float(final[best][0][i])) for i, c in zip(models[best].ids, models[best].centers)]
    schema = "model_name string, cluster int, center array<double>, weight double"
    write_table(spark.createDataFrame(model, schema), work_path(spark, "best_start"))
    rows = [(s, float(costs[s]), s == best, adjusted_rand(shared[s])) for s in range(starts)]
    return spark.createDataFrame(rows, "start int, cost double, best boolean, agreement double")
