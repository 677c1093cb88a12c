"""Jobs around the margin test: bands, band means, drift, tags, the settled split and
the pruned fit that uses them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import norm_of_difference, sqdist_arrays
from ..operators.aggregates import centroids, drift
from ..operators.distances import Model, nearest_two
from ..operators.margins import band_expr, default_width, margin_bands, margin_expr, narrow_width
from ..plans import lloyd as km
from ..plans.margin_pass import margin_pass as run_margin_pass
from ..plans.pruned import fit_pruned as run_fit_pruned
from ..session import work_path
from ..sinks.files import write_table
from .common import DIM, read_table, stored_model, vectors

WIDTH = default_width(DIM)


def _banded(spark: SparkSession, data_dir: str, keep=("vec_line_id",)) -> DataFrame:
    model = stored_model(spark, data_dir, "scaled_k3")
    return margin_bands(nearest_two(vectors(spark, data_dir, keep=keep), model), WIDTH, bands=3)


def margin_bands_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: nearest scaled_k3 center, margin and band of width sqrt(5) / 3."""
    return _banded(spark, data_dir).select("vec_line_id", "cluster", "margin", "band")


def band_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean vector of each non-empty margin band."""
    banded = _banded(spark, data_dir, keep=()).filter(F.col("band").isNotNull())
    return centroids(banded, "band", DIM)


def center_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twice the directed Hausdorff distance from scaled_k6 to scaled_k3."""
    new = stored_model(spark, data_dir, "scaled_k6")
    old = stored_model(spark, data_dir, "scaled_k3")
    return spark.createDataFrame([(float(drift(new, old, "nearest")),)], "drift double")


def center_drift_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the scaled_k3 centers move in one Lloyd step, paired by id."""
    old = stored_model(spark, data_dir, "scaled_k3")
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        new, _ = km.lloyd_step(pts, old)
    finally:
        pts.unpersist()
    d = drift(new, old, "id")
    return spark.createDataFrame([(float(d), float(d / 2.0))], "drift double, max_shift double")


def _pass(spark: SparkSession, data_dir: str, model: Model):
    return run_margin_pass(vectors(spark, data_dir), model, WIDTH)


def band_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: band and tag = band * W - D under scaled_k3."""
    mp = _pass(spark, data_dir, stored_model(spark, data_dir, "scaled_k3"))
    return mp.rows.select("vec_line_id", "band", "tag")


def _write_split(rows: DataFrame, name: str, spark: SparkSession) -> None:
    out = work_path(spark, name)
    write_table(rows.filter("settled"), f"{out}/settled")
    write_table(rows.filter(~F.col("settled")), f"{out}/recheck")


def split_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: cluster and whether it is settled; both parts written separately."""
    mp = _pass(spark, data_dir, stored_model(spark, data_dir, "scaled_k3"))
    rows = mp.rows.select("vec_line_id", "cluster", "settled")
    _write_split(rows, "split_settled", spark)
    return rows


def margin_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The optimistic pass: warm start (one Lloyd step from the hash start), bands,
    band means, drift, tags and the settled split, written as two outputs."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        warm, _ = km.lloyd_step(pts, km.hash_seeds(pts, 3))
    finally:
        pts.unpersist()
    mp = _pass(spark, data_dir, warm)
    rows = mp.rows.select("vec_line_id", "cluster", "margin", "band", "tag", "settled")
    _write_split(rows, "margin_pass", spark)
    return rows


WIDTHS = (("sqrt5_3", math.sqrt(5) / 3), ("0.2", 0.2), ("0.05", 0.05), ("sqrt5_200", math.sqrt(5) / 200))


def band_counts_by_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per uncapped margin band for several widths, in one pass."""
    two = nearest_two(vectors(spark, data_dir, keep=()), stored_model(spark, data_dir, "scaled_k3"))
    m = margin_expr()
    entries = [F.struct(F.lit(label).alias("width_label"), band_expr(m, w, bands=None).alias("band"))
               for label, w in WIDTHS]
    return (two.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
            .groupBy("width_label", "band").agg(F.count(F.lit(1)).alias("n")))


def margin_histogram(spark: SparkSession, data_dir: str, step: float = 0.05) -> DataFrame:
    """Margins in buckets of ``step``: bucket, its lower edge and the row count."""
    two = nearest_two(vectors(spark, data_dir, keep=()), stored_model(spark, data_dir, "scaled_k3"))
    bucket = F.floor(margin_expr() / F.lit(step)).cast("int")
    return (two.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
            .select("bucket", (F.col("bucket") * F.lit(step)).alias("lo"), "n"))


def pruned_fit(spark: SparkSession, pts: km.PointSet, k: int = 3) -> km.FitResult:
    return run_fit_pruned(pts, km.hash_seeds(pts, k), narrow_width(DIM))


def fit_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pruned fit (k = 3, hash start); the rows rechecked per iteration are written out."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        result = pruned_fit(spark, pts)
        trace = spark.createDataFrame(
            [(t["iteration"], t["rechecked"], t["anchored"], t["max_shift"]) for t in result.trace],
            "iteration int, rechecked bigint, anchored boolean, max_shift double")
        write_table(trace, work_path(spark, "fit_pruned", "trace"))
        counts, _ = km.final_counts(pts, result.model)
        return km.summary_frame(spark, result.model, counts)
    finally:
        pts.unpersist()


def pruned_vs_full_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors labelled differently by the pruned and the plain fit (expected: none)."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        full = km.fit(pts, k=3, init="hash").model
        pruned = pruned_fit(spark, pts).model
        a, _ = km.assignment(pts, full)
        b, _ = km.assignment(pts, pruned)
        row = pts.frame.agg(F.count(F.lit(1)).alias("n_vectors"),
                            F.sum(F.when(a != b, 1).otherwise(0)).cast("long").alias("n_disagree")).first()
    finally:
        pts.unpersist()
    return spark.createDataFrame([(int(row["n_vectors"]), int(row["n_disagree"] or 0))],
                                 "n_vectors bigint, n_disagree bigint")


def center_pair_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance between every pair of centers i < j within each stored model."""
    c = read_table(spark, data_dir, "centers").select("model_name", "cluster", "center").distinct()
    left = c.select("model_name", F.col("cluster").alias("i"), F.col("center").alias("ci"))
    right = c.select("model_name", F.col("cluster").alias("j"), F.col("center").alias("cj"))
    pairs = left.join(right, "model_name").filter(F.col("i") < F.col("j"))
    return pairs.select("model_name", "i", "j", F.sqrt(sqdist_arrays(F.col("ci"), F.col("cj"))).alias("dist"))
