"""The same clustering on other data sets: order lines, embeddings, and per-node fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.distances import assign, nearest_two
from ..operators.margins import margin_bands
from ..plans import grouped
from ..plans import lloyd as km
from ..sources.sensor_log import select_features
from ..session import work_path
from .common import DIM, lineitem_vectors, read_table, scaled_readings

LINEITEM_COLS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_linenumber")
EMBED_DIM = 64


def scale_lineitem_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five order-line columns scaled to [0, 1] like sensor readings."""
    scaled, _ = lineitem_vectors(spark, data_dir)
    return scaled


def _lineitem_points(spark: SparkSession, data_dir: str) -> km.PointSet:
    scaled, _ = lineitem_vectors(spark, data_dir)
    return km.prepare_points(select_features(scaled, LINEITEM_COLS), DIM)


def kmeans_lineitem_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly five Lloyd iterations from the hash start with exact integer means."""
    pts = _lineitem_points(spark, data_dir)
    try:
        result = km.lloyd(pts, km.hash_seeds(pts, 3), max_iter=5, tol=-1.0)
        counts, _ = km.final_counts(pts, result.model)
        return km.summary_frame(spark, result.model, counts)
    finally:
        pts.unpersist()


def margin_bands_lineitem(spark: SparkSession, data_dir: str, width: float = 0.2) -> DataFrame:
    """Order lines per margin band of width 0.2 after one Lloyd iteration (null band included)."""
    pts = _lineitem_points(spark, data_dir)
    try:
        model, _ = km.lloyd_step(pts, km.hash_seeds(pts, 3))
        rows = (margin_bands(nearest_two(pts.frame.select("features"), model), width, bands=3)
                .groupBy("band").agg(F.count(F.lit(1)).alias("n")).collect())
    finally:
        pts.unpersist()
    return spark.createDataFrame([(r["band"], int(r["n"])) for r in rows], "band int, n bigint")


def embedding_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings as ``vec_id, label, features array<double>``; rows with a null embedding,
    a null or non-finite value or another width are left out."""
    emb = read_table(spark, data_dir, "embeddings")
    arr = F.transform("embedding", lambda x: x.cast("double"))
    ok = (F.col("embedding").isNotNull() & (F.size("embedding") == EMBED_DIM)
          & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) != F.lit(float("inf")))))
    return emb.filter(ok).select("vec_id", "label", arr.alias("features"))


def _embedding_fit(spark: SparkSession, data_dir: str):
    pts = km.prepare_points(embedding_vectors(spark, data_dir), EMBED_DIM, keep=("label",))
    result = km.fit(pts, k=10, init="hash")
    return pts, result.model


def kmeans_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten clusters of 64-dimensional embeddings from the hash start."""
    pts, model = _embedding_fit(spark, data_dir)
    try:
        counts, _ = km.final_counts(pts, model)
        return km.summary_frame(spark, model, counts)
    finally:
        pts.unpersist()


def embeddings_label_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: size, most frequent non-null label (lowest on ties) and its share."""
    pts, model = _embedding_fit(spark, data_dir)
    try:
        cluster, _ = km.assignment(pts, model)
        labelled = pts.frame.select(cluster.alias("cluster"), "label")
        sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
        per_label = (labelled.filter(F.col("label").isNotNull())
                     .groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("c")))
        rank = Window.partitionBy("cluster").orderBy(F.col("c").desc(), F.col("label").asc())
        top = per_label.withColumn("_r", F.row_number().over(rank)).filter("_r = 1")
        rows = (sizes.join(top, "cluster", "left")
                .select("cluster", "n", F.col("label").alias("top_label"),
                        (F.coalesce(F.col("c"), F.lit(0)) / F.col("n")).alias("purity")).collect())
    finally:
        pts.unpersist()
    return spark.createDataFrame([tuple(r) for r in rows], "cluster int, n bigint, top_label int, purity double")


def kmeans_per_node(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """A separate k = 2 model per node (k = 1 for a node with one distinct reading)."""
    sr = scaled_readings(spark, data_dir, keep=("node_id",))
    pts = km.prepare_points(sr.frame.filter(F.col("node_id").isNotNull()), DIM, keep=("node_id",))
    path = work_path(spark, "kmeans_per_node")
    try:
        seeds = grouped.grouped_seeds(pts, "node_id", k)
        model = grouped.grouped_lloyd(pts, "node_id", seeds, k)
        out = grouped.grouped_counts(pts, "node_id", model, k)
        out.select(F.col("node_id").cast("bigint"), F.col("cluster").cast("int"), "center",
                   F.col("n").cast("bigint")).write.mode("overwrite").parquet(path)
    finally:
        pts.unpersist()
    return spark.read.parquet(path)
