"""Jobs over vector text files: parsing, k-means fits, cluster files and reports.

The readable vectors are cached once per fit (``prepare_points``); every Lloyd
iteration is then one pass over the cache with the centers as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import centroids, wssse
from ..operators.distances import Model, assign, distances, nearest_two
from ..plans import lloyd as km
from ..session import work_path
from ..sinks.files import write_clusters, write_table
from ..sources.cluster_files import bracket_values
from ..sources.vector_text import parse_vectors, quarantine_vectors
from .common import DIM, read_table, stored_model, vectors


def parse_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector line with ``valid`` and its five values (null when unreadable)."""
    return parse_vectors(read_table(spark, data_dir, "vector_lines")).select("vec_line_id", "valid", "features")


def quarantine_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable vector lines with the reason, also written to their own table."""
    bad = quarantine_vectors(read_table(spark, data_dir, "vector_lines"))
    write_table(bad, work_path(spark, "quarantine_vector_lines"))
    return bad


def hash_fit(spark: SparkSession, pts: DataFrame, k: int = 3) -> tuple[Model, dict, float, km.FitResult]:
    """Fit from the hash start; returns the model, final counts, final cost and the trace."""
    result = km.fit(pts, k=k, init="hash")
    counts, cost = km.final_counts(pts, result.model)
    return result.model, counts, cost, result


def fit_kmeans_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 from the deterministic hash start: centers and member counts."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        model, counts, _, _ = hash_fit(spark, pts)
        return km.summary_frame(spark, model, counts)
    finally:
        pts.unpersist()


def fit_kmeans_parallel(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3, at most 30 iterations, randomized k-means|| seeding (MLlib)."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        model = km.fit(pts, k=3, init="parallel", seed=7).model
        counts, _ = km.final_counts(pts, model)
        return km.summary_frame(spark, model, counts)
    finally:
        pts.unpersist()


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled_k3 centers by id with their member counts, empty clusters included."""
    model = stored_model(spark, data_dir, "scaled_k3")
    counts, _ = km.final_counts(vectors(spark, data_dir, keep=()), model)
    return km.summary_frame(spark, model, counts)


def wssse_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-set sum of squared errors of scaled_k3 over every valid vector."""
    return wssse(vectors(spark, data_dir, keep=()), stored_model(spark, data_dir, "scaled_k3"))


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted centers in id order with the total cost; the report is written as a file."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        model, counts, cost, _ = hash_fit(spark, pts)
        report = km.summary_frame(spark, model, counts, cost)
        out = work_path(spark, "cluster_report")
        write_clusters(assign(pts.frame, model), f"{out}/clusters", model.ids)
        report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
        return report
    finally:
        pts.unpersist()


def cluster_members(spark: SparkSession, data_dir: str, cluster: int = 2) -> DataFrame:
    """The vectors whose nearest scaled_k3 center is ``cluster``."""
    model = stored_model(spark, data_dir, "scaled_k3")
    return km.members(vectors(spark, data_dir), model, cluster).select("vec_line_id", "features")


def read_back_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Member lines of a written cluster folder as ``cluster, features`` (banners skipped)."""
    text = spark.read.text(path)
    members = text.filter(~F.trim("value").startswith("="))
    return members.select(F.col("cluster").cast("int").alias("cluster"),
                          bracket_values(F.col("value")).alias("features"))


def write_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One banner-first file per scaled_k3 cluster, read back as ``cluster, features``."""
    model = stored_model(spark, data_dir, "scaled_k3")
    path = write_clusters(assign(vectors(spark, data_dir, keep=()), model),
                          work_path(spark, "write_cluster_files"), model.ids)
    return read_back_clusters(spark, path)


def cluster_vector_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch clustering job: vector lines -> k = 3 fit -> member files and report.

    Unreadable lines are dropped and their number goes into the report.
    """
    lines = read_table(spark, data_dir, "vector_lines")
    parsed = parse_vectors(lines, keep=())
    pts = km.prepare_points(parsed.filter("valid"), DIM)
    try:
        invalid = parsed.filter(~F.col("valid")).count()
        model, counts, cost, _ = hash_fit(spark, pts)
        out = work_path(spark, "cluster_vector_file")
        write_clusters(assign(pts.frame, model), f"{out}/clusters", model.ids)
        report = km.summary_frame(spark, model, counts, cost)
        report.withColumn("invalid_lines", F.lit(invalid)).coalesce(1).write.mode("overwrite").json(f"{out}/report")
        return report
    finally:
        pts.unpersist()


def center_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance from every vector to every scaled_k3 center."""
    model = stored_model(spark, data_dir, "scaled_k3")
    return distances(vectors(spark, data_dir), model).select("vec_line_id", "sqdists")


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its nearest scaled_k3 center and the squared distance."""
    model = stored_model(spark, data_dir, "scaled_k3")
    return assign(vectors(spark, data_dir), model).select("vec_line_id", "cluster", "sqdist")


def nearest_two_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest and second-nearest center under tied_k3 (two equal centers)."""
    model = stored_model(spark, data_dir, "tied_k3")
    return nearest_two(vectors(spark, data_dir), model).select(
        "vec_line_id", "cluster", "sqdist", "second", "second_sqdist")


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean of each non-empty scaled_k3 cluster: one Lloyd update step."""
    model = stored_model(spark, data_dir, "scaled_k3")
    return centroids(assign(vectors(spark, data_dir, keep=()), model), "cluster", DIM)


def simplified_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: mean of (b - a) / max(a, b) with a, b the distances to the two nearest centers."""
    model = stored_model(spark, data_dir, "scaled_k3")
    two = nearest_two(vectors(spark, data_dir, keep=()), model)
    a, b = F.sqrt("sqdist"), F.sqrt("second_sqdist")
    s = F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    return two.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg(s).alias("mean_s"))


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, ks=range(2, 9)) -> DataFrame:
    """Cost of the hash-start fit for each k; all fits run side by side, one pass per iteration."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        seeds = km.hash_seeds(pts, max(ks))
        starts = {k: Model.of(seeds.centers[:k]) for k in ks}
        fits = km.lloyd_many(pts, starts)
        final = km.final_counts_many(pts, {k: f.model for k, f in fits.items()})
        return spark.createDataFrame([(int(k), float(final[k][1])) for k in ks], "k int, wssse double")
    finally:
        pts.unpersist()


def kmeans_iteration_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per iteration of the k = 3 hash-start fit: cost before the move and largest center move."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        result = km.fit(pts, k=3, init="hash")
        rows = [(t["iteration"], float(t["wssse"]), float(t["max_shift"])) for t in result.trace]
        return spark.createDataFrame(rows, "iteration int, wssse double, max_shift double")
    finally:
        pts.unpersist()
