"""Loading vectors and cluster members into result tables, and the whole batch flow.

The functions take the target tables as arguments (a parquet folder or a JDBC
table, see ``sinks.tables``); the loads are idempotent, so a rerun after a failure
is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vectors import sqdist_arrays
from ..operators.aggregates import centroids
from ..operators.distances import assign
from ..plans import lloyd as km
from ..plans.pruned import fit_pruned
from ..operators.margins import narrow_width
from ..session import work_path
from ..sinks.files import write_clusters, write_table, write_vectors
from ..sinks.tables import Load, TableFolder, reload_table, replace_clusters, vector_columns
from ..sources.cluster_files import cluster_of, member_lines, parse_cluster_lines, read_cluster_text, run_of
from ..sources.sensor_log import FEATURES
from ..sources.vector_text import read_vector_text, valid_vectors
from .common import DIM, read_table, scale_all, unreadable_rows, vectors, written_log

RESULT_COLUMNS = FEATURES


def read_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member lines of earlier runs, either layout, as ``run, cluster, features``."""
    return parse_cluster_lines(read_table(spark, data_dir, "cluster_files"))


def load_source(spark: SparkSession, data_dir: str, target) -> None:
    """Truncate the source table and insert every readable vector."""
    rows = vector_columns(vectors(spark, data_dir, keep=()), RESULT_COLUMNS)
    reload_table(rows, target, RESULT_COLUMNS)


def fitted_members(pts: km.PointSet, model) -> DataFrame:
    """Every vector with its nearest center as ``type`` and the five feature columns."""
    assigned = assign(pts.frame.select("features"), model).select("features", F.col("cluster").alias("type"))
    return vector_columns(assigned, RESULT_COLUMNS)


def load_fit(spark: SparkSession, data_dir: str, target, pruned: bool = False, clusters=(0, 1, 2)) -> None:
    """Fit k = 3 from the hash start (plain or pruned) and replace those clusters' rows."""
    pts = km.prepare_points(vectors(spark, data_dir, keep=()), DIM)
    try:
        start = km.hash_seeds(pts, 3)
        model = (fit_pruned(pts, start, narrow_width(DIM)) if pruned else km.lloyd(pts, start)).model
        replace_clusters(fitted_members(pts, model), target, RESULT_COLUMNS, clusters)
    finally:
        pts.unpersist()


def newest_run_members(cluster_lines: DataFrame) -> DataFrame:
    """Members of the newest run (greatest run name) with ``type`` and the five columns.

    A newest run whose files hold only banners has no members.
    """
    parsed = parse_cluster_lines(cluster_lines)
    newest = cluster_lines.agg(F.max(run_of(F.col("file_name")))).first()[0]
    rows = parsed.filter(F.col("run") == F.lit(newest)).select("features", F.col("cluster").alias("type"))
    return vector_columns(rows, RESULT_COLUMNS)


def import_cluster_files(spark: SparkSession, data_dir: str, target, clusters=(0, 1, 2)) -> None:
    """Load the newest run's member files into the target, replacing those clusters."""
    members = newest_run_members(read_table(spark, data_dir, "cluster_files"))
    replace_clusters(members, target, RESULT_COLUMNS, clusters)


def publish_results(spark: SparkSession, vector_folder: str, runs_folder: str, tables: TableFolder,
                    clusters=(0, 1, 2)) -> DataFrame:
    """Load ``source``, ``result_ml`` and ``result_md`` from text files in one release.

    ``source`` gets every readable vector; ``result_ml`` the newest run's members and
    ``result_md`` those of a pruned fit, for ``clusters``.  Returns what changed: ``table_name,
    type, n_before, n_deleted, n_inserted, n_after``, with one row for ``source`` and one per
    type of the other tables.
    """
    found = valid_vectors(read_vector_text(spark, vector_folder), keep=())
    members = newest_run_members(read_cluster_text(spark, runs_folder))
    before = type_counts(spark, tables, "n_before")
    pts = km.prepare_points(found, DIM)
    try:
        model = fit_pruned(pts, km.hash_seeds(pts, 3), narrow_width(DIM)).model
        tables.release(spark, {"source": Load(vector_columns(pts.frame.select("features"), RESULT_COLUMNS)),
                               "result_ml": Load(members, tuple(clusters)),
                               "result_md": Load(fitted_members(pts, model), tuple(clusters))})
    finally:
        pts.unpersist()
    counts = before.unionByName(type_counts(spark, tables, "n_after"), allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    loaded = (F.col("table_name") == "source") | F.coalesce(F.col("type").isin(*clusters), F.lit(False))
    return counts.groupBy("table_name", "type").agg(total("n_before"), total("n_after")).select(
        "table_name", "type", "n_before", F.when(loaded, F.col("n_before")).otherwise(0).alias("n_deleted"),
        F.when(loaded, F.col("n_after")).otherwise(0).alias("n_inserted"), "n_after")


def type_counts(spark: SparkSession, tables: TableFolder, name: str) -> DataFrame:
    """``table_name, type`` and the number of rows, for the three result tables as they are now."""
    def count(table: str) -> DataFrame:
        rows = tables.read(spark, table)
        kind = F.col("type") if "type" in rows.columns else F.lit(None).cast("int")
        return rows.select(F.lit(table).alias("table_name"), kind.alias("type"))
    rows = count("source").unionByName(count("result_ml")).unionByName(count("result_md"))
    # ``source`` has its row even while it is empty.
    always = spark.createDataFrame([("source", None, 0)], f"table_name string, type int, {name} long")
    return rows.groupBy("table_name", "type").agg(F.count(F.lit(1)).alias(name)).unionByName(always)


def run_history(spark: SparkSession, runs_folder: str) -> DataFrame:
    """Every cluster of earlier runs with its place in the run before.

    One row per run and cluster that has a file: ``run, cluster, n, center, cost, prev_run,
    prev_cluster``.  ``prev_run`` is the last earlier run with members; ``prev_cluster`` its
    cluster whose center is nearest.  Member lines that can't be read are set aside in a table
    of the work folder.
    """
    lines = read_cluster_text(spark, runs_folder)
    write_table(member_lines(lines).filter("features is null").select("file_name", "line"), work_path(spark, "bad_member_lines"))
    named = lines.select(run_of(F.col("file_name")).alias("run"), cluster_of(F.col("file_name")).alias("cluster"))
    members = parse_cluster_lines(lines)
    # From here on there is one row per run and cluster.
    means = centroids(members, ["run", "cluster"], DIM)
    means = write_table(means, work_path(spark, "run_centers"))
    means = spark.read.parquet(means)
    costs = (members.join(means.drop("n"), ["run", "cluster"]).groupBy("run", "cluster")
             .agg(F.sum(sqdist_arrays(F.col("features"), F.col("center"))).alias("cost")))
    known = (named.filter("cluster is not null").distinct().join(means, ["run", "cluster"], "left")
             .join(costs, ["run", "cluster"], "left"))
    by_run = known.groupBy("run").agg(F.collect_list(F.when(F.col("n") > 0, F.struct("cluster", "center"))).alias("clusters"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    chained = by_run.select("run", F.last(F.when(F.size("clusters") > 0, F.struct("run", "clusters")), ignorenulls=True)
                            .over(earlier).alias("prev"))
    near = F.array_min(F.transform("prev.clusters", lambda c: F.struct(sqdist_arrays(F.col("center"), c["center"]).alias("d"), c["cluster"].alias("id"))))
    return known.join(chained, "run").select(
        "run", "cluster", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "center", F.coalesce("cost", F.lit(0.0)).alias("cost"),
        F.col("prev.run").alias("prev_run"), F.when(F.col("center").isNotNull(), near["id"]).alias("prev_cluster"))


def batch_flow(spark: SparkSession, data_dir: str, target, k: int = 3) -> DataFrame:
    """Raw log -> quarantine, scaled vectors, k-means, member files, report, result table.

    Returns the report: ``cluster, center, n, wssse``.
    """
    out = work_path(spark, "batch_flow")
    parsed = written_log(spark, data_dir)
    write_table(unreadable_rows(parsed), f"{out}/quarantine")
    pts = km.prepare_points(scale_all(parsed.filter("valid").select(*FEATURES)).frame, DIM)
    try:
        write_vectors(pts.frame, f"{out}/vectors", sep="\t")
        model = km.fit(pts, k=k, init="hash").model
        counts, cost = km.final_counts(pts, model)
        write_clusters(assign(pts.frame, model), f"{out}/clusters", model.ids)
        report = km.summary_frame(spark, model, counts, cost)
        report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
        replace_clusters(fitted_members(pts, model), target, RESULT_COLUMNS, model.ids)
        return report
    finally:
        pts.unpersist()
