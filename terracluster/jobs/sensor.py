"""Jobs over the raw sensor log: validation, scaling, per-node views and scoring.

Readings are the valid log rows, repeats and replays included, scaled per feature
to [0, 1] with bounds that always contain zero.  Scoring uses a stored model whose
centers are literals of the projection, so labelling the log never shuffles it;
every per-node or per-cluster summary is a hash aggregate with a map-side step, so
a node sending a tenth of all lines costs no more shuffle than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.distances import assign
from ..operators.aggregates import centroids
from ..operators.scaling import column_ranges, scale, unscale_center
from ..plans import lloyd as km
from ..session import work_path
from ..sinks.files import write_table, write_vectors
from ..sources.sensor_log import FEATURES, select_features
from .common import (DIM, parsed_log, raw_readings, read_table, scale_all, scaled_readings, stored_model, unreadable_rows,
                     written_log)


def parse_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row split into fields: field count, validity, node code and readings."""
    parsed = parsed_log(spark, data_dir)
    return parsed.select("line_id", "n_fields", "valid", "node_code", *FEATURES)


def quarantine_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unreadable log rows with a reason, also written to their own table."""
    bad = unreadable_rows(parsed_log(spark, data_dir))
    write_table(bad, work_path(spark, "quarantine_log_lines"))
    return bad


def select_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows with the five raw readings packed into ``features``."""
    raw = raw_readings(spark, data_dir)
    return select_features(raw.select("line_id", *FEATURES))


def column_ranges_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling bounds per feature over valid readings; the range always contains zero."""
    return column_ranges(raw_readings(spark, data_dir), FEATURES, include_zero=True).to_frame(spark)


def scale_sensor_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled readings per valid row; invalid rows are quarantined, vectors written as text."""
    parsed = written_log(spark, data_dir)
    write_table(unreadable_rows(parsed), work_path(spark, "scale_sensor_log", "quarantine"))
    raw = parsed.filter("valid")
    ranges = column_ranges(raw, FEATURES, include_zero=True)
    scaled = scale(raw.select("line_id", *FEATURES), ranges)
    write_vectors(select_features(scaled), work_path(spark, "scale_sensor_log", "vectors"), sep="\t")
    return scaled


def scale_readings_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled by the true minimum and maximum of each feature (zero not forced in)."""
    raw = raw_readings(spark, data_dir).select("line_id", *FEATURES)
    return scale(raw, column_ranges(raw, FEATURES, include_zero=False))


def log_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable and unreadable rows per sending node (null node is its own group)."""
    parsed = parsed_log(spark, data_dir)
    count_if = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return parsed.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("valid")).alias("n_valid"),
        count_if(F.col("reason") == "too_few_fields").alias("n_too_few"),
        count_if(F.col("reason") == "bad_number").alias("n_bad_number"))


def log_delivery_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each node's lines were delivered: rows received, whole replays (a line_id
    received again), resends (a new line_id for a file position already delivered)
    and distinct file positions.  The null node is its own group.

    One shuffle, on (node, file, line position), serves both de-duplications; the
    per-node totals are then a partial aggregate, so a node that sends a third of
    all lines ships one row per task.
    """
    log = read_table(spark, data_dir, "sensor_log").select("node_id", "file_name", "line_no", "line_id")
    spread = log.repartition("node_id", "file_name", "line_no")
    per_id = spread.groupBy("node_id", "file_name", "line_no", "line_id").agg(F.count(F.lit(1)).alias("c"))
    per_pos = per_id.groupBy("node_id", "file_name", "line_no").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("ids"))
    return per_pos.groupBy("node_id").agg(
        F.sum("rows").alias("n_rows"),
        (F.sum("rows") - F.sum("ids")).alias("n_replayed"),
        (F.sum("ids") - F.count(F.lit(1))).alias("n_resent"),
        F.count(F.lit(1)).alias("n_positions"))


def node_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw minimum, maximum and mean of every feature per node, with its node code.

    Aggregated first (one row per node), then joined to the node list, so the join
    sees one row per node whatever the log's size.
    """
    raw = raw_readings(spark, data_dir, keep=("node_id",)).filter(F.col("node_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max"), F.avg(f).alias(f"{f}_mean")]
    per_node = raw.groupBy("node_id").agg(*aggs)
    nodes = read_table(spark, data_dir, "nodes").select("node_id", "node_code")
    out = per_node.join(nodes, "node_id", "left")
    return out.select("node_id", "node_code", "n", *[c for f in FEATURES
                                                      for c in (f"{f}_min", f"{f}_max", f"{f}_mean")])


def node_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scaled reading of each node (scaling over all valid rows)."""
    sr = scaled_readings(spark, data_dir, keep=("node_id",))
    pts = sr.frame.filter(F.col("node_id").isNotNull())
    return centroids(pts, "node_id", DIM)


def write_vector_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled readings as a tab-separated vector folder and read it back."""
    from ..sources.vector_text import parse_vectors
    sr = scaled_readings(spark, data_dir)
    path = write_vectors(sr.frame, work_path(spark, "write_vector_text"), sep="\t")
    back = spark.read.text(path).withColumnRenamed("value", "line")
    return parse_vectors(back, keep=()).select("features")


def centers_in_raw_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled_k3 centers mapped back to sensor units with the log's bounds."""
    ranges = column_ranges(raw_readings(spark, data_dir), FEATURES, include_zero=True)
    model = stored_model(spark, data_dir, "scaled_k3")
    rows = [(int(i), *unscale_center(c, ranges)) for i, c in zip(model.ids, model.centers)]
    return spark.createDataFrame(rows, "cluster int, " + ", ".join(f"{f} double" for f in FEATURES))


def _scored(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    sr = scaled_readings(spark, data_dir, keep=keep)
    return assign(sr.frame, stored_model(spark, data_dir, "scaled_k3"))


def score_readings_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading labelled with its nearest scaled_k3 center."""
    return _scored(spark, data_dir).select("line_id", "cluster", "sqdist")


def cluster_share_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node and cluster: readings and their share of the node's readings."""
    scored = _scored(spark, data_dir, keep=("node_id",)).filter(F.col("node_id").isNotNull())
    counts = scored.groupBy("node_id", "cluster").agg(F.count(F.lit(1)).alias("n"))
    per_node = Window.partitionBy("node_id")
    return counts.select("node_id", "cluster", "n",
                         (F.col("n") / F.sum("n").over(per_node)).alias("share"))


def cluster_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per local hour of day and cluster (unparseable times left out)."""
    scored = _scored(spark, data_dir, keep=())
    text = F.col("local_time")
    ts = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    # The hour is read from the text itself, so the session time zone plays no part.
    hour = F.when(ts.isNotNull() & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
                  F.substring(text, 12, 2).cast("int"))
    return (scored.select(hour.alias("hour"), "cluster").filter(F.col("hour").isNotNull())
            .groupBy("hour", "cluster").agg(F.count(F.lit(1)).alias("n")))


def farthest_readings_topk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k readings farthest from their nearest center (a replayed row counts once).

    Replays merge before and after one shuffle of three numbers a reading, so that many
    replays of one reading fill neither a task nor the result; the top k are then taken
    per task and merged, without a full sort.
    """
    scored = _scored(spark, data_dir).select("line_id", "cluster", "sqdist")
    once = scored.groupBy("line_id").agg(F.max_by("cluster", "sqdist").alias("cluster"), F.max("sqdist").alias("sqdist"))
    order = [F.desc("sqdist"), F.asc("line_id")]
    top = once.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "line_id", "cluster", "sqdist")


def cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per non-empty cluster: size, mean and largest member distance to the center."""
    scored = _scored(spark, data_dir, keep=())
    dist = F.sqrt("sqdist")
    return scored.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.avg(dist).alias("mean_dist"),
                                         F.max(dist).alias("max_dist"))


def fit_kmeans_given_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lloyd iterations on the scaled log from the stored six-center model."""
    sr = scaled_readings(spark, data_dir, keep=())
    pts = km.prepare_points(sr.frame, DIM)
    try:
        result = km.fit(pts, init=stored_model(spark, data_dir, "scaled_k6"))
        counts, _ = km.final_counts(pts, result.model)
        return km.summary_frame(spark, result.model, counts)
    finally:
        pts.unpersist()


def cluster_readings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Which k groups do the readings form, and how large and tight is each?

    Valid log rows, scaled, k-means from the hash start; one row per cluster with its
    center, member count and the total cost.
    """
    sr = scaled_readings(spark, data_dir, keep=())
    pts = km.prepare_points(sr.frame, DIM)
    try:
        model = km.fit(pts, k=k, init="hash").model
        counts, cost = km.final_counts(pts, model)
        return km.summary_frame(spark, model, counts, cost)
    finally:
        pts.unpersist()
