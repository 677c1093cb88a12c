"""Jobs that watch the sensor nodes: repeats, late and retired senders, drift, daily course,
and a live status from log files as they land.

The node list and the node clocks have one row per node and join as they are; Spark
broadcasts them while their files are small.  A node may send a large part of the log, so
no step gathers all lines of a node in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import trim_spaces
from ..functions.times import local_date, local_seconds
from ..operators.distances import Model, assign
from ..session import work_path
from ..sources.sensor_log import FEATURES, parse_log, select_features
from .common import read_table, scaled_readings, stored_model

LATE_AFTER_HOURS = 24


def first_copies(log: DataFrame) -> DataFrame:
    """Each line once, readable or not: rows equal in file, line position and text are one.

    The copy with the least ``arrived_at`` counts (null last), then the one with the least
    ``line_id``.  Copies merge within each task before the shuffle.
    """
    copy = F.struct(F.col("arrived_at").isNull().alias("no_arrival"), "arrived_at", "line_id", "node_id")
    return (log.groupBy("file_name", "line_no", "line").agg(F.min(copy).alias("copy"))
            .select("file_name", "line_no", "line", "copy.arrived_at", "copy.line_id", "copy.node_id"))


def first_arrivals(log: DataFrame) -> DataFrame:
    """Each physical reading once, from the copy that arrived first; each distinct line is parsed once."""
    return parse_log(first_copies(log), keep=("line_id", "node_id", "file_name", "line_no", "arrived_at", "line")).filter("valid")


def unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every physical reading once, at its first arrival, with its raw measurements."""
    return first_arrivals(read_table(spark, data_dir, "sensor_log")).select(
        "line_id", "node_id", "file_name", "line_no", "arrived_at", *FEATURES)


def with_sent_seconds(log: DataFrame, clocks: DataFrame) -> DataFrame:
    """``log`` with ``sent``, the epoch second in which each line was sent: its local time
    less its node's offset.  Null without a node, a readable local time or an offset."""
    # Only the first three fields are split off; the rest of the line stays one piece.
    local = local_seconds(trim_spaces(F.get(F.split("line", "\t", 4), 2)))
    offset = clocks.select("node_id", "utc_offset_min")
    return log.join(offset, "node_id", "left").withColumn("sent", local - F.col("utc_offset_min") * 60).drop("utc_offset_min")


def late_arrivals_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per node: its lines, those that arrived over a day after they were sent, and those
    whose delay is unknown for want of an arrival or of a sending time.  A replayed row
    counts once; lines without a node are a group of their own."""
    log = read_table(spark, data_dir, "sensor_log").select("line_id", "node_id", "line", "arrived_at")
    sent = with_sent_seconds(log, read_table(spark, data_dir, "node_clocks"))
    arrived = F.unix_micros("arrived_at")
    late = arrived - F.col("sent") * 1_000_000 > LATE_AFTER_HOURS * 3600 * 1_000_000
    judged = sent.select("line_id", "node_id", F.coalesce(late, F.lit(False)).alias("late"),
                         arrived.isNull().alias("no_arrival"),
                         (arrived.isNotNull() & F.col("sent").isNull()).alias("no_time"))
    return judged.dropDuplicates(["line_id"]).groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("late").alias("n_late"),
        F.count_if("no_arrival").alias("n_no_arrival"), F.count_if("no_time").alias("n_no_time"))


def retired_node_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes that sent lines after their retirement: how many, and when the first and the
    last were sent.  Replays and resends of one line count once."""
    retired = (read_table(spark, data_dir, "nodes").filter(F.col("retired_at").isNotNull())
               .select("node_id", "node_code", "retired_at"))
    log = read_table(spark, data_dir, "sensor_log").select("node_id", "file_name", "line_no", "line")
    sent = with_sent_seconds(log.join(retired, "node_id"), read_table(spark, data_dir, "node_clocks"))
    after = sent.withColumn("sent", F.timestamp_seconds("sent")).filter(F.col("sent") > F.col("retired_at"))
    return after.distinct().groupBy("node_id", "node_code", "retired_at").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("sent").alias("first_sent"), F.max("sent").alias("last_sent"))


def node_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each node's mean scaled reading of a week lies from the node's centroid.

    The log is reduced to one row per node and week; centroids are sums of those rows.
    Readings without a local time count in the centroid but in no week.
    """
    readings = scaled_readings(spark, data_dir, keep=("node_id",)).frame.filter(F.col("node_id").isNotNull())
    week = F.trunc(local_date(F.col("local_time")), "week")
    weekly = readings.groupBy("node_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col("features")[i]).alias(f) for i, f in enumerate(FEATURES)])
    node = Window.partitionBy("node_id")
    means = weekly.select("node_id", "week_start", "n", F.array(*[F.col(f) / F.col("n") for f in FEATURES]).alias("center"),
                          F.array(*[F.sum(f).over(node) / F.sum("n").over(node) for f in FEATURES]).alias("centroid"))
    dist = F.sqrt(F.aggregate(F.zip_with("center", "centroid", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    # Rounding alone parts a node's only week from its centroid by less than this.
    return (means.filter(F.col("week_start").isNotNull()).withColumn("dist", dist)
            .select("node_id", "week_start", "n", "center", F.when(F.col("dist") < 1e-9, 0.0).otherwise(F.col("dist")).alias("dist")))


def steps_in_order(rows: DataFrame, key: str, day: str, order: list[str], value: str, time: str) -> DataFrame:
    """``from_value, to_value, seconds`` of each row of a key and its next row.

    Rows are ordered within each day of a key, and then only the first and last rows of
    the days are linked, so that a busy key is spread over as many tasks as it has days.
    """
    within = Window.partitionBy(key, day).orderBy(time, *order)
    linked = rows.select(key, day, value, time, F.row_number().over(within).alias("place"),
                         F.lead(value).over(within).alias("to_value"), F.lead(time).over(within).alias("to_time"))
    across = Window.partitionBy(key).orderBy(day, "place")
    last = F.col("to_time").isNull()
    edges = linked.filter((F.col("place") == 1) | last).select(
        value, time, last.alias("last"), F.lead(value).over(across).alias("to_value"), F.lead(time).over(across).alias("to_time"))
    pairs = linked.select(value, time, "to_value", "to_time").unionByName(edges.filter("last").drop("last"))
    return (pairs.filter(F.col("to_time").isNotNull())
            .select(F.col(value).alias("from_value"), "to_value", (F.col("to_time") - F.col(time)).alias("seconds")))


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How nodes move between the clusters of the stored raw-unit model from one physical
    reading to the next: steps per pair of clusters, their share of all steps from the
    first cluster, and the mean time between the two readings."""
    readings = first_arrivals(read_table(spark, data_dir, "sensor_log")).filter(F.col("node_id").isNotNull())
    timed = readings.select("node_id", "file_name", "line_no", "line", local_date(F.col("local_time")).alias("day"),
                            local_seconds(F.col("local_time")).alias("time"), *FEATURES).filter(F.col("time").isNotNull())
    labelled = assign(select_features(timed), stored_model(spark, data_dir, "raw_k3"))
    steps = steps_in_order(labelled, "node_id", "day", ["file_name", "line_no", "line"], "cluster", "time")
    counts = (steps.groupBy(F.col("from_value").alias("from_cluster"), F.col("to_value").alias("to_cluster"))
              .agg(F.count(F.lit(1)).alias("n"), (F.avg("seconds") / 3600).alias("mean_hours")))
    return counts.select("from_cluster", "to_cluster", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("from_cluster"))).alias("share"), "mean_hours")


def watch_node_status(spark: SparkSession, log_folder: str, state: str, trigger: dict) -> list:
    """Start the two streams that keep node status from a folder of log text files.

    One stream counts each node's readings and keeps its latest one (of several at that time,
    the least by measurements); every trigger writes the whole status, one row per node, as
    ``state/status/batch=<id>``.  The other sets lines that are no readings aside in
    ``state/quarantine``.  Started again with the same ``state``, both go on after the last
    finished trigger; a trigger that broke off is done again and writes over its own output.
    """
    lines = spark.readStream.text(log_folder).withColumnRenamed("value", "line")
    parsed = parse_log(lines, keep=("line",)).withColumn("time", local_seconds(F.col("local_time")))
    is_reading = F.col("valid") & F.col("time").isNotNull()
    latest = F.min(F.struct((-F.col("time")).alias("age"), *FEATURES, "local_time")).alias("latest")
    status = parsed.filter(is_reading).groupBy("node_code").agg(F.count(F.lit(1)).alias("n"), latest)

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/status/batch={batch_id}")

    return [
        status.writeStream.outputMode("complete").foreachBatch(save)
        .option("checkpointLocation", f"{state}/status-checkpoint").trigger(**trigger).start(),
        parsed.filter(~is_reading).select("line", F.coalesce("reason", F.lit("bad_time")).alias("reason"))
        .writeStream.format("parquet").option("path", f"{state}/quarantine")
        .option("checkpointLocation", f"{state}/quarantine-checkpoint").trigger(**trigger).start(),
    ]


def read_node_status(spark: SparkSession, state: str, model: Model) -> DataFrame:
    """The newest saved status, with the cluster of ``model`` that each latest reading belongs to."""
    saved = spark.read.parquet(f"{state}/status")
    newest = saved.agg(F.max("batch")).first()[0]
    rows = saved.filter(F.col("batch") == newest).select("node_code", "n", F.col("latest.local_time").alias("last_time"),
                                                         *[F.col(f"latest.{f}") for f in FEATURES])
    labelled = assign(rows.withColumn("features", F.array(*FEATURES)), model)
    return labelled.select("node_code", "n", "last_time", *FEATURES, "cluster")


def node_status(spark: SparkSession, log_folder: str, model: Model) -> DataFrame:
    """The status of every node after all log files that lie in ``log_folder`` now."""
    state = work_path(spark, "node_status")
    for query in watch_node_status(spark, log_folder, state, {"availableNow": True}):
        query.awaitTermination()
    return read_node_status(spark, state, model)
