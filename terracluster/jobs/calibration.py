"""Jobs on what probes measure wrongly or not at all: fill short gaps, find biased nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import select_once, trim_spaces, with_finite_doubles
from ..functions.times import local_seconds
from ..operators.gaps import values_at
from ..session import work_path
from ..sources.sensor_log import FEATURE_FIELDS, FEATURES, MIN_FIELDS, split_fields
from .choices import FAULT_VALUES
from .common import read_table
from .nodes import first_arrivals, first_copies

REPAIR_REACH = 3 * 3600   # seconds to the measurements that a gap may be filled from
LEAST_NODES = 3           # nodes of a site that an hour needs to judge any of them


def measured_lines(log: DataFrame) -> DataFrame:
    """``line_id, node_id, time`` and five measurements of every line that has a node, a real
    local time and enough fields.  What is no number or a fault code is null."""
    lines = first_copies(log).filter(F.col("node_id").isNotNull()).select("line_id", "node_id", split_fields(F.col("line")).alias("fields"))
    read = with_finite_doubles(lines, {n: trim_spaces(F.get("fields", F.lit(i))) for n, i in zip(FEATURES, FEATURE_FIELDS)})
    time = F.when(F.size("fields") >= MIN_FIELDS, local_seconds(trim_spaces(F.get("fields", F.lit(2)))))
    usable = [F.when(~F.col(n).isin(*FAULT_VALUES), F.col(n)).alias(n) for n in FEATURES]
    return select_once(read, ("line_id", "node_id"), [time.alias("time"), *usable]).filter(F.col("time").isNotNull())


def repair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's measurements, with missing and faulty ones filled from the same node's
    readings up to three hours before and after, and how many were filled.

    Usable measurements stay as they are, and only lines with a gap are joined with the
    node's course.
    """
    path = work_path(spark, "measured_lines")
    measured_lines(read_table(spark, data_dir, "sensor_log")).write.parquet(path)
    lines = spark.read.parquet(path)
    gap = F.greatest(*[F.col(n).isNull() for n in FEATURES])
    course = values_at(lines, "node_id", "time", FEATURES, REPAIR_REACH, asked=gap)
    course = course.select("node_id", "time", *[F.col(n).alias(f"near_{n}") for n in FEATURES])
    filled = sum((F.col(n).isNull() & F.col(f"near_{n}").isNotNull()).cast("int") for n in FEATURES)
    repaired = lines.filter(gap).join(course, ["node_id", "time"]).select(
        "line_id", "node_id", *[F.coalesce(n, f"near_{n}").alias(n) for n in FEATURES], filled.alias("n_filled"))
    return lines.filter(~gap).select("line_id", "node_id", *FEATURES, F.lit(0).alias("n_filled")).unionByName(repaired)


def node_bias_in_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far does each node usually measure from its neighbours at the same site and hour?

    A node's hourly means are compared with the median of its site's nodes, in hours with at
    least three of them; its bias is the median difference.  The log shrinks to one row per
    node and hour before anything is compared.
    """
    readings = first_arrivals(read_table(spark, data_dir, "sensor_log"))
    sound = readings.filter(~F.greatest(*[F.col(n).isin(*FAULT_VALUES) for n in FEATURES]))
    hour = F.floor(local_seconds(F.col("local_time")) / 3600)
    hourly = (sound.select("node_id", hour.alias("hour"), *FEATURES).filter(F.col("hour").isNotNull())
              .groupBy("node_id", "hour").agg(*[F.avg(n).alias(n) for n in FEATURES])
              .join(read_table(spark, data_dir, "nodes").select("node_id", "site"), "node_id"))
    together = Window.partitionBy("site", "hour")
    apart = hourly.select("node_id", "site", F.count(F.lit(1)).over(together).alias("nodes"),
                          *[(F.col(n) - F.median(n).over(together)).alias(n) for n in FEATURES])
    bias = apart.filter(F.col("nodes") >= LEAST_NODES).groupBy("node_id", "site").agg(
        F.count(F.lit(1)).alias("n_hours"), *[F.median(n).alias(n) for n in FEATURES])
    return bias.select("node_id", "site", "n_hours", *[F.when(F.abs(n) <= 1e-9, 0.0).otherwise(F.col(n)).alias(n) for n in FEATURES])
