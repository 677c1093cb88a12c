"""A daily table of every site's clusters that grows with the log, one delivery at a time.

The log comes in weekly deliveries, and any of them may bring late lines of past days or
repeat lines that came before.  The readings already counted are kept as keys, apart by day,
so a delivery reads only the days that it has readings of.  It rewrites their counts and adds
its keys to those that are there.  Counts and keys change in one release: a load that breaks
off leaves both as they were and can be repeated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.times import local_date
from ..operators.distances import Model, assign
from ..session import work_path
from ..sinks.tables import Load, TableFolder
from ..sources.sensor_log import parse_log, select_features
from .common import read_table, stored_model
from .nodes import first_copies

COUNTS, COUNTED, UNREADABLE = "site_days", "counted_readings", "unreadable_lines"
_COUNTS = "site string, day date, cluster int, n bigint, last_change date"
_COUNTED = "day date, file_name string, line_no int, digest string"


def deliveries(log: DataFrame) -> list[date | None]:
    """The Mondays (UTC) of the weeks in which lines arrived, oldest first; None, for lines
    without an arrival time, comes last."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))
    weeks = {r[0] for r in log.select(F.trunc(day, "week")).distinct().collect()}
    return sorted(weeks - {None}) + [None] * (None in weeks)


def delivered(log: DataFrame, monday: date | None) -> DataFrame:
    """The rows of one delivery; the bounds are constants that the scan can skip files by."""
    if monday is None:
        return log.filter(F.col("arrived_at").isNull())
    start = datetime(monday.year, monday.month, monday.day, tzinfo=timezone.utc)
    at = lambda t: F.timestamp_seconds(F.lit(int(t.timestamp())))
    return log.filter((F.col("arrived_at") >= at(start)) & (F.col("arrived_at") < at(start + timedelta(days=7))))


def load_delivery(rows: DataFrame, monday: date | None, sites: DataFrame, model: Model, state: str) -> list[date]:
    """Bring the lines of one delivery into the tables under ``state``; returns the changed days.

    A reading counts once, with the node of the copy that came first.  Readings of unknown nodes
    count nowhere but are remembered.  Lines that can't be read, or have no real local time, are
    set aside by delivery.  Loading a delivery again changes nothing.
    """
    spark = rows.sparkSession
    tables, aside = TableFolder(f"{state}/days", part_by="day"), TableFolder(f"{state}/aside", part_by="delivery")
    if not tables.releases(spark):
        tables.release(spark, {COUNTS: Load(spark.createDataFrame([], _COUNTS)), COUNTED: Load(spark.createDataFrame([], _COUNTED))})
    parsed = parse_log(first_copies(rows), keep=("line_id", "node_id", "file_name", "line_no", "line"))
    parsed = parsed.withColumn("day", local_date(F.col("local_time")))
    good = F.col("valid") & F.col("day").isNotNull()
    path = work_path(spark, "delivery")
    read = (assign(select_features(parsed.withColumn("good", good)), model).join(sites, "node_id", "left")
            .select("line_id", "file_name", "line_no", F.when(~F.col("good"), F.col("line")).alias("line"), F.sha2("line", 256).alias("digest"),
                    "good", F.coalesce("reason", F.lit("bad_time")).alias("reason"), "day", "site", "cluster"))
    # The days of the readings are noted while the lines are written, which saves a scan for them.
    seen = Observation()
    read.observe(seen, F.collect_set(F.when(F.col("good"), F.col("day"))).alias("days")).write.parquet(path)
    lines, days = spark.read.schema(read.schema).parquet(path), seen.get["days"]

    delivery = str(monday or "no arrival")
    bad = lines.filter("not good").select("line_id", "file_name", "line_no", "line", "reason", F.lit(delivery).alias("delivery"))
    aside.release(spark, {UNREADABLE: Load(bad, (delivery,))})

    readings = lines.filter("good").select("day", "file_name", "line_no", "digest", "site", "cluster")
    fresh = readings.join(tables.read(spark, COUNTED, days), ["day", "file_name", "line_no", "digest"], "left_anti")
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = sorted(r[0] for r in fresh.select("day").distinct().collect())
        if changed:
            added = (fresh.filter(F.col("site").isNotNull()).groupBy("site", "day", "cluster").agg(F.count(F.lit(1)).alias("n"))
                     .withColumn("last_change", F.lit(monday).cast("date")).withColumn("newer", F.lit(1)))
            before = tables.read(spark, COUNTS, changed).withColumn("newer", F.lit(0))
            counts = before.unionByName(added).groupBy("site", "day", "cluster").agg(
                F.sum("n").alias("n"), F.max_by("last_change", "newer").alias("last_change"))
            keys = fresh.select("day", "file_name", "line_no", "digest")
            # A day's rows meet in few files; Spark splits a large day again.
            tables.release(spark, {COUNTS: Load(counts.hint("rebalance", "day"), tuple(changed)),
                                   COUNTED: Load(keys.hint("rebalance", "day"), tuple(changed), added=True)})
    finally:
        fresh.unpersist()
    return changed


def read_site_days(spark: SparkSession, state: str) -> DataFrame:
    """The current table: readings per site, local day and cluster, and the last delivery that added any."""
    return TableFolder(f"{state}/days", part_by="day").read(spark, COUNTS)


def refresh_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily table of sites after all deliveries of the log, loaded one by one."""
    log = read_table(spark, data_dir, "sensor_log")
    sites = read_table(spark, data_dir, "nodes").select("node_id", "site")
    model, state = stored_model(spark, data_dir, "raw_k3"), work_path(spark, "site_days")
    weeks = deliveries(log)
    if not weeks:
        return spark.createDataFrame([], _COUNTS)
    for monday in weeks:
        load_delivery(delivered(log, monday), monday, sites, model, state)
    return read_site_days(spark, state)
