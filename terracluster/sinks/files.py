"""File sinks: vector text folders, cluster member files, reports and plain tables.

Every writer replaces the target folder's previous content (static overwrite), so a
rerun after a failure leaves exactly one copy of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.vectors import bracket_text, vector_text


def write_table(df: DataFrame, path: str) -> str:
    """Write a table as parquet, replacing what was there."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_vectors(df: DataFrame, path: str, sep: str = "\t", features: str = "features") -> str:
    """One line per vector, values joined by ``sep`` with no trailing separator."""
    df.select(vector_text(F.col(features), sep).alias("value")).write.mode("overwrite").text(path)
    return path


def write_clusters(df: DataFrame, path: str, clusters, banner: str | None = "=== cluster {c} ===",
                   features: str = "features", cluster: str = "cluster") -> str:
    """One folder ``cluster=<C>`` per cluster id in ``clusters``, holding its members as
    ``[a,b,...]`` lines.  With a banner, each cluster's first line is its banner, and a
    cluster without members still gets a file holding only the banner.

    Rows are range-partitioned by (cluster, banner first, a number of their own), so a
    large cluster, or one vector repeated many times, is written by many tasks; read in part-file order, a
    cluster's folder starts with its banner.  The folder is overwritten as a whole,
    so the files of a cluster that is now empty do not survive.
    """
    spark = df.sparkSession
    members = df.select(F.col(cluster).cast("int").alias("cluster"), F.lit(1).alias("_order"),
                        bracket_text(F.col(features)).alias("value"))
    if banner is not None:
        banners = spark.createDataFrame([(int(c), 0, banner.format(c=c)) for c in clusters],
                                        "cluster int, _order int, value string")
        members = members.unionByName(banners)
    salted = members.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))
    (salted.repartitionByRange("cluster", "_order", "_salt")
     .sortWithinPartitions("cluster", "_order", "_salt")
     .select("cluster", "value")
     .write.mode("overwrite").partitionBy("cluster").text(path))
    return path


def read_written_clusters(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by ``write_clusters`` back as ``cluster, line``."""
    return spark.read.text(path).select(F.col("cluster").cast("int").alias("cluster"), F.col("value").alias("line"))
