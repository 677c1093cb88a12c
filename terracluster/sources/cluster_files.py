"""Cluster member files written by earlier clustering runs.

Two layouts exist under a run folder:

* banner layout ``<run>/dateset-<C>.txt``: line 0 is a banner (any wording or script),
  then one ``[a,b,...]`` per member;
* folder layout ``<run>/cluster=<C>/part-*.txt``: member lines only.

Both read as ``run, cluster, features``.  The cluster id comes from the file path,
so one multi-file scan covers every run and cluster.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import finite_double

BANNER_FILE = r"dateset-([0-9]+)\.txt$"
FOLDER_PART = r"cluster=([0-9]+)/"


def read_cluster_text(spark: SparkSession, root: str) -> DataFrame:
    """Scan every member file below ``root`` as ``file_name, line_no, line``.

    ``file_name`` is the path relative to ``root``.  ``line_no`` is 0 for a file's first line and
    null for all others, which a scan in blocks can't number.
    """
    bare = re.sub(r"^[a-z]+:(//)?", "", root).rstrip("/")
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    rel = F.regexp_extract(F.col("_metadata.file_path"), re.escape(bare) + "/(.*)$", 1)
    return (text.select(rel.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
            .mapInArrow(_mark_first_lines, "file_name string, line_no int, line string"))


def _mark_first_lines(batches):
    """A task reads each block of a file in one go: the first line of the first block is line 0."""
    last = None
    for batch in batches:
        names = np.array([last, *batch["file_name"].to_pylist()], object)
        last = names[-1]
        first = (names[1:] != names[:-1]) & (batch["block"].to_numpy() == 0)
        yield pa.RecordBatch.from_arrays([batch["file_name"], pa.array(np.zeros(len(first), np.int32), mask=~first), batch["line"]],
                                         names=["file_name", "line_no", "line"])


def run_of(file_name: Column) -> Column:
    return F.regexp_extract(file_name, r"^([^/]*)", 1)


def cluster_of(file_name: Column) -> Column:
    banner = F.regexp_extract(file_name, BANNER_FILE, 1)
    folder = F.regexp_extract(file_name, FOLDER_PART, 1)
    return F.coalesce(F.nullif(banner, F.lit("")), F.nullif(folder, F.lit(""))).cast("int")


def is_banner(file_name: Column, line_no: Column) -> Column:
    """Line 0 of a banner-layout file, whatever it says."""
    return file_name.rlike(BANNER_FILE) & line_no.eqNullSafe(0)


def bracket_values(line: Column) -> Column:
    """``[a, b, ...]`` (spaces allowed) as an array of finite doubles; null if malformed."""
    body = F.trim(line)
    inner = F.regexp_extract(body, r"^\[(.*)\]$", 1)
    tokens = F.split(inner, ",", -1)
    values = F.transform(tokens, lambda t: finite_double(F.trim(t)))
    ok = body.rlike(r"^\[.*\]$") & F.forall(values, lambda v: v.isNotNull())
    return F.when(ok, values)


def member_lines(df: DataFrame, dim: int = 5) -> DataFrame:
    """``run, cluster, file_name, line, features`` of every line but banners; ``features`` is null
    where the line isn't a vector of ``dim`` finite numbers."""
    fn, values = F.col("file_name"), bracket_values(F.col("line"))
    return (df.filter(~is_banner(fn, F.col("line_no")))
            .select(run_of(fn).alias("run"), cluster_of(fn).alias("cluster"), "file_name", "line", values.alias("features"))
            .withColumn("features", F.when(F.size("features") == dim, F.col("features"))))


def parse_cluster_lines(df: DataFrame, dim: int = 5) -> DataFrame:
    """``run, cluster, features`` for every member line; banners and malformed lines drop out."""
    return member_lines(df, dim).select("run", "cluster", "features").filter("features is not null and cluster is not null")
