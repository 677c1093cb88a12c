"""Shared inputs of the jobs: table reads and the derived reading and vector sets.

Every job takes ``(spark, data_dir)``: ``data_dir`` holds one parquet table per name
(``sensor_log.parquet``, ``vector_lines.parquet``, ...).  Scans select only the
columns a job uses, so parquet reads only those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.distances import Model, load_model
from ..operators.scaling import Ranges, column_ranges, scale
from ..session import work_path
from ..sources.sensor_log import FEATURES, parse_log, select_features
from ..sources.vector_text import valid_vectors

DIM = len(FEATURES)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored_model(spark: SparkSession, data_dir: str, model_name: str) -> Model:
    return load_model(read_table(spark, data_dir, "centers"), model_name)


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor_log row with its ids and line text, field count, validity, reason,
    node code, local time and the five readings."""
    return parse_log(read_table(spark, data_dir, "sensor_log"), keep=("line_id", "node_id", "file_name", "line_no", "line"))


def written_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed log, written once to the work folder, for jobs that go over it several times.

    Later steps read numbers instead of parsing lines again.  Only unreadable rows keep their
    line's text.
    """
    parsed = parsed_log(spark, data_dir).withColumn("line", F.when(~F.col("valid"), F.col("line")))
    path = work_path(spark, "parsed_log")
    parsed.write.parquet(path)
    return spark.read.parquet(path)


def unreadable_rows(parsed: DataFrame) -> DataFrame:
    """The unreadable rows of a parsed log unchanged (``line_id, file_name, line_no, line``) with the reason."""
    return parsed.filter("not valid").select("line_id", "file_name", "line_no", "line", "reason")


def raw_readings(spark: SparkSession, data_dir: str,
                 keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Valid sensor_log rows (repeats included) with their five raw readings."""
    return parsed_log(spark, data_dir).filter("valid").select(*keep, "local_time", *FEATURES)


@dataclass
class ScaledReadings:
    frame: DataFrame          # keep columns, local_time, features array<double>
    ranges: Ranges


def scaled_readings(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("line_id",),
                    include_zero: bool = True) -> ScaledReadings:
    """Valid readings scaled to [0, 1] with bounds over all valid rows.

    The bounds are one small aggregate; the scaling is then a projection with the
    bounds as literals, so the log is scanned twice but never shuffled.
    """
    return scale_all(raw_readings(spark, data_dir, keep), include_zero)


def scale_all(raw: DataFrame, include_zero: bool = True) -> ScaledReadings:
    """The readings of ``raw`` scaled to [0, 1] with bounds over all of them."""
    ranges = column_ranges(raw, FEATURES, include_zero)
    return ScaledReadings(select_features(scale(raw, ranges)), ranges)


def vectors(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("vec_line_id",)) -> DataFrame:
    """Readable vector_lines rows: kept columns and ``features``; repeats stay."""
    return valid_vectors(read_table(spark, data_dir, "vector_lines"), keep=keep)


def lineitem_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Ranges]:
    """Scaled (l_quantity, l_extendedprice, l_discount, l_tax, l_linenumber) vectors.

    Rows with a null or non-finite value are left out; bounds are over kept rows.
    """
    cols = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_linenumber")
    li = read_table(spark, data_dir, "lineitem").select(*[F.col(c).cast("double").alias(c) for c in cols])
    finite = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
        finite = ok if finite is None else finite & ok
    kept = li.filter(finite)
    ranges = column_ranges(kept, cols, include_zero=True)
    return scale(kept, ranges), ranges
