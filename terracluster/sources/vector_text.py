"""Vector text files: one vector per line, values separated by any run of spaces or tabs.

Earlier exports wrote a tab after every value, others single spaces or padded
columns; all read the same.  A line is valid when it holds exactly ``dim`` finite
numbers.  Bad lines are set aside with a reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import select_once, trim_blanks, with_finite_doubles

EMPTY = "empty"
WIDTH = "width"
BAD_NUMBER = "bad_number"


def read_vector_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan vector text files as ``file_name, line``."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def parse_vectors(df: DataFrame, line: str = "line", dim: int = 5,
                  keep: tuple[str, ...] = ("vec_line_id",)) -> DataFrame:
    """Per input row: kept columns, ``valid``, ``reason`` and ``features`` (null unless valid).

    The width is fixed, so the per-token checks are unrolled into plain expressions
    (no array lambdas) and stay inside generated code.  Each line is trimmed and split once.
    """
    names = [f"__v{i}" for i in range(dim)]
    split = (df.select(*dict.fromkeys([*keep, line]), trim_blanks(F.col(line)).alias("__body"))
             .select("*", F.split("__body", r"[ \t]+", -1).alias("__tokens")))
    read = with_finite_doubles(split, {n: F.get("__tokens", i) for i, n in enumerate(names)})
    reason = (F.when(F.col("__body") == "", F.lit(EMPTY))
              .when(F.size("__tokens") != dim, F.lit(WIDTH))
              .when(F.greatest(*[F.col(n).isNull() for n in names]), F.lit(BAD_NUMBER)))
    judged = read.select("*", reason.alias("__reason"))
    valid = F.col("__reason").isNull()
    return select_once(judged, keep, [valid.alias("valid"), F.col("__reason").alias("reason"),
                                      F.when(valid, F.array(*names)).alias("features")])


def valid_vectors(df: DataFrame, line: str = "line", dim: int = 5,
                  keep: tuple[str, ...] = ("vec_line_id",)) -> DataFrame:
    """Only the readable vectors: kept columns and ``features``; repeats stay."""
    return parse_vectors(df, line, dim, keep).filter("valid").select(*keep, "features")


def quarantine_vectors(df: DataFrame, line: str = "line", dim: int = 5,
                       keep: tuple[str, ...] = ("vec_line_id", "file_name", "line_no")) -> DataFrame:
    """Unreadable lines, unchanged, with the reason: empty, width or bad_number (in that precedence)."""
    parsed = parse_vectors(df, line, dim, keep=keep + (line,))
    return parsed.filter(~F.col("valid")).select(*keep, line, "reason")
