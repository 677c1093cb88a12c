"""Raw sensor log lines: split, validate and extract the five readings.

A log line is tab-separated: sequence number, node code, local time, then the five
measurements light, temp, humi, soiltemp, soilhumi (fields 3-7); more fields may
follow.  A line is a valid reading when it has at least eight fields and fields 3-7,
trimmed of spaces, are finite decimal numbers.  Everything here is a projection, so
it runs inside the scan's generated code and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import select_once, trim_spaces, with_finite_doubles

FEATURES = ("light", "temp", "humi", "soiltemp", "soilhumi")
FEATURE_FIELDS = (3, 4, 5, 6, 7)
MIN_FIELDS = 8

TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan raw log files as lines: ``file_name, line`` (one row per text line)."""
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def split_fields(line: Column, sep: str = "\t") -> Column:
    """The line's fields; an empty line has one empty field, trailing empties are kept."""
    return F.split(line, sep, -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def parse_log(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",),
              positions=FEATURE_FIELDS, names=FEATURES) -> DataFrame:
    """Per input row: the kept columns, ``n_fields``, ``valid``, ``reason``, ``node_code``,
    the local time text and the five readings (null unless the row is valid).  Each line
    is split once."""
    fields, n_fields = F.col("__fields"), F.size("__fields")
    read = with_finite_doubles(df.select(*dict.fromkeys([*keep, line]), split_fields(F.col(line)).alias("__fields")),
                               {f"__{n}": trim_spaces(_field(fields, p)) for n, p in zip(names, positions)})
    reason = (F.when(n_fields < MIN_FIELDS, F.lit(TOO_FEW_FIELDS))
              .when(F.greatest(*[F.col(f"__{n}").isNull() for n in names]), F.lit(BAD_NUMBER)))
    judged = read.select("*", reason.alias("__reason"))
    valid = F.col("__reason").isNull()
    node_code = F.when(n_fields >= 2, F.upper(trim_spaces(_field(fields, 1))))
    return select_once(judged, keep, [
        n_fields.cast("int").alias("n_fields"), valid.alias("valid"), F.col("__reason").alias("reason"),
        node_code.alias("node_code"), trim_spaces(_field(fields, 2)).alias("local_time"),
        *[F.when(valid, F.col(f"__{n}")).alias(n) for n in names]])


def select_features(df: DataFrame, names=FEATURES, out: str = "features") -> DataFrame:
    """Pack reading columns into a ``features array<double>`` (other columns pass through)."""
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.array(*[F.col(n).cast("double") for n in names]).alias(out))
