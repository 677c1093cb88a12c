"""Shared small steps of the text and vector jobs: reading, spreading and storing tables."""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read_table
from ..session import work_path


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The columns of the ``documents`` table that a job reads."""
    return read_table(spark, data_dir, "documents").select(*(columns or ("doc_id", "text")))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back from there.

    Later jobs read the files instead of computing the rows again, and no executor's
    loss takes them away.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(columns: list[str], *names: str) -> list[str]:
    """``names``, each lengthened by underscores until it equals no column, whatever its case."""
    taken = {c.lower() for c in columns}
    return [next(n for n in (name + "_" * i for i in range(len(taken) + 1)) if n.lower() not in taken) for name in names]


def numbered(df: DataFrame, name: str, number: str = "number") -> DataFrame:
    """``df``, written once, with its rows numbered from 0 without gaps.

    Numbers follow the order of partitions and of the rows in them, so rows that a range
    partitioning has sorted are numbered in that order.  Only one count per partition
    passes through the driver.
    """
    placed = stored(df.withColumn(number, F.monotonically_increasing_id()), name)
    part = F.shiftright(number, 33)
    ends, total = [], 0
    for row in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        ends.append((row["part"], total))
        total += row["count"]
    offsets = df.sparkSession.createDataFrame(ends, "__part long, __before long")
    place = F.col(number).bitwiseAND((1 << 33) - 1) + F.col("__before")
    return (placed.join(F.broadcast(offsets), part == F.col("__part"))
            .select(*df.columns, place.alias(number)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by the checksum of its id, kept away from all fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of each label value, never held-out ones.

    Returns ``doc_id, text, label`` (int 0 or 1), the documents whose hashed id is
    smallest.  Rows without a label or with another value take no part.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
             .filter(F.col("label").isin(0, 1) & ~held_out()).dropDuplicates(["doc_id"]))
    order = F.xxhash64("doc_id")
    picked = (known.filter("label = 1").orderBy(order, "doc_id").limit(per_class)
              .unionByName(known.filter("label = 0").orderBy(order, "doc_id").limit(per_class)))
    texts = documents.select("doc_id", "text")
    return texts.join(F.broadcast(picked), "doc_id")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.fill_null("") if column.null_count else column
    if pa.types.is_large_string(column.type):
        width = np.int64
    else:
        width = np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def give_back_memory() -> None:
    """Hand freed memory back to the system.

    Spark keeps Python workers for later tasks; without this, an idle one would hold as much
    as its largest task ever took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # only the GNU C library has it
    if trim is not None:
        trim(0)


def slices(batches, max_bytes: int = 4 << 20):
    """Cut Arrow batches so that each holds about ``max_bytes`` at most, or one row.

    After the last one, the task's freed memory goes back to the system.
    """
    for batch in batches:
        start, size = 0, max(1, batch.nbytes // max(1, batch.num_rows))
        step = max(1, int(max_bytes // size))
        while start < batch.num_rows:
            yield batch.slice(start, step)
            start += step
    give_back_memory()
