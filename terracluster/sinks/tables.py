"""Result tables: reload a table, replace the rows of some cluster ids, or change several
tables in one release.

A target is a folder or a JDBC table.  In a folder, rows lie apart by cluster id, so a
replacement writes the new members and leaves the files of all other ids as they are; a
replaced id without members simply loses its rows.  Loading the same members twice leaves the
same content.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from typing import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

PART = "stored_part"
POINTER = "table string, definition string, part string, folder string"


@dataclass(frozen=True)
class Load:
    """New rows of a table.  With ``parts``, they replace only the rows whose part column has one
    of these values; without, the whole table.  ``added`` rows replace nothing."""
    rows: DataFrame
    parts: tuple | None = None
    added: bool = False


@dataclass(frozen=True)
class TableFolder:
    """Named tables in one folder that change together.

    A small pointer says where the rows of each table and part lie.  A release writes the rows it
    brings to new folders, then the next pointer.  Spark marks that with a ``_SUCCESS`` file once
    it is whole, and only marked pointers are read: until then, and after a release that breaks
    off, all tables are as they were.  What earlier pointers name stays until its owner removes
    it.  One release at a time may write.

    Tables with a column ``part_by`` keep the rows of each of its values apart.
    """
    path: str
    part_by: str = "type"

    def releases(self, spark: SparkSession) -> list[int]:
        """The numbers of all complete releases, ascending."""
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/release-*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(int(f.getPath().getParent().getName().removeprefix("release-")) for f in found)

    def _pointer(self, spark: SparkSession) -> list:
        done = self.releases(spark)
        return spark.read.schema(POINTER).parquet(f"{self.path}/release-{done[-1]}").collect() if done else []

    def read(self, spark: SparkSession, table: str, parts: Sequence | None = None) -> DataFrame:
        """The table's rows, or only those of some ``parts``; the files of others are not opened."""
        rows = [r for r in self._pointer(spark) if r["table"] == table]
        if not rows:
            raise ValueError(f"no table {table!r} in {self.path}")
        wanted = None if parts is None else {str(p) for p in parts}
        folders = [f"{self.path}/{r['folder']}" for r in rows if r["folder"] and (wanted is None or r["part"] in wanted)]
        if not folders:
            return spark.createDataFrame([], rows[0]["definition"])
        return spark.read.schema(rows[0]["definition"]).parquet(*folders)

    def release(self, spark: SparkSession, loads: Mapping[str, Load]) -> None:
        """Bring all ``loads`` into effect at once.  A table keeps the definition it first got."""
        pointer = [tuple(r) for r in self._pointer(spark)]
        for table, load in loads.items():
            definition = next((d for t, d, *_ in pointer if t == table), None)
            rows = load.rows
            if definition is None:
                definition = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
            else:
                wanted = spark.createDataFrame([], definition).schema
                rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in wanted])
            part = F.col(self.part_by).cast("string") if self.part_by in rows.columns else F.lit("all")
            replaced = None if load.parts is None else {str(p) for p in load.parts}
            if replaced is not None:
                rows = rows.filter(part.isin(*replaced))
            folder = f"{table}/{uuid.uuid4().hex}"
            rows.withColumn(PART, part).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
            kept = [r for r in pointer if r[0] == table and r[3] and (load.added or replaced is not None and r[2] not in replaced)]
            fresh = [(table, definition, name.split("=", 1)[1], f"{folder}/{name}") for name in self._parts(spark, folder)]
            pointer = [r for r in pointer if r[0] != table] + (kept + fresh or [(table, definition, None, None)])
        following = max(self.releases(spark), default=0) + 1
        # What a broken release left under this number has no mark and is written over.
        (spark.createDataFrame(pointer, POINTER).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path}/release-{following}"))

    def _parts(self, spark: SparkSession, folder: str) -> list[str]:
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}/{PART}=*")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(f.getPath().getName() for f in found)


@dataclass(frozen=True)
class PathTable:
    """One table alone in a folder (see ``TableFolder``)."""
    path: str
    part_by: str = "type"

    @property
    def _folder(self) -> TableFolder:
        return TableFolder(self.path, self.part_by)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._folder.read(spark, "rows")

    def overwrite(self, df: DataFrame) -> None:
        self._folder.release(df.sparkSession, {"rows": Load(df)})

    def replace(self, members: DataFrame, type_col: str, ids: Sequence[int]) -> None:
        if type_col != self.part_by:
            raise ValueError(f"this table keeps its rows apart by {self.part_by!r}, not by {type_col!r}")
        self._folder.release(members.sparkSession, {"rows": Load(members, tuple(ids))})


@dataclass(frozen=True)
class JdbcTable:
    """A database table reached through Spark's JDBC source (driver jar on the classpath).

    The new content is first written to the shared work folder, since it may depend on the
    table.  The table is then truncated, keeping its definition, and filled in batches
    through one connection.  The inserts commit as one transaction, but the truncation comes
    before it: after a broken load, load again from the copy in the work folder.
    """
    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=dict(self.properties))

    def overwrite(self, df: DataFrame) -> None:
        (_staged(df, self.table).coalesce(1).write.mode("overwrite").option("truncate", "true")
         .option("batchsize", self.batch_size).jdbc(self.url, self.table, properties=dict(self.properties)))

    def replace(self, members: DataFrame, type_col: str, ids: Sequence[int]) -> None:
        current = self.read(members.sparkSession).select(*members.columns)
        self.overwrite(current.filter(F.col(type_col).isNull() | ~F.col(type_col).isin(*ids)).unionByName(members))


def _staged(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = work_path(spark, "staging", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reload_table(df: DataFrame, target, columns: Sequence[str]) -> None:
    """Truncate the target and insert every row of ``df`` (its ``columns``, in order)."""
    target.overwrite(df.select(*columns))


def replace_clusters(members: DataFrame, target, columns: Sequence[str], clusters=(0, 1, 2),
                     type_col: str = "type") -> None:
    """Replace the target's rows whose ``type_col`` is one of ``clusters`` by ``members``.

    Rows of other types (and rows without a type) stay as they are; members of
    types outside ``clusters`` are not loaded.
    """
    ids = [int(c) for c in clusters]
    fresh = members.select(*columns, F.col(type_col).cast("int").alias(type_col)).filter(F.col(type_col).isin(ids))
    target.replace(fresh, type_col, ids)


def vector_columns(df: DataFrame, names: Sequence[str], features: str = "features") -> DataFrame:
    """Spread ``features`` into one column per name (other columns pass through)."""
    others = [c for c in df.columns if c != features]
    return df.select(*others, *[F.col(features).getItem(i).alias(n) for i, n in enumerate(names)])
