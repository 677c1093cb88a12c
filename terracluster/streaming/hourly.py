"""A streaming k-means model, hour by hour, whatever files arrive when.

The model learns from the hours of the files' modification times: all training lines of an
hour are one batch, in time order, and scoring lines of an hour meet the model that has
learned from it.  ``apply_lines`` takes one micro-batch of a stream:

1. Its lines join the stored points, under their day and the micro-batch's number (epoch).
2. From the earliest hour that got lines, training runs again over the stored points, starting
   from the model before it.  Mostly that is the newest hour alone.  A late file takes longer,
   but the outcome is that of files that arrived in order.  One job learns many small hours
   (``kmeans.learn``), and what it has learned is saved before the next one.
3. The points to score in these hours are scored anew, and each hour's counts and costs are set.

A micro-batch writes its points and scores to folders of its own, and of an hour only the newest
scores count, so a micro-batch that runs again after a stop changes nothing.  The hours at hand, a bounded number, are written whole for
each epoch; the file of the epoch before stays until the next one.  Older hours move to the
history now and then, which only reports and files older than that read.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.distances import Model
from .kmeans import learn, score_as_of

HOURS_AT_HAND = 24 * 14
HOUR_SCHEMA = ("epoch long, hour long, batch_id long, learned boolean, ids array<int>, centers array<array<double>>, "
               "weights array<double>, sizes array<long>, n_trained long, n long, sqdist double")
SCORE_SCHEMA = "id long, label double, cluster int, sqdist double, hour long"


class StreamStopped(RuntimeError):
    """Raised inside a micro-batch to stop a query before the batch commits."""


@dataclass(frozen=True)
class Hour:
    """The model after an hour's training lines, and how it fits the hour's scored points."""
    hour: int | None
    batch_id: int                # number of the last training batch so far, from 0
    learned: bool                # whether the hour has training lines, readable or not
    model: Model
    sizes: tuple[int, ...] = ()  # training vectors that each cluster got in this hour
    n_trained: int = 0           # training vectors of all hours so far
    n: int | None = None         # scored points; None if the hour has no scoring lines
    sqdist: float | None = None  # their summed squared distance to the nearest center

    def row(self, epoch: int) -> dict:
        m = self.model
        return {"epoch": epoch, "hour": self.hour, "batch_id": self.batch_id, "learned": self.learned, "ids": m.ids, "centers": m.centers,
                "weights": m.weights, "sizes": self.sizes, "n_trained": self.n_trained, "n": self.n, "sqdist": self.sqdist}

    @staticmethod
    def of(r) -> "Hour":
        return Hour(r["hour"], r["batch_id"], r["learned"], Model.of(r["centers"], r["ids"], r["weights"]),
                    tuple(r["sizes"]), r["n_trained"], r["n"], r["sqdist"])


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


def _read(spark: SparkSession, path: str, schema: str = HOUR_SCHEMA) -> DataFrame:
    """The table at ``path``, empty (at no cost) if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return _empty(spark, schema)


def read_scores(spark: SparkSession, scores: str) -> DataFrame:
    """The scored points of all hours: ``id, label, cluster, sqdist, hour``."""
    saved = _read(spark, scores, f"{SCORE_SCHEMA}, epoch long")
    newest = saved.groupBy("hour").agg(F.max("epoch").alias("epoch"))
    return saved.join(F.broadcast(newest), ["hour", "epoch"]).select("id", "label", "cluster", "sqdist", "hour")


def _write(spark: SparkSession, hours: list[Hour], epoch: int, path: str, mode: str = "overwrite") -> None:
    """Save ``hours``; as an Arrow table they reach Spark without a Python worker."""
    rows = [h.row(epoch) for h in hours]
    saved = spark.createDataFrame(pa.Table.from_pylist(rows), StructType.fromDDL(HOUR_SCHEMA)) if rows else _empty(spark, HOUR_SCHEMA)
    saved.coalesce(1).write.mode(mode).parquet(path)


def _at_hand(spark: SparkSession, state: str, epoch: int) -> list[Hour]:
    """The hours that ``epoch`` has saved, in time order."""
    rows = _read(spark, f"{state}/hours/slot={epoch % 2}").filter(F.col("epoch") == epoch).collect()
    return sorted(map(Hour.of, rows), key=lambda h: h.hour)


def hour_table(spark: SparkSession, state: str, before: int | None = None) -> DataFrame:
    """Every hour of the stream as last saved, one row each (see HOUR_SCHEMA).

    With ``before``, as it was before that epoch.
    """
    saved = _read(spark, f"{state}/hours/slot=*").unionByName(_read(spark, f"{state}/history/epoch=*"))
    if before is not None:
        saved = saved.filter(F.col("epoch") < before)
    columns = [c for c in saved.columns if c != "hour"]
    return saved.groupBy("hour").agg(F.max_by(F.struct(*columns), "epoch").alias("last")).select("hour", "last.*")


def model_table(spark: SparkSession, state: str) -> DataFrame:
    """The model after every training batch: ``batch_id, hour, cluster, center, weight, m``."""
    clusters = F.arrays_zip(F.col("ids").alias("cluster"), F.col("centers").alias("center"), F.col("weights").alias("weight"),
                            F.col("sizes").alias("m"))
    return hour_table(spark, state).filter("learned").select("batch_id", "hour", F.inline(clusters))


def latest_model(spark: SparkSession, state: str, start: Model) -> Model:
    """The model after the last hour saved, ``start`` before the first."""
    last = hour_table(spark, state).orderBy(F.desc("hour")).first()
    return Hour.of(last).model if last else start


def _points(batch: DataFrame, state: str, role: str, all_new: bool, hours: list[int]) -> DataFrame:
    """The points from the first to the last of ``hours``: those of ``batch`` if it brought ``all_new``
    hours, else the stored ones.  These lie in folders by day; files that hold none of them are skipped."""
    if all_new:
        points = batch.filter(F.col("role") == role).drop("role")
    else:
        folder = f"{state}/points"
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)
        days = sorted({h // 24 for h in hours})
        points = (batch.sparkSession.read.schema(schema).option("basePath", folder)
                  .parquet(*[f"{folder}/role={role}/day={d}" for d in days]).drop("role", "day", "epoch"))
    return points.filter(F.col("hour").between(min(hours), max(hours)))


def apply_lines(batch: DataFrame, epoch: int, start: Model, decay: float, state: str, scores: str | None = None,
                stop_after: int | None = None, digits: int | None = 4) -> None:
    """Take in one micro-batch: ``role`` (train or score), ``hour``, ``features`` and more columns.

    Training lines may have null features: an unreadable line makes its hour a batch all the
    same.  It is read several times, so keep it cached.  With ``scores``, scored points go there,
    one folder per micro-batch, to be read by ``read_scores``.  ``stop_after`` stops
    after that many trained hours, as a lost driver would; they are saved, and the next run of
    the same epoch goes on after them.
    """
    spark = batch.sparkSession
    known = _at_hand(spark, state, epoch - 1) if epoch else []
    if epoch and not known and not hour_table(spark, state).isEmpty():
        raise RuntimeError(f"{state} has no state of epoch {epoch - 1}: it belongs to another checkpoint")
    got: dict[str, set] = {"train": set(), "score": set()}
    for r in batch.select("role", "hour").distinct().collect():
        got[r["role"]].add(r["hour"])
    touched = got["train"] | got["score"]
    if not touched:
        return _write(spark, known, epoch, f"{state}/hours/slot={epoch % 2}")
    keys = ["role", "day", "epoch"]
    (batch.withColumn("epoch", F.lit(epoch)).withColumn("day", F.floor(F.col("hour") / 24)).hint("rebalance", *keys)
     .write.partitionBy(*keys).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(f"{state}/points"))
    first = min(touched)
    if known and known[0].hour >= first:  # older than what is at hand
        known = sorted(map(Hour.of, hour_table(spark, state, before=epoch).collect()), key=lambda h: h.hour)
    later = [h for h in known if h.hour >= first]
    to_learn = got["train"] | {h.hour for h in later if h.learned}
    to_score = got["score"] | {h.hour for h in later if h.n is not None}
    hours = [h for h in known if h.hour < first]
    done = {h.hour: h for h in _at_hand(spark, state, epoch) if h.hour >= first}
    todo = sorted(to_learn - set(done))[:stop_after]
    points = _points(batch, state, "train", not later, todo).select("hour", "features") if todo else None
    if todo and later:
        points.persist(StorageLevel.MEMORY_AND_DISK)
    learning, settled, learned_now, saved = None, {}, 0, 0
    for hour in sorted(to_learn | to_score):
        last = hours[-1] if hours else Hour(None, -1, False, start)
        if hour in done:
            hours.append(done[hour])
        elif hour not in to_learn:
            hours.append(replace(last, hour=hour, learned=False, sizes=(0,) * start.k, n=None, sqdist=None))
        else:
            if hour not in settled:
                if learned_now:
                    _write(spark, hours[saved:], epoch, f"{state}/hours/slot={epoch % 2}", "append")
                    saved = len(hours)
                learning = learning or learn(points, todo, last.model, decay, digits)
                settled = next(learning)
            model, sizes = settled[hour]
            hours.append(Hour(hour, last.batch_id + 1, True, model, sizes, last.n_trained + sum(sizes)))
            learned_now += 1
            if learned_now == stop_after:
                _write(spark, hours[saved:], epoch, f"{state}/hours/slot={epoch % 2}", "append")
                raise StreamStopped(f"stopped after {learned_now} batches")
    if todo and later:
        points.unpersist()
    if to_score:
        scored = score_as_of(_points(batch, state, "score", not later, sorted(to_score)),
                             [None, *(h.hour for h in hours)], [start, *(h.model for h in hours)])
        if scores:
            scored.drop("features").write.mode("overwrite").parquet(f"{scores}/epoch={epoch}")
            scored = _read(spark, f"{scores}/epoch={epoch}", SCORE_SCHEMA)
        fits = {r["hour"]: r for r in scored.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.sum("sqdist").alias("sqdist")).collect()}
        hours = [replace(h, n=fits[h.hour]["n"], sqdist=fits[h.hour]["sqdist"]) if h.hour in fits else h for h in hours]
    if len(hours) > 2 * HOURS_AT_HAND:
        _write(spark, hours[:-HOURS_AT_HAND], epoch, f"{state}/history/epoch={epoch}")
        hours = hours[-HOURS_AT_HAND:]
    _write(spark, hours, epoch, f"{state}/hours/slot={epoch % 2}")


def run_stream(lines: DataFrame, start: Model, decay: float, state: str, trigger: dict | None = None,
               scores: str | None = None, preview: int = 0, stop_after: int | None = None, digits: int | None = 4):
    """Start one query over a streaming frame of training and scoring lines (see ``apply_lines``).

    Training comes before scoring in every trigger.  ``trigger`` is passed on to Spark (default:
    once an hour).  With the same ``state`` a query goes on where an earlier one stopped.
    ``preview`` scored rows are printed per trigger.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            apply_lines(batch, epoch, start, decay, state, scores, stop_after, digits)
            newest = batch.filter("role = 'score'").agg(F.max("hour")).first()[0] if scores and preview else None
            if newest is not None:
                _read(batch.sparkSession, f"{scores}/epoch={epoch}", SCORE_SCHEMA).filter(F.col("hour") == newest).show(preview)
        finally:
            batch.unpersist()

    return (lines.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 hour"})).start())
