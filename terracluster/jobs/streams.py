"""Streaming jobs: parse the stream lines, train the streaming model, score a stream.

Each line table is read with ``readStream`` from its own folder, which the file source
watches for new files, so the same code runs on a live landing folder with
``processingTime`` triggers and on the stored tables with ``availableNow``.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import select_once
from ..operators.distances import Model
from ..session import work_path
from ..sources.stream_lines import hour_index, labeled_point, training_vector
from ..streaming.hourly import Hour, hour_table, latest_model, model_table, read_scores, run_stream
from ..streaming.kmeans import random_start, score_as_of
from .common import DIM, read_table, stored_model

FINAL_SCHEMA = "cluster int, center array<double>, weight double"


def parse_training_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training line with ``valid`` and its five values (null when unreadable)."""
    v = training_vector("line", DIM)
    return read_table(spark, data_dir, "train_lines").select("tl_id", v.isNotNull().alias("valid"), v.alias("features"))


def parse_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scoring line with ``valid``, its label and five values (both null when unreadable)."""
    p = labeled_point("line", DIM)
    return read_table(spark, data_dir, "score_lines").select(
        "sl_id", p.isNotNull().alias("valid"), p["label"].alias("label"), p["features"].alias("features"))


def line_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A streaming frame over all files of the table, be it a folder or a single file.

    A plain path must be a folder for the file source; a pattern may match either.
    """
    schema = read_table(spark, data_dir, table).schema
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


def training_rows(lines: DataFrame) -> DataFrame:
    """The lines (``line, file_mtime``) as training rows of the stream; unreadable lines stay
    with null features, for their hour is a training batch all the same."""
    return lines.select(F.lit("train").alias("role"), F.lit(None).cast("long").alias("id"), F.lit(None).cast("double").alias("label"),
                        hour_index(F.col("file_mtime")).alias("hour"), training_vector("line", DIM).alias("features"))


def scoring_rows(lines: DataFrame, id_column: str | None = "sl_id") -> DataFrame:
    """The readable lines (``line, file_mtime`` and an id) as scoring rows of the stream."""
    own = F.col(id_column) if id_column else F.lit(None).cast("long")
    dated = lines.select(own.alias("id"), hour_index(F.col("file_mtime")).alias("hour"), "line")
    return (select_once(dated, ("id", "hour"), [labeled_point("line", DIM).alias("p")])
            .filter(F.col("p").isNotNull())
            .select(F.lit("score").alias("role"), "id", F.col("p.label").alias("label"), "hour", F.col("p.features").alias("features")))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of the text lines that land below ``folder``, dated by their files' modification."""
    return (spark.readStream.option("recursiveFileLookup", "true").text(folder)
            .select(F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("file_mtime")))


def run_training(spark: SparkSession, data_dir: str, start: Model, decay: float, name: str,
                 state: str | None = None, stop_after: int | None = None) -> str:
    """Train over the stored training lines as a stream (availableNow); returns the state path."""
    state = state or work_path(spark, "streams", name)
    run_stream(training_rows(line_stream(spark, data_dir, "train_lines")), start, decay, state, {"availableNow": True},
               stop_after=stop_after).awaitTermination()
    return state


def final_model_frame(spark: SparkSession, state: str, start: Model) -> DataFrame:
    model = latest_model(spark, state, start)
    rows = [(int(i), [float(x) for x in c], float(w)) for i, c, w in zip(model.ids, model.centers, model.weights)]
    return spark.createDataFrame(rows, FINAL_SCHEMA)


def fresh_start(spark: SparkSession, data_dir: str) -> Model:
    m = stored_model(spark, data_dir, "stream_k3_fresh")
    return m.with_centers(m.centers, [0.0] * m.k)


def train_stream_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final streaming model after every hourly training batch (fresh start, decay 1)."""
    start = fresh_start(spark, data_dir)
    return final_model_frame(spark, run_training(spark, data_dir, start, 1.0, "train_stream_model"), start)


def stream_model_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model after every training batch: one row per batch and cluster."""
    state = run_training(spark, data_dir, fresh_start(spark, data_dir), 1.0, "stream_model_snapshots")
    return model_table(spark, state).select("batch_id", "cluster", "center", "weight")


def stream_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training vectors each batch gives each cluster (under the model before the batch)."""
    state = run_training(spark, data_dir, fresh_start(spark, data_dir), 1.0, "stream_batch_sizes")
    return model_table(spark, state).select("batch_id", "cluster", "m")


def train_stream_decay_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming training with decay 0.5 from the warm four-center model."""
    start = stored_model(spark, data_dir, "stream_k4_warm")
    return final_model_frame(spark, run_training(spark, data_dir, start, 0.5, "train_stream_decay_half"), start)


def train_stream_random_start(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Streaming training from k = 3 standard normal centers of weight 0."""
    start = random_start(3, DIM, seed)
    return final_model_frame(spark, run_training(spark, data_dir, start, 1.0, "train_stream_random_start"), start)


def resume_stream_after_stop(spark: SparkSession, data_dir: str, stop_after: int = 2) -> DataFrame:
    """Stop training after ``stop_after`` model updates, restart from the checkpoint, finish."""
    start = fresh_start(spark, data_dir)
    state = work_path(spark, "streams", "resume_stream_after_stop")
    try:
        run_training(spark, data_dir, start, 1.0, "resume", state=state, stop_after=stop_after)
    except StreamingQueryException as exc:
        if "stopped after" not in str(exc):
            raise
    run_training(spark, data_dir, start, 1.0, "resume", state=state)
    return final_model_frame(spark, state, start)


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid scoring line labelled by the model current at its file's hour.

    The model versions come from training the stream; scoring is one batch job with
    an as-of lookup of the version per scoring hour.
    """
    start = fresh_start(spark, data_dir)
    state = run_training(spark, data_dir, start, 1.0, "score_stream")
    hours = [Hour.of(r) for r in hour_table(spark, state).orderBy("hour").collect()]  # k centers per training hour
    lines = read_table(spark, data_dir, "score_lines")
    scored = score_as_of(scoring_rows(lines), [None, *(h.hour for h in hours)], [start, *(h.model for h in hours)],
                         point_hours=lines.select(hour_index(F.col("file_mtime")).alias("hour")))
    return scored.select(F.col("id").alias("sl_id"), "label", "cluster")


def stream_train_and_score(spark: SparkSession, data_dir: str, preview: int = 10) -> DataFrame:
    """Both tables as one streaming query: train before scoring in every trigger."""
    state = work_path(spark, "streams", "stream_train_and_score")
    lines = training_rows(line_stream(spark, data_dir, "train_lines")).unionByName(
        scoring_rows(line_stream(spark, data_dir, "score_lines")))
    run_stream(lines, fresh_start(spark, data_dir), 1.0, state, {"availableNow": True}, scores=f"{state}/scores",
               preview=preview).awaitTermination()
    return read_scores(spark, f"{state}/scores").select(F.col("id").alias("sl_id"), "label", "cluster")


def watch_fit(spark: SparkSession, train_folder: str, score_folder: str, start: Model, state: str,
              trigger: dict | None = None, decay: float = 1.0):
    """Start the query that trains on one landing folder of text files and measures the model on
    another.  ``fit_by_hour`` reports from the same ``state``, while it runs or later."""
    lines = training_rows(landing_lines(spark, train_folder)).unionByName(
        scoring_rows(landing_lines(spark, score_folder), id_column=None))
    return run_stream(lines, start, decay, state, trigger)


def fit_by_hour(spark: SparkSession, state: str) -> DataFrame:
    """How well new points fit the running model: ``hour, n, mean_sqdist, n_trained``.

    One row per UTC hour with readable scoring lines: their number, their mean squared distance
    to the nearest center, and the training vectors the model had learned from by then.
    """
    return hour_table(spark, state).filter("n > 0").select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "n", (F.col("sqdist") / F.col("n")).alias("mean_sqdist"), "n_trained")


def stream_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring labels against assigned clusters."""
    return score_stream(spark, data_dir).groupBy("label", "cluster").agg(F.count(F.lit(1)).alias("n"))
