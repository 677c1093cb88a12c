"""Many small k-means fits side by side: one model per group (for example per node).

The models live in a Spark table with one row per group (its k and its centers as
columns), not on the driver, so the number of groups is not bounded by driver
memory.  Every iteration joins the rows of groups still moving with that table
(broadcast when its size is checked small, a shuffle join with spread groups otherwise), assigns each
row to the nearest of its group's centers, and aggregates per (group, cluster) with
a map-side step, so a group holding a third of all rows costs no more shuffle than
a small one.  The updated table is written to the shared work folder each
iteration, which keeps lineage short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.vectors import vector_key
from ..operators.aggregates import whole_units
from ..session import work_path
from .lloyd import DEFAULT_MAX_ITER, DEFAULT_TOL, PointSet, _coords

BROADCAST_ROWS = 200_000
SPREAD = 16


def _c(j: int, i: int) -> str:
    return f"_c{j}_{i}"


def _with_models(points: DataFrame, models: DataFrame, group: str, n_groups: int) -> DataFrame:
    """Every point with its group's row of ``models``.

    Where the models are too many to broadcast, each is copied ``SPREAD`` times, and points
    look for the copy numbered by the partition they lie in: a busy group is joined by that
    many tasks.  The number follows from where the cached points lie, so a task that runs
    again finds the same copy.
    """
    if n_groups <= BROADCAST_ROWS:
        return points.join(F.broadcast(models), group)
    copies = models.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return points.withColumn("_copy", F.spark_partition_id() % SPREAD).join(copies, [group, "_copy"]).drop("_copy")


def grouped_seeds(points: PointSet, group: str, k: int, digits: int = 4) -> DataFrame:
    """Per group: its k (fewer when it has fewer distinct vectors) and the centers of
    its k distinct vectors with the smallest MD5 key.

    Two passes for any k, both hash aggregates with a map-side step.  The first takes the
    least key of each of ``8 k`` slots that keys are dealt to; the k-th of these is a bound
    that at least k distinct vectors keep.  The second takes the few vectors within it.
    Here a key is the number in its first 15 hex digits; whole keys settle the order.
    """
    spark, dim = points.frame.sparkSession, points.dim
    number = F.conv(F.substring("_key", 1, 15), 16, 10).cast("long")
    keyed = (points.frame.select(group, "features", vector_key(F.col("features"), digits).alias("_key"))
             .withColumn("_number", number))
    least = keyed.groupBy(group, (F.col("_number") % (8 * k)).alias("_slot")).agg(F.min("_number").alias("_number"))
    bounds = least.groupBy(group).agg(F.get(F.sort_array(F.collect_list("_number")), F.lit(k - 1)).alias("_bound"))
    bounds = _written(spark, bounds, "bounds")
    near = (_with_models(keyed, bounds, group, bounds.count()).filter("_bound is null or _number <= _bound")
            .select(group, "_key", "features").distinct())
    once = near.withColumn("_turn", F.row_number().over(Window.partitionBy(group, "_key").orderBy("features"))).filter("_turn = 1")
    placed = once.withColumn("_j", F.row_number().over(Window.partitionBy(group).orderBy("_key")) - 1).filter(F.col("_j") < k)
    seeds = placed.groupBy(group).agg(
        F.count(F.lit(1)).cast("int").alias("_k"),
        *[F.max(F.when(F.col("_j") == j, F.col("features")[i])).alias(_c(j, i)) for j in range(k) for i in range(dim)])
    return _written(spark, seeds, "seeds")


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_path(spark, "grouped", name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _assign_expr(k: int, dim: int, coords: list[str]):
    dists = []
    for j in range(k):
        terms = " + ".join(f"({x} - {_c(j, i)}) * ({x} - {_c(j, i)})" for i, x in enumerate(coords))
        dists.append(f"CASE WHEN _k > {j} THEN {terms} END")
    best = "least(" + ", ".join(dists) + ")" if k > 1 else dists[0]
    cluster = "CASE " + " ".join(f"WHEN {d} = {best} THEN {j}" for j, d in enumerate(dists)) + " END"
    return F.expr(cluster), F.expr(best)


def grouped_lloyd(points: PointSet, group: str, seeds: DataFrame, k: int,
                  max_iter: int = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL) -> DataFrame:
    """Lloyd's iterations per group; each group stops on its own once no center of it
    moved more than ``tol``.  Returns the model table: group, _k, centers columns."""
    spark: SparkSession = points.frame.sparkSession
    dim, coords = points.dim, _coords(points.frame)
    exact = points.digits
    state = seeds.withColumn("_done", F.lit(False))
    n_groups = state.count()
    for _ in range(max_iter):
        active = state.filter(~F.col("_done")).drop("_done")
        joined = _with_models(points.frame, active, group, n_groups)
        cluster, _ = _assign_expr(k, dim, coords)
        sums = [F.sum(F.col(x) if exact is None else whole_units(F.col(x), exact)).alias(f"_s{i}")
                for i, x in enumerate(coords)]
        agg = (joined.select(group, cluster.alias("_cl"), *coords)
               .groupBy(group, "_cl").agg(F.count(F.lit(1)).alias("_n"), *sums))
        wide = agg.groupBy(group).pivot("_cl", list(range(k))).agg(
            F.first("_n").alias("n"), *[F.first(f"_s{i}").alias(f"s{i}") for i in range(dim)])
        upd = state.join(wide, group, "left")
        new_cols, shifts = [], []
        for j in range(k):
            n = F.col(f"{j}_n")
            moved = []
            for i in range(dim):
                old = F.col(_c(j, i))
                s = F.col(f"{j}_s{i}")
                mean = s / n if exact is None else s / n / F.lit(10.0 ** exact)
                new = F.when(n > 0, mean).otherwise(old)
                new_cols.append(new.alias(_c(j, i)))
                moved.append((new - old) * (new - old))
            total = moved[0]
            for t in moved[1:]:
                total = total + t
            shifts.append(F.coalesce(F.sqrt(total), F.lit(0.0)))
        shift = F.greatest(*shifts) if len(shifts) > 1 else shifts[0]
        nxt = upd.select(group, "_k", *[F.when(F.col("_done"), F.col(_c(j, i))).otherwise(
            _new_for(new_cols, j, i, dim)).alias(_c(j, i)) for j in range(k) for i in range(dim)],
                         (F.col("_done") | (shift <= F.lit(tol))).alias("_done"))
        state = _written(spark, nxt, "state")
        if state.filter(~F.col("_done")).limit(1).count() == 0:
            break
    return state.drop("_done")


def _new_for(new_cols, j, i, dim):
    return new_cols[j * dim + i]


def grouped_counts(points: PointSet, group: str, model: DataFrame, k: int) -> DataFrame:
    """``group, cluster, center, n``: members of every center of every group (zero included)."""
    dim, coords = points.dim, _coords(points.frame)
    n_groups = model.count()
    cluster, _ = _assign_expr(k, dim, coords)
    counts = (_with_models(points.frame, model, group, n_groups)
              .select(group, cluster.alias("cluster")).groupBy(group, "cluster").agg(F.count(F.lit(1)).alias("n")))
    centers = model.select(group, F.explode(F.array(*[
        F.struct(F.lit(j).alias("cluster"), F.array(*[F.col(_c(j, i)) for i in range(dim)]).alias("center"),
                 (F.col("_k") > j).alias("_has")) for j in range(k)])).alias("_e")).select(group, "_e.*")
    return (centers.filter("_has").drop("_has").join(counts, [group, "cluster"], "left")
            .select(group, F.col("cluster").cast("int"), "center", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
