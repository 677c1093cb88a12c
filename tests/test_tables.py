"""Result tables after repeated and broken loads, and jobs on tables that grow."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terracluster.jobs.vectors import wssse_cost, parse_vector_lines
from terracluster.session import work_path
from terracluster.jobs import loads
from terracluster.sinks.tables import Load, PathTable, TableFolder, replace_clusters
from terracluster.sources.cluster_files import member_lines, read_cluster_text


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "x double, type int")


def content(spark, table):
    return sorted(tuple(r) for r in table.read(spark).fillna(-1).collect())


def test_replacing_keeps_other_types_and_can_be_repeated(spark):
    table = PathTable(work_path(spark, "tables"))
    table.overwrite(rows(spark, (1.0, 0), (2.0, 1), (3.0, 9), (4.0, None)))
    for _ in range(2):
        replace_clusters(rows(spark, (5.0, 0), (5.0, 0), (6.0, 7)), table, ["x"], (0, 1))
        assert content(spark, table) == [(3.0, 9), (4.0, -1), (5.0, 0), (5.0, 0)]


def test_a_broken_load_leaves_the_table_as_it_was(spark):
    table = PathTable(work_path(spark, "tables"))
    table.overwrite(rows(spark, (1.0, 0), (3.0, 9)))
    broken = rows(spark, (5.0, 0), (6.0, 0)).withColumn("x", F.when(F.col("x") > 5, F.raise_error(F.lit("stop"))).otherwise(F.col("x")))
    with pytest.raises(Exception, match="stop"):
        replace_clusters(broken, table, ["x"], (0,))
    assert content(spark, table) == [(1.0, 0), (3.0, 9)]
    replace_clusters(rows(spark, (5.0, 0)), table, ["x"], (0,))
    assert content(spark, table) == [(3.0, 9), (5.0, 0)]


def test_replacing_leaves_the_files_of_other_types_alone(spark):
    table = PathTable(work_path(spark, "tables"))
    table.overwrite(rows(spark, (1.0, 0), (2.0, 1), (3.0, 9), (4.0, None)))
    files = set(table.read(spark).filter("type = 9 or type is null").inputFiles())
    before = set(table.read(spark).inputFiles())
    replace_clusters(rows(spark, (5.0, 0)), table, ["x"], (0, 1))
    after = set(table.read(spark).inputFiles())
    assert len(before & after) == 2 and len(after) == 3 and files >= before & after


def test_a_release_changes_all_tables_or_none(spark):
    tables = TableFolder(work_path(spark, "tables"))
    tables.release(spark, {n: Load(rows(spark, (1.0, 0), (3.0, 9))) for n in "abc"})
    held = lambda: [sorted(tuple(r) for r in tables.read(spark, n).collect()) for n in "abc"]
    before = held()
    broken = rows(spark, (5.0, 0)).withColumn("x", F.raise_error(F.lit("stop")).cast("double"))
    with pytest.raises(Exception, match="stop"):
        tables.release(spark, {"a": Load(rows(spark, (7.0, 0))), "b": Load(rows(spark), (0,)), "c": Load(broken, (0,))})
    assert held() == before
    # The table keeps its own column types, and an emptied one can still be read.
    tables.release(spark, {"a": Load(rows(spark, (7.0, 0)).selectExpr("type", "cast(x as string) x")), "b": Load(rows(spark), (0, 9))})
    assert held() == [[(7.0, 0)], [], before[2]]
    assert tables.read(spark, "a").dtypes == [("x", "double"), ("type", "int")]


def test_earlier_runs_are_followed_by_their_nearest_centers(spark, tmp_path):
    """Made-up runs in both layouts: banners of any script, an empty run in the middle, bad lines."""
    files = {"run-1/dateset-0.txt": "第一组\n[0,0,0,0,0]\n[0, 0,0,0,2] \n第一组\n[1,2]\n", "run-1/dateset-1.txt": "[9,9,9,9,9]\n[5,5,5,5,5]\n",
             "run-2/dateset-0.txt": "Gruppe – leer\n", "run-2/dateset-1.txt": "= none\n[NaN,1,1,1,1]\n",
             "run-3/cluster=4/part-00000.txt": "[5,5,5,5,6]\n", "run-3/cluster=5/part-00000.txt": "[0,0,0,0,1]\n[0,0,0,0,1]\n"}
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in loads.run_history(spark, str(tmp_path)).collect()}
    assert found == {
        ("run-1", 0): (2, [0, 0, 0, 0, 1], 2.0, None, None), ("run-1", 1): (1, [5] * 5, 0.0, None, None),
        ("run-2", 0): (0, None, 0.0, "run-1", None), ("run-2", 1): (0, None, 0.0, "run-1", None),
        ("run-3", 4): (1, [5, 5, 5, 5, 6], 0.0, "run-1", 1), ("run-3", 5): (2, [0, 0, 0, 0, 1], 0.0, "run-1", 0)}
    bad = member_lines(read_cluster_text(spark, str(tmp_path))).filter("features is null")
    assert sorted(r["line"] for r in bad.collect()) == ["[1,2]", "[NaN,1,1,1,1]", "第一组"]


def test_added_rows_count_at_the_next_call(spark, small_dir):
    folder = work_path(spark, "growing")
    for name in ("vector_lines", "centers"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    cost = wssse_cost(spark, folder).first()
    spark.read.parquet(f"{small_dir}/vector_lines.parquet").write.mode("append").parquet(f"{folder}/vector_lines.parquet")
    again = wssse_cost(spark, folder).first()
    assert again["wssse"] == pytest.approx(2 * cost["wssse"])


def test_filters_do_not_parse_again(spark, small_dir):
    plan = parse_vector_lines(spark, small_dir).filter("valid")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
