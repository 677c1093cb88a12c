"""Which run of cluster files counts as the newest."""

from __future__ import annotations

from terracluster.jobs.loads import newest_run_members


def test_a_newest_run_of_banners_has_no_members(spark):
    rows = [(1, "run-1/dateset-0.txt", 0, "=== banner"), (2, "run-1/dateset-0.txt", 1, "[1,2,3,4,5]")]
    lines = "cf_line_id long, file_name string, line_no int, line string"
    assert newest_run_members(spark.createDataFrame(rows, lines)).count() == 1
    rows.append((3, "run-2/dateset-0.txt", 0, "=== banner"))
    assert newest_run_members(spark.createDataFrame(rows, lines)).count() == 0
