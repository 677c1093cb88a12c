"""Node status from log files that land in a folder, over a stop and a restart."""

from __future__ import annotations

from terracluster.jobs.nodes import read_node_status, watch_node_status
from terracluster.operators.distances import Model

# Log lines made up for these tests.
FIRST = ["1\tfld-1 \t2025-05-01 10:00:00\t5\t1\t1\t1\t1", "2\tFLD-1\t2025-05-01 09:00:00\t1\t1\t1\t1\t1",
         "3\tFLD-1\t2025-02-30 09:00:00\t1\t1\t1\t1\t1", "# header", "4\tFLD-2\t2025-05-01 10:00:00\t90\t1\t1\tNaN\t1"]
SECOND = ["5\tFLD-1\t2025-05-01 10:00:00\t4\t9\t1\t1\t1", "6\tFLD-2\t2025-04-01 10:00:00\t90\t1\t1\t1\t1", ""]
MODEL = Model.of([[0.0] * 5, [100.0, 0.0, 0.0, 0.0, 0.0]])


def run(spark, folder, state):
    for query in watch_node_status(spark, str(folder), str(state), {"availableNow": True}):
        query.awaitTermination()
    return {tuple(r) for r in read_node_status(spark, str(state), MODEL).collect()}


def test_status_goes_on_after_a_stop(spark, tmp_path):
    folder, state = tmp_path / "landing", tmp_path / "state"
    folder.mkdir()
    (folder / "a.txt").write_text("\n".join(FIRST) + "\n")
    assert run(spark, folder, state) == {("FLD-1", 2, "2025-05-01 10:00:00", 5.0, 1.0, 1.0, 1.0, 1.0, 0)}
    (folder / "b.txt").write_text("\n".join(SECOND) + "\n")
    want = {("FLD-1", 3, "2025-05-01 10:00:00", 4.0, 9.0, 1.0, 1.0, 1.0, 0),
            ("FLD-2", 1, "2025-04-01 10:00:00", 90.0, 1.0, 1.0, 1.0, 1.0, 1)}
    assert run(spark, folder, state) == want
    assert run(spark, folder, state) == want
    aside = sorted((r["line"], r["reason"]) for r in spark.read.parquet(f"{state}/quarantine").collect())
    assert aside == sorted([(FIRST[2], "bad_time"), (FIRST[3], "too_few_fields"), (FIRST[4], "bad_number"), ("", "too_few_fields")])
