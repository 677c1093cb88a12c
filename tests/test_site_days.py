"""The daily site table over late lines, resends, a repeated load and a load that breaks off."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from terracluster.jobs import site_days
from terracluster.operators.distances import Model
from terracluster.sinks.tables import TableFolder

MODEL = Model.of([[0.0] * 5, [100.0, 0.0, 0.0, 0.0, 0.0]])
FIRST, SECOND = date(2025, 5, 5), date(2025, 5, 12)


def line(day: str, light: int) -> str:
    """A log line made up for these tests."""
    return f"1\tFLD-1\t{day} 10:00:00\t{light}\t0\t0\t0\t0"


def arrived(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 5, day, hour, tzinfo=timezone.utc)


ROWS = [
    (1, 7, "a", 1, line("2025-05-05", 1), arrived(5, 0)),
    (2, 7, "a", 2, line("2025-05-06", 99), arrived(11, 23)),
    (3, 7, "a", 3, "# header", arrived(6)),
    (4, 8, "a", 4, line("2025-05-06", 1), arrived(6)),           # a node of no site ...
    (5, 7, "a", 4, line("2025-05-06", 1), arrived(12, 0)),       # ... whose line comes again under a known one
    (1, 7, "a", 1, line("2025-05-05", 1), arrived(13)),          # replayed
    (6, 7, "b", 1, line("2025-05-06", 98), arrived(14)),         # late
    (7, 7, "b", 2, line("2025-02-30", 1), arrived(14)),
    (8, 7, "b", 3, line("2025-05-05", 2), None),
]


@pytest.fixture(scope="module")
def tables(spark):
    log = spark.createDataFrame(ROWS, "line_id long, node_id long, file_name string, line_no int, line string, arrived_at timestamp")
    return log, spark.createDataFrame([(7, "north")], "node_id long, site string")


def test_deliveries_add_up(spark, tables, tmp_path, monkeypatch):
    log, sites = tables
    state = str(tmp_path / "state")
    load = lambda monday: site_days.load_delivery(site_days.delivered(log, monday), monday, sites, MODEL, state)
    rows = lambda: {tuple(r) for r in site_days.read_site_days(spark, state).collect()}
    files = lambda: {f.split("stored_part=")[1] for f in site_days.read_site_days(spark, state).inputFiles()}
    day5, day6 = date(2025, 5, 5), date(2025, 5, 6)
    assert site_days.deliveries(log) == [FIRST, SECOND, None]

    assert load(FIRST) == [day5, day6]
    before = {("north", day5, 0, 1, FIRST), ("north", day6, 1, 1, FIRST)}
    assert rows() == before
    untouched = {f for f in files() if f.startswith("2025-05-05")}

    release = TableFolder.release

    def broken(self, spark, loads):
        if self.part_by == "day":
            raise OSError("disk full")
        release(self, spark, loads)
    monkeypatch.setattr(TableFolder, "release", broken)
    with pytest.raises(OSError):
        load(SECOND)
    monkeypatch.undo()
    assert rows() == before

    counted = lambda: set(TableFolder(f"{state}/days", part_by="day").read(spark, site_days.COUNTED).inputFiles())
    keys = counted()
    assert load(SECOND) == [day6]
    assert keys < counted()  # keys of earlier deliveries are not written again
    after = {("north", day5, 0, 1, FIRST), ("north", day6, 1, 2, SECOND)}
    assert rows() == after
    assert {f for f in files() if f.startswith("2025-05-05")} == untouched
    assert load(SECOND) == load(FIRST) == []
    assert rows() == after

    assert load(None) == [day5]
    assert rows() == {("north", day5, 0, 2, None), ("north", day6, 1, 2, SECOND)}
    aside = TableFolder(f"{state}/aside", part_by="delivery").read(spark, site_days.UNREADABLE)
    assert {(r["line_id"], r["reason"], r["delivery"]) for r in aside.collect()} == {
        (3, "too_few_fields", "2025-05-05"), (7, "bad_time", "2025-05-12")}


def test_the_days_of_a_delivery_are_known_without_another_scan(spark, tables, tmp_path, monkeypatch):
    log, sites = tables
    frame, read = type(log), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda self: read.extend(self.inputFiles()) or collect(self))
    assert site_days.load_delivery(log, FIRST, sites, MODEL, str(tmp_path / "state")) == [date(2025, 5, 5), date(2025, 5, 6)]
    assert read and not [f for f in read if "/delivery/" in f]
