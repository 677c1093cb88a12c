"""Every job that has reference SQL returns what the SQL returns, over the small
tables and over the odd ones (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import os

import duckdb
import pytest

from terracluster.jobs import calibration, datasets, loads, margins, nodes, reference_sql, sensor, site_days, vectors

from .conftest import same_rows

JOBS = {
    "refresh_site_days": site_days.refresh_site_days,
    "node_bias_in_site": calibration.node_bias_in_site,
    "repair_readings": calibration.repair_readings,
    "unique_readings": nodes.unique_readings,
    "late_arrivals_by_node": nodes.late_arrivals_by_node,
    "retired_node_lines": nodes.retired_node_lines,
    "node_drift_by_week": nodes.node_drift_by_week,
    "cluster_transitions": nodes.cluster_transitions,
    "parse_log_fields": sensor.parse_log_fields,
    "quarantine_log_lines": sensor.quarantine_log_lines,
    "select_readings": sensor.select_readings,
    "column_ranges": sensor.column_ranges_table,
    "scale_sensor_log": sensor.scale_sensor_log,
    "scale_readings_minmax": sensor.scale_readings_minmax,
    "log_validation_summary": sensor.log_validation_summary,
    "log_delivery_by_node": sensor.log_delivery_by_node,
    "node_column_ranges": sensor.node_column_ranges,
    "node_centroids": sensor.node_centroids,
    "score_readings_with_model": sensor.score_readings_with_model,
    "centers_in_raw_units": sensor.centers_in_raw_units,
    "cluster_share_by_node": sensor.cluster_share_by_node,
    "cluster_share_by_hour": sensor.cluster_share_by_hour,
    "cluster_radius": sensor.cluster_radius,
    "farthest_readings_topk": sensor.farthest_readings_topk,
    "parse_vector_lines": vectors.parse_vector_lines,
    "quarantine_vector_lines": vectors.quarantine_vector_lines,
    "center_distances": vectors.center_distances,
    "assign_nearest": vectors.assign_nearest,
    "nearest_two_centers": vectors.nearest_two_centers,
    "cluster_sizes": vectors.cluster_sizes,
    "wssse_cost": vectors.wssse_cost,
    "cluster_members": vectors.cluster_members,
    "cluster_centroids": vectors.cluster_centroids,
    "simplified_silhouette": vectors.simplified_silhouette,
    "margin_bands": margins.margin_bands_table,
    "band_centroids": margins.band_centroids,
    "band_counts_by_width": margins.band_counts_by_width,
    "margin_histogram": margins.margin_histogram,
    "center_drift": margins.center_drift,
    "center_pair_distances": margins.center_pair_distances,
    "read_cluster_files": loads.read_cluster_files,
    "scale_lineitem_features": datasets.scale_lineitem_features,
}

TABLES = ("sensor_log", "vector_lines", "cluster_files", "centers", "nodes", "node_clocks", "lineitem")


def run_sql(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def test_every_sql_has_a_job():
    assert set(reference_sql.ALL) == set(JOBS)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    got = [tuple(r) for r in JOBS[name](spark, data_dir).collect()]
    want = run_sql(data_dir, reference_sql.ALL[name])
    ok, why = same_rows(got, want)
    assert ok, f"{name} on {which}: {why}"
