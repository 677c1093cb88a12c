"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each constant is named for the job it describes and reads the input tables as
views under their own names.  Tests run a job and its SQL over the same small
tables and compare the results.  Rounding half up to four decimals is written
through DECIMAL so that it rounds the decimal form of the double, as Spark does.
"""

from __future__ import annotations

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
FEATURES = ("light", "temp", "humi", "soiltemp", "soilhumi")


def _finite(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _round4(x: str) -> str:
    return f"round(({x})::VARCHAR::DECIMAL(38,20), 4)::DOUBLE"


_LOG = f"""
log_f AS (SELECT line_id, node_id, file_name, line_no, line, arrived_at, string_split(line, chr(9)) AS fs FROM sensor_log),
log_p AS (SELECT *, len(fs) AS n_fields,
    {", ".join(f"{_finite(f"trim(fs[{i + 4}], ' ')")} AS {n}" for i, n in enumerate(FEATURES))}
  FROM log_f),
log_v AS (SELECT *, n_fields >= 8 AND {" AND ".join(f"{n} IS NOT NULL" for n in FEATURES)} AS valid FROM log_p),
readings AS (SELECT * FROM log_v WHERE valid)"""

_RANGES = f""",
ranges AS (SELECT {", ".join(f"least(0, min({n})) AS {n}_lo, greatest(0, max({n})) AS {n}_hi" for n in FEATURES)}
  FROM readings)"""


def _scaled_expr(n: str) -> str:
    return (f"CASE WHEN {n}_hi = {n}_lo THEN 0.0 ELSE "
            f"{_round4(f'({n} - {n}_lo) / ({n}_hi - {n}_lo)')} END")


_SCALED = f""",
scaled AS (SELECT line_id, node_id, fs, {", ".join(f"{_scaled_expr(n)} AS {n}" for n in FEATURES)}
  FROM readings, ranges)"""

PARSE_LOG_FIELDS = f"""WITH {_LOG}
SELECT line_id, n_fields::INTEGER AS n_fields, valid,
  CASE WHEN n_fields >= 2 THEN upper(trim(fs[2], ' ')) END AS node_code,
  {", ".join(f"CASE WHEN valid THEN {n} END AS {n}" for n in FEATURES)}
FROM log_v"""

QUARANTINE_LOG_LINES = f"""WITH {_LOG}
SELECT line_id, file_name, line_no, line,
  CASE WHEN n_fields < 8 THEN 'too_few_fields' ELSE 'bad_number' END AS reason
FROM log_v WHERE NOT valid"""

SELECT_READINGS = f"""WITH {_LOG}
SELECT line_id, [{", ".join(FEATURES)}] AS features FROM readings"""

COLUMN_RANGES = f"""WITH {_LOG}{_RANGES}
{" UNION ALL ".join(f"SELECT '{n}' AS feature, {n}_lo AS lo, {n}_hi AS hi FROM ranges" for n in FEATURES)}"""

SCALE_SENSOR_LOG = f"""WITH {_LOG}{_RANGES}{_SCALED}
SELECT line_id, {", ".join(FEATURES)} FROM scaled"""

SCALE_READINGS_MINMAX = f"""WITH {_LOG},
ranges AS (SELECT {", ".join(f"min({n}) AS {n}_lo, max({n}) AS {n}_hi" for n in FEATURES)} FROM readings)
SELECT line_id, {", ".join(f"{_scaled_expr(n)} AS {n}" for n in FEATURES)} FROM readings, ranges"""

LOG_VALIDATION_SUMMARY = f"""WITH {_LOG}
SELECT node_id, count(*) AS n_rows, count(*) FILTER (WHERE valid) AS n_valid,
  count(*) FILTER (WHERE n_fields < 8) AS n_too_few,
  count(*) FILTER (WHERE NOT valid AND n_fields >= 8) AS n_bad_number
FROM log_v GROUP BY node_id"""

LOG_DELIVERY_BY_NODE = """SELECT node_id, count(*) AS n_rows,
  count(*) - count(DISTINCT line_id) AS n_replayed,
  count(DISTINCT line_id) - count(DISTINCT (file_name, line_no)) AS n_resent,
  count(DISTINCT (file_name, line_no)) AS n_positions
FROM sensor_log GROUP BY node_id"""

NODE_COLUMN_RANGES = f"""WITH {_LOG},
per_node AS (SELECT node_id, count(*) AS n,
  {", ".join(f"min({n}) AS {n}_min, max({n}) AS {n}_max, avg({n}) AS {n}_mean" for n in FEATURES)}
  FROM readings WHERE node_id IS NOT NULL GROUP BY node_id)
SELECT p.node_id, nodes.node_code, p.n,
  {", ".join(f"{n}_min, {n}_max, {n}_mean" for n in FEATURES)}
FROM per_node p LEFT JOIN nodes ON p.node_id = nodes.node_id"""

NODE_CENTROIDS = f"""WITH {_LOG}{_RANGES}{_SCALED}
SELECT node_id, count(*) AS n, [{", ".join(f"avg({n})" for n in FEATURES)}] AS center
FROM scaled WHERE node_id IS NOT NULL GROUP BY node_id"""


def _dist(x: str, c: str, dim: int = 5) -> str:
    return " + ".join(f"({x}[{i}] - {c}[{i}]) * ({x}[{i}] - {c}[{i}])" for i in range(1, dim + 1))


def _ranked(points: str, key: str, model: str) -> str:
    """Every (point, center) pair of a model ranked per point by (distance, cluster)."""
    return f"""ranked AS (SELECT p.*, c.cluster, {_dist('p.features', 'c.center')} AS d,
    row_number() OVER (PARTITION BY p.{key} ORDER BY {_dist('p.features', 'c.center')}, c.cluster) AS rn
  FROM {points} p, (SELECT DISTINCT cluster, center FROM centers WHERE model_name = '{model}') c)"""


CENTERS_IN_RAW_UNITS = f"""WITH {_LOG}{_RANGES}
SELECT cluster, {", ".join(f"{n}_lo + center[{i + 1}] * ({n}_hi - {n}_lo) AS {n}" for i, n in enumerate(FEATURES))}
FROM (SELECT DISTINCT cluster, center FROM centers WHERE model_name = 'scaled_k3'), ranges"""

_SCALED_RANKED = f"""WITH {_LOG}{_RANGES}{_SCALED},
points AS (SELECT row_number() OVER () AS rid, line_id, node_id, fs, [{", ".join(FEATURES)}] AS features FROM scaled),
{_ranked('points', 'rid', 'scaled_k3')},
nearest AS (SELECT * FROM ranked WHERE rn = 1)"""

SCORE_READINGS_WITH_MODEL = f"""{_SCALED_RANKED}
SELECT line_id, cluster, d AS sqdist FROM nearest"""

CLUSTER_SHARE_BY_NODE = f"""{_SCALED_RANKED},
counts AS (SELECT node_id, cluster, count(*) AS n FROM nearest WHERE node_id IS NOT NULL GROUP BY 1, 2)
SELECT node_id, cluster, n, n / sum(n) OVER (PARTITION BY node_id) AS share FROM counts"""

CLUSTER_SHARE_BY_HOUR = f"""{_SCALED_RANKED},
timed AS (SELECT cluster, trim(fs[3], ' ') AS t FROM nearest)
SELECT CAST(substr(t, 12, 2) AS INTEGER) AS hour, cluster, count(*) AS n FROM timed
WHERE TRY_STRPTIME(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
GROUP BY 1, 2"""

CLUSTER_RADIUS = f"""{_SCALED_RANKED}
SELECT cluster, count(*) AS n, avg(sqrt(d)) AS mean_dist, max(sqrt(d)) AS max_dist FROM nearest GROUP BY cluster"""

FARTHEST_READINGS_TOPK = f"""{_SCALED_RANKED},
one AS (SELECT DISTINCT line_id, cluster, d FROM nearest)
SELECT (row_number() OVER (ORDER BY d DESC, line_id))::INTEGER AS rank, line_id, cluster, d AS sqdist
FROM one ORDER BY d DESC, line_id LIMIT 100"""

_VEC = f"""
vec_t AS (SELECT vec_line_id, file_name, line_no, line, trim(line, ' ' || chr(9)) AS body FROM vector_lines),
vec_s AS (SELECT *, CASE WHEN body = '' THEN [] ELSE regexp_split_to_array(body, '[ \\t]+') END AS toks FROM vec_t),
vec_p AS (SELECT *, len(toks) AS n_toks, list_transform(toks, lambda t: {_finite('t')}) AS vals FROM vec_s),
vec_v AS (SELECT *, CASE WHEN body = '' THEN 'empty' WHEN n_toks <> 5 THEN 'width'
    WHEN list_bool_or(list_transform(vals, lambda v: v IS NULL)) THEN 'bad_number' END AS reason FROM vec_p),
vectors AS (SELECT vec_line_id, vals AS features FROM vec_v WHERE reason IS NULL)"""

PARSE_VECTOR_LINES = f"""WITH {_VEC}
SELECT vec_line_id, reason IS NULL AS valid, CASE WHEN reason IS NULL THEN vals END AS features FROM vec_v"""

QUARANTINE_VECTOR_LINES = f"""WITH {_VEC}
SELECT vec_line_id, file_name, line_no, line, reason FROM vec_v WHERE reason IS NOT NULL"""


def _vec_ranked(model: str) -> str:
    return f"""WITH {_VEC},
{_ranked('vectors', 'vec_line_id', model)}"""


CENTER_DISTANCES = f"""{_vec_ranked('scaled_k3')}
SELECT vec_line_id, list(d ORDER BY cluster) AS sqdists FROM ranked GROUP BY vec_line_id"""

ASSIGN_NEAREST = f"""{_vec_ranked('scaled_k3')}
SELECT vec_line_id, cluster, d AS sqdist FROM ranked WHERE rn = 1"""

_TWO = """,
two AS (SELECT a.vec_line_id, a.features, a.cluster, a.d AS sqdist, b.cluster AS second, b.d AS second_sqdist
  FROM ranked a JOIN ranked b ON a.vec_line_id = b.vec_line_id AND a.rn = 1 AND b.rn = 2)"""

NEAREST_TWO_CENTERS = f"""{_vec_ranked('tied_k3')}{_TWO}
SELECT vec_line_id, cluster, sqdist, second, second_sqdist FROM two"""

CLUSTER_SIZES = f"""{_vec_ranked('scaled_k3')},
counts AS (SELECT cluster, count(*) AS n FROM ranked WHERE rn = 1 GROUP BY cluster)
SELECT c.cluster, c.center, coalesce(n, 0) AS n
FROM (SELECT DISTINCT cluster, center FROM centers WHERE model_name = 'scaled_k3') c
LEFT JOIN counts USING (cluster)"""

WSSSE_COST = f"""{_vec_ranked('scaled_k3')}
SELECT sum(d) AS wssse, count(*) AS n FROM ranked WHERE rn = 1"""

CLUSTER_MEMBERS = f"""{_vec_ranked('scaled_k3')}
SELECT vec_line_id, features FROM ranked WHERE rn = 1 AND cluster = 2"""

CLUSTER_CENTROIDS = f"""{_vec_ranked('scaled_k3')}
SELECT cluster, count(*) AS n, [{", ".join(f"avg(features[{i}])" for i in range(1, 6))}] AS center
FROM ranked WHERE rn = 1 GROUP BY cluster"""

SIMPLIFIED_SILHOUETTE = f"""{_vec_ranked('scaled_k3')}{_TWO}
SELECT cluster, count(*) AS n,
  avg(CASE WHEN sqrt(sqdist) = 0 AND sqrt(second_sqdist) = 0 THEN 0.0
      ELSE (sqrt(second_sqdist) - sqrt(sqdist)) / greatest(sqrt(sqdist), sqrt(second_sqdist)) END) AS mean_s
FROM two GROUP BY cluster"""

_W = "(sqrt(5) / 3)"
_BAND = (f"CASE WHEN margin <= {_W} THEN 0 WHEN margin <= 2 * {_W} THEN 1 "
         f"WHEN margin <= 3 * {_W} THEN 2 END")

MARGIN_BANDS = f"""{_vec_ranked('scaled_k3')}{_TWO},
m AS (SELECT *, sqrt(second_sqdist) - sqrt(sqdist) AS margin FROM two)
SELECT vec_line_id, cluster, margin, ({_BAND})::INTEGER AS band FROM m"""

BAND_CENTROIDS = f"""{_vec_ranked('scaled_k3')}{_TWO},
m AS (SELECT *, sqrt(second_sqdist) - sqrt(sqdist) AS margin FROM two),
b AS (SELECT *, ({_BAND})::INTEGER AS band FROM m)
SELECT band, count(*) AS n, [{", ".join(f"avg(features[{i}])" for i in range(1, 6))}] AS center
FROM b WHERE band IS NOT NULL GROUP BY band"""

BAND_COUNTS_BY_WIDTH = f"""{_vec_ranked('scaled_k3')}{_TWO},
m AS (SELECT sqrt(second_sqdist) - sqrt(sqdist) AS margin FROM two),
w AS (SELECT * FROM (VALUES ('sqrt5_3', sqrt(5) / 3), ('0.2', 0.2), ('0.05', 0.05), ('sqrt5_200', sqrt(5) / 200)) t(width_label, width))
SELECT width_label, greatest(ceil(margin / width) - 1, 0)::INTEGER AS band, count(*) AS n FROM m, w GROUP BY 1, 2"""

MARGIN_HISTOGRAM = f"""{_vec_ranked('scaled_k3')}{_TWO},
m AS (SELECT floor((sqrt(second_sqdist) - sqrt(sqdist)) / 0.05)::INTEGER AS bucket FROM two)
SELECT bucket, bucket * CAST(0.05 AS DOUBLE) AS lo, count(*) AS n FROM m GROUP BY bucket"""

CENTER_DRIFT = f"""WITH old AS (SELECT DISTINCT cluster, center FROM centers WHERE model_name = 'scaled_k3'),
new AS (SELECT DISTINCT cluster, center FROM centers WHERE model_name = 'scaled_k6'),
least_d AS (SELECT n.cluster, min({_dist('n.center', 'o.center')}) AS d FROM new n, old o GROUP BY n.cluster)
SELECT 2 * sqrt(max(d)) AS drift FROM least_d"""

CENTER_PAIR_DISTANCES = f"""WITH c AS (SELECT DISTINCT model_name, cluster, center FROM centers)
SELECT a.model_name, a.cluster AS i, b.cluster AS j, sqrt({_dist('a.center', 'b.center')}) AS dist
FROM c a JOIN c b ON a.model_name = b.model_name AND a.cluster < b.cluster"""

READ_CLUSTER_FILES = r"""WITH lines AS (SELECT file_name, line_no, line,
    regexp_extract(file_name, '^([^/]*)', 1) AS run,
    coalesce(nullif(regexp_extract(file_name, 'dateset-([0-9]+)\.txt$', 1), ''),
             nullif(regexp_extract(file_name, 'cluster=([0-9]+)/', 1), ''))::INTEGER AS cluster
  FROM cluster_files),
members AS (SELECT run, cluster, trim(line) AS body FROM lines
  WHERE NOT (regexp_matches(file_name, 'dateset-[0-9]+\.txt$') AND line_no = 0)),
parsed AS (SELECT run, cluster, body, list_transform(string_split(regexp_extract(body, '^\[(.*)\]$', 1), ','),
    lambda t: CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(trim(t) AS DOUBLE)) THEN TRY_CAST(trim(t) AS DOUBLE) END) AS features
  FROM members WHERE regexp_full_match(body, '\[.*\]'))
SELECT run, cluster, features FROM parsed
WHERE len(features) = 5 AND NOT list_bool_or(list_transform(features, lambda v: v IS NULL)) AND cluster IS NOT NULL"""

_LI_COLS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_linenumber")

SCALE_LINEITEM_FEATURES = f"""WITH kept AS (SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _LI_COLS)} FROM lineitem
  WHERE {" AND ".join(f"{c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE))" for c in _LI_COLS)}),
ranges AS (SELECT {", ".join(f"least(0, min({c})) AS {c}_lo, greatest(0, max({c})) AS {c}_hi" for c in _LI_COLS)} FROM kept)
SELECT {", ".join(f"{_scaled_expr(c)} AS {c}" for c in _LI_COLS)} FROM kept, ranges"""

_FIRST_ARRIVALS = """,
copies AS (SELECT *, row_number() OVER (PARTITION BY file_name, line_no, line ORDER BY arrived_at NULLS LAST, line_id) AS copy
  FROM readings),
firsts AS (SELECT * FROM copies WHERE copy = 1)"""

UNIQUE_READINGS = f"""WITH {_LOG}{_FIRST_ARRIVALS}
SELECT line_id, node_id, file_name, line_no, make_timestamp(epoch_us(arrived_at)) AS arrived_at, {", ".join(FEATURES)} FROM firsts"""


def _local(t: str) -> str:
    """A text as timestamp if it is a real date and time in the log's format, else null."""
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_CAST({t} AS TIMESTAMP) END")


_SENT = f"""WITH {_LOG},
sent AS (SELECT l.*, {_local("trim(fs[3], ' ')")} - to_minutes(utc_offset_min) AS sent
  FROM log_f l LEFT JOIN node_clocks c ON l.node_id = c.node_id)"""

LATE_ARRIVALS_BY_NODE = f"""{_SENT},
once AS (SELECT DISTINCT line_id, node_id, sent, make_timestamp(epoch_us(arrived_at)) AS arrived FROM sent)
SELECT node_id, count(*) AS n_lines, count(*) FILTER (WHERE arrived - sent > INTERVAL 24 HOURS) AS n_late,
  count(*) FILTER (WHERE arrived IS NULL) AS n_no_arrival,
  count(*) FILTER (WHERE arrived IS NOT NULL AND sent IS NULL) AS n_no_time
FROM once GROUP BY node_id"""

RETIRED_NODE_LINES = f"""{_SENT},
once AS (SELECT DISTINCT node_id, file_name, line_no, line, sent FROM sent),
retired AS (SELECT node_id, node_code, make_timestamp(epoch_us(retired_at)) AS retired_at FROM nodes)
SELECT r.node_id, node_code, retired_at, count(*) AS n_lines, min(sent) AS first_sent, max(sent) AS last_sent
FROM once JOIN retired r ON once.node_id = r.node_id WHERE sent > retired_at GROUP BY ALL"""

_WEEK_CENTER = ", ".join(f"avg({n})" for n in FEATURES)

NODE_DRIFT_BY_WEEK = f"""WITH {_LOG}{_RANGES}{_SCALED},
timed AS (SELECT *, date_trunc('week', {_local("trim(fs[3], ' ')")})::DATE AS week_start FROM scaled WHERE node_id IS NOT NULL),
whole AS (SELECT node_id, [{_WEEK_CENTER}] AS centroid FROM timed GROUP BY node_id),
weekly AS (SELECT node_id, week_start, count(*) AS n, [{_WEEK_CENTER}] AS center
  FROM timed WHERE week_start IS NOT NULL GROUP BY node_id, week_start),
far AS (SELECT w.*, sqrt({_dist('center', 'centroid')}) AS dist FROM weekly w JOIN whole ON w.node_id = whole.node_id)
SELECT node_id, week_start, n, center, CASE WHEN dist < 1e-9 THEN 0 ELSE dist END AS dist FROM far"""

CLUSTER_TRANSITIONS = f"""WITH {_LOG}{_FIRST_ARRIVALS},
points AS (SELECT row_number() OVER () AS rid, *, [{", ".join(FEATURES)}] AS features, {_local("trim(fs[3], ' ')")} AS moment FROM firsts),
{_ranked('points', 'rid', 'raw_k3')},
steps AS (SELECT cluster AS from_cluster, lead(cluster) OVER w AS to_cluster, epoch(lead(moment) OVER w) - epoch(moment) AS seconds
  FROM ranked WHERE rn = 1 AND node_id IS NOT NULL AND moment IS NOT NULL
  WINDOW w AS (PARTITION BY node_id ORDER BY moment, file_name, line_no, line))
SELECT from_cluster, to_cluster, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share,
  avg(seconds) / 3600 AS mean_hours
FROM steps WHERE to_cluster IS NOT NULL GROUP BY from_cluster, to_cluster"""

_FAULTY = "(" + " OR ".join(f"{n} IN (-999, 9999)" for n in FEATURES) + ")"

REFRESH_SITE_DAYS = f"""WITH {_LOG}{_FIRST_ARRIVALS},
points AS (SELECT row_number() OVER () AS rid, *, [{", ".join(FEATURES)}] AS features, {_local("trim(fs[3], ' ')")}::DATE AS day,
  date_trunc('week', make_timestamp(epoch_us(arrived_at)))::DATE AS monday FROM firsts),
{_ranked('points', 'rid', 'raw_k3')}
SELECT site, day, cluster, count(*) AS n, CASE WHEN count(*) = count(monday) THEN max(monday) END AS last_change
FROM ranked JOIN nodes ON ranked.node_id = nodes.node_id WHERE rn = 1 AND day IS NOT NULL GROUP BY site, day, cluster"""

NODE_BIAS_IN_SITE = f"""WITH {_LOG}{_FIRST_ARRIVALS},
hourly AS (SELECT node_id, date_trunc('hour', {_local("trim(fs[3], ' ')")}) AS hour, {", ".join(f"avg({n}) AS {n}" for n in FEATURES)}
  FROM firsts WHERE NOT {_FAULTY} GROUP BY ALL),
apart AS (SELECT h.node_id, site, count(*) OVER w AS nodes, {", ".join(f"{n} - median({n}) OVER w AS {n}" for n in FEATURES)}
  FROM hourly h JOIN nodes ON h.node_id = nodes.node_id WHERE hour IS NOT NULL WINDOW w AS (PARTITION BY site, hour))
SELECT node_id, site, count(*) AS n_hours, {", ".join(f"CASE WHEN abs(median({n})) <= 1e-9 THEN 0 ELSE median({n}) END AS {n}" for n in FEATURES)}
FROM apart WHERE nodes >= 3 GROUP BY node_id, site"""

_CELLS = " UNION ALL ".join(f"SELECT line_id, node_id, moment, '{n}' AS feature, CASE WHEN {n} NOT IN (-999, 9999) THEN {n} END AS v FROM lines"
                            for n in FEATURES)

REPAIR_READINGS = f"""WITH {_LOG},
copies AS (SELECT *, {_local("trim(fs[3], ' ')")} AS moment,
  row_number() OVER (PARTITION BY file_name, line_no, line ORDER BY arrived_at NULLS LAST, line_id) AS copy FROM log_p),
lines AS (SELECT * FROM copies WHERE copy = 1 AND node_id IS NOT NULL AND n_fields >= 8 AND moment IS NOT NULL),
cells AS ({_CELLS}),
points AS (SELECT node_id, feature, moment, avg(v) AS v FROM cells WHERE v IS NOT NULL GROUP BY ALL),
earlier AS (SELECT line_id, c.feature, max(p.moment) AS t, arg_max(p.v, p.moment) AS v FROM cells c JOIN points p
  ON c.node_id = p.node_id AND c.feature = p.feature AND p.moment BETWEEN c.moment - INTERVAL 3 HOURS AND c.moment WHERE c.v IS NULL GROUP BY ALL),
later AS (SELECT line_id, c.feature, min(p.moment) AS t, arg_min(p.v, p.moment) AS v FROM cells c JOIN points p
  ON c.node_id = p.node_id AND c.feature = p.feature AND p.moment BETWEEN c.moment AND c.moment + INTERVAL 3 HOURS WHERE c.v IS NULL GROUP BY ALL),
filled AS (SELECT c.*, CASE WHEN a.t = b.t THEN a.v
    ELSE a.v + (b.v - a.v) * (epoch(c.moment) - epoch(a.t)) / (epoch(b.t) - epoch(a.t)) END AS near
  FROM cells c LEFT JOIN earlier a ON c.line_id = a.line_id AND c.feature = a.feature
  LEFT JOIN later b ON c.line_id = b.line_id AND c.feature = b.feature)
SELECT line_id, node_id, {", ".join(f"max(coalesce(v, near)) FILTER (WHERE feature = '{n}') AS {n}" for n in FEATURES)},
  count(*) FILTER (WHERE v IS NULL AND near IS NOT NULL) AS n_filled
FROM filled GROUP BY line_id, node_id"""

ALL = {
    "refresh_site_days": REFRESH_SITE_DAYS,
    "node_bias_in_site": NODE_BIAS_IN_SITE,
    "repair_readings": REPAIR_READINGS,
    "unique_readings": UNIQUE_READINGS,
    "late_arrivals_by_node": LATE_ARRIVALS_BY_NODE,
    "retired_node_lines": RETIRED_NODE_LINES,
    "node_drift_by_week": NODE_DRIFT_BY_WEEK,
    "cluster_transitions": CLUSTER_TRANSITIONS,
    "parse_log_fields": PARSE_LOG_FIELDS,
    "quarantine_log_lines": QUARANTINE_LOG_LINES,
    "select_readings": SELECT_READINGS,
    "column_ranges": COLUMN_RANGES,
    "scale_sensor_log": SCALE_SENSOR_LOG,
    "scale_readings_minmax": SCALE_READINGS_MINMAX,
    "log_validation_summary": LOG_VALIDATION_SUMMARY,
    "log_delivery_by_node": LOG_DELIVERY_BY_NODE,
    "node_column_ranges": NODE_COLUMN_RANGES,
    "node_centroids": NODE_CENTROIDS,
    "score_readings_with_model": SCORE_READINGS_WITH_MODEL,
    "centers_in_raw_units": CENTERS_IN_RAW_UNITS,
    "cluster_share_by_node": CLUSTER_SHARE_BY_NODE,
    "cluster_share_by_hour": CLUSTER_SHARE_BY_HOUR,
    "cluster_radius": CLUSTER_RADIUS,
    "farthest_readings_topk": FARTHEST_READINGS_TOPK,
    "parse_vector_lines": PARSE_VECTOR_LINES,
    "quarantine_vector_lines": QUARANTINE_VECTOR_LINES,
    "center_distances": CENTER_DISTANCES,
    "assign_nearest": ASSIGN_NEAREST,
    "nearest_two_centers": NEAREST_TWO_CENTERS,
    "cluster_sizes": CLUSTER_SIZES,
    "wssse_cost": WSSSE_COST,
    "cluster_members": CLUSTER_MEMBERS,
    "cluster_centroids": CLUSTER_CENTROIDS,
    "simplified_silhouette": SIMPLIFIED_SILHOUETTE,
    "margin_bands": MARGIN_BANDS,
    "band_centroids": BAND_CENTROIDS,
    "band_counts_by_width": BAND_COUNTS_BY_WIDTH,
    "margin_histogram": MARGIN_HISTOGRAM,
    "center_drift": CENTER_DRIFT,
    "center_pair_distances": CENTER_PAIR_DISTANCES,
    "read_cluster_files": READ_CLUSTER_FILES,
    "scale_lineitem_features": SCALE_LINEITEM_FEATURES,
}
