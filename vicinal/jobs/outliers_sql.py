"""DuckDB reference queries for :mod:`vicinal.jobs.outliers`."""

from vicinal.jobs import shared_sql as sql

_POINT_SCORES = f"(FROM {sql.exact_knn_graph(sql.POINTS, 4)} WHERE rank = 4)"
_QUERY_NEIGHBOURS = sql.exact_knn(sql.QUERIES, sql.POINTS, 4)

MOST_ISOLATED_POINTS = f"""
SELECT row_number() OVER (ORDER BY dist_sq DESC, query_id)::INT AS rank, query_id AS point_id,
       dist_sq AS kth_dist_sq
FROM {_POINT_SCORES} ORDER BY 1 LIMIT 100"""

LOCAL_OUTLIER_FACTORS = f"""
WITH edges AS MATERIALIZED {sql.exact_knn_graph(sql.LOCATIONS, 10)},
spans AS (SELECT query_id AS id, sqrt(max(dist_sq)) AS k_distance FROM edges GROUP BY query_id),
densities AS (
    SELECT query_id AS id, 1 / avg(greatest(sqrt(dist_sq), k_distance)) AS density
    FROM edges JOIN spans USING (id) GROUP BY query_id)
SELECT query_id AS location_id, k_distance, avg(other.density) / own.density AS outlier_factor
FROM edges
JOIN spans ON spans.id = query_id
JOIN densities own ON own.id = query_id
JOIN densities other ON other.id = edges.id
GROUP BY query_id, k_distance, own.density"""

NOVELTY_SCORES = f"""
SELECT q.query_id, q.dist_sq AS kth_dist_sq,
       (1 + count(*) FILTER (p.dist_sq >= q.dist_sq)) / (1 + count(*)) AS p_value,
       p_value <= 0.05::DOUBLE AS is_novel
FROM {_QUERY_NEIGHBOURS} q, {_POINT_SCORES} p WHERE q.rank = 4 GROUP BY q.query_id, q.dist_sq"""

DISTANCE_QUANTILE_BOUNDS = f"""
WITH scores AS (
    SELECT sqrt(dist_sq) AS distance, 100 * cume_dist() OVER (ORDER BY dist_sq) AS share
    FROM {sql.exact_knn_graph(sql.LOCATIONS, 4)} WHERE rank = 4)
SELECT pct, min(distance) FILTER (share >= pct - 2) AS at_least,
       min(distance) FILTER (share >= pct + 2) AS at_most
FROM scores, (VALUES (10), (25), (50), (75), (90), (95)) wanted(pct) GROUP BY pct"""

REVERSE_NEIGHBOUR_COUNTS = f"""
SELECT id AS point_id, count(rank) AS n_queries, count(*) FILTER (rank = 1) AS n_first
FROM {sql.POINTS} LEFT JOIN {_QUERY_NEIGHBOURS} USING (id) GROUP BY id"""

SET_DISTANCES = f"""
SELECT direction, count(*) AS n_rows, count(*) FILTER (dist_sq = 0) AS n_matched,
       avg(sqrt(dist_sq)) AS mean_distance, sqrt(max(dist_sq)) AS max_distance
FROM (SELECT 'queries_to_points' AS direction, dist_sq
      FROM {sql.exact_knn(sql.QUERIES, sql.POINTS, 1)}
      UNION ALL
      SELECT 'points_to_queries', dist_sq FROM {sql.exact_knn(sql.POINTS, sql.QUERIES, 1)})
GROUP BY direction"""

_READINGS = f"""(SELECT min(id) AS id, x0, x1, x2, avg(reading) AS value FROM {sql.POINTS}
    WHERE isfinite(reading) GROUP BY ALL)"""
HOT_SPOTS = f"""
WITH overall AS (SELECT count(*) AS n, avg(value) AS m, stddev_pop(value) AS s FROM {_READINGS})
SELECT query_id AS location_id, avg(value) AS local_mean,
       (local_mean - m) / s * sqrt(11 * (n - 1) / (n - 11)) AS score,
       CASE WHEN score > 1.96 THEN 'hot' WHEN score < -1.96 THEN 'cold' ELSE 'neither' END AS kind
FROM {sql.exact_knn(_READINGS, _READINGS, 11)} JOIN {_READINGS} USING (id), overall
WHERE n > 11 AND s > 0 GROUP BY query_id, n, m, s"""
