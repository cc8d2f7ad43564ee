"""DuckDB reference queries for :mod:`vicinal.jobs.ranges`."""

from vicinal.jobs import shared_sql as sql

LOCATIONS_IN_RADIUS = f"""
SELECT q.id AS query_id, p.id AS location_id, n AS n_points, {sql.dist_sq()} AS dist_sq
FROM {sql.QUERIES} q, {sql.LOCATIONS} p WHERE radius >= 0 AND dist_sq <= radius::BIGINT * radius"""

RADIUS_COUNT_BOUNDS = f"""
SELECT q.id AS query_id,
       count(*) FILTER ({sql.dist_sq()} <= 18000 * 18000) AS at_least,
       count(*) FILTER ({sql.dist_sq()} <= 22000 * 22000) AS at_most
FROM {sql.QUERIES} q LEFT JOIN {sql.POINTS} p ON true GROUP BY q.id"""

_INSIDE_BOX_CONDITION = " AND ".join(
    f"x{a} BETWEEN low_vec[{a + 1}] AND high_vec[{a + 1}]" for a in range(3)
)
BOX_COUNTS = f"""
SELECT box_id, count(id) AS n_points, count(DISTINCT vec) AS n_vectors, min(id) AS first_point_id
FROM boxes LEFT JOIN {sql.POINTS} ON {_INSIDE_BOX_CONDITION}
WHERE {sql.is_on_grid("low_vec")} AND {sql.is_on_grid("high_vec")} GROUP BY box_id"""

NEAR_LOCATION_PAIRS = f"""
SELECT q.id AS location_a, p.id AS location_b, {sql.dist_sq()} AS dist_sq,
       q.n * p.n AS n_point_pairs
FROM {sql.LOCATIONS} q, {sql.LOCATIONS} p WHERE q.id < p.id AND dist_sq <= 100"""

NEAR_POINT_COUNTS = f"""
SELECT q.id AS point_id, count(*) - 1 AS n_near,
       count(*) FILTER ({sql.dist_sq()} = 0) - 1 AS n_equal
FROM {sql.POINTS} q, {sql.POINTS} p WHERE {sql.dist_sq()} <= 400 GROUP BY q.id"""

NEAR_DESCRIPTOR_COUNTS = f"""
SELECT q.id AS descriptor_id, count(*) FILTER ({sql.dist_sq(32)} <= 400) - 1 AS n_near
FROM {sql.DESCRIPTORS} q, {sql.DESCRIPTORS} p GROUP BY q.id"""
