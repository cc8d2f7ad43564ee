"""DuckDB reference queries for :mod:`vicinal.jobs.indexes`."""

from vicinal.jobs import shared_sql as sql


def _approximate_knn(n_rounds: int, equal: bool, points: str = sql.POINTS) -> str:
    candidates = sql.candidates(
        sql.QUERIES, points, 4, sql.first_shifts(n_rounds), equal=equal
    )
    return sql.neighbour_table(sql.top_k_candidates(candidates, 4))


INDEX_ENTRIES = f"""
WITH shifted AS (
    SELECT round_no, id AS point_id,
           x0 + shift_vec[1] AS s0, x1 + shift_vec[2] AS s1, x2 + shift_vec[3] AS s2
    FROM {sql.POINTS}, {sql.first_shifts(4)})
SELECT *, row_number() OVER (PARTITION BY round_no ORDER BY z, point_id) - 1 AS z_pos
FROM (SELECT *, {sql.z_value(("s0", "s1", "s2"))} AS z FROM shifted)"""

NEIGHBOURS_WITH_EQUALS = _approximate_knn(4, equal=True)
EIGHT_ROUND_NEIGHBOURS = _approximate_knn(8, equal=False)
NEIGHBOURS_AFTER_CHANGES = _approximate_knn(4, equal=True, points=sql.UPDATED_POINTS)

MERGED_INDEX = f"""
SELECT id AS point_id, {sql.z_value()} AS z, change_id AS last_change_id
FROM {sql.UPDATED_POINTS}"""

REFRESHED_NEIGHBOURS = f"""
SELECT query_id, later.rank, id AS point_id, later.dist_sq, earlier.rank IS NULL AS is_new
FROM {sql.exact_knn(sql.QUERIES, sql.UPDATED_POINTS, 4)} later
LEFT JOIN {sql.exact_knn(sql.QUERIES, sql.POINTS, 4)} earlier USING (query_id, id)"""
