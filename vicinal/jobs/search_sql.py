"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.search`."""

from vicinal.jobs import shared_sql as sql

_QUERY = sql.single_vector_table((1, 5, 3))
_WINDOWS = sql.candidates(_QUERY, sql.POINTS, 3, sql.first_shifts(4), equal=False)
# The random shifts generated with seed 42 for three dimensions.
_RANDOM_SHIFTS = """(FROM (VALUES (0, [0, 0, 0]), (1, [81, 14, 3]), (2, [94, 35, 31]),
    (3, [28, 17, 94])) drawn(round_no, shift_vec))"""

NEIGHBOUR_LINES = f"""
SELECT rank, 'Vector(' || array_to_string(vec, ', ') || ')' AS line_text
FROM {sql.top_k_candidates(_WINDOWS, 3)} JOIN {sql.POINTS} USING (id)"""

SEARCH_WINDOWS = (
    f"SELECT round_no, side, side_rank, id AS point_id, dist_sq FROM {_WINDOWS}"
)

_RANDOM_SHIFT_WINDOWS = sql.candidates(
    sql.single_vector_table((1, 3, 5)), sql.POINTS, 4, _RANDOM_SHIFTS, equal=False
)
RANDOM_SHIFT_NEIGHBOURS = f"""
SELECT rank, id AS point_id, x0, x1, x2, sqrt(dist_sq) AS distance
FROM {sql.top_k_candidates(_RANDOM_SHIFT_WINDOWS, 4)} JOIN {sql.POINTS} USING (id)"""

EXACT_NEIGHBOURS = f"""
SELECT rank, id AS point_id, x0, x1, x2, dist_sq, sqrt(dist_sq) AS distance
FROM {sql.exact_knn(_QUERY, sql.POINTS, 3)} JOIN {sql.POINTS} USING (id)"""

_PART_VECTORS = r"""(SELECT p_partkey, [
    p_size,
    TRY_CAST(floor(p_retailprice) - 900 AS BIGINT),
    TRY_CAST(regexp_extract(p_brand, '\ABrand#([0-9]+)\z', 1) AS BIGINT)] AS vec FROM part)"""
_PARTS = sql.vectors(_PART_VECTORS, "p_partkey", sql.is_on_grid())
_PART_WINDOWS = sql.candidates(
    sql.single_vector_table((25, 10, 13)), _PARTS, 5, _RANDOM_SHIFTS, equal=True
)
CLOSEST_PARTS = f"""
SELECT rank, id AS p_partkey, dist_sq FROM {sql.top_k_candidates(_PART_WINDOWS, 5)}"""

DISTANCES_TO_QUERY = f"""
SELECT point_id, {sql.dist_sq()} AS dist_sq, sqrt({sql.dist_sq()}) AS distance
FROM points LEFT JOIN {sql.POINTS} p ON p.id = point_id, {_QUERY} q"""

_TWO_QUERIES = (
    "(FROM (VALUES (1, [1, 3, 5]), (2, [262144, 262144, 262145])) two(query_no, vec))"
)
_TWO_QUERY_WINDOWS = sql.candidates(
    sql.vectors(_TWO_QUERIES, "query_no", "true"),
    sql.POINTS,
    4,
    sql.first_shifts(4),
    equal=False,
)
NEAREST_VECTORS = f"""
SELECT query_id AS query_no,
       row_number() OVER (PARTITION BY query_id ORDER BY dist_sq, x0, x1, x2)::INT AS rank,
       x0, x1, x2, dist_sq
FROM (SELECT DISTINCT query_id, id, dist_sq FROM {_TWO_QUERY_WINDOWS}) JOIN {sql.POINTS} USING (id)
QUALIFY rank <= 4"""
