"""DuckDB reference queries for the jobs in :mod:`vicinal.jobs.curve_joins`."""

from vicinal.jobs import shared_sql as sql

_FOUR_ROUND_CANDIDATES = sql.candidates(
    sql.QUERIES, sql.POINTS, 4, sql.first_shifts(4), equal=False
)
_EIGHT_ROUND_CANDIDATES = sql.candidates(
    sql.QUERIES, sql.POINTS, 4, sql.first_shifts(8), equal=False
)
_CANDIDATE_FIRST_ROUNDS = f"""(
    SELECT query_id, id, dist_sq, min(round_no) AS first_round FROM {_EIGHT_ROUND_CANDIDATES} GROUP BY ALL)"""
_EXACT_NEIGHBOURS = sql.exact_knn(sql.QUERIES, sql.POINTS, 4, f"{sql.dist_sq()} > 0")


def _self_join_candidates(
    points: str, n_rounds: int, **curve_options: int | str
) -> str:
    shifts = sql.first_shifts(n_rounds)
    return sql.candidates(
        points, points, 4, shifts, equal=True, where="q.id <> p.id", **curve_options
    )


def _approximate_knn_graph(points: str, id_col: str, **curve_options: int | str) -> str:
    top_k = sql.top_k_candidates(_self_join_candidates(points, 4, **curve_options), 4)
    return sql.neighbour_table(top_k, id_col, "neighbour_id")


APPROXIMATE_NEIGHBOURS = f"""
SELECT *, sqrt(dist_sq) AS distance
FROM ({sql.neighbour_table(sql.top_k_candidates(_FOUR_ROUND_CANDIDATES, 4))})"""

_HILBERT_CANDIDATES = sql.candidates(
    sql.QUERIES, sql.POINTS, 4, sql.first_shifts(4), equal=False, key=sql.hilbert_value
)
HILBERT_NEIGHBOURS = f"""
SELECT query_id, rank, id AS point_id, dist_sq,
       {sql.hilbert_value(("x0", "x1", "x2"), 20)} AS point_key
FROM {sql.top_k_candidates(_HILBERT_CANDIDATES, 4)} JOIN {sql.POINTS} USING (id)"""

STABLE_NEIGHBOURS = f"""
WITH answers AS (
    SELECT query_id, id, dist_sq, upto::INT AS upto,
           row_number() OVER (PARTITION BY query_id, upto ORDER BY dist_sq, id)::INT AS rank
    FROM {_CANDIDATE_FIRST_ROUNDS} JOIN range(8) stages(upto) ON first_round <= upto QUALIFY rank <= 4),
lists AS (SELECT query_id, upto, list(id ORDER BY rank) AS ids FROM answers GROUP BY ALL),
stops AS (
    FROM lists QUALIFY upto = 7 OR ids = lag(ids) OVER (PARTITION BY query_id ORDER BY upto))
SELECT query_id, rank, id AS point_id, dist_sq, upto AS last_round
FROM answers JOIN (SELECT query_id, min(upto) AS upto FROM stops GROUP BY query_id)
USING (query_id, upto)"""

POINT_GRAPH = _approximate_knn_graph(sql.POINTS, "point_id")
MEASUREMENT_GRAPH = _approximate_knn_graph(
    sql.QUANTIZED_MEASUREMENTS, "measurement_id", dims=4, bits=15, keyed="g"
)
DESCRIPTOR_GRAPH = _approximate_knn_graph(
    sql.DESCRIPTORS, "descriptor_id", dims=32, bits=9
)

SIDE_COUNTS = f"""
WITH q AS MATERIALIZED (SELECT id, {sql.z_value()} AS z FROM {sql.QUERIES}),
p AS MATERIALIZED (SELECT {sql.z_value()} AS z FROM {sql.POINTS} UNION ALL SELECT NULL)
SELECT q.id AS query_id, count(*) FILTER (p.z < q.z) AS n_below,
       count(*) FILTER (p.z = q.z) AS n_equal, count(*) FILTER (p.z > q.z) AS n_above,
       least(greatest(4, 8 - n_above), n_below)::INT AS lower_quota,
       least(greatest(4, 8 - n_below), n_above)::INT AS upper_quota
FROM q, p GROUP BY q.id"""

CANDIDATE_WINDOWS = f"""
SELECT query_id, round_no, id AS point_id, side, side_rank FROM {_FOUR_ROUND_CANDIDATES}"""

CANDIDATE_POOL = f"""
SELECT query_id, id AS point_id, min(round_no) AS first_round, count(*)::INT AS n_rounds, x0, x1, x2
FROM {_FOUR_ROUND_CANDIDATES} JOIN {sql.POINTS} USING (id) GROUP BY ALL"""

RECALL_PER_QUERY = f"""
SELECT query_id, count(found.rank + exact.rank)::INT AS n_shared,
       n_shared / count(exact.rank) AS recall,
       sqrt(max(found.dist_sq)) / sqrt(max(exact.dist_sq)) AS distance_ratio
FROM {_EXACT_NEIGHBOURS} exact FULL JOIN {sql.top_k_candidates(_FOUR_ROUND_CANDIDATES, 4)} found USING (query_id, id)
GROUP BY query_id"""

RECALL_BY_ROUNDS = f"""
WITH exact AS MATERIALIZED {_EXACT_NEIGHBOURS},
pairs AS (SELECT first_round, rank FROM {_CANDIDATE_FIRST_ROUNDS} LEFT JOIN exact USING (query_id, id))
SELECT n::INT AS n_rounds, count(first_round) AS n_candidates, count(rank) AS n_hits,
       n_hits / (SELECT nullif(count(*), 0) FROM exact) AS recall
FROM range(1, 9) counts(n) LEFT JOIN pairs ON first_round < n GROUP BY n"""

EXACT_WIDE_RECALL = f"""
WITH found AS (SELECT query_id, id, min(round_no) AS first_round
               FROM {_self_join_candidates(sql.DESCRIPTORS, 8, dims=32, bits=9)} GROUP BY ALL)
SELECT n_rounds, count(*) FILTER (first_round < n_rounds) / count(*) AS recall
FROM {sql.exact_knn_graph(sql.DESCRIPTORS, 4, 32)} LEFT JOIN found USING (query_id, id),
     (VALUES (1), (2), (4), (8)) counts(n_rounds)
GROUP BY n_rounds"""
