"""DuckDB reference queries for the :mod:`vicinal.jobs.learning` results expressible in SQL."""

from vicinal.jobs import shared_sql as sql

PREDICTED_CLASSES = f"""
WITH tallies AS (
    SELECT query_id, class_no, count(*)::INT AS n_votes
    FROM {sql.exact_knn(sql.QUERIES, sql.LABELLED_POINTS, 5)} JOIN {sql.POINTS} USING (id)
    GROUP BY query_id, class_no
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY n_votes DESC, class_no) = 1)
SELECT id AS query_id, class_no AS predicted_class, coalesce(n_votes, 0) AS n_votes
FROM {sql.QUERIES} LEFT JOIN tallies ON tallies.query_id = id"""

_READINGS = f"(FROM {sql.POINTS} WHERE isfinite(reading))"
WEIGHTED_READINGS = f"""
SELECT q.id AS query_id,
       coalesce(avg(reading) FILTER (dist_sq = 0),
                sum(reading / sqrt(dist_sq)) / sum(1 / sqrt(dist_sq))) AS prediction
FROM {sql.QUERIES} q
LEFT JOIN {sql.exact_knn(sql.QUERIES, _READINGS, 4)} best ON best.query_id = q.id
LEFT JOIN {_READINGS} p ON p.id = best.id
GROUP BY q.id"""

LEAVE_ONE_OUT_ACCURACY = f"""
WITH predictions AS (
    SELECT k, query_id, class_no AS predicted
    FROM {sql.exact_knn_graph(sql.LABELLED_POINTS, 15)}
    JOIN {sql.POINTS} USING (id)
    JOIN (VALUES (1), (3), (5), (9), (15)) choices(k) ON rank <= k
    GROUP BY k, query_id, class_no
    QUALIFY row_number() OVER (PARTITION BY k, query_id ORDER BY count(*) DESC, class_no) = 1)
SELECT k, count(*) AS n_points, count(*) FILTER (predicted = class_no) AS n_correct,
       n_correct / n_points AS accuracy,
       row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS is_best
FROM predictions JOIN {sql.POINTS} ON id = query_id GROUP BY k"""

_FOUR_DIM_MEASUREMENTS = sql.vectors(
    "measurements", "measurement_id", "len(vec) = 4", 4, "DOUBLE"
)
_KNOWN_AXES_DISTANCE = " + ".join(
    f"IF(isfinite(q.x{a}), (q.x{a} - p.x{a}) * (q.x{a} - p.x{a}), 0)" for a in range(4)
)
IMPUTED_MEASUREMENTS = f"""
WITH q AS (
    FROM {_FOUR_DIM_MEASUREMENTS} WHERE len(list_filter(vec, lambda x: isfinite(x))) BETWEEN 1 AND 3),
donors AS (
    SELECT q.id, p.vec,
           row_number() OVER (PARTITION BY q.id ORDER BY {_KNOWN_AXES_DISTANCE}, p.id) AS rank
    FROM q, {sql.MEASUREMENTS} p QUALIFY rank <= 4)
SELECT q.id AS measurement_id, axis::INT AS axis_no,
       sum(donors.vec[axis + 1] ORDER BY rank) / count(rank) AS filled_value
FROM q LEFT JOIN donors USING (id), range(4) axes(axis)
WHERE isfinite(q.vec[axis + 1]) IS NOT true GROUP BY q.id, axis"""
