"""DuckDB reference queries for :mod:`vicinal.jobs.exact_joins`."""

from vicinal.jobs import shared_sql as sql


def _exact_knn(k: int, condition: str = "true") -> str:
    return sql.exact_knn(sql.QUERIES, sql.POINTS, k, condition)


EXACT_NEIGHBOURS = (
    f"SELECT *, sqrt(dist_sq) AS distance FROM ({sql.neighbour_table(_exact_knn(4))})"
)
TOP_TEN_EXACT_NEIGHBOURS = sql.neighbour_table(_exact_knn(10))
SAME_SOURCE_NEIGHBOURS = sql.neighbour_table(_exact_knn(4, "q.source_id = p.source_id"))
AS_OF_NEIGHBOURS = sql.neighbour_table(_exact_knn(4, "p.seen_at <= q.asked_at"))

POINT_GRAPH = sql.neighbour_table(
    sql.exact_knn_graph(sql.POINTS, 4), "point_id", "neighbour_id"
)

_RAW_EMBEDDINGS = "(SELECT vec_id, embedding AS vec FROM embeddings)"
_EMBEDDINGS = sql.vectors(
    _RAW_EMBEDDINGS, "vec_id", sql.is_finite_vector("vec", 64), 64, "DOUBLE"
)
EMBEDDING_GRAPH = sql.neighbour_table(
    sql.exact_knn_graph(_EMBEDDINGS, 4, 64), "vec_id", "neighbour_id"
)

DESCRIPTOR_GRAPH = sql.neighbour_table(
    sql.exact_knn_graph(sql.DESCRIPTORS, 4, 32), "descriptor_id", "neighbour_id"
)


def _top_k_by_measure(measure: str, term_template: str, sign: int) -> str:
    score = " + ".join(
        term_template.format(q=f"q.x{axis}", p=f"p.x{axis}") for axis in range(3)
    )
    return f"""
    SELECT '{measure}' AS measure, query_id, generate_subscripts(best, 1)::INT AS rank,
           unnest(best)[2] AS point_id, {sign} * unnest(best)[1] AS score
    FROM (SELECT q.id AS query_id, min([{sign} * ({score}), p.id], 4) AS best
          FROM {sql.QUERIES} q, {sql.POINTS} p GROUP BY q.id)"""


TOP_K_BY_MEASURE = f"""
{_top_k_by_measure("manhattan", "abs({q} - {p})", 1)}
UNION ALL {_top_k_by_measure("inner_product", "{q} * {p}", -1)}"""


def _with_time_axis(relation: str, time_col: str) -> str:
    coords = ", ".join(f"1000 * x{axis} AS x{axis}" for axis in range(3))
    return f"(SELECT id, {coords}, epoch_ms({time_col}) AS x3 FROM {relation} WHERE {time_col} IS NOT NULL)"


_ASKED = _with_time_axis(sql.QUERIES, "asked_at")
_SEEN = _with_time_axis(sql.POINTS, "seen_at")
SPACE_TIME_NEIGHBOURS = sql.neighbour_table(sql.exact_knn(_ASKED, _SEEN, 4, dims=4))

PER_QUERY_K_NEIGHBOURS = f"""
SELECT q.id AS query_id,
       row_number() OVER (PARTITION BY q.id ORDER BY {sql.dist_sq()}, p.id)::INT AS rank,
       p.id AS point_id, {sql.dist_sq()} AS dist_sq
FROM {sql.QUERIES} q, {sql.POINTS} p WHERE want_k > 0 QUALIFY rank <= want_k"""

SNAPPED_QUERIES = f"""
SELECT q.query_id, p.id AS point_id, dist_sq, class_no, remark
FROM query_points q
LEFT JOIN {_exact_knn(1)} best
    ON best.query_id = q.query_id AND radius >= 0 AND dist_sq <= radius::BIGINT * radius
LEFT JOIN {sql.POINTS} p ON p.id = best.id"""

CLOSEST_PAIRS = f"""
SELECT row_number() OVER (ORDER BY dist_sq, query_id, point_id)::INT AS rank, *
FROM (SELECT q.id AS query_id, p.id AS point_id, {sql.dist_sq()} AS dist_sq
      FROM {sql.QUERIES} q, {sql.POINTS} p WHERE dist_sq > 0
      ORDER BY dist_sq, query_id, point_id LIMIT 1000)"""

TWO_NEAREST_ANCHORS = f"""
SELECT query_id AS point_id,
       max(id) FILTER (rank = 1) AS anchor_id, max(best.dist_sq) FILTER (rank = 1) AS dist_sq,
       max(id) FILTER (rank = 2) AS second_anchor_id,
       max(best.dist_sq) FILTER (rank = 2) AS second_dist_sq
FROM {sql.exact_knn(sql.POINTS, sql.ANCHORS, 2)} best GROUP BY query_id"""

_OTHER_CLASS_NEIGHBOURS = sql.exact_knn(
    sql.LABELLED_POINTS, sql.LABELLED_POINTS, 1, "q.class_no <> p.class_no"
)
NEAREST_OF_OTHER_CLASS = f"""
SELECT own.id AS point_id, other.id AS other_id, other.class_no AS other_class, dist_sq
FROM {sql.LABELLED_POINTS} own
LEFT JOIN {_OTHER_CLASS_NEIGHBOURS} best ON best.query_id = own.id
LEFT JOIN {sql.POINTS} other ON other.id = best.id"""
