"""Shared SQL fragments for the jobs' DuckDB reference queries.

The SQL is deliberately brute force and independent of the Spark implementation, so it can
validate the Spark results on small tables. Table fragments are subqueries; vector tables have an
``id`` column and one column per dimension (``x0``, ``x1`` and so on).
"""

from collections.abc import Callable, Sequence


def is_on_grid(vec: str = "vec", dims: int = 3, max_coord: int = 524_287) -> str:
    in_range = f"list_filter({vec}, lambda x: x BETWEEN 0 AND {max_coord})"
    return f"coalesce(len({vec}) = {dims} AND len({in_range}) = {dims}, false)"


def is_finite_vector(vec: str, dims: int) -> str:
    return f"len({vec}) = {dims} AND len(list_filter({vec}, lambda x: isfinite(x))) = {dims}"


def vectors(
    table: str, key: str, predicate: str, dims: int = 3, dtype: str = "BIGINT"
) -> str:
    coords = ", ".join(f"vec[{axis + 1}]::{dtype} AS x{axis}" for axis in range(dims))
    return f"(SELECT {key} AS id, {coords}, * EXCLUDE ({key}) FROM {table} WHERE {predicate})"


def single_vector_table(values: Sequence[int]) -> str:
    return f"(SELECT 0 AS id, {', '.join(f'{x}::BIGINT AS x{a}' for a, x in enumerate(values))})"


def dist_sq(dims: int = 3, left: str = "q", right: str = "p") -> str:
    differences = (f"({left}.x{axis} - {right}.x{axis})" for axis in range(dims))
    return f"({' + '.join(f'{d} * {d}' for d in differences)})"


def z_value(coords: Sequence[str] = ("x0", "x1", "x2"), bits: int = 20) -> str:
    """Build the Z-order key expression: a BIGINT, or a bit string if the key exceeds 63 bits."""
    dims = len(coords)
    if dims * bits > 63:
        plane = f"list_transform([{', '.join(coords)}], lambda x: (x >> bit) & 1)"
        planes = f"list_transform(range({bits - 1}, -1, -1), lambda bit: {plane})"
        return f"array_to_string(flatten({planes}), '')"
    terms = (
        f"(((({coord}) >> {bit}) & 1) << {bit * dims + dims - 1 - axis})"
        for axis, coord in enumerate(coords)
        for bit in range(bits)
    )
    return f"({' + '.join(terms)})"


def hilbert_value(coords: Sequence[str], bits: int) -> str:
    """Build the 3D Hilbert key expression by reducing the levels with state ``[key, x, y, z]``."""
    # Octants in curve order, mapped to the next level's axis order; uppercase axes are inverted.
    orientations = {
        0: "zxy",
        1: "yzx",
        3: "yzx",
        2: "xYZ",
        6: "xYZ",
        7: "YzX",
        5: "YzX",
        4: "ZXy",
    }

    def to_axis_expr(letter: str) -> str:
        return f"{'~' * letter.isupper()}s[{'xyz'.index(letter.lower()) + 2}]"

    octant_expr = " + ".join(f"((s[{a + 2}] >> b[1]) & 1) * {4 >> a}" for a in range(3))
    cases = " ".join(
        f"WHEN {octant} THEN [8 * s[1] + {digit}, {', '.join(map(to_axis_expr, next_axes))}]"
        for digit, (octant, next_axes) in enumerate(orientations.items())
    )
    levels = f"list_transform(range({bits - 1}, -1, -1), lambda b: [b])"
    initial_state = f"[0, {', '.join(coords)}]"
    return f"list_reduce({levels}, lambda s, b: CASE {octant_expr} {cases} END, {initial_state})[1]"


POINTS = vectors("points", "point_id", is_on_grid())
QUERIES = vectors("query_points", "query_id", is_on_grid())
ANCHORS = vectors("anchors", "anchor_id", is_on_grid())
DESCRIPTORS = vectors("descriptors", "descriptor_id", is_on_grid("vec", 32, 255), 32)
MEASUREMENTS = vectors(
    "measurements", "measurement_id", is_finite_vector("vec", 4), 4, "DOUBLE"
)
LABELLED_POINTS = f"(FROM {POINTS} WHERE class_no IS NOT NULL)"
LOCATIONS = (
    f"(SELECT min(id) AS id, x0, x1, x2, count(*) AS n FROM {POINTS} GROUP BY ALL)"
)

_LATEST_ROWS = """(
    SELECT point_id, CASE WHEN NOT deleted THEN vec END AS vec, change_id FROM point_changes
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL
    SELECT point_id, vec, NULL FROM points ANTI JOIN point_changes USING (point_id))"""
UPDATED_POINTS = vectors(_LATEST_ROWS, "point_id", is_on_grid())

_EXTENT = (
    f"greatest({', '.join(f'max(x{a}) OVER () - min(x{a}) OVER ()' for a in range(4))})"
)
_GRID_COORDS = ", ".join(
    f"coalesce(floor((x{a} - min(x{a}) OVER ()) / nullif({_EXTENT}, 0) * 16383), 0)::BIGINT AS g{a}"
    for a in range(4)
)
QUANTIZED_MEASUREMENTS = f"(SELECT *, {_GRID_COORDS} FROM {MEASUREMENTS})"


def exact_knn(
    queries: str, points: str, k: int, where: str = "true", dims: int = 3
) -> str:
    """Build an exact kNN subquery over the pairs ``q``, ``p`` that satisfy ``where``.

    Output columns: ``query_id``, ``rank``, ``id``, ``dist_sq``.
    """
    distance = f"CASE WHEN {where} THEN {dist_sq(dims)} END"
    return f"""(
    WITH q AS MATERIALIZED {queries}, p AS MATERIALIZED {points},
    reach AS (SELECT q.id, list_max(min({distance}, {k})) AS reach FROM q, p GROUP BY q.id),
    bounded AS MATERIALIZED (FROM q JOIN reach USING (id)),
    near AS (SELECT q.id AS query_id, p.id, {distance} AS dist_sq
             FROM bounded q, p WHERE {distance} <= q.reach)
    FROM {top_k_candidates("near", k)})"""


def exact_knn_graph(points: str, k: int, dims: int = 3) -> str:
    return exact_knn(points, points, k, "q.id <> p.id", dims)


def first_shifts(n_rounds: int) -> str:
    return f"(SELECT round_no::INT AS round_no, shift_vec FROM shifts WHERE round_no < {n_rounds})"


def candidates(
    queries: str,
    points: str,
    k: int,
    shifts: str,
    *,
    equal: bool,
    where: str = "true",
    dims: int = 3,
    bits: int = 20,
    keyed: str = "x",
    key: Callable[[Sequence[str], int], str] = z_value,
) -> str:
    """Build a subquery for the candidates in each query's curve window in every round.

    Output columns include ``query_id``, ``round_no``, ``side``, ``side_rank``, ``id``, ``dist_sq``.
    """
    key_expr = key(
        [f"{keyed}{axis} + shift_vec[{axis + 1}]" for axis in range(dims)], bits
    )
    return f"""(
    WITH keyed_points AS (SELECT *, {key_expr} AS z FROM {points}, {shifts}),
    keyed_queries AS (SELECT *, {key_expr} AS z FROM {queries}, {shifts}),
    curve AS (SELECT *, row_number() OVER (PARTITION BY round_no ORDER BY z, id) AS place
              FROM keyed_points),
    runs AS (SELECT round_no, z, max(place) AS last_place FROM curve GROUP BY ALL),
    placed AS (
        SELECT q.*, coalesce(a.last_place, 0) AS below, coalesce(b.last_place, 0) AS not_above
        FROM keyed_queries q
        ASOF LEFT JOIN runs a ON q.round_no = a.round_no AND q.z > a.z
        ASOF LEFT JOIN runs b ON q.round_no = b.round_no AND q.z >= b.z),
    steps AS MATERIALIZED (
        SELECT *, IF(side = 'lower', below + 1 - step, {"below" if equal else "not_above"} + step)
                  AS place
        FROM placed, range(1, {2 * k + 2}) s(step), (VALUES ('lower'), ('upper')) v(side)),
    sides AS (
        SELECT q.id AS query_id, q.round_no, side, p.id, {dist_sq(dims)} AS dist_sq,
               row_number() OVER (PARTITION BY q.id, q.round_no, side ORDER BY step)::INT
                   AS side_rank,
               count(*) OVER (PARTITION BY q.id, q.round_no)
                   - count(*) OVER (PARTITION BY q.id, q.round_no, side) AS n_opposite
        FROM steps q JOIN curve p USING (round_no, place) WHERE {where})
    FROM sides WHERE side_rank <= {k} + greatest({k} - n_opposite, 0))"""


def top_k_candidates(candidate_table: str, k: int) -> str:
    """Build a subquery that deduplicates candidates and keeps the ``k`` nearest per query.

    Output columns: ``query_id``, ``rank``, ``id``, ``dist_sq``.
    """
    return f"""(
    FROM (SELECT query_id,
                 row_number() OVER (PARTITION BY query_id ORDER BY dist_sq, id)::INT AS rank,
                 id, dist_sq
          FROM (SELECT DISTINCT query_id, id, dist_sq FROM {candidate_table}))
    WHERE rank <= {k})"""


def neighbour_table(
    neighbours: str, query_col: str = "query_id", point_col: str = "point_id"
) -> str:
    return f"SELECT query_id AS {query_col}, rank, id AS {point_col}, dist_sq FROM {neighbours}"
