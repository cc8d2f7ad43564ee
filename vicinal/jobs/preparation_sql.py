"""DuckDB reference queries for :mod:`vicinal.jobs.preparation`."""

from vicinal.jobs import shared_sql as sql

_Z_ORDERED_POINTS = f"""(SELECT *, row_number() OVER (ORDER BY z, id) - 1 AS z_pos, count(*) OVER () AS total
    FROM (SELECT *, {sql.z_value()} AS z FROM {sql.POINTS}))"""

POINT_STATUS = """
SELECT point_id,
       CASE WHEN vec IS NULL THEN 'null_vector'
            WHEN len(vec) <> 3 THEN 'wrong_length'
            WHEN list_count(vec) < 3 THEN 'null_coordinate'
            WHEN list_min(vec) < 0 THEN 'negative'
            WHEN list_max(vec) > 524287 THEN 'too_large'
            ELSE 'ok' END AS status,
       len(vec)::INT AS n_axes
FROM points"""

AXIS_PROFILE = f"""
SELECT axis_no::INT AS axis_no, (SELECT count(*) FROM points) AS n_rows, count(id) AS n_valid,
       count(DISTINCT vec) AS n_vectors, min(vec[axis_no + 1]) AS min_coord,
       max(vec[axis_no + 1]) AS max_coord, length(bin(max_coord + 99))::INT AS key_bits
FROM range(3) axes(axis_no) LEFT JOIN {sql.POINTS} ON true GROUP BY axes.axis_no"""

FETCHED_ROWS = f"""
SELECT id AS point_id, x0, x1, x2, source_id, remark FROM {sql.POINTS}
WHERE id IN (SELECT point_id FROM point_changes)"""

_LINE_ITEMS = """(SELECT l_orderkey, list_transform(
    [l_quantity, 100 * l_discount, 100 * l_tax], lambda x: TRY_CAST(round(x) AS BIGINT)) AS vec
    FROM lineitem)"""
NUMBERED_LINE_ITEMS = f"""
SELECT row_number() OVER (ORDER BY id, vec) - 1 AS point_id, id AS l_orderkey, x0, x1, x2
FROM {sql.vectors(_LINE_ITEMS, "l_orderkey", sql.is_on_grid())}"""

CURVE_POSITIONS = f"SELECT id AS point_id, z, z_pos FROM {_Z_ORDERED_POINTS}"

WIDE_KEYS = f"""
SELECT id AS descriptor_id, lower(hex(z::BIT::BLOB)) AS z_hex,
       row_number() OVER (ORDER BY z, id) - 1 AS z_pos
FROM (SELECT id, {sql.z_value([f"x{axis}" for axis in range(32)], 8)} AS z
      FROM {sql.DESCRIPTORS})"""

BLOCK_DIRECTORY = f"""
SELECT z_pos // 256 AS block_no, count(*) AS n_points, min(z) AS z_min, max(z) AS z_max,
       min(x0) AS low0, min(x1) AS low1, min(x2) AS low2,
       max(x0) AS high0, max(x1) AS high1, max(x2) AS high2
FROM {_Z_ORDERED_POINTS} GROUP BY ALL"""

EQUAL_SIZE_RANGES = f"""
SELECT (z_pos * least(32, total) // total)::INT AS range_no, arg_min(z, z_pos) AS first_z,
       arg_min(id, z_pos) AS first_point_id, count(*) AS n_points
FROM {_Z_ORDERED_POINTS} GROUP BY ALL"""

GRID_POSITIONS = f"""
SELECT id AS measurement_id, g0, g1, g2, g3, {sql.z_value(("g0", "g1", "g2", "g3"), 14)} AS z
FROM {sql.QUANTIZED_MEASUREMENTS}"""

CELL_SUMMARIES = f"""
SELECT cell_bits, {sql.z_value([f"x{axis} >> cell_bits" for axis in range(3)])} AS cell_z,
       count(*) AS n_points, min(id) AS first_point_id,
       avg(x0) AS mean0, avg(x1) AS mean1, avg(x2) AS mean2
FROM {sql.POINTS}, (VALUES (0), (4), (8), (12), (16)) levels(cell_bits) GROUP BY ALL"""

EXACT_OCCUPIED_CELLS = f"""
SELECT cell_bits::INT AS cell_bits,
       count(DISTINCT (x0 >> cell_bits, x1 >> cell_bits, x2 >> cell_bits)) AS n_cells
FROM {sql.POINTS}, range(20) levels(cell_bits) GROUP BY ALL"""
