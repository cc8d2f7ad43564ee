"""DuckDB reference queries for the :mod:`vicinal.jobs.graphs` results expressible in SQL."""

from vicinal.jobs import shared_sql as sql

MUTUAL_EDGES = f"""
WITH edges AS MATERIALIZED (
    SELECT *, list(id) OVER (PARTITION BY query_id) AS listed
    FROM {sql.exact_knn_graph(sql.LOCATIONS, 10)})
SELECT a.query_id AS location_a, a.id AS location_b, a.dist_sq,
       len(list_intersect(a.listed, b.listed))::INT AS n_shared
FROM edges a JOIN edges b ON a.query_id = b.id AND a.id = b.query_id WHERE a.query_id < a.id"""

EXACT_DESCRIPTOR_GRAPH = sql.neighbour_table(
    sql.exact_knn_graph(sql.DESCRIPTORS, 4, 32), "descriptor_id", "neighbour_id"
)

SIMILAR_CUSTOMERS = """
WITH bought AS (
    SELECT o_custkey AS id, l_partkey, sum(l_quantity) AS amount
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE id IS NOT NULL AND l_partkey IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0
    GROUP BY ALL),
scaled AS (SELECT *, sum(amount * amount) OVER (PARTITION BY id) AS norm FROM bought),
pairs AS (
    SELECT a.id AS customer_id, b.id AS neighbour_id, count(*) AS n_shared,
           sum(a.amount * b.amount) / sqrt(max(a.norm * b.norm)) AS cosine
    FROM scaled a JOIN scaled b ON a.l_partkey = b.l_partkey AND a.id <> b.id GROUP BY ALL)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY cosine DESC, neighbour_id)::INT AS rank,
       neighbour_id, n_shared, cosine
FROM pairs QUALIFY rank <= 4"""

MATCHING_SUPPLIERS = """
WITH lines AS (
    SELECT * FROM lineitem WHERE l_partkey IS NOT NULL AND isfinite(l_quantity) AND l_quantity > 0),
bought AS (
    SELECT *, sum(amount * amount) OVER (PARTITION BY customer_id) AS norm
    FROM (SELECT o_custkey AS customer_id, l_partkey, sum(l_quantity) AS amount
          FROM lines JOIN orders ON l_orderkey = o_orderkey
          WHERE customer_id IS NOT NULL GROUP BY ALL)),
sold AS (
    SELECT *, sum(amount * amount) OVER (PARTITION BY supplier_id) AS norm
    FROM (SELECT l_suppkey AS supplier_id, l_partkey, sum(l_quantity) AS amount
          FROM lines WHERE supplier_id IS NOT NULL GROUP BY ALL)),
pairs AS (
    SELECT customer_id, supplier_id, count(*) AS n_shared,
           sum(a.amount * b.amount) / sqrt(max(a.norm * b.norm)) AS cosine
    FROM bought a JOIN sold b USING (l_partkey) GROUP BY ALL)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY cosine DESC, supplier_id)::INT AS rank,
       supplier_id, n_shared, cosine
FROM pairs QUALIFY rank <= 4"""
