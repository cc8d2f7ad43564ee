"""Check that approximate jobs meet their accuracy guarantees against exact SQL results."""

import pytest

from tests.support import run_sql
from vicinal.jobs import (
    curve_joins,
    curve_joins_sql,
    exact_joins,
    exact_joins_sql,
    preparation,
    preparation_sql,
    ranges,
    ranges_sql,
)


@pytest.fixture
def beside(spark, larger_data_dir):
    """Return a function that joins a job's output to the reference SQL result.

    SQL columns whose names collide with the job's get a ``_true`` suffix.
    """

    def join_with_reference(job, sql, *join_keys):
        actual = job(spark, larger_data_dir).toArrow()
        expected = run_sql(sql, larger_data_dir)
        joined = actual.join(
            expected, list(join_keys), join_type="inner", right_suffix="_true"
        )
        assert joined.num_rows == actual.num_rows == expected.num_rows > 0
        return joined.to_pandas()

    return join_with_reference


def compute_hit_rate(joined, group_col):
    return (
        joined.dist_sq <= joined.groupby(group_col).dist_sq_true.transform("max")
    ).mean()


def test_occupied_cell_estimate_is_within_tolerance(beside):
    sql = preparation_sql.EXACT_OCCUPIED_CELLS
    joined = beside(preparation.occupied_cells_estimate, sql, "cell_bits")
    assert (
        (joined.n_cells - joined.n_cells_true).abs() <= 0.05 * joined.n_cells_true
    ).all()


def test_radius_count_estimate_is_within_bounds(beside):
    joined = beside(
        ranges.radius_count_estimate, ranges_sql.RADIUS_COUNT_BOUNDS, "query_id"
    )
    assert joined.n_estimate.between(joined.at_least, joined.at_most).all()


def test_sampled_high_dimensional_recall_is_within_tolerance(beside, monkeypatch):
    monkeypatch.setattr(curve_joins, "AUDITED_DESCRIPTORS", 1500)
    joined = beside(
        curve_joins.wide_recall_estimate, curve_joins_sql.EXACT_WIDE_RECALL, "n_rounds"
    )
    assert ((joined.recall - joined.recall_true).abs() <= 0.03).all()


def test_join_reaches_target_recall(beside):
    sql = exact_joins_sql.TOP_TEN_EXACT_NEIGHBOURS
    joined = beside(exact_joins.knn_join_target_recall, sql, "query_id", "rank")
    assert compute_hit_rate(joined, "query_id") >= 0.95


def test_distances_are_within_approximation_factor(beside):
    sql = exact_joins_sql.EXACT_NEIGHBOURS
    joined = beside(exact_joins.knn_join_within_factor, sql, "query_id", "rank")
    assert joined.dist_sq.between(joined.dist_sq_true, 2.25 * joined.dist_sq_true).all()
