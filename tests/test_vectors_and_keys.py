import math
from random import Random

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, rows
from vicinal import (
    Curves,
    Grid,
    Quantizer,
    measure_grid,
    quantize,
    random_shifts,
    shifted_copies,
    to_points,
    with_distance,
    with_row_id,
    with_z_value,
    z_sort,
)
from vicinal.functions.vectors import is_real_vector
from vicinal.plans.sizing import create_small_df


@pytest.mark.parametrize(
    ("vector", "z"),
    [
        ((2, 6), 28),
        ((6, 2), 44),
        ((1023, 1023, 1023), 2**30 - 1),
        ((1024, 0, 0), 2**32),
        ((9,), 9),
    ],
)
def test_known_z_values(spark, vector, z):
    assert (
        with_z_value(make_vectors_df(spark, {1: vector}), Grid(len(vector), 2000))
        .first()
        .z
        == z
    )


@pytest.mark.parametrize(
    ("dims", "bits"), [(2, 31), (3, 21), (3, 22), (9, 7), (8, 8), (33, 9)]
)
def test_keys_of_any_width_sort_in_numeric_order(spark, many_partitions, dims, bits):
    rng, max_coordinate = Random(dims), 2**bits - 1
    points = {
        i: [
            rng.choice([0, max_coordinate, rng.randint(0, max_coordinate)])
            for _ in range(dims)
        ]
        for i in range(60)
    }
    sorted_rows = sorted(
        z_sort(make_vectors_df(spark, points), Grid(dims, max_coordinate)).collect(),
        key=lambda r: r.z_pos,
    )
    actual = [
        (r.z if isinstance(r.z, int) else int.from_bytes(r.z), r.id)
        for r in sorted_rows
    ]
    assert actual == sorted((brute_force.z_value(v), i) for i, v in points.items())
    assert [r.z_pos for r in sorted_rows] == list(range(60))


def test_status_reports_first_validation_error(spark):
    cases = [
        ("ok", [0, 9]),
        ("null_vector", None),
        ("wrong_length", []),
        ("wrong_length", [None, -1, 3]),
        ("null_coordinate", [-1, None]),
        ("null_coordinate", [1, None]),
        ("negative", [2**62, -1]),
        ("too_large", [10, 0]),
    ]
    grid = Grid(2, 9)
    df = create_small_df(spark, cases, "expected string, vec array<long>")
    result_df = df.select("expected", grid.status(), grid.contains())
    for expected, status, is_valid in result_df.collect():
        assert (status, is_valid) == (expected, expected == "ok")


def test_real_vectors_must_be_complete_and_finite(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    df = make_vectors_df(
        spark, dict(enumerate([[-1e300, 0.0], *invalid_vectors])), dtype="double"
    )
    assert rows(df.where(is_real_vector("vec", 2)), "id") == [(0,)]
    assert df.where(~is_real_vector("vec", 2)).count() == len(invalid_vectors)


@pytest.mark.parametrize("vector", [(-1, 2), (1, 10), (1,), (1, None), None])
def test_z_value_raises_clear_error_for_invalid_vector(spark, vector):
    with pytest.raises(PySparkException, match="quantize"):
        with_z_value(make_vectors_df(spark, {1: vector}), Grid(2, 9)).collect()


def test_shifts_are_reproducible_and_start_with_zeros():
    assert random_shifts(3, 4) == [[0, 0, 0], [81, 14, 3], [94, 35, 31], [28, 17, 94]]
    assert random_shifts(2, 1) == random_shifts(2, -3) == [[0, 0]]


@pytest.mark.parametrize("shifts", [[], [[1]], [[0, -1]]])
def test_rejects_invalid_shifts(shifts):
    with pytest.raises(ValueError, match="shift"):
        Curves(Grid(2, 9), shifts)


def test_shifted_copies_keep_the_original_vector(spark):
    copies_df = shifted_copies(make_vectors_df(spark, {7: (1, 2)}), [[0, 0], [10, 20]])
    assert rows(copies_df) == [(7, [1, 2], 0, [1, 2]), (7, [1, 2], 1, [11, 22])]


def test_distance_is_exact_and_raises_on_overflow_or_dimension_mismatch(spark):
    distant_df = make_vectors_df(spark, {1: (3_000_000_001, 0)})
    assert with_distance(distant_df, (0, 1)).first().dist_sq == 3_000_000_001**2 + 1
    assert with_distance(distant_df, (3_000_000_001, 0.5)).first().distance == 0.5
    with pytest.raises(PySparkException, match="OVERFLOW"):
        with_distance(distant_df, (-3_000_000_000, 0)).collect()
    with pytest.raises(PySparkException, match="exactly 1 finite"):
        with_distance(distant_df, (0,)).collect()


def test_rows_without_a_key_get_consecutive_ids(spark, many_partitions):
    records = list(make_skewed_vectors(300, seed=1, dims=2).values())
    df = create_small_df(spark, records, "a long, b long")
    assert rows(to_points(df, ["a", "b"]), "id", "a", "b") == [
        (row_id, *pair) for row_id, pair in enumerate(sorted(records))
    ]
    assert [row[1:] for row in rows(with_row_id(df, []), "id", "a", "b")] == records


def test_measure_grid_infers_dimensions_and_bounds(spark):
    assert measure_grid(
        make_vectors_df(spark, {1: (3, 70)}), make_vectors_df(spark, {1: (99, 0)})
    ) == Grid(2, 99)
    assert measure_grid(make_vectors_df(spark, {})) is None


def test_saved_quantizer_transforms_new_queries(spark, tmp_path):
    points_df = make_vectors_df(
        spark, {1: (-4.0, 10.0), 2: (4.0, 12.0)}, dtype="double"
    )
    assert rows(quantize(points_df, 2, 4), "id", "grid_vec") == [
        (1, [0, 0]),
        (2, [15, 3]),
    ]
    Quantizer.fit(points_df, 2, 4).save(spark, str(tmp_path / "model"))
    queries_df = make_vectors_df(
        spark, {1: (0.0, 14.0), 2: (-1e9, 1e300)}, dtype="double"
    )
    quantized_df = Quantizer.load(spark, str(tmp_path / "model")).transform(queries_df)
    assert rows(quantized_df, "id", "grid_vec") == [(1, [7, 7]), (2, [0, 15])]
