from itertools import pairwise, product

import pytest

from tests import brute_force
from tests.support import make_vectors_df, make_skewed_vectors, get_query_plan, rows
from vicinal import Curves, Grid, knn_join, random_shifts, z_candidates
from vicinal.functions.hilbert import hilbert_number
from vicinal.jobs import curve_joins
from vicinal.sources.tables import POINT_GRID

# Octants in curve order, and the axis permutation within each. Uppercase marks an inverted axis.
OCTANT_ORDER = "000 001 011 010 110 111 101 100".split()
CHILD_ORIENTATIONS = "zxy yzx yzx xYZ xYZ YzX YzX ZXy".split()


def reference_hilbert_key(vector, bits=20):
    key = 0
    for bit in reversed(range(bits)):
        digit = OCTANT_ORDER.index("".join(str(x >> bit & 1) for x in vector))
        coords_by_axis = dict(
            zip("xyzXYZ", [*vector, *(~x for x in vector)], strict=True)
        )
        key, vector = 8 * key + digit, [
            coords_by_axis[axis] for axis in CHILD_ORIENTATIONS[digit]
        ]
    return key


def test_keys_match_reference_implementation(spark):
    curves = Curves(POINT_GRID, random_shifts(3, 3), hilbert=True)
    points = make_skewed_vectors(300, 1, top=POINT_GRID.max_coord)
    keyed_df = curves.keyed(make_vectors_df(spark, points), "vec")
    assert (
        "Python" not in get_query_plan(keyed_df) and hilbert_number((1, 2, 3), 20) == 18
    )
    assert rows(keyed_df, "id", "key") == sorted(
        (
            i,
            curve_idx << 60
            | reference_hilbert_key(
                [x + s for x, s in zip(vector, shift, strict=True)]
            ),
        )
        for i, vector in points.items()
        for curve_idx, shift in enumerate(curves.shifts)
    )


@pytest.mark.parametrize(("dims", "side"), [(1, 64), (2, 32), (3, 8), (5, 4), (6, 4)])
def test_keys_are_unique_and_consecutive_cells_are_adjacent(spark, dims, side):
    curve = Curves.unshifted(Grid(dims, side - 1), hilbert=True)
    cells = dict(enumerate(product(range(side), repeat=dims)))
    sorted_cells = rows(curve.keyed(make_vectors_df(spark, cells), "vec"), "key", "vec")
    assert all(curve.keys_of(vector) == [key] for key, vector in sorted_cells)
    assert all(
        a[0] < b[0] and brute_force.dist_sq(a[1], b[1]) == 1
        for a, b in pairwise(sorted_cells)
    )


def test_job_writes_hilbert_and_z_order_recall(spark, data_dir, tmp_path):
    curve_joins.knn_join_hilbert(spark, data_dir, f"{tmp_path}/out")
    recall_rows = rows(spark.read.parquet(f"{tmp_path}/out/recall"))
    assert [row[:2] for row in recall_rows] == list(
        product(["hilbert", "z_order"], [1, 2, 3, 4])
    )
    z_order_recall = rows(curve_joins.recall_by_rounds(spark, data_dir))
    assert [row[1:] for row in recall_rows[4:]] == z_order_recall[:4]
    assert all(0 < a[-1] < b[-1] <= 1 for a, b in pairwise(recall_rows[:4]))
