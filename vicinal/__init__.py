"""Nearest-neighbour search, joins and analysis on Spark DataFrames."""

from vicinal.functions.vectors import Grid
from vicinal.kernels.measures import Measure
from vicinal.operators.alignment import Motion, align_to
from vicinal.operators.audit import audit_sample, recall_at_k, recall_by_rounds
from vicinal.operators.cells import (
    block_directory,
    blocks_near,
    cell_pyramid,
    occupied_cells,
    range_splits,
    with_block_no,
)
from vicinal.operators.centres import (
    LearnedCells,
    farthest_point_centres,
    refine_anchors,
    two_nearest_anchors,
)
from vicinal.operators.changes import (
    NeighbourTable,
    apply_changes,
    as_changes,
    latest_changes,
)
from vicinal.operators.coded_join import knn_join_coded, knn_self_join_coded
from vicinal.operators.coded_ranges import radius_counts_coded
from vicinal.operators.components import connected_components, minimum_spanning_forest
from vicinal.operators.compressed_index import CompressedIndex, ProductQuantizer
from vicinal.operators.curve_join import (
    WindowSearch,
    knn_join,
    knn_join_until_stable,
    knn_self_join,
    nearest_candidates,
    pool_candidates,
    side_counts,
)
from vicinal.operators.curves import (
    Curves,
    random_shifts,
    shifted_copies,
    with_z_value,
    z_sort,
)
from vicinal.operators.exact_join import (
    closest_pairs,
    knn_join_by,
    knn_join_exact,
    knn_join_few,
    knn_join_own_k,
    knn_self_join_blocks,
    knn_self_join_exact,
    nearest_other_class,
)
from vicinal.operators.live_index import LiveIndex
from vicinal.operators.matching import match_closest_first
from vicinal.operators.points import (
    fetch_rows,
    locations,
    measure_grid,
    profile_points,
    spread_to_points,
    to_points,
    with_distance,
    with_row_id,
)
from vicinal.operators.predict import (
    choose_k,
    knn_classify,
    knn_impute,
    knn_regress,
    spread_labels,
)
from vicinal.operators.proximity import events_nearby
from vicinal.operators.range_join import (
    CellPyramid,
    box_counts,
    far_queries,
    near_counts,
    pairs_within,
    radius_counts,
    radius_join,
)
from vicinal.operators.search import (
    knn_exact,
    knn_search,
    merge_candidates,
    search_vectors,
    z_candidates,
)
from vicinal.operators.transforms import (
    AxisWeights,
    Projection,
    Quantizer,
    learn_axis_weights,
    quantize,
)
from vicinal.operators.wide_graph import (
    high_recall_graph,
    layout_2d,
    refined_curve_graph,
)
from vicinal.plans.sizing import measure_tables
from vicinal.session import get_session
from vicinal.sources.text import read_vector_files, write_neighbours

__all__ = [
    "AxisWeights",
    "CellPyramid",
    "CompressedIndex",
    "Curves",
    "Grid",
    "LearnedCells",
    "LiveIndex",
    "Measure",
    "Motion",
    "NeighbourTable",
    "ProductQuantizer",
    "Projection",
    "Quantizer",
    "WindowSearch",
    "align_to",
    "apply_changes",
    "as_changes",
    "audit_sample",
    "block_directory",
    "blocks_near",
    "box_counts",
    "cell_pyramid",
    "choose_k",
    "closest_pairs",
    "connected_components",
    "events_nearby",
    "far_queries",
    "farthest_point_centres",
    "fetch_rows",
    "get_session",
    "high_recall_graph",
    "knn_classify",
    "knn_exact",
    "knn_impute",
    "knn_join",
    "knn_join_by",
    "knn_join_coded",
    "knn_join_exact",
    "knn_join_few",
    "knn_join_own_k",
    "knn_join_until_stable",
    "knn_regress",
    "knn_search",
    "knn_self_join",
    "knn_self_join_blocks",
    "knn_self_join_coded",
    "knn_self_join_exact",
    "latest_changes",
    "layout_2d",
    "learn_axis_weights",
    "locations",
    "match_closest_first",
    "measure_grid",
    "measure_tables",
    "merge_candidates",
    "minimum_spanning_forest",
    "near_counts",
    "nearest_candidates",
    "nearest_other_class",
    "occupied_cells",
    "pairs_within",
    "pool_candidates",
    "profile_points",
    "quantize",
    "radius_counts",
    "radius_counts_coded",
    "radius_join",
    "random_shifts",
    "range_splits",
    "read_vector_files",
    "recall_at_k",
    "recall_by_rounds",
    "refine_anchors",
    "refined_curve_graph",
    "search_vectors",
    "shifted_copies",
    "side_counts",
    "spread_labels",
    "spread_to_points",
    "to_points",
    "two_nearest_anchors",
    "with_block_no",
    "with_distance",
    "with_row_id",
    "with_z_value",
    "write_neighbours",
    "z_candidates",
    "z_sort",
]
