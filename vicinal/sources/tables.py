"""Schemas and vector bounds for the standard tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinal.functions.vectors import Grid

POINT_GRID = Grid(dims=3, max_coord=524_287)
DESCRIPTOR_GRID = Grid(dims=32, max_coord=255)
MEASUREMENT_AXES = 4
EMBEDDING_AXES = 64

# Explicit schemas avoid a schema inference job on each read and are required for streaming.
SCHEMAS = {
    "points": "point_id long, vec array<long>, source_id long, class_no int, reading double,"
    " seen_at timestamp, remark string",
    "query_points": "query_id long, vec array<long>, source_id long, want_k int, radius int,"
    " asked_at timestamp",
    "query_feed": "request_id long, vec array<long>, asked_at timestamp, arrived_at timestamp",
    "point_changes": "change_id long, point_id long, deleted boolean, vec array<long>,"
    " changed_at timestamp, arrived_at timestamp",
    "boxes": "box_id long, low_vec array<long>, high_vec array<long>",
    "measurements": "measurement_id long, vec array<double>, class_no int",
    "descriptors": "descriptor_id long, vec array<int>",
    "anchors": "anchor_id long, vec array<long>",
    "shifts": "round_no long, shift_vec array<long>",
}


def first_shifts(shifts: DataFrame, n_rounds: int) -> list[list[int]]:
    """Return the ``shift_vec`` of the first ``n_rounds`` rounds, ordered by ``round_no``."""
    rows = shifts.where(F.col("round_no") < n_rounds).orderBy("round_no").take(n_rounds)
    if len(rows) < n_rounds:
        raise ValueError(
            f"{n_rounds} rounds were asked for, but the table has {len(rows)}"
        )
    return [row.shift_vec for row in rows]
