"""Candidate window extraction for one partition of the space-filling curves."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from vicinal.kernels.batches import concat_ranges, to_sortable_keys
from vicinal.kernels.matches import Matches, Points, Queries, distances

_PAIR_BATCH_SIZE = 100_000


def iter_candidate_windows(
    probes: pa.Table, entries: pa.Table, k: int, include_equal: bool, exclude_self: bool
) -> Iterator[tuple[pa.Table, Matches, np.ndarray]]:
    """Yield each batch of probes with its candidate matches and their offsets along the curve.

    ``entries`` must be sorted by id. Offsets count outward from the probe: 1, 2, ... on the upper
    side and -1, -2, ... on the lower.
    """
    points = Points.of(entries)
    keys = to_sortable_keys(entries["key"])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    ids = points.ids[order]
    rounds = entries["round_no"].to_numpy()[order]
    probes = probes.take(np.argsort(to_sortable_keys(probes["key"])))
    batch_size = max(_PAIR_BATCH_SIZE // (2 * k + 1), 1)
    for start in range(0, len(probes), batch_size):
        batch = probes.slice(start, batch_size)
        key = to_sortable_keys(batch["key"])
        round_no = batch["round_no"].to_numpy()
        lower_end = np.searchsorted(keys, key)
        upper_start = (
            lower_end if include_equal else np.searchsorted(keys, key, "right")
        )
        self_pos = np.full(len(batch), len(keys))
        if exclude_self:
            lookahead = np.minimum(
                upper_start[:, None] + np.arange(2 * k + 1), len(keys) - 1
            )
            row, column = np.nonzero(
                ids[lookahead] == batch["query_id"].to_numpy()[:, None]
            )
            position = lookahead[row, column]
            is_self = (keys[position] == key[row]) & (position >= upper_start[row])
            self_pos[row[is_self]] = position[is_self]

        n_lower = lower_end - np.searchsorted(rounds, round_no)
        n_upper = (
            np.searchsorted(rounds, round_no, "right")
            - upper_start
            - (self_pos < len(keys))
        )
        size = np.minimum(n_lower + n_upper, 2 * k)
        lower_quota = np.minimum(n_lower, np.maximum(k, 2 * k - n_upper))
        probe = np.repeat(np.arange(len(batch)), size)
        offset = concat_ranges(-lower_quota, size)
        position = offset + np.where(offset < 0, lower_end[probe], upper_start[probe])
        entry = order[position + (position >= self_pos[probe])]
        dist_sq = distances(Queries.of(batch, k), probe, points, entry, equal=True)
        yield batch, Matches(probe, entry, dist_sq), offset + (offset >= 0)
