"""NumPy kernels that run inside tasks, on groups that Spark has already reduced to a bounded size."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_year_levels(cells: pa.Table) -> pa.Table:
    """Fit one county's yearly price index by least squares, from its pair count and total log growth per year pair."""
    year_pairs = np.stack([cells["bought"].to_numpy(), cells["sold"].to_numpy()])
    years, year_indices = np.unique(year_pairs, return_inverse=True)
    pair_counts, growth = np.zeros((2, len(years), len(years)))
    bought_idx, sold_idx = year_indices.reshape(year_pairs.shape)
    pair_counts[bought_idx, sold_idx] = pair_counts[sold_idx, bought_idx] = cells[
        "pairs"
    ].to_numpy()
    growth[bought_idx, sold_idx] = cells["log_growth"].to_numpy()

    connected = np.arange(len(years)) == 0
    while (frontier := pair_counts[connected].any(axis=0) & ~connected).any():
        connected |= frontier

    free_idx = np.flatnonzero(connected)[1:]
    normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
    log_levels = np.zeros(len(years))
    log_levels[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        (growth.sum(axis=0) - growth.sum(axis=1))[free_idx],
    )
    return pa.table(
        {
            "county": pa.repeat(cells["county"][0], int(connected.sum())),
            "sale_year": years[connected],
            "price_index": 100 * np.exp(log_levels[connected]),
            "pair_count": pair_counts.sum(axis=0)[connected].astype(np.int64),
        }
    )


def search_price_slice(
    requests: pa.Table, sales: pa.Table, radius: int, days: int
) -> pa.Table:
    """Search one price slice of nearby sales for the comparables of each (location, day) request.

    ``found`` counts the sales within the radius and lookback window. ``picked`` sums their prices at ``low_rank`` and
    ``high_rank``, skipping ranks outside this slice. The slice is sorted once, and requests are batched by location.
    """
    requests = requests.sort_by([("easting", "ascending"), ("northing", "ascending")])
    sales = sales.sort_by("day")
    sale_x, sale_y, sale_day, price = (
        sales[name].to_numpy() for name in ("easting", "northing", "day", "priceper")
    )
    x, y, day = (requests[name].to_numpy() for name in ("easting", "northing", "day"))
    ranks = np.stack(
        [requests["low_rank"].to_numpy(), requests["high_rank"].to_numpy()], axis=1
    )
    price_order = np.argsort(price, kind="stable")
    price_ranks = np.argsort(price_order)

    counts = np.zeros(len(day), np.int64)
    price_sums = np.zeros(len(day))
    starts = np.flatnonzero(np.diff(x, prepend=x[:1] - 1) | np.diff(y, prepend=y[:1]))
    for start, stop in zip(starts, [*starts[1:], len(day)]):
        nearby_idx = np.flatnonzero(
            (sale_x - x[start]) ** 2 + (sale_y - y[start]) ** 2 <= radius**2
        )
        lo, hi = np.searchsorted(
            sale_day[nearby_idx], [day[start:stop] - days, day[start:stop]]
        )
        counts[start:stop] = hi - lo
        request_idx, rank_idx = np.nonzero(
            (ranks[start:stop] >= 0) & (ranks[start:stop] < counts[start:stop, None])
        )
        if len(request_idx):
            selected_ranks = _select_kth_in_ranges(
                price_ranks[nearby_idx],
                lo[request_idx],
                hi[request_idx],
                ranks[start + request_idx, rank_idx],
            )
            np.add.at(
                price_sums, start + request_idx, price[price_order[selected_ranks]]
            )
    return requests.append_column("found", pa.array(counts)).append_column(
        "picked", pa.array(price_sums)
    )


def _select_kth_in_ranges(
    values: np.ndarray, lo: np.ndarray, hi: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Return the value of the given ``rank`` in ``values[lo:hi]`` for each query. Values must be distinct small integers.

    Uses square root decomposition: prefix counts per value bucket, taken at the range boundaries, identify the bucket
    that holds the result. Only that bucket is searched, so a query costs about the square root of the number of values.
    """
    width = int(values.max() ** 0.5) + 1
    boundaries, boundary_idx = np.unique(np.concatenate([lo, hi]), return_inverse=True)
    segment_ids = np.repeat(np.arange(len(boundaries)), np.diff(boundaries, prepend=0))
    counts = np.bincount(
        segment_ids * width + values[: boundaries[-1]] // width,
        minlength=len(boundaries) * width,
    )
    prefix_counts = counts.reshape(-1, width).cumsum(axis=0)
    bucket_counts = (
        prefix_counts[boundary_idx[len(lo) :]] - prefix_counts[boundary_idx[: len(lo)]]
    )
    is_below = bucket_counts.cumsum(axis=1) <= rank[:, None]
    bucket = is_below.sum(axis=1)
    rank_in_bucket = rank - (bucket_counts * is_below).sum(axis=1)

    position_by_value = np.full(width * width, -1)
    position_by_value[values] = np.arange(len(values))
    positions = position_by_value.reshape(width, width)[bucket]
    is_in_range = (positions >= lo[:, None]) & (positions < hi[:, None])
    return bucket * width + (is_in_range.cumsum(axis=1) <= rank_in_bucket[:, None]).sum(
        axis=1
    )
