"""Detection of runs of four or more periods using string synchronising sets (Kempa and Kociumaka, 2019).

At scale t, every window of t symbols is identified by a hash, its *name*. A position is selected if the minimum name
among the t + 1 windows starting there belongs to the first or last window. Selection depends only on the position's
*context*, the 2t symbols starting there, so the same positions are selected in every period of a run. For periods from
t + 1 to 2t, a context contains a full period and next occurs exactly one period later. These pairs give candidate
periods, which are verified by comparing the symbols.

Highly periodic windows are excluded, since their equal names would select every position. The runs containing them have
already been found: by direct comparison for periods up to the first scale, and at smaller scales otherwise.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from civic_metrics.llm.arrays import RaggedArray, splitmix64, concat_ranges

# A run with this many periods contains the contexts of one full period twice.
MIN_REPEATS = 4

FIRST_SCALE = 8

OMITTED = np.iinfo(np.uint64).max


class Runs(NamedTuple):
    """Maximal repetitions, sorted by row, start and smallest period."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def find_runs(sequences: RaggedArray) -> Runs:
    """Find all runs of at least `MIN_REPEATS` periods in rows of non-negative symbols, in O(n log^2 n) time at worst."""
    num_rows = len(sequences.lengths)
    # Terminate each row with a unique sentinel so that runs cannot span rows.
    symbols = np.insert(
        sequences.values, sequences.offsets[1:], -1 - np.arange(num_rows)
    )
    row_lengths = np.repeat(sequences.lengths, sequences.lengths + 1)
    positions = np.arange(len(symbols))
    names = splitmix64(symbols.astype(np.uint64))
    scale = 1
    while scale < FIRST_SCALE:
        names = _double_window_ids(names, scale)
        scale = 2 * scale

    runs = _short_period_runs(symbols)
    while (is_long_enough := row_lengths[positions] > MIN_REPEATS * scale).any():
        positions = positions[is_long_enough]
        names = names[is_long_enough]
        contexts = _double_window_ids(names, scale)
        names[_is_highly_periodic(runs, positions, scale)] = OMITTED
        selected = synchronising_positions(names, scale)
        candidates = _equal_context_pairs(
            positions[selected], contexts[selected], scale
        )
        runs = np.hstack([runs, _confirm(symbols, *candidates, scale)])
        names, scale = contexts, 2 * scale

    starts, ends, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    row_starts = sequences.offsets[:-1] + np.arange(num_rows)
    rows = np.searchsorted(row_starts, starts, "right") - 1
    return Runs(rows, starts - row_starts[rows], ends - starts, periods)


def synchronising_positions(names: np.ndarray, scale: int) -> np.ndarray:
    """Return the positions where the first or last of the next `scale` + 1 names is the minimum, ignoring `OMITTED`."""
    rolling_min, width = names, 1
    while width < scale:
        rolling_min = np.minimum(rolling_min, np.roll(rolling_min, -width))
        width = 2 * width
    endpoint_min = np.minimum(names, np.roll(names, -scale))
    return np.flatnonzero((endpoint_min <= rolling_min) & (endpoint_min != OMITTED))


def _double_window_ids(names: np.ndarray, width: int) -> np.ndarray:
    """Combine the hashes of all `width`-symbol windows into hashes of windows twice as wide."""
    return splitmix64(
        names * np.uint64(0x9E3779B97F4A7C15)
        + np.roll(names, -width)
        + np.uint64(width)
    )


def _true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal ranges where `mask` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _ranges_to_runs(
    starts: np.ndarray, match_lengths: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Return the starts, ends and periods of the periodic ranges that span at least `MIN_REPEATS` periods."""
    return np.stack([starts, starts + match_lengths + periods, periods])[
        :, match_lengths >= (MIN_REPEATS - 1) * periods
    ]


def _short_period_runs(symbols: np.ndarray) -> np.ndarray:
    runs = []
    for period in range(1, FIRST_SCALE + 1):
        starts, ends = _true_ranges(symbols[period:] == symbols[:-period])
        runs.append(
            _ranges_to_runs(starts, ends - starts, np.full(len(starts), period))
        )
    # Deduplicate by (start, end), since a run is also detected at multiples of its period.
    runs = np.hstack(runs)
    return runs[:, np.unique(runs[0] * len(symbols) + runs[1], return_index=True)[1]]


def _is_highly_periodic(
    found: np.ndarray, places: np.ndarray, scale: int
) -> np.ndarray:
    """Return the indices into `places` whose `scale`-symbol window contains at least `MIN_REPEATS` periods."""
    starts, ends, _ = found[
        :, (MIN_REPEATS * found[2] <= scale) & (found[1] - found[0] >= scale)
    ]
    first_indices = np.searchsorted(places, starts)
    return concat_ranges(
        first_indices, np.searchsorted(places, ends - scale, "right") - first_indices
    )


def _equal_context_pairs(
    places: np.ndarray, contexts: np.ndarray, scale: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions whose context next occurs at a distance in (scale, 2 * scale], and those distances.

    Results are sorted by distance, then position.
    """
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    distances = np.diff(places)
    pairs = np.flatnonzero(
        (contexts[1:] == contexts[:-1]) & (scale < distances) & (distances <= 2 * scale)
    )
    pairs = pairs[np.lexsort((places[pairs], distances[pairs]))]
    return places[pairs], distances[pairs]


def _confirm(
    symbols: np.ndarray, places: np.ndarray, periods: np.ndarray, scale: int
) -> np.ndarray:
    """Verify candidates and return their runs. A run's candidates are at most a period apart and checked as a group."""
    is_group_start = (np.diff(periods, prepend=0) != 0) | (
        np.diff(places, prepend=0) > periods
    )
    first_pos = places[is_group_start]
    last_pos = places[np.roll(is_group_start, -1)]
    periods = periods[is_group_start]
    # A run extending a full period further in either direction would have produced another candidate.
    lower = np.maximum(first_pos - periods, 0)
    upper = np.minimum(last_pos + 2 * scale + periods, len(symbols) - periods)
    indices = concat_ranges(lower, upper - lower)
    shifts = np.repeat(periods, upper - lower)
    is_match = symbols[indices] == symbols[indices + shifts]
    is_match[np.cumsum(upper - lower) - 1] = False
    starts, ends = _true_ranges(is_match)
    return _ranges_to_runs(indices[starts], ends - starts, shifts[starts])
