"""Per-shard suffix arrays, and the sorted index into which several shards are merged."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadpulse.llm.arrays import run_start_mask

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
_LANE = 32


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a zero-padded little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``data`` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes with the same first ``depth`` bytes form a group and share a rank. Each round sorts
    only the groups that still have several members, by the rank ``depth`` bytes further on.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, got {size}")
    slots = positions = np.arange(size)
    # Including the length sorts a short suffix before one that continues with zero bytes.
    length_and_position = (
        np.minimum(size - positions, _INITIAL_DEPTH) << _POSITION_BITS | positions
    )
    spare_bits = 64 - 8 * _INITIAL_DEPTH
    keys = uint64_windows(data).byteswap() >> spare_bits << spare_bits
    keys |= length_and_position.view(np.uint64)
    rank = np.zeros(size + 1, np.int64)
    depth = _INITIAL_DEPTH
    while len(keys):
        keys.sort()
        suffixes = (keys & MAX_SHARD_BYTES).view(np.int64)
        is_first = run_start_mask(keys >> _POSITION_BITS)
        rank[suffixes] = groups = np.maximum.accumulate(slots * is_first) + 1
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (
            groups[tied] << _POSITION_BITS | rank[suffixes + depth]
        ) << _POSITION_BITS | suffixes
        depth *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:size] - 1] = positions
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Build the longest common prefix (LCP) array of ``suffix_array``, capped at ``max_lcp`` bytes.

    Each suffix is compared with its predecessor in sorted order. Its LCP is at most one less than
    that of the previous text position (Kasai et al., 2001), so comparison resumes from there. The
    scan is vectorized over many short lanes of the text.
    """
    size, words = len(data), uint64_windows(data)
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int64)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    n_matched = np.zeros(size // _LANE + 1, np.int64)
    for step in range(min(_LANE, size)):
        positions = np.arange(step, size, _LANE)
        prev_positions = predecessors[step::_LANE].copy()
        n_matched = np.maximum(n_matched[: len(positions)] - 1, 0)
        limit = np.minimum(size - np.maximum(positions, prev_positions), max_lcp)
        lanes = np.flatnonzero(n_matched < limit)
        while len(lanes):
            offsets = n_matched[lanes]
            diff_bits = (
                words[positions[lanes] + offsets]
                ^ words[prev_positions[lanes] + offsets]
            )
            n_matched[lanes] = offsets = offsets + (
                np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            )
            lanes = lanes[(diff_bits == 0) & (offsets < limit[lanes])]
        lcp[step::_LANE] = n_matched = np.minimum(n_matched, limit)
    return lcp[suffix_array]


class WindowIndex:
    """A sorted index of distinct ``width``-byte windows, each with its owner (first document id)."""

    def __init__(self, width: int):
        self.width = width
        self.windows = np.empty(0, f"S{width}")
        self.owners = np.empty(0, np.int64)

    def add_shard(
        self, data: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Add the windows of ``data`` at ``starts``, and return the first document containing each.

        Shards must be added in ascending order of their ``doc_ids``.
        """
        suffix_array = build_suffix_array(data)
        group_ids = np.cumsum(
            build_lcp_array(data, suffix_array, self.width) < self.width
        )
        window_ids = np.full(len(data), -1, np.int32)
        window_ids[starts] = np.arange(len(starts))
        sorted_ids = window_ids[suffix_array]
        slots = np.flatnonzero(sorted_ids >= 0)
        sorted_ids = sorted_ids[slots]
        is_first = run_start_mask(group_ids[slots])
        owners = np.minimum.reduceat(doc_ids[sorted_ids], np.flatnonzero(is_first))
        distinct_windows = sliding_window_view(data, self.width)[
            starts[sorted_ids[is_first]]
        ]
        owners = self._merge(distinct_windows.view(self.windows.dtype).ravel(), owners)
        owner_by_window = np.empty(len(starts), np.int64)
        owner_by_window[sorted_ids] = owners[np.cumsum(is_first) - 1]
        return owner_by_window

    def _merge(self, windows: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Insert sorted windows by binary search; those already present keep their owner."""
        positions = np.searchsorted(self.windows, windows)
        exists = positions < len(self.windows)
        exists[exists] = self.windows[positions[exists]] == windows[exists]
        owners[exists] = self.owners[positions[exists]]
        self.windows = np.insert(self.windows, positions[~exists], windows[~exists])
        self.owners = np.insert(self.owners, positions[~exists], owners[~exists])
        return owners
