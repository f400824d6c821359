"""Sort a bucket's suffixes using mergesort with hash comparisons, and verify the result against the raw bytes.

Two suffixes are compared by finding their longest common prefix (LCP, or longest common extension) with a binary
search over polynomial hashes, then comparing the next byte. Only the first `depth` bytes of a suffix are
considered. Comparisons are vectorized across each merge level.
"""

from collections.abc import Callable

import numpy as np

from surgewatch.llm.hashing import GOLDEN_RATIO_64, PrefixHashes
from surgewatch.llm.ragged import enumerate_repeats

CommonExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_HASH_COMPARISONS_PER_STEP = 1 << 14
_BYTES_PER_STEP = 1 << 20


def sort_suffixes(
    data: np.ndarray,
    suffixes: np.ndarray,
    run_lengths: np.ndarray,
    depth: int,
    odd_base: int = GOLDEN_RATIO_64,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each run of `suffixes`, given as offsets into `data` with at least `depth` bytes remaining.

    Return the suffix array and each entry's LCP length with its predecessor (0 for the first entry of a run).
    If verification fails because of a hash collision, fall back to sorting with direct byte comparisons.
    """
    _, pos_in_run = enumerate_repeats(run_lengths)
    non_first = np.flatnonzero(pos_in_run > 0)
    exact_lcp = _byte_extension(data, depth)
    for lcp_fn in (_hash_extension(PrefixHashes(data, odd_base), depth), exact_lcp):
        suffix_array = _mergesort(data, suffixes, pos_in_run, depth, lcp_fn)
        lcp = np.zeros(len(suffix_array), np.int64)
        lcp[non_first] = lcp_fn(suffix_array[non_first - 1], suffix_array[non_first])
        if _verify_order_and_lcp(
            data,
            suffix_array[non_first - 1],
            suffix_array[non_first],
            lcp[non_first],
            depth,
            exact_lcp,
        ):
            break
    return suffix_array, lcp


def _mergesort(
    data: np.ndarray,
    suffixes: np.ndarray,
    pos_in_run: np.ndarray,
    depth: int,
    lcp_fn: CommonExtensionFn,
) -> np.ndarray:
    """Sort each run with a bottom-up mergesort.

    Each right-half element is ranked by binary search in the left half, which then fills the remaining slots.
    """
    width = 1
    while width <= pos_in_run.max(initial=0):
        in_right = (pos_in_run & width) > 0
        right_idx = np.flatnonzero(in_right)
        right_suffixes = suffixes[right_idx]
        pos_in_half = pos_in_run[right_idx] & (width - 1)
        high = right_idx - pos_in_half
        low = high - width
        active = np.arange(len(right_idx))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            a, b = suffixes[middle], right_suffixes[active]
            compare_offset = np.minimum(lcp_fn(a, b), depth - 1)
            in_order = data[a + compare_offset] <= data[b + compare_offset]
            low[active[in_order]] = middle[in_order] + 1
            high[active[~in_order]] = middle[~in_order]
            active = active[low[active] < high[active]]
        merged = np.full_like(suffixes, -1)
        # Ranks are non-decreasing unless hashes collide. The running maximum keeps output slots unique even then.
        merged[np.maximum.accumulate(low) + pos_in_half] = right_suffixes
        merged[merged < 0] = suffixes[~in_right]
        suffixes, width = merged, 2 * width
    return suffixes


def _hash_extension(hashes: PrefixHashes, depth: int) -> CommonExtensionFn:
    def search_lcp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.full(len(a), depth)
        mismatches = np.flatnonzero(hashes.of(a, depth) != hashes.of(b, depth))
        a, b = a[mismatches], b[mismatches]
        scale_a = hashes.inverse_powers[a]
        scale_b = hashes.inverse_powers[b]
        start_diff = hashes.sums[a] * scale_a - hashes.sums[b] * scale_b
        match_len = np.zeros(len(a), np.int64)
        remaining = depth
        while remaining > 1:
            step = remaining // 2
            sums = hashes.sums[step:]
            match_len += step * (
                sums[a + match_len] * scale_a - sums[b + match_len] * scale_b
                == start_diff
            )
            remaining -= step
        lcp[mismatches] = match_len
        return lcp

    return _batch_extension(search_lcp, _HASH_COMPARISONS_PER_STEP)


def _byte_extension(data: np.ndarray, depth: int) -> CommonExtensionFn:
    windows = np.lib.stride_tricks.sliding_window_view(data, depth)

    def scan_lcp(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first_mismatch = (windows[a] != windows[b]).argmax(axis=1)
        return np.where(
            data[a + first_mismatch] != data[b + first_mismatch], first_mismatch, depth
        )

    return _batch_extension(scan_lcp, max(1, _BYTES_PER_STEP // depth))


def _batch_extension(lcp_fn: CommonExtensionFn, batch_size: int) -> CommonExtensionFn:
    def compute_in_batches(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = np.empty(len(a), np.int64)
        for start in range(0, len(a), batch_size):
            lcp[start : start + batch_size] = lcp_fn(
                a[start : start + batch_size], b[start : start + batch_size]
            )
        return lcp

    return compute_in_batches


def _verify_order_and_lcp(
    data: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    lcp: np.ndarray,
    depth: int,
    exact_lcp: CommonExtensionFn,
) -> bool:
    """Return whether adjacent suffixes `a` and `b` are in order and share a prefix of exactly `lcp` bytes.

    Most LCP values follow from a matching first byte and the LCP of (a + 1, b + 1), so few need a full comparison.
    """
    compare_offset = np.minimum(lcp, depth - 1)
    if np.any((lcp < depth) & (data[a + compare_offset] >= data[b + compare_offset])):
        return False
    pair_by_offset = np.zeros(len(data) + 1, np.int32)
    pair_by_offset[a] = np.arange(len(a))
    next_pair = pair_by_offset[a + 1]
    implied = (
        (a[next_pair] == a + 1)
        & (b[next_pair] == b + 1)
        & (lcp[next_pair] >= lcp - 1)
        & (data[a] == data[b])
    )
    return np.array_equal(exact_lcp(a[~implied], b[~implied]), lcp[~implied])
