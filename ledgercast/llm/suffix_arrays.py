"""Build a shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array.

See Nong, Zhang and Chan (2009) for SA-IS, and Karkkainen, Manzini and Puglisi (2009) for PLCP.
"""

import numpy as np

from ledgercast.llm.arrays import sliding_uint64_view, ranges

_PENDING = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of an array of small non-negative integers, in lexicographic order."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _is_s_type(text)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    suffix_array = _induced_sort(
        text, is_s_type, lms_positions[text[lms_positions].argsort(kind="stable")]
    )
    if len(lms_positions) < 2:
        return suffix_array
    lms_order = (is_lms.cumsum(dtype=np.int32) - 1)[suffix_array[is_lms[suffix_array]]]
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names[lms_order[-1]] + 1 < len(lms_positions):
        lms_order = build_suffix_array(names)
    return _induced_sort(text, is_s_type, lms_positions[lms_order])


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the LCP length of its suffix and that suffix's predecessor in ``suffix_array``.

    If both suffixes are preceded by the same byte, the value is reducible: it is one less than at the previous
    position. Only the irreducible positions are compared directly.
    """
    size = len(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_byte = np.concatenate([[-1], text[:-1], [-2]], dtype=np.int16)
    active = np.flatnonzero(prev_byte[:size] != prev_byte[predecessors])

    uint64_view = sliding_uint64_view(text.tobytes())
    match_ends = np.zeros(size, np.int32)
    pos, pred_pos = active, predecessors[active]
    while len(active):
        diff_bits = uint64_view[pos] ^ uint64_view[pred_pos]
        equal_bytes = np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
        equal_bytes = np.minimum(equal_bytes, size - np.maximum(pos, pred_pos))
        match_ends[active] = pos + equal_bytes
        still_matching = equal_bytes == 8
        active = active[still_matching]
        pos = pos[still_matching] + 8
        pred_pos = pred_pos[still_matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes, which sort before the next suffix. A run of equal symbols takes its last symbol's type."""
    run_ends = np.flatnonzero(np.append(text[:-1] != text[1:], True))
    return np.repeat(
        np.append(text[:-1] < text[1:], False)[run_ends], np.diff(run_ends, prepend=-1)
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Assign each LMS substring its dense rank in ``lms_order``, so that equal substrings share a name."""
    # The last substring extends to the end of the text, so it is always unique.
    starts = lms_positions[lms_order]
    lengths = np.append(np.diff(lms_positions) + 1, 0)[lms_order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    lengths = lengths[same_length]
    mismatches = (
        text[ranges(starts[same_length], lengths)]
        != text[ranges(starts[same_length + 1], lengths)]
    )
    differs[same_length] = (
        np.diff(mismatches.cumsum(dtype=np.int32)[lengths.cumsum() - 1], prepend=0) > 0
    )
    names = np.zeros(len(lms_positions), np.int32)
    names[lms_order[1:]] = differs.cumsum()
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Place the sorted LMS suffixes in their buckets, then induce the L-type suffixes and from those the S-type."""
    size, bucket_sizes = len(text), np.bincount(text)
    bucket_heads = bucket_sizes.cumsum() - bucket_sizes
    n_l_type = np.bincount(text[~is_s_type], minlength=len(bucket_sizes))
    is_l_slot = np.repeat(
        np.tile([True, False], len(bucket_sizes)),
        np.column_stack([n_l_type, bucket_sizes - n_l_type]).ravel(),
    )

    # Position 0 has no predecessor to induce, so it doubles as the empty-slot sentinel.
    slots = np.where(is_l_slot, np.int32(_PENDING), np.int32(0))
    _append_to_buckets(slots, bucket_heads + n_l_type, text[sorted_lms], sorted_lms)
    _append_to_buckets(slots, bucket_heads, text[-1:], np.array([size - 1]))
    symbols = text[:-1].astype(np.int32)
    prev_bucket = np.full(size, -1, np.int32)
    prev_bucket[1:] = np.where(is_s_type[:-1], -1, symbols)
    _scan(slots, bucket_heads, prev_bucket)

    slots = np.where(is_l_slot, slots, _PENDING)[::-1].copy()
    prev_bucket[1:] = np.where(is_s_type[:-1], symbols, -1)
    _scan(slots, size - bucket_sizes.cumsum(), prev_bucket)
    return slots[::-1]


def _scan(slots: np.ndarray, cursors: np.ndarray, prev_bucket: np.ndarray) -> None:
    """Scan the slots and append each suffix's predecessor in the text to its bucket, unless that bucket is -1.

    All slots before the first pending one are final, so they are processed in one vectorized step.
    """
    n_done, lookahead = 0, 256
    while n_done < len(slots):
        ready = slots[n_done : n_done + lookahead]
        if ready[first_pending := ready.argmin()] == _PENDING:
            ready = ready[:first_pending]
        n_done = n_done + len(ready)
        lookahead = 3 * len(ready) + 256
        buckets = prev_bucket.take(ready)
        (inducing,) = (buckets >= 0).nonzero()
        sort_keys = buckets.take(inducing).astype(np.int64) << 32 | inducing
        sort_keys.sort()
        _append_to_buckets(
            slots, cursors, sort_keys >> 32, ready.take(sort_keys & 0xFFFFFFFF) - 1
        )


def _append_to_buckets(
    slots: np.ndarray, cursors: np.ndarray, buckets: np.ndarray, positions: np.ndarray
) -> None:
    """Write ``positions``, which must be sorted by bucket, at their buckets' cursors and advance the cursors."""
    slot_indices = (
        cursors.take(buckets) + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    )
    slots[slot_indices] = positions
    cursors[buckets] = slot_indices + 1
