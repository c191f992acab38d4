"""Find repeated substrings using suffix and longest common prefix (LCP) arrays, in linear memory.

The input must be a sequence of non-negative integers terminated by a unique sentinel.
"""

import numpy as np

_COMPARISONS_PER_BATCH = 1 << 20


def find_maximal_repeats(
    symbols: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending start and end offsets for the outermost occurrences of maximal repeats.

    Suffixes that share a prefix form an interval of the suffix array. A suffix's LCP values with its
    two neighbours identify its deepest enclosing interval, and so the longest repeat starting at
    that position. The repeat is maximal unless the one at the previous position extends it to the
    left. Every other occurrence of a repeat is contained in a returned one. Occurrences may overlap.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = build_lcp_array(symbols, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    starts = np.flatnonzero(
        (repeat_lengths >= min_length) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, starts + repeat_lengths[starts]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling: each pass doubles the sorted prefix length and re-sorts only the suffixes
    that are still tied (Larsson and Sadakane, 2007). In prose, few ties remain after two passes.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.zeros(len(symbols), np.int64)
    tied = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[suffix_array[tied]] = np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            ranks[suffix_array[tied]] * len(symbols)
            + ranks[suffix_array[tied] + prefix_length]
        )
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix in ``suffix_array`` and its predecessor.

    If both are preceded by the same symbol, the LCP is one less than at the previous text position.
    The remaining (irreducible) values sum to at most 2n log n
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    previous = suffix_array[:-1]
    current = suffix_array[1:]
    needs_comparison = (symbols[previous] == symbols[current]) & (
        symbols[previous - 1] != symbols[current - 1]
    )
    ends = np.arange(len(symbols))
    ends[current[needs_comparison]] += _match_lengths(
        symbols, previous[needs_comparison], current[needs_comparison]
    )
    return np.maximum.accumulate(ends)[suffix_array] - suffix_array


def _match_lengths(
    symbols: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths for suffix pairs with the same first symbol, using growing windows."""
    lengths = np.ones(len(left_starts), np.int64)
    pending, width = np.arange(len(left_starts)), 1
    while len(pending):
        window = lengths[pending, None] + np.arange(width)
        mismatches = symbols.take(
            left_starts[pending, None] + window, mode="clip"
        ) != symbols.take(right_starts[pending, None] + window, mode="clip")
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        pending = pending[~has_mismatch]
        width = min(2 * width, _COMPARISONS_PER_BATCH // (len(pending) + 1) + 1)
    return lengths
