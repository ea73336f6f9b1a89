"""An FM-index (Ferragina and Manzini, FOCS 2000) for batch search over many short sequences.

The index stores neither the text nor its suffix array, only the Burrows-Wheeler transform in a
wavelet tree and the longest common prefix (LCP) array. Matching statistics are computed by backward
search, falling back to the parent interval on a mismatch (Ohlebusch, Gog and Kügel,
SPIRE 2010). Each search step is vectorised across all sequences.
"""

import numpy as np

END = 0


class RankBitVector:
    """A bit vector for rank queries. Each 32-bit word is stored with the count of preceding ones."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.pad(bits, (0, 32 - len(bits) % 32))
        words = np.packbits(padded, bitorder="little").view("<u4").astype(np.int64)
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._words = (np.cumsum(popcounts) - popcounts) << 32 | words
        self.zeros = len(bits) - int(popcounts.sum())

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        words = self._words[positions >> 5]
        return (words >> 32) + np.bitwise_count(words & ((1 << (positions & 31)) - 1))


class WaveletTree:
    """A pointerless wavelet tree: one bit vector per level, with all left children first.

    Levels partition the symbols from the least significant bit up, so the final order is sorted.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping)."""
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.zeros + ones - zeros)
        return positions


class RangeMinTree:
    """A segment tree for finding the next value below a bound. The values must end with a zero."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = 1 << len(values).bit_length()
        levels = [np.pad(values, (0, self._leaves - len(values)))]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        self._nodes = np.concatenate([levels[-1], *reversed(levels)])

    def first_below(self, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        nodes = starts + self._leaves
        active = np.arange(len(starts))
        while len(active := active[self._nodes[nodes[active]] >= bounds[active]]):
            next_nodes = nodes[active] + 1
            nodes[active] = next_nodes // (next_nodes & -next_nodes)
        active = np.arange(len(starts))
        while len(active := active[nodes[active] < self._leaves]):
            left_children = 2 * nodes[active]
            nodes[active] = left_children + (
                self._nodes[left_children] >= bounds[active]
            )
        return nodes - self._leaves


class FMIndex:
    """An FM-index over `text`, which holds sequences of positive symbols, each ending in `END`.

    Duplicate sequences are indexed once and flagged in `is_repeated`.
    """

    def __init__(self, text: np.ndarray, is_repeated: np.ndarray) -> None:
        suffix_array, self._shared = _build_suffix_array(text)
        self._size = len(text)
        self._top_symbol = int(text.max())
        self._transform = WaveletTree(text[suffix_array - 1])
        lengths = np.diff(np.flatnonzero(text == END), prepend=-1)
        self._repeated = RankBitVector(np.repeat(is_repeated, lengths)[suffix_array])
        self._ahead, self._behind = RangeMinTree(self._shared), RangeMinTree(
            self._shared[::-1]
        )

    def matching_statistics(self, text: np.ndarray, threshold: int = 1) -> np.ndarray:
        """Return the length of the longest repeated match starting at each position of `text`.

        A match must occur at least twice in the index, because indexed sequences match themselves.
        Lengths below `threshold` may be reported as zero: the search of a sequence stops early once
        it can no longer reach the threshold.
        """
        statistics = np.zeros(len(text), np.int32)
        seq_ends = np.flatnonzero(text == END)
        seq_starts = np.concatenate([[0], seq_ends[:-1] + 1])
        match_starts = seq_ends.copy()
        lengths = np.zeros(len(seq_ends), np.int64)
        intervals = np.tile([[0], [self._size]], len(seq_ends))
        active = np.arange(len(seq_ends))
        while True:
            remaining = match_starts[active] - seq_starts[active]
            active = active[
                (remaining > 0) & (remaining + lengths[active] >= threshold)
            ]
            if not len(active):
                return statistics
            symbols = text[match_starts[active] - 1].astype(np.int64)
            next_intervals = self._transform.sorted_position(
                symbols, intervals.take(active, axis=1)
            )
            is_match = (self._occurrences(next_intervals) >= 2) & (
                symbols <= self._top_symbol
            )
            extended = active[is_match]
            failed = active[~is_match]
            skipped = failed[lengths[failed] == 0]
            shortened = failed[lengths[failed] > 0]
            intervals[:, extended] = next_intervals[:, is_match]
            lengths[extended] += 1
            match_starts[extended] -= 1
            statistics[match_starts[extended]] = lengths[extended]
            match_starts[skipped] -= 1
            intervals[:, shortened], lengths[shortened] = self._enclosing(
                *intervals[:, shortened]
            )

    def _occurrences(self, intervals: np.ndarray) -> np.ndarray:
        low, high = intervals + self._repeated.ones_before(intervals)
        return high - low

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's parent LCP interval and the length of its common prefix."""
        lengths = np.maximum(self._shared[low], self._shared[high])
        intervals = np.tile([[0], [self._size]], len(lengths))
        non_root = lengths > 0
        intervals[0, non_root] = self._size - self._behind.first_below(
            self._size - low[non_root], lengths[non_root]
        )
        intervals[1, non_root] = self._ahead.first_below(
            high[non_root], lengths[non_root]
        )
        return intervals, lengths


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its LCP array by prefix doubling.

    Each `END` is treated as a unique symbol, so comparisons never cross a sequence boundary.
    """
    is_end = text == END
    keys = np.where(is_end, np.cumsum(is_end), text.astype(np.int64) + is_end.sum())
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(len(text), np.int32)
        ranks[suffix_array] = np.cumsum(np.diff(keys[suffix_array], prepend=0) > 0)
        if ranks[suffix_array[-1]] == len(text):
            break
        span = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks)
        keys = ranks.astype(np.int64) << 32
        keys[:-span] |= ranks[span:]
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))
