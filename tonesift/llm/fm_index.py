"""An FM-index over one shard of word sequences. Every step is vectorized across all sequences."""

import numpy as np

END = 0

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A symbol sequence stored as a wavelet matrix, with one packed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        alphabet = np.arange(symbols.max() + 1)
        for bit in range(int(symbols.max()).bit_length()):
            ones = symbols & (1 << bit) > 0
            words = np.packbits(
                np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little"
            ).view("<u8")
            self._levels.append(
                (words, np.r_[0, np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            )
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])
        self._length = len(symbols)
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (words, ones_before) in enumerate(self._levels):
            word = positions >> 6
            ones = ones_before[word] + np.bitwise_count(
                words[word] & _LOW_BIT_MASKS[positions & 63]
            )
            positions = np.where(
                symbols & (1 << bit),
                self._length - ones_before[-1] + ones,
                positions - ones,
            )
        return positions


class FMIndex:
    """``END``-terminated sequences of positive symbols, stored as a wavelet tree of their Burrows-Wheeler transform.

    Neither the text nor its suffix array is stored. The longest common prefix (LCP) array is retained
    so that a failed search can shorten its match instead of restarting (Ohlebusch et al., 2010).
    """

    def __init__(self, symbols: np.ndarray):
        suffixes, lcp = _build_suffix_and_lcp_arrays(symbols)
        self._transform = WaveletTree(symbols[suffixes - 1])
        self._first_rows = np.r_[0, np.cumsum(np.bincount(symbols))]
        self._common = np.r_[-1, lcp, -1].astype(np.int32)
        self._enclosing = np.stack(
            [_nearest_smaller(self._common, -1), _nearest_smaller(self._common, 1)]
        )

    def matching_statistics(
        self, symbols: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position in the sequences ``symbols``.

        A match for sequence ``i`` must occur at least ``min_counts[i]`` times in the index. Use a minimum
        of two to exclude self-matches for a sequence that is itself indexed.
        """
        longest = np.zeros(len(symbols), np.int32)
        pos = np.flatnonzero(symbols == END) - 1
        length = np.zeros(len(pos), np.int32)
        rows = np.repeat([[0], [self._first_rows[-1]]], len(pos), axis=1)
        while (active := symbols[pos] != END).any():
            pos = pos[active]
            length = length[active]
            min_counts = min_counts[active]
            rows = rows.compress(active, axis=1)
            extended = self._first_rows[symbols[pos]] + self._transform.rank(
                symbols[pos], rows
            )
            found = extended[1] - extended[0] >= min_counts
            longest[pos[found]] = length[found] + 1
            pos = pos - (found | (length == 0))
            boundary = np.where(
                self._common[rows[0]] >= self._common[rows[1]], rows[0], rows[1]
            )
            rows = np.where(
                found,
                extended,
                np.where(length == 0, rows, self._enclosing.take(boundary, axis=1)),
            )
            length = np.where(found, length + 1, np.maximum(self._common[boundary], 0))
        return longest


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP array of each suffix with the next.

    Every ``END`` is ranked as a distinct symbol, so matches never cross a sequence boundary.
    """
    n, is_end = len(symbols), symbols == END
    keys = np.where(is_end, np.cumsum(is_end), symbols.astype(np.int64) + n)
    ranks = []
    while True:
        suffixes = np.argsort(keys)
        rank = np.empty(n, np.int32)
        rank[suffixes] = np.r_[0, np.cumsum(np.diff(keys[suffixes]) > 0)]
        if rank[suffixes[-1]] == n - 1:
            break
        keys = rank.astype(np.int64) * n + np.roll(rank, -(2 ** len(ranks)))
        ranks.append(rank)
    lcp = np.zeros(n - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) << level
    return suffixes, lcp


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """Find the index of each interior value's nearest smaller value in direction ``step``. Both ends must be minima."""
    nearest = np.arange(len(values), dtype=np.int32) + step
    pending = np.arange(1, len(values) - 1)
    while (
        pending := pending.compress(values[nearest[pending]] >= values[pending])
    ).size:
        nearest[pending] = nearest[nearest[pending]]
    return nearest
