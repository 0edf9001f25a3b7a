"""FM-index over an integer sequence, with vectorized multi-pattern search."""

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The input must end in its only 0."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied_rows = np.arange(size)
    ranks = np.zeros(size, np.int64)
    keys = symbols.astype(np.int64) << 32 | np.append(symbols[1:], 0)
    prefix_length = 2
    while len(tied_rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[tied_rows[sort_order]]
        suffix_array[tied_rows] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(tied_rows * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_rows = tied_rows[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


class RankBitVector:
    """Bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        popcounts = np.bitwise_count(self.words).astype(np.int64)
        self.ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next wavelet tree level, where all zeros precede all ones."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class FMIndex:
    """Burrows-Wheeler transform (BWT) stored in a wavelet tree, with every 16th text position sampled.

    The tree is stored level by level and splits on the least significant bit first, which leaves its leaves in
    symbol order. Descending from a row with a symbol therefore ends at the count of all smaller symbols plus that
    symbol's rank before the row. This is the LF mapping, which steps one position backward in the text.
    """

    def __init__(self, symbols: np.ndarray):
        """Build the index from a sequence of positive 32-bit integers."""
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(symbols)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self.size = len(symbols)
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]
        self.levels = []
        bwt = symbols[suffixes - 1]
        for level in range(int(symbols.max()).bit_length()):
            bits = (bwt & 1 << level) != 0
            self.levels.append(RankBitVector(bits))
            bwt = np.concatenate([bwt.compress(~bits), bwt.compress(bits)])

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and row count of each pattern ``symbols[start:start + length]`` by backward search.

        Symbols that do not occur in the indexed sequence must be encoded as 0.
        """
        num_missing_before = np.concatenate([[0], np.cumsum(symbols == 0)])
        can_match = num_missing_before[starts + lengths] == num_missing_before[starts]
        bounds = np.stack([np.zeros(len(starts), np.int64), self.size * can_match])
        active = np.flatnonzero(can_match)
        for num_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > num_matched)
                & (bounds[0, active] < bounds[1, active])
            ]
            query_symbols = symbols[starts[active] + lengths[active] - 1 - num_matched]
            rows = bounds[:, active]
            for level, bit_vector in enumerate(self.levels):
                rows = bit_vector.descend(rows, query_symbols >> level & 1)
            bounds[:, active] = rows
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by applying the LF mapping until a sampled position is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = rows[~is_sampled]
            steps = steps + 1
            for bit_vector in self.levels:
                rows = bit_vector.descend(rows, bit_vector.at(rows))
        return positions
