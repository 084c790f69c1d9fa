"""An FM-index over the word ids of one shard, built and searched within a task.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). All queries
are vectorized, so thousands of phrases can be searched at once.
"""

from __future__ import annotations

import numpy as np

from spendsift.llm.batches import sizes_to_offsets, find_run_starts


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & mask
        )


class WaveletTree:
    """A wavelet tree for rank queries on a symbol sequence, stored as one bit vector per level.

    Uses the pointer-free layout from Claude and Navarro, "The Wavelet Matrix" (2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            goes_right = symbols & (1 << bit) != 0
            self._levels.append(RankBitVector(goes_right))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        # Partitioning on the least significant bit first keeps the leaves sorted by symbol.
        self.smaller = sizes_to_offsets(np.bincount(symbols, minlength=alphabet_size))

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for bit, level in enumerate(self._levels):
            positions = self._descend(level, positions, symbols & (1 << bit) != 0)
        return positions - self.smaller[symbols]

    def at(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its rank at that position."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in enumerate(self._levels):
            goes_right = level.at(positions)
            symbols += goes_right * (1 << bit)
            positions = self._descend(level, positions, goes_right)
        return symbols, positions - self.smaller[symbols]

    @staticmethod
    def _descend(
        level: RankBitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        ones = level.rank(positions)
        return np.where(goes_right, level.zeros + ones, positions - ones)


class FmIndex:
    """A phrase index over symbols from 1 to ``alphabet_size - 1``. The text is not stored."""

    def __init__(self, text: np.ndarray, alphabet_size: int, sample_every: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text, alphabet_size)
        is_sampled = suffix_array % sample_every == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], alphabet_size)
        self._sampled_rows = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first suffix array row and match count, using backward search.

        Phrase ``i`` is ``symbols[starts[i] : starts[i] + lengths[i]]``.
        """
        bounds = np.tile([[0], [self._size]], len(starts))
        active = np.flatnonzero(lengths > 0)
        matched_length = 0
        while len(active):
            matched_length += 1
            symbol = symbols[starts[active] + lengths[active] - matched_length]
            ranks = self._preceding.rank(symbol, bounds[:, active])
            bounds[:, active] = self._preceding.smaller[symbol] + ranks
            active = active[(ranks[0] < ranks[1]) & (lengths[active] > matched_length)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled_rows.at(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.at(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._preceding.smaller[symbols] + ranks
            steps += 1
        return positions


def build_suffix_array(text: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique zero sentinel.

    The first pass sorts on as many symbols as fit in an int64. Each later pass doubles the prefix
    length and sorts only the suffixes that are still tied.
    """
    size = len(text)
    symbol_bits = max(1, (alphabet_size - 1).bit_length())
    prefix_length = min(63 // symbol_bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: size - offset] |= text[offset:]
    suffixes = np.arange(size)
    rows = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = sorted_suffixes = suffixes[rows][order]
        run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(run_starts, append=len(rows))
        ranks[sorted_suffixes] = np.repeat(rows[run_starts], run_lengths)
        rows = rows[np.repeat(run_lengths > 1, run_lengths)]
        keys = ranks[suffixes[rows]] * size + ranks[suffixes[rows] + prefix_length]
        prefix_length *= 2
    return suffixes
