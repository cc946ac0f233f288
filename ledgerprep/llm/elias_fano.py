"""Rising integer sequences in Elias-Fano form, read by numpy from memory-mapped words."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)
_BYTES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
_PLACES = np.array([[*(i for i in range(8) if byte >> i & 1), *[0] * (8 - byte.bit_count())] for byte in range(256)], np.uint8)


def _nth_bit(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The place of the ``rank``-th (from 0) one in each 64-bit word, found by its byte first."""
    pairs = words - ((words >> _ONE) & np.uint64(0x5555555555555555))
    fours = (pairs & np.uint64(0x3333333333333333)) + ((pairs >> np.uint64(2)) & np.uint64(0x3333333333333333))
    # Byte i holds the number of ones in bytes 0 to i.
    upto = ((fours + (fours >> np.uint64(4))) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _BYTES
    shift = np.bitwise_count(((rank * _BYTES | _TOPS) - upto) & _TOPS).astype(np.uint64) << np.uint64(3)
    rest = rank - (((upto << np.uint64(8)) >> shift) & np.uint64(255))
    return shift.astype(np.int64) + _PLACES[((words >> shift) & np.uint64(255)).astype(np.int64), rest.astype(np.int64)]


class EliasFano:
    """A non-decreasing sequence: low bits packed side by side, high parts in unary.

    Takes about ``2 + log2(universe / length)`` bits a value. All methods take arrays of
    queries. ``words`` is the whole structure as unsigned 64-bit integers.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.length, self._low_bits, n_high = (int(w) for w in words[:3])
        n_low = -(-self.length * self._low_bits // 64) + 1
        self._low = words[3 : 3 + n_low]
        self._high = words[3 + n_low : 3 + n_low + n_high]
        self.size = 3 + n_low + n_high
        ones = np.bitwise_count(self._high).astype(np.int64)
        self._ones = np.concatenate([[0], np.cumsum(ones)])
        self._zeros = np.arange(len(self._ones)) * 64 - self._ones
        self._inverted = ~np.asarray(self._high)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """The words for a non-decreasing array of integers from 0."""
        n = len(values)
        values = values.astype(np.uint64)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = np.zeros(-(-n * low_bits // 64) + 1, np.uint64)
        if low_bits:
            part = values & np.uint64((1 << low_bits) - 1)
            at = np.arange(n, dtype=np.uint64) * np.uint64(low_bits)
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            np.bitwise_or.at(low, word, part << shift)
            over = np.flatnonzero(shift + np.uint64(low_bits) > 64)
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
        places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(((places[-1] if n else 0) // 64 + 1) * 64, np.uint8)
        bits[places] = 1
        high = np.packbits(bits, bitorder="little").view("<u8").astype(np.uint64)
        return np.concatenate([np.array([n, low_bits, len(high)], np.uint64), low, high])

    def _select(self, counts: np.ndarray, words: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Position of the ``rank``-th (from 0) counted bit."""
        word = np.searchsorted(counts, rank, side="right") - 1
        return word * 64 + _nth_bit(words[np.minimum(word, len(words) - 1)], (rank - counts[word]).astype(np.uint64))

    def _low_part(self, index: np.ndarray) -> np.ndarray:
        if not self._low_bits:
            return np.zeros(len(index), np.int64)
        at = index.astype(np.uint64) * np.uint64(self._low_bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        value = self._low[word] >> shift
        # Shifting by 64 is undefined, so the next word moves in two steps.
        value |= (self._low[word + 1] << _ONE) << (np.uint64(63) - shift) if len(self._low) > 1 else np.uint64(0)
        return (value & np.uint64((1 << self._low_bits) - 1)).astype(np.int64)

    def at(self, index: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        if not len(index):
            return np.zeros(0, np.int64)
        high = self._select(self._ones, self._high, index) - index
        return (high << self._low_bits) | self._low_part(index)

    def successor(self, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of the first value at or above each target (``length`` if there is none), and whether it is equal."""
        if not len(target) or not self.length:
            return np.zeros(len(target), np.int64), np.zeros(len(target), bool)
        high = target >> self._low_bits
        zeros = int(self._zeros[-1])
        # Values whose high part is h lie between the h-th and the next zero of the unary part.
        begin = np.where(high > 0, self._select(self._zeros, self._inverted, np.clip(high - 1, 0, zeros - 1)) + 1 - high, 0)
        place = np.where(high > zeros, self.length, np.minimum(begin, self.length))
        end = np.where(high >= zeros, self.length, self._select(self._zeros, self._inverted, np.clip(high, 0, zeros - 1)) - high)
        end = np.minimum(end, self.length)
        after = end.copy()
        low = target & ((1 << self._low_bits) - 1)
        while len(open_ := np.flatnonzero(place < end)):
            # Halve the range until the first low part that is large enough.
            middle = (place[open_] + end[open_]) // 2
            small = self._low_part(middle) < low[open_]
            place[open_[small]] = middle[small] + 1
            end[open_[~small]] = middle[~small]
        equal = place < after
        equal[equal] = self._low_part(place[equal]) == low[equal]
        return place, equal
