"""Compute the CRC-32 of every word n-gram in a text in a single pass.

A CRC is linear over GF(2): ``crc(A + B) = shift(crc(A), len(B)) ^ crc(B)``, where ``shift`` feeds
that many zero bytes through the register. The CRC of any substring can therefore be derived from
the prefix CRCs at its two ends: shift the start CRC by the substring's length, then XOR the two.
"""

from collections.abc import Sequence
from itertools import accumulate, chain
from zlib import crc32

import numpy as np

# The CRC-32 polynomial in reflected (bit-reversed) form.
POLYNOMIAL = 0xEDB88320
SEPARATOR = b" "
# Shift lengths are processed one digit of this many bits at a time. Six digits cover any text.
_DIGIT_BITS = 6
_DIGITS = 6


class CrcShifter:
    """Advances an array of CRC registers by any number of zero bytes.

    Shifting is a linear map, so each of a register's four bytes gets its own lookup table.
    """

    def __init__(self) -> None:
        identity = np.arange(256, dtype=np.uint32) << np.uint32([[0], [8], [16], [24]])
        step = identity
        for _ in range(8):
            step = step >> 1 ^ (step & 1) * np.uint32(POLYNOMIAL)
        self._tables = []
        for _ in range(_DIGITS):
            digit_tables = [identity]
            for _ in range(2**_DIGIT_BITS):
                digit_tables.append(_apply_lookup_table(digit_tables[-1], step.ravel()))
            step = digit_tables.pop()
            self._tables.append(np.ravel(digit_tables))

    def shift(self, registers: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        for table in self._tables:
            if not np.any(n_bytes):
                break
            n_bytes, digits = np.divmod(n_bytes, 2**_DIGIT_BITS)
            registers = _apply_lookup_table(registers, table, digits * 1024)
        return registers


class PrefixCrcs:
    """Prefix CRCs at the start and end of each word in a batch of texts.

    Every word is preceded by one space, and the texts are scanned as a single stream. This is safe
    because the bytes before a substring cancel out of its CRC.
    """

    def __init__(self, texts: Sequence[Sequence[bytes]], shifter: CrcShifter) -> None:
        words = list(chain.from_iterable(texts))
        running_crcs = accumulate(
            words, lambda crc, word: crc32(SEPARATOR + word, crc), initial=0
        )
        crcs = np.fromiter(running_crcs, np.uint32, len(words) + 1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._shifter = shifter
        self._texts = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        self._ends = np.cumsum(lengths + len(SEPARATOR))
        self._starts = self._ends - lengths
        self._at_ends = crcs[1:]
        self._at_starts = shifter.shift(crcs[:-1], len(SEPARATOR)) ^ np.uint32(
            crc32(SEPARATOR)
        )

    def runs(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and CRC of every n-gram of ``n_words`` words within a text."""
        n_candidates = max(len(self._texts) - n_words + 1, 0)
        first = np.flatnonzero(self._texts[:n_candidates] == self._texts[n_words - 1 :])
        last = first + n_words - 1
        shifted = self._shifter.shift(
            self._at_starts[first], self._ends[last] - self._starts[first]
        )
        return self._texts[first], self._at_ends[last] ^ shifted


def _apply_lookup_table(
    registers: np.ndarray, table: np.ndarray, offsets: np.ndarray | int = 0
) -> np.ndarray:
    result = np.zeros_like(registers)
    for byte_index in range(4):
        result ^= table.take(
            (registers >> 8 * byte_index & 255) + (offsets + 256 * byte_index)
        )
    return result
