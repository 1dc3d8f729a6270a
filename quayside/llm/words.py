"""Words of many texts at once, as 64-bit hashes, computed on the raw UTF-8 bytes of an Arrow array.

A word is a run of bytes other than space and the controls 9 to 13; A-Z count as a-z.  Equal
words have equal hashes in every process.  Work arrays cover one piece of about a megabyte, so
memory beyond the result does not depend on how long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
#: Texts handled together by callers that build several arrays per word.
SLICE_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
#: For comparisons that ignore punctuation: only letters, digits and bytes above 127 belong to words.
LETTERS_AND_DIGITS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit integers, so that any bits of the result are usable."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    if n > PIECE_BYTES + 1:
        return _powers(base, n)
    if base not in _tables:
        _tables[base] = _powers(base, PIECE_BYTES + 1)
    return _tables[base]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_hashes(texts: pa.Array, within: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, first)``: text ``i`` has the words ``hashes[first[i]:first[i + 1]]``.

    ``within`` marks the byte values that words are made of.
    """
    raw, offsets = text_bytes(texts)
    hashes, starts_at = [], []
    at = 0
    while at < len(raw):
        end = min(at + PIECE_BYTES, len(raw))
        if end < len(raw):  # cut between words; a longer word gets a longer piece
            gaps = np.flatnonzero(~within[raw[at:end]])
            while not len(gaps) and end < len(raw):
                more = min(end + PIECE_BYTES, len(raw))
                gaps = np.flatnonzero(~within[raw[end:more]]) + (end - at)
                end = more
            if len(gaps) and end < len(raw):
                end = at + int(gaps[-1]) + 1
        piece = raw[at:end]
        inside = within[piece]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        lo, hi = np.searchsorted(offsets, (at, end))
        cuts = offsets[lo:hi] - at  # texts that start within this piece
        begins[cuts] |= inside[cuts]
        cuts = cuts[cuts > 0] - 1
        ends[cuts] |= inside[cuts]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[piece] * _power_table(_ODD, len(piece) + 1)[:-1][: len(piece)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(piece) + 1)[first]))
        starts_at.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts_at), offsets)


def word_endings(texts: pa.Array, first: np.ndarray) -> np.ndarray:
    """The last two bytes of each word, in lower case, as one number; ``first`` is from ``word_hashes``.

    A word of one byte has a space for the other, whatever stands before it.
    """
    raw, offsets = text_bytes(texts)
    lower = _LOWER[raw].astype(np.uint16)
    before = np.concatenate([[32], np.where(_IS_WORD[raw], lower, 32)]).astype(np.uint16)
    before[offsets] = 32
    out, done = np.zeros(first[-1], np.uint16), 0
    for at in range(0, len(raw), PIECE_BYTES):
        end = min(at + PIECE_BYTES, len(raw))
        inside = _IS_WORD[raw[at : min(end + 1, len(raw))]]
        last = inside[: end - at].copy()
        last[: len(inside) - 1] &= ~inside[1:]
        lo, hi = np.searchsorted(offsets, at, side="right"), np.searchsorted(offsets, end, side="right")
        cuts = offsets[lo:hi] - 1 - at  # the last bytes of texts
        last[cuts] |= inside[cuts]
        found = np.flatnonzero(last) + at
        out[done : done + len(found)] = lower[found] << np.uint16(8) | before[found]
        done += len(found)
    return out


class KeyTable:
    """Finds 64-bit keys in a fixed sorted array."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.bits = max(8, int(len(keys)).bit_length() + 2)
        self.guess = np.zeros(1 << self.bits, np.int32)
        self.guess[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return keys >> np.uint64(64 - self.bits)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        at = self.guess[self._slot(keys)].astype(np.int64)
        wrong = np.flatnonzero(self.keys[at] != keys)
        place = np.minimum(np.searchsorted(self.keys, keys[wrong]), len(self.keys) - 1)
        at[wrong] = np.where(self.keys[place] == keys[wrong], place, -1)
        return at


def word_hash(word: str) -> int:
    """The hash that ``word_hashes`` gives this single word."""
    return int(word_hashes(pa.array([word]))[0][0])


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in slices of about ``most`` bytes of text (one row at least)."""
    offsets = text_bytes(batch.column(column))[1]
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``size`` words within each text; a text of fewer words is one run, one without words none."""
    n = np.diff(first)
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_first = np.concatenate([[0], np.cumsum(runs)])
    if not len(hashes):
        return hashes, out_first
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    doc = np.repeat(np.arange(len(n)), runs)
    at = first[:-1][doc] + np.arange(out_first[-1]) - out_first[:-1][doc]
    left = first[1:][doc] - at
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k]
        if k:
            word = np.where(left > k, word, np.uint64(k))  # short texts end early
        total = mix(total * np.uint64(_ODD) + word)
    return total, out_first
