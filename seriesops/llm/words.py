"""Words of whole Arrow text columns as NumPy offsets and hashes, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Text that is worked on at once: its arrays stay in the processor's cache.
BLOCK_BYTES = 1 << 20
#: Bytes up to which ``run_hashes`` tells all words apart; far longer ones can differ in a pattern that it does not see.
LONG_WORD = 256
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def word_table(separators: bytes) -> np.ndarray:
    """For each byte whether it belongs to a word, where words are what stands between separators."""
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    return table


#: Words between white space: every byte but space and the controls 0x09 to 0x0D.
SPACED = word_table(b"\t\n\x0b\x0c\r ")
#: Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: A-Z to a-z, all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return LOWER[data]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """A-Z and the capitals of Western European languages in lower case."""
    out = LOWER[data]
    at = np.flatnonzero(data[:-1] == 0xC3) + 1
    out[at[(data[at] >= 0x80) & (data[at] <= 0x9E) & (data[at] != 0x97)]] += 32
    return out


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** n at least, kept from one call to the next."""
    if len(_POWERS.get(base, ())) <= n:
        out = np.full(n + 1, base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base]


_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each pair, from one running sum over all values.

    Meant for runs of up to a few hundred values.
    """
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(_MULTIPLIER, n)[:n], dtype=np.uint64, out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers(_INVERSE, n)[starts] + (ends - starts).astype(np.uint64))


@dataclass
class TextBlock:
    """Some rows of a text column: their bytes, and the byte range of every word."""

    data: np.ndarray  #: bytes of all rows
    offsets: np.ndarray  #: row r is data[offsets[r]:offsets[r + 1]]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  #: words of row r are first[r] to first[r + 1]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = run_hashes(_CODES[self.data], self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_WORD).tolist():
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]])
        return out

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string or binary column; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> TextBlock:
    inside = table[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return TextBlock(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def text_blocks(
    batch: pa.RecordBatch, column: str, table: np.ndarray, lower: Callable[[np.ndarray], np.ndarray] | None = None, most: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut a batch into runs of rows of about ``most`` bytes of text (one row at least), split into words."""
    data, offsets = column_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        own = data[offsets[row] : offsets[to]]
        yield batch.slice(row, to - row), split_words(lower(own) if lower else own, offsets[row : to + 1] - offsets[row], table)
        row = to
