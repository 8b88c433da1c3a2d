"""Words and their hashes, computed over whole Arrow string columns with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Python's ``bytes.split()`` splits
on exactly these six.
"""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator
from functools import cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carestar.session import work_root

WHITE_BYTES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_values(lower: bool) -> np.ndarray:
    values = stream(7, 256)
    if lower:
        values[65:91] = values[97:123]
    values[list(WHITE_BYTES)] = 0
    return values


class WordHasher:
    """64-bit hashes of all words of a string column, without Python objects per word.

    ``lower`` folds A-Z, and only these, to lower case first.
    """

    def __init__(self, lower: bool = False):
        self._values = _byte_values(lower)
        self._white = np.zeros(256, dtype=bool)
        self._white[list(WHITE_BYTES)] = True
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _reserve(self, n: int) -> None:
        if n > len(self._up):
            self._up, self._down = _powers(_BASE, n), _powers(_INVERSE, n)

    def blocks(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, word hashes, word offsets by row) for blocks of about 1 MB of text.

        ``offsets`` has one entry more than the block has rows. A null text has no words.
        """
        data, ends = column_bytes(column)
        first = 0
        while first < len(column):
            last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(column))
            hashes, offsets = self._words(data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
            yield first, hashes, offsets
            first = last

    def _words(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64)
        self._reserve(len(data))
        inside = ~self._white[data]
        before = np.empty_like(inside)
        before[0] = False
        before[1:] = inside[:-1]
        before[ends[:-1][ends[:-1] < len(data)]] = False
        starts = np.flatnonzero(inside & ~before)
        offsets = np.searchsorted(starts, ends)
        if not len(starts):
            return np.zeros(0, dtype=np.uint64), offsets
        sums = np.add.reduceat(self._values[data] * self._up[:len(data)], starts)
        return mix(sums * self._down[starts]), offsets


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``len + 1`` offsets of its rows; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, dtype=np.uint8), ends
    return np.frombuffer(data, dtype=np.uint8), ends


@cache
def load_tokenizer(path: str, special_as_text: bool = False):
    """A tokenizer without truncation and padding, loaded once for all tasks of a worker.

    A tokenizer that is dropped leaves some 30 MB behind in the threads that used
    it, so a new one for every task would fill a long-lived worker's memory.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = special_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def free_memory() -> None:
    """Give memory that is no longer used back to the system, where the C library can.

    It otherwise keeps most of it for later. Spark's workers outlive their tasks, so
    idle ones would take that room from the executor they belong to.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def frees_memory(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function over a task's batches, which leaves no unused memory in the worker when the task ends."""
    @wraps(run)
    def freed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            free_memory()

    return freed


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a new table in the session's shared folder: computed once, and safe from lost executors."""
    path = f"{work_root(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
