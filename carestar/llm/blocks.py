"""Counts over a whole corpus for things that are first numbered within blocks of documents.

A block is a run of documents of about 8 MB, or one longer text. It lists each
of its words, pairs or other keys once, however often they occur, so even the
most common key comes once from each block. The lists are cut by ranges of keys,
equal ranges of all blocks are added up in one task, and the sums return to each
block in the order of its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import column_bytes, free_memory

BLOCK_BYTES = 8 << 20
RANGE_BYTES = 16 << 20
SLICES = "block long, part int, keys binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers, compressed by byte planes."""
    width = next(w for w in (1, 2, 4, 8) if not len(values) or int(values.max()) < 1 << 8 * w)
    return bytes([width]) + zstandard.compress(values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes(), 1)


def unpack(data: bytes, kind: str = "int64") -> np.ndarray:
    width = data[0]
    planes = np.frombuffer(zstandard.decompress(data[1:]), dtype=np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel().astype(kind)


def runs(batches: Iterator[pa.RecordBatch], text: int, size: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.RecordBatch]]:
    """(block, rows) of a task's rows, cut so that the texts of a block have about ``size`` bytes."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        _, ends = column_bytes(batch.column(text))
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
            yield block, batch.slice(first, last - first)
            free_memory()
            block, first = block + 1, last


def parts_for(documents: DataFrame, text: str) -> int:
    """How many ranges of keys are needed for tasks of one size, from the bytes of all texts."""
    size = documents.agg(F.sum(F.octet_length(F.col(text)).cast("long"))).first()[0]
    return (size or 0) // RANGE_BYTES + 1


def sliced(block: int, keys: np.ndarray, counts: np.ndarray, parts: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Rows of ``SLICES``, one for each range of the sorted 64-bit keys of a block."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)
    edges = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for part, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        if b > a:
            yield block, part, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(counts[a:b])


def slice_batch(rows: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["block", "part", "keys", "counts"])


def add_up(slices: DataFrame, measure: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]], names: list[str],
           summary: Callable[[np.ndarray, np.ndarray], list[int]] | None = None) -> DataFrame:
    """For every slice, what ``measure`` makes of the distinct keys of its range and their counts over all blocks.

    ``measure`` returns an array for each of ``names``, aligned with the keys it is
    given. ``summary`` returns numbers about a range as a whole; they come as the
    column of that name, in one of the range's rows.
    """
    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k, "uint64"), dtype=np.uint64) for k in table["keys"].to_pylist()]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(at, np.concatenate([unpack(c) for c in table["counts"].to_pylist()])).astype(np.int64)
        found = measure(distinct, counts)
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        about = [summary(distinct, counts) if summary else None] + [None] * (len(keys) - 1)
        return pa.table({"block": table["block"], "part": table["part"],
                         **{n: pa.array([pack(v) for v in np.split(found[n][at], cuts)], pa.binary()) for n in names},
                         "summary": pa.array(about, pa.list_(pa.int64()))})

    return slices.groupBy("part").applyInArrow(run, f"block long, part int, {', '.join(f'{n} binary' for n in names)}, summary array<long>")


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that are given by start and size."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def in_order(table: pa.Table, name: str) -> np.ndarray:
    """The returned values of a block, in the order of its keys."""
    parts = table.sort_by("part")[name].to_pylist()
    return np.concatenate([unpack(p) for p in parts]) if parts else np.zeros(0, dtype=np.int64)
