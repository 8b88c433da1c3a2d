"""Spans that scanners find in texts, and their digests."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import frees_memory

# kind, start and end in code points (end exclusive), and whether a plain pattern found it.
Span = tuple[str, int, int, bool]
SPANS_SCHEMA = "doc_id long, spans array<struct<kind string, start long, end long, plain boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def scan(documents: DataFrame, make_scanner: Callable[[], Callable[[str], list[Span]]], kinds: tuple[str, ...],
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``spans`` of every document, by start and then in the order of ``kinds``. A null text has none."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = make_scanner()
        for batch in batches:
            found = [sorted(find(t), key=lambda s: (s[1], kinds.index(s[0]))) if t else []
                     for t in batch.column(1).to_pylist()]
            rows = [[dict(zip(("kind", "start", "end", "plain"), s, strict=True)) for s in spans] for spans in found]
            yield pa.record_batch({"doc_id": batch.column(0), "spans": pa.array(rows, _SPANS)})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, SPANS_SCHEMA)


def clear_of(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of the taken ones, each found by one search in these sorted by start."""
    ordered = sorted(taken, key=lambda t: t[1])
    starts = [t[1] for t in ordered]
    # How far the taken spans up to each one reach; before the first, nowhere.
    reach = list(accumulate((t[2] for t in ordered), max, initial=0))
    return [s for s in spans if reach[bisect_left(starts, s[2])] <= s[1]]


def listed(plain_only: bool) -> Column:
    """``kind:start:end`` of a row's spans, joined by commas."""
    chosen = "filter(spans, s -> s.plain)" if plain_only else "spans"
    return F.expr(f"array_join(transform({chosen}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def digest(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the spans that plain patterns found, and all spans as text."""
    counts = [F.expr(f"size(filter(spans, s -> s.plain and s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in kinds]
    return rows.select("doc_id", *counts, F.sha2(listed(True), 256).alias("base_sha256"), listed(False).alias("spans"))
