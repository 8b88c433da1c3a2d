"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases' names into longer phrases, and so
on. Where a phrase begins is decided by deterministic coin tossing: symbols are
reduced to a few colours, each from a symbol and the one before it, and a
phrase starts at every colour that is larger than its neighbours. So the
borders depend on a few symbols around them and not on the offset, and two
texts that share a passage share the names of all phrases inside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import mix, stream

LEVELS = 3
NAMES_KEPT = 64
BLOCK_CHARS = 200_000

_LOWEST_BIT = np.array([0, *[(i & -i).bit_length() - 1 for i in range(1, 256)]], dtype=np.uint8)
_WEIGHTS = stream(11, 64) | np.uint64(1)


def _colours(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Colours below 6, different for neighbours. The first symbol of a text has a made-up one before it."""
    def before(x: np.ndarray) -> np.ndarray:
        out = np.empty_like(x)
        out[1:] = x[:-1]
        out[first] = x[first] ^ x.dtype.type(1)
        return out

    differ = symbols ^ before(symbols)
    lowest = differ & (~differ + np.uint64(1))
    # The exponent of a power of two, read from its form as a float.
    bit = (lowest.astype(np.float64).view(np.uint64) >> np.uint64(52)) - np.uint64(1023)
    bit &= np.uint64(63)
    colour = (np.uint64(2) * bit + ((symbols >> bit) & np.uint64(1))).astype(np.uint8)
    for _ in range(3):
        bit = _LOWEST_BIT[colour ^ before(colour)]
        colour = 2 * bit + ((colour >> bit) & 1)
    return colour


def phrases(symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of several texts, and the texts' offsets among them.

    A run of one symbol counts as a single symbol, named by the run's length.
    """
    if not len(symbols):
        return symbols, offsets
    first = np.zeros(len(symbols), dtype=bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    runs = np.flatnonzero(new)
    lengths = np.diff(runs, append=len(symbols)).astype(np.uint64)
    names = symbols[runs]
    names = np.where(lengths > 1, mix(names + lengths), names)
    first = first[runs]
    colour = _colours(names, np.flatnonzero(first))
    start = first.copy()
    start[1:-1] |= (colour[1:-1] > colour[:-2]) & (colour[1:-1] > colour[2:])
    starts = np.flatnonzero(start)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(starts, append=len(names)))
    sums = np.add.reduceat(names * _WEIGHTS[place & 63], starts)
    return mix(sums), np.searchsorted(runs[starts], offsets)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest 64 distinct phrase names of each text, sorted; all names if it has fewer."""
    out = []
    first = size = 0
    for last, text in enumerate(texts, 1):
        size += len(text)
        if size >= BLOCK_CHARS or last == len(texts):
            block = texts[first:last]
            codes = np.frombuffer("".join(block).encode("utf-32-le"), dtype=np.uint32)
            names, offsets = mix(codes.astype(np.uint64)), np.cumsum([0, *map(len, block)])
            for _ in range(LEVELS):
                names, offsets = phrases(names, offsets)
            short = (names >> np.uint64(32)).astype(np.uint32)
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                out.append(np.unique(short[a:b])[:NAMES_KEPT])
            first, size = last, 0
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, from 0 to 1: exact for short texts. Two empty texts are alike."""
    union = np.union1d(a, b)[:NAMES_KEPT]
    return float(np.isin(union, np.intersect1d(a, b, assume_unique=True)).mean()) if len(union) else 1.0


def as_text(fingerprint: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits, eight for each name."""
    return fingerprint.astype(">u4").tobytes().hex()


def fingerprint_documents(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``fingerprint`` of every document. A null or empty text has an empty one; equal texts have equal ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints([t or "" for t in batch.column(1).to_pylist()])
            yield pa.record_batch({"doc_id": batch.column(0), "fingerprint": pa.array(map(as_text, found), pa.string())})

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint string")


def in_order(documents: DataFrame, buckets: int) -> DataFrame:
    """Rows (doc_id, text, borrowed), sorted so that each document is followed by the next one by id.

    Ids are cut into ranges, and each range ends with a borrowed copy of the next
    range's first document; the last borrows the very first. Only the ranges'
    borders, a number for each, pass through the driver.
    """
    rows = documents.withColumn("key", F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)))
    shares = [i / buckets for i in range(1, buckets)]
    borders = sorted(set(rows.approxQuantile("key", shares, 0.2 / buckets))) if buckets > 1 else []
    splits = [float("-inf"), *(borders or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="key", outputCol="range").transform(rows)
    firsts = ranged.groupBy("range").agg(F.min("key").alias("key")).orderBy("range").collect()
    spark = documents.sparkSession
    loans = spark.createDataFrame([(f.key, to["range"]) for to, f in zip(firsts, firsts[1:] + firsts[:1], strict=True)],
                                  "key double, lend_to double")
    own = F.struct("range", F.lit(False).alias("borrowed"))
    lent = F.struct(F.col("lend_to").alias("range"), F.lit(True).alias("borrowed"))
    placed = ranged.join(F.broadcast(loans), "key", "left").select(
        "doc_id", "text", "key", F.explode(F.when(F.col("lend_to").isNull(), F.array(own)).otherwise(F.array(own, lent))).alias("at"))
    return (placed.repartition("at.range").sortWithinPartitions("at.range", "at.borrowed", "key")
            .select("doc_id", "text", F.col("at.borrowed").alias("borrowed")))


def with_next(documents: DataFrame, compare, schema: str, buckets: int | None = None) -> DataFrame:
    """Apply ``compare(ids, texts, next_texts)`` to runs of documents in the order of their ids.

    It returns a record batch with a row for each id. After the last document comes the first.
    """
    spark = documents.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str, bool]] = []
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            held += zip(batch.column(0).to_pylist(), texts, batch.column(2).to_pylist(), strict=True)
            pairs = [(a[0], a[1], b[1]) for a, b in zip(held, held[1:]) if not a[2]]
            if pairs:
                yield compare(*map(list, zip(*pairs, strict=True)))
            held = held[-1:]

    return in_order(documents, buckets).mapInArrow(run, schema)
