"""Removal of long word sequences that occur more than once in a corpus.

Documents are cut into overlapping passages at anchors: in every window of
words, the n-gram with the smallest hash. Equal windows have equal anchors, so
all their passages meet in the same shard. Each shard is indexed, and its
passages are searched backwards in that index, window by window. Where one anchor
has too many different passages for a shard, their windows meet by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.fm_index import FMIndex
from carestar.llm.near_duplicates import runs_of
from carestar.llm.text import BLOCK_BYTES, WordHasher, frees_memory, mix, stored

GRAM = 8
PLACE = np.uint64((1 << 24) - 1)
SHARD_WORDS = 400_000
# Words of different passages up to which an anchor is searched in a shard.
ANCHOR_WORDS = 100_000
PASSAGES = "anchor long, content long, row long, start int, n_words int"
SAMPLES = "anchor long, content long, copies int, n_words int, words string"


def hashed(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    grams = words[:len(words) - size + 1].copy()
    for i in range(1, size):
        grams = mix(grams + words[i:len(words) - size + 1 + i])
    return grams


def passages(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, first words and lengths of the passages of one text: runs of windows with the same anchor.

    A text that repeats itself has the same n-gram in several places, and so several passages with one anchor.
    """
    gram = min(GRAM, window)
    grams = hashed(words, gram)
    # Of equal n-grams the first counts: the low bits hold the position.
    place = np.arange(len(grams), dtype=np.uint64) & PLACE
    lowest, covered, span = (grams & ~PLACE) | place, 1, window - gram + 1
    while covered < span:
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:len(lowest) - step], lowest[step:])
        covered += step
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    return grams[(lowest[starts] & PLACE).astype(np.int64)], starts, np.diff(starts, append=len(lowest)) + window - 1


def cut(rows: DataFrame, window: int) -> DataFrame:
    """Passages of all texts, from (row, text)."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for first, words, offsets in hasher.blocks(batch.column(1)):
                found = []
                for i in np.flatnonzero(np.diff(offsets) >= window):
                    own = words[offsets[i]:offsets[i + 1]]
                    anchors, starts, lengths = passages(own, window)
                    data = own.tobytes()
                    content = [xxhash.xxh3_64_intdigest(data[8 * s:8 * (s + n)]) for s, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
                    row = np.full(len(anchors), batch.column(0)[first + int(i)].as_py())
                    found.append((anchors.view(np.int64), np.array(content, dtype=np.uint64).view(np.int64), row, starts, lengths))
                if found:
                    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
                    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          names=["anchor", "content", "row", "start", "n_words"])

    return rows.mapInArrow(run, PASSAGES)


def with_shared_anchor(found: DataFrame) -> DataFrame:
    """The passages whose anchor occurs more than once.

    ``found`` is computed twice: cutting texts again is cheaper than storing the passages of all of them.
    """
    # Stored, so that the join can split an anchor with very many passages over several tasks.
    anchors = stored(found.groupBy("anchor").count().where("count > 1"), "anchors")
    return found.join(anchors, "anchor", "left_semi")


def samples_of(found: DataFrame) -> DataFrame:
    """One passage of each anchor and content, and in ``copies`` how many there are."""
    return found.groupBy("anchor", "content").agg(
        F.count("*").cast("int").alias("copies"), F.min(F.struct("row", "start", "n_words")).alias("at")).select("anchor", "content", "copies", "at.*")


def search(samples: DataFrame, window: int) -> DataFrame:
    """(anchor, content, first, last): runs of repeated windows in passages, from the rows of ``SAMPLES``."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: list[pa.Table] = []
        size = 0
        for table in runs_of(batches):
            # Groups of anchors stay whole: a shard may only end where another anchor begins.
            if size >= SHARD_WORDS and shard[-1]["anchor"][-1] != table["anchor"][0]:
                yield _search(pa.concat_tables(shard), window)
                shard, size = [], 0
            shard.append(table)
            size += pc.sum(table["n_words"]).as_py()
        if shard:
            yield _search(pa.concat_tables(shard), window)

    return (samples.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "anchor long, content long, first int, last int"))


def search_windows(samples: DataFrame, window: int) -> DataFrame:
    """What ``search`` returns, found by counting window hashes: no task needs all passages of an anchor."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            words, lengths = _hashes(batch.column("words"))
            owner, place = _windows(lengths, window)
            hashes = hashed(words, window)[(np.cumsum(lengths) - lengths)[owner] + place]
            yield pa.record_batch({**{c: batch.column(i).take(pa.array(owner)) for i, c in enumerate(("anchor", "content", "copies"))},
                                   "first": pa.array(place, pa.int32()), "hash": pa.array(hashes.view(np.int64))})

    windows = stored(samples.mapInArrow(
        run, "anchor long, content long, copies int, first int, hash long"), "windows")
    repeated = stored(windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).where("n > 1"), "repeated")
    return windows.where("copies = 1").join(repeated, ["anchor", "hash"]).select(
        "anchor", "content", "first", (F.col("first") + window).alias("last"))


def _windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Passage and first word of every window of passages of the given lengths."""
    windows = lengths - window + 1
    owner = np.repeat(np.arange(len(lengths)), windows)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)


def _hashes(passages: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all passages, and how many words each has."""
    blocks = [(words, np.diff(offsets)) for _, words, offsets in WordHasher().blocks(passages)]
    return np.concatenate([w for w, _ in blocks]), np.concatenate([n for _, n in blocks])


def _search(shard: pa.Table, window: int) -> pa.RecordBatch:
    words, lengths = _hashes(shard["words"].combine_chunks())
    _, symbols = np.unique(words, return_inverse=True)
    # Each passage ends with a separator of its own, below all words.
    text = np.insert(symbols + len(lengths), np.cumsum(lengths), np.arange(len(lengths)))
    begins = np.cumsum(np.append(0, lengths[:-1] + 1))
    owner, place = _windows(lengths, window)
    repeated = shard["copies"].to_numpy()[owner] > 1
    unsure = np.flatnonzero(~repeated)
    repeated[unsure] = FMIndex(text).repeated(text, begins[owner[unsure]] + place[unsure] + window, window)
    owner, place = owner[repeated], place[repeated]
    new = np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))[:len(owner)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner))[:len(first)] - 1
    return pa.record_batch({"anchor": shard["anchor"].combine_chunks().take(pa.array(owner[first])),
                            "content": shard["content"].combine_chunks().take(pa.array(owner[first])),
                            "first": pa.array(place[first], pa.int32()), "last": pa.array(place[last] + window, pa.int32())})


def _sample_words(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen passages with their words, read from their documents. Words are shuffled as text, which takes less room than hashes."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.RecordBatch.from_struct_array(batch.column(1).flatten())
            starts, sizes = own["start"].to_pylist(), own["n_words"].to_pylist()
            done, taken, held = 0, [], 0
            for text, count in zip(batch.column(0), pc.list_value_length(batch.column(1)).to_pylist(), strict=True):
                words = text.as_py().encode().split()
                for i in range(done + len(taken), done + len(taken) + count):
                    taken.append(b" ".join(words[starts[i]:starts[i] + sizes[i]]))
                    held += len(taken[-1])
                if held >= BLOCK_BYTES:
                    yield _with_words(own.slice(done, len(taken)), taken)
                    done, taken, held = done + len(taken), [], 0
            if taken:
                yield _with_words(own.slice(done), taken)

    by_row = chosen.groupBy("row").agg(F.collect_list(F.struct("anchor", "content", "copies", "start", "n_words")).alias("own"))
    return rows.join(by_row, "row").select("text", "own").mapInArrow(run, SAMPLES)


def _with_words(chosen: pa.RecordBatch, words: list[bytes]) -> pa.RecordBatch:
    columns = ["anchor", "content", "copies", "n_words"]
    return pa.record_batch([*(chosen[c] for c in columns), pa.array(words, pa.binary()).cast(pa.string())], names=[*columns, "words"])


def _without(text: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    out = []
    for t, own in zip(text, ranges, strict=True):
        words = (t or "").encode().split()
        if own is None or not len(own):
            out.append((b" ".join(words).decode(), len(words), 0))
            continue
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        for r in own:
            edges[r["first"]] += 1
            edges[r["last"]] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        out.append((b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k).decode(), len(words), int((~keep).sum())))
    return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])


def remove_repeats(documents: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """(document, kept): every row as a struct, and what is left of its text.

    ``kept.text`` has the words that no repeated window of ``window`` words
    covers, joined by single spaces; ``kept.n_words`` and ``kept.n_removed`` count
    the words before and the removed ones. All occurrences are removed, the first
    included. A null text has no words; repeated rows remove each other.
    """
    # Rows are told apart by their contents, so ids may be null or repeated; equal rows lose the same words.
    whole = documents.select(F.struct("*").alias("document"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = whole.withColumn("row", F.xxhash64("document"))
    texts = rows.select("row", "text")
    found = stored(with_shared_anchor(cut(texts, window)), "shared")
    samples = stored(samples_of(found), "samples")
    crowded = stored(samples.groupBy("anchor").agg(F.sum("n_words").alias("size")).where(F.col("size") > ANCHOR_WORDS).select("anchor"), "crowded")
    worded = _sample_words(texts, samples)
    if crowded.isEmpty():
        repeats = search(worded, window)
    else:
        # Stored, so that the texts are shuffled once for both ways to search.
        worded = stored(worded, "sample-words")
        many = worded.join(crowded, "anchor", "left_semi")
        copied = many.where("copies > 1").select("anchor", "content", F.lit(0).alias("first"), F.col("n_words").alias("last"))
        repeats = search(worded.join(crowded, "anchor", "left_anti"), window).unionByName(search_windows(many, window)).unionByName(copied)
    ranges = found.join(repeats, ["anchor", "content"]).groupBy("row").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))).alias("ranges"))
    left = F.pandas_udf(_without, "text string, n_words long, n_removed long")
    # The text is taken from the document, so that it isn't shuffled twice.
    return rows.drop("text").join(ranges, "row", "left").select("document", left(F.col("document").getField(text), "ranges").alias("kept"))
