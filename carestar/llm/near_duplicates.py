"""Near-duplicate documents, found by a multi-index join on MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import WordHasher, frees_memory, mix, stored, stream
from carestar.operators.graph import connected_components

CHUNKS = 12
CHUNK = 7
SYMBOLS = CHUNKS * CHUNK
# Differing symbols, of 84, up to which a pair is checked: at a similarity of 0.8, one pair in 5,000 has more.
DISTANCE = 31
COMPARED = 512
BLOCK = 2000
PAIRS_AT_ONCE = 100_000
_FACTORS = (stream(21, SYMBOLS) | np.uint64(1))[:, None]


def shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed word n-grams of each text, sorted. A text with fewer words is one n-gram."""
    for _, words, offsets in WordHasher(lower=True).blocks(column):
        for a, b in zip(offsets[:-1], offsets[1:], strict=True):
            own = words[a:b]
            n = max(1, len(own) - size + 1) if len(own) else 0
            grams = np.zeros(n, dtype=np.uint64)
            for i in range(min(size, len(own))):
                grams = mix(grams + own[i:i + n])
            yield np.unique(grams)


def signature(grams: np.ndarray) -> np.ndarray:
    """MinHash reduced to one byte for each of 84 hash functions."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for i in range(0, len(grams), 4096):
        lowest = np.minimum(lowest, (grams[None, i:i + 4096] * _FACTORS).min(axis=1))
    return (mix(lowest) >> np.uint64(56)).astype(np.uint8)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature and chunk, one key for every symbol that may differ."""
    symbols = signatures.reshape(len(signatures), CHUNKS, CHUNK).astype(np.uint64)
    places = np.uint64(8) * np.arange(CHUNK, dtype=np.uint64)
    values = symbols << places
    whole = values.sum(axis=2, dtype=np.uint64)
    names = stream(31, SYMBOLS).reshape(CHUNKS, CHUNK)
    return mix(mix(whole[:, :, None] - values) + names).reshape(len(signatures), SYMBOLS)


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, digest, signature); without shingles the last two are null."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingles(batch.column(1), size))
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array((xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets), pa.binary()),
                "signature": pa.array((signature(s).tobytes() if len(s) else None for s in sets), pa.binary())})

    return documents.mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary")


def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, cut anew so that no key lies in two of them.

    A key with more rows than a batch is handed on in parts of at least a batch.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(0).to_numpy()
        if not len(keys):
            continue
        if held and held[0].column(0)[-1].as_py() != keys[0] or sum(len(h) for h in held) >= 10_000:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def buckets(classes: DataFrame) -> DataFrame:
    """(key, doc_id) of every key that at least two signatures share."""
    @frees_memory
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(len(batch), SYMBOLS)
                yield pa.record_batch({"key": pa.array(chunk_keys(found).view(np.int64).ravel()),
                                       "doc_id": pa.array(np.repeat(batch.column(0).to_numpy(), SYMBOLS))})

    @frees_memory
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for table in runs_of(batches):
            key = table["key"].to_numpy()
            same = key[1:] == key[:-1]
            # A large bucket comes in parts, and the last of them may have a single row.
            yield from table.filter(pa.array(np.append(same, False) | np.append(key[0] == before, same))).to_batches()
            before = key[-1]

    pairs = "key long, doc_id long"
    rows = classes.select("doc_id", "signature").mapInArrow(keys, pairs)
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(shared, pairs)


def first_candidates(placed: DataFrame, nearest: bool) -> DataFrame:
    """A few pairs of bucket members in different components, from (key, doc_id, component, signature).

    Every member is paired with its bucket's first, or with the ``nearest`` one
    by signature among those sorted close to it. They link most of what belongs
    together, so that few members are left for ``close_members``.
    """
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches):
            key, doc, component = (table[c].to_numpy() for c in ("key", "doc_id", "component"))
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            if nearest:
                found = _symbols(table)
                pairs = [_nearest(doc[c:min(b, c + COMPARED)], component[c:min(b, c + COMPARED)], found[c:min(b, c + COMPARED)])
                         for a, b in zip(starts, [*starts[1:], len(key)], strict=True) if (component[a:b] != component[a]).any()
                         for c in range(a, b, COMPARED)]
                a, b = np.concatenate([np.zeros((2, 0), dtype=np.int64), *pairs], axis=1)
            else:
                a, b = np.repeat(doc[starts], np.diff(starts, append=len(key))), doc
            low, high = np.minimum(a, b), np.maximum(a, b)
            pairs = np.unique(np.stack([low, high])[:, low < high], axis=1)
            yield pa.record_batch({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    columns = placed.select("key", "doc_id", "component", "signature")
    return columns.repartition("key").sortWithinPartitions("key", "signature").mapInArrow(run, "a long, b long").distinct()


def _symbols(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint8).reshape(len(table), SYMBOLS)


def _nearest(doc: np.ndarray, component: np.ndarray, found: np.ndarray) -> np.ndarray:
    distance = np.zeros((len(doc), len(doc)), dtype=np.uint8)
    for symbols in found.T:
        distance += symbols[:, None] != symbols[None, :]
    distance[component[:, None] == component[None, :]] = 255
    near = distance.argmin(axis=1)
    close = distance[np.arange(len(doc)), near] <= DISTANCE
    return np.stack([doc[close], doc[near[close]]])


def close_members(placed: DataFrame) -> DataFrame:
    """(cell, doc_id, component, guest): bucket members with a partner in another component whose signature is close enough.

    A bucket's largest component is its main one. Members outside it (guests)
    meet all members, in cells of about ``BLOCK`` guests and ``BLOCK`` members,
    so a large bucket is spread over many tasks. Of the buckets that a pair
    shares, only the first counts. No pairs are listed, so there are never more
    rows than members.
    """
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                     F.sum("n").alias("n"), (F.sum("n") - F.max("n")).alias("guests")).where("guests > 0")
    rows = placed.join(sizes, "key").select(
        "key", "doc_id", "component", "signature", (F.col("component") == F.col("main")).alias("is_main"),
        F.ceil(F.col("guests") / BLOCK).alias("guest_blocks"), F.ceil(F.col("n") / BLOCK).alias("blocks"))

    def own(blocks: str) -> F.Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(blocks))

    def every(blocks: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))

    columns = ["key", "doc_id", "component", "signature", "is_main"]
    guests = rows.where("not is_main").select(*columns, F.lit(True).alias("guest"), own("guest_blocks").alias("x"), every("blocks").alias("y"))
    members = rows.select(*columns, F.lit(False).alias("guest"), every("guest_blocks").alias("x"), own("blocks").alias("y"))
    cells = guests.unionByName(members).select(F.xxhash64("key", "x", "y").alias("cell"), *columns, "guest")

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches):
            cell, key, doc, component = (table[c].to_numpy() for c in ("cell", "key", "doc_id", "component"))
            is_main, guest, found = table["is_main"].to_numpy(), table["guest"].to_numpy(), _symbols(table)
            guests = np.flatnonzero(guest)
            keys = chunk_keys(found[guests]).view(np.int64)
            # Members come before guests in each cell.
            first = np.searchsorted(cell, cell[guests])
            members = np.add.reduceat(~guest, np.flatnonzero(np.append(True, cell[1:] != cell[:-1])), dtype=np.int64)
            members = members[np.unique(cell, return_inverse=True)[1][guests]]
            ends = np.cumsum(members)
            close_here = np.zeros(len(table), dtype=bool)
            a = 0
            while a < len(guests):
                b = max(a + 1, int(np.searchsorted(ends, ends[a] - members[a] + PAIRS_AT_ONCE, side="right")))
                g = np.repeat(np.arange(a, b), members[a:b])
                m = np.arange(len(g)) - np.repeat(ends[a:b] - members[a:b] - (ends[a] - members[a]), members[a:b]) + first[g]
                # Two guests meet twice.
                apart = (component[guests[g]] != component[m]) & (is_main[m] | (doc[guests[g]] < doc[m]))
                g, m = g[apart], m[apart]
                differ = found[guests[g]] != found[m]
                close = np.count_nonzero(differ, axis=1) <= DISTANCE
                g, m, differ = g[close], m[close], differ[close].reshape(-1, CHUNKS, CHUNK)
                chunk = (np.count_nonzero(differ, axis=2) <= 1).argmax(axis=1)
                symbol = differ[np.arange(len(g)), chunk].argmax(axis=1)
                here = keys[g, chunk * CHUNK + symbol] == key[m]
                close_here[guests[g[here]]] = close_here[m[here]] = True
                a = b
            yield from table.select(["cell", "doc_id", "component", "guest"]).filter(pa.array(close_here)).to_batches()

    return (cells.repartition("cell").sortWithinPartitions("cell", "guest")
            .mapInArrow(run, "cell long, doc_id long, component long, guest boolean"))


def links_in_cells(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the guests and the members of each cell, by their full sets.

    Of the links from a guest to the documents of one component, the first is
    given: the others would join nothing more.
    """
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches):
            cell, doc, component, guest = (table[c].to_numpy() for c in ("cell", "doc_id", "component", "guest"))
            starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            grams = table["grams"].to_pylist()
            found = [(doc[a + g], doc[a + m]) for a, b in zip(starts, [*starts[1:], len(cell)], strict=True)
                     for g, m in _links(grams[a:b], component[a:b], int(np.count_nonzero(~guest[a:b])), percent)]
            yield pa.record_batch({"a": pa.array([min(f) for f in found], pa.int64()), "b": pa.array([max(f) for f in found], pa.int64())})

    rows = members.join(sets, "doc_id").select("cell", "doc_id", "component", "guest", "grams")
    return rows.repartition("cell").sortWithinPartitions("cell", "guest").mapInArrow(run, "a long, b long").distinct()


def _links(grams: list[bytes], component: np.ndarray, members: int, percent: int) -> Iterator[tuple[int, int]]:
    """(guest, member) of one cell, whose first rows are the members."""
    sizes = np.array([len(g) // 4 for g in grams])
    names, codes = np.unique(np.frombuffer(b"".join(grams), dtype=np.uint32), return_inverse=True)
    begins = np.cumsum(sizes) - sizes
    known = np.zeros(len(names), dtype=bool)
    for g in range(members, len(grams)):
        own = codes[begins[g]:begins[g] + sizes[g]]
        known[own] = True
        both = np.add.reduceat(known[codes[:begins[members]]], begins[:members], dtype=np.int64)
        known[own] = False
        near = np.flatnonzero((100 * both >= percent * (sizes[g] + sizes[:members] - both)) & (component[:members] != component[g]))
        for m in near[np.unique(component[near], return_index=True)[1]]:
            yield g, int(m)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have at least so many percent of their union in common."""
    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                a, b = np.frombuffer(a, dtype=np.uint32), np.frombuffer(b, dtype=np.uint32)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("grams_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("grams_b"))
    return (pairs.join(first, "a").join(second, "b").select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a long, b long"))


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar sets of word n-grams.

    Texts are lower-cased (A-Z) and cut into n-grams of ``size`` words. Two
    documents are linked if their sets share ``percent`` of their union or more,
    and ``component_id`` is the smallest id that links reach. Texts without words
    are linked with nothing. Equal sets are handled as one from the start, so
    copies are never paired. Rows with a null id are left out; rows that repeat an
    id count as copies of one document.

    Signatures are split into chunks, and two of them meet if a chunk differs in
    one symbol at most: always when fewer than twice as many symbols differ as
    there are chunks. Members of a bucket are first paired with one of them, then with
    the nearest one outside their own component, and at last with every one that is
    still outside it and close enough.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    signed = stored(signatures(rows, size), "signatures")
    digests = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.min_by("signature", "doc_id").alias("signature"))
    classes = digests.select(F.col("class_id").alias("doc_id"), "signature")
    shared = stored(buckets(classes), "buckets")

    @frees_memory
    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in shingles(batch.column(1), size)]
            yield pa.record_batch({"doc_id": batch.column(0), "grams": pa.array(sets, pa.binary())})

    members = shared.select("doc_id").distinct()
    sets = stored(rows.join(members, "doc_id").mapInArrow(grams, "doc_id long, grams binary"), "sets")
    signs = classes.join(members, "doc_id")
    found = tried = spark.createDataFrame([], "a long, b long")
    components = signs.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("component"))

    def placed() -> DataFrame:
        labelled = signs.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
            "doc_id", "signature", F.coalesce("component", "doc_id").alias("component"))
        return shared.join(labelled, "doc_id")

    for nearest in (False, True):
        pairs = stored(first_candidates(placed(), nearest).join(tried, ["a", "b"], "left_anti"), "pairs")
        links = stored(confirmed(pairs, sets, percent), "links")
        found, tried = found.unionByName(links), tried.unionByName(pairs)
        components = connected_components(found, "a", "b")
    links = stored(links_in_cells(close_members(placed()), sets, percent), "links")
    components = connected_components(found.unionByName(links), "a", "b")
    whole = digests.select("digest", "class_id").join(
        components.select(F.col("node").alias("class_id"), "component"), "class_id", "left")
    return signed.join(whole, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))


def keep_one(documents: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, that of the smallest id, with its columns as they came.

    Rows are numbered first, so ids may be null or repeated: of rows with equal
    texts one is left, whatever their ids. A null id counts as the largest.
    Texts without words are all kept.
    """
    rows = stored(documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("document")), "numbered")
    groups = near_duplicates(rows.select("number", F.col("document")[text].alias("text")), size, percent, "number")
    ids = rows.select(F.col("number").alias("doc_id"), F.col("document")[doc_id].alias("id"))
    first = groups.join(ids, "doc_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc_id")).alias("first"))
    return rows.join(first.select(F.col("first.doc_id").alias("number")), "number", "left_semi").select("document.*")
