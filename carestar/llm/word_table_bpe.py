"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are cut into words, blocks of documents become lists of positions in the
block's own word list, and only those lists of distinct words are shuffled, cut
into buckets by a hash of the word: so equal words of all blocks meet, are encoded
once, and their token ids return to the blocks by position.
Token ids travel as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.blocks import runs
from carestar.llm.text import free_memory, frees_memory, load_tokenizer

# Unicode white space, as the tokenizer's own splitting pattern reads \s.
_W = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the one space before it, or white space on its own. The tokenizer
# never merges across these borders, so words can be encoded one by one.
WORD = re.compile(f" ?[^{_W}]+|[{_W}]+(?![^{_W}])|[{_W}]+")
BLOCK_CHARS = 4_000_000
# Token ids that are decoded at one time, in bytes.
DECODED_BYTES = 4 << 20

# Words of one bucket that a task remembers; after that it starts anew, and a word that returns is encoded again.
REMEMBERED = 100_000

WORDS_SCHEMA = "block long, bucket int, words binary"
PLACES_SCHEMA = "block long, doc_id long, places binary, buckets binary"
IDS_SCHEMA = "block long, bucket int, sizes binary, ids binary"
TOKENS_SCHEMA = "doc_id long, token_ids binary"


def special_tokens(tokenizer_file: str) -> list[str]:
    """Texts of the tokenizer's special tokens, which it looks for before it splits words."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return [t["content"] for t in json.load(f)["added_tokens"]]


def split_words(text: str, special: re.Pattern | None) -> list[str]:
    """The words of a text; joined, they are the text again."""
    if special is None or not special.search(text):
        return WORD.findall(text)
    return [w for part in special.split(text) for w in ([part] if special.fullmatch(part) else WORD.findall(part))]


def _special_pattern(tokens: list[str]) -> re.Pattern | None:
    return re.compile("(" + "|".join(map(re.escape, tokens)) + ")") if tokens else None


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list, list[str]]]:
    """(key, ids, texts) of runs of documents. The key is a hash of the contents, so both uses agree on it."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + BLOCK_CHARS)))
            h = xxhash.xxh3_64(repr(ids[first:last]).encode())
            for t in texts[first:last]:
                h.update(t.encode())
            yield h.intdigest() - (1 << 63), ids[first:last], texts[first:last]
            free_memory()
            first = last


def _numbered(texts: list[str], special: re.Pattern | None) -> tuple[dict[str, int], list[np.ndarray]]:
    places: dict[str, int] = defaultdict()
    places.default_factory = places.__len__
    found = places.__getitem__
    return places, [np.fromiter(map(found, split_words(t, special)), dtype="<u4") for t in texts]


def _buckets(words: Iterable[str], n: int) -> np.ndarray:
    """The bucket of every word."""
    return np.fromiter((crc32(w.encode()) for w in words), dtype="<u4") % np.uint32(n)


def _pack(places: np.ndarray) -> bytes:
    """Compressed by byte planes: most words of a block are among its first few thousand."""
    return zstandard.compress(places.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def encode(documents: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every document, as ``token_ids`` beside ``doc_id``.

    The same as encoding each whole text without added special tokens. A null or
    empty text has no ids; repeated rows stay repeated. ``documents`` is read
    twice and should be a stored table: rows that come in another order the
    second time raise an error instead of giving other ids.

    A block's word list and places are held by one task, about 4 million
    characters of text at a time (a longer text is a block of its own).
    """
    specials = special_tokens(tokenizer_file)
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # Several for each task, so that their number grows with the data and a task's share evens out.
    n_buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @frees_memory
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = _special_pattern(specials)
        for key, _, texts in _blocks(batches):
            by_bucket = defaultdict(list)
            places, _ = _numbered(texts, pattern)
            for word, bucket in zip(places, _buckets(places, n_buckets).tolist(), strict=True):
                by_bucket[bucket].append(word)
            packed = [zstandard.compress(json.dumps(w, ensure_ascii=False).encode(), 3) for w in by_bucket.values()]
            yield pa.record_batch({"block": pa.array(np.full(len(packed), key)), "bucket": pa.array(by_bucket, pa.int32()),
                                   "words": pa.array(packed, pa.binary())})

    @frees_memory
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = _special_pattern(specials)
        for key, ids, texts in _blocks(batches):
            numbers, found = _numbered(texts, pattern)
            # The buckets of the block's words travel with its first document.
            buckets = [_pack(_buckets(numbers, n_buckets)), *[None] * (len(ids) - 1)]
            yield pa.record_batch({"block": pa.array(np.full(len(ids), key)), "doc_id": pa.array(ids, pa.int64()),
                                   "places": pa.array([_pack(p) for p in found], pa.binary()), "buckets": pa.array(buckets, pa.binary())})

    @frees_memory
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        known: dict[str, bytes] = {}
        current = None
        for batch in batches:
            sizes, ids = [], []
            for bucket, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if bucket != current or len(known) > REMEMBERED:
                    known, current = {}, bucket
                listed = json.loads(zstandard.decompress(packed))
                new = [w for w in listed if w not in known]
                known.update(zip(new, (np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
                tokens = [known[w] for w in listed]
                sizes.append(_pack(np.fromiter(map(len, tokens), dtype="<u4") // np.uint32(4)))
                ids.append(_pack(np.frombuffer(b"".join(tokens), dtype="<u4")))
            yield pa.record_batch({"block": batch.column(0), "bucket": batch.column(1),
                                   "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(ids, pa.binary())})
            free_memory()

    def join_by_position(documents: pa.Table, ids: pa.Table) -> pa.Table:
        free_memory()  # of the block before
        buckets = _unpack(documents["buckets"].drop_null()[0].as_py())
        table = ids.sort_by("bucket")
        # Equal blocks have equal words, of which one list is enough.
        table = table.filter(pa.array(np.diff(table["bucket"].to_numpy(), prepend=-1) > 0)) if len(table) else table
        sizes, tokens = (np.concatenate([np.empty(0, "<u4"), *map(_unpack, table[c].to_pylist())]) for c in ("sizes", "ids"))
        if len(sizes) != len(buckets):
            raise ValueError("documents came in another order when they were read again; store them as a table first")
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64) * 4]).astype(np.int32)
        values = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(tokens.astype("<u4"))])
        # Where each word of the block stands in the lists, which are ordered by bucket and then as in the block.
        position = np.empty(len(buckets), dtype=np.int64)
        position[np.argsort(buckets, kind="stable")] = np.arange(len(buckets))
        joined = take_bytes(values, [position[_unpack(p)] for p in documents["places"].to_pylist()])
        return pa.table({"doc_id": documents["doc_id"], "token_ids": joined})

    once = rows.mapInArrow(words, WORDS_SCHEMA).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode_words, IDS_SCHEMA)
    return (rows.mapInArrow(places, PLACES_SCHEMA).groupBy("block").cogroup(once.groupBy("block"))
            .applyInArrow(join_by_position, TOKENS_SCHEMA))


def take_bytes(values: pa.Array | pa.ChunkedArray, picks: list[np.ndarray]) -> pa.Array:
    """For each array of positions, the values there, concatenated."""
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.binary())
    out = []
    for pick in picks:
        taken = values.take(pa.array(pick)) if len(pick) else None
        if taken is None or taken.buffers()[2] is None:
            out.append(b"")
            continue
        ends = np.frombuffer(taken.buffers()[1], dtype=np.int32)
        out.append(taken.buffers()[2].to_pybytes()[ends[0]:ends[len(pick)]])
    return pa.array(out, pa.binary())


def piece_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes of every token id of a byte-level vocabulary; ids without a token are empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = json.load(f)
    # Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    vocabulary = stored["model"]["vocab"] | {t["content"]: t["id"] for t in stored["added_tokens"]}
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        known = all(c in letters for c in piece)
        pieces[i] = bytes(letters[c] for c in piece) if known else piece.encode()
    return pieces


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, special tokens included.

    Ids are joined with the vocabulary's piece table, whose size the tokenizer
    file fixes. Bytes that aren't UTF-8 become replacement characters.
    """
    @frees_memory
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(piece_bytes(tokenizer_file), pa.binary())
        for _, batch in runs(batches, text=1, size=DECODED_BYTES):
            ids = [np.frombuffer(b or b"", dtype="<u4") for b in batch.column(1).to_pylist()]
            texts = [b.decode("utf-8", "replace") for b in take_bytes(table, ids).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "token_ids": batch.column(1), "decoded": pa.array(texts, pa.string())})

    return tokens.select("doc_id", "token_ids").mapInArrow(pieces, f"{TOKENS_SCHEMA}, decoded string")
