"""Packing of documents into training sequences of one fixed capacity.

Documents are tokenized, cut where they are longer than a sequence, and spread
over windows by multiway differencing: the two partial partitions with the
largest imbalance are merged so that the fullest window of one meets the
emptiest of the other, until one near-equal partition is left. If one of its
windows exceeds the capacity, the documents are spread over one window more.
"""

from __future__ import annotations

import heapq
import string
import zlib
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.blocks import expand, runs
from carestar.llm.text import frees_memory, load_tokenizer

WINDOWS = 64
WORDS_AT_ONCE = 256
# Texts whose distinct words are encoded together: the more there are, the fewer words are encoded again.
ENCODED_BYTES = 32 << 20
# Marks that end a word. Tokenizers that part them from letters give "word." the ids of "word" and of ".".
ENDS = b".,;:!?"
# Symbols that are one token in common vocabularies. A word list that holds all of them is encoded word by word.
MARKS = "★☆●■►▶♥♡✓✔✨†"
PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

# A piece of a document: (index of the document, start, length).
Piece = tuple[int, int, int]


def spread(sizes: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp differencing: indexes of ``sizes`` in ``windows`` groups of near-equal sums."""
    if not sizes or not windows:
        return []
    empty = (0, ())
    # (minus the imbalance, tie-break, windows from full to empty); members are nested pairs until the end.
    heap = [(-size, i, [(size, i), *[empty] * (windows - 1)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heap[0]
        merged = [y if x is empty else x if y is empty else (x[0] + y[0], (x[1], y[1])) for x, y in zip(a, reversed(b), strict=True)]
        merged.sort(key=itemgetter(0), reverse=True)
        heapq.heapreplace(heap, (merged[-1][0] - merged[0][0], i, merged))
    return [_members(w[1]) for w in heap[0][2]]


def _members(nested) -> list[int]:
    out, stack = [], [nested]
    while stack:
        x = stack.pop()
        if isinstance(x, tuple):
            stack.extend(x)
        else:
            out.append(x)
    return out


def pack(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """The pieces in near-equal windows of at most ``capacity``, none of them cut.

    There are as few windows as the sum of all pieces allows, and one more each time that one of them is too full.
    """
    sizes = [p[2] for p in pieces]
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = spread(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return [[pieces[i] for i in group] for group in groups if group]
        windows += 1


class WordEncoder:
    """Token ids of texts, with each distinct word of a block of texts encoded once.

    Only for tokenizers that drop white space, so that words are independent.
    Words that the tokenizer tells apart only by case or by a mark at their end
    share what is encoded.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = load_tokenizer(tokenizer_file)
        lower, cut = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._folds_case = lower is not None and lower.normalize_str(string.ascii_uppercase) == string.ascii_lowercase
        self._parts_ends = cut is not None and all(len(cut.pre_tokenize_str("a" + chr(e))) == 2 for e in ENDS)
        # Added tokens are looked for in the text as it came.
        self._added = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def _folded(self, text: bytes) -> bytes:
        """The text with A-Z in lower case, where that changes no id."""
        lower = text.lower() if self._folds_case else text
        return text if any(t in lower for t in self._added) else lower

    def _without_ends(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Distinct parts of words, the places of all words' parts among them, and how many parts each word has."""
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ended = [self._parts_ends and w[-1] in ENDS and w[-2:-1].isalpha() for w in words]
        parts = (p for w, e in zip(words, ended, strict=True) for p in ((w[:-1], w[-1:]) if e else (w,)))
        places = np.fromiter(map(numbers.__getitem__, parts), dtype=np.int64)
        return list(numbers), places, np.array(ended) + 1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has. Words are encoded in long runs, parted by a mark that none of them holds."""
        text = b" ".join(words).decode()
        mark = next((m for m in MARKS if m not in text and len(self._ids(m)) == 1), None)
        if mark is None:
            ids = [self._ids(w.decode()) for w in words]
            return np.concatenate(ids), np.array([len(i) for i in ids])
        runs = (words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))
        ids = np.concatenate([self._ids(f" {mark} ".join([*(w.decode() for w in run), ""])) for run in runs])
        marks = np.flatnonzero(ids == self._ids(mark)[0])
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        places = [np.fromiter(map(numbers.__getitem__, self._folded((t or "").encode()).split()), dtype=np.int64) for t in texts]
        if not numbers:
            return [b""] * len(texts)
        parts, of_words, n_parts = self._without_ends(list(numbers))
        ids, sizes = self._encode(parts)
        ids = ids[expand((np.cumsum(sizes) - sizes)[of_words], sizes[of_words])]
        sizes = np.add.reduceat(sizes[of_words], np.cumsum(n_parts) - n_parts)
        starts = np.cumsum(sizes) - sizes
        return [ids[expand(starts[p], sizes[p])].tobytes() for p in places]


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    Every document is its token ids and ``end_id``. Documents longer than a
    sequence are cut into full ones and a rest; all others stay whole. Each task
    packs the rows it reads, as many at a time as fill ``WINDOWS`` sequences. A
    null or empty text is just ``end_id``. Repeated rows are packed as often as
    they occur.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        last = np.array([end_id], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        docs: dict[int, tuple[int | None, bytes]] = {}
        waiting: list[Piece] = []
        out: list[tuple] = []
        n = held = 0

        def put(window: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, length in window:
                key, ids = docs[doc]
                out.append((key, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4, sequence, offset))
                offset += length
            sequence += 1

        for _, block in runs(batches, text=1, size=ENCODED_BYTES):
            for key, ids in zip(block.column(0).to_pylist(), encoder.encode(block.column(1).to_pylist()), strict=True):
                docs[n] = key, (ids := ids + last)
                size = len(ids) // 4
                whole = size - size % capacity
                for start in range(0, whole, capacity):
                    put([(n, start, capacity)])
                if held + size - whole > WINDOWS * capacity:
                    for window in pack(waiting, capacity):
                        put(window)
                    waiting, held, docs = [], 0, {n: docs[n]}
                if size > whole:
                    waiting.append((n, whole, size - whole))
                    held += size - whole
                else:
                    del docs[n]
                n += 1
            yield _batch(out)
            out.clear()
        for window in pack(waiting, capacity):
            put(window)
        yield _batch(out)

    return rows.mapInArrow(run, PIECES_SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)
