"""Alignment of the tokens that two tokenizers make of the same texts.

Neither tokenizer joins characters across a space that follows another
character, so texts are cut there, and each distinct word of a block of documents
is encoded and aligned once. The tokenizers' own spans give coarse cuts. Where a
character is shared by several tokens, as with byte fallback, the bytes that the
tokens stand for place the cuts.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.blocks import SLICES, add_up, expand, in_order, pack, parts_for, runs, slice_batch, sliced, unpack
from carestar.llm.text import load_tokenizer, mix, stored
from carestar.llm.word_table_bpe import piece_bytes

LOOSE = re.compile(r"\s(?: |\Z)")
BORDER = re.compile(r"(?<=\S)(?= )")
WORDS_AT_ONCE = 256
# Distinct words whose tokens and links are held in full at one time.
ALIGNED_AT_ONCE = 1 << 15
LINKS_AT_ONCE = 1 << 19
# Larger blocks than for mere counts: the fewer there are, the fewer words are encoded again.
WORDS_BYTES = 20 << 20
GUARD = "a"
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
          "groups array<string>, sizes binary, places binary, word_links binary, links binary, pairs binary, counts binary")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Tokens(NamedTuple):
    """Ids of consecutive tokens and where each ends, in bytes."""

    ids: np.ndarray
    ends: np.ndarray


def refined(ids: list[int], ends: np.ndarray, pieces: list[bytes]) -> Tokens:
    """Tokens with byte ends: as given, or by decoded bytes where two tokens seem to end at one place."""
    shared = np.diff(ends, prepend=0) <= 0
    if shared.any():
        ends = np.where(shared | np.append(shared[1:], False), np.cumsum([len(pieces[i]) for i in ids]), ends)
    return Tokens(np.array(ids, dtype=np.int64), ends)


class Links(NamedTuple):
    """Distinct id pairs (A's id in the high half), the links of all words as places in them, and the links of each word."""

    pairs: np.ndarray
    places: np.ndarray
    sizes: np.ndarray


class Aligner:
    """Encodes words with both tokenizers and aligns what comes out."""

    def __init__(self, byte_file: str, piece_file: str):
        from sentencepiece import SentencePieceProcessor

        self._a = load_tokenizer(byte_file, special_as_text=True)
        self._b = SentencePieceProcessor(model_file=piece_file)
        self._a_pieces = piece_bytes(byte_file)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self._b_pieces = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # Each id as text, before each of the separators that may follow it.
        self._names = [f"{i}{s}" for i in range(max(len(self._a_pieces), len(names))) for s in ",|;\n"]

    def _encode(self, words: list[str]) -> Iterator[tuple[list[str], Tokens, Tokens]]:
        """Runs of words with the tokens of each; a word that a tokenizer changes has none."""
        firm = [w for w in words if not w[-1].isspace()]
        groups = [firm[i:i + WORDS_AT_ONCE] for i in range(0, len(firm), WORDS_AT_ONCE)] + [[w] for w in words if w[-1].isspace()]
        for group in groups:
            text = "".join(group)
            a = self._a.encode(text, add_special_tokens=False)
            whole = text.encode()
            b = self._b.encode(GUARD + text, return_type="proto").pieces[1:]
            ids = [p.id for p in b]
            if b"".join(map(self._a_pieces.__getitem__, a.ids)) == whole == b"".join(map(self._b_pieces.__getitem__, ids)):
                yield group, self._byte_tokens(text, whole, a), refined(ids, np.array([p.end for p in b]) - len(GUARD), self._b_pieces)
            elif len(group) > 1:
                for word in group:
                    yield from self._encode([word])
            else:
                none = Tokens(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
                yield group, none, none

    def _byte_tokens(self, text: str, whole: bytes, encoding) -> Tokens:
        ends = np.array([end for _, end in encoding.offsets])
        if len(text) < len(whole):
            # Offsets count characters.
            ends = np.append(np.flatnonzero(np.frombuffer(whole, dtype=np.uint8) & 0xC0 != 0x80), len(whole))[ends]
        return refined(encoding.ids, ends, self._a_pieces)

    def align(self, words: list[str]) -> tuple[dict[str, np.ndarray], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts by word, its groups as text, the word of every link, and the ids that it links."""
        order, a_ids, a_ends, b_ids, b_ends, done, changed = [], [], [], [], [], 0, []
        for group, a, b in self._encode(words):
            if len(a.ids):
                order += group
                for out, part in ((a_ids, a.ids), (a_ends, a.ends + done), (b_ids, b.ids), (b_ends, b.ends + done)):
                    out.append(part)
                done = a_ends[-1][-1]
            else:
                changed += group
        number = {w: i for i, w in enumerate(words)}
        own = np.array([number[w] for w in order], dtype=np.int64)
        a_ids, a_ends, b_ids, b_ends = (np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in (a_ids, a_ends, b_ids, b_ends))
        word_ends = np.cumsum([len(w.encode()) for w in order])
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_of = lambda ends: own[np.searchsorted(word_ends, ends)] if len(ends) else np.zeros(0, dtype=np.int64)
        first = np.searchsorted(b_ends, np.append(0, a_ends[:-1])[:len(a_ends)], side="right")
        n_links = np.searchsorted(np.append(0, b_ends[:-1])[:len(b_ends)], a_ends) - first
        of_a = np.repeat(np.arange(len(a_ids)), n_links)
        of_b = np.arange(len(of_a)) + np.repeat(first - np.cumsum(n_links) + n_links, n_links)
        link_word = word_of(a_ends)[of_a]
        counts = {n: np.bincount(w, minlength=len(words)) for n, w in
                  (("n_a", word_of(a_ends)), ("n_b", word_of(b_ends)), ("n_groups", word_of(cuts)), ("n_links", link_word))}
        counts["changed"] = np.zeros(len(words), dtype=bool)
        counts["changed"][[number[w] for w in changed]] = True
        texts = [""] * len(words)
        for i, t in zip(own.tolist(), self._groups(cuts, word_of(cuts), (a_ids, a_ends), (b_ids, b_ends)), strict=True):
            texts[i] = t
        return counts, texts, link_word, a_ids[of_a], b_ids[of_b]

    def align_all(self, words: list[str]) -> tuple[dict[str, np.ndarray], list[str], Links]:
        """Counts by word, its groups as text, and all links; words are aligned some at a time, to hold few tokens."""
        counts, texts, pairs, places = [], [], [], []
        for i in range(0, len(words), ALIGNED_AT_ONCE):
            found, groups, link_word, a, b = self.align(words[i:i + ALIGNED_AT_ONCE])
            distinct, links = np.unique(a << 32 | b, return_inverse=True)
            counts.append({n: c.astype(np.int32) if c.dtype == np.int64 else c for n, c in found.items()})
            texts += groups
            pairs.append(distinct)
            places.append(links[np.argsort(link_word, kind="stable")].astype(np.int32))
        if not counts:
            return {n: np.zeros(0, dtype=np.int32) for n in COUNTS} | {"changed": np.zeros(0, dtype=bool)}, [], Links(*[np.zeros(0, dtype=np.int64)] * 3)
        distinct, numbers = np.unique(np.concatenate(pairs), return_inverse=True)
        numbers = np.split(numbers.astype(np.int32), np.cumsum([len(p) for p in pairs])[:-1])
        counts = {n: np.concatenate([c[n] for c in counts]) for n in counts[0]}
        return counts, texts, Links(distinct, np.concatenate([n[p] for n, p in zip(numbers, places, strict=True)]), counts["n_links"])

    def _groups(self, cuts: np.ndarray, words: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> list[str]:
        """``a1,a2|b1;a3|b2`` for each word."""
        if not len(cuts):
            return []
        place = np.concatenate([2 * np.searchsorted(cuts, a[1]), 2 * np.searchsorted(cuts, b[1]) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([a[0], b[0]])[order]
        group = place >> 1
        after = np.zeros(len(ids), dtype=np.int64)
        after[:-1] = np.where(place[1:] == place[:-1], 0, np.where(group[1:] == group[:-1], 1, np.where(words[group[1:]] == words[group[:-1]], 2, 3)))
        after[-1] = 3
        return "".join(map(self._names.__getitem__, (4 * ids + after).tolist())).split("\n")[:-1]


@cache
def load_aligner(byte_file: str, piece_file: str) -> Aligner:
    """One aligner for all tasks of a worker, as are the tokenizers in it."""
    return Aligner(byte_file, piece_file)


def split_words(text: str) -> list[str]:
    """Words with the spaces before them; joined, they are a space and the text."""
    text = " " + text
    return BORDER.split(text) if LOOSE.search(text) else [" " + w for w in text[1:].split(" ")]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; for millions of integers, sorting is faster than numpy's own function."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


def _documents_with(places: np.ndarray, sizes: np.ndarray, links: Links) -> np.ndarray:
    """In how many documents each pair is linked."""
    n_pairs, n_links = len(links.pairs), links.sizes.astype(np.int64)
    counts = np.zeros(n_pairs, dtype=np.int64)
    starts = np.cumsum(n_links) - n_links
    ends = np.cumsum(sizes)
    weight = np.append(0, np.cumsum(n_links[places]))[np.append(0, ends)]
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(weight, weight[first] + LINKS_AT_ONCE)) - 1)
        document = np.repeat(np.arange(last - first), sizes[first:last])
        words = _distinct(document << 32 | places[ends[first] - sizes[first]:ends[last - 1]])
        document, words = words >> 32, words & 0xFFFFFFFF
        held = _distinct(np.repeat(document, n_links[words]) * n_pairs + links.places[expand(starts[words], n_links[words])])
        np.add.at(counts, held % n_pairs, 1) if n_pairs else None
        first = last
    return counts


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _blocks(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_file, piece_file)
        for block, rows in runs(batches, text=1, size=WORDS_BYTES):
            numbers: dict[str, int] = defaultdict()
            numbers.default_factory = numbers.__len__
            places = [np.fromiter(map(numbers.__getitem__, split_words(t.as_py()) if t.is_valid and len(t.as_py()) else ()), dtype=np.int32) for t in rows.column(1)]
            words = list(numbers)
            del numbers
            counts, texts, links = aligner.align_all(words)
            del words
            places = [p[:0] if counts["changed"][p].any() else p for p in places]
            digests = [hashlib.sha256(";".join(map(texts.__getitem__, p.tolist())).encode()).hexdigest() if len(p) else "" for p in places]
            del texts
            sizes, places = np.array([len(p) for p in places]), np.concatenate(places)
            held = _documents_with(places, sizes, links)
            lists = {n: pa.array([_sums(counts[n][places], sizes)], pa.list_(pa.int64())) for n in COUNTS}
            packed = {n: pa.array([pack(v)], pa.binary()) for n, v in
                      (("sizes", sizes), ("places", places), ("word_links", links.sizes), ("links", links.places), ("pairs", links.pairs), ("counts", held))}
            yield pa.record_batch({"block": pa.array([block]), "doc_id": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                                   **lists, "groups": pa.array([digests]), **packed})

    return run


def _keys(pairs: np.ndarray) -> np.ndarray:
    """Evenly spread keys, one for each pair."""
    return mix(pairs.astype(np.uint64))


def _slices(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = _keys(unpack(row["pairs"]))
                order = np.argsort(keys)
                yield slice_batch(list(sliced(row["block"], keys[order], unpack(row["counts"])[order], parts)))

    return run


def _totals(row: dict, totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a block and in how many documents of the corpus each is linked."""
    pairs = unpack(row["pairs"])
    counts = np.empty_like(pairs)
    counts[np.argsort(_keys(pairs))] = in_order(totals, "totals")
    return pairs, counts


def _highest(blocks: pa.Table, totals: pa.Table) -> pa.Table:
    pairs, counts = _totals(blocks.to_pylist()[0], totals)
    ids, first = np.unique(pairs >> 32, return_index=True)
    return pa.table({"id": ids, "highest": np.maximum.reduceat(counts, first) if len(ids) else counts})


def _result(highest: np.ndarray):
    def run(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        pairs, counts = _totals(row, totals)
        sizes, places, n_links, links = (unpack(row[c]) for c in ("sizes", "places", "word_links", "links"))
        best = (counts == highest[pairs >> 32]).astype(np.int64)
        by_word = [_sums(v[links], n_links)[places] for v in (best, counts)]
        return pa.table({**{c: pa.array(row[c], pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")},
                         "n_best": _sums(by_word[0], sizes), "count_sum": _sums(by_word[1], sizes), "groups_sha256": pa.array(row["groups"], pa.string())})

    return run


def align_tokens(documents: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) meet in every document.

    Both read a space and the text. Groups are cut where tokens of both end; a link
    is a token of A and one of B that share bytes. ``count_sum`` adds up, over the
    links, how many documents link the same two ids, and ``n_best`` counts the links
    that no other link of A's id exceeds in that. ``groups_sha256`` digests the ids by group.
    A null or empty text, and one that a tokenizer doesn't keep as it is, has no
    tokens: zeros and an empty digest. Repeated rows count as documents of their own.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    blocks = stored(rows.mapInArrow(_blocks(byte_file, piece_file), BLOCKS), "token-blocks")
    totals = stored(add_up(blocks.select("block", "pairs", "counts").mapInArrow(_slices(parts_for(rows, "text")), SLICES),
                           lambda keys, counts: {"totals": counts}, ["totals"]), "pair-counts").groupBy("block")
    by_id = blocks.select("block", "pairs").groupBy("block").cogroup(totals).applyInArrow(_highest, "id long, highest long")
    # At most one row for each id of A's vocabulary.
    found = by_id.groupBy("id").agg(F.max("highest").alias("highest")).toPandas()
    highest = np.zeros(found["id"].max() + 1 if len(found) else 1, dtype=np.int64)
    highest[found["id"]] = found["highest"]
    return blocks.drop("counts").groupBy("block").cogroup(totals).applyInArrow(_result(highest), RESULT)
