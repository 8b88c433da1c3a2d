"""A word-pair language model with deleted interpolation, trained and applied on a corpus.

The chance of a word is a mixture of its share after the word before it, its
share of all words, and an equal share for every known word and one unknown.
The mixture depends on how often the word before was seen. Its weights are
learned by expectation-maximisation on held-out counts: each occurrence is
deleted from the counts that predict it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.blocks import SLICES, add_up, in_order, pack, parts_for, runs, slice_batch, sliced, unpack
from carestar.llm.text import WordHasher, mix, stored

# Stand before and after the words of every text.
START, END = np.uint64(1), np.uint64(2)
CONTEXTS = 64
# Likelihood ratios are told apart by a quarter of a power of two; ZERO stands for none.
STEPS, ZERO = 4, -1_000_000
BLOCKS = "block long, doc_id array<long>, learn array<boolean>, sizes binary, words binary, places binary"
SEEN = "doc_id array<long>, sizes binary, places binary, seen binary, pairs binary, evidence array<struct<context int, pair int, word int, n long>>"


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each between START and END, and their number by text."""
    out, sizes = [], []
    for _, words, offsets in WordHasher(lower=True).blocks(texts):
        counts = np.diff(offsets)
        row = np.repeat(np.arange(len(counts)), counts)
        own = np.full(len(words) + 2 * len(counts), END)
        own[offsets[:-1] + 2 * np.arange(len(counts))] = START
        own[np.arange(len(words)) + 2 * row + 1] = words
        out.append(own)
        sizes.append(counts + 2)
    return np.concatenate(out), np.concatenate(sizes)


def word_pairs(places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second word of each distinct pair, and the pair that every word but START ends."""
    ends = np.ones(len(places), dtype=bool)
    ends[np.cumsum(sizes) - sizes] = False
    at = np.flatnonzero(ends)
    distinct, pair = np.unique(places[at - 1] << 32 | places[at], return_inverse=True)
    return distinct >> 32, distinct & 0xFFFFFFFF, pair


def pair_keys(words: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(words[first] + mix(words[second]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, rows in runs(batches, text=2):
        words, sizes = sequences(rows.column(2))
        words, places, counts = np.unique(words, return_inverse=True, return_counts=True)
        # Common words get small numbers, which compress well.
        order = np.argsort(-counts, kind="stable")
        number = np.empty_like(order)
        number[order] = np.arange(len(order))
        yield pa.record_batch({
            "block": pa.array([block]), "doc_id": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
            "learn": pa.array([rows.column(1).to_pylist()], pa.list_(pa.bool_())), "sizes": pa.array([pack(sizes)], pa.binary()),
            "words": pa.array([pack(words[order])], pa.binary()), "places": pa.array([pack(number[places])], pa.binary())})


def _opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sizes, whether to learn from each text, distinct words and places of a block."""
    return unpack(row["sizes"]), np.array(row["learn"], dtype=np.int64), unpack(row["words"], "uint64"), unpack(row["places"])


def _slices(parts: int, pairs: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, learn, words, places = _opened(row)
                if pairs:
                    first, second, of = word_pairs(places, sizes)
                    keys, counts = pair_keys(words, first, second), np.bincount(of, np.repeat(learn, sizes - 1))
                else:
                    keys, counts = words, np.bincount(places, np.repeat(learn, sizes))
                order = np.argsort(keys)
                yield slice_batch(list(sliced(row["block"], keys[order], counts[order].astype(np.int64), parts)))

    return run


def _count(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    return {"totals": counts}


def _vocabulary(keys: np.ndarray, counts: np.ndarray) -> list[int]:
    """Words and distinct words seen in training."""
    counts = counts[keys != START]
    return [int(counts.sum()), int((counts > 0).sum())]


def _by_key(keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Totals that came in the order of sorted keys, in the keys' own order."""
    out = np.empty_like(totals)
    out[np.argsort(keys)] = totals
    return out


def _shares(pairs: np.ndarray, context: np.ndarray, word: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray]:
    """How much likelier than an equal share a word is after its context, and by itself."""
    return pairs * (v + 1) / np.maximum(context, 1), word * (v + 1) / max(n, 1)


def _level(ratio: np.ndarray) -> np.ndarray:
    return np.where(ratio > 0, np.round(STEPS * np.log2(np.maximum(ratio, 1e-300))), ZERO).astype(np.int64)


def _context(counts: np.ndarray) -> np.ndarray:
    """Bucket of a context by how often it was seen: 0, 1, 2-3, 4-7, ..."""
    return np.frexp(counts.astype(np.float64))[1]


def _with_counts(n: int, v: int):
    """Training counts of a block's words and pairs, and what its own occurrences say about the mixture."""
    def run(blocks: pa.Table, words: pa.Table, pairs: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        sizes, learn, hashes, places = _opened(row)
        first, second, of = word_pairs(places, sizes)
        seen = _by_key(hashes, words)
        together = _by_key(pair_keys(hashes, first, second), pairs)
        own = np.bincount(of, np.repeat(learn, sizes - 1))
        known = np.flatnonzero(own)
        # The occurrence to predict is deleted from all counts.
        context = seen[first[known]] - 1
        levels = map(_level, _shares(together[known] - 1, context, seen[second[known]] - 1, n - 1, v))
        evidence = (pd.DataFrame(dict(zip(("context", "pair", "word", "n"), (_context(context), *levels, own[known].astype(np.int64)), strict=True)))
                    .groupby(["context", "pair", "word"], as_index=False).sum())
        return pa.table({"doc_id": blocks["doc_id"], "sizes": blocks["sizes"], "places": blocks["places"],
                         "seen": pa.array([pack(seen)], pa.binary()), "pairs": pa.array([pack(together)], pa.binary()),
                         "evidence": pa.array([evidence.to_dict("records")], pa.list_(pa.struct(
                             [("context", pa.int32()), ("pair", pa.int32()), ("word", pa.int32()), ("n", pa.int64())])))})

    return lambda blocks, totals: run(blocks, *(in_order(totals.filter(pa.compute.equal(totals["pairs"], p)), "totals") for p in (False, True)))


def learn_mixture(evidence: pd.DataFrame, rounds: int = 200) -> np.ndarray:
    """Weights of pair, word and equal share for each context bucket, by expectation-maximisation.

    One made-up occurrence for each share keeps all weights above zero, but in
    bucket 0 the pair's, as there an unseen context predicts nothing.
    """
    prior = np.ones((CONTEXTS + 1, 3))
    prior[0, 0] = 0
    weights = prior / prior.sum(axis=1, keepdims=True)
    context, n = evidence["context"].to_numpy(dtype=np.int64), evidence["n"].to_numpy(dtype=np.float64)
    ratios = np.column_stack([np.where(evidence[c] == ZERO, 0.0, np.exp2(evidence[c].to_numpy(dtype=np.float64) / STEPS)) for c in ("pair", "word")]
                             + [np.ones(len(n))])
    for _ in range(rounds):
        shares = weights[context] * ratios
        shares *= (n / shares.sum(axis=1))[:, None]
        expected = prior + np.column_stack([np.bincount(context, s, CONTEXTS + 1) for s in shares.T])
        weights = expected / expected.sum(axis=1, keepdims=True)
    return weights


def _score(n: int, v: int, weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes, places, seen, together = (unpack(row[c]) for c in ("sizes", "places", "seen", "pairs"))
                first, second, of = word_pairs(places, sizes)
                own = weights[_context(seen[first])]
                pair, word = _shares(together, seen[first], seen[second], n, v)
                model = np.log10((own[:, 0] * pair + own[:, 1] * word + own[:, 2]) / (v + 1))
                base = np.log10((seen + 0.1) / (n + 0.1 * (v + 1)))
                begins = np.cumsum(sizes - 1) - (sizes - 1)
                words = second[of]
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_id"], pa.int64()), "n_tokens": pa.array(sizes - 1),
                    "n_known": pa.array(np.add.reduceat((seen[words] > 0).astype(np.int64), begins)),
                    "train_tokens": pa.array(np.full(len(sizes), n, dtype=np.int64)),
                    "base_score": pa.array(np.add.reduceat(base[words], begins)), "score": pa.array(np.add.reduceat(model[of], begins))})

    return run


def score_texts(documents: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    The model learns from the rows where ``learn`` is true; a null counts as false.
    Words are compared without regard to the case of A-Z, and the end of a text
    counts as a word. ``score`` is the model's log10 probability of the whole text,
    ``base_score`` that of single words with 0.1 added to every count. A null or
    empty text is just its end; repeated rows count and are scored each.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text).alias("text"))
    parts = parts_for(rows, "text")
    blocks = stored(rows.mapInArrow(_blocks, BLOCKS), "word-blocks")
    words = stored(add_up(blocks.mapInArrow(_slices(parts, False), SLICES), _count, ["totals"], _vocabulary), "word-counts")
    pairs = add_up(blocks.mapInArrow(_slices(parts, True), SLICES), _count, ["totals"])
    n, v = (x or 0 for x in words.select(F.sum(F.col("summary")[0]), F.sum(F.col("summary")[1])).first())
    totals = words.withColumn("pairs", F.lit(False)).unionByName(pairs.withColumn("pairs", F.lit(True))).drop("summary")
    seen = stored(blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(_with_counts(n, v), SEEN), "counted-blocks")
    evidence = seen.select(F.inline("evidence")).groupBy("context", "pair", "word").agg(F.sum("n").alias("n"))
    # Its size is bound by the levels that 64-bit counts can have, not by the corpus.
    weights = learn_mixture(evidence.toPandas())
    return seen.mapInArrow(_score(n, v, weights), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
