"""A quality classifier: naive Bayes ratios of n-grams as the features of a linear support vector machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import WordHasher, column_bytes

BITS = 18
SIZE = 1 << BITS
TRAINING_ROWS = 6000
EPOCHS = 12


class Indicators:
    """Which hashed n-grams a text has: 3-grams of bytes, and 3-grams of whether words repeat the one before."""

    def __init__(self):
        self._words = WordHasher()
        self._seen = np.zeros(SIZE, dtype=np.int64)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        data, ends = column_bytes(column)
        for first, hashes, offsets in self._words.blocks(column):
            for i in range(len(offsets) - 1):
                text = data[ends[first + i]:ends[first + i + 1]].astype(np.uint32)
                grams = text[:-2] | text[1:-1] << np.uint32(8) | text[2:] << np.uint32(16)
                codes = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
                words = hashes[offsets[i]:offsets[i + 1]]
                same = (words[1:] == words[:-1]).astype(np.uint32)
                runs = np.unique(same[:-2] | same[1:-1] << np.uint32(1) | same[2:] << np.uint32(2))
                yield np.append(self._distinct(codes), runs + np.uint32(SIZE))

    def _distinct(self, codes: np.ndarray) -> np.ndarray:
        place = np.arange(len(codes))
        self._seen[codes] = place
        return codes[self._seen[codes] == place]


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weight of every n-gram, the bias last, and in a second row the n-grams' ratios.

    Indicators are scaled by the classes' log-count ratios and to unit length;
    dual coordinate descent then minimises the squared hinge loss.
    """
    counts = np.ones((2, SIZE + 8))
    for row, label in zip(rows, good, strict=True):
        counts[int(label), row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(good, 1.0, -1.0)
    values = [ratios[r] / max(np.linalg.norm(ratios[r]), 1e-9) for r in rows]
    weights, bias, dual = np.zeros(SIZE + 8), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            row, x, y = rows[i], values[i], signs[i]
            slope = y * (weights[row] @ x + bias) - 1 + dual[i] / (2 * cost)
            new = max(dual[i] - slope / (2 + 1 / (2 * cost)), 0.0)
            step = (new - dual[i]) * y
            weights[row] += step * x
            bias += step
            dual[i] = new
    return np.stack([np.append(weights, bias), np.append(ratios, 0.0)])


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on labelled documents: ``labels`` has ``doc_id`` and a boolean ``good``.

    At most ``rows`` of them are used, those with the smallest hashes of their
    ids, so one task can hold their n-grams. Without labels of both classes every
    text scores 0.5.
    """
    chosen = labels.where("good is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def indicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Indicators()
        for batch in batches:
            grams = [g.astype("<u4").tobytes() for g in found(batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0), "good": batch.column(2), "grams": pa.array(grams, pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [x for b in batches for x in zip(*(c.to_pylist() for c in b.columns), strict=True)]
        table.sort(key=lambda r: r[0])
        good = np.array([r[1] for r in table], dtype=bool)
        if good.any() and not good.all():
            model = fit([np.frombuffer(r[2], dtype="<u4") for r in table], good)
            yield pa.record_batch({"model": pa.array([model.astype("<f4").tobytes()], pa.binary())})

    grams = labelled.mapInArrow(indicate, "doc_id long, good boolean, grams binary")
    found = grams.repartition(1).mapInArrow(learn, "model binary").collect()
    return np.frombuffer(found[0].model, dtype="<f4").reshape(2, -1) if found else np.zeros((2, SIZE + 9), dtype="<f4")


def score(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """``score`` of every document, from 0 to 1: above 0.5 if it looks good. An empty text scores by the bias."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, ratios = shared.value.astype(np.float64)
        products, squares, found = weights * ratios, ratios ** 2, Indicators()
        for batch in batches:
            margins = np.array([products[g].sum() / max(np.sqrt(squares[g].sum()), 1e-9) for g in found(batch.column(1))])
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(1 / (1 + np.exp(-3 * (margins + weights[-1]))))})

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
