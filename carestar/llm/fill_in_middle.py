"""Fill-in-the-middle examples from documents, built with piece tables.

A document becomes a list of pieces: descriptors (buffer, start, length) over
two buffers that never change, the text and the sentinels. Cutting splits a
descriptor, an arrangement permutes the pieces, and the inverse permutation
restores the document. Texts are copied only when an output is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.text import WHITE_BYTES

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
# Order of the document's parts in the output (0 prefix, 1 middle, 2 suffix), and the sentinel before each.
ARRANGEMENTS = {"plain": ((0, None),), "psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}

_WHITE = np.zeros(256, dtype=bool)
_WHITE[list(WHITE_BYTES)] = True


class Piece(NamedTuple):
    buffer: bytes
    start: int
    length: int


def cut(piece: Piece, places: Iterable[int]) -> list[Piece]:
    """A piece split at ascending places, counted from its own start."""
    edges = [0, *places, piece.length]
    return [Piece(piece.buffer, piece.start + a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """The parts in the order of a form, each after its sentinel."""
    out = []
    for part, sentinel in ARRANGEMENTS[form]:
        if sentinel:
            out.append(Piece(SENTINELS, SENTINELS.index(sentinel), len(sentinel)))
        out.append(parts[part])
    return out


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of an output in the order of the document it was made from, without sentinels."""
    at, cuts = 0, []
    for _, sentinel in ARRANGEMENTS[form]:
        if sentinel:
            at = output.index(sentinel, at)
            cuts += [at, at := at + len(sentinel)]
    parts = cut(Piece(output, 0, len(output)), cuts)[2::2] if cuts else [Piece(output, 0, len(output))]
    order = [part for part, _ in ARRANGEMENTS[form]]
    return [parts[order.index(i)] for i in range(len(order))]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(p.buffer)[p.start:p.start + p.length] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces spell, read piece by piece."""
    h = hashlib.sha256()
    for p in pieces:
        h.update(memoryview(p.buffer)[p.start:p.start + p.length])
    return h.hexdigest()


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: words with the white space before them, and white space at the end."""
    white = _WHITE[np.frombuffer(text, dtype=np.uint8)]
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def choose(seed: int, key: int | None, n: int, rate: int, suffix_first: int) -> tuple[int, int, str]:
    """Cuts (in units) and form of a document, drawn from a hash of the seed and its id."""
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in range(0, 32, 8)]
    first, last = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    return first, last, "plain" if h[2] % 100 >= rate else "spm" if h[3] % 100 < suffix_first else "psm"


def example(key: int | None, text: bytes, seed: int, rate: int, suffix_first: int) -> tuple:
    """Units, form, lengths of prefix and middle in characters, output and its digest, for one document."""
    ends = np.append(0, unit_ends(text))
    n = len(ends) - 1
    first, last, form = choose(seed, key, n, rate, suffix_first)
    whole = Piece(text, 0, len(text))
    if form == "plain" or not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text.decode(), digest([whole])
    parts = cut(whole, (int(ends[first]), int(ends[last])))
    pieces = arrange(parts, form)
    return n, form, *[len(joined([p]).decode()) for p in parts[:2]], joined(pieces).decode(), digest(pieces)


def transform(documents: DataFrame, seed: int = 42, rate: int = 50, suffix_first: int = 80,
              doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256) of every document.

    ``rate`` percent of the documents are cut in three at random unit borders and
    rearranged, ``suffix_first`` percent of these with the suffix first. An empty or
    null text and one that holds a sentinel stay ``plain``, without part lengths.
    The draw depends on seed and id alone, so equal ids draw alike; null ids share one draw.
    """
    columns = ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]

    def run(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [example(int(k) if k else None, (t or "").encode(), seed, rate, suffix_first) for k, t in zip(ids, texts, strict=True)]
        return pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns if c.endswith("chars")})

    made = F.pandas_udf(run, "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")
    # As text, ids keep all their digits beside nulls.
    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), made(F.col(doc_id).cast("string"), text).alias("example")).select("doc_id", "example.*")


def _restored(outputs: pd.Series, forms: pd.Series) -> pd.DataFrame:
    pieces = [restore(o.encode(), f) for o, f in zip(outputs, forms, strict=True)]
    return pd.DataFrame({"text": [joined(p).decode() for p in pieces], "sha256": [digest(p) for p in pieces]})


def restored(output: str = "output", form: str = "form") -> Column:
    """The document that an output was made from, as a struct of ``text`` and its ``sha256``."""
    return F.pandas_udf(_restored, "text string, sha256 string")(output, form)
