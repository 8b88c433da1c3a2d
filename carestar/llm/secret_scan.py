"""Secrets in texts: known patterns, and strings that a primed compressor can't predict.

A key or password is novel: a compressor that has seen the text around it and
common identifiers still needs almost as many bytes as the string is long. An
identifier or a path costs next to nothing. Other occurrences of the string itself
don't count as known, and each of them is a secret too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.spans import Span, clear_of, scan

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "novel")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# Strings that may be keys: 20 characters or more, with letters and digits.
SHORTEST = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
MIXED = re.compile(r"[0-9][^0-9]*[A-Za-z]|[A-Za-z][^A-Za-z]*[0-9]")
RUN = re.compile(r"[A-Za-z0-9]+")
# A name before the value, as in key=value; padding at the end is no such sign.
NAME = re.compile(r".*=(?=[^=])")
# Words that make their surroundings sensitive.
SENSITIVE = re.compile(r"key|secret|token|passw|credential|auth|bearer|private|signature|session|certificate", re.I | re.A)
CONTEXT = 80
SURROUNDINGS = 400
# Identifiers that are common in code and configuration.
IDENTIFIERS = b"""
access account address application array authorization background boolean buffer bucket button certificate
character client collection column command component configuration connection container content context
controller count current customer database default description destination development directory document
element encoding endpoint environment error event example exception expression factory feature filename
function generator global group handler header identifier image implementation import index information
input instance integer interface internal iterator key language length library listener location manager
maximum message method minimum model module namespace number object operation option output package page
parameter parent password path pattern performance permission placeholder position previous private process
production project property protocol provider public query queue reference register repository request
resource response result schema secret security selector sequence server service session setting signature
source standard status storage stream string structure system table target template test timestamp token
transaction type undefined update user utility value variable version window http:// https:// www. .com
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 xxxxxxxx
"""


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that a string adds to what is known around it, per byte of the string."""
    known = IDENTIFIERS + after.encode() + before.encode()
    prime = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=prime, write_content_size=False).compress
    return (len(compress(candidate.encode())) - len(compress(b""))) / len(candidate.encode())


def surroundings(text: str, start: int, end: int) -> tuple[str, str]:
    """What stands before and after a string, with its other occurrences blanked."""
    value = NAME.sub("", text[start:end])
    blank = " " * len(value)
    # Wide enough to see an occurrence whole that reaches over the edge.
    before = text[max(0, start - SURROUNDINGS - len(value)):start].replace(value, blank)
    after = text[end:end + SURROUNDINGS + len(value)].replace(value, blank)
    return before[-SURROUNDINGS:], after[:SURROUNDINGS]


def occurrences(text: str, values: Iterable[str]) -> Iterator[tuple[int, int]]:
    """Places of all given strings, in one pass: each is looked up by its longest run of letters and digits."""
    by_run = defaultdict(list)
    for value in values:
        longest = max(RUN.finditer(value), key=lambda m: len(m[0]))
        by_run[longest[0]].append((value, longest.start()))
    if by_run:
        for m in RUN.finditer(text):
            for value, lead in by_run.get(m[0], ()):
                if m.start() >= lead and text.startswith(value, m.start() - lead):
                    yield m.start() - lead, m.start() - lead + len(value)


def scanner(threshold: float = 0.7) -> Callable[[str], list[Span]]:
    def is_novel(text: str, start: int, end: int) -> bool:
        return novelty(text[start:end], *surroundings(text, start, end)) >= threshold

    def find(text: str) -> list[Span]:
        spans, values = [], set()
        lower = text.lower()
        if any(w in lower for w in ASSIGN_WORDS):
            assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
            spans += [("assign", *m.span(), True) for m in assigned]
            # Without digits, a value may be a common word.
            values = {v for m in assigned if MIXED.search(v := m[2].rstrip(".")) and is_novel(text, *m.span(2))}
        if "AKIA" in text:
            spans += [("access", *m.span(), True) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        spans += [("hex", *m.span(), True) for m in HEX.finditer(text)]
        if SENSITIVE.search(text):
            found = [("novel", *m.span(), False) for m in CANDIDATE.finditer(text)
                     if MIXED.search(m[0]) and SENSITIVE.search(text, max(0, m.start() - CONTEXT), m.end() + CONTEXT)]
            novel = [s for s in clear_of(found, spans) if is_novel(text, *s[1:3])]
            spans += novel
            values.update(v for s in novel if MIXED.search(v := NAME.sub("", text[s[1]:s[2]])))
        taken = bytearray(len(text)) if values else b""
        for _, start, end, _ in spans if values else ():
            taken[start:end] = b"\1" * (end - start)
        for start, end in occurrences(text, values):
            # A short value may be a plain name, such as that of a version, so it counts again only where secrets are meant.
            certain = end - start >= SHORTEST or SENSITIVE.search(text, max(0, start - CONTEXT), end + CONTEXT)
            if certain and not any(taken[start:end]):
                spans.append(("novel", start, end, False))
                taken[start:end] = b"\1" * (end - start)
        return spans

    return find


def find_secrets(documents: DataFrame, threshold: float = 0.7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of secrets in every document.

    ``assign``, ``access`` and ``hex`` are plain patterns. ``novel`` spans lie
    within 80 characters of a sensitive word, overlap no other span, and cost at
    least ``threshold`` compressed bytes per byte. Wherever such a string, or an
    equally novel assigned value with letters and digits, stands again in the text,
    that is a ``novel`` span as well; below 20 characters only near a sensitive word. A null or empty text has no spans; repeated rows give
    repeated results.
    """
    return scan(documents, lambda: scanner(threshold), KINDS, doc_id, text)


def redacted(text: str, threshold: float = 0.7, marker: str = "[SECRET]") -> Column:
    """The text with every secret replaced by a marker; a null text stays null."""
    def blank(texts: pd.Series) -> pd.Series:
        find = scanner(threshold)
        return pd.Series([_blank(t, find(t), marker) if t else t for t in texts], dtype=object)

    return F.pandas_udf(blank, "string")(text)


def _blank(text: str, found: list[Span], marker: str) -> str:
    out, done = [], 0
    for _, start, end, _ in sorted(found, key=lambda s: s[1:3]):
        if start >= done:
            out += [text[done:start], marker]
        done = max(done, end)
    return "".join([*out, text[done:]])
