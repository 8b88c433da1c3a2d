"""Personal data in texts, also where it is disguised.

A transducer rewrites look-alike letters, spelled digits and "at"/"dot"
disguises to what they stand for and remembers where each character came from.
The same detectors then run over both forms, and what they find in the
rewritten text is mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame

from carestar.llm.spans import Span, clear_of, scan

KINDS = ("email", "ip", "card", "phone")

# Of an e-mail address, the part from the @ on; what stands before it is read backwards, in linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
# Cyrillic and Greek letters that look like Latin ones, each above its double.
LOOK_ALIKES = dict(zip("авеікмнорстухѕјԁАВЕІКМНОРСТУХЅЈαοΑΒΕΖΗΙΚΜΝΟΡΤΥΧ＠．",
                       "abeikmhopctyxsjdABEIKMHOPCTYXSJaoABEZHIKMNOPTYX@.", strict=True))
# Full-width letters and digits lie at a fixed distance from ASCII.
LOOK_ALIKES |= {chr(c + 0xFEE0): chr(c) for c in (*range(48, 58), *range(65, 91), *range(97, 123))}

_WORD = "|".join(DIGIT_WORDS)
_DOT = r"(?:\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+)"
DISGUISE = re.compile(
    rf"(?P<at>\s*[\[({{<]\s*at\s*[\])}}>]\s*|\s+at\s+(?=[A-Z0-9-]+{_DOT}[A-Z0-9]))"
    rf"|(?P<dot>(?<=[A-Z0-9]){_DOT}(?=[A-Z0-9]))"
    rf"|(?P<plus>\bplus\s+(?=(?:{_WORD})\b))"
    rf"|(?P<digit>\b(?:{_WORD})\b)(?:[\s,-]+(?=(?:{_WORD})\b))?"
    rf"|(?P<letter>[{''.join(LOOK_ALIKES)}])", re.I | re.A)
# What a text must hold for a rewrite to be worth trying.
HINT = re.compile(rf"[\s\[({{<]dot[\s\])}}>]|[\[({{<]\s*at\s*[\])}}>]|\b(?:{_WORD})[\s,-]+(?:{_WORD})\b|[{''.join(LOOK_ALIKES)}]", re.I | re.A)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def detect(text: str) -> list[tuple[str, int, int]]:
    """Spans of the plain patterns; a match that fails its check is dropped and not tried shorter."""
    spans = []
    done = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            spans.append(("email", start, m.end()))
            done = m.end()
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in _parts(m[0]))]
        for m in CARD.finditer(text):
            digits = "".join(DIGIT.findall(m[0])) if m.end() - m.start() < 40 else ""
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def _parts(address: str) -> list[str]:
    """Numbers of an address without leading zeros, at most four digits of each."""
    return [(p.lstrip("0") or "0")[:4] for p in address.split(".")]


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and its changes as (start, end) there and (start, end) in the source."""
    out, changes, done, length = [], [], 0, 0
    for m in DISGUISE.finditer(text):
        kind = m.lastgroup
        new = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or (
            DIGIT_WORDS[m["digit"].lower()] if kind == "digit" else LOOK_ALIKES.get(m[0], m[0]))
        out += [text[done:m.start()], new]
        length += m.start() - done
        changes.append((length, length + len(new), m.start(), m.end("digit") if kind == "digit" else m.end()))
        length += len(new)
        done = m.end()
    return "".join([*out, text[done:]]), changes


def disguised(text: str) -> list[Span]:
    """Spans of the source that only the rewritten text shows."""
    plain, changes = rewrite(text)
    starts = [c[0] for c in changes]

    def source(at: int, last: bool) -> int:
        """Source position of a character, or of its end if it is the last of a span."""
        i = bisect_right(starts, at) - 1
        if i < 0:
            return at + last
        start, end, source_start, source_end = changes[i]
        if at < end:
            return source_end if last else source_start
        following = source_end if plain[start] not in DIGIT_WORDS.values() else _after_gap(text, source_end, changes, i)
        return following + at - end + last

    found = []
    for kind, start, end in detect(plain):
        i = bisect_right(starts, end - 1) - 1
        if i >= 0 and changes[i][1] > start:
            found.append((kind, source(start, False), source(end - 1, True), False))
    return found


def _after_gap(text: str, end: int, changes: list[tuple[int, int, int, int]], i: int) -> int:
    """Where copying went on after a spelled digit: past the separator if another digit word follows."""
    return changes[i + 1][2] if i + 1 < len(changes) and not text[end:changes[i + 1][2]].strip(" ,-\n\t") else end


def find_in_text(text: str) -> list[Span]:
    plain = [(*s, True) for s in detect(text)]
    return plain + (clear_of(disguised(text), plain) if HINT.search(text) else [])


def _scanner() -> Callable[[str], list[Span]]:
    return find_in_text


def find_personal_data(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of e-mail addresses, IP addresses, card and phone numbers in every document.

    Disguised ones are added where they overlap no plain one. A null or empty
    text has no spans; repeated rows give repeated results.
    """
    return scan(documents, _scanner, KINDS, doc_id, text)
