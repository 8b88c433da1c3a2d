"""Licenses of documents, recognised by their sentences.

A text is read as its bare words, so comment signs, indents, line breaks and
punctuation don't matter. Known license sentences are looked up in it; the
identifiers found are matched, in order, against license rules.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame

from carestar.llm.spans import Span, scan

# How a text says that it is under a license, before the license's name.
UNDER = (r"(?<!not )(?<!never )(?:(?:this|the) (?:source )?(?:code|content|data|document|documentation|file|library|module|package|program"
         r"|project|repository|software|text|work) (?:is|are) )?(?:dual )?(?:licen[sc]es this (?:file|work) to you under"
         r"|(?:licensed|released|distributed|available|published|provided|covered) (?:under|by)|licen[sc]e(?: is)?) (?:either (?:of )?)?(?:the )?"
         r"(?:terms (?:and conditions )?of (?:the )?)?")
VERSION = r" ?(?:version |v ?)?([0-9](?: [0-9]\b)?)"
GNU = r"(?:gnu )?"
# Known sentences by identifier, as patterns over lower-case words with single spaces. A group holds the version.
SENTENCES = {
    # Without "license" it may be the institute that released or published something.
    "mit-name": UNDER + r"(?:(?:mit|expat|mit x11)(?: open source)? licen[sc]e|(?<!by )(?<!by the )(?:mit|expat)\b(?! press))",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                 "documentation files the software to deal in the software without restriction including without limitation "
                 "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
                 "permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all "
                  "copies or substantial portions of the software",
    "apache-name": UNDER + r"apache(?: software)?(?: licen[sc]e)? (?:version |v ?)?2(?: 0)?\b(?: licen[sc]e)?",
    "apache-grant": UNDER + "apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-title": "apache license version 2 0 january 2004",
    "gpl-name": UNDER + GNU + f"(?:general public licen[sc]e|gpl){VERSION}",
    "lgpl-name": UNDER + GNU + f"(?:(?:lesser|library) general public licen[sc]e|lgpl){VERSION}",
    "agpl-name": UNDER + GNU + f"(?:affero general public licen[sc]e|agpl){VERSION}",
    **{f"{i}-grant": "(?:[a-z0-9]+ ){1,3}?is free software you can redistribute it and or modify it under the terms of the "
                     f"gnu {name}general public license as published by the free software foundation either{VERSION} of the license "
                     "or at your option any later version"
       for i, name in (("gpl", ""), ("lgpl", "(?:lesser|library) "), ("agpl", "affero "))},
    **{f"{i}-only": f"under the terms of the gnu {name}general public license{VERSION} (?:only )?as published by the free software foundation"
       for i, name in (("gpl", ""), ("lgpl", "(?:lesser|library) "), ("agpl", "affero "))},
    "gpl-title": f"gnu general public license{VERSION} [0-9]* ?(?:june|february) [0-9]{{4}}",
    "lgpl-title": f"gnu (?:lesser|library) general public license{VERSION} [0-9]* ?(?:june|february) [0-9]{{4}}",
    "agpl-title": f"gnu affero general public license{VERSION} 19 november 2007",
    "cc-name": UNDER + r"(?:cc|creative commons) ((?:by|zero|0)(?: (?:nc|sa|nd))*(?: [0-9] [0-9]\b)?)",
    "cc-long": r"creative commons (attribution(?: (?:non ?commercial|share ?alike|no ?deriv(?:ative)?s))*(?: [0-9] [0-9]\b)?)",
    "cc0-title": "cc0 1 0 universal",
    "bsd-name": UNDER + "(?:(?:new|modified|revised|3 clause) bsd licen[sc]e|bsd 3 clause)(?: licen[sc]e)?",
    "bsd-two-name": UNDER + "(?:(?:simplified|freebsd|2 clause) bsd licen[sc]e|bsd 2 clause)(?: licen[sc]e)?",
    "bsd-any-name": UNDER + "bsd(?: style)? licen[sc]e",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted provided "
                      "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the "
                  "following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
                  "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment",
    "bsd-endorse": "(?:neither )?the names? of (?:[a-z0-9]+ ){1,20}?may (?:not )?be used to endorse or promote products derived from this "
                   "software without specific prior written permission",
    "isc-name": UNDER + "isc licen[sc]e",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-name": UNDER + f"(?:mozilla public licen[sc]e|mpl){VERSION}",
    "mpl-grant": f"this source code form is subject to the terms of the mozilla public license{VERSION}",
    "mpl-title": f"mozilla public license{VERSION} 1 definitions",
    "epl-name": UNDER + f"(?:eclipse public licen[sc]e|epl){VERSION}",
    "epl-grant": f"made available under the terms of the eclipse public license{VERSION}",
    "epl-title": f"eclipse public license{VERSION} the accompanying program is provided",
    "boost-name": UNDER + "boost software license",
    "boost-title": "boost software license version 1 0 august 17th 2003",
    "zlib-name": UNDER + "zlib(?: libpng)? licen[sc]e",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it "
                  "and redistribute it freely subject to the following restrictions",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
# Licenses and the sentences that state them, in order. The first sequence that fits is taken, so longer ones come first.
RULES = (
    ("BSD-4-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-conditions", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-name",)), ("BSD-2-Clause", ("bsd-two-name",)), ("BSD", ("bsd-any-name",)),
    ("MIT", ("mit-grant", "mit-notice")), ("MIT", ("mit-name",)),
    *[("Apache-2.0", (f"apache-{s}",)) for s in ("grant", "name", "title")],
    *[(f"{n}-{{}}", (f"{n.lower()}-{s}",)) for n in ("GPL", "LGPL", "AGPL", "MPL", "EPL") for s in ("grant", "only", "name", "title")],
    ("CC-{}", ("cc-name",)), ("CC-{}", ("cc-long",)), ("CC-0-1.0", ("cc0-title",)),
    ("ISC", ("isc-grant",)), ("ISC", ("isc-name",)), ("BSL-1.0", ("boost-name",)), ("BSL-1.0", ("boost-title",)),
    ("Zlib", ("zlib-grant",)), ("Zlib", ("zlib-name",)), ("Unlicense", ("unlicense",)),
)
HINT = re.compile(r"licen[sc]e|permission|redistribution|public\s+domain|creative\s+commons|gpl|\b(?:mpl|epl|apache|cc[ -]by)\b", re.I | re.A)
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)", re.A)
WORD = re.compile(r"[A-Za-z0-9]+")
_PATTERNS = [(i, re.compile(rf"\b{s}\b")) for i, s in SENTENCES.items()]
# Further licenses named right after one, as in "MIT or the Apache License 2.0" and "MIT/Apache-2.0".
_ALSO = [(i, re.compile(rf" (?:or |and )?(?:the )?{s.removeprefix(UNDER)}\b")) for i, s in SENTENCES.items() if i.endswith("-name")]
_SHORT = {"attribution": "BY", "noncommercial": "NC", "sharealike": "SA", "noderivatives": "ND", "noderivs": "ND"}


def known_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """Identifier, version, start and end of the known sentences of a text. Of those that overlap, the first and longest counts."""
    words = list(WORD.finditer(text))
    plain = " ".join(m[0] for m in words).lower()
    begins, at = [], 0
    for m in words:
        begins.append(at)
        at += m.end() - m.start() + 1
    found = sorted(((m.start(), -m.end(), i, _version(m)) for i, p in _PATTERNS for m in p.finditer(plain)))
    out, done = [], 0
    for start, end, identifier, version in found:
        while start >= done:
            done = -end
            first, last = words[bisect_right(begins, start) - 1], words[bisect_right(begins, done - 1) - 1]
            stop = last.end()
            while stop < len(text) and text[stop] in ".!?;:":
                stop += 1
            out.append((identifier, version, first.start(), stop))
            also = [(-m.end(), i, _version(m)) for i, p in _ALSO if (m := p.match(plain, done))] if identifier.endswith("-name") else []
            if also:
                start = done + 1
                end, identifier, version = min(also)
    return out


def _version(m: re.Match[str]) -> str:
    return (m[1] or "") if m.re.groups else ""


def _name(license_name: str, version: str) -> str:
    version = re.sub(r"(non|share|no) (?=commercial|alike|deriv)", r"\1", version)
    words = [_SHORT.get(w, w.upper()) for w in version.split()]
    numbers = ".".join(w for w in words if w[0].isdigit())
    return license_name.format("-".join([w for w in words if not w[0].isdigit()] + [numbers] * bool(numbers)))


def find_in_text(text: str) -> list[Span]:
    """One span per recognised license, from its first to its last sentence."""
    if not HINT.search(text):
        return []
    known = known_sentences(text)
    spans, at = [(m[1], *m.span(), True) for m in TAG.finditer(text)], 0
    while at < len(known):
        for license_name, rule in RULES:
            if tuple(k[0] for k in known[at:at + len(rule)]) == rule:
                version = next((k[1] for k in known[at:at + len(rule)] if k[1]), "")
                spans.append((_name(license_name, version), known[at][2], known[at + len(rule) - 1][3], True))
                at += len(rule)
                break
        else:
            at += 1
    return spans


class _AnyKind(tuple):
    """License names carry versions, so they have no fixed order: spans are ordered by start alone."""

    def index(self, *_: object) -> int:
        return 0


def _scanner() -> Callable[[str], list[Span]]:
    return find_in_text


def find_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of the licenses that each document states, by SPDX-like name.

    A text with unknown sentences between those of one license still counts: only
    known sentences form the sequence. A null or empty text states none.
    """
    return scan(documents, _scanner, _AnyKind(), doc_id, text)
