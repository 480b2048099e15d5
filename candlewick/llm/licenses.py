"""License notices in documents, found by patience alignment against templates.

A template and a stretch of text are aligned on the words that are unique in both: the longest increasing subsequence of
these anchors is kept, and the gaps between neighbouring anchors are aligned in the same way. The share of the template
that finds a partner is its coverage, so a notice is found with words changed, left out or added. The words that tell one
license from another must find a partner, and where several templates fit the same words the one that explains most wins.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text import LOWER, HashIndex, slices, utf8, word_hashes, words

_TEXTS = files("candlewick.llm") / "license_texts"


def _text(name: str) -> str:
    return (_TEXTS / f"{name}.txt").read_text("utf-8")


def _named(name: str, short: str) -> tuple[str, ...]:
    """The ways to name a license in one line."""
    return f"Licensed under the {name}", f"Released under the {short} License", f"SPDX-License-Identifier: {short}"


def _gnu(kind: str, short: str) -> tuple[str, ...]:
    return (
        f"licensed under the GNU {kind} Public License, version", f"Licensed under the {short}, version",
        f"Licensed under the GNU {short}", f"SPDX-License-Identifier: {short}",
    )


def _gnu_later(kind: str) -> str:
    return (
        f"you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by the "
        "Free Software Foundation"
    )


def _gnu_version(kind: str, short: str, version: str) -> tuple[str, ...]:
    """The same notices with a version."""
    spdx = version if "." in version else f"{version}.0"
    return (
        f"licensed under the GNU {kind} Public License, version {version}", f"Licensed under the {short}, version {version}",
        f"Licensed under the GNU {short} v{version}", f"SPDX-License-Identifier: {short}-{spdx}",
    )


def _gnu_later_version(kind: str, version: str) -> str:
    return (
        f"GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License, or "
        "at your option any later version"
    )


def _mozilla(version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the Mozilla Public License, Version {version}", f"SPDX-License-Identifier: MPL-{version}",
        f"subject to the terms of the Mozilla Public License, v. {version}", _text(f"MPL-{version}"),
    )


def _creative_commons(kind: str, short: str) -> tuple[str, ...]:
    """The long and the short notice, and the sentence that opens the legal code."""
    return (
        f"licensed under a Creative Commons {kind} 4.0 International License", f"Licensed under CC {short} 4.0",
        f"SPDX-License-Identifier: CC-{short}-4.0",
        f"the terms and conditions of this Creative Commons {kind} 4.0 International Public License",
    )


#: Notices and full texts in common use, by license.
TEMPLATES = {
    "All-rights-reserved": "All rights reserved",
    "Apache": _named("Apache License", "Apache"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0", _text("Apache-2.0"),
    ),
    "GPL": _gnu("General", "GPL"),
    "GPL-2.0": (*_gnu_version("General", "GPL", "2"), _text("GPL-2.0")),
    "GPL-3.0": (*_gnu_version("General", "GPL", "3"), _text("GPL-3.0")),
    "GPL-later": _gnu_later("General"),
    "GPL-2.0-later": _gnu_later_version("General", "2"),
    "GPL-3.0-later": _gnu_later_version("General", "3"),
    "LGPL": _gnu("Lesser General", "LGPL"),
    "LGPL-2.0": (*_gnu_version("Library General", "LGPL", "2"), _text("LGPL-2.0")),
    "LGPL-2.1": (*_gnu_version("Lesser General", "LGPL", "2.1"), _text("LGPL-2.1")),
    "LGPL-3.0": (*_gnu_version("Lesser General", "LGPL", "3"), _text("LGPL-3.0")),
    "LGPL-later": _gnu_later("Lesser General"),
    "LGPL-2.1-later": _gnu_later_version("Lesser General", "2.1"),
    "LGPL-3.0-later": _gnu_later_version("Lesser General", "3"),
    "AGPL": _gnu("Affero General", "AGPL"),
    "AGPL-3.0": (*_gnu_version("Affero General", "AGPL", "3"), _text("AGPL-3.0")),
    "AGPL-later": _gnu_later("Affero General"),
    "AGPL-3.0-later": _gnu_later_version("Affero General", "3"),
    "MPL": _named("Mozilla Public License", "MPL"),
    "MPL-1.1": _mozilla("1.1"),
    "MPL-2.0": _mozilla("2.0"),
    "EPL": _named("Eclipse Public License", "EPL"),
    "MIT": _named("MIT License", "MIT"),
    "MIT-permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction", _text("MIT"),
    ),
    "BSD": (
        *_named("BSD License", "BSD"), "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met", _text("BSD"),
    ),
    "ISC": (
        *_named("ISC License", "ISC"), "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted", _text("ISC"),
    ),
    "CC0": ("Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0", _text("CC0-1.0")),
    "CC-BY": _creative_commons("Attribution", "BY"),
    "CC-BY-SA": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND": _creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
}
#: Share of a template that must be matched.
COVERAGE = 0.8
#: Words that tell one license from another. Those among a template's first OPENING words must be matched.
IDENTIFYING = (
    "Apache MIT BSD ISC GNU GPL LGPL AGPL Lesser Library Affero Mozilla MPL Eclipse EPL CC CC0 BY SA NC ND Attribution ShareAlike "
    "NonCommercial NoDerivatives reserved 1 2 3 v2 v3"
)
OPENING = 16

#: Bytes between words: everything in ASCII but letters and digits.
_BREAK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal words, rising on both sides."""
    head = 0
    while head < min(len(text), len(template)) and text[head] == template[head]:
        head += 1
    pairs = [(i, i) for i in range(head)]
    text, template = text[head:], template[head:]
    counts, wanted = Counter(text), Counter(template)
    where = {word: i for i, word in enumerate(text) if counts[word] == 1}
    tops: list[int] = []
    piles: list[list[tuple[int, int, int]]] = []
    for j, word in enumerate(template):
        if wanted[word] == 1 and word in where:
            pile = bisect_left(tops, where[word])
            card = (where[word], j, len(piles[pile - 1]) - 1 if pile else -1)
            if pile == len(piles):
                piles.append([])
                tops.append(0)
            piles[pile].append(card)
            tops[pile] = card[0]
    anchors, back = [], -1
    for pile in reversed(piles):
        i, j, back = pile[back]
        anchors.append((i, j))
    if anchors:
        i = j = 0
        for next_i, next_j in [*reversed(anchors), (len(text), len(template))]:
            pairs += [(head + i + a, head + j + b) for a, b in align(text[i:next_i], template[j:next_j])]
            if next_j < len(template):
                pairs.append((head + next_i, head + next_j))
            i, j = next_i + 1, next_j + 1
    return pairs


def _hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    data = np.where(_BREAK[data], np.uint8(32), LOWER[data])
    starts, ends, owner = words(data, offsets)
    return word_hashes(data, starts, ends), starts, ends, owner, offsets


class _Pattern(NamedTuple):
    """A template's words, how many must be matched, and those that must be among them."""

    license: str
    words: np.ndarray
    need: int
    identifying: np.ndarray

    def aligned(self, text: np.ndarray, at: int, end: int) -> list[tuple[int, int]]:
        """Pairs of places in the text and the template, from a stretch that begins at `at` or where the notice does."""
        width = len(self.words) * 3 // 2 + 1
        pairs = align(text[at : min(at + width, end)].tolist(), self.words.tolist())
        early = sorted(i - j for i, j in pairs)[len(pairs) // 4] if len(pairs) >= self.need else 0
        if early > 0:
            again = align(text[at + early : min(at + early + width, end)].tolist(), self.words.tolist())
            if len(again) > len(pairs):
                return [(at + early + i, j) for i, j in again]
        return [(at + i, j) for i, j in pairs]

    def notices(self, text: np.ndarray, code: np.ndarray, inside: np.ndarray, must: np.ndarray, last: np.ndarray) -> Iterator[list]:
        """The aligned pairs of each notice. `code` numbers the words of the text, `inside` tells which numbers belong to
        the template and `must` has those of its identifying words."""
        belongs = inside[code]
        seen, places = np.concatenate([[0], np.cumsum(belongs)]), np.flatnonzero(belongs)
        stops = np.minimum(places + len(self.words) * 3 // 2 + 1, last[places])
        full = seen[stops] - seen[places] >= self.need
        places, stops = places[full], stops[full]
        for word in must:
            where = np.flatnonzero(code == word)
            full = np.searchsorted(where, stops) > np.searchsorted(where, places)
            places, stops = places[full], stops[full]
        after = 0
        for at in places.tolist():
            if at < after:
                continue
            pairs = self.aligned(text, at, last[at])
            if len(pairs) < self.need:
                # A stretch gains at most one match for each word that it moves on.
                after = at + 1 + (self.need - len(pairs)) // 2
            elif np.isin(self.identifying, self.words[[j for _, j in pairs]]).all():
                after = pairs[-1][0] + 1
                yield pairs


def _patterns(templates: Mapping[str, str | Sequence[str]], coverage: float) -> list[_Pattern]:
    texts = [(name, t) for name, given in templates.items() for t in ([given] if isinstance(given, str) else given)]
    hashes, _, _, owner, _ = _hashes(pa.array([IDENTIFYING, *(t for _, t in texts)], pa.string()))
    found = []
    for i, (name, _) in enumerate(texts, 1):
        own = hashes[owner == i]
        found.append(_Pattern(name, own, int(np.ceil(coverage * len(own))), np.intersect1d(own[:OPENING], hashes[owner == 0])))
    return found


def _best(found: list[tuple[_Pattern, list[tuple[int, int]]]]) -> Iterator[tuple[_Pattern, list[tuple[int, int]]]]:
    """The notices without those whose identifying words belong to one with more matches, or as many closer together."""
    taken: set[int] = set()
    for pattern, pairs in sorted(found, key=lambda f: (-len(f[1]), len(f[0].words), f[1][-1][0] - f[1][0][0], f[0].license)):
        telling = np.isin(pattern.words, pattern.identifying)
        own = [i for i, j in pairs if telling[j] or not len(pattern.identifying)]
        if 2 * sum(i in taken for i in own) < len(own):
            taken.update(i for i, _ in pairs)
            yield pattern, pairs


def find_notices(
    docs: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES, coverage: float = COVERAGE, id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row (id, license, coverage, start, end) for each notice in a text; start and end are places in its UTF-8 bytes.

    Words are runs of letters and digits, A-Z lower-cased. Only stretches one and a half times as long as the template
    are aligned, and only where enough of its words occur at all, which loses no notice of that length. A license may have
    several templates. A notice within a longer one of the same words, such as `CC BY` in `CC BY-NC`, is not reported.
    NULL and empty texts have no notice. Repeated rows give repeated results. Other columns are not used.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    patterns = _patterns(templates, coverage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unique(np.concatenate([p.words for p in patterns]))
        index = HashIndex(known)
        members = [np.append(np.isin(known, p.words), False) for p in patterns]
        musts = [np.searchsorted(known, p.identifying) for p in patterns]
        for batch in slices(batches, "text"):
            words, starts, ends, owner, offsets = _hashes(batch.column("text"))
            code, last = index.find(words), np.searchsorted(owner, owner, "right")
            present, notices, hits = np.bincount(code + 1, minlength=len(known) + 1)[1:] > 0, [], []
            for pattern, inside, must in zip(patterns, members, musts, strict=True):
                if present[must].all():
                    notices += [(pattern, pairs) for pairs in pattern.notices(words, code, inside, must, last)]
            for pattern, pairs in _best(notices):
                first, final = pairs[0][0], pairs[-1][0]
                text = owner[first]
                span = starts[first] - offsets[text], ends[final] - offsets[text]
                hits.append((text, pattern.license, len(pairs) / len(pattern.words), *map(int, span)))
            columns = list(zip(*sorted(hits), strict=True)) or [()] * 5
            types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(arrays[0]), *arrays[1:]], ["id", "license", "coverage", "start", "end"]
            )

    kind = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(run, f"id {kind}, license string, coverage double, start long, end long")
    return out.withColumnRenamed("id", id_column)
