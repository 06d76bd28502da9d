"""Licence notices in texts, by the Dice coefficient of word bigrams.

A text is read as one run of words, across line feeds and punctuation, and templates of
licence notices are compared with windows of it.  Two sets of ``a`` and ``b`` bigrams have a
coefficient of at most ``2 min(a, b) / (a + b)``, so a template is only looked for in texts that
hold enough of its bigrams, and only in windows of about its own number of words.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from importlib import resources
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aqframe.executors import ship_package

_GNU = (
    "This work is licensed under the GNU {kind} Public License, version {{v}}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    " as published by the Free Software Foundation, either version {{v}} of the License, or (at your option) any later version.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    " as published by the Free Software Foundation; version {{v}} of the License.",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    " version {{v}} as published by the Free Software Foundation.",
)
_CC = (
    "Licensed under CC {short} {{v}}.",
    "This work is licensed under a Creative Commons {long} {{v}} License.",
    "This work is licensed under a Creative Commons {long} {{v}} International License.",
    "This work is licensed under a Creative Commons {long} {{v}} Unported License.",
    "Licensed under a Creative Commons {long} {{v}} International License.",
)
_CC_KINDS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Notices and file headers of common licences, by name; {v} stands for each version given behind them.
TEMPLATES = {
    "Apache-{v}": (
        (
            "Licensed under the Apache License, Version {v}.",
            'Licensed under the Apache License, Version {v} (the "License"); you may not use this file except in compliance with'
            " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-{v}"
            " Unless required by applicable law or agreed to in writing, software distributed under the License is distributed"
            ' on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for'
            " the specific language governing permissions and limitations under the License.",
        ),
        ("1.1", "2.0"),
    ),
    "MIT": (("Released under the MIT License.", "Licensed under the MIT License."), ()),
    "BSD-{v}-Clause": (("Licensed under the BSD {v}-Clause License.",), ("2", "3")),
    "GPL-{v}": (tuple(text.format(kind="General") for text in _GNU), ("1", "2", "3")),
    "LGPL-{v}": (tuple(text.format(kind=kind) for kind in ("Lesser General", "Library General") for text in _GNU), ("2", "2.1", "3")),
    "AGPL-{v}": (tuple(text.format(kind="Affero General") for text in _GNU), ("3",)),
    "MPL-{v}": (
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}.",
            'The contents of this file are subject to the Mozilla Public License Version {v} (the "License"); you may not use this'
            " file except in compliance with the License.",
        ),
        ("1.1", "2.0"),
    ),
    **{
        f"CC-{short}-{{v}}": (tuple(text.format(short=short, long=long) for text in _CC), _CC_VERSIONS)
        for short, long in _CC_KINDS.items()
    },
    "CC0-1.0": (
        (
            "To the extent possible under law, the author has waived all copyright to this work.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        ),
        (),
    ),
}

_WORD = re.compile(r"[^\W_]+(?:\.\d+)*")


def notice_templates() -> dict[str, list[str]]:
    """Notices, headers, identifier tags and, where ``licenses`` has it, the full text by licence.

    The full texts serve comparison only: AGPL-3 is put together from GPL-3 and the clauses that differ.
    """
    found = {}
    for name, (texts, versions) in TEMPLATES.items():
        for version in versions or ("",):
            held = found[name.format(v=version)] = [text.format(v=version) for text in texts]
            tag = name.format(v=version if "." in version or "Clause" in name else f"{version}.0")
            held.append(f"SPDX-License-Identifier: {tag}")
    for file in resources.files("aqframe.llm").joinpath("licenses").iterdir():
        found[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return found


class Notice(NamedTuple):
    """A window of words that matches a template; of two that overlap, the one with the greater lead counts."""

    lead: float
    license: str
    score: float
    start: int
    end: int


class Template:
    """Bigrams of a notice, with marks for both ends, and the sizes of windows that can match it."""

    def __init__(self, name: str, words: list[str], threshold: float):
        self.name, self.first, self.last = name, words[0], words[-1]
        self.pairs = frozenset(pairwise(words))
        self.size = len(self.pairs) + 2
        self.threshold = threshold
        #: Bigrams without marks that every match has in common with the template.
        self.needed = max(0, int(np.ceil(self.size * threshold / (2 - threshold) - 1e-9)) - 2)
        self.longest = int(len(words) * (2 - threshold) / threshold) + 1


class _Windows:
    """Windows of one text compared with one template."""

    def __init__(self, template: Template, words: list[str], before: np.ndarray, final: np.ndarray):
        self._template, self._before, self._final = template, before, final
        self._shared = np.fromiter((pair in template.pairs for pair in pairwise(words)), bool, len(words) - 1)
        self._first = np.fromiter((word == template.first for word in words), bool, len(words))
        self._last = np.fromiter((word == template.last for word in words), bool, len(words))

    def bounds(self) -> Iterator[tuple[int, float]]:
        """Words that can begin a match, each with a lead that no window from there exceeds."""
        template = self._template
        total = np.concatenate(([0], np.cumsum(self._shared)))
        ends = np.minimum(np.arange(len(total)) + template.longest - 1, len(total) - 1)
        distinct = np.append(np.cumsum((self._shared & self._final)[::-1])[::-1], 0)
        shared = np.minimum(total[ends] - total, distinct)
        starts = np.flatnonzero((self._first | np.append(self._shared, False)) & (shared >= template.needed))
        most = shared[starts] + 2
        return zip(starts.tolist(), (2 * most - template.threshold * (template.size + most)).tolist(), strict=True)

    def best(self, start: int, limit: int) -> Notice | None:
        """The window from ``start`` that leads the threshold by most and ends by ``limit``, if any reaches it."""
        template = self._template
        end = min(limit, start + template.longest)
        new = self._before[start : end - 1] < start
        size = np.concatenate(([0], np.cumsum(new))) + 2
        shared = np.concatenate(([0], np.cumsum(new & self._shared[start : end - 1])))
        shared += self._last[start:end] + int(self._first[start])
        leads = 2 * shared - template.threshold * (template.size + size)
        at = int(leads.argmax())
        if leads[at] < -1e-9:
            return None
        score = 2 * int(shared[at]) / (template.size + int(size[at]))
        return Notice(float(leads[at]), template.name, score, start, start + at + 1)


class NoticeIndex:
    """Templates by their bigrams."""

    def __init__(self, templates: dict[str, str | list[str]], threshold: float):
        texts = [(name, text) for name, held in sorted(templates.items()) for text in ([held] if isinstance(held, str) else held)]
        words = [(name, _WORD.findall(text.lower())) for name, text in texts]
        self._templates = [Template(name, held, threshold) for name, held in words if held]
        self._by_pair: dict[tuple[str, str], list[int]] = {}
        for number, template in enumerate(self._templates):
            for pair in template.pairs:
                self._by_pair.setdefault(pair, []).append(number)
        self._always = [number for number, template in enumerate(self._templates) if not template.needed]

    def notices(self, words: list[str]) -> list[Notice]:
        """Matching windows that do not overlap, those that lead by most first, ties to the first name; in text order."""
        if not words:
            return []
        held = self._by_pair.keys() & set(pairwise(words))
        counts = Counter(chain.from_iterable(map(self._by_pair.__getitem__, held)))
        likely = {number for number, count in counts.items() if count >= self._templates[number].needed}
        likely.update(self._always)
        if not likely:
            return []
        seen: dict[tuple[str, str], int] = {}
        before = np.empty(len(words) - 1, dtype=np.int64)
        for at, pair in enumerate(pairwise(words)):
            before[at] = seen.get(pair, -1)
            seen[pair] = at
        final = np.zeros(len(before), dtype=bool)
        final[list(seen.values())] = True
        # Windows are compared only when no other start could lead by more, so most starts inside a long notice never are.
        queue: list[tuple[float, int, int, Notice | None, _Windows]] = []
        for number in likely:
            windows = _Windows(self._templates[number], words, before, final)
            queue.extend((-bound, number, start, None, windows) for start, bound in windows.bounds())
        heapify(queue)
        taken: list[Notice] = []
        while queue:
            _, number, start, found, windows = heappop(queue)
            place = bisect(taken, start, key=lambda notice: notice.start)
            if place and taken[place - 1].end > start:
                continue
            limit = taken[place].start if place < len(taken) else len(words)
            if found and found.end <= limit:
                taken.insert(place, found)
            elif found := windows.best(start, limit):
                heappush(queue, (-found.lead, number, start, found, windows))
        return taken


def license_notices(
    docs: DataFrame,
    templates: dict[str, str | list[str]] | None = None,
    threshold: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find licence notices in whole texts.

    ``templates`` has one or more texts by licence, of any length.  Returns one row per notice:
    ``id``, ``license``, ``score``, ``start`` (characters before it) and ``passage``, from its first
    word to its last.
    Null and empty texts have none; repeated rows are searched as often as they
    come; other columns are not read.
    """
    ship_package(docs.sparkSession)
    index = NoticeIndex(templates or notice_templates(), threshold)
    kinds = [T.StringType(), T.DoubleType(), T.LongType(), T.StringType()]
    names = ["license", "score", "start", "passage"]
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *map(T.StructField, names, kinds)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                notices = index.notices([word.lower() for word in _WORD.findall(text)])
                places = [word.span() for word in _WORD.finditer(text)] if notices else []
                for found in notices:
                    start, end = places[found.start][0], places[found.end - 1][1]
                    rows.append((number, found.license, found.score, start, text[start:end]))
            if rows:
                number, *columns = zip(*rows, strict=True)
                arrays = [batch.column(0).take(pa.array(number)), *map(pa.array, columns)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(scan, schema)
