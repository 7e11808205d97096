"""Licence notices in texts, by word-bigram overlap with templates.

A line, a paragraph or the whole text is compared with the templates by the
Dice coefficient of their word bigrams. How far two sizes may differ for the
coefficient still to reach the threshold bounds which templates are compared.
Notices among other words are found by windows that slide over all words of
the text, from each template's own length up to that bound.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tabflow.llm.columns import utf8

#: The notice that programs under one of the GNU licences carry.
GNU_NOTICE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published "
    "by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: The parts of the BSD licences. Only the third condition tells them apart, so
#: they are compared as wholes.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not "
    "limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright "
    "holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not "
    "limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any "
    "theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of "
    "this software, even if advised of the possibility of such damage."
)
#: Customary notices and short full texts of common licences, by SPDX identifier.
NOTICES: dict[str, Sequence[str]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.", GNU_NOTICE.format("program", "Affero", "3")),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.", GNU_NOTICE.format("library", "Lesser", "2.1")),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.", GNU_NOTICE.format("library", "Lesser", "3")),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", BSD_CONDITIONS + BSD_DISCLAIMER),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER),
    "Zlib": (
        "Licensed under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
        "freely, subject to the following restrictions:",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
}
#: Words that make another licence of nearly the same notice.
VARIANTS = frozenset(("affero", "lesser", "noncommercial", "noderivatives", "sharealike", "nc", "nd", "sa"))
WORD = re.compile(r"[^\W_]+")
PARAGRAPH = re.compile(r"\n[ \t\r]*\n")
#: Windows compared at once; bounds the memory that a very long text takes.
WINDOWS = 4096


def bigrams(text: str, most: float = float("inf")) -> set[tuple[str, str]]:
    """Distinct pairs of neighbouring words, without punctuation; empty as soon
    as there are more than ``most``."""
    found: set[tuple[str, str]] = set()
    before = None
    for match in WORD.finditer(text):
        word = match.group()
        if before is not None:
            found.add((before, word))
            if len(found) > most:
                return set()
        before = word
    return found


def same_variant(template: set[str], text: set[str]) -> bool:
    """Whether a text has all version numbers of a template, and the same
    variant words."""
    return {w for w in template if w.isdigit()} <= text and template & VARIANTS == text & VARIANTS


class Templates:
    """Licence templates sorted by their number of bigrams."""

    def __init__(self, notices: Mapping[str, Sequence[str]], min_dice: float):
        self.min_dice = min_dice
        self.rows = sorted(((len(b), name, b) for name, texts in notices.items() for t in texts if (b := bigrams(t.lower()))), key=lambda row: row[:2])
        self.sizes = [size for size, _, _ in self.rows]
        self.words = [set(chain.from_iterable(b)) for _, _, b in self.rows]
        self.most = self.sizes[-1] * (2 - min_dice) / min_dice if self.rows else 0
        # Template words get the lowest numbers, so a small table tells which pairs of them are template bigrams.
        pairs = sorted(set().union(*(b for _, _, b in self.rows)))
        self.numbers = {word: i for i, word in enumerate(sorted({word for pair in pairs for word in pair}))}
        self.pair_at = np.full((len(self.numbers),) * 2, -1)
        for i, (a, b) in enumerate(pairs):
            self.pair_at[self.numbers[a], self.numbers[b]] = i
        self.holds = np.array([[pair in b for _, _, b in self.rows] for pair in pairs], dtype=bool).reshape(len(pairs), len(self.rows))
        # The fewest shared bigrams with which a window of a template's own length reaches the threshold.
        self.fewest = np.array([ceil(size * min_dice / (2 - min_dice) - 1e-9) for size in self.sizes], dtype=np.int64)

    def best(self, text: str) -> tuple[float, str] | None:
        """The template nearest to a lower-case text, if it reaches the
        threshold; ties go to the identifier that sorts first."""
        own = bigrams(text, self.most)
        room = (2 - self.min_dice) / self.min_dice
        near = self.rows[bisect_left(self.sizes, len(own) / room):bisect_right(self.sizes, len(own) * room)] if own else []
        scored = [(2 * len(own & b) / (len(own) + size), name, b) for size, name, b in near]
        words = set(chain.from_iterable(own))
        fitting = [(-dice, name) for dice, name, b in scored if dice >= self.min_dice and same_variant(set(chain.from_iterable(b)), words)]
        top = min(fitting, default=None)
        return top and (-top[0], top[1])

    def within(self, text: str) -> dict[str, float] | None:
        """Licences whose notices stand anywhere among a lower-case text's
        words. Where notices of several licences fit the same words, only the
        nearest counts. None if the text shares too few bigrams with every
        template for any part of it to reach the threshold."""
        numbers = defaultdict(count(len(self.numbers)).__next__, self.numbers)
        words = np.fromiter(map(numbers.__getitem__, map(re.Match.group, WORD.finditer(text))), dtype=np.int64)
        at = np.flatnonzero((words[:-1] < len(self.numbers)) & (words[1:] < len(self.numbers)))
        pair = self.pair_at[words[at], words[at + 1]]
        at, pair = at[pair >= 0], pair[pair >= 0]
        likely = np.flatnonzero(self.holds[np.unique(pair)].sum(axis=0) >= self.fewest) if len(at) else ()
        if not len(likely):
            return None
        windows = []
        before = None
        for row in likely:
            size, name, _ = self.rows[row]
            longest, fewest = int(size * (2 - self.min_dice) / self.min_dice), self.fewest[row]
            own = at[self.holds[pair, row]]
            starts = own[:len(own) - fewest + 1]
            starts = starts[own[fewest - 1:] - starts < longest]
            if len(starts) and before is None:
                before = self._before(words)
            hit = np.zeros(len(words) + longest, dtype=bool)
            hit[own] = True
            for i in range(0, len(starts), WINDOWS):
                start = starts[i:i + WINDOWS, None]
                places = start + np.arange(longest)
                # Behind the text's end stand other words.
                inside = np.minimum(places, len(before) - 1)
                new = (before[inside] < start) | (places >= len(before))
                shared = new & hit[places]
                dice = (2 * shared.cumsum(axis=1) / (new.cumsum(axis=1) + size))[:, size - 1:]
                best = dice.argmax(axis=1)
                top = dice[np.arange(len(dice)), best]
                windows += [(-d, name, a, a + size + b, row) for d, a, b in zip(top.tolist(), start[:, 0].tolist(), best.tolist()) if d >= self.min_dice]
        found: dict[str, float] = {}
        taken = np.zeros(len(words) + 1, dtype=bool)
        spelled = list(numbers) if windows else []
        for dice, name, start, end, row in sorted(windows):
            if not taken[start:end].any() and same_variant(self.words[row], {spelled[w] for w in words[start:end + 1].tolist()}):
                taken[start:end] = True
                found.setdefault(name, -dice)
        return found

    @staticmethod
    def _before(words: np.ndarray) -> np.ndarray:
        """Where each bigram of a text stood last before; -1 for its first."""
        keys = (words[:-1] << 32) | words[1:]
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        before = np.full(len(keys), -1)
        before[order[1:][same]] = order[:-1][same]
        return before

    def scan(self, text: str) -> dict[str, float]:
        """Every licence found in a line, a paragraph or the whole text, or
        among other words."""
        text = text.lower()
        found = self.within(text)
        if found is None:
            return {}
        for part in {text, *PARAGRAPH.split(text), *text.split("\n")}:
            if hit := self.best(part):
                found[hit[1]] = max(hit[0], found.get(hit[1], 0.0))
        return found


def find_licences(text: str | Column = "text", notices: Mapping[str, Sequence[str]] = NOTICES, min_dice: float = 0.8) -> Column:
    """Licences of each text as an array of ``licence`` and ``dice``, best
    first; empty for a NULL or empty text and where there is none."""

    @F.pandas_udf("array<struct<licence:string,dice:double>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = Templates(notices, min_dice)
        for batch in batches:
            hits = (templates.scan(t.decode("utf-8", "replace")) for t in batch)
            yield pd.Series([[{"licence": k, "dice": d} for k, d in sorted(h.items(), key=lambda x: (-x[1], x[0]))] for h in hits], dtype=object)

    return found.asNondeterministic()(utf8(text))
