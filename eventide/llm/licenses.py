"""Find licence texts and notices inside documents.

Texts are normalised to lower-case words. A passage is compared with a licence
template by the Dice coefficient over their word bigrams, repeats included:
twice the bigrams they share, divided by the bigrams they have. Templates that
a text is too short for, or shares too few bigrams with, are ruled out first.

Defined results for odd input: a null or empty text has no licence; repeated
rows are scanned each on their own; an empty table gives an empty result;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files
from math import inf

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import table_path

MIN_DICE = 0.8

#: A notice that reserves all rights. It grants nothing, and stands in front of many licences that do.
RESERVED = "All-Rights-Reserved"

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ")
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder. ")
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ")
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
    "PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, "
    "INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT "
    "OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")


def _named(name: str) -> list[str]:
    """One-line notices that only name a licence."""
    return [f"Released under the {name}.", f"Licensed under the {name}."]


def _full_text(name: str) -> str:
    return files("eventide.llm").joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")


def _gnu(name: str, version: str) -> list[str]:
    """Notices of a version of a GNU licence."""
    return [
        f"This work is licensed under the {name}, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
    ]


def _creative_commons() -> dict[str, list[str]]:
    """Notices of the six Creative Commons licences in all versions."""
    terms = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivs"}
    notices = {}
    for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        for version, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            name = "-".join(terms[term] for term in code.split("-"))
            if version == "4.0":
                name = name.replace("NoDerivs", "NoDerivatives")
            title = f"Creative Commons {name} {version} {scope} License"
            notices[f"CC-{code}-{version}"] = [f"Licensed under CC {code} {version}.", f"This work is licensed under a {title}.", title]
    return notices


#: Licence name to the texts that state it: short notices and full texts.
TEMPLATES = {
    RESERVED: ["All rights reserved."],
    "MIT": [
        *_named("MIT License"),
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
        "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
        "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        *_named("ISC License"),
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": _named("BSD License"),
    "BSD-2-Clause": [*_named("BSD 2-Clause License"), _BSD_START + _BSD_END],
    "BSD-3-Clause": [*_named("BSD 3-Clause License"), _BSD_START + "3. " + _BSD_NAMES + _BSD_END],
    "BSD-4-Clause": [*_named("BSD 4-Clause License"), _BSD_START + _BSD_ADVERTISING + "4. " + _BSD_NAMES + _BSD_END],
    "Apache-1.1": _named("Apache License, Version 1.1"),
    "Apache-2.0": [
        *_named("Apache License, Version 2.0"),
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        _full_text("Apache-2.0"),
    ],
    "MPL-1.1": [
        *_named("Mozilla Public License, version 1.1"),
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/",
        _full_text("MPL-1.1"),
    ],
    "MPL-2.0": [
        *_named("Mozilla Public License, version 2.0"),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        _full_text("MPL-2.0"),
    ],
    "GPL-1.0": [*_gnu("GNU General Public License", "1"), _full_text("GPL-1.0")],
    "GPL-2.0": [*_gnu("GNU General Public License", "2"), _full_text("GPL-2.0")],
    "GPL-3.0": [*_gnu("GNU General Public License", "3"), _full_text("GPL-3.0")],
    "LGPL-2.0": [*_gnu("GNU Library General Public License", "2"), _full_text("LGPL-2.0")],
    "LGPL-2.1": [*_gnu("GNU Lesser General Public License", "2.1"), _full_text("LGPL-2.1")],
    "LGPL-3.0": [*_gnu("GNU Lesser General Public License", "3"), _full_text("LGPL-3.0")],
    "AGPL-3.0": [*_gnu("GNU Affero General Public License", "3"), _full_text("AGPL-3.0")],
    "CC0-1.0": ["Licensed under CC0 1.0.", _full_text("CC0-1.0")],
    **_creative_commons(),
}


def words_of(text: str) -> list[str]:
    """Lower-case words: letters and digits."""
    return re.findall(r"\w+", text.lower())


class Scanner:
    """Finds the passages of a text that match a template."""

    def __init__(self, templates: Mapping[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE):
        self.min_dice = min_dice
        self.templates = []
        for name, texts in templates.items():
            for text in texts:
                words = words_of(text)
                bigrams = Counter(zip(words, words[1:]))
                self.templates.append((name, bigrams, bigrams.total()))
        # Shorter templates first: a text that is too short for one is too short for all that follow.
        self.templates.sort(key=lambda template: template[2])
        #: The fewest bigrams of a passage, at which all of them would have to be shared.
        self.least = [min_dice * size / (2 - min_dice) for _, _, size in self.templates]
        self.having: dict[tuple[str, str], list[int]] = defaultdict(list)
        for number, (_, bigrams, _) in enumerate(self.templates):
            for bigram in bigrams:
                self.having[bigram].append(number)

    def scan(self, text: str) -> list[dict]:
        """Matches by place: ``license, dice, start`` (the first word's number) and ``words``."""
        words = words_of(text)
        bigrams = list(zip(words, words[1:]))
        fitting = bisect_right(self.least, len(bigrams))
        hits: dict[int, list[int]] = defaultdict(list)
        for at, bigram in enumerate(bigrams):
            if bigram in self.having:
                for number in self.having[bigram]:
                    if number >= fitting:
                        break
                    hits[number].append(at)
        found = []
        for number, places in hits.items():
            name, template, size = self.templates[number]
            least = self.least[number]
            if len(places) < least:
                continue
            # A longer passage is below the least Dice even if it has the whole template.
            reach = int((2 / self.min_dice - 1) * size + 1e-9)
            k = 0
            while k < len(places):
                start = places[k]
                inside = places[k:bisect_left(places, start + reach, k)]
                if len(inside) < least:
                    k += 1
                    continue
                dice, end, surplus = self._best_end(inside, bigrams, template, size)
                if dice < self.min_dice:
                    # One bigram further on, the surplus is higher by 2 at most.
                    k = max(k + 1, bisect_left(places, start + int(-surplus / 2), k))
                    continue
                # Bigrams that the template happens to have may stand before the passage: move each end in turn.
                before = 0.0
                while dice > before:
                    before = dice
                    back = places[k:bisect_right(places, end, k)][::-1]
                    dice, start, _ = self._best_end(back, bigrams, template, size)
                    k = bisect_left(places, start, k)
                    inside = places[k:bisect_left(places, start + reach, k)]
                    dice, end, _ = self._best_end(inside, bigrams, template, size)
                found.append({"license": name, "dice": dice, "start": start, "words": end - start + 2})
                k = bisect_right(places, end, k)
        return best_apart(found)

    def _best_end(self, places: list[int], bigrams: list[tuple[str, str]], template: Counter, size: int) -> tuple[float, int, float]:
        """The best Dice of passages from the first place to another one, that place, and the highest surplus.

        The surplus is twice the shared bigrams less those needed for the least Dice; below 0, no passage matches.
        """
        used: dict[tuple[str, str], int] = defaultdict(int)
        shared, best, end, surplus = 0, 0.0, places[0], -inf
        for place in places:
            bigram = bigrams[place]
            if used[bigram] < template[bigram]:
                used[bigram] += 1
                shared += 1
            both = abs(place - places[0]) + 1 + size
            surplus = max(surplus, 2 * shared - self.min_dice * both)
            if 2 * shared / both > best:
                best, end = 2 * shared / both, place
        return best, end, surplus


def best_apart(found: list[dict]) -> list[dict]:
    """Of matches that overlap, the best ones, by place.

    A match inside another one of at least twice its length goes first: it is a
    part of that text, such as the notice that a full licence suggests.
    """
    def end(match: dict) -> int:
        return match["start"] + match["words"]

    groups: list[list[dict]] = []
    reached = 0
    for match in sorted(found, key=lambda m: m["start"]):
        if not groups or match["start"] >= reached:
            groups.append([])
        groups[-1].append(match)
        reached = max(reached, end(match))
    kept = []
    for group in groups:
        whole = [m for m in group if not any(
            o["words"] >= 2 * m["words"] and o["start"] <= m["start"] and end(m) <= end(o) for o in group)]
        apart: list[dict] = []
        for match in sorted(whole, key=lambda m: (-m["dice"], -m["words"], m["start"], m["license"])):
            if all(match["start"] >= end(m) or m["start"] >= end(match) for m in apart):
                apart.append(match)
        kept += sorted(apart, key=lambda m: m["start"])
    return kept


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``matches`` for every row of ``docs``."""
    @F.pandas_udf("array<struct<license: string, dice: double, start: int, words: int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(templates, min_dice)
        for texts in batches:
            yield pd.Series([scanner.scan(text or "") for text in texts], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("matches"))


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's licence matches, and the licence that matches best.

    All rights are reserved only where no licence is found.
    """
    best = F.array_max(F.transform("matches", lambda m: F.struct(m["license"] != RESERVED, m["dice"], m["license"])))
    return scan_licenses(spark.read.parquet(table_path(base_dir, "documents"))).select(
        "doc_id", F.size("matches").alias("n_matches"), best["license"].alias("license"), best["dice"].alias("dice"), "matches")
