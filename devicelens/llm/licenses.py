"""Licences of files: notices in the text, else the licence of the nearest directory above.

Texts are compared with templates by the cosine of sparse TF-IDF vectors. A notice is laid over the running text
wherever one of its words for licensing occurs, so it is found across line ends, behind comment marks and inside
longer paragraphs. Titles must fill one line or two, and a licence's full text the whole file. The document
frequencies are counted over all texts. A licence file also speaks for the files below its directory.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from importlib.resources import files as package_files
from math import log, sqrt

from pyspark.sql import DataFrame, functions as F

from devicelens.llm.common import cut, map_texts

GNU_TERMS = """you can redistribute it and/or modify it under the terms of the GNU {0} License as published by the Free
    Software Foundation; either version {1} of the License, or (at your option) any later version."""
GNU_HEADER = "This program is free software: " + GNU_TERMS + """ This program is distributed in the hope that it will be
    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
    PURPOSE. See the GNU {0} License for more details. You should have received a copy of the GNU {0} License along with
    this program. If not, see <https://www.gnu.org/licenses/>."""


def gnu(kind: str, version: str) -> tuple[str, ...]:
    return (GNU_TERMS.format(kind, version), GNU_HEADER.format(kind, version),
            f"under the terms of the GNU {kind} License version {version}",
            f"licensed under the GNU {kind} License, version {version}")


# Notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
                   compliance with the License. You may obtain a copy of the License at
                   http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
                   software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
                   CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
                   permissions and limitations under the License."""),
    "AGPL-3.0": gnu("Affero General Public", "3"),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Use of this source code is governed by a BSD-style license"),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Licensed under CC BY 4.0"),
    "CC-BY-NC-4.0": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Licensed under CC BY-NC 4.0"),
    "CC-BY-SA-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Licensed under CC BY-SA 4.0"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2", *gnu("General Public", "2")),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License version 3",
                *gnu("General Public", "3")),
    "LGPL-2.1": gnu("Lesser General Public", "2.1"),
    "LGPL-3.0": ("This library is licensed under the GNU Lesser General Public License, version 3",
                 *gnu("Lesser General Public", "3")),
    "MIT": ("Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
            documentation files (the "Software"), to deal in the Software without restriction, including without limitation
            the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
            to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
            copyright notice and this permission notice shall be included in all copies or substantial portions of the
            Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
            LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
            SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
            OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
            DEALINGS IN THE SOFTWARE."""),
    "MPL-1.1": ("""The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not
                use this file except in compliance with the License.""",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
}
# Titles of licences. GNU titles without a version allow every version.
TITLES = {
    "AGPL-3.0": ("GNU Affero General Public License", "GNU Affero General Public License Version 3, 19 November 2007"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004", "Apache License 2.0"),
    "GPL-1.0-or-later": ("GNU General Public License",),
    "GPL-2.0": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0": ("GNU General Public License Version 3, 29 June 2007",),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License",),
    "LGPL-2.1": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "MIT": ("MIT License", "The MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
}
FULL_TEXTS = ("Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0",
              "MPL-1.1", "MPL-2.0")
FULL_COSINE = 0.9  # long legal texts resemble each other more than notices do
TERM = re.compile(r"[a-z]+|\d+")
COMMENT_WORDS = {"dnl", "rem"}
NAMES = {"affero", "apache", "bsd", "cc", "creative", "gnu", "lesser", "mit", "mozilla"}  # a template's must be in the text
ANCHOR = re.compile(r"licens|redistribut|permission|permitted|compliance")
CUE = re.compile(r"licen[sc]|redistribut|permi(?:t|ssion)|compliance|\bcc\b|creative commons", re.IGNORECASE)
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)(\..*)?$"


def plain(text: str) -> str:
    return text.lower().replace("licenc", "licens")


def terms(text: str) -> list[str]:
    return [t for t in TERM.findall(plain(text)) if t not in COMMENT_WORDS]


@cache
def full_texts() -> dict[str, tuple[str, ...]]:
    folder = package_files("devicelens.llm") / "license_texts"
    return {name: ((folder / f"{name}.txt").read_text("utf-8"),) for name in FULL_TEXTS}


def known_terms() -> frozenset[str]:
    return frozenset(t for templates in (TEMPLATES, TITLES, full_texts()) for texts in templates.values()
                     for text in texts for t in terms(text))


class NoticeMatcher:
    """Finds templates in texts. Terms of a text that no template has count with the highest weight."""

    def __init__(self, frequency: dict[str, int], documents: int):
        self.rarest = log(1 + documents) + 1
        self.weight = {t: log((1 + documents) / (1 + frequency.get(t, 0))) + 1 for t in known_terms()}
        self.notices, self.titles, self.full = [
            [(name, len(words), self.unit(words), NAMES.intersection(words)) for name, texts in templates.items() for words in map(terms, texts)]
            for templates in (TEMPLATES, TITLES, full_texts())]
        self.anchored: dict[str, list[tuple[int, int]]] = {}  # by word: a notice and where the word stands in it
        for i, words in enumerate(terms(text) for texts in TEMPLATES.values() for text in texts):
            for at, word in enumerate(words):
                if ANCHOR.match(word):
                    self.anchored.setdefault(word, []).append((i, at))

    def unit(self, words: list[str]) -> dict[str, float]:
        vector = {t: n * self.weight.get(t, self.rarest) for t, n in Counter(words).items()}
        norm = sqrt(sum(v * v for v in vector.values()))
        return {t: v / norm for t, v in vector.items()}

    def best(self, words: list[str], templates: list[tuple]) -> tuple[float, int, str | None]:
        """(cosine, length of the template, licence) of the most similar template; of equals the longest."""
        vector = self.unit(words)
        return max(((round(sum(v * template.get(t, 0) for t, v in vector.items()), 9), size, name)
                    for name, size, template, names in templates if names <= vector.keys()), default=(0.0, 0, None))

    def find(self, text: str, min_cosine: float) -> tuple[float, str | None, int]:
        """(cosine, licence, characters that notices take up) of a text."""
        if not CUE.search(text):
            return 0.0, None, 0
        found, spans, at = [], [], 0  # spans: start and end of what matched
        text = plain(text)
        lines = text.splitlines(keepends=True)
        for i, line in enumerate(lines):
            if CUE.search(line):
                after = next((n for n in lines[i + 1:i + 3] if TERM.search(n)), "")
                for unit, templates in ((line, self.notices + self.titles), (line + after, self.titles)):
                    match = self.best(terms(unit), templates)
                    if match[0] >= min_cosine:
                        found.append(match)
                        spans.append((at, at + len(unit.rstrip("\r\n"))))
            at += len(line)
        spots = [m for m in TERM.finditer(text) if m[0] not in COMMENT_WORDS] if ANCHOR.search(text) else []
        words = [m[0] for m in spots]
        if words and (match := self.best(words, self.full))[0] >= max(min_cosine, FULL_COSINE):
            return match[0], match[2], len(text)
        there = NAMES.intersection(words)
        possible = {i for i, (*_, names) in enumerate(self.notices) if names <= there}
        for p, word in enumerate(words):
            for i, before in self.anchored.get(word, ()):
                if i in possible:
                    first, last = max(0, p - before), min(len(words), p - before + self.notices[i][1])
                    match = self.best(words[first:last], self.notices[i:i + 1])
                    if match[0] >= min_cosine:
                        found.append(match)
                        spans.append((spots[first].start(), spots[last - 1].end()))
        held = end = 0
        for start, stop in sorted(spans):
            held, end = held + max(0, stop - max(start, end)), max(end, stop)
        cosine, _, name = max(found, default=(0.0, 0, None))
        return cosine, name, held


def term_frequencies(docs: DataFrame, text: str = "text") -> tuple[dict[str, int], int]:
    """In how many texts each template term occurs, and the number of texts; a row for each term."""
    build = lambda: lambda values: {"_terms": [sorted(vocabulary.intersection(terms(t or ""))) for t in values]}
    vocabulary = known_terms()
    counts = map_texts(docs.select(text), text, build, "_terms array<string>") \
        .select(F.explode(F.concat("_terms", F.array(F.lit("")))).alias("term")).groupBy("term").count().collect()
    counts = {r["term"]: r["count"] for r in counts}
    return counts, counts.pop("", 0)


def find_notices(docs: DataFrame, matcher: NoticeMatcher, min_cosine: float = 0.8, text: str = "text") -> DataFrame:
    """The other columns of docs, the best notice's ``license`` and ``similarity``, and ``is_notice``.

    is_notice tells that notices make up at least half of the text, as in a licence file.
    """
    def build():
        def scan(values: list) -> dict:
            out = {"license": [], "similarity": [], "is_notice": []}
            for value in values:
                similarity, name, held = matcher.find(value or "", min_cosine)
                out["license"].append(name)
                out["similarity"].append(similarity)
                out["is_notice"].append(bool(held) and 2 * held >= len(value))
            return out
        return scan
    return map_texts(docs, text, build, "license string, similarity double, is_notice boolean")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", min_cosine: float = 0.8) -> DataFrame:
    """The other columns of files, license, similarity, is_notice and ``license_from``.

    license_from is ``file`` for a notice in the text, the directory for an inherited licence, else null. A
    directory with several licence files takes the most similar one, then the first by name. Files without
    path inherit nothing.
    """
    found = cut(find_notices(files, NoticeMatcher(*term_frequencies(files, text)), min_cosine, text))
    directory = F.regexp_replace(path, r"/?[^/]*$", "")
    found = found.withColumn("_dir", directory)
    speaks = F.col("license").isNotNull() & (F.col("is_notice") | F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENCE_FILE))
    given = found.where(speaks & F.col("_dir").isNotNull()).groupBy(F.col("_dir").alias("_above")) \
        .agg(F.max_by("license", F.struct("similarity", "license")).alias("_given"))
    steps = F.split("_dir", "/")
    above = found.select("_dir").where(F.col("_dir").isNotNull()).distinct() \
        .withColumn("_depth", F.explode(F.sequence(F.lit(0), F.size(steps)))) \
        .withColumn("_above", F.array_join(F.slice(steps, F.lit(1), F.col("_depth")), "/"))
    inherited = above.join(given, "_above").groupBy(F.col("_dir").alias("_below")) \
        .agg(F.max_by(F.struct("_given", "_above"), "_depth").alias("_from"))
    own = F.col("license").isNotNull()
    return found.join(inherited, found["_dir"] == inherited["_below"], "left") \
        .withColumn("license_from", F.when(own, "file").otherwise(F.col("_from._above"))) \
        .withColumn("license", F.coalesce("license", "_from._given")).drop("_dir", "_below", "_from")
