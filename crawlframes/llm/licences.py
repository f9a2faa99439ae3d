"""Find licence texts and notices in documents by their word pairs."""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframes.llm.shared import map_rows, read_table

#: Short notices by SPDX identifier, as authors put them in their files.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "This project is licensed under the terms of the MIT license."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
                "option) any later version."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "CC0-1.0": ["Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related "
                "or neighboring rights to this work."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "All-rights-reserved": ["All rights reserved."],
}

#: Short licences in full; the files in TEXTS hold longer ones under their SPDX identifiers.
LICENCES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
           "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
           "notice and this permission notice shall be included in all copies or substantial portions of the Software. THE "
           "SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
           "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS "
           "OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
           "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS "
           "PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED "
           "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, "
           "OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION "
           "OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
           "SOFTWARE.",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
            "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
            "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
            "following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote "
            "the original software. If you use this software in a product, an acknowledgment in the product documentation would be "
            "appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be "
            "misrepresented as being the original software. 3. This notice may not be removed or altered from any source "
            "distribution.",
}

TOKEN = re.compile(r"[a-z0-9]+")
TEXTS = Path(__file__).parent / "licence_texts"
LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    words = TOKEN.findall(text.lower())
    return frozenset(zip(words, words[1:]))


def templates() -> list[tuple[str, frozenset]]:
    notices = [(name, word_pairs(text)) for name, texts in NOTICES.items() for text in texts]
    files = [(path.stem, word_pairs(path.read_text("utf-8"))) for path in sorted(TEXTS.glob("*.txt"))]
    return notices + [(name, word_pairs(text)) for name, text in LICENCES.items()] + files


def matching_runs(text: str, templates: list[frozenset], dice: float):
    """(template number, Dice coefficient, shared pairs, start, end) of runs of two lines or more.

    For each line that shares pairs with a template, the best run that begins
    there.  Where the line before lies in the template as a whole, a run that
    begins with it is as good or better, and the shorter one is left out.
    """
    spans = [match.span() for match in LINE.finditer(text) if TOKEN.search(match[0].lower())]
    words = lru_cache(8192)(lambda k: TOKEN.findall(text[slice(*spans[k])].lower()))

    def pairs(k: int):
        """Pairs of a line, and the one that joins it to the next."""
        joined = words(k) + (words(k + 1)[:1] if k + 1 < len(spans) else [])
        return zip(joined, joined[1:])

    every = frozenset().union(*templates)
    near = {k: found for k in range(len(spans)) if (found := every.intersection(pairs(k)))}
    for number, template in enumerate(templates):
        # The coefficient cannot be reached with more pairs than this that the template lacks.
        most_foreign = (2 / dice - 2) * len(template)
        for first in (k for k, found in near.items() if not template.isdisjoint(found)):
            if first - 1 in near and template.issuperset(pairs(first - 1)):
                continue
            seen = set(zip(words(first), words(first)[1:]))
            shared, last, best = len(seen & template), words(first)[-1], (0.0, 0, 0)
            for k in range(first + 1, len(spans)):
                more = words(k)
                new = {(last, more[0]), *zip(more, more[1:])} - seen
                last = more[-1]
                seen |= new
                shared += len(new & template)
                if len(seen) - shared > most_foreign:
                    break
                best = max(best, (2 * shared / (len(seen) + len(template)), shared, -k))
                if shared == len(template):
                    break  # more lines can only add foreign pairs
            if best[0] >= dice:
                yield number, best[0], best[1], spans[first][0], spans[-best[2]][1]


def apart(matches: list[tuple]) -> list[tuple]:
    """The first matches that do not overlap an earlier one of the list; they end with start and end."""
    kept: list[tuple] = []
    for match in matches:
        if all(match[-1] <= other[-2] or match[-2] >= other[-1] for other in kept):
            kept.append(match)
    return kept


def find_licences(text: str | None, known: list[tuple[str, frozenset]], dice: float,
                  every: frozenset | None = None) -> list[tuple[str, float, int, int]]:
    """(licence, Dice coefficient, start, end) of the best matches that do not overlap, in text order.

    Lines, sentences and runs of lines are compared.  A match of a whole licence
    goes before the notices inside it.  `every` holds the pairs of all templates;
    give it where many texts are compared.
    """
    every = every or frozenset().union(*(pairs for _, pairs in known))
    text = text or ""
    # The coefficient of sets of a and b pairs is at most 2 * min(a, b) / (a + b), so a match holds this part of its template.
    span = dice / (2 - dice)
    words = TOKEN.findall(text.lower())
    present = every.intersection(zip(words, words[1:]))
    known = [(name, pairs) for name, pairs in known if len(pairs & present) >= len(pairs) * span]
    if not known:
        return []
    found = [[] for _ in known]
    for unit in (LINE, SENTENCE):
        for match in unit.finditer(text):
            pairs = word_pairs(match[0])
            if pairs.isdisjoint(present):
                continue
            for number, (_, template) in enumerate(known):
                if len(template) * span <= len(pairs) <= len(template) / span:
                    shared = len(pairs & template)
                    score = 2 * shared / (len(pairs) + len(template))
                    if score >= dice:
                        found[number].append((-score, shared, *match.span()))
    for number, score, shared, start, end in matching_runs(text, [pairs for _, pairs in known], dice):
        found[number].append((-score, shared, start, end))
    best = [(score * shared, name, -score, start, end) for (name, _), matches in zip(known, found)
            for score, shared, start, end in apart(sorted(matches, key=lambda x: (x[0], x[2], x[3])))]
    return sorted((match[1:] for match in apart(sorted(best))), key=lambda x: x[2])


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", dice: float = 0.8) -> DataFrame:
    """Licences in each document: one row per input row with an array of licence, dice, start and end.

    Texts are compared by the word pairs of lines, sentences and runs of lines,
    without case and punctuation.  Null and empty texts get an empty
    array.  start and end count characters; end is excluded.
    """
    known = templates()
    every = frozenset().union(*(pairs for _, pairs in known))

    def scan(ids, texts):
        for i, text in zip(ids, texts):
            yield i, [{"licence": n, "dice": s, "start": a, "end": b} for n, s, a, b in find_licences(text, known, dice, every)]

    return map_rows(documents.select(F.col(id_column).cast("long"), F.col(text_column)),
                    f"{id_column} long, licences array<struct<licence:string,dice:double,start:int,end:int>>", scan)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences in the documents table."""
    return scan_licences(read_table(spark, root, "documents"))
