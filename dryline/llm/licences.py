"""Find licence texts and notices anywhere in documents.

Text and templates are compared without case and punctuation, as multisets of
neighbouring word pairs: the Dice coefficient is twice the pairs in common over
the pairs of both. A passage can only reach the wanted coefficient with a template
if it holds a minimum share of the template's pairs, so most templates are
ruled out by size before anything is compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dryline.llm.text import shingle_hashes, text_function, word_hashes

_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so"""
_KEEP_NOTICE = """subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software."""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_ADVERTS = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the copyright holder."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written
permission."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING
OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _creative_commons() -> Iterator[tuple[str, str]]:
    for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version, reach in (("4.0", "International"), ("3.0", "Unported")):
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."
            yield (f"CC-{kind}-{version}",
                   f"This work is licensed under a Creative Commons {name} {version} {reach} License.")


def _gnu() -> Iterator[tuple[str, str]]:
    """The notices differ in few words, so each licence has every form; else a neighbour's could be closer."""
    for short, kind, version in (("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"),
                                 ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
                                 ("LGPL-2.0", "Library General", "2"),
                                 ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3")):
        licence, publisher = f"GNU {kind} Public License", "as published by the Free Software Foundation"
        for end, terms in (
                ("or-later", f"""{licence} {publisher}, either version {version} of the License, or (at your
                 option) any later version"""),
                ("only", f"{licence} {publisher}, version {version} of the License"),
                ("only", f"{licence} version {version} {publisher}")):
            for work in ("program", "library"):
                yield f"{short}-{end}", f"""This {work} is free software: you can redistribute it and/or modify
                    it under the terms of the {terms}. This {work} is distributed in the hope that it will be
                    useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
                    FITNESS FOR A PARTICULAR PURPOSE. See the {licence} for more details."""
        statement = f"This work is licensed under the {licence}, version {version}"
        yield f"{short}-only", f"{statement}."
        yield f"{short}-or-later", f"{statement} or later."
        yield f"{short}-or-later", f"{statement} or any later version."


#: Licence by SPDX identifier, with the texts and notices that declare it.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", f"{_GRANT}, {_KEEP_NOTICE} {_AS_IS}"),
    ("MIT-0", f"{_GRANT}. {_AS_IS}"),
    ("BSD-2-Clause", f"{_BSD_START} {_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START} 3. {_BSD_NAMES} {_BSD_END}"),
    ("BSD-4-Clause", f"{_BSD_START} {_BSD_ADVERTS} 4. {_BSD_NAMES} {_BSD_END}"),
    ("ISC", f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in
     all copies. {_ISC_END}"""),
    ("0BSD", f"{_ISC_GRANT}. {_ISC_END}"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
     file except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
     writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
     WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
     language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
     a copy of the MPL was not distributed with this file, You can obtain one at
     https://mozilla.org/MPL/2.0/."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("Zlib", "Licensed under the zlib License."),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the
     authors be held liable for any damages arising from the use of this software. Permission is granted to
     anyone to use this software for any purpose, including commercial applications, and to alter it and
     redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be
     misrepresented; you must not claim that you wrote the original software. If you use this software in a
     product, an acknowledgment in the product documentation would be appreciated but is not required. 2.
     Altered source versions must be plainly marked as such, and must not be misrepresented as being the
     original software. 3. This notice may not be removed or altered from any source distribution."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to
     copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
     compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that
     recognize copyright laws, the author or authors of this software dedicate any and all copyright interest
     in the software to the public domain. We make this dedication for the benefit of the public at large and
     to the detriment of our heirs and successors. We intend this dedication to be an overt act of
     relinquishment in perpetuity of all present and future rights to this software under copyright law."""),
    ("Unlicense", "Released under the Unlicense."),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy
     of the software and accompanying documentation covered by this license (the "Software") to use, reproduce,
     display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software,
     and to permit third-parties to whom the Software is furnished to do so, all subject to the following: The
     copyright notices in the Software and this entire statement, including the above license grant, this
     restriction and the following disclaimer, must be included in all copies of the Software, in whole or in
     part, and all derivative works of the Software, unless such copies or derivative works are solely in the
     form of machine-executable object code generated by a source language processor."""),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BUSL-1.1", "Licensed under the Business Source License 1.1."),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("EPL-1.0", """This program and the accompanying materials are made available under the terms of the Eclipse
     Public License v1.0 which accompanies this distribution, and is available at
     http://www.eclipse.org/legal/epl-v10.html"""),
    *((f"EPL-{version}", text) for version in ("1.0", "2.0") for text in (
        f"Licensed under the Eclipse Public License, Version {version}.",
        f"""Eclipse Public License - v {version} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS
         ECLIPSE PUBLIC LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES
         RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.""")),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", """the author(s) have dedicated all copyright and related and neighboring rights to this software
     to the public domain worldwide."""),
    ("CC0-1.0", """The laws of most jurisdictions throughout the world automatically confer exclusive Copyright
     and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of
     an original work of authorship and/or a database (each, a "Work")."""),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("LGPL-3.0-only", """This version of the GNU Lesser General Public License incorporates the terms and
     conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed
     below."""),
    *_creative_commons(), *_gnu(),
]
#: The least Dice coefficient of a match.
THRESHOLD = 0.9


class LicenceScanner:
    """Templates as word pairs, with a table that tells which templates hold a pair."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        self.names = [name for name, _ in templates]
        pairs = [shingle_hashes(word_hashes(re.sub(r"\s+", " ", text), True), 2)
                 for _, text in templates]
        self.counts = [Counter(p.tolist()) for p in pairs]
        self.sizes = np.array([len(p) for p in pairs])
        #: A passage with Dice t holds at least t / (2 - t) of the template's pairs.
        self.least = np.ceil(self.sizes * threshold / (2 - threshold) - 1e-9)
        self.known = np.unique(np.concatenate(pairs))
        self.member = np.array([[int(h) in c for c in self.counts] for h in self.known])
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.known >> np.uint64(48)).astype(np.int64)] = True

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """Matches as (licence, first word, number of words, Dice coefficient), in text order."""
        words = word_hashes(text, True)
        if len(words) < 2:
            return []
        pairs = shingle_hashes(words, 2)
        at = np.flatnonzero(self.maybe[(pairs >> np.uint64(48)).astype(np.int64)])
        row = np.minimum(np.searchsorted(self.known, pairs[at]), len(self.known) - 1)
        real = self.known[row] == pairs[at]
        at, row = at[real], row[real]
        held = self.member[row]
        found = []
        for k in np.flatnonzero(held.sum(axis=0) >= self.least):
            found += self._passages(pairs, at[held[:, k]], k)
        # Of overlapping matches the closest stays, the longer one of equals.
        found.sort(key=lambda m: (-m[3], -m[2], m[1], m[0]))
        kept: list[tuple[str, int, int, float]] = []
        for name, start, size, dice in found:
            if all(start >= s + n or s >= start + size for _, s, n, _ in kept):
                kept.append((name, start, size, dice))
        return sorted(kept, key=lambda m: m[1])

    def _passages(self, pairs: np.ndarray, at: np.ndarray, k: int) -> list[tuple[str, int, int, float]]:
        """Non-overlapping passages that match template ``k``; ``at``: where its pairs stand."""
        size, least, out = int(self.sizes[k]), self.least[k], []
        first = 0
        # The longest passage that can still match holds this many pairs.
        reach = int(size * (2 - self.threshold) / self.threshold)
        end = np.searchsorted(at, at + reach)
        while first < len(at):
            if end[first] - first < least:
                first += 1
                continue
            best = (0.0, 0)
            common, left = 0, self.counts[k].copy()
            for i in range(first, end[first]):
                pair = int(pairs[at[i]])
                if left[pair] > 0:
                    left[pair] -= 1
                    common += 1
                    best = max(best, (2 * common / (size + int(at[i] - at[first]) + 1), i))
            if best[0] >= self.threshold:
                last = best[1]
                out.append((self.names[k], int(at[first]), int(at[last] - at[first]) + 2, best[0]))
                first = last + 1
            else:
                first += 1
        return out


def find_licences(docs: DataFrame, text_col: str = "text", out: str = "licences",
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add ``out``: an array of licence, first_word, n_words and dice for each passage of the
    whole text that matches a template. It is empty for null texts and texts without a match.
    """
    scanner = LicenceScanner(threshold=threshold)
    keys = ("licence", "first_word", "n_words", "dice")

    def scan(texts: list[str | None]) -> list[list[dict]]:
        return [[dict(zip(keys, match, strict=True)) for match in scanner.scan(t)] for t in texts]

    matches = text_function(
        scan, "array<struct<licence:string,first_word:int,n_words:int,dice:double>>")
    return docs.withColumn(out, matches(F.col(text_col)))
