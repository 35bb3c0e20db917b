"""Licence texts and notices in documents by the Dice coefficient over word bigrams.

Letter case, punctuation and line breaks are ignored. Windows of words are
compared with templates of licence texts and of one-line notices, wherever in
a line they begin. A Dice coefficient bounds how many of a template's bigrams
a text must hold, so few texts are searched for any.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from pkgutil import get_data

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerframe.llm.corpus import read_table

LEAST_DICE = 0.8

WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
# What belongs to the words beside it.
PUNCTUATION = re.compile(r"[^\s\w]*")

# Names by which notices call a licence.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the Simplified BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "a BSD-style license"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPL v3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "Unlicense": ("the Unlicense",),
    "zlib": ("the zlib License",),
    "CC0-1.0": ("CC0 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
}
NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}")

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by
the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.
You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.
"""
GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# Licences whose whole texts are in the folder licence_texts.
WHOLE = (
    "Apache-2.0 Artistic-1.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 GFDL-1.2 "
    "GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 LGPL-2.0 LGPL-2.1 LGPL-3.0 MPL-1.1 MPL-2.0 Unlicense zlib"
).split()


def whole_text(licence: str) -> str:
    return (get_data(__package__, f"licence_texts/{licence}.txt") or b"").decode("utf-8")


TEMPLATES = (
    *((licence, whole_text(licence)) for licence in WHOLE),
    *((licence, GNU_HEADER.format(*named)) for licence, named in GNU.items()),
    ("MPL-2.0", MPL_HEADER),
    ("MIT", MIT),
    ("ISC", ISC),
    ("Apache-2.0", APACHE_HEADER),
    ("all rights reserved", "All rights reserved."),
    *((licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES),
)

Bigrams = Counter[tuple[str, str]]


def bigrams(text: str) -> Bigrams:
    words = WORD.findall(text.lower())
    return Counter(zip(words, words[1:]))


def _lower(text: str) -> str:
    """Lower case with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


class LicenceFinder:
    """Compares windows of words with templates ``(licence, text)``."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE) -> None:
        sized = [(sum(b.values()), name, b) for name, text in templates if (b := bigrams(text))]
        self.templates, self.least = sorted(sized, key=lambda t: t[:2]), least
        # With a Dice coefficient of t, the larger size is at most (2 - t) / t times the smaller,
        # and so is a template's size against the bigrams it shares.
        self.spread = (2 - least) / least
        self.holders: dict[tuple[str, str], list[tuple[int, int]]] = defaultdict(list)
        for k, (_, _, template) in enumerate(self.templates):
            for gram, n in template.items():
                self.holders[gram].append((k, n))
        self.known = frozenset(self.holders)

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(licence, dice, start, end)`` of the licences in a text.

        Of overlapping ones that with the most shared bigrams beyond the least stays.
        """
        lower = _lower(text)
        words = WORD.findall(lower)
        grams = list(zip(words, words[1:]))
        shared = Counter[int]()
        for gram in self.known.intersection(grams):
            for k, n in self.holders[gram]:
                shared[k] += n
        found = []
        for k, n in shared.items():
            size, name, template = self.templates[k]
            if n * self.spread >= size - 1e-9:
                for first, last, alike in self._in_text(grams, size, template):
                    found.append(((last - first + size) * (alike - self.least), alike, name, first, last))
        chosen: list[tuple[str, float, int, int]] = []
        for _, alike, name, first, last in sorted(found, key=lambda m: (-m[0], -m[1], m[3] - m[4], m[3], m[2])):
            # A window of bigrams has one word more.
            if all(last < a or b < first for _, _, a, b in chosen):
                chosen.append((name, alike, first, last))
        if not chosen:
            return []
        spans = [m.span() for m in WORD.finditer(lower)]
        return [(name, alike, *_with_punctuation(lower, spans[a][0], spans[b][1])) for name, alike, a, b in sorted(chosen, key=lambda m: m[2])]

    def _in_text(self, grams: list[tuple[str, str]], size: int, template: Bigrams) -> Iterator[tuple[int, int, float]]:
        """Windows ``(first, end, dice)`` like a template, from runs of shared bigrams with gaps that a window may have."""
        run: list[int] = []
        for i in [*(i for i, gram in enumerate(grams) if gram in template), None]:
            if run and (i is None or i - run[-1] - 1 > size * (self.spread - 1)):
                if len(run) * self.spread >= size - 1e-9:
                    yield from self._in_run(grams, size, template, run[0], run[-1] + 1)
                run = []
            if i is not None:
                run.append(i)

    def _in_run(self, grams: list[tuple[str, str]], size: int, template: Bigrams, low: int, high: int) -> Iterator[tuple[int, int, float]]:
        parts = [(low, high)]
        while parts:
            low, high = parts.pop()
            if (high - low) * self.spread < size - 1e-9:
                continue
            first, end, alike = self._best_window(grams, size, template, low, high)
            if alike >= self.least:
                yield first, end, alike
                parts += [(low, first), (end, high)]
            else:
                parts.append((low + size, high))

    def _best_window(self, grams: list[tuple[str, str]], size: int, template: Bigrams, low: int, high: int) -> tuple[int, int, float]:
        """The window most like a template near ``low``.

        Starts from the best window of the template's size, then moves its
        end and its start in turn for as long as that makes it more alike.
        """
        first, most, shared, wanted = low, 0, 0, dict(template)
        for i in range(low, min(high, low + 3 * size)):
            if i - size >= low and (gone := grams[i - size]) in wanted:
                wanted[gone] += 1
                shared -= wanted[gone] > 0
            if grams[i] in wanted:
                shared += wanted[grams[i]] > 0
                wanted[grams[i]] -= 1
            if shared > most:
                first, most = max(low, i - size + 1), shared
        longest = int(size * self.spread) + 1
        end, alike = first, 0.0
        while True:
            n, ahead = _most_alike(grams[first : min(high, first + longest)], size, template)
            end = first + n if ahead > alike else end
            m, back = _most_alike(grams[max(low, end - longest) : end][::-1], size, template)
            if max(ahead, back) <= alike:
                return first, end, alike
            first, alike = (end - m if back > ahead else first), max(ahead, back)


def _most_alike(grams: list[tuple[str, str]], size: int, template: Bigrams) -> tuple[int, float]:
    """How many of the first bigrams are most like a template, and their Dice coefficient."""
    wanted, shared, best = dict(template), 0, (0, 0.0)
    for n, gram in enumerate(grams, 1):
        if wanted.get(gram, 0) > 0:
            wanted[gram] -= 1
            shared += 1
            if 2 * shared / (n + size) > best[1]:
                best = n, 2 * shared / (n + size)
    return best


def _with_punctuation(lower: str, start: int, end: int) -> tuple[int, int]:
    while start and PUNCTUATION.fullmatch(lower[start - 1]):
        start -= 1
    return start, PUNCTUATION.match(lower, end).end()


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least: float = LEAST_DICE,
) -> DataFrame:
    """A row for each licence found: ``(id_col, licence, dice, start, end)``.

    ``start`` and ``end`` (exclusive) are code points of the words that match,
    with the punctuation beside them. Documents without a licence, empty and NULL texts give no row,
    repeated rows are scanned each, further columns are ignored, and an empty
    table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenceFinder(templates, least)
        for batch in batches:
            rows = [(k, *m) for k, text in enumerate(batch.column(1).to_pylist()) for m in finder.find(text or "")]
            place, *found = zip(*rows) if rows else [()] * 5
            types = (pa.string(), pa.float64(), pa.int32(), pa.int32())
            columns = [batch.column(0).take(pa.array(place, pa.int64())), *(pa.array(c, t) for c, t in zip(found, types))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "licence", "dice", "start", "end"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {id_type}, licence string, dice double, start int, end int")
    return found.withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences found in the stored documents."""
    return scan_licences(read_table(spark, base_dir, "documents"))
