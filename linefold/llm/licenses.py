"""Find licence texts and notices in documents.

The lines of a document, the document as a whole, and its runs of words of about
a template's size are compared with templates by the Dice coefficient of their sets
of word bigrams. A passage much shorter or longer than a template can't be like it,
so its size rules most templates out. A run is tried wherever it could begin: at
each bigram that the template has, if enough others follow.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefold.llm.textwords import ALPHANUMERIC, Words, find_words, slices, window_hashes

LEAST_DICE = 0.8

#: Licences by SPDX identifier, as notices name them.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0"),
    "MIT": ("MIT License",),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "ISC": ("ISC License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0",) for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}
NOTICES = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}")

#: Texts of licences and of the notices that they ask for, without copyright lines.
TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ),
    "GPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. "
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
}

_GPL = TEXTS["GPL-3.0"]
TEXTS |= {
    "GPL-2.0": _GPL.replace("version 3", "version 2"),
    "LGPL-3.0": _GPL.replace("GNU General", "GNU Lesser General"),
    "AGPL-3.0": _GPL.replace("GNU General", "GNU Affero General"),
}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. ",
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)
TEXTS |= {"BSD-2-Clause": _BSD[0] + _BSD[2], "BSD-3-Clause": "".join(_BSD)}


def templates() -> list[tuple[str, str]]:
    """Identifier and text of each template: the licence texts, and a notice of each kind for each name."""
    notices = [(license_id, notice.format(name)) for license_id, names in NAMES.items() for name in names for notice in NOTICES]
    return [*TEXTS.items(), *notices]


class Templates:
    """The bigrams of templates: for each occurrence its hash and template, sorted by hash."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.names = [name for name, _ in texts]
        words = find_words(pa.array([text for _, text in texts], pa.string()), ALPHANUMERIC)
        hashes, rows = _bigrams(words, words.rows)
        self.sizes = np.bincount(rows, minlength=len(texts))
        self.lengths = np.maximum(words.counts - 1, 0)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.rows = hashes[order], rows[order]

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of a bigram, and a template that has it, for all such pairs."""
        low, high = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        hit = np.flatnonzero(high > low)
        times = (high - low)[hit]
        at = np.repeat(low[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(hit, times), self.rows[at]

    def find_runs(self, words: Words, least: float) -> Iterator[tuple[int, int, int, float]]:
        """First word, end, template and Dice coefficient of the best run from each word where one reaches least."""
        rows = words.rows
        inside = np.flatnonzero(rows[1:] == rows[:-1])
        hashes, rows = window_hashes(words.hashes(), 2)[inside], rows[inside]
        at, template = self.hits(hashes)
        order = np.lexsort((at, template))
        at, template = at[order], template[order]
        # a run may be longer than its template by as much as the coefficient allows
        reach = np.ceil(self.lengths * (2 - least) / least).astype(np.int64)
        stops = np.minimum(at + reach[template], np.searchsorted(rows, rows[at], "right"))
        lasts = np.searchsorted(template * (len(hashes) + 1) + at, template * (len(hashes) + 1) + stops)
        enough = lasts - np.arange(len(at)) >= self.sizes[template] * least / (2 - least) - 1e-9
        for i in np.flatnonzero(enough).tolist():
            start, size = at[i], self.sizes[template[i]]
            new, shared = np.zeros((2, stops[i] - start), bool)
            new[np.unique(hashes[start : stops[i]], return_index=True)[1]] = True
            shared[at[i : lasts[i]] - start] = True
            dice = 2 * np.cumsum(new & shared) / (np.cumsum(new) + size)
            best = int(dice.argmax())
            if dice[best] >= least:
                yield int(inside[start]), int(inside[start + best]) + 2, int(template[i]), float(dice[best])

    def compare(self, hashes: np.ndarray, passages: np.ndarray, least: float) -> list[np.ndarray]:
        """Passage, template and Dice coefficient of the pairs that reach least; the bigrams of a passage are distinct."""
        sizes = np.bincount(passages)
        at, template = self.hits(hashes)
        passage = passages[at]
        # 2 * min(a, b) / (a + b) bounds the coefficient
        a, b = sizes[passage], self.sizes[template]
        possible = 2 * np.minimum(a, b) >= least * (a + b)
        pairs, shared = np.unique(passage[possible] * len(self.names) + template[possible], return_counts=True)
        passage, template = pairs // len(self.names), pairs % len(self.names)
        dice = 2 * shared / (sizes[passage] + self.sizes[template]) if len(pairs) else np.zeros(0)
        return [x[dice >= least] for x in (passage, template, dice)]


def _bigrams(words: Words, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct bigrams of each passage, a run of words."""
    pairs = window_hashes(words.hashes(), 2)
    inside = passages[: len(pairs)] == passages[len(passages) - len(pairs) :]
    hashes, of = pairs[inside], passages[: len(pairs)][inside]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(of), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], of[new]


def find_licenses(documents: DataFrame, texts: Mapping[str, str] | None = None, least: float = LEAST_DICE) -> DataFrame:
    """doc_id and `licenses` of every document: each licence once, with its best coefficient, the best first.

    texts has own templates by name, in place of the built-in ones. A null text,
    and one without two words in a row, has no licence.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Templates(list(texts.items()) if texts is not None else templates()))
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), ALPHANUMERIC)
                breaks = np.union1d(words.offsets[:-1], np.flatnonzero(words.data == 10))
                lines = np.searchsorted(breaks, words.starts, "right") - 1
                found: list[dict[str, float]] = [{} for _ in range(len(part))]
                matches = list(shared.value.find_runs(words, least))
                for passages in (lines, words.rows):
                    passage, template, dice = shared.value.compare(*_bigrams(words, passages), least)
                    first, end = (np.searchsorted(passages, passage, side) for side in ("left", "right"))
                    matches += zip(first.tolist(), end.tolist(), template.tolist(), dice.tolist(), strict=True)
                # the best template of a passage decides: later ones count only where most words are still free
                rows, taken = words.rows, np.zeros(len(words.starts), bool)
                for first, end, template, dice in sorted(matches, key=lambda x: (-x[3], x[0] - x[1], x)):
                    if 2 * np.count_nonzero(taken[first:end]) <= end - first:
                        taken[first:end] = True
                        found[rows[first]].setdefault(shared.value.names[template], dice)
                licenses = [[{"license": name, "dice": dice} for name, dice in sorted(x.items(), key=lambda y: (-y[1], y[0]))] for x in found]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(licenses, kind)], ["doc_id", "licenses"])

    columns = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(scan, "doc_id long, licenses array<struct<license: string, dice: double>>")
