"""Find licence notices in documents, wherever they stand in a text.

1. Texts and templates are cut into five-word shingles; a template of fewer
   words is one shingle of its own length.
2. Templates are grouped by their number of shingles: 1, 2, 3 to 4, 5 to 8 and
   so on. A text is cut into overlapping windows twice as long as the largest
   template of a group, each starting half a window after the last, so some
   window holds any notice whole. For templates of one shingle, each shingle is
   a window.
3. Windows and templates get one MinHash value for each band, and a template is
   retrieved where it shares a band with a window. Each group has as many bands
   as it takes for a window that holds 75% of a template's shingles to miss it
   in all bands at most once in a million times.
4. A template found that way is confirmed by exact containment: at least 75% of
   its shingles must lie in the window.

Words are compared in lower case without punctuation at their ends, and
"licence" counts as "license". A text is read by one task without any shuffle,
in blocks that bound its memory; the templates are a short list that every task
holds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from kestrel.llm.shingles import SHINGLE_WORDS, mix
from kestrel.llm.tables import column
from kestrel.runtime import read_table

MIN_CONTAINED_PERCENT = 75
# How often a window that holds enough of a template may miss it in all bands.
MISSED = 1e-6

# Passages of the licences, three of them whole, and notices as they usually appear in files and on pages. The words
# which set a licence apart from its relatives are in more than a quarter of the shingles of each.
_PASSAGES = (
    ("0BSD", "with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\""),
    ("AGPL", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("AGPL", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-2.0", "Apache Software License 2.0"),
    ("Apache-2.0", "Apache Software License, Version 2.0"),
    ("Artistic-2.0", "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed. Preamble This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
        "\"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
        "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
        "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
        "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights"),
    ("EPL", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("EPL", "THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("GFDL", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("GPL", "GNU GENERAL PUBLIC LICENSE Version 3"),
    ("GPL", "GNU GENERAL PUBLIC LICENSE Version 2"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("LGPL", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
        "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("MPL-2.0", "Mozilla Public License v2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("WTFPL", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising "
        "from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must "
        "not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be "
        "appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original "
        "software. 3. This notice may not be removed or altered from any source distribution.",
    ),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
)

# What notices call each licence after words such as "under the".
_NAMES = {
    "AGPL": ("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0"),
    "Apache-2.0": ("Apache License", "Apache 2.0", "Apache-2.0", "Apache 2", "Apache v2", "Apache v2.0"),
    "Artistic-2.0": ("Artistic License 2.0", "Artistic License, Version 2.0"),
    "BSD": (
        "BSD license", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause", "BSD-2-Clause", "BSD-3-Clause", "2-clause BSD", "3-clause BSD",
        "two-clause BSD", "three-clause BSD", "new BSD license", "modified BSD license", "revised BSD license", "simplified BSD license",
    ),
    "BSL-1.0": ("Boost Software License", "BSL-1.0"),
    "CC0-1.0": ("CC0", "CC0-1.0", "Creative Commons CC0", "Creative Commons Zero"),
    "EPL": ("Eclipse Public License", "EPL", "EPL-1.0", "EPL-2.0"),
    "GFDL": ("GNU Free Documentation License", "GFDL"),
    "GPL": ("GNU General Public License", "General Public License", "GNU GPL", "GNU GPLv2", "GNU GPLv3", "GPL", "GPLv2", "GPLv2+", "GPLv3", "GPLv3+", "GPL-2.0", "GPL-3.0"),
    "ISC": ("ISC license",),
    "LGPL": (
        "GNU Lesser General Public License", "GNU Library General Public License", "Lesser General Public License", "GNU LGPL", "LGPL",
        "LGPLv2.1", "LGPLv3", "LGPL-2.1", "LGPL-3.0",
    ),
    "MIT": ("MIT license", "MIT/X11 license", "MIT-style license", "MIT Expat license", "Expat license"),
    "MPL-2.0": ("MPL 2.0", "MPL-2.0", "MPLv2"),
    "OFL-1.1": ("SIL Open Font License", "Open Font License"),
    "Unlicense": ("Unlicense",),
    "WTFPL": ("WTFPL",),
    "Zlib": ("zlib license", "zlib/libpng license"),
}
_BEFORE_NAMES = ("under", "under the", "under a", "under an", "terms of the", "governed by the", "governed by a", "governed by an", "subject to the")

_SPDX = {
    "0BSD": ("0BSD",), "Apache-2.0": ("Apache-2.0",), "Artistic-2.0": ("Artistic-2.0",), "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "BSL-1.0": ("BSL-1.0",), "CC0-1.0": ("CC0-1.0",), "EPL": ("EPL-1.0", "EPL-2.0"), "ISC": ("ISC",), "MIT": ("MIT",), "MPL-1.1": ("MPL-1.1",),
    "MPL-2.0": ("MPL-2.0",), "OFL-1.1": ("OFL-1.1",), "Unlicense": ("Unlicense",), "WTFPL": ("WTFPL",), "Zlib": ("Zlib",),
} | {
    name: tuple(f"{name}-{version}{suffix}" for version in versions for suffix in ("", "+", "-only", "-or-later"))
    for name, versions in {"AGPL": ("3.0",), "GFDL": ("1.2", "1.3"), "GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0")}.items()
}

_CREATIVE_COMMONS = {
    "BY": ("Attribution",),
    "BY-SA": ("Attribution-ShareAlike", "Attribution-Share Alike", "Attribution ShareAlike", "Attribution Share Alike"),
    "BY-NC": ("Attribution-NonCommercial", "Attribution-Non-Commercial", "Attribution NonCommercial", "Attribution Non-Commercial"),
    "BY-ND": ("Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works", "Attribution NoDerivatives"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike", "Attribution NonCommercial ShareAlike", "Attribution Non-Commercial Share Alike"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"),
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    for code, titles in _CREATIVE_COMMONS.items():
        for title in titles:
            yield f"CC-{code}", f"Creative Commons {title} License"
        for short in (f"CC {code}", f"CC-{code}"):
            yield f"CC-{code}", f"under {short}"
            yield f"CC-{code}", f"{short} license"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield from ((f"CC-{code}", f"Creative Commons {title} {version}") for title in titles)
            yield from ((f"CC-{code}", notice) for notice in (f"CC {code} {version}", f"CC-{code} {version}", f"CC-{code}-{version}"))
            for start in ("http://", "https://", "http://www.", "https://www."):
                yield f"CC-{code}", f"{start}creativecommons.org/licenses/{code}/{version}/"


TEMPLATES = (
    *_PASSAGES,
    *((licence, f"{before} {name}") for licence, names in _NAMES.items() for name in names for before in _BEFORE_NAMES),
    *((licence, f"SPDX-License-Identifier: {code}") for licence, codes in _SPDX.items() for code in codes),
    *_creative_commons(),
    ("CC0-1.0", "CC0 1.0"),
)
"""Name of the licence and text of the notice."""

_FOUND = "doc_id bigint, licences array<struct<licence: string, contained: double, first_word: bigint>>"
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_EDGE = "\"'.,;:!?()[]{}<>*#/-"
# A long text is compared in blocks of this many shingles.
_BLOCK = 1 << 15


def _words(text: str) -> list[str]:
    return [word.strip(_EDGE) for word in _WORD.findall(text.lower().replace("licence", "license"))]


def _shingles(codes: np.ndarray, size: int) -> np.ndarray:
    rolled = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(rolled)]
    return mix(rolled)


def _needed(shingles: int) -> int:
    return -(-MIN_CONTAINED_PERCENT * shingles // 100)


def _bands(shingles: int, window: int) -> int:
    """Bands that a template needs to be missed rarely enough by a window that just holds enough of it."""
    alike = _needed(shingles) / (window + shingles - _needed(shingles))
    return 1 if alike == 1 else math.ceil(math.log(MISSED) / math.log(1 - alike))


@cache
def _band_seeds(bands: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, bands + 1, dtype=np.uint64))
    return seeds.astype(np.uint32) | np.uint32(1), (seeds >> np.uint64(32)).astype(np.uint32)


def _band_values(hashes: np.ndarray, bands: int) -> np.ndarray:
    """One row per shingle, with a value for each band; the least value of a set is its MinHash."""
    factors, shifts = _band_seeds(bands)
    return hashes.astype(np.uint32)[:, None] * factors + shifts


class _Buckets:
    """Templates of about the same number of shingles, by band and MinHash value."""

    def __init__(self, step: int):
        self.window = 2 * step if step > 1 else 1
        self.bands = 0
        self.members: list[tuple[int, np.ndarray]] = []

    def fill(self) -> None:
        self.bands = max(_bands(len(own), self.window) for _, own in self.members)
        self.templates: dict[tuple[int, int], list[int]] = {}
        # The last bits of its value settle most windows: has the band any template that ends with them?
        bits = (64 * len(self.members)).bit_length()
        self.last_bits, self.rows = np.uint32((1 << bits) - 1), np.arange(self.bands) << bits
        self.marks = np.zeros(self.bands << bits, bool)
        for template, own in self.members:
            values = _band_values(own, self.bands).min(axis=0)
            self.marks[(values & self.last_bits) + self.rows] = True
            for key in enumerate(values.tolist()):
                self.templates.setdefault(key, []).append(template)

    def candidates(self, windows: np.ndarray) -> set[tuple[int, int]]:
        """(template, window) wherever the two share a band."""
        windows = windows[:, : self.bands]
        places, bands = np.nonzero(self.marks[(windows & self.last_bits) + self.rows])
        shared = zip(places.tolist(), bands.tolist(), windows[places, bands].tolist())
        return {(template, place) for place, *key in shared for template in self.templates.get(tuple(key), ())}


def _pairs(values: np.ndarray) -> np.ndarray:
    """The least values of rows 0 and 1, of rows 2 and 3 and so on; a last row without a partner stays."""
    least = values[::2].copy()
    np.minimum(least[: len(values) // 2], values[1::2], out=least[: len(values) // 2])
    return least


class LicenceScanner:
    """Finds the given templates in texts."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        texts = [_words(text) for _, text in templates]
        if not all(texts):
            raise ValueError("a template needs at least one word")
        # Words that no template has are all alike to the scanner.
        self.codes = {word: code for code, word in enumerate(sorted({w for words in texts for w in words}), 1)}
        self.templates: list[tuple[str, np.ndarray]] = []
        # For each shingle length, the buckets by the step of their windows.
        self.buckets: dict[int, dict[int, _Buckets]] = {}
        for (name, _), words in zip(templates, texts):
            size = min(len(words), SHINGLE_WORDS)
            own = np.unique(_shingles(np.array([self.codes[w] for w in words], np.uint64), size))
            step = 1 << (len(own) - 1).bit_length()
            self.buckets.setdefault(size, {}).setdefault(step, _Buckets(step)).members.append((len(self.templates), own))
            self.templates.append((name, own))
        for groups in self.buckets.values():
            for group in groups.values():
                group.fill()

    def _candidates(self, hashes: np.ndarray, groups: dict[int, _Buckets]) -> Iterator[tuple[int, int, int]]:
        """Template, first shingle and length of each window of a text that shares a band with the template."""
        last, bands = max(groups), max(group.bands for group in groups.values())
        block = max(_BLOCK, last)
        for start in range(0, len(hashes), block):
            # The last window of a block reaches into the next one.
            values, step = _band_values(hashes[start : start + block + last], bands), 1
            while True:
                if step in groups:
                    windows = values
                    if step > 1:
                        windows = values.copy()
                        np.minimum(values[:-1], values[1:], out=windows[:-1])
                    for template, place in groups[step].candidates(windows):
                        yield template, start + place * step, groups[step].window
                if step == last:
                    break
                values, step = _pairs(values), 2 * step

    def find(self, text: str) -> list[tuple[str, float, int]]:
        """(licence, share of its notice contained, first word) of each licence in a text, the first of its best places."""
        codes = np.array([self.codes.get(w, 0) for w in _words(text)], np.uint64)
        best: dict[str, tuple[float, int]] = {}
        for size, groups in self.buckets.items():
            hashes = _shingles(codes, size)
            for template, start, length in self._candidates(hashes, groups):
                name, own = self.templates[template]
                window = hashes[start : start + length]
                inside = np.isin(window, own)
                contained = len(np.unique(window[inside]))
                place = (contained / len(own), -start - int(inside.argmax()))
                if contained >= _needed(len(own)) and place > best.get(name, (0.0, 0)):
                    best[name] = place
        return [(name, share, -first) for name, (share, first) in sorted(best.items())]


def _scan(templates: Sequence[tuple[str, str]]):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = LicenceScanner(templates)
        for batch in batches:
            found = [
                [{"licence": n, "contained": c, "first_word": w} for n, c, w in scanner.find(text or "")] for text in batch["text"]
            ]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licences": found})

    return scan


def find_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per row of ``docs``: doc_id and the licences whose notices its text holds, none for a null text."""
    texts = docs.select(column(docs, "doc_id").cast("bigint").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    return texts.mapInPandas(_scan(templates), _FOUND)


def licences_job(spark, data_dir: str) -> DataFrame:
    """Scan every document of a data set for licence notices."""
    return find_licences(read_table(spark, data_dir, "documents"))
