"""Licence notices and licence texts in documents, found by the overlap of word bigrams with known ones.

Each notice is compared, by the Dice coefficient of the sets of word bigrams, with the stretches of a document that are as long
as the notice and begin with one of its bigrams; lower case, without punctuation, across line breaks. The number of its
bigrams in a stretch bounds the coefficient, so most stretches are never compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cairn.llm.text import find_words, mix, plain, slices

DICE = 0.7

#: Notices under which texts are commonly published, and the terms or opening words of full licence texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                         "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
                 "files (the \"Software\"), to deal in the Software without restriction",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under CC0 1.0.",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0 full header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
        ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the
        License.""",
    "Apache-2.0 text": """TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions
        for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.""",
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
        COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "BSD terms": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution.""",
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
        the above copyright notice and this permission notice appear in all copies.""",
    "GPL full header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is
        distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
        FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.""",
    "GPL-3.0 text": """The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses for most software
        and other practical works are designed to take away your freedom to share and change the works. By contrast, the GNU General Public
        License is intended to guarantee your freedom to share and change all versions of a program""",
}


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(3) + mix(hashes[1:]))


def _scan(notices: dict[str, str], dice: float):
    names = list(notices)
    bigrams = [_bigrams(find_words(plain(pa.array([x])), lower=True).hashes) for x in notices.values()]
    sets = [np.unique(x) for x in bigrams]
    known = np.unique(np.concatenate(sets))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(plain(batch.column("text")), lower=True)
            owner = words.owner()
            pairs = _bigrams(words.hashes) if len(owner) else np.zeros(0, np.uint64)
            hits = np.flatnonzero((owner[1:] == owner[:-1]) & np.isin(pairs, known))
            stretches = []
            for k, (notice, own) in enumerate(zip(bigrams, sets)):
                starts = hits[np.isin(pairs[hits], own)]
                ends = np.minimum(starts + len(notice), words.offsets[owner[starts] + 1] - 1)
                most = np.searchsorted(starts, ends) - np.arange(len(starts))
                for i in np.flatnonzero(2 * most >= dice * (most + len(own))):
                    stretch = np.unique(pairs[starts[i]:ends[i]])
                    shared = len(np.intersect1d(stretch, own, assume_unique=True))
                    score = 2 * shared / (len(stretch) + len(own))
                    if score >= dice:
                        stretches.append((-shared, -score, int(starts[i]), int(ends[i]) + 1, k))
            taken, found = np.zeros(len(owner), bool), {}
            for _, score, start, end, k in sorted(stretches):
                if not taken[start:end].any():
                    taken[start:end] = True
                    key = int(owner[start]), names[k]
                    if -score > found.get(key, (0.0,))[0]:
                        found[key] = -score, words.data[words.starts[start]:words.ends[end - 1]].tobytes().decode("utf-8", "replace")
            ids = batch.column("doc_id").take(pa.array([t for t, _ in found], pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array([n for _, n in found], pa.string()), pa.array([x[0] for x in found.values()], pa.float64()),
                                              pa.array([x[1] for x in found.values()], pa.string())], ["doc_id", "licence", "dice", "passage"])
    return scanned


def find_licences(docs: DataFrame, notices: dict[str, str] = NOTICES, dice: float = DICE) -> DataFrame:
    """Licence notices in every document: doc_id, licence, dice, passage (words and punctuation as spaces).

    A passage counts if its coefficient is ``dice`` or above. Of passages that overlap, the one that shares most bigrams with its
    notice counts, so a full licence text isn't reported as its opening words too. A document has one row per notice, with its
    best passage.
    Notices and passages need two words at least. Null and empty texts match nothing; repeated rows are reported each.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan(notices, dice), f"doc_id {dict(docs.dtypes)['doc_id']}, licence string, dice double, passage string")
