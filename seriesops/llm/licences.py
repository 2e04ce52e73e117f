"""Licence scans: which licence notices a text carries, and where, found with one automaton of all templates.

A generalised suffix automaton accepts every run of words of every template. Texts stream through it, which gives
the matching statistics: the longest run that ends at each word. Long matches of one template that follow each
other in the text and in the template are chained into a span, and a span that covers enough of its template
labels the text. Short phrases that name a licence count wherever they stand in full.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.words import ALPHANUMERIC, TextBlock, lower_ascii, split_words, text_blocks
from seriesops.plans.tables import table
from seriesops.session import ship_package

#: Phrases that name a licence by themselves.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: Sentences by which public licence notices are known, then whole notices. Names and years are left out.
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("mit", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("apache", """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("gpl", """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.

You should have received a copy of the GNU General Public License along with this program."""),
    ("bsd", """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("isc", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("zlib", """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any
damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use
this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
]
#: Words in a match that can be chained, words between two matches of a chain at most, share of a template to cover.
LONG, GAP, COVERED = 4, 8, 0.6


class Automaton:
    """A generalised suffix automaton over word numbers. State 0 accepts the empty run."""

    def __init__(self, texts: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.longest, self.link = [0], [-1]
        self.ends: list[set[tuple[int, int]]] = [set()]  #: (text, position after the run) of each state's runs
        for t, text in enumerate(texts):
            state = 0
            for at, word in enumerate(text, 1):
                state = self._extend(state, word)
                self.ends[state].add((t, at))
        for state in sorted(range(1, len(self.next)), key=self.longest.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, longest: int, link: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.longest.append(longest)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _exact(self, state: int, word: int) -> int:
        """The state of a shorter run followed by the word, split off from a longer one where they share it."""
        to = self.next[state][word]
        if self.longest[to] == self.longest[state] + 1:
            return to
        own = self._state(self.longest[state] + 1, self.link[to], copied=to)
        self.link[to] = own
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._exact(last, word)
        new, state = self._state(self.longest[last] + 1, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, word)
        return new

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """For each word the state and the length of the longest accepted run that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class Scanner:
    """Finds phrases and template spans in blocks of texts."""

    def __init__(self, phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES):
        texts = [re.findall("[0-9a-z]+", t.lower()) for _, t in [*phrases, *templates]]
        self.labels, self.n_phrases, self.sizes = [x for x, _ in [*phrases, *templates]], len(phrases), [len(t) for t in texts]
        words = sorted({w for t in texts for w in t})
        data = " ".join(words).encode()
        hashes = split_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), ALPHANUMERIC).hashes()
        self.order = np.argsort(hashes)
        self.known = hashes[self.order]
        self.automaton = Automaton([[words.index(w) for w in t] for t in texts])
        self.pairs = np.zeros((len(words) + 1, len(words) + 1), bool)
        for t in texts:
            for a, b in zip(t, t[1:]):
                self.pairs[words.index(a), words.index(b)] = True

    def scan(self, block: TextBlock) -> dict[int, list[tuple[str, int, int, float, bool]]]:
        """For each row with any: (label, first word, end word, share of the template, whether it is a phrase)."""
        hashes = block.hashes()
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        ids = np.where(self.known[at] == hashes, self.order[at], len(self.known))
        follows = np.append(self.pairs[ids[:-1], ids[1:]], False) if len(ids) else np.zeros(0, bool)
        follows[block.first[1:][block.first[1:] > 0] - 1] = False
        # A match of two words or more lies within a run of pairs that some template has.
        edge = np.diff(np.concatenate([[False], follows, [False]]).astype(np.int8))
        found: dict[int, list] = {}
        rows = np.searchsorted(block.first, np.flatnonzero(edge == 1), side="right") - 1
        open_chains: dict[int, list[int]] = {}
        now = -1
        for row, a, b in zip(rows.tolist(), np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()):
            if row != now:
                self._close(open_chains, found.setdefault(now, []), None)
                now = row
            self._run(ids[a : b + 1].tolist(), a - int(block.first[row]), open_chains, found.setdefault(row, []))
        self._close(open_chains, found.setdefault(now, []), None)
        return {row: spans for row, spans in found.items() if spans}

    def _run(self, words: list[int], start: int, chains: dict[int, list[int]], out: list) -> None:
        steps = list(self.automaton.matches(words))
        for i, (state, length) in enumerate(steps):
            ends = self.automaton.ends[state]
            for p in range(self.n_phrases):
                # The phrase ends here if it is the end of the matched run, in whichever template that run stands.
                size = self.sizes[p]
                if length >= size and self._is_phrase(state, p):
                    out.append((self.labels[p], start + i + 1 - size, start + i + 1, 1.0, True))
            if length >= LONG and (i + 1 == len(steps) or steps[i + 1][1] <= length):
                places: dict[int, list[int]] = {}
                for t, end in sorted(ends):
                    if t >= self.n_phrases:
                        places.setdefault(t, []).append(end - length)
                for t, own in places.items():
                    self._chain(chains, out, t, start + i + 1 - length, own, length)

    def _is_phrase(self, state: int, phrase: int) -> bool:
        """Whether a run of the state ends with the phrase: the phrase's own state is the state or up its links."""
        while state > 0:
            if (phrase, self.sizes[phrase]) in self.automaton.ends[state] and self.automaton.longest[state] >= self.sizes[phrase] > self.automaton.longest[self.automaton.link[state]]:
                return True
            state = self.automaton.link[state]
        return False

    def _chain(self, chains: dict[int, list[int]], out: list, t: int, at: int, places: list[int], length: int) -> None:
        """Add a match, which stands in its template at all ``places``, to the template's open chain, or close that and begin a new one."""
        if chain := chains.get(t):
            known = max(0, chain[1] - at)  # first words that the chain has already
            ahead = [p for p in places if p + known >= chain[2]]
            if ahead and at <= chain[1] + GAP:
                chain[1:] = [at + length, ahead[0] + length, chain[3] + length - known]
                return
            if known and length <= chain[3]:
                return
            self._close(chains, out, t)
        chains[t] = [at, at + length, places[0] + length, length]

    def _close(self, chains: dict[int, list[int]], out: list, only: int | None) -> None:
        for t in [only] if only is not None else list(chains):
            start, end, _, covered = chains.pop(t)
            if covered >= COVERED * self.sizes[t]:
                out.append((self.labels[t], start, end, covered / self.sizes[t], False))


SPANS = "array<struct<label: string, start: int, end: int, covered: double, phrase: boolean>>"


def licence_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: Sequence = PHRASES, templates: Sequence = TEMPLATES) -> DataFrame:
    """``id``, ``n_words`` and ``spans`` (label, start, end, covered, phrase) of every whole text.

    Words are runs of ASCII letters, digits and other characters beyond ASCII, with A-Z in lower case, and are
    counted from 0. Null and empty texts have no words and no spans. Every row gives a row.
    """
    ship_package(docs.sparkSession)
    scanner = Scanner(phrases, templates)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("covered", pa.float64()), ("phrase", pa.bool_())]))
        for batch in batches:
            for rows, block in text_blocks(batch, "text", ALPHANUMERIC, lower=lower_ascii):
                found = scanner.scan(block)
                spans = [[dict(zip(("label", "start", "end", "covered", "phrase"), s)) for s in found.get(i, ())] for i in range(rows.num_rows)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(np.diff(block.first)), pa.array(spans, kind)], ["id", "n_words", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).alias("text")).mapInArrow(run, f"id long, n_words long, spans {SPANS}")


def corpus_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or quotes, so that texts under unwanted terms can be left out."""
    found = licence_spans(table(spark, data_dir, "documents")).withColumn("base", F.expr("filter(spans, x -> x.phrase)"))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"), F.array_max("base.start").cast("long").alias("last_word"),
        labels("base").alias("base_labels"), labels("spans").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
    )
