"""License notices found by matching templates with optional and replaceable regions."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that count wherever their words stand next to each other.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Notices by label.  <<beginOptional>>...<<endOptional>> may be missing and
# <<var;name;least-most>> stands for that many words of any kind.  A label that ends in "-opening" only
# says how a license begins; the rest of its wording may be missing or changed.
TEMPLATES = {
    "apache-2.0": [
        "Licensed under the Apache License<<beginOptional>>, Version<<endOptional>> 2.0<<beginOptional>> (the \"License\"); "
        "you may not use this file except in compliance with the License<<endOptional>>"
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: "
        "<<beginOptional>>1. <<endOptional>>Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. "
        "<<beginOptional>>2. <<endOptional>>Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. "
        "<<beginOptional>><<beginOptional>>3. <<endOptional>>Neither the name of <<var;holder;1-12>> nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission. <<endOptional>>"
        "THIS SOFTWARE IS PROVIDED BY <<var;holder;1-12>> \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
        "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL <<var;holder;1-12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
        "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
        "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY "
        "WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE",
        "<<beginOptional>>Released <<endOptional>><<beginOptional>>Licensed <<endOptional>>under the "
        "<<beginOptional>>2-Clause <<endOptional>><<beginOptional>>3-Clause <<endOptional>>BSD License",
    ],
    "bsd-opening": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "cc-by-4.0": ["Licensed under <<beginOptional>>a <<endOptional>>CC BY 4.0"],
    "cc-by-nc-4.0": ["Licensed under <<beginOptional>>a <<endOptional>>CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["Licensed under <<beginOptional>>a <<endOptional>>CC BY-SA 4.0"],
    "copyright": ["Copyright <<beginOptional>>(c) <<endOptional>><<var;owner;1-12>> All rights reserved"],
    "gpl-2.0": ["GNU General Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 2"],
    "gpl-3.0": ["GNU General Public License<<beginOptional>> as published by the Free Software Foundation<<endOptional>>, <<beginOptional>>either <<endOptional>>version 3"],
    "mit": [
        "<<beginOptional>>Released <<endOptional>><<beginOptional>>Licensed <<endOptional>>under the "
        "<<beginOptional>>terms of the <<endOptional>>MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"<<var;item;1-3>>\"), to deal in the <<var;item;1-3>> without "
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the <<var;item;1-3>>, and to permit persons to whom the <<var;item;1-3>> "
        "is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice <<beginOptional>>(including the next paragraph) "
        "<<endOptional>>shall be included in all copies or substantial portions of the <<var;item;1-3>>. "
        "THE <<var;item;1-3>> IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT "
        "NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
        "EVENT SHALL <<var;holder;1-12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
        "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE <<var;item;1-3>> OR THE USE OR "
        "OTHER DEALINGS IN THE SOFTWARE",
    ],
    "mit-opening": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"<<var;item;1-3>>\"), to deal in the <<var;item;1-3>> without restriction"
    ],
}

_WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;[^;>]*;\d+-\d+)>>")
_ANY = b""


def words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII signs, with A-Z in lower case."""
    return _WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Automaton:
    """Reads words and accepts where all mandatory wording of one template has stood in order.

    State i waits for ``steps[i]``; ``skips[i]`` are states reached without a
    word, past optional regions and the free part of replaceable ones.
    """

    def __init__(self, template: str):
        self.steps: list[bytes] = []
        self.skips: dict[int, set[int]] = {}
        open_: list[int] = []
        for i, part in enumerate(_MARKUP.split(template)):
            if i % 2 == 0:
                self.steps += words(part)
            elif part == "beginOptional":
                open_.append(len(self.steps))
            elif part == "endOptional":
                self.skips.setdefault(open_.pop(), set()).add(len(self.steps))
            else:
                least, most = map(int, part.rpartition(";")[2].split("-"))
                for free in range(most):
                    if free >= least:
                        self.skips.setdefault(len(self.steps), set()).add(len(self.steps) + most - free)
                    self.steps.append(_ANY)
        if open_:
            raise ValueError(f"an optional region is not closed: {template}")
        self.start = self.reach({0})
        self.first = {self.steps[s] for s in self.start if s < len(self.steps)}
        if len(self.steps) in self.start or _ANY in self.first:
            raise ValueError(f"a template must begin with fixed wording: {template}")

    def reach(self, states: set[int]) -> set[int]:
        found, left = set(states), list(states)
        while left:
            new = self.skips.get(left.pop(), set()) - found
            found |= new
            left += new
        return found

    def match(self, text: list[bytes], at: int) -> int:
        """End of the longest accepted wording that starts at word ``at``, or -1."""
        states, end = self.start, -1
        while states:
            if len(self.steps) in states:
                end = at
            if at == len(text):
                break
            word, at = text[at], at + 1
            states = self.reach({s + 1 for s in states if s < len(self.steps) and self.steps[s] in (word, _ANY)})
        return end


class Scanner:
    """All phrases and templates, entered only at words that can begin one."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, list[str]]):
        self.entries: dict[bytes, list[tuple[str, bool, Automaton]]] = {}
        sources = [(label, True, [phrase]) for label, phrase in phrases.items()]
        sources += [(label, False, forms) for label, forms in templates.items()]
        for label, is_phrase, forms in sources:
            for automaton in map(Automaton, forms):
                for word in automaton.first:
                    self.entries.setdefault(word, []).append((label, is_phrase, automaton))

    def scan(self, text: str | None) -> tuple:
        found = words(text)
        covered, places, base, labels = np.zeros(len(found), bool), [], set(), set()
        for at in [i for i, word in enumerate(found) if word in self.entries]:
            for label, is_phrase, automaton in self.entries[found[at]]:
                end = automaton.match(found, at)
                if end < 0:
                    continue
                covered[at:end] = True
                labels.add(label)
                if is_phrase:
                    places.append(at)
                    base.add(label)
        ends = (places[0], places[-1]) if places else (None, None)
        share = float(covered.mean()) if len(found) else 0.0
        return len(found), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), share


_FOUND = {
    "n_words": "long",
    "n_base": "long",
    "first_word": "long",
    "last_word": "long",
    "base_labels": "string",
    "labels": "string",
    "score": "double",
}


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, list[str]] = TEMPLATES
) -> DataFrame:
    """Labels of license wording in every whole text: one row per row of ``docs``.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of places of
    ``phrases``, with the first and last of them in words from 0;
    ``base_labels`` of phrases and ``labels`` of phrases and ``templates``, both
    distinct, sorted and comma-joined; and ``score``, the share of words that
    belong to license wording.  Null and empty texts have no words, empty
    labels and score 0; other columns are left out.
    """
    scanner = Scanner(phrases, templates)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([scanner.scan(text) for text in batch["text"]], columns=list(_FOUND))
            places = {c: rows[c].astype("Int64") for c in ("first_word", "last_word")}
            yield rows.assign(doc_id=batch["doc_id"].array, **places)[["doc_id", *_FOUND]]

    schema = ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in _FOUND.items())])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(scan, schema)
