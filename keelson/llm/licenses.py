"""License notices in documents, found with template markup.

A template states the words of a notice.  ``[words]`` may be left out and ``{name:n}``
stands for one to n words of any kind; all other words must stand exactly so.  Templates
are compiled into token automata that run where a text has a template's opening words.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import char_offsets, latin_words, spaced, word_starts

#: Phrases that mark a text by themselves, wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_MIT_OPENING = (
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
    "files the software to deal in the software without restriction including without limitation the rights to use copy modify "
    "merge publish distribute sublicense and or sell copies of the software"
)
_BSD_OPENING = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
    "conditions are met"
)

#: Notices by label, from the wording their licenses ask for or commonly get.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version] 2 0 [the license]",
    "mit": "released under the [terms of the] mit license",
    "mit-opening": _MIT_OPENING,
    "mit-text": f"{_MIT_OPENING} and to permit persons to whom the software is furnished to do so subject to the following "
    "conditions the above copyright notice and this permission notice [including the next paragraph] shall be included in all "
    "copies or substantial portions of the software the software is provided as is without warranty of any kind express or "
    "implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement "
    "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in an action "
    "of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in the "
    "software",
    "gpl-notice": "licensed under the [terms of the] [gnu] [lesser] general public license [as published by the free software "
    "foundation] [either] version {number:1}",
    "bsd-opening": _BSD_OPENING,
    "bsd-text": f"{_BSD_OPENING} [1] redistributions of source code must retain the above copyright notice this list of conditions "
    "and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of "
    "conditions and the following disclaimer in the documentation and or other materials provided with the distribution "
    "[[3] neither the name of {holder:12} nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission] this software is provided by {holders:12} as is and any "
    "express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed in no event shall {holders:12} be liable for any direct indirect incidental special "
    "exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of use "
    "data or profits or business interruption however caused and on any theory of liability whether in contract strict "
    "liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of "
    "the possibility of such damage",
    "cc-by-nc": "licensed under [a] cc by nc {version:2}",
    "cc-by-sa": "licensed under [a] cc by sa {version:2}",
    "copyright-notice": "copyright [c] {year:1} {holder:8} all rights reserved",
}

#: Labels of opening clauses, which leave open what conditions follow.
OPENINGS = ("mit-opening", "bsd-opening")

_NOTICE = pa.struct(
    [("label", pa.string()), ("template", pa.bool_()), ("first_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
)


class Template(NamedTuple):
    """An automaton: step i leads from state i to i + 1 by one word (None: any); skips need no word."""

    opening: str
    steps: list[str | None]
    skips: dict[int, list[int]]

    def length_at(self, words: list[str], at: int) -> int:
        """Words of the longest text from ``at`` that the template accepts; 0 if there is none."""
        longest, used, states = 0, 0, self._reach({0})
        while states:
            if len(self.steps) in states:
                longest = used
            if at + used == len(words):
                break
            word = words[at + used]
            states = self._reach({s + 1 for s in states if s < len(self.steps) and self.steps[s] in (None, word)})
            used += 1
        return longest

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.skips.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states


def compile_template(markup: str) -> Template:
    """Automaton of a template, whose first word must be neither optional nor replaceable."""
    steps: list[str | None] = []
    skips: dict[int, list[int]] = {}
    optional: list[int] = []
    for part in re.findall(r"[\[\]]|\{\w+:\d+\}|[^\s\[\]{}]+", markup):
        if part == "[":
            optional.append(len(steps))
        elif part == "]":
            skips.setdefault(optional.pop(), []).append(len(steps))
        elif part[0] == "{":
            first, most = len(steps), int(part[1:-1].split(":")[1])
            steps += [None] * most
            for state in range(first + 1, first + most):
                skips.setdefault(state, []).append(first + most)
        else:
            steps.append(part)
    opening = re.match(r"[^\[\]{}]*", markup).group().split()
    if optional or not opening:
        raise ValueError(f"a template needs plain opening words and closed brackets: {markup}")
    return Template(" ".join(opening), steps, skips)


def _places(joined: str, phrase: str) -> list[int]:
    """Word numbers at which a phrase stands in words joined, led and followed by spaces."""
    numbers, number, done, at = [], 0, 0, joined.find(f" {phrase} ")
    while at >= 0:
        number += joined.count(" ", done, at)
        numbers.append(number)
        done, at = at, joined.find(f" {phrase} ", at + 1)
    return numbers


def find_notices(text: bytes, phrases: dict[str, str], templates: dict[str, Template]) -> dict:
    """All phrases and accepted templates of a text, in text order; an opening clause only where its whole text is not."""
    flat = spaced(text)
    words = latin_words(flat)
    joined = f" {' '.join(words)} "
    found = [(at, phrase.count(" ") + 1, label, False) for phrase, label in phrases.items() for at in _places(joined, phrase)]
    for label, template in templates.items():
        sizes = [(at, template.length_at(words, at)) for at in _places(joined, template.opening)]
        found += [(at, size, label, True) for at, size in sizes if size]
    whole = {(at, label) for at, _, label, full in found if full}
    found = sorted(x for x in found if x[2] not in OPENINGS or (x[0], x[2].replace("-opening", "-text")) not in whole)
    notices = []
    if found:
        starts = word_starts(flat)
        at = np.array([x[0] for x in found])
        last = at + [x[1] - 1 for x in found]
        ends = starts[last] + [len(words[i]) for i in last]
        spans = zip(char_offsets(text, starts[at]), char_offsets(text, ends), strict=True)
        notices = [
            {"label": label, "template": full, "first_word": first, "start": int(a), "end": int(b)}
            for (first, _, label, full), (a, b) in zip(found, spans, strict=True)
        ]
    return {"n_words": len(words), "notices": notices}


def license_notices(
    docs: DataFrame,
    text_col: str = "text",
    phrases: dict[str, str] | None = None,
    templates: dict[str, str] | None = None,
    as_col: str = "licenses",
) -> DataFrame:
    """``docs`` with a struct column of its license notices.

    Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII characters.
    The struct has ``n_words`` and ``notices``: ``label``, ``template`` (false for a mere
    phrase), ``first_word`` (its word number from 0) and ``start`` and ``end`` (code
    points of the original text).  Null and empty texts have no words and no notices.
    """
    phrases = PHRASES if phrases is None else phrases
    compiled = {k: compile_template(v) for k, v in (TEMPLATES if templates is None else templates).items()}

    def scan(texts: pa.Array) -> pa.Array:
        found = [find_notices(x or b"", phrases, compiled) for x in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("notices", pa.list_(_NOTICE))]))

    kind = "struct<n_words:long,notices:array<struct<label:string,template:boolean,first_word:long,start:long,end:long>>>"
    return docs.withColumn(as_col, F.arrow_udf(scan, kind).asNondeterministic()(F.col(text_col)))


def _labels(notices: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x.label))), ",")


def licensed_documents(spark, data_dir: str) -> DataFrame:
    """Per document, its license phrases and labels.

    ``score`` is how far the text states its license: 1 with a whole notice, 0.75 with an
    opening clause, 0.5 with phrases alone, else 0.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = license_notices(docs).select("doc_id", "licenses.*")
    base = F.filter("notices", lambda x: ~x.template)
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda x: x.first_word)).alias("first_word"),
        F.array_max(F.transform(base, lambda x: x.first_word)).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("notices")).alias("labels"),
        F.when(F.exists("notices", lambda x: x.template & ~x.label.isin(*OPENINGS)), 1.0)
        .when(F.exists("notices", lambda x: x.template), 0.75)
        .when(F.size("notices") > 0, 0.5)
        .otherwise(0.0)
        .alias("score"),
    )
