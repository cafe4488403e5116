"""License notices and texts found by template matching.

A template is a license's wording with marked regions: `[[ ... ]]` may be
left out, `{{n}}` stands for up to n words of any kind, such as a holder's
name. It is compiled to an automaton over words. A text is accepted if every
other word matches exactly; case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from clickfeatures.llm.tables import id_and_text

#: Phrases that name a license by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The wording of common license notices and texts.
TEMPLATES = {
    "mit": [
        "[[this {{3}} is]] [[released]] [[licensed]] under the [[terms of the]] [[{{2}}]] mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions the above "
        "copyright notice and this permission notice [[including the next paragraph]] shall be included in all "
        "copies or substantial portions of the software",
    ],
    "apache-2": [
        "licensed under the apache license [[version]] 2 [[0]] [[the license]]",
        "licensed under the apache license version 2 0 the license you may not use {{4}} except in compliance with "
        "the license you may obtain a copy of the license at",
    ],
    "gpl-3": [
        "licensed under the [[terms of the]] gnu general public license [[gpl]] [[as published by the free software "
        "foundation]] [[either]] version 3",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation either version 3",
    ],
    "gpl-2": [
        "licensed under the [[terms of the]] gnu general public license [[gpl]] [[as published by the free software "
        "foundation]] [[either]] version 2",
        "redistribute it and or modify it under the terms of the gnu general public license as published by the free "
        "software foundation either version 2",
    ],
    "cc-by-nc": [
        "licensed under [[a]] [[the]] cc by nc [[4 0]]",
        "licensed under [[a]] [[the]] creative commons attribution noncommercial [[4 0]] [[international]] [[license]]",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met [[1]] redistributions of source code must retain the above copyright notice "
        "this list of conditions and the following disclaimer [[2]] redistributions in binary form must reproduce the "
        "above copyright notice this list of conditions and the following disclaimer in the documentation and or "
        "other materials provided with the distribution",
    ],
    "mpl-2": ["subject to the terms of the mozilla public license v 2 0"],
}

_SEPARATORS = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
_TO_WORDS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_MARKUP = re.compile(rb"\[\[|\]\]|\{\{\d+\}\}|[^\s\[\]{}]+")


def words_of(text: str) -> list[bytes]:
    """Runs of digits, letters and all non-ASCII characters, A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_TO_WORDS).split()


class Automaton:
    """A template as states between words: `steps[s]` are the words that lead on, `free[s]` the free ways past."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes | None, set[int]]] = [{}]
        self.free: list[set[int]] = [set()]
        opened: list[int] = []
        runs: list[list[bytes]] = [[]]
        for mark in _MARKUP.findall(template.encode()):
            here = len(self.steps) - 1
            if mark == b"[[":
                opened.append(here)
            elif mark == b"]]":
                self.free[opened.pop()].add(here)
            elif mark.startswith(b"{{"):
                states = [here, *(self._step(None) for _ in range(int(mark[2:-2])))]
                for state in states[:-1]:
                    self.free[state].add(states[-1])
            else:
                self._step(mark)
                if not opened:
                    runs[-1].append(mark)
                    continue
            runs.append([])
        self.required = b" %s " % b" ".join(max(runs, key=len))
        self.closed = [self._closure(s) for s in range(len(self.steps))]
        self.first = {word for s in self.closed[0] for word in self.steps[s]}

    def _step(self, word: bytes | None) -> int:
        self.steps[-1].setdefault(word, set()).add(len(self.steps))
        self.steps.append({})
        self.free.append(set())
        return len(self.steps) - 1

    def _closure(self, state: int) -> frozenset[int]:
        found, rest = {state}, [state]
        while rest:
            new = self.free[rest.pop()] - found
            found |= new
            rest += new
        return frozenset(found)

    def match(self, words: list[bytes], start: int) -> int:
        """The end of the longest match that starts at word `start`, or `start` if there is none."""
        states, end, last = self.closed[0], start, len(self.steps) - 1
        for at in range(start, len(words)):
            ways = (self.steps[s].get(w, ()) for s in states for w in (words[at], None))
            states = frozenset().union(*(self.closed[s] for way in ways for s in way))
            if last in states:
                end = at + 1
            if not states:
                break
        return end


@lru_cache(maxsize=1)
def _automata() -> list[tuple[str, Automaton]]:
    return [(label, Automaton(template)) for label, templates in TEMPLATES.items() for template in templates]


def phrase_places(line: bytes) -> list[tuple[int, int, str]]:
    """Start, end and label of each place where a phrase's words stand in a row. `line` has one space around words."""
    found = []
    for phrase, label in PHRASES.items():
        sought, at, start, counted = b" %s " % phrase.encode(), -1, 0, 0
        while (at := line.find(sought, at + 1)) >= 0:
            start, counted = start + line.count(b" ", counted, at), at
            found.append((start, start + phrase.count(" ") + 1, label))
    return found


def template_places(words: list[bytes], line: bytes) -> list[tuple[int, int, str]]:
    """Start, end and label of each template match; later matches of a template start after earlier ones."""
    found = []
    for label, automaton in _automata():
        if automaton.required not in line:
            continue
        free = 0
        for start, word in enumerate(words):
            if start >= free and (word in automaton.first or None in automaton.first):
                end = automaton.match(words, start)
                if end > start:
                    found.append((start, end, label))
                    free = end
    return found


_RESULT = StructType(
    [
        *(StructField(name, LongType()) for name in ("n_words", "n_base", "first_word", "last_word")),
        *(StructField(name, StringType()) for name in ("base_labels", "labels")),
        StructField("score", DoubleType()),
    ]
)


def scan(text: str) -> tuple:
    """One text's result, in the order of `license_mentions`."""
    words = words_of(text)
    line = b" %s " % b" ".join(words)
    base, more = phrase_places(line), template_places(words, line)
    starts = [start for start, _, _ in base]
    covered = {i for start, end, _ in base + more for i in range(start, end)}
    joined = lambda places: ",".join(sorted({label for _, _, label in places}))
    return (
        len(words),
        len(base),
        min(starts, default=None),
        max(starts, default=None),
        joined(base),
        joined(base + more),
        len(covered) / max(1, len(words)),
    )


@F.pandas_udf(_RESULT)
def _scan(texts: pd.Series) -> pd.DataFrame:
    found = pd.DataFrame([scan(text) for text in texts], columns=_RESULT.names)
    return found.astype({"first_word": "Int64", "last_word": "Int64"})


def license_mentions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses that each whole text names or quotes.

    Returns a row per input row: the id column, n_words, n_base (places of a
    phrase of `PHRASES`), first_word and last_word (the first and last such
    place, null without one), base_labels, labels (those and the templates'
    labels, each sorted and joined by commas) and score, the share of words
    that license wording covers. Null and empty texts have no words, empty
    labels and score 0.
    """
    return (
        id_and_text(docs, id_col, text_col)
        .select(F.col("id").alias(id_col), _scan("text").alias("found"))
        .select(id_col, "found.*")
    )
