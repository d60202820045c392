"""Find licence wording in documents with template markup.

A template is licence wording in which ``<<optional>> ... <</optional>>`` regions may be absent and
``<<any N>>`` stands for up to N arbitrary words.  Each template is compiled into an automaton over
words; a text matches where the automaton accepts, that is, where all mandatory words stand in order
with nothing between them but what the template allows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import append_columns, list_array
from .words import ALPHANUMERIC, WordIndex, hash_words, split_words


@dataclass(frozen=True)
class Template:
    """Wording that shows a licence; ``strength`` (0 to 1) is how surely it states the licence."""

    label: str
    wording: str
    strength: float = 0.8


#: Short phrases that name a licence.
PHRASES = [
    Template("mit", "under the mit license", 0.6),
    Template("apache-2", "apache license version 2", 0.6),
    Template("cc-by-nc", "cc by nc", 0.5),
]

#: Notices by which works state their licence, and the permission text of the MIT licence.
NOTICES = [
    Template("mit", "<<optional>>released<</optional>> <<optional>>licensed<</optional>> "
                    "<<optional>>distributed<</optional>> under the <<optional>>terms of the<</optional>> "
                    "<<optional>>expat<</optional>> mit <<optional>>open source<</optional>> license"),
    Template("apache-2", "licensed under the <<optional>>terms of the<</optional>> apache "
                         "<<optional>>software<</optional>> license <<optional>>version<</optional>> 2 "
                         "<<optional>>0<</optional>>"),
    Template("gpl-3", "gnu general public license <<optional>>gpl<</optional>> "
                      "<<optional>>as published by the free software foundation either<</optional>> "
                      "<<optional>>version<</optional>> 3"),
    Template("gpl-2", "gnu general public license <<optional>>gpl<</optional>> "
                      "<<optional>>as published by the free software foundation either<</optional>> "
                      "<<optional>>version<</optional>> 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl-3", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license <<any 3>> 2 0"),
    Template("cc-by-nc", "licensed under <<any 6>> cc by nc <<optional>>4 0<</optional>>"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "creative commons attribution share <<optional>>a<</optional>> alike"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are "
                    "permitted provided that the following conditions are met", 1.0),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
                    "software and associated documentation files <<optional>>the software<</optional>> to deal "
                    "in the software without restriction including without limitation the rights to use copy "
                    "modify merge publish distribute sublicense and or sell copies of the software and to "
                    "permit persons to whom the software is furnished to do so subject to the following "
                    "conditions the above copyright notice and this permission notice "
                    "<<optional>>including the next paragraph<</optional>> shall be included in all copies or "
                    "substantial portions of the software", 1.0),
]


class Automaton:
    """Accepts the word sequences that a template allows."""

    def __init__(self, wording: str):
        self.skips: list[list[int]] = [[]]  # moves that read no word
        self.reads: list[int | None] = [None]  # the word that leads to the next state; -1: any word
        opened = []
        for part in re.split(r"(<<.*?>>)", wording):
            if part == "<<optional>>":
                opened.append(len(self.reads) - 1)
            elif part == "<</optional>>":
                self.skips[opened.pop()].append(len(self.reads) - 1)
            elif limit := re.fullmatch(r"<<any (\d+)>>", part):
                start, end = len(self.reads) - 1, len(self.reads) - 1 + int(limit[1])
                for state in range(start, end):
                    self._read(-1)
                    self.skips[state].append(end)
            elif part.startswith("<<"):
                raise ValueError(f"unknown markup {part}")
            else:
                for word in hash_words(part, ALPHANUMERIC).tolist():
                    self._read(word)
        if opened:
            raise ValueError(f"optional region without an end in {wording!r}")
        self.last = len(self.reads) - 1
        first = self._reach({0})
        self.first_words = {self.reads[s] for s in first if self.reads[s] is not None}
        if -1 in self.first_words or self.last in first:
            raise ValueError(f"a template must begin with mandatory or optional words: {wording!r}")

    def _read(self, word: int) -> None:
        self.reads[-1] = word
        self.reads.append(None)
        self.skips.append([])

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for state in self.skips[todo.pop()]:
                if state not in seen:
                    seen.add(state)
                    todo.append(state)
        return seen

    def match(self, hashes: np.ndarray, start: int, stop: int) -> int:
        """End of the longest match from ``start`` on, or -1."""
        states, end = self._reach({0}), -1
        while start < stop and states:
            word = int(hashes[start])
            start += 1
            states = self._reach({s + 1 for s in states if self.reads[s] in (word, -1)})
            if self.last in states:
                end = start
        return end


class TemplateSet:
    """All templates, entered only at words that can begin one of them."""

    def __init__(self, templates: list[Template]):
        self.templates = [Automaton(t.wording) for t in templates]
        self.entries = WordIndex(np.array([w for t in self.templates for w in t.first_words], np.uint64))
        self.begun_by = [[i for i, t in enumerate(self.templates) if w in t.first_words]
                         for w in self.entries.sorted.tolist()]

    def match(self, texts: pa.Array) -> list[pa.Array]:
        """Per text: word count, and template, start and end of each match by start."""
        words = split_words(texts, ALPHANUMERIC)
        at, entry = self.entries.find(words.hashes)
        text = np.searchsorted(words.first, at, "right") - 1
        found = []
        for start, word, owner in zip(at.tolist(), entry.tolist(), text.tolist()):
            low, stop = int(words.first[owner]), int(words.first[owner + 1])
            for template in self.begun_by[word]:
                end = self.templates[template].match(words.hashes, start, stop)
                if end >= 0:
                    found.append((owner, template, start - low, end - low))
        owner, template, start, end = np.array(found, np.int64).reshape(-1, 4).T
        counts = np.bincount(owner, minlength=len(texts))
        return [pa.array(words.counts)] + [list_array(np.ascontiguousarray(x), counts) for x in (template, start, end)]


def license_matches(docs: DataFrame, templates: list[Template], keep: list[str], *, text: str = "text") -> DataFrame:
    """The ``keep`` columns of every document with the places where ``templates`` match.

    Adds ``n_words`` and the parallel arrays ``match_template`` (index in ``templates``),
    ``match_start`` and ``match_end`` (words from 0, end exclusive), ordered by start.  From one start
    a template matches once, as far as it reaches.  Words are runs of digits, letters a-z and
    characters beyond ASCII after lower-casing A-Z.

    NULL and empty texts have no words and no match.  Rows are never moved or merged.
    """
    return append_columns(docs, text, keep, "n_words bigint, match_template array<bigint>, "
                          "match_start array<bigint>, match_end array<bigint>", TemplateSet(templates).match)
