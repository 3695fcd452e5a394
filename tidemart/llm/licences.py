"""Find licence notices: fixed phrases, and templates with optional and
replaceable regions compiled into token automata.

A template is a line of lower-case words with two kinds of markup:

* ``[ ... ]`` wording that may be left out;
* ``{m-n}`` replaceable wording: any ``m`` to ``n`` words (names, years, versions).

Every other word is mandatory and must match exactly. A template opens with a
mandatory word run, which is searched first; the automaton then runs only there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidemart.llm.tables import read_table

#: Phrases that label a document wherever their words stand together.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licence notices and grants, as their publishers word them.
TEMPLATES = {
    "gpl-notice": "licensed under the gnu [lesser] [affero] general public license [version {1-2}] [or later]",
    "gpl-grant": "free software you can redistribute it and or modify it under the terms of the gnu "
                 "[lesser] [affero] general public license as published by the free software foundation",
    "cc-by-notice": "licensed under [a] [the] [creative commons] cc by [nc] [sa] [nd] {1-2}",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of {1-8} "
                 "and associated documentation files {0-4} to deal in {1-6} without restriction",
    "apache-notice": "licensed under the apache license version 2 0 [the license]",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
                 "are permitted provided that the following conditions are met",
}

_SEPARATORS = bytes(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))
#: Lower-cases A-Z and turns every separator into a blank.
_FOLD = bytes.maketrans(
    bytes(range(0x41, 0x5B)) + _SEPARATORS, bytes(range(0x61, 0x7B)) + b" " * len(_SEPARATORS)
)

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


class TokenAutomaton:
    """Accepts the word sequences a template allows, from its first word on."""

    def __init__(self, template: str):
        self.words: dict[int, dict[bytes, int]] = {}
        self.any: dict[int, int] = {}
        self.skips: dict[int, list[int]] = {}
        state, opened = 0, []
        parts = re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template)
        opening = []
        for part in parts:
            if part[0] in "[{":
                break
            opening.append(part)
        if not opening:
            raise ValueError(f"a template opens with mandatory words: {template!r}")
        self.opening = f" {' '.join(opening)} ".encode()
        for part in parts:
            if part == "[":
                opened.append(state)
            elif part == "]":
                self.skips.setdefault(opened.pop(), []).append(state)
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                start = state
                for _ in range(most):
                    self.any[state] = state + 1
                    state += 1
                for early in range(start + least, state):
                    self.skips.setdefault(early, []).append(state)
            else:
                self.words.setdefault(state, {})[part.encode()] = state + 1
                state += 1
        if opened:
            raise ValueError(f"an optional region is not closed: {template!r}")
        self.final = state

    def _reach(self, states: set[int]) -> set[int]:
        todo, seen = list(states), set(states)
        while todo:
            for to in self.skips.get(todo.pop(), ()):
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return seen

    def accepts_prefix(self, words: Iterator[bytes]) -> bool:
        """Whether the words begin with a sequence the template allows."""
        states = self._reach({0})
        for word in words:
            if self.final in states:
                return True
            after = {self.words[s][word] for s in states if word in self.words.get(s, ())}
            after |= {self.any[s] for s in states if s in self.any}
            if not after:
                return False
            states = self._reach(after)
        return self.final in states


def _places(folded: bytes, phrase: bytes) -> Iterator[int]:
    """Byte positions of a blank-delimited phrase."""
    at = folded.find(phrase)
    while at >= 0:
        yield at
        at = folded.find(phrase, at + 1)


def _words_from(folded: bytes, at: int) -> Iterator[bytes]:
    """The words that follow the blank at ``at``."""
    at += 1
    while at < len(folded):
        end = folded.index(b" ", at)
        yield folded[at:end]
        at = end + 1


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """One row per document with its licence labels.

    ``n_words`` counts words of ASCII letters, digits and non-ASCII characters;
    ``n_base`` counts the places of all phrases, ``first_word`` and ``last_word``
    are their smallest and largest word position. ``labels`` adds the templates
    whose mandatory wording matches. ``score`` is 1 where a template matches,
    0.5 where only a phrase stands, else 0.

    A NULL or empty text has no words and no labels (empty strings, NULL
    positions). Repeated rows give repeated rows; further columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    templates = TEMPLATES if templates is None else templates

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        automata = [(label, TokenAutomaton(t)) for label, t in templates.items()]
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = (text or b"").translate(_FOLD).split()
                folded = b" " + b" ".join(words) + b" "
                found = [(at, label) for p, label in sought for at in _places(folded, p)]
                ends = [folded.count(b" ", 0, edge(found)[0]) for edge in (min, max)] if found else [None, None]
                base = {label for _, label in found}
                own = {label for label, a in automata
                       if any(a.accepts_prefix(_words_from(folded, at)) for at in _places(folded, a.opening))}
                out.append({
                    "doc_id": doc_id, "n_words": len(words), "n_base": len(found),
                    "first_word": ends[0], "last_word": ends[1],
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | own)),
                    "score": 1.0 if own else 0.5 if base else 0.0,
                })
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)

    return docs.selectExpr("doc_id", "cast(text as binary) as text").mapInArrow(scan, SCHEMA)


_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licences(read_table(spark, root, "documents"))
