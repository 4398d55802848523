"""License scans by template-markup matching.

A template is license wording with markup: ``[[ ... ]]`` encloses words that may
be left out, ``<<n>>`` stands for up to n words of the licensee's own (names,
years, versions). Each template compiles to an automaton over words; a place
in a text matches when the mandatory wording stands there word for word.
"""

from __future__ import annotations

import re
from functools import cache
from pkgutil import get_data

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from groundtrack.llm.common import over_columns, read_table, utf8

#: Phrases found wherever their words stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: License notices in markup, with their labels.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [[version]] 2 0",
    "cc-by-nc": "licensed under [[a]] [[the]] cc by nc [[<<2>>]]",
    "gpl-notice": "licensed under the [[terms of the]] gnu [[lesser]] general public license [[version <<1>>]]",
    "mit": "[[released]] under the mit license",
    "bsd": "[[released]] under [[a]] [[the]] [[<<1>> clause]] [[new]] [[simplified]] [[modified]] bsd [[<<1>> clause]] license",
    "isc": "[[released]] under the isc license",
    "mpl-2.0": "subject to the terms of the mozilla public license [[v]] [[version]] 2 0",
    "cc-by-sa": "licensed under [[a]] [[the]] cc by sa [[<<2>>]]",
    "copyright-notice": "copyright [[c]] <<8>> all rights reserved",
}
#: Licenses whose whole text is a template, each in a file of ``license_templates``.
WHOLE_TEXTS = ("apache-2.0-text", "bsd-2-clause-text", "bsd-3-clause-text", "cc-by-sa-4.0-text", "gpl-2.0-text", "gpl-3.0-text",
               "isc-text", "lgpl-2.1-text", "lgpl-3.0-text", "mit-text", "mpl-2.0-text")
_SEPARATORS = bytes(32 if x < 48 or 58 <= x <= 96 or 123 <= x <= 127 else x for x in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return utf8(text).lower().translate(_SEPARATORS).split()


class Automaton:
    """States with word edges, free edges and any-word edges; state 0 starts, the last accepts."""

    def __init__(self, template: str):
        self.words: list[tuple[bytes, int] | None] = [None]
        self.free: list[list[int]] = [[]]
        self.any: list[int | None] = [None]
        opened = []
        for token in re.split(r"(\[\[|\]\]|<<\d+>>)", template):
            state = len(self.words) - 1
            if token == "[[":
                opened.append(state)
            elif token == "]]":
                self.free[opened.pop()].append(state)
            elif token.startswith("<<"):
                slots = int(token[2:-2])
                for earlier in range(state, state + slots):
                    self.any[earlier] = self._add()
                    self.free[earlier].append(state + slots)
            else:
                for at, word in enumerate(license_words(token), state):
                    self.words[at] = (word, self._add())
        self.first = {self.words[s][0] for s in self._closed({0}) if self.words[s]}

    def _add(self) -> int:
        self.words.append(None)
        self.free.append([])
        self.any.append(None)
        return len(self.words) - 1

    def _closed(self, states: set[int]) -> set[int]:
        waiting = list(states)
        while waiting:
            for other in self.free[waiting.pop()]:
                if other not in states:
                    states.add(other)
                    waiting.append(other)
        return states

    def end(self, words: list[bytes], start: int) -> int | None:
        """The place after the shortest match that starts at ``start``, or None."""
        states, at = self._closed({0}), start
        while states:
            if len(self.words) - 1 in states:
                return at
            if at == len(words):
                return None
            following = {self.words[s][1] for s in states if self.words[s] and self.words[s][0] == words[at]}
            states = self._closed(following | {self.any[s] for s in states if self.any[s] is not None})
            at += 1
        return None


@cache
def automata(kind: str) -> dict[str, Automaton]:
    if kind == "phrases":
        return {label: Automaton(phrase) for phrase, label in PHRASES.items()}
    whole = {x: get_data(__package__, f"license_templates/{x}.txt").decode() for x in WHOLE_TEXTS}
    return {label: Automaton(x) for label, x in (TEMPLATES | whole).items()}


def scan(text: str | None) -> tuple[int, list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Word count, then (label, first word, word after) of phrase and of template places."""
    words = license_words(text)
    present = set(words)
    found = []
    for kind in ("phrases", "templates"):
        spans = []
        for label, automaton in automata(kind).items():
            for word in automaton.first & present:
                at = -1
                for _ in range(words.count(word)):
                    at = words.index(word, at + 1)
                    if (end := automaton.end(words, at)) is not None:
                        spans.append((label, at, end))
        found.append(sorted(spans, key=lambda x: x[1:] + x[:1]))
    return len(words), *found


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License wording per document; null and empty texts hold no word and no label.

    ``score`` is the share of found phrase and template places that a whole
    notice confirms, 0 without any; ``places`` lists label, start and end.
    """

    def digest(frame: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            n_words, base, notices = scan(text)
            names = {x[0] for x in base}
            rows.append((doc_id, n_words, len(base), base[0][1] if base else None, max((x[1] for x in base), default=None),
                         ",".join(sorted(names)), ",".join(sorted(names | {x[0] for x in notices})),
                         len(notices) / (len(base) + len(notices)) if notices else 0.0,
                         [{"label": x[0], "first": x[1], "end": x[2]} for x in base + notices]))
        columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "places"]
        return pd.DataFrame(rows, columns=columns).astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(
        lambda frames: over_columns(frames, digest),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, places array<struct<label: string, first: long, end: long>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License wording in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
