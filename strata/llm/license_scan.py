"""Licence detection by matching statistics over a suffix automaton.

The licence templates become one generalised suffix automaton over words.  Each
text streams through it: after every word the automaton knows the longest run of
words, ending there, that occurs in any template.  Long runs are chained per template in
template order; a template counts as found where its chained runs cover most of it.
Short phrases are templates too and are found wherever they stand in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Customary statements and notices of public licences.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    (
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    *(
        (
            label,
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            "General Public License as published by the Free Software Foundation",
        )
        for label, work, name in (
            ("lgpl", "program", "Lesser"), ("lgpl", "library", "Lesser"), ("lgpl", "library", "Library"), ("agpl", "program", "Affero"),
        )
    ),
    *(
        (label, f"This work is licensed under the GNU {name} General Public License, version 3.")
        for label, name in (("lgpl", "Lesser"), ("agpl", "Affero"))
    ),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("mpl", "Licensed under the Mozilla Public License, version 2.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    (
        "zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
    ),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "Licensed under CC BY 4.0."),
    *(
        template
        for code, name in (
            ("BY-NC", "NonCommercial"), ("BY-SA", "ShareAlike"), ("BY-ND", "NoDerivatives"), ("BY-NC-SA", "NonCommercial-ShareAlike"), ("BY-NC-ND", "NonCommercial-NoDerivatives"),
        )
        for template in (
            (f"cc-{code.lower()}", f"Licensed under CC {code} 4.0."),
            (f"cc-{code.lower()}", f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License"),
        )
    ),
)

# Separators, everything in ASCII but letters and digits, become spaces; A-Z become a-z.
_WORDS = bytes(
    (b if chr(b).isalnum() else 32) if b < 128 else b for b in bytes(range(256)).lower()
)


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(_WORDS).split()


def best_covered(spans: Iterable[tuple[str, int, int, float]]) -> list[tuple[str, int, int, float]]:
    """Of template spans that share most of the shorter one's words only the best covered, or else the longest."""
    kept: list[tuple[str, int, int, float]] = []
    for span in sorted(spans, key=lambda s: (s[1], s[2])):
        while kept:
            (_, first, last, cover), (_, start, end, share) = kept[-1], span
            if 2 * (min(last, end) - start + 1) <= min(last - first, end - start) + 1:
                kept.append(span)
                break
            if (cover, last - first) >= (share, end - start):
                break
            kept.pop()
        else:
            kept.append(span)
    return kept


class LicenceAutomaton:
    """A generalised suffix automaton of templates and phrases, over words."""

    def __init__(
        self,
        templates: Iterable[tuple[str, str]] = TEMPLATES,
        phrases: Mapping[str, str] = PHRASES,
        shortest_run: int = 3,
        most_skipped: int = 12,
        covered: float = 0.8,
    ):
        """A chain joins runs of at least ``shortest_run`` words with at most ``most_skipped`` words
        between them; a template is found when a chain covers the share ``covered`` of it."""
        self.shortest_run, self.most_skipped, self.covered = shortest_run, most_skipped, covered
        self.templates = [(label, split_words(text.encode())) for label, text in templates]
        self.phrases = [(label, split_words(text.encode())) for text, label in phrases.items()]
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # per state: template -> where its words end there
        for number, (_, words) in enumerate([*self.templates, *self.phrases]):
            state = 0
            for position, word in enumerate(words):
                state = self._extend(state, self.word_ids.setdefault(word, len(self.word_ids)))
                self.ends[state].setdefault(number, position)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            for number, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, position)
        self.ends[0] = {}
        self.found = self._phrase_states()
        self.shortest = min([shortest_run, *(len(words) for _, words in self.phrases)])

    def _add_state(self, length: int, link: int, onward: dict[int, int]) -> int:
        self.next.append(dict(onward))
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state reached by ``word``, split off if it also holds longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(self.length[state] + 1, self.link[target], self.next[target])
        self.link[target] = clone
        while state != -1 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        state = self._add_state(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last != -1:
            self.link[state] = self._split(last, word)
        return state

    def _phrase_states(self) -> list[list[tuple[int, int]]]:
        """Per state: the phrases (number, words) that end every sufficiently long run there."""
        found: list[list[tuple[int, int]]] = [[] for _ in self.link]
        for number, (_, words) in enumerate(self.phrases):
            state = 0
            for word in words:
                state = self.next[state][self.word_ids[word]]
            found[state].append((number, len(words)))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            found[state] = found[state] + found[self.link[state]]
        return found

    def runs(self, ids: Sequence[int], start: int) -> Iterator[tuple[int, int, int]]:
        """Matching statistics of known words: ``(end, length, state)`` after each word."""
        state = length = 0
        for end, word in enumerate(ids, start):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield end, length, state

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple[int, str]], list[tuple[str, int, int, float]]]:
        """Phrase places ``(first word, label)`` and template spans ``(label, first word, last word, cover)``."""
        ids = np.fromiter(map(self.word_ids.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        # Only stretches of words that templates use can hold a run.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (ids >= 0).astype(np.int8), [0]))))
        places: list[tuple[int, str]] = []
        matches: list[tuple[int, int, int]] = []
        for start, stop in edges.reshape(-1, 2):
            if stop - start < self.shortest:
                continue
            before = (0, 0, 0)
            for end, length, state in self.runs(ids[start:stop].tolist(), int(start)):
                places += [(end - n + 1, self.phrases[p][0]) for p, n in self.found[state] if n <= length]
                if length <= before[1] and before[1] >= self.shortest_run:
                    matches.append(before)
                before = (end, length, state)
            if before[1] >= self.shortest_run:
                matches.append(before)
        return places, best_covered(self._chains(matches))

    def _chains(self, matches: Sequence[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
        """Chains matches in text order whose template positions rise too."""
        open_chains: dict[int, tuple[int, int, int, int]] = {}  # template -> first word, last word, position, covered words

        def closed(template: int) -> Iterator[tuple[str, int, int, float]]:
            first, last, _, total = open_chains.pop(template)
            label, words = self.templates[template]
            if total >= self.covered * len(words):
                yield label, first, last, total / len(words)

        for end, length, state in matches:
            for template, position in self.ends[state].items():
                if template >= len(self.templates):
                    continue
                chain = open_chains.get(template)
                if chain:
                    first, last, reached, total = chain
                    fresh = min(length, end - last, position - reached)
                    if fresh > 0 and end - length - last <= self.most_skipped:
                        open_chains[template] = (first, end, position, total + fresh)
                        continue
                    if position <= reached and end - length <= last and length <= total:
                        continue  # a part of what the chain has
                    yield from closed(template)
                open_chains[template] = (end - length + 1, end, position, length)
        for template in list(open_chains):
            yield from closed(template)


def scan_licences(
    docs: DataFrame, automaton: LicenceAutomaton | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row with the licences its whole text names or quotes.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and largest start
    of the phrase places; ``base_labels``: their labels; ``labels``: those and the
    templates' labels; ``spans``: the template spans; ``score``: 1 where a phrase
    stands, else the best share of a template that is covered, 0 if none is found.  A
    null text counts as empty; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton or LicenceAutomaton())
    id_type = docs.schema[id_col].dataType.simpleString()
    span = "struct<label: string, first_word: bigint, last_word: bigint, cover: double>"
    schema = (
        f"id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
        f"base_labels string, labels string, score double, spans array<{span}>"
    )

    def result(text: bytes | None) -> dict:
        words = split_words(text)
        places, spans = shared.value.scan(words)
        starts, base = [p for p, _ in places], {label for _, label in places}
        return {
            "n_words": len(words),
            "n_base": len(places),
            "first_word": min(starts, default=None),
            "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {s[0] for s in spans})),
            "score": 1.0 if places else min(1.0, max((s[3] for s in spans), default=0.0)),
            "spans": [dict(zip(("label", "first_word", "last_word", "cover"), s)) for s in spans],
        }

    arrow = pa.schema(
        [
            *[(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")],
            ("base_labels", pa.string()),
            ("labels", pa.string()),
            ("score", pa.float64()),
            ("spans", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("cover", pa.float64())]))),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.RecordBatch.from_pylist([result(text.as_py()) for text in batch.column(1)], schema=arrow)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["id", *arrow.names])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)
