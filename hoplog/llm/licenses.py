"""License scans: a generalised suffix automaton of license wordings, streamed over every text."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoplog.llm.columns import text_or_empty
from hoplog.llm.tokens import NOT_ALPHANUMERIC, Piece, pieces

#: Short phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Variants of the Creative Commons attribution license.
CC_VARIANTS = {"sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
#: Wordings that a text must cover to a good part, by license.  ``*`` before a word tells the license from its
#: relatives; such words must match.
TEMPLATES = {
    **{
        f"{label}-{version[0]}": (
            f"licensed under the gnu {name} public license version *{version}",
            f"gnu {name} public license *v{version[0]}",
            f"under the terms of the gnu {name} public license version *{version} as published by the free software foundation",
            f"under the terms of the gnu {name} public license as published by the free software foundation either version "
            f"*{version} of the license or at your option any later version",
        )
        for label, name, versions in (
            ("gpl", "general", "23"), ("lgpl", "*lesser general", ("2 1", "3")), ("agpl", "*affero general", "3"),
        )
        for version in versions
    },
    **{
        "-".join(["cc-by", *codes]): (
            " ".join(["licensed under a creative commons *attribution", *[f"*{CC_VARIANTS[c]}" for c in codes]]),
        )
        for codes in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd"))
    },
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v *2 0",),
    "mit": ((
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"
    ),),
    "bsd": ((
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met redistributions of source code must retain the above copyright notice this "
        "list of conditions and the following disclaimer"
    ),),
    "isc": ((
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies"
    ),),
    "apache-2": ((
        "you may not use this file except in compliance with the license you may obtain a copy of the license at"
    ),),
}
#: Matches of fewer words than this are too common to count towards a template.
LONG_MATCH = 3
#: Matches of one template belong together when at most this many words lie between them.
MAX_GAP = 8
#: Share of a template that the chained matches must cover.
COVERED = 0.8


class Automaton:
    """All runs of words that occur in any wording, as states with suffix links.

    ``ends[state]`` lists the wordings and places where the state's longest run
    ends; ``phrases[state]`` lists the phrases that end the state's runs.
    """

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, Sequence[str]]):
        self.phrases_by_id = [(tuple(p.split()), label) for p, label in phrases.items()]
        notices = [(t.split(), label) for label, wordings in templates.items() for t in wordings]
        self.templates = [(tuple(w.lstrip("*") for w in words), label) for words, label in notices]
        self.telling = [[i for i, w in enumerate(words) if w[0] == "*"] for words, _ in notices]
        wordings = [w for w, _ in (*self.phrases_by_id, *self.templates)]
        self.ids = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words in wordings for w in words))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: dict[int, list[tuple[int, int]]] = {}
        for number, words in enumerate(wordings):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, self.ids[word])
                own.setdefault(last, []).append((number, place))
        self.ends = [list(own.get(s, ())) for s in range(len(self.next))]
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            if self.link[state] > 0:
                self.ends[self.link[state]] += self.ends[state]
        full = {(n, len(w) - 1) for n, (w, _) in enumerate(self.phrases_by_id)}
        self.phrases: list[list[int]] = [[] for _ in self.next]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            inherited = self.phrases[self.link[state]] if self.link[state] > 0 else []
            here = [n for n, place in own.get(state, ()) if (n, place) in full and n not in inherited]
            self.phrases[state] = inherited + here

    def _extend(self, last: int, word: int) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at != -1 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at != -1:
            known = self.next[at][word]
            exact = self.length[known] == self.length[at] + 1
            self.link[new] = known if exact else self._split(at, word, known)
        return new

    def _split(self, at: int, word: int, known: int) -> int:
        """Give the runs of ``known`` that also end elsewhere a state of their own."""
        new = self._state(self.length[at] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = new
        while at != -1 and self.next[at].get(word) == known:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def scan(self, words: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
        """Stream one run of known words.

        Returns the places of phrases (start, phrase) and the matches that can't
        be made longer (end, length, state), both counted from the run's start.
        """
        state = size = 0
        found, matches = [], []
        for i, word in enumerate(words):
            step = self.next[state].get(word)
            if step is None:
                if size >= LONG_MATCH:
                    matches.append((i, size, state))
                while state > 0 and step is None:
                    state = self.link[state]
                    size = self.length[state]
                    step = self.next[state].get(word)
                if step is None:
                    state = size = 0
                    continue
            state, size = step, size + 1
            for n in self.phrases[state]:
                length = len(self.phrases_by_id[n][0])
                if size >= length:
                    found.append((i + 1 - length, n))
        if size >= LONG_MATCH:
            matches.append((len(words), size, state))
        return found, matches


def chain(automaton: Automaton, matches: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
    """Join matches that follow each other in text and template: label, first word, word after the last, coverage.

    Relatives share most of their wording, so of spans that overlap the one with most matched words stays.
    """
    base = len(automaton.phrases_by_id)
    open_spans: dict[int, list] = {}
    spans = []

    def close(number: int) -> None:
        start, end, _, parts = open_spans.pop(number)
        words, label = automaton.templates[number - base]
        covered = sum(b - a for a, b in parts)
        told = all(any(a <= i < b for a, b in parts) for i in automaton.telling[number - base])
        if told and covered >= COVERED * len(words):
            spans.append((-covered, -covered / len(words), start, end, label))

    for end, size, state in matches:
        best: dict[int, tuple[int, int]] = {}
        for number, place in automaton.ends[state]:
            if number >= base:
                span = open_spans.get(number)
                follows = bool(span) and place + 1 > span[2] and end > span[1]
                best[number] = max(best.get(number, (-1, 0)), (int(follows), -place))
        for number, (follows, place) in best.items():
            place = 1 - place
            span = open_spans.get(number)
            if span and not (follows and end - size - span[1] <= MAX_GAP):
                close(number)
                span = None
            if span:
                span[3].append((place - min(size, place - span[2], end - span[1]), place))
                span[1], span[2] = end, place
            else:
                open_spans[number] = [end - size, end, place, [(place - size, place)]]
    for number in list(open_spans):
        close(number)
    kept: list[tuple[int, int, str, float]] = []
    for _, share, start, end, label in sorted(spans):
        at = bisect(kept, (start,))
        if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end, label, -share))
    return [(label, start, end, share) for start, end, label, share in kept]


@cache
def _default() -> tuple[Automaton, np.ndarray, np.ndarray]:
    automaton = Automaton(PHRASES, TEMPLATES)
    text = pa.array([" ".join(automaton.ids)])
    hashes = next(pieces(text)).words(NOT_ALPHANUMERIC).hashes(lower=True)
    order = np.argsort(hashes)
    return automaton, hashes[order], np.fromiter(automaton.ids.values(), np.int32)[order]


def scan_piece(piece: Piece) -> Iterator[dict]:
    automaton, known, ids = _default()
    words = piece.words(NOT_ALPHANUMERIC)
    hashes = words.hashes(lower=True)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    tokens = np.where(known[at] == hashes, ids[at], 0)
    # Only runs of known words can match; a run ends at an unknown word or with its text.
    inside = tokens > 0
    edge = np.zeros(len(tokens) + 1, bool)
    edge[words.bounds] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    begins, stops = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    long = stops - begins >= LONG_MATCH
    by_row: dict[int, tuple[list, list]] = {}
    for begin, stop in zip(begins[long].tolist(), stops[long].tolist(), strict=True):
        row = int(np.searchsorted(words.bounds, begin, side="right")) - 1
        shift = begin - int(words.bounds[row])
        found, matches = automaton.scan(tokens[begin:stop].tolist())
        places, all_matches = by_row.setdefault(row, ([], []))
        places += [(start + shift, n) for start, n in found]
        all_matches += [(end + shift, size, state) for end, size, state in matches]
    counts = np.diff(words.bounds)
    for row in range(len(piece)):
        places, matches = by_row.get(row, ((), ()))
        spans = chain(automaton, matches) if matches else []
        base = {automaton.phrases_by_id[n][1] for _, n in places}
        yield {
            "n_words": int(counts[row]),
            "n_base": len(places),
            "first_word": min((s for s, _ in places), default=None),
            "last_word": max((s for s, _ in places), default=None),
            "base_labels": ",".join(sorted(base)),
            "labels": ",".join(sorted(base | {s[0] for s in spans})),
            "score": 1.0 if places else max((s[3] for s in spans), default=0.0),
            "spans": [{"label": s[0], "start": s[1], "end": s[2], "covered": s[3]} for s in spans],
        }


FOUND = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([
        ("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("covered", pa.float64()),
    ]))),
])
FOUND_SQL = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, start: long, end: long, covered: double>>"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license wordings in every whole text: one row per document, repeated rows included.

    Texts are lower-cased (A-Z) and cut into words at ASCII characters that are
    neither letters nor digits.  ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` tell where the words of :data:`PHRASES` stand in a row, all
    places counted, words numbered from 0.  ``spans`` are stretches that cover a
    wording of :data:`TEMPLATES` to at least ``COVERED``, without overlaps;
    ``labels`` names both kinds; ``score`` is 1 with a phrase, else the best coverage, else 0.

    A NULL text is empty: no words, no labels, NULL places.  Each text is
    scanned in its own task with no shuffle.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                found = pa.RecordBatch.from_pylist(list(scan_piece(piece)), schema=FOUND)
                keys = batch.column("doc_id").slice(piece.first, len(piece))
                yield pa.RecordBatch.from_arrays([keys, *found.columns], names=["doc_id", *FOUND.names])

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(scan, f"doc_id {key}, {FOUND_SQL}")
