"""License scans against plain Python searches."""

import re

from hoplog.llm.licenses import PHRASES, TEMPLATES, Automaton, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def base(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        p = phrase.split()
        for i in range(len(words) - len(p) + 1):
            if words[i : i + len(p)] == p:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


#: Made up for the tests.
TEXTS = [
    "Released under the MIT License.",
    "under the under the mit-license UNDER THE MIT LICENSE and under the mit licenses",
    "Apache License, Version 2.0; CC BY-NC 4.0, cc by cc by nc",
    None, "", "...", "é under\tthe\nMIT  license ü",
    TEMPLATES["mit"][0].replace("free of charge", "without any charge"),
    "Intro. " + TEMPLATES["bsd"][0].upper() + " more. " + TEMPLATES["isc"][0],
    "permission is hereby granted", "licensed under the gnu general public license, version 3",
    "w " * 50_000 + "cc by nc",
]


def test_phrases_match_a_plain_search(spark, tiny_dir):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) * 2, "doc_id long, text string")
    for r in scan_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(TEXTS[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in scan_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(texts[r.doc_id])
    assert scan_licenses(docs.limit(0)).count() == 0


def test_templates_are_found_in_spite_of_edits(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert (labels[7], labels[8], labels[9], labels[10]) == ("mit", "bsd,isc", "", "gpl-3")


def test_automaton_knows_exactly_the_runs_of_its_wordings():
    wordings = ["a b a b c", "b a b b", "a b c a b"]
    machine = Automaton({}, {i: [w] for i, w in enumerate(wordings)})
    runs = {tuple(w.split()[i:j]) for w in wordings for i in range(6) for j in range(i + 1, 6)} - {()}
    seen = set()

    def walk(state, run):
        for word, step in machine.next[state].items():
            seen.add((*run, word))
            walk(step, (*run, word))

    walk(0, ())
    names = {i: w for w, i in machine.ids.items()}
    assert {tuple(names[i] for i in run) for run in seen} == runs


GNU = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
CC = "This work is licensed under a Creative Commons Attribution{} International License."
NOTICES = [
    (GNU.format("General", "2"), "gpl-2"), (GNU.format("General", "3"), "gpl-3"),
    (GNU.format("Lesser General", "2.1"), "lgpl-2"), (GNU.format("Lesser General", "3"), "lgpl-3"),
    (GNU.format("Affero General", "3"), "agpl-3"), (GNU.format("General", "4"), ""),
    ("Licensed under the GNU General Public License, version 2.", "gpl-2"),
    ("Licensed under the GNU Lesser General Public License version 3", "lgpl-3"),
    ("released under the GNU General Public License v3.0", "gpl-3"),
    (CC.format(" 4.0"), "cc-by"), (CC.format("-ShareAlike 4.0"), "cc-by-sa"), (CC.format("-NonCommercial 4.0"), "cc-by-nc"),
    (CC.format("-NonCommercial-ShareAlike 4.0"), "cc-by-nc-sa"), (CC.format("-NonCommercial-NoDerivatives 4.0"), "cc-by-nc-nd"),
    (CC.format("-NoDerivatives 4.0"), "cc-by-nd"), (TEMPLATES["mit"][0], "mit"), (TEMPLATES["bsd"][0], "bsd"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
     "the License. You may obtain a copy of the License at", "apache-2"),
]


def test_each_notice_gets_its_own_label(spark):
    docs = spark.createDataFrame([(i, f"Intro.\n{t} The end.") for i, (t, _) in enumerate(NOTICES)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(NOTICES))] == [label for _, label in NOTICES]
    both = spark.createDataFrame([(1, f"{NOTICES[0][0]} {NOTICES[3][0]}")], "doc_id long, text string")
    assert scan_licenses(both).first().labels == "gpl-2,lgpl-3"
