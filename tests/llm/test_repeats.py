"""Removal of repeated passages against a plain search over all places."""

import random
from collections import Counter

import pytest

from hoplog.llm import repeats
from hoplog.llm.repeats import BYTES, WORDS, remove_repeats


def brute(docs, split, join, size):
    """docs: (doc_id, text); what must be left of each row."""
    units = [(i, split(t or "")) for i, t in docs]
    earliest = {}
    for doc_id, u in units:
        order = 2**63 - 1 if doc_id is None else doc_id
        for p in range(len(u) - size + 1):
            w = tuple(u[p : p + size])
            earliest[w] = min(earliest.get(w, (order, p)), (order, p))
    out = Counter()
    for doc_id, u in units:
        order = 2**63 - 1 if doc_id is None else doc_id
        gone = [False] * len(u)
        for p in range(len(u) - size + 1):
            if earliest[tuple(u[p : p + size])] < (order, p):
                gone[p : p + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id, len(u), sum(gone), spans, join([x for x, g in zip(u, gone, strict=True) if not g])] += 1
    return out


def check(spark, docs, units):
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = Counter((r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table, units).collect())
    if units is WORDS:
        blanks = str.maketrans("\t\n\v\f\r", "     ")
        want = brute(docs, lambda t: [w for w in t.translate(blanks).split(" ") if w], lambda u: " ".join(u).encode(), 20)
    else:
        want = brute(docs, lambda t: list(t.encode()), bytes, 100)
    assert got == want


@pytest.mark.parametrize("units", [WORDS, BYTES])
def test_covers_hold_every_distance(units):
    assert {(a - b) % units.period for a in units.cover for b in units.cover} == set(range(units.period))


@pytest.mark.parametrize("units", [WORDS, BYTES])
def test_against_all_places(spark, units, monkeypatch):
    monkeypatch.setattr(repeats, "BUCKET_NAMES", 500)
    monkeypatch.setattr(repeats, "PACKED_NAMES", 700)
    rng = random.Random(11)
    words = ["é", "ab", "the", "xyz", "of", "long-word", "q", "zz", "中"]
    passages = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(12)]
    docs = [(None, None), (None, ""), (7, " \n\t "), (8, "same " * 70), (8, "same " * 70)]
    for i in range(120):
        parts = [rng.choice(passages)[rng.randrange(9) :] if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 30))) for _ in range(rng.randint(0, 5))]
        docs.append((rng.choice([i, i, i, None, 5]), rng.choice([" ", "\n", "  "]).join(parts)))
    docs += [(1_000 + i, passages[0]) for i in range(40)]
    check(spark, docs, units)


@pytest.mark.parametrize("units", [WORDS, BYTES])
def test_tables(spark, tiny_dir, units):
    table = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    check(spark, [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()], units)
    assert remove_repeats(table.limit(0), units).count() == 0
