"""Near-duplicate classes of planted copies, and the sampling against exact similarities."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from hoplog.llm.near import BANDS, FREQUENCIES, SHINGLE, keep_one_of_each, near_classes, sample, shingles, similarities
from hoplog.llm.tokens import pieces

RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(2_000)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        words[RNG.randrange(len(words))] = RNG.choice(WORDS)
    return words


def similarity(a, b, n=5):
    a, b = (Counter(tuple(x[i : i + n]) for i in range(len(x) - n + 1)) for x in (a, b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_similarity_and_draws_agree_with_the_plain_ones():
    pairs = []
    for _ in range(300):
        a = RNG.choices(WORDS, k=RNG.randint(6, 150)) * RNG.randint(1, 2)
        pairs.append((a, edited(a, RNG.randint(0, 6))))
    left, right = (next(pieces(pa.array([" ".join(p[i]) for p in pairs]))) for i in (0, 1))
    idf = np.ones(FREQUENCIES, np.float32)
    exact = np.array([similarity(*p, SHINGLE) for p in pairs])
    assert np.allclose(similarities(left, right, idf), exact)
    bands = []
    for p in (left, right):
        rows, grams, counts = shingles(p)
        bands.append(sample(rows, grams, counts.astype(float), len(p)))
    agree = (bands[0] == bands[1]).mean(axis=1)
    assert abs(agree.mean() - (exact**3).mean()) < 0.05 and bands[0].shape[1] == BANDS


def test_classes(spark):
    docs, group = [], {}
    for g in range(60):
        base = RNG.choices(WORDS, k=RNG.randint(80, 300))
        for i in range(RNG.choice([1, 1, 2, 5, 60]) if g else 300):
            group[len(docs)] = g
            docs.append((len(docs), " ".join(edited(base, i and RNG.randint(0, len(base) // 60)))))
    odd = [(9_000, None), (9_001, ""), (9_002, "two words"), (9_003, "two  words"), (9_004, "words two"), (5, docs[5][1]), (None, docs[5][1])]
    table = spark.createDataFrame(docs + odd, "doc_id long, text string")
    rows = near_classes(table).collect()
    assert len(rows) == len(docs) + len(odd)
    found = {r.doc_id: r.class_id for r in rows}
    first = {}
    for d, g in group.items():
        first.setdefault(g, d)
    right = sum(found[d] == first[g] for d, g in group.items())
    assert right >= 0.99 * len(group)
    assert all(group[c] == group[d] for d, c in found.items() if d in group)
    assert found[None] == found[5] and found[9_000] == found[9_001] == 9_000
    assert found[9_002] == found[9_003] == 9_002 and found[9_004] == 9_004
    extra = table.selectExpr("*", "'mine' AS class_id", "1 AS key")
    kept = keep_one_of_each(extra)
    assert kept.dtypes == extra.dtypes
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert near_classes(table.limit(0)).count() == 0


def test_copies_among_pages_of_one_template(spark):
    """Pages of a template are about 0.71 alike; planted copies of some of them about 0.87."""
    template = RNG.choices(WORDS, k=200)
    own = [RNG.choices(WORDS, k=36) for _ in range(900)]
    copies = []
    for words in own[:100]:
        copy = list(words)
        for at in (4, 15, 27):
            copy[at] = "changed" + str(RNG.randrange(10**9))
        copies.append(copy)
    pages = [template + words for words in own + copies]
    assert similarity(pages[0], pages[1]) < 0.75 < 0.85 < similarity(pages[0], pages[900]) < 0.9
    table = spark.createDataFrame([(i, " ".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_classes(table).collect()}
    assert sum(found[900 + i] == i for i in range(100)) >= 99
    assert all(found[i] == i for i in range(900))


def test_copies_with_many_scattered_edits(spark):
    """Every sixteenth word of a copy is changed, in groups of two to forty copies."""
    docs, first = [], {}
    for n in [2] * 60 + [12] * 5 + [40] * 2:
        base, start = RNG.choices(WORDS, k=RNG.randint(150, 300)), len(docs)
        for i in range(n):
            words = [f"new{RNG.randrange(10**9)}" if i and at % 16 == i % 16 else w for at, w in enumerate(base)]
            first[len(docs)] = start
            docs.append((len(docs), " ".join(words)))
    found = {r.doc_id: r.class_id for r in near_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert sum(found[d] == first[d] for d in first) >= 0.97 * len(first)
    assert all(first[c] == first[d] for d, c in found.items())


def test_chains_that_leave_the_leaders_of_a_large_group(spark):
    """Each text of a chain has a further tenth of its words replaced; only the first ones resemble the large group."""
    base = RNG.choices(WORDS, k=240)
    texts = [edited(base, 1) for _ in range(200)]
    for _ in range(40):
        words = list(base)
        for at in range(0, 120, 24):
            words[at : at + 24] = [f"new{RNG.randrange(10**9)}" for _ in range(24)]
            texts.append(list(words))
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = near_classes(table).collect()
    assert sum(r.class_id == 0 for r in found) >= 0.98 * len(texts)
