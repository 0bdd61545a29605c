"""Periodic runs against a search over all periods and places."""

import random

import pytest

from hoplog.llm import runs
from hoplog.llm.runs import collapse_runs, run_report


def brute(words):
    """(start, length, period) of every run."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("stride", [1, 2, 64])
def test_against_all_periods(spark, monkeypatch, stride):
    monkeypatch.setattr(runs, "STRIDE", stride)
    rng = random.Random(stride)
    texts = [None, "", " \n\t", "one", "a " * 5, "a " * 6, "a b " * 4, "é 中 " * 500 + "a"]
    for _ in range(250):
        words = []
        for _ in range(rng.randint(1, 6)):
            unit = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.choice([1, 2, 3, 5, 8, 13, 40]))
            words += (unit * 10)[: int(len(unit) * rng.uniform(0.5, 9))]
        texts.append(rng.choice([" ", "\n", "  \t"]).join(words))
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[-1], 0), (9, texts[9], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, period int").repartition(3)
    got = collapse_runs(docs).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for row in got:
        words = (texts[-1 if row.doc_id is None else row.doc_id] or "").split()
        want = brute(words)
        assert row.n_words == len(words) and [tuple(r) for r in row.runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_longest_run(spark):
    docs = spark.createDataFrame([(1, "x a a a a a a y b c b c b c b c z"), (2, "plain")], "doc_id long, text string")
    got = {r.doc_id: r for r in run_report(docs).collect()}
    assert tuple(got[1])[1:6] == (2, 8, 8, 2, 4000)
    assert tuple(got[2])[1:6] == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0
