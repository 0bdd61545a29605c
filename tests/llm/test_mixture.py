"""Source mixtures against a round-by-round water-filling in plain Python."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hoplog.llm.mixture import mix_documents, mixture_report


def targets(sizes, weights=(5, 2, 1), cap=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, budget = set(), sum(sizes.values())
    while True:
        left = budget - sum(cap * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        share = {s: cap * sizes[s] if s in full else left * weight[s] / total for s in names}
        over = {s for s in names if s not in full and share[s] >= cap * sizes[s]}
        if not over or over | full == set(names):
            return share
        full |= over


def check(docs, tolerance):
    got = mixture_report(docs, 1).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    for r in got:
        s = source[r.doc_id]
        size[s] += r["size"]
        taken[s] += r.taken
        target[s] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert all(r.source_size == size[source[r.doc_id]] for r in got)
    assert target == pytest.approx(targets(size))
    for s in target:
        assert abs(taken[s] - target[s]) <= tolerance * max(target[s], 1), s
    assert sorted(map(tuple, mixture_report(docs, 1).collect())) == sorted(map(tuple, got))


def test_tables_meet_their_targets(spark, sf_dir):
    check(spark.read.parquet(f"{sf_dir}/documents.parquet"), 0.05)


def test_odd_sources(spark):
    rows = [(i, "w " * (i % 50 + 1), ("a", "é", None, "B", "")[i % 5]) for i in range(2_000)]
    rows += [(5_000 + i, None, "a") for i in range(3)] + [(6_000, "", "empty"), (7_000, "one\ttwo\n three", "tiny")]
    check(spark.createDataFrame(rows, "doc_id long, text string, source string"), 0.05)


def test_mixture_repeats_whole_documents(spark):
    rows = [(i, "w " * 10, "ab"[i % 10 == 0], "mine") for i in range(400)] + [(1, "w " * 10, "a", "mine")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = mix_documents(docs, 1, (1.0, 4.0))
    assert mixed.dtypes == docs.dtypes
    count = {r.source: r["n"] for r in mixed.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert count["b"] == 120 and abs(count["a"] - 282) <= 3
    assert mix_documents(docs.limit(0), 1).count() == 0
