"""The prefix trie of conversations against plain Python.  All conversations are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

from hoplog.llm.prefixes import prefix_trie


def brute(conversations):
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = Counter()
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below[node] = (
            sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node])
        )
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        out[(
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
            len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest(),
        )] += 1
    return out


def test_against_plain_trie(spark):
    rng = random.Random(4)
    texts = ["", "a b", "c", "d e f", "é"]
    known = [[]]
    conversations = {}
    for conv in range(300):
        opening = rng.choice(known)
        turns = opening[: rng.randint(0, len(opening))] if rng.random() < 0.5 else list(opening)
        turns += [(rng.choice(["user", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 0, 1, 3, 6]))]
        known.append(turns)
        conversations[conv * 7 % 300 - 20] = turns
    same = [("user", "a b")] * 13
    conversations |= {1_000 + i: same for i in range(60)}
    rows = [
        (conv, None if turn == 0 else turn, role or None, text or None, 1)
        for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)
    ]
    rows.append((None, 1, "user", "of no conversation", 1))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(4)
    every = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    assert Counter(tuple(r) for r in prefix_trie(table, every).collect()) == brute(conversations)
    assert Counter(tuple(r) for r in prefix_trie(table).collect()) == brute({c: t for c, t in conversations.items() if t})


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(table).count() == 0
