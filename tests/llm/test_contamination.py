"""Decontamination: exact edit distances, recall of edited passages, and clean documents left alone."""

import random

import numpy as np

from hoplog.llm.contamination import LeakIndex, find_leaks, passage_edits, remove_leaking

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(3_000)]


def prose(n):
    return [RNG.choice(WORDS) for _ in range(n)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        at = RNG.randrange(len(words))
        match RNG.randrange(3):
            case 0:
                words[at] = RNG.choice(WORDS)
            case 1:
                del words[at]
            case _:
                words.insert(at, RNG.choice(WORDS))
    return words


def slow_edits(item, text):
    best = len(item)
    for i in range(len(text) + 1):
        row = list(range(len(text) - i + 1))
        for a, x in enumerate(item):
            new = [a + 1]
            for b, y in enumerate(text[i:]):
                new.append(min(row[b] + (x != y), row[b + 1] + 1, new[b] + 1))
            row = new
        best = min(best, *row)
    return best


def test_edit_distance_matches_the_plain_one():
    for _ in range(150):
        item, text = ([RNG.randrange(4) for _ in range(RNG.randrange(a, 9))] for a in (1, 0))
        assert passage_edits(np.array(item), np.array(text, np.int64)) == slow_edits(item, text)


def test_recall_of_edited_passages(spark):
    items = [prose(RNG.randint(8, 70)) for _ in range(60)] + [["only", "two"]]
    docs, planted = [], set()
    for i in range(600):
        item = RNG.randrange(60)
        passage = edited(items[item], RNG.randint(0, int(len(items[item]) * 0.2)))
        docs.append((i, " ".join(prose(RNG.randrange(80)) + passage + prose(RNG.randrange(80))).title() + "."))
        planted.add((i, item))
    docs += [(1_000 + i, " ".join(prose(300))) for i in range(300)] + [(2_000, None), (2_001, ""), (2_001, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(99, None), (98, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()}
    assert len(found & planted) / len(planted) > 0.97
    assert not found - planted
    clean = table.selectExpr("*", "'x' AS item_id", "1 AS first_word")
    kept = remove_leaking(clean, benchmark)
    assert kept.dtypes == clean.dtypes
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _ in docs if d not in {f[0] for f in found})
    assert find_leaks(table.limit(0), benchmark).count() == 0 and find_leaks(table, benchmark.limit(0)).count() == 0


def test_items_in_scripts_without_blanks_are_found_inside_text(spark):
    # Made up for the test: random characters, no real sentences.
    def chinese(n):
        return "".join(chr(RNG.randrange(0x4E00, 0x9000)) for _ in range(n))

    items = [chinese(RNG.randint(8, 40)) for _ in range(50)]
    changed = [x[: len(x) // 2] + chinese(1) + x[len(x) // 2 + 1 :] for x in items]
    docs = [(i, f"{chinese(30)}{x}。{chinese(30)}") for i, x in enumerate(items + changed)] + [(999, chinese(3_000))]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()}
    planted = {(i, i % 50) for i in range(100)}
    assert {(i, i) for i in range(50)} <= found <= planted and len(found) >= 98


def test_typing_errors_in_a_quarter_of_the_words_are_found(spark):
    items = [[w + RNG.choice(WORDS)[:3] for w in prose(20)] for _ in range(100)]

    def typed(words):
        words = list(words)
        for at in RNG.sample(range(20), 5):
            place = RNG.randrange(len(words[at]))
            words[at] = words[at][:place] + "z" + words[at][place + 1 :]
        return words

    docs = [(i, " ".join(prose(40) + typed(x) + prose(40))) for i, x in enumerate(items)]
    # As many words replaced altogether are no typing errors.
    docs += [(100 + i, " ".join(x if at % 4 else "qqqqqqqqqq" for at, x in enumerate(words))) for i, words in enumerate(items)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()}
    assert found <= {(i, i) for i in range(100)} and len(found) >= 90


def test_one_long_item_does_not_widen_the_others():
    import tracemalloc

    texts = [" ".join(prose(20)) for _ in range(2_000)] + [" ".join(prose(5_000))]
    tracemalloc.start()
    LeakIndex(texts)
    assert tracemalloc.get_traced_memory()[1] < 300_000_000
    tracemalloc.stop()
