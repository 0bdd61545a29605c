"""Quality rules against plain Python on small documents."""

import re
import textwrap
from collections import Counter

from hoplog.llm.quality import clean_documents, judge_documents, quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Made up for the tests: prose, junk and odd rows.
PROSE = "This line is plain prose, as a person would write it.\nIt goes on for a second line, and then it ends."
TEXTS = [
    PROSE,
    None,
    "",
    "  \n\t\n",
    "too short.",
    "one two three four five six one two three four five six one two three four five six.",
    "a | b | c | d | e | f\ng | h | i | j | k | l | m\n" + PROSE,
    PROSE + "\nAccept all cookies to go on.",
    "WE!! SHOUT!! ALL!! DAY!!\nAND!! ALL!! NIGHT!! LONG!! TOO!! MY!! FRIEND!! HERE!!",
    "x$$$ y%%% z### a b c d e f g h i.",
    PROSE + "\n" + PROSE,
    "é ü ñ   中文 " * 10 + "ends here.",
    "a b c d e " * 3 + "w1 w2 w3 w4 w5 w6 w7 w8 w9 a b c d e.",
    " ".join(f"word{i}" for i in range(30_000)) + ".",
]


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def test_measures_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_report(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(TEXTS)}
    assert not [r for r in quality_report(docs).collect() if r.kept and r.base_failed]


def test_verdict_drops_lines_then_documents(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert got[0].kept and got[0].clean_text == PROSE
    assert got[7].kept and got[7].clean_text == PROSE
    assert not any(got[i].kept for i in (1, 2, 3, 4, 5, 8, 9))
    assert got[1].clean_text == ""


def test_cleaning_keeps_the_columns_of_the_documents(spark):
    rows = [(1, PROSE + "\nlog in", 999, "mine", None), (1, PROSE + "\nlog in", 999, "mine", None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, kept string, n_words int")
    out = clean_documents(docs)
    assert out.dtypes == docs.dtypes
    assert [tuple(r) for r in out.collect()] == [(1, PROSE, len(PROSE), "mine", None)] * 2
    assert clean_documents(docs.limit(0)).count() == 0


def test_real_tables_match_plain_python(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:7] for r in quality_report(docs).collect()}
    assert got == {r.doc_id: measures(r.text) for r in docs.collect()}


def test_clean_prose_of_other_scripts_and_wrapped_prose_is_kept(spark):
    # Made up for the test.
    hindi = "यह एक साधारण वाक्य है जो किसी व्यक्ति ने लिखा है।\nदूसरी पंक्ति भी एक पूरा वाक्य है।"
    urdu = "یہ ایک سادہ جملہ ہے جو کسی شخص نے لکھا ہے۔\nدوسری سطر بھی ایک مکمل جملہ ہے۔"
    thai = "นี่คือประโยคธรรมดาที่คนคนหนึ่งเขียนขึ้นเพื่อการทดสอบ\nบรรทัดที่สองก็เป็นประโยคที่สมบูรณ์เช่นกัน"
    chinese = "这是一个人写的普通句子，用来说明事情，增长了5%。\n第二行也是一个完整的句子，然后就结束了。"
    prose = [" ".join(f"word{i * j}" for j in range(1, 90)) + "." for i in (101, 103)]
    wrapped = "\n\n".join(textwrap.fill(p, width) for p, width in zip(prose, (72, 60), strict=True))
    texts = [hindi, urdu, thai, chinese, wrapped]
    menu = "Home\nProducts and prices\nA long list of all the things we have on sale here\nContact\n"
    docs = spark.createDataFrame(list(enumerate([*texts, menu + PROSE, menu * 3])), "doc_id long, text string")
    got = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert [got[i].clean_text for i in range(5)] == texts
    assert all(got[i].kept for i in range(5))
    assert got[5].clean_text == PROSE and not got[6].kept
