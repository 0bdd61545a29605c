"""Line-first quality rules: clean the lines of a document, then judge what is left of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplog.llm.columns import computed_once, text_or_empty, words_of

#: Repetition is measured on windows of this many words.
REPEAT_WINDOW = 5
#: A document needs this many words.
MIN_WORDS = 10
#: At most this percentage of a document's words may lie in windows that the document repeats.
MAX_REPEATED_PERCENT = 20
#: A document that loses more than this share of its non-blank characters is rejected.
MAX_LOST = 0.3
#: A line with more symbols than this per word is markup or debris.
MAX_SYMBOLS_PER_WORD = 0.3

SYMBOL = r"[#*$%&|<>]"
#: After the mark that ends a sentence, quotes and brackets may close.
CLOSED = r"""["'«»“”‘’‹›)\]）」』】》〉]*\s*$"""
SENTENCE_END = "[.!?:;]" + CLOSED
#: The marks of the Greek, Armenian, Hebrew, Arabic, Urdu, Indic, Tibetan, Burmese, Khmer, Ethiopic, Mongolian, Chinese
#: and Japanese scripts.  The range in front spares most characters the comparison with each mark.
OTHER_SENTENCE_END = r"(?=[·\u0589-\uFFFF])[…·։׃؛؟۔।॥෴།༎၊။។៕።፧፨᠃᠉。．｡！？：；]" + CLOSED
#: Thai and Lao end sentences with a blank or nothing.
WITHOUT_MARKS = r"\u0E00-\u0EFF"
#: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese set no blanks between words; so many characters count as one.
WITHOUT_BLANKS = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
CHARS_PER_WORD = 3
#: Prose wrapped at a fixed width has lines of so many characters.
WRAPPED = 30, 120
#: Phrases of page furniture.  A short line with one of them is not prose.
BOILERPLATE = (
    r"(?i)\b(accept (all )?cookies|cookie (policy|settings)|privacy policy|terms of (use|service)"
    r"|all rights reserved|enable javascript|javascript is (disabled|required)|skip to (main )?content"
    r"|subscribe to our newsletter|click here to|sign in|log in|back to top|share on (facebook|twitter))\b"
)
BOILERPLATE_WORDS = 20


def unspaced_words(text: Column) -> Column:
    """About how many words of ``text`` have no blanks around them, for scripts that set none."""
    return F.floor(F.length(F.regexp_replace(text, f"[^{WITHOUT_BLANKS}]+", "")) / CHARS_PER_WORD).cast("int")


def ends_sentence(line: Column) -> Column:
    """Whether a line ends like a sentence, or is mostly in a script that does not mark the end."""
    unmarked = F.length(F.regexp_replace(line, f"[^{WITHOUT_MARKS}]+", "")) * 2 >= F.length(line)
    # Characters of these scripts take three bytes, so most lines need no closer look.
    return (
        line.rlike(SENTENCE_END)
        | ((F.octet_length(line) > F.length(line)) & line.rlike(OTHER_SENTENCE_END))
        | ((F.octet_length(line) >= F.length(line) * 2) & unmarked)
    )


def paragraphs(lines: Column) -> Column:
    """Join the lines of wrapped prose, with their line breaks; all other lines stay alone.

    A line was wrapped if the first word of the next one had no room left on it.
    So the next line is shorter than the line and that word together.
    """

    def with_break(line: Column, i: Column) -> Column:
        following = F.get(lines, i + 1)
        room = F.length(line) + 1 + F.length(F.regexp_extract(following, r"^\S+", 0))
        wrapped = (
            F.length(line).between(*WRAPPED) & following.rlike(r"^\S") & (F.length(following) < room) & ~ends_sentence(line)
        )
        last = i == F.size(lines) - 1
        return F.concat(line, F.when(last, "").when(wrapped, "\n").otherwise("\n\n"))

    # Wrapped lines are never empty, so a single line break stands only between them.
    return F.split(F.array_join(F.transform(lines, with_break), ""), "\n\n", -1)


def line_passes(line: Column) -> Column:
    """Whether a line, or a paragraph of wrapped lines, reads as prose.

    It must end like a sentence (menus, table rows and breadcrumbs do not), hold
    few symbols per word, not be shouted throughout, and not be a short line of
    page furniture.  A line without words passes; it costs nothing to keep.
    """
    words = F.size(F.split(F.trim(line), r"\s+"))
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOL, ""))
    shouted = (F.upper(line) == line) & (F.lower(line) != line) & (words >= 3)
    # Unspaced words are counted only where they can change the verdict.
    short = (words <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE)
    furniture = short & (words + unspaced_words(line) <= BOILERPLATE_WORDS)
    few_symbols = (symbols <= words * MAX_SYMBOLS_PER_WORD) | (
        symbols <= (words + unspaced_words(line)) * MAX_SYMBOLS_PER_WORD
    )
    prose = ends_sentence(line) & few_symbols & ~shouted & ~furniture
    return ~line.rlike(r"[^\x20\x09-\x0D]") | prose


def repeated_words(windows: Column, n_words: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in the array ``windows``."""
    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(sorted_pairs: Column) -> Column:
        again = F.filter(
            sorted_pairs,
            lambda p, i: (p["h"] == F.get(sorted_pairs, i + 1)["h"])
            | ((i > 0) & (p["h"] == F.get(sorted_pairs, i - 1)["h"])),
        )
        return F.sort_array(F.transform(again, lambda p: p["i"]))

    def total(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda s, i: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, s: a + s)

    # A one-element transform binds an array to a name, so that lambdas do not compute it again.
    bound = F.transform(F.array(pairs), covered)
    sums = F.transform(bound, total)
    none = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(none, F.lit(0).cast("long")).otherwise(F.get(sums, F.lit(0)))


def judge_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the line-cleaned text, the measures behind the verdict and ``kept``.

    Added columns (same-named ones are replaced): ``clean_text``; ``n_words``;
    ``word_chars``, characters outside blanks; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in
    five-word windows that the text holds twice or more; ``base_failed``, too few
    words or too repetitive; ``kept``, false if the text is too short or too
    repetitive, or if cleaning took more than ``MAX_LOST`` of the characters.
    For ``kept``, text in scripts without blanks is long enough by its characters.

    A NULL or empty text has no words and is rejected; its clean text is empty.
    Every row is judged alone, so repeated rows get equal verdicts.  All other
    columns pass through.
    """
    frame = computed_once(docs, __text=text_or_empty(text))
    frame = computed_once(frame, __words=words_of(F.col("__text")), __lines=F.split("__text", "\n", -1))
    n = F.size("__words").cast("long")
    windows = F.transform(
        F.slice("__words", F.lit(1), F.greatest(F.size("__words") - (REPEAT_WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(F.col("__words"), i + k) for k in range(1, REPEAT_WINDOW)]),
    )
    with_words = F.filter("__lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    frame = computed_once(
        frame,
        __windows=windows,
        __full=with_words,
        __paragraphs=paragraphs(F.col("__lines")),
        n_words=n,
        word_chars=F.length(F.array_join("__words", "")).cast("long"),
        n_symbols=(F.length("__text") - F.length(F.regexp_replace("__text", SYMBOL, ""))).cast("long"),
    )
    frame = computed_once(frame, clean_text=F.array_join(F.filter("__paragraphs", line_passes), "\n"))
    frame = computed_once(
        frame,
        n_dup_lines=(F.size("__full") - F.size(F.array_distinct("__full"))).cast("long"),
        n_repeat_words=repeated_words(F.col("__windows"), F.col("n_words")),
        __left=F.length(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", "")),
    )
    few = F.col("n_words") < MIN_WORDS
    repetitive = F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    short = few & (F.col("n_words") + unspaced_words(F.col("__text")) < MIN_WORDS)
    enough = F.col("__left") >= F.col("word_chars") * (1 - MAX_LOST)
    return frame.withColumns({"base_failed": few | repetitive, "kept": ~short & ~repetitive & enough}).drop(
        "__text", "__words", "__lines", "__windows", "__full", "__paragraphs", "__left"
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their cleaned text, in the columns of ``docs``.

    ``n_chars``, where present, follows the cleaned text.
    """
    packed = docs.select(F.struct("*").alias("__row"), "text")
    judged = judge_documents(packed).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text")}
    return judged.select(
        *[
            (new[f.name].cast(f.dataType) if f.name in new else F.col("__row").getField(f.name)).alias(f.name)
            for f in docs.schema
        ]
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measures and verdict, without the texts.

    Words are what blanks separate here, so a text that fails by them is not kept in any script.
    """
    return judge_documents(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.col("kept") & ~F.col("base_failed")).alias("kept"),
    )
