"""Language identification with interpolated Kneser-Ney character models in sorted hash arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoplog.llm.columns import seeded, text_or_empty
from hoplog.llm.tokens import mix

#: A character is predicted from the three before it.
ORDER = 4
DISCOUNT = 0.75
#: The models are fitted on at most this many labelled documents of each language, and this many characters of each.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 6_000
#: One sampled document in so many is kept out of the counts; the rejection limit is calibrated on these.
CALIBRATE_EVERY = 5
#: A text is rejected when its entropy lies so many standard deviations above what its language usually has.
REJECT_DEVIATIONS = 5.0
#: The score of a text saturates at this many characters, for neighbouring characters are no independent evidence.
EVIDENCE_CHARS = 40
#: Numbers of one scored piece: characters times languages.
PIECE_CELLS = 8_000_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of all texts in a row, other runs as one blank, and where each text ends."""
    lowered = [" " + t.lower() + " " for t in texts]
    chars = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) for t in lowered])
    letter = _letters()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    if len(ends) > 1:
        keep[ends[:-1]] = True
    return np.where(letter, chars, 32)[keep].astype(np.uint64), np.cumsum(keep)[ends - 1]


def gram_hashes(chars: np.ndarray) -> list[np.ndarray]:
    """``[k][i]``: hash of the k characters from i on; windows past the end are padded."""
    single = mix(chars + np.uint64(1))
    out = [np.zeros(len(chars) + 1, np.uint64), np.append(single, np.uint64(0))]
    for k in range(2, ORDER + 1):
        last = np.zeros(len(chars) + 1, np.uint64)
        last[: max(0, len(chars) - k + 1)] = single[k - 1 :]
        out.append(mix(out[-1] * np.uint64(0x9E3779B97F4A7C15) + last))
    return out


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Counts of one language: per order the discounted shares of grams and what their contexts leave to lower orders."""

    def __init__(self, texts: list[str]):
        hashes = gram_hashes(characters(texts)[0])
        self.hashes = hashes
        self.places: dict[int, np.ndarray] = {}
        self.shares: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.left: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        places = np.arange(max(1, len(hashes[0]) - ORDER))
        for k in range(ORDER, 0, -1):
            # Below the top order a gram counts once for each different character that precedes it.
            keys, first, counts = np.unique(hashes[k][places], return_index=True, return_counts=True)
            self.places[k] = places[first]
            contexts, of, types = np.unique(hashes[k - 1][places[first]], return_inverse=True, return_counts=True)
            totals = np.bincount(of, counts)
            self.shares[k] = keys, (counts - DISCOUNT) / totals[of]
            self.left[k] = contexts, DISCOUNT * types / totals
            places = places[first] + 1

    def remainder(self, k: int, contexts: np.ndarray) -> np.ndarray:
        at, there = _lookup(self.left[k][0], contexts)
        return np.where(there, self.left[k][1][at], 1.0)

    def probability(self, k: int, hashes: list[np.ndarray], places: np.ndarray, floor: float) -> np.ndarray:
        """Of the last of the k characters at each place, given the ones before it."""
        if k == 0:
            return np.full(len(places), floor)
        at, there = _lookup(self.shares[k][0], hashes[k][places])
        own = np.where(there, self.shares[k][1][at], 0.0)
        return own + self.remainder(k, hashes[k - 1][places]) * self.probability(k - 1, hashes, places + 1, floor)


@dataclass
class Models:
    """All languages side by side: one sorted array of grams per order, with a log probability per language."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    backoff: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    limits: np.ndarray

    def entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the number of characters scored."""
        chars, ends = characters(texts)
        hashes = gram_hashes(chars)
        n = len(chars) - ORDER + 1
        starts = np.concatenate([[0], ends[:-1]])
        scores = np.zeros((len(chars) + 1, len(self.languages)), np.float32)
        places, shift = np.arange(max(n, 0)), 0
        for k in range(ORDER, 0, -1):
            keys, logs = self.grams[k]
            at, there = _lookup(keys, hashes[k][places + shift])
            scores[places[there]] += logs[at[there]]
            places = places[~there]
            contexts, logs = self.backoff[k]
            at, there = _lookup(contexts, hashes[k - 1][places + shift])
            scores[places[there]] += logs[at[there]]
            shift += 1
        scores[places] += np.float32(np.log(self.floor))
        # Windows that reach into the next text don't count.
        counts = np.maximum(ends - starts - ORDER + 1, 0)
        for k in range(1, ORDER):
            scores[np.maximum(ends - k, starts)] = 0
        sums = np.add.reduceat(scores, starts, axis=0, dtype=np.float64)
        return -sums / np.maximum(counts, 1)[:, None], counts


def fit_models(samples: dict[str, list[str]]) -> Models:
    languages = sorted(samples)
    kept = {x: [t for i, t in enumerate(samples[x]) if i % CALIBRATE_EVERY or len(samples[x]) == 1] for x in languages}
    models = [KneserNey(kept[x]) for x in languages]
    floor = 1.0 / (1 + len(np.unique(np.concatenate([m.shares[1][0] for m in models]))))
    grams, backoff = [(np.zeros(0), np.zeros(0))], [(np.zeros(0), np.zeros(0))]
    for k in range(1, ORDER + 1):
        keys = np.concatenate([m.hashes[k][m.places[k]] for m in models])
        logs = np.concatenate([
            np.stack([np.log(m.probability(k, of.hashes, of.places[k], floor)) for m in models], axis=1) for of in models
        ])
        keys, first = np.unique(keys, return_index=True)
        grams.append((keys, logs[first].astype(np.float32)))
        contexts = np.unique(np.concatenate([m.left[k][0] for m in models]))
        left = np.stack([np.log(m.remainder(k, contexts)) for m in models], axis=1)
        backoff.append((contexts, left.astype(np.float32)))
    out = Models(languages, grams, backoff, floor, np.full(len(languages), np.inf))
    for i, x in enumerate(languages):
        entropy, counts = out.entropy(samples[x][::CALIBRATE_EVERY])
        usual = entropy[counts >= 50, i]
        if len(usual) >= 10:
            out.limits[i] = usual.mean() + REJECT_DEVIATIONS * usual.std()
    return out


def cut_long(docs: DataFrame) -> DataFrame:
    """Keep texts of up to ``SAMPLE_CHARS`` characters as they are; of longer ones so many characters from a seeded place.

    Runs without letters are cut to a blank first, so every stretch has letters.
    """
    # the letters take longest and are used twice, so they are a column of their own
    letters = F.when(F.length("text") > SAMPLE_CHARS, F.regexp_replace("text", r"[^\p{L}]+", " "))
    places = F.greatest(F.length("__letters") - SAMPLE_CHARS, F.lit(0)) + 1
    drawn = F.substring("__letters", (seeded(11, F.col("text")) % places).cast("int") + 1, F.lit(SAMPLE_CHARS))
    return docs.withColumn("__letters", letters).withColumn("text", F.coalesce(drawn, "text")).drop("__letters")


def draw_samples(labelled: DataFrame) -> DataFrame:
    """Up to ``SAMPLE_DOCS`` different texts of each language: lang, place, text.

    The sample takes the documents with the smallest hashes of their texts, so
    it does not depend on order or partitions.  Long documents take part with a
    stretch of their text.  The rows are read twice: the sample is chosen among
    hashes, and only its own texts are shuffled.
    """
    usable = labelled.select("text", F.col("lang").cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).withColumn("__whole", seeded(3, F.col("text")))
    # long texts may have one stretch in common; any of them will do
    draws = cut_long(usable).groupBy("lang", seeded(7, F.col("text")).alias("__draw")).agg(F.min("__whole").alias("__whole"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("__draw"))
    chosen = draws.withColumn("place", place).where(F.col("place") <= SAMPLE_DOCS).drop("__draw")
    # as many rows as texts in the sample, which the driver holds anyway
    texts = cut_long(usable.join(F.broadcast(chosen), ["lang", "__whole"]))
    return texts.select("lang", "place", "text").distinct()


def learn_languages(labelled: DataFrame) -> Models:
    """Fit one model per value of ``lang`` on a bounded sample of the rows of ``labelled`` (text, lang).

    Only the sample reaches the driver: at most ``SAMPLE_DOCS`` texts of
    ``SAMPLE_CHARS`` characters a language.  Without any labelled text no
    language is known.
    """
    samples: dict[str, list[str]] = {}
    for row in draw_samples(labelled).orderBy("lang", "place").select("lang", "text").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return fit_models(samples) if samples else Models([], [], [], 1.0, np.zeros(0))


def predict_language(docs: DataFrame, models: Models) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, rejected, entropy; one row per row of ``docs``.

    The language with the lowest cross-entropy per character wins; ties go to
    the first by name.  ``score`` is its share of the likelihood, ``rejected``
    marks texts that fit it far worse than its own texts do.  A text that is
    NULL or has no letter is ``und`` with score 0, and so is every text when
    ``models`` knows no language.
    """
    if not models.languages:
        return docs.select(
            "doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"),
            F.lit(0.0).alias("entropy"),
        )
    key = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "lang_pred", "score", "rejected", "entropy"]

    def label(texts: list[str]) -> tuple[list, ...]:
        entropy, counts = models.entropy(texts)
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        lead = (entropy - entropy[rows, best][:, None]) * np.clip(counts, 1, EVIDENCE_CHARS)[:, None]
        score = 1 / np.exp(-np.minimum(lead, 500)).sum(axis=1)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts])
        return (
            np.where(lettered, np.array(models.languages, object)[best], UNKNOWN).tolist(),
            np.where(lettered, score, 0.0).tolist(),
            (~lettered | (entropy[rows, best] > models.limits[best])).tolist(),
            np.where(lettered, entropy[rows, best], 0.0).tolist(),
        )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limit = PIECE_CELLS // len(models.languages)
        for batch in batches:
            texts = [b.decode("utf-8", "replace") for b in batch.column("text").cast(pa.large_binary()).to_pylist()]
            begin = size = 0
            for end, text in enumerate([*texts, None]):
                if text is None or size + len(text) > limit:
                    if end > begin:
                        found = label(texts[begin:end])
                        keys = batch.column("doc_id").slice(begin, end - begin)
                        kinds = (pa.string(), pa.float64(), pa.bool_(), pa.float64())
                        columns = [pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays([keys, *columns], names=names)
                    begin, size = end, 0
                size += len(text or "")

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        predict, f"doc_id {key}, lang_pred string, score double, rejected boolean, entropy double"
    )


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from the documents outside the held-out fold, then predict all: doc_id, held_out, lang_pred, score."""
    models = learn_languages(docs.where(~held_out(F.col("doc_id"))).select("text", "lang"))
    return predict_language(docs, models).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected", "entropy"
    )
