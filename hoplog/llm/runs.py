"""Detection of periodic runs: stretches of words that repeat with some period at least four times over.

**Tiles.** Periods are handled by octave: P up to 2P-1 for each power of two P.
Each octave cuts every text into tiles of ``STRIDE`` boundaries, P words apart,
that overlap by a few P.  A run of at least four periods holds a boundary whose
next 2P words stand once more one period later, so equal hashes give the period.
If two periods of an octave fit one boundary, both are multiples of a shorter
period, which its own octave finds; so each boundary has at most one.

**Fragments.** In each tile the matching boundaries of one period are joined,
and the Z-values at the outer ones (how far the text goes on equal to itself one
period away, forwards and backwards) give the fragment of the run in this tile.

**Stitching.** Fragments are shuffled by document and period.  Those that share
at least one period belong to the same run.  Of the periods found for the same
stretch the smallest counts.

Only texts with fragments take part in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoplog.llm.columns import stored, text_or_empty
from hoplog.llm.tokens import pieces, window_hashes

#: Least number of periods in a run.
REPEATS = 4
#: Fewest words in a run.
LEAST_WORDS = 6
#: Boundaries in a tile.
STRIDE = 64

FRAGMENT = "struct<period:long,start:long,end:long>"
RUNS = "array<struct<start:long,length:long,period:long>>"
FRAGMENTS = pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _z_values(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, limit: np.ndarray, most: int) -> np.ndarray:
    """For how many words from ``at`` on, in direction ``step``, the text equals itself one period later.

    ``limit`` is the number of words left in that direction, ``most`` the largest value of interest.
    """
    ahead = np.arange(most)
    inside = ahead < limit[:, None]
    places = np.where(inside, at[:, None] + step * ahead, 0)
    equal = inside & (words[places] == words[np.where(inside, places + period[:, None], 0)])
    return np.where(equal.all(axis=1), most, equal.argmin(axis=1))


def octave_fragments(words: np.ndarray, bounds: np.ndarray, octave: int) -> np.ndarray:
    """Fragments of runs whose period is ``octave`` up to twice that: rows of (text, period, start, end).

    ``words`` are the hashes of the words of several texts; text i has those from ``bounds[i]`` to ``bounds[i + 1]``.
    """
    counts = np.diff(bounds)
    width = 2 * octave
    rows = np.flatnonzero(counts >= max(REPEATS * octave, LEAST_WORDS))
    if not len(rows):
        return np.zeros((0, 4), np.int64)
    # every place that can lie one period after a boundary with room for the words to compare
    sizes = counts[rows] - width + 1 - octave
    row = np.repeat(rows, sizes)
    offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + octave
    boundary = (offset // octave - 1) * octave
    hashes = window_hashes(words, width)
    hit = np.flatnonzero(hashes[bounds[row] + offset] == hashes[bounds[row] + boundary])
    row, offset, boundary = row[hit], offset[hit], boundary[hit]
    same = (np.diff(row, prepend=-1) == 0) & (np.diff(boundary, prepend=-1) == 0)
    alone = ~same & ~np.append(same[1:], False)[: len(same)]
    row, boundary, period = row[alone], boundary[alone], (offset - boundary)[alone]
    follows = np.diff(boundary, prepend=-1) == octave
    follows &= (np.diff(row, prepend=-1) == 0) & (np.diff(period, prepend=-1) == 0)
    # where the text is periodic one boundary earlier too, that boundary had several periods, so this one is no shortest
    before = _z_values(words, bounds[row] + boundary - 1, period, -1, boundary, octave)
    shortest = (before < octave)[~follows][np.cumsum(~follows) - 1]
    row, period, boundary, before, follows = (x[shortest] for x in (row, period, boundary, before, follows))
    first = ~follows | (boundary // octave % STRIDE == 0)
    last = np.append(first[1:], True)[: len(first)]
    row, period, start, right = row[first], period[first], (boundary - before)[first], boundary[last]
    begin, size = bounds[row], counts[row]
    covered = right + width
    end = covered + period + _z_values(words, begin + covered, period, 1, size - covered - period, octave)
    return np.column_stack([row, period, start, end])


def text_fragments(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fragments of all octaves, sorted by text."""
    octave, found = 1, [np.zeros((0, 4), np.int64)]
    while REPEATS * octave <= np.diff(bounds).max(initial=0):
        found.append(octave_fragments(words, bounds, octave))
        octave *= 2
    found = np.concatenate(found)
    return found[np.argsort(found[:, 0], kind="stable")]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column("text")):
            words = piece.words()
            found = text_fragments(words.hashes(), words.bounds)
            bounds = np.searchsorted(found[:, 0], np.arange(len(piece) + 1)).astype(np.int32)
            fragments = pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (1, 2, 3)], fields=list(FRAGMENTS.value_type))
            rows = slice(piece.first, piece.first + len(piece))
            texts = batch.column("text").slice(piece.first, len(piece)).cast(pa.large_binary())
            joined = [b" ".join(text.as_py().split()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[rows], batch.column("key")[rows], pa.array(joined, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(words.bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), fragments),
                ],
                names=["doc_id", "key", "words", "n_words", "fragments"],
            )


def stitched(fragments: DataFrame) -> DataFrame:
    """Runs out of fragments (key, period, start, end): key, start, length, period.

    Two stretches of one period that share at least a period's words are one
    stretch, and maximal ones never share that much.
    """
    order = Window.partitionBy("key", "period").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("start") + F.col("period") <= reach, 0).otherwise(1)
    return (
        fragments.withColumn("begins", begins)
        .withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where((F.col("end") - F.col("start") >= F.greatest(F.lit(LEAST_WORDS), REPEATS * F.col("period"))))
        .groupBy("key", "start", "end").agg(F.min("period").alias("period"))
        .select("key", "start", (F.col("end") - F.col("start")).alias("length"), "period")
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, runs in zip(batch.column("words"), batch.column("runs"), strict=True):
            words = text.as_py().split(" ")
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept.append(" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("doc_id", "n_words", "runs")] + [pa.array(kept, pa.string())],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text, and the text with one period left of each: one row per row of ``docs``.

    Returns doc_id, n_words, ``runs`` (start, length, period in words, sorted)
    and ``collapsed``, the kept words joined by one blank.  A run is a stretch
    of at least four periods and six words that can't be extended.  Runs may
    overlap; a word goes if it stands behind the first period of any run.  A
    NULL text is empty; texts without words have no runs.  Rows with the same
    id and text have the same runs.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    searched = texts.mapInArrow(
        _search, f"doc_id {key}, key long, words string, n_words long, fragments array<{FRAGMENT}>"
    )
    plain = F.size("fragments") == 0
    suspects = stored(searched.where(~plain), "periodic-texts")
    runs = stitched(suspects.select("key", F.inline("fragments")))
    lists = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    found = F.coalesce("runs", F.array().cast(RUNS)).alias("runs")
    collapsed = suspects.join(lists, "key", "left").select("doc_id", "words", "n_words", found).mapInArrow(
        _collapse, f"doc_id {key}, n_words long, runs {RUNS}, collapsed string"
    )
    return searched.where(plain).select(
        "doc_id", "n_words", F.array().cast(RUNS).alias("runs"), F.col("words").alias("collapsed")
    ).unionByName(collapsed)


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run (ties: the first, then the shortest period) and digests of runs and kept text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    start, length, period = -longest["col2"], longest["length"], -longest["col3"]
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
