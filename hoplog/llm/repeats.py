"""Removal of passages that occur earlier in the corpus, for words and for bytes.

A passage of ``size`` units (words or bytes) repeats if the same units stand at
an earlier place: in a document with a smaller id, or earlier in the same one.
Every unit of a repeating passage is removed, first occurrences stay.

**Sample.** A difference cover is a set of residues modulo a period such that
any distance between two places is the difference of two residues.  Two equal
passages therefore have a sampled place at the same offset within the first
``period`` units, wherever they stand.  Only the prefixes of sampled suffixes
are named (hashed), ``size - period + 1`` units long, and sorted by name; equal
neighbours share a prefix.

**Merge.** All passages that reach a shared prefix are named over their full
length and sorted the same way, with their places.  Within a run of equal names
all but the earliest place repeat.  No pairs are formed.

**Exchange.** Names travel in packed arrays, one for each bucket and some MB of
text.  Repeats within those MB are settled before, and one place of each name
is sent, so a passage with a third of all places stays a small part of its
bucket.  Buckets come from a second hash and their number grows with the
corpus: each holds a few million names, too few for two passages to share a
64-bit name by chance.  Several passes over slices of the names bound the disk
space of one exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.llm.columns import stored, text_or_empty
from hoplog.llm.tokens import Piece, pieces, window_hashes

#: Names in a bucket, about.
BUCKET_NAMES = 2_000_000
#: Names that a task packs at a time.
PACKED_NAMES = 1_500_000


def _word_units(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    words = piece.words()
    return words.hashes(), words.bounds


def _byte_units(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    return piece.byte_values(), piece.bounds


@dataclass(frozen=True)
class Units:
    """What a passage is made of, its length, and the difference cover that samples it."""

    read: Callable[[Piece], tuple[np.ndarray, np.ndarray]]
    size: int
    period: int
    cover: tuple[int, ...]
    per_byte: float
    #: Passes over the sampled prefixes, and over the full passages.
    passes: tuple[int, int]

    @property
    def prefix(self) -> int:
        return self.size - self.period + 1


#: Twenty words; four of thirteen places are sampled.
WORDS = Units(_word_units, 20, 13, (0, 1, 3, 9), 0.2, (1, 1))
#: A hundred bytes; eight of 57 places are sampled.
BYTES = Units(_byte_units, 100, 57, (0, 1, 3, 13, 32, 36, 43, 52), 1.0, (2, 4))


def compare_neighbours(names: np.ndarray, places: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sort by name and place; tell which entries repeat, and which are the earliest of their name.

    With ``later`` only places after the earliest one repeat, else all places of a name that has several.
    """
    order = np.lexsort((places, names))
    named, placed = names[order], places[order]
    new = np.ones(len(order), bool)
    new[1:] = named[1:] != named[:-1]
    first = placed[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    repeats, earliest = np.empty(len(order), bool), np.empty(len(order), bool)
    repeats[order] = placed > first if later else ~new | ~np.append(new[1:], True)
    earliest[order] = placed == first
    return repeats, earliest


def _places(doc_ids: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Numbers that sort like (document id, offset)."""
    rank = np.unique(doc_ids, return_inverse=True)[1].astype(np.uint64)
    return (rank[rows] << np.uint64(32)) | offsets.astype(np.uint64)


def _row_lists(rows: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """One row per document: its key, and its offsets as a first value and steps, which compress well."""
    order = np.lexsort((offsets, rows))
    rows, offsets = rows[order], offsets[order].astype(np.int64)
    new = np.ones(len(rows), bool)
    new[1:] = rows[1:] != rows[:-1]
    steps = np.diff(offsets, prepend=0)
    steps[new] = offsets[new]
    bounds = np.append(np.flatnonzero(new), len(rows)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[rows[new]], pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pa.array(steps, pa.int32()))],
        names=["key", "steps"],
    )


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and offsets out of collected lists of steps; rows without lists have none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lists = column.flatten()
    rows = np.repeat(np.arange(len(column)), np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)).astype(int))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    steps = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sums = np.cumsum(steps)
    begins = np.cumsum(sizes) - sizes
    before = np.append(0, sums)[begins] if len(sums) else np.zeros(len(begins), np.int64)
    return np.repeat(rows, sizes), sums - np.repeat(before, sizes)


def _sampled(units: Units, bounds: np.ndarray) -> np.ndarray:
    """Places of the difference cover whose prefix fits into their text; texts shorter than a passage have none."""
    counts = np.diff(bounds)
    offsets = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    cover = np.zeros(units.period, bool)
    cover[list(units.cover)] = True
    last = np.where(counts >= units.size, counts - units.prefix, -1)
    return np.flatnonzero(np.resize(cover, int(counts.max(initial=0)) + 1)[offsets] & (offsets <= np.repeat(last, counts)))


def _spread(total: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``total`` places lie in any of the ranges."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(ends, minlength=total + 1)
    return np.cumsum(change[:total]) > 0


def _reaching(units: Units, bounds: np.ndarray, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places from which a passage that fits into its text reaches a shared prefix."""
    last = np.diff(bounds)[rows] - units.size
    starts = np.maximum(offsets - units.period + 1, 0)
    ends = np.minimum(offsets, last) + 1
    ok = ends > starts
    return np.flatnonzero(_spread(int(bounds[-1]), (bounds[rows] + starts)[ok], (bounds[rows] + ends)[ok]))


PACKED = "bucket int, settled boolean, names binary, offsets binary, rows binary, doc_ids binary, keys binary"


def _exchange(docs: DataFrame, units: Units, buckets: int, part: int, later: bool) -> DataFrame:
    """Sort one slice of the names over the cluster: key, steps of the places that repeat.

    ``docs`` has doc_id, key, text, and with ``later`` also ``shared``, the shared prefixes of each text.
    """
    size, slices = (units.size, units.passes[1]) if later else (units.prefix, units.passes[0])

    def rows_of(held: list) -> tuple[np.ndarray, ...]:
        shift = np.cumsum([0, *(len(h[3]) for h in held[:-1])])
        rows = np.concatenate([h[2] + s for h, s in zip(held, shift, strict=True)])
        return (*(np.concatenate([h[i] for h in held]) for i in (0, 1)), rows, *(np.concatenate([h[i] for h in held]) for i in (3, 4)))

    def packed(held: list, number: int) -> Iterator[pa.RecordBatch]:
        names, offsets, rows, doc_ids, keys = rows_of([h[:5] for h in held])
        to = np.concatenate([h[5] for h in held])
        repeats, earliest = compare_neighbours(names, _places(doc_ids, rows, offsets), later)
        out = []
        for mask, settled in ((repeats, True), (earliest, False)):
            chosen = np.flatnonzero(mask)
            if settled:
                runs = [(number % buckets, chosen)] if len(chosen) else []
            else:
                chosen = chosen[np.argsort(to[chosen], kind="stable")]
                cuts = np.flatnonzero(np.diff(to[chosen])) + 1
                runs = [(int(to[c[0]]), c) for c in np.split(chosen, cuts) if len(c)]
            for bucket, c in runs:
                used, local = np.unique(rows[c], return_inverse=True)
                out.append((
                    bucket, settled, b"" if settled else names[c].tobytes(), offsets[c].astype("<u4").tobytes(),
                    local.astype("<u4").tobytes(), doc_ids[used].tobytes(), keys[used].tobytes(),
                ))
        kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 5)
        for at in range(0, len(out), 64):
            columns = zip(*out[at : at + 64], strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[x.split()[0] for x in PACKED.split(", ")]
            )

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, number = [], 0, 0
        for batch in batches:
            doc_ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "key"))
            for piece in pieces(batch.column("text")):
                values, bounds = units.read(piece)
                if later:
                    rows, offsets = _listed(batch.column("shared").slice(piece.first, len(piece)))
                    at = _reaching(units, bounds, rows, offsets)
                else:
                    at = _sampled(units, bounds)
                if not len(at):
                    continue
                names = window_hashes(values, size)[at]
                if slices > 1:
                    mine = names % np.uint64(slices) == part
                    at, names = at[mine], names[mine]
                to = (window_hashes(values, size, 1)[at] % np.uint64(buckets)).astype(np.int32)
                rows = np.searchsorted(bounds, at, side="right") - 1
                here = slice(piece.first, piece.first + len(piece))
                held.append((names, at - bounds[rows], rows, doc_ids[here], keys[here], to))
                count += len(at)
                if count >= PACKED_NAMES:
                    number += 1
                    yield from packed(held, number)
                    held, count = [], 0
        if count:
            yield from packed(held, number + 1)

    def settle(table: pa.Table) -> pa.Table:
        """Compare the names of one bucket; repeats that a task has settled pass through."""
        held, known = [], []
        for row in table.to_pylist():
            arrays = (
                np.frombuffer(row["names"], np.uint64), np.frombuffer(row["offsets"], "<u4"),
                np.frombuffer(row["rows"], "<u4").astype(np.int64),
                np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["keys"], np.int64),
            )
            (known if row["settled"] else held).append(arrays)
        out = []
        if held:
            names, offsets, rows, doc_ids, keys = rows_of(held)
            repeats = compare_neighbours(names, _places(doc_ids, rows, offsets), later)[0]
            out.append(_row_lists(rows[repeats], offsets[repeats], keys))
        out += [_row_lists(rows, offsets, keys) for _, offsets, rows, _, keys in known]
        return pa.Table.from_batches(out)

    return docs.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(settle, "key long, steps array<int>")


def _collected(tables: list[DataFrame], name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, tables).groupBy("key").agg(F.collect_list("steps").alias(name))


def remove_repeats(docs: DataFrame, units: Units) -> DataFrame:
    """What is left of every text: doc_id, n_units, n_removed, n_spans, kept (binary); one row per row of ``docs``.

    ``n_spans`` counts the maximal removed runs.  Kept words are joined by one
    blank; kept bytes are joined as they are and may split a character.  A NULL
    text is empty.  ``doc_id`` is an integer; rows without one count as the last
    document.  Rows that share an id count as one document: a passage at the
    same offset in two of them is not earlier in either, so repeated rows do not
    remove each other.
    """
    last = F.lit(2**63 - 1)
    texts = docs.select(F.col("doc_id"), text_or_empty().alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text")
    )
    sortable = texts.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), last))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    names = size * units.per_byte

    def buckets(share: float, slices: int) -> int:
        return max(16, int(names * share / slices / BUCKET_NAMES))

    first, second = units.passes
    sampled = buckets(len(units.cover) / units.period, first)
    shared = _collected(
        [stored(_exchange(sortable, units, sampled, p, False), "shared-prefixes") for p in range(first)], "shared"
    )
    full = buckets(0.3, second)
    reached = sortable.join(shared.hint("shuffle_hash"), "key")
    repeats = _collected(
        [stored(_exchange(reached, units, full, p, True), "repeats") for p in range(second)], "repeats"
    )
    key = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(repeats.hint("shuffle_hash"), "key", "left").select("doc_id", "text", "repeats").mapInArrow(
        lambda batches: _remove(batches, units),
        f"doc_id {key}, n_units long, n_removed long, n_spans long, kept binary",
    )


def _remove(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column("text")):
            words = piece.words() if units.read is _word_units else None
            bounds = words.bounds if words else piece.bounds
            rows, offsets = _listed(batch.column("repeats").slice(piece.first, len(piece)))
            at = bounds[rows] + offsets
            gone = _spread(int(bounds[-1]), at, at + units.size)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[bounds[:-1][bounds[:-1] < len(gone)]] = gone[bounds[:-1][bounds[:-1] < len(gone)]]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (gone, begins))
            counts = np.diff(bounds)
            if words:
                data, ends = _joined(piece, words.starts[~gone], words.ends[~gone], np.cumsum(counts - removed))
            else:
                data, ends = piece.data[~gone], np.cumsum(counts - removed)
            kept = pa.Array.from_buffers(
                pa.binary(), len(piece), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(piece.first, len(piece)),
                    *(pa.array(x, pa.int64()) for x in (counts, removed, spans)), kept,
                ],
                names=["doc_id", "n_units", "n_removed", "n_spans", "kept"],
            )


def _joined(piece: Piece, starts: np.ndarray, ends: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words joined by one blank, and where each row ends; row i has the words up to ``upto[i]``."""
    sizes = ends - starts + 1
    ahead = np.append(0, np.cumsum(sizes))
    source = np.arange(ahead[-1]) + np.repeat(starts - ahead[:-1], sizes)
    data = np.append(piece.data, np.uint8(0))[source]
    data[ahead[1:] - 1] = 0x20
    filled = np.unique(upto[upto > 0])
    keep = np.ones(len(data), bool)
    keep[ahead[filled] - 1] = False
    return data[keep], np.append(0, np.cumsum(keep))[ahead[upto]]
