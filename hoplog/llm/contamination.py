"""Benchmark decontamination: random-walk embeddings, bit-sampling hash tables and exact edit distances."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.llm.columns import text_or_empty
from hoplog.llm.tokens import LOWER, NOT_ALPHANUMERIC, Piece, Words, mix, pieces, window_hashes

#: A passage leaks an item when at most this share of the item's words is inserted, deleted or replaced ...
MAX_EDITS = 0.2
#: ... or somewhat more words, if they differ by typing errors: at most this share of the item's characters.
MAX_TOUCHED, MAX_TYPOS = 0.25, 0.1
#: Independent random walks, and hash tables over the positions of each.
WALKS, TABLES = 12, 6
#: Positions of a walk that one table looks at.
SAMPLED = 2
#: Characters of benchmark items that are held in memory at once; a larger benchmark takes several passes.
BLOCK_CHARS = 20_000_000
#: Numbers held at once while windows are walked through.
WALKED_CELLS = 4_000_000


def leak_words(piece: Piece) -> Words:
    return piece.words(NOT_ALPHANUMERIC, split_unspaced=True)


def code_points(data: np.ndarray) -> np.ndarray:
    """Characters of UTF-8 bytes in lower case, with one blank for each run of separators."""
    text = " ".join(LOWER[data].tobytes().decode("utf-8", "replace").translate(_BLANKED).split())
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


_BLANKED = {b: " " for b in np.flatnonzero(NOT_ALPHANUMERIC).tolist()}


class LeakIndex:
    """Finds the items of a bounded block of a benchmark in texts.

    Words are runs of letters and digits; in scripts without blanks each
    character counts as a word, so that items are found inside running text.

    **Seeds.** k edits leave at least one of k + 1 equal parts of an item
    untouched, so a passage within k edits holds such a part word for word.
    Only windows that the occurrence of a part points to are looked at; this
    loses none.

    **Embedding.** A walk reads a window from its first word and repeats or
    advances at each step by a random bit of the word it stands on.  Windows a
    few edits apart meet again after each edit, so their walks agree in most
    steps: edit distance becomes Hamming distance.

    **Tables.** Each table hashes a few random steps of a walk.  Windows and
    items that agree in any table are candidates; the number of tables sets the
    recall.  **Verification** computes the exact edit distance of a candidate.
    """

    def __init__(self, texts: list[str]):
        self.items: list[np.ndarray] = []
        self.numbers: list[int] = []
        self.characters: list[np.ndarray] = []
        seeds: dict[int, list[tuple[int, int, int]]] = {}
        for number, text in enumerate(texts):
            piece = next(pieces(pa.array([text])))
            words = leak_words(piece).hashes(lower=True)
            n = len(words)
            if not n:
                continue
            self.items.append(words)
            self.numbers.append(number)
            self.characters.append(piece.data)
            edits = int(n * MAX_TOUCHED)
            size = n // (edits + 1)
            for part in range(edits + 1):
                at = part * size
                seeds.setdefault(size, []).append((int(window_hashes(words[at : at + size], size)[0]), at, n))
        self.seeds = {}
        for size, found in seeds.items():
            found = sorted(set(found))
            hashes = np.array([f[0] for f in found], np.uint64)
            likely = np.zeros(1 << 16, bool)
            likely[hashes >> np.uint64(48)] = True
            self.seeds[size] = hashes, np.array([f[1:] for f in found], np.int64), likely
        self.longest = max(map(len, self.items), default=0)
        rng = np.random.default_rng(3)
        self.salts = rng.integers(0, 2**64, (3 * self.longest + 1, WALKS), dtype=np.uint64)
        self.sampled = rng.random((WALKS, TABLES, SAMPLED))
        if self.items:
            joined = np.concatenate(self.items)
            sizes = np.array([len(x) for x in self.items])
            ends = np.cumsum(sizes)
            keys = self._keys(joined, ends - sizes, sizes, ends).reshape(-1)
            owners = np.repeat(np.arange(len(self.items)), WALKS * TABLES)
            order = np.argsort(keys, kind="stable")
            self.keys, self.owners = keys[order], owners[order]

    def _keys(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keys of the windows in all tables: windows x (walks * tables).

        Windows of similar size are walked through together, as many as fit into ``WALKED_CELLS``.
        """
        keys = np.empty((len(starts), WALKS * TABLES), np.uint64)
        order = np.argsort(-sizes, kind="stable")
        at = 0
        while at < len(order):
            some = order[at : at + max(1, WALKED_CELLS // (3 * WALKS * int(sizes[order[at]])))]
            keys[some] = self._walk(words, starts[some], sizes[some], ends[some])
            at += len(some)
        return keys

    def _walk(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Keys of a few windows.  A window that reaches past the end of its text is filled up with empty words."""
        padded = np.append(words, np.uint64(0))
        steps = 3 * int(sizes.max())
        at = np.zeros((len(starts), WALKS), np.int64)
        walked = np.zeros((steps, len(starts), WALKS), np.uint64)
        for step in range(steps):
            inside = at < np.minimum(sizes, ends - starts)[:, None]
            word = np.where(inside, padded[np.where(inside, starts[:, None] + at, -1)], np.uint64(0))
            walked[step] = word
            at += (mix(word ^ self.salts[step]) & np.uint64(1)).astype(np.int64)
        # A walk through n words takes about 2n steps; the sampled ones lie within them.
        keys = np.empty((len(starts), WALKS, TABLES), np.uint64)
        rows = np.arange(len(starts))
        for walk in range(WALKS):
            for table in range(TABLES):
                key = sizes.astype(np.uint64) * np.uint64(1_000_003) + np.uint64(walk * TABLES + table)
                for part in self.sampled[walk, table]:
                    key = mix(key) + walked[(part * 2 * sizes).astype(np.int64), rows, walk]
                keys[:, walk, table] = mix(key)
        return keys.reshape(len(starts), -1)

    def _edits(self, item: int, words: Words, hashes: np.ndarray, begin: int, stop: int) -> int | None:
        """Word edits between an item and the words ``begin`` to ``stop``; None if that is too far for a leak."""
        target = self.items[item]
        edits = passage_edits(target, hashes[begin:stop])
        if edits <= int(len(target) * MAX_EDITS):
            return edits
        if edits > int(len(target) * MAX_TOUCHED):
            return None
        characters = code_points(self.characters[item])
        passage = code_points(words.piece.data[words.starts[begin] : words.ends[stop - 1]])
        return edits if passage_edits(characters, passage) <= int(len(characters) * MAX_TYPOS) else None

    def find(self, piece: Piece) -> Iterator[tuple[int, int, int, int]]:
        """Leaks in the texts of a piece: row, item, first word, edits; the best place of each item in a row."""
        if not self.items:
            return
        words = leak_words(piece)
        hashes = words.hashes(lower=True)
        windows = []
        for size, (seeds, targets, likely) in self.seeds.items():
            grams = window_hashes(hashes, size)
            places = np.flatnonzero(likely[grams >> np.uint64(48)])
            low = np.searchsorted(seeds, grams[places], side="left")
            count = np.searchsorted(seeds, grams[places], side="right") - low
            places, low, count = places[count > 0], low[count > 0], count[count > 0]
            each = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            windows.append(np.stack([np.repeat(places, count), targets[each, 0], targets[each, 1]], axis=1))
        found = np.concatenate(windows)
        if not len(found):
            return
        rows = np.searchsorted(words.bounds, found[:, 0], side="right") - 1
        starts = np.maximum(found[:, 0] - found[:, 1], words.bounds[rows])
        windows = np.unique(np.stack([rows, starts, found[:, 2]], axis=1), axis=0)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for at in range(0, len(windows), 2_000):
            some = windows[at : at + 2_000]
            end = words.bounds[some[:, 0] + 1]
            keys = self._keys(hashes, some[:, 1], some[:, 2], end)
            low = np.searchsorted(self.keys, keys, side="left")
            high = np.searchsorted(self.keys, keys, side="right")
            pairs = set()
            for window, table in zip(*np.nonzero(high > low), strict=True):
                pairs.update((int(window), int(o)) for o in self.owners[low[window, table] : high[window, table]])
            for window, item in pairs:
                row, start, _ = map(int, some[window])
                target = self.items[item]
                allowed = int(len(target) * MAX_TOUCHED)
                begin = max(int(words.bounds[row]), start - allowed)
                stop = min(int(words.bounds[row + 1]), start + len(target) + allowed)
                edits = self._edits(item, words, hashes, begin, stop)
                if edits is not None:
                    key = row, self.numbers[item]
                    best[key] = min(best.get(key, (edits, start)), (edits, start))
        for (row, item), (edits, start) in sorted(best.items()):
            yield row, item, start - int(words.bounds[row]), edits


def passage_edits(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest edits that turn ``item`` into any passage of ``text``, both given as numbers."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        new = np.empty_like(row)
        new[0] = i + 1
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        # Insertions run along the row: the least value so far plus the way from it.
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


def _blocks(benchmark: DataFrame) -> Iterator[list]:
    """The items in blocks of bounded size; each block serves one pass over the documents."""
    items = benchmark.select("item_id", text_or_empty().alias("text")).dropDuplicates()
    count = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS))
    for block in range(count):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).orderBy("item_id", "text").collect()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in documents: doc_id, item_id, first_word, n_words, edits.

    Words are lower-cased and cut at ASCII punctuation; in scripts without
    blanks each character is a word.  A passage counts when at most a fifth of
    the item's words would have to be edited, or a quarter of them and no more
    than a tenth of the item's characters, as typing errors do.  A document has
    one row for each item it leaks, with its best place; ``first_word`` is near
    its begin, counted from 0.  Repeated documents are all reported.  NULL and
    empty texts and items without words match nothing.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    item_key = benchmark.schema["item_id"].dataType
    texts = docs.select("doc_id", text_or_empty().alias("text"))

    def over(block: list) -> DataFrame:
        index = LeakIndex([r.text for r in block])
        ids = [r.item_id for r in block]
        sizes = dict(zip(index.numbers, map(len, index.items), strict=True))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch.column("text")):
                    leaks = list(index.find(piece))
                    if leaks:
                        rows, items, starts, edits = zip(*leaks, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(pa.array([piece.first + r for r in rows])),
                                pa.array([ids[i] for i in items]).cast(arrow_key),
                                pa.array(starts, pa.int64()), pa.array([sizes[i] for i in items], pa.int64()),
                                pa.array(edits, pa.int64()),
                            ],
                            names=["doc_id", "item_id", "first_word", "n_words", "edits"],
                        )

        arrow_key = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_key.simpleString()]
        return texts.mapInArrow(
            scan, f"doc_id {key}, item_id {item_key.simpleString()}, first_word long, n_words long, edits long"
        )

    return reduce(DataFrame.unionByName, map(over, _blocks(benchmark)))


def remove_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, in all their columns.  Nothing is shuffled."""
    def over(kept: DataFrame, block: list) -> DataFrame:
        index = LeakIndex([r.text for r in block])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for piece in pieces(batch.column("__text")):
                    for row, *_ in index.find(piece):
                        clean[piece.first + row] = False
                yield batch.drop_columns(["__text"]).filter(pa.array(clean))

        return kept.withColumn("__text", text_or_empty()).mapInArrow(scan, docs.schema)

    return reduce(over, _blocks(benchmark), docs)
