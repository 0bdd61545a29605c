"""Near-duplicate classes: consistent weighted sampling over TF-IDF shingles, banded and verified.

Texts are compared as weighted sets of two-word shingles.  Improved consistent
weighted sampling draws shingles so that two texts draw the same one with a
chance equal to their weighted Jaccard similarity.  Texts whose draws agree in a
whole band are candidates, and the similarity of a candidate is computed
exactly from both texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoplog.llm.columns import stored, text_or_empty
from hoplog.llm.tokens import Piece, mix, pieces, window_hashes

#: One changed word alters as many shingles as they are long.  Of pairs of words, a copy with every twelfth word
#: changed still shares seven tenths; texts that only treat the same subject share next to none.
SHINGLE = 2
SIMILAR = 0.7
#: Texts of fewer words are one shingle.
SHORT = 5
#: Two texts of similarity 0.7 agree in one of ten bands of three draws with a chance of 98.5 percent.
BANDS, DRAWS = 10, 3
#: Document frequencies are kept for this many groups of shingles, whatever the size of the corpus.
FREQUENCIES = 1 << 20
#: Weight of a shingle that all documents have; one that a single document has weighs 1.  The floor is high, since
#: the wording of a large group of copies is frequent only because of the group.
COMMON_WEIGHT = 0.8
#: In groups up to this size, all members are compared with each other.
SMALL = 8
#: In larger ones, after the best-connected member, so many rounds of random leaders are drawn, and so many in each.
ROUNDS, LEADERS = 2, 3
#: Room for rounding where sums of weights are compared.
ROUNDING = 1e-3


def shingles(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row, hash, count; ordered by row.  A short text is one shingle."""
    words = piece.words()
    hashes = words.hashes()
    counts = np.diff(words.bounds)
    grams = window_hashes(hashes, SHINGLE)
    of = words.rows()
    whole = (of[: len(grams)] == of[SHINGLE - 1 :][: len(grams)]) & (counts[of[: len(grams)]] >= SHORT)
    rows = of[: len(grams)][whole]
    short = np.flatnonzero((counts > 0) & (counts < SHORT))
    singles = np.concatenate([
        np.zeros(0, np.uint64),
        *(window_hashes(hashes[words.bounds[r] : words.bounds[r + 1]], int(counts[r])) for r in short),
    ])
    rows, grams = np.concatenate([rows, short]), np.concatenate([grams[whole], singles])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    first = np.flatnonzero(new)
    return rows[first], grams[first], np.diff(np.append(first, len(rows)))


def count_documents(texts: DataFrame) -> np.ndarray:
    """In how many documents the shingles of each group occur.  Tasks send sums of fixed size, never shingles."""
    slices = 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(FREQUENCIES, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                seen += np.bincount((shingles(piece)[1] % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
        if seen.any():
            yield packed(enumerate(np.split(seen, slices)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        if sums:
            yield packed(sums.items())

    def packed(parts) -> pa.RecordBatch:
        parts, counts = zip(*parts, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], names=["part", "counts"]
        )

    schema = "part int, counts binary"
    total = np.zeros((slices, FREQUENCIES // slices), np.int64)
    for row in texts.select("text").mapInArrow(count, schema).repartition(slices, "part").mapInArrow(add, schema).collect():
        total[row.part] += np.frombuffer(row.counts, np.int64)
    return total.reshape(-1)


def shingle_weights(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency of each group of shingles, scaled to lie between ``COMMON_WEIGHT`` and 1."""
    rare = np.log(max(documents, 2) / np.clip(frequencies, 1, max(documents, 2))) / np.log(max(documents, 2))
    return (COMMON_WEIGHT + (1 - COMMON_WEIGHT) * rare).astype(np.float32)


@cache
def _draws() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling, one set for each of 65536 values of a hash."""
    rng = np.random.default_rng(23)
    r, c = rng.gamma(2, 1, 1 << 16), rng.gamma(2, 1, 1 << 16)
    return tuple(x.astype(np.float32) for x in (r, np.log(c), rng.random(1 << 16)))


def sample(
    rows: np.ndarray, grams: np.ndarray, weights: np.ndarray, n: int, bands: int = BANDS, draws: int = DRAWS
) -> np.ndarray:
    """Band hashes of ``n`` texts, from their shingles ordered by row; texts without shingles get zeros.

    Each draw takes the shingle with the smallest ln a = ln c - r (t + 1 - b),
    where t = floor(ln w / r + b), together with its t.
    """
    out = np.zeros((n, bands), np.uint64)
    if not len(rows):
        return out
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sizes = np.diff(np.append(starts, len(rows)))
    r, log_c, b = _draws()
    log_w = np.log(weights).astype(np.float32)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for draw in range(draws):
            own = mix(grams + np.uint64((band * draws + draw + 1) * 0x9E3779B97F4A7C15 % 2**64))
            at = (own >> np.uint64(48)).astype(np.int64)
            step, shift = r[at], b[at]
            t = np.floor(log_w / step + shift)
            log_a = log_c[at] - step * (t + 1 - shift)
            least = np.minimum.reduceat(log_a, starts)
            drawn = np.where(log_a == np.repeat(least, sizes), own + t.astype(np.int64).astype(np.uint64), np.uint64(2**64 - 1))
            key = mix(key * np.uint64(31) + np.minimum.reduceat(drawn, starts))
        out[rows[starts], band] = key
    return out


def leading_shingles(piece: Piece, idf: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rarest shingles of each text, one of which every similar text has: row, hash, weight left, total weight.

    All texts order their shingles alike, by rarity.  What two texts share
    weighs at most as much as either has left from their first common shingle
    on, so that shingle lies where at least ``SIMILAR`` of the total is left.
    """
    rows, grams, counts = shingles(piece)
    rarity = idf[(grams % np.uint64(FREQUENCIES)).astype(np.int64)]
    order = np.lexsort((grams, -rarity, rows))
    rows, grams, weights = rows[order], grams[order], (counts * rarity)[order].astype(float)
    total = np.bincount(rows, weights, minlength=len(piece))
    before = np.cumsum(weights) - weights
    starts = np.searchsorted(rows, rows)
    left = total[rows] - (before - before[starts])
    leading = left >= SIMILAR * total[rows] - ROUNDING
    return rows[leading], grams[leading], left[leading], total[rows][leading]


def similarities(left: Piece, right: Piece, idf: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in equal rows of both pieces."""
    sides = [shingles(p) for p in (left, right)]
    rows = np.concatenate([s[0] for s in sides])
    grams = np.concatenate([s[1] for s in sides])
    weights = np.concatenate([s[2] * idf[(s[1] % np.uint64(FREQUENCIES)).astype(np.int64)] for s in sides]).astype(float)
    order = np.lexsort((grams, rows))
    rows, grams, weights = rows[order], grams[order], weights[order]
    both = np.flatnonzero((rows[1:] == rows[:-1]) & (grams[1:] == grams[:-1]))
    shared = np.bincount(rows[both], np.minimum(weights[both], weights[both + 1]), minlength=len(left))
    total = np.bincount(rows, weights, minlength=len(left)) - shared
    return np.where(total > 0, shared / np.where(total > 0, total, 1), 0.0)


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.  ``links`` has a and b.

    Nodes take the smallest root among their neighbours, then the root of that
    root, until nothing changes; long chains halve in every round.
    """
    both = links.select("a", "b").union(links.select("b", "a"))
    roots = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    while True:
        near = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, roots.node == near.a).select(
            "node", F.least("root", "near").alias("root"), F.col("root").alias("before")
        )
        above = roots.select(F.col("node").alias("up"), F.col("root").alias("top"))
        new = stored(
            lower.join(above, lower.root == above.up, "left").select("node", F.least("root", "top").alias("root"), "before"),
            "roots",
        )
        roots = new.select("node", "root")
        if new.where("root != before").isEmpty():
            return roots


def _led_pairs(members: DataFrame, classes: DataFrame, number: int) -> DataFrame:
    """Texts x and leaders y of their groups that are in different classes a and b.

    Round 0 also has all pairs of small groups.
    """
    now = members.join(classes, "key")
    member, large = F.struct("key", "class"), F.col("n") > SMALL
    if number:
        now = now.where(large)
        seeds = range(number * LEADERS, (number + 1) * LEADERS)
        leaders = F.array_distinct(F.array(*[F.min_by(member, F.xxhash64("key", "band", F.lit(i))) for i in seeds]))
    else:
        best = F.array(F.max_by(member, F.struct("met", "key")))
        leaders = F.when(F.max("n") > SMALL, best).otherwise(F.collect_list(F.when(~large, member)))
    led = now.groupBy("band", "hash").agg(leaders.alias("leaders"))
    # of two members that are both leaders, one pair is enough
    other = F.filter("leaders", lambda x: (x["class"] != F.col("class")) & (large | (x["key"] < F.col("key"))))
    met = now.join(led, ["band", "hash"]).select("key", "class", F.explode(other).alias("leader"))
    return met.select(
        F.col("key").alias("x"), F.col("leader.key").alias("y"), F.col("class").alias("a"), F.col("leader.class").alias("b")
    ).distinct()


def _pairs_apart(leading: DataFrame) -> DataFrame:
    """All pairs of texts in different classes a and b that can be similar by their leading shingles.

    ``leading`` has key, class, hash, left and total.  Two texts of similarity s
    share s / (1 + s) of their summed weight, and neither has less left from
    their first common shingle on.  The lighter text has even more left, which
    ``light`` marks; pages with much wording of their own so don't meet by their
    template.  For each shingle, texts outside its largest class are joined with
    all others, so the members of a large class don't meet each other.
    """
    share = SIMILAR / (1 + SIMILAR)
    marked = leading.withColumn("light", F.col("left") >= 2 * share * F.col("total") - ROUNDING)
    sizes = marked.groupBy("hash", "class").agg(F.count(F.lit(1)).alias("n"), F.max("light").alias("light"))
    several = sizes.groupBy("hash").agg(
        F.max_by("class", F.struct("n", "class")).alias("largest"), F.count(F.lit(1)).alias("classes"), F.max("light").alias("light")
    ).where("classes > 1 AND light").select("hash", "largest")
    known = stored(marked.join(several, "hash"), "leading-shingles")
    x, y = known.where("class <> largest").alias("x"), known.alias("y")
    enough = F.least("x.left", "y.left") >= share * (F.col("x.total") + F.col("y.total")) - ROUNDING
    once = (F.col("y.class") == F.col("y.largest")) | (F.col("x.key") < F.col("y.key"))
    met = (F.col("x.hash") == F.col("y.hash")) & (F.col("x.class") != F.col("y.class"))
    return x.join(y, met & (F.col("x.light") | F.col("y.light")) & enough & once).select(
        F.col("x.key").alias("x"), F.col("y.key").alias("y"), F.col("x.class").alias("a"), F.col("y.class").alias("b")
    ).distinct()


def near_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: doc_id, class_id, n_texts and internal keys; one row per row of ``docs``.

    Documents are in one class if a chain of texts leads from one to the other
    in which neighbours have a weighted Jaccard similarity of at least 0.7.
    ``class_id`` is the smallest doc_id of the class, ``n_texts`` its number of
    different texts.  Equal texts are always in one class, so are all texts that
    are NULL or empty; texts of fewer than five words match only equal word
    sequences.  A class of rows without doc_id has none as its id.

    Equal texts are compared once.  In small groups of a band all pairs are
    compared.  The members of a large group are compared with leaders of the
    group: first with the member that shares most groups with others, as the
    origin of edited copies does; then with some drawn at random, for members
    that are still in another class.

    Members of a large group can still differ from all its leaders and resemble
    each other, as near copies among the pages of one template do.  So the texts
    of large groups that hold several classes are joined by their rarest
    shingles, which finds every remaining pair of similar texts among them.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.unhex(F.md5("text")))
    idf = shingle_weights(count_documents(texts), docs.count())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                rows, grams, counts = shingles(piece)
                weights = counts * idf[(grams % np.uint64(FREQUENCIES)).astype(np.int64)]
                bands = sample(rows, grams, weights, len(piece))
                full = np.flatnonzero(np.isin(np.arange(len(piece)), rows))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(bands[full].reshape(-1).view(np.int64)), BANDS)
                keys = batch.column("key").slice(piece.first, len(piece)).take(pa.array(full))
                yield pa.RecordBatch.from_arrays([keys, lists.cast(pa.list_(pa.int64()))], names=["key", "bands"])

    signed = texts.select("key", "text").mapInArrow(draw, "key binary, bands array<long>")
    members = signed.groupBy("key").agg(F.first("bands").alias("bands")).select("key", F.posexplode("bands").alias("band", "hash"))
    members = stored(members, "bands")
    groups = members.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(groups, ["band", "hash"]), "groups")
    wanted = stored(members.groupBy("key").agg(F.sum("n").alias("met")), "met")
    compared = stored(
        texts.select("key", "text").join(wanted.select("key").hint("shuffle_hash"), "key").groupBy("key").agg(F.first("text").alias("text")),
        "candidate-texts",
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                left, right = (next(pieces(some.column(c), 2**62)) for c in ("left", "right"))
                yield some.select(["a", "b"]).filter(pa.array(similarities(left, right, idf) >= SIMILAR))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                rows, grams, left, total = leading_shingles(piece, idf)
                keys = batch.column("key").slice(piece.first, len(piece)).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(grams.view(np.int64)), pa.array(left), pa.array(total)], names=["key", "hash", "left", "total"]
                )

    lefts = compared.select(F.col("key").alias("x"), F.col("text").alias("left"))
    rights = compared.select(F.col("key").alias("y"), F.col("text").alias("right"))

    def merged(classes: DataFrame, pairs: DataFrame) -> DataFrame:
        """``classes`` after those with similar texts among ``pairs`` are put together."""
        with_texts = pairs.join(lefts, "x").join(rights, "y").select("a", "b", "left", "right")
        links = stored(with_texts.mapInArrow(verify, "a binary, b binary").distinct(), "verified")
        if links.isEmpty():
            return classes
        roots = connected(links)
        return stored(
            classes.join(roots, classes["class"] == roots.node, "left").select(
                "key", F.coalesce("root", "class").alias("class"), "met"
            ),
            "classes",
        )

    classes = wanted.select("key", F.col("key").alias("class"), "met")
    for number in range(1 + ROUNDS):
        pairs = stored(_led_pairs(members, classes, number), "pairs")
        if not pairs.isEmpty():
            classes = merged(classes, pairs)
    large = members.where(F.col("n") > SMALL).join(classes.select("key", "class"), "key")
    mixed = large.groupBy("band", "hash").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
    rest = stored(large.join(mixed, ["band", "hash"], "left_semi").select("key", "class").distinct(), "rest")
    if not rest.isEmpty():
        leading = compared.join(rest, "key", "left_semi").mapInArrow(lead, "key binary, hash long, left double, total double")
        classes = merged(classes, stored(_pairs_apart(leading.join(rest, "key")), "pairs"))
    placed = texts.select("doc_id", "key").join(classes.drop("met"), "key", "left")
    named = stored(placed.withColumn("class", F.coalesce("class", "key")), "members")
    ids = named.groupBy("class", "key").agg(F.min("doc_id").alias("first")).groupBy("class").agg(
        F.min("first").alias("class_id"), F.count(F.lit(1)).alias("n_texts")
    )
    return named.join(ids, "class").select(
        "doc_id", "class_id", "n_texts", F.col("key").alias("__text_key"), F.col("class").alias("__class")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest doc_id, in all columns of ``docs``.

    Of several rows with that id and text one stays.
    """
    packed = docs.select(F.struct("*").alias("row"), "doc_id", F.unhex(F.md5(text_or_empty())).alias("__text_key"))
    classes = near_classes(docs)
    chosen = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    # Several rows can have the id of their class, or none; one text stands for the class.
    counted = chosen.groupBy("__class", "doc_id", "__text_key").agg(F.count(F.lit(1)).alias("n"))
    row = F.struct(F.col("__text_key").alias("text_key"), F.col("doc_id").alias("id"), "n")
    kept = stored(counted.groupBy("__class").agg(F.min(row).alias("row")).select("row.*"), "kept")
    same = packed["__text_key"].eqNullSafe(kept["text_key"]) & packed["doc_id"].eqNullSafe(kept["id"])
    found = packed.join(kept.hint("shuffle_hash"), same)
    single = found.where("n = 1").select("row")
    repeated = found.where("n > 1").groupBy("id", "text_key").agg(F.first("row").alias("row")).select("row")
    return single.union(repeated).select("row.*")
