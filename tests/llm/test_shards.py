"""Jump hashing: stability, balance, odd rows and gapless slots."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hoplog.llm.shards import shard_documents, shard_layout, write_shards


def test_one_shard_more_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).withColumnRenamed("id", "doc_id")
    at = {n: {r.doc_id: r.shard for r in shard_documents(docs, n).collect()} for n in (1, 2, 7, 8, 9)}
    assert set(at[1].values()) == {0}
    for low, high in ((1, 2), (7, 8), (8, 9)):
        moved = [k for k in at[low] if at[low][k] != at[high][k]]
        assert {at[high][k] for k in moved} == {high - 1}
        assert abs(len(moved) - 20_000 / high) < 500
    assert max(Counter(at[8].values()).values()) < 2_800


def test_layout_of_odd_rows(spark):
    rows = [(i, f"text {i} é") for i in range(500)] + [(3, "text 3 é")] * 3 + [(None, None), (None, "x"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = shard_layout(docs, 8).collect()
    assert len(out) == len(rows)
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in out) == expected
    slots, by_key = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        by_key[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in by_key.values())
    assert shard_layout(docs.limit(0), 8).count() == 0


def test_written_shards_hold_every_row(spark, out_dir):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.lit("mine").alias("slot"))
    write_shards(docs, 4, f"{out_dir}/shards")
    back = spark.read.parquet(f"{out_dir}/shards")
    assert back.count() == 300 and {r.shard for r in back.select("shard").distinct().collect()} == {0, 1, 2, 3}
