"""Jump consistent hashing: stable keys to shards without a table of the ring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoplog.llm.columns import computed_once, ranked, seeded, text_or_empty

#: A key jumps about ln(shards) times.  More jumps than this have a chance below 1e-60 for any number of shards.
MAX_JUMPS = 200


def jump_shard(key: Column, *counts: int) -> Column:
    """The shard of a 63-bit ``key`` for each number of shards in ``counts``, as an array.

    A key starts in shard 0 and jumps to ever higher shards.  From shard b it
    goes to floor((b + 1) / r), where r is uniform and depends on the key and b
    only.  Its shard is the last one below the number of shards, so all counts
    share one walk, and one shard more takes keys only into itself.
    """
    most = max(counts)

    def uniform(at: Column) -> Column:
        return (F.shiftright(seeded(0, key, at), 11) + 1) / F.lit(float(2**52))

    def step(state: Column, _: Column) -> Column:
        at = state["next"]
        landed = [F.when(at < n, at).otherwise(state[f"in_{n}"]).alias(f"in_{n}") for n in counts]
        ahead = F.least(F.floor((at + 1) / uniform(at)), F.lit(most).cast("long"))
        moved = F.struct(ahead.alias("next"), *landed)
        return F.when(at < most, moved).otherwise(state)

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("next"), *[zero.alias(f"in_{n}") for n in counts])
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(most, MAX_JUMPS))),
        start,
        step,
        lambda s: F.array(*[s[f"in_{n}"].cast("int") for n in counts]),
    )


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with the column ``shard`` from 0 to ``shards`` - 1 (a column of that name is replaced).

    Only ``key`` and ``shards`` decide.  Rows with equal keys share a shard, and
    so do all rows whose key is NULL.  Nothing is shuffled.
    """
    placed = computed_once(docs, shard=jump_shard(seeded(0, F.col(key)), shards))
    return placed.withColumn("shard", F.get("shard", F.lit(0)))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` to a new folder ``path``, one subfolder a shard; large shards get several files."""
    shard_documents(docs, shards).hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_layout(docs: DataFrame, shards: int) -> DataFrame:
    """Where each document goes: shard, place within it, and its shard if there were one more.

    ``size`` is the text's UTF-8 length plus one for the separator; ``text_crc32``
    identifies the text; ``slot`` numbers the rows of a shard without gaps from 0.
    A NULL text counts as empty.  Repeated rows get slots of their own.
    """
    text = text_or_empty()
    keyed = computed_once(
        docs.select("doc_id", "text"),
        size=(F.octet_length(text) + 1).cast("long"),
        text_crc32=F.crc32(F.encode(text, "UTF-8")),
        __key=seeded(0, F.col("doc_id")),
        __shards=jump_shard(seeded(0, F.col("doc_id")), shards, shards + 1),
    ).select(
        "doc_id", "size", "text_crc32", "__key",
        F.get("__shards", F.lit(0)).alias("shard"), F.get("__shards", F.lit(1)).alias("grown_shard"),
    )
    return ranked(keyed, ["shard"], "__key", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
