"""Column expressions and frame helpers shared by the corpus operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoplog.session import checkpoint_root, scratch_path

#: A word is a run of anything but blanks and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Groups are numbered bucket by bucket; this many buckets keep each one small next to its group.
RANK_BITS = 12


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` behind a one-row generator, replacing columns of the same name.

    The optimizer merges neighbouring projections and then repeats an expensive
    expression wherever its result is used, also inside lambda functions.  It
    does not merge through a generator, so each value is computed once a row.
    """
    kept = df.drop(*columns)
    row = F.struct(*[value.alias(name) for name, value in columns.items()])
    return kept.select("*", F.inline(F.array(row)))


def seeded(seed: int, *parts: Column) -> Column:
    """A uniform, non-negative 63-bit number that depends on ``parts`` and ``seed`` alone."""
    return F.xxhash64(F.lit(seed), *parts).bitwiseAND(F.lit(2**63 - 1))


def ranked(df: DataFrame, group: list[str], order: str, ties: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of ``order`` and ``ties``.

    ``order`` holds uniform numbers made by :func:`seeded`.  Their leading bits
    split every group into buckets; a bucket's first number is the count of rows
    in the buckets before it, and only rows of one bucket are ever sorted
    together.  A group with a third of all rows is thus spread over the cluster.
    ``df`` is read twice, so it should be narrow.
    """
    bucket = F.shiftright(F.col(order), 63 - RANK_BITS)
    rows = df.withColumn("__bucket", bucket)
    before = Window.partitionBy(*group).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*group, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0)))
        .drop("__n")
    )
    inside = Window.partitionBy(*group, "__bucket").orderBy(order, *ties)
    return (
        rows.join(starts, [*group, "__bucket"])
        .withColumn(name, F.col("__start") + F.row_number().over(inside) - 1)
        .drop("__bucket", "__start")
    )


@contextmanager
def shuffles_released(spark: SparkSession):
    """Let Spark delete the shuffle files of each action as soon as it has ended.

    Jobs of several written steps otherwise keep the shuffles of all steps on
    disk until the driver collects garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    Later steps then start from the written rows: a lost executor costs a
    reread, not a recomputation of everything before.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, label)
    with shuffles_released(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
