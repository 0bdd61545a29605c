"""Result tables that many runs share: published snapshots, and their readers.

A job that redoes one experiment must not disturb the results of the others, and
whoever reads meanwhile must see either the old rows or the new ones.  So a write
never touches existing files.  A table's folder holds

- ``rows/snapshot=<id>/<keys>/``: the rows of one write, a new folder each time;
- ``versions/<n>/``: for every key (run, graph or topology) the snapshot that
  holds its rows.

A write is published by renaming its finished version folder to the next number,
in one step that fails if another write was faster.  Until then, and after a
stopped job, readers use the version before.  A key that was redone without
rows belongs to a snapshot that holds none of it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoplog.functions.stats import small_side
from hoplog.session import SPREAD_WRITES, materialize, settings

#: Keeps the microseconds of CSV times, which Spark's default format cuts off.
CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: Tasks move their files to their place themselves, at the same time.  Nobody reads a snapshot before it is published.
COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
VERSION_SCHEMA = "key string, snapshot string"
#: Other writes that may be published between the reading of a version and the publication of the next.
ATTEMPTS = 20


class TargetNotEmpty(RuntimeError):
    """Raised when a refuse-mode write finds existing output."""


def _file_context(spark: SparkSession, path: str):
    """Hadoop's package, and the file context of ``path``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    uri = hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri()
    return hadoop, hadoop.fs.FileContext.getFileContext(uri, spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the version that readers of the table at ``path`` see; 0 if nothing was published."""
    hadoop, context = _file_context(spark, path)
    folder = hadoop.fs.Path(f"{path}/versions")
    if not context.util().exists(folder):
        return 0
    names = [s.getPath().getName() for s in context.util().listStatus(folder)]
    return max((int(name) for name in names if name.isdigit()), default=0)


def _version(spark: SparkSession, path: str, number: int) -> DataFrame:
    if not number:
        return spark.createDataFrame([], VERSION_SCHEMA)
    return spark.read.schema(VERSION_SCHEMA).parquet(f"{path}/versions/{number}")


def _publish(keys: DataFrame, path: str, snapshot: str) -> None:
    """Let ``snapshot`` hold the rows of ``keys`` from now on."""
    spark = keys.sparkSession
    hadoop, context = _file_context(spark, path)
    options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.NONE
    for _ in range(ATTEMPTS):
        number = latest_version(spark, path)
        new = keys.withColumn("snapshot", F.lit(snapshot))
        if number:
            held = F.col("v.key").eqNullSafe(F.col("k.key"))
            new = new.unionByName(_version(spark, path, number).alias("v").join(keys.alias("k"), held, "left_anti"))
        draft = f"{path}/versions/draft-{uuid.uuid4().hex}"
        new.write.parquet(draft)
        try:
            context.rename(hadoop.fs.Path(draft), hadoop.fs.Path(f"{path}/versions/{number + 1}"), options)
            return
        except Py4JJavaError:
            context.delete(hadoop.fs.Path(draft), True)
            if latest_version(spark, path) == number:
                raise
    raise RuntimeError(f"other writes to {path} were faster {ATTEMPTS} times")


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    *,
    mode: str = "overwrite",
    fmt: str = "parquet",
    rerun: DataFrame | None = None,
) -> None:
    """Publish ``df`` in the table at ``path``, in files partitioned by ``partition_by``.

    ``rerun`` holds the first partition column of everything the job has read;
    the rows of these keys are replaced as a whole, also where ``df`` has none.
    Without it, the keys of ``df`` are replaced.  All other keys keep their rows.

    With ``mode="refuse"`` the write fails with :class:`TargetNotEmpty`, and
    changes nothing, if the table has ever been published.  Rows are rebalanced
    on the partition columns first, so that few tasks write each partition, and
    all cores take part however small the rows are.
    """
    spark, key = df.sparkSession, partition_by[0]
    if mode not in ("overwrite", "refuse"):
        raise ValueError(f"unknown write mode {mode!r}")
    if mode == "refuse" and latest_version(spark, path):
        raise TargetNotEmpty(f"refusing to write into non-empty {path}")
    snapshot = uuid.uuid4().hex
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).options(**COMMIT_IN_TASKS).format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    with settings(spark, SPREAD_WRITES):
        writer.save(f"{path}/rows/snapshot={snapshot}")
    keys = (df if rerun is None else rerun).select(F.col(key).cast("string").alias("key")).distinct()
    _publish(keys, path, snapshot)


def write_and_keep(df: DataFrame, path: str, partition_by: Sequence[str], rerun: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it, and return the stored rows; later writes to ``path`` don't change them."""
    kept = materialize(df)
    write_partitioned(kept, path, partition_by, rerun=rerun)
    return kept


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, *, fmt: str = "parquet", key: str | None = None
) -> DataFrame:
    """The published rows of a result table, with the given schema.

    ``key`` is the column whose values were written as a whole (by default the
    first of run, graph and topo in ``schema``).  The frame keeps to the version
    that is the latest now, whatever is published later.
    """
    number = latest_version(spark, path)
    if not number:
        return spark.createDataFrame([], schema)
    key = key or next(c for c in ("run", "graph", "topo") if c in schema.names)
    rows = spark.read.schema(StructType([*schema, StructField("snapshot", StringType())]))
    rows = rows.options(**CSV_OPTIONS if fmt == "csv" else {}).format(fmt).load(f"{path}/rows")
    current = small_side(_version(spark, path, number).withColumnRenamed("key", "_key").withColumnRenamed("snapshot", "_snapshot"))
    held = F.col(key).cast("string").eqNullSafe(F.col("_key")) & (F.col("snapshot") == F.col("_snapshot"))
    return rows.join(current, held, "left_semi").select(*schema.names)


def superseded_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots of the table at ``path`` that its latest version does not use, for the owner to delete."""
    hadoop, context = _file_context(spark, path)
    folders = [s.getPath().getName() for s in context.util().listStatus(hadoop.fs.Path(f"{path}/rows"))]
    there = spark.createDataFrame([(f.split("=", 1)[1],) for f in folders if "=" in f], "snapshot string")
    return there.join(_version(spark, path, latest_version(spark, path)), "snapshot", "left_anti")
