"""Session-level helpers: table loading, shared folders and lineage cuts."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.hoplog.outputDir"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session's setting is used as it is; the SparkContext is pointed at it
    when it has no checkpoint folder yet.  Without the setting there is no
    shared place for lineage cuts, so this raises instead of guessing a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Folder for written result tables.

    ``spark.hoplog.outputDir`` wins; otherwise results go to ``hoplog-output``
    beside the checkpoint folder of the session.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/hoplog-output"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one job's state."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/hoplog-state/{label}-{uuid.uuid4().hex}"


def state_path(spark: SparkSession, label: str, source: str) -> str:
    """The folder that keeps the progress of job ``label`` over the input ``source`` from one call to the next."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/hoplog-state/{label}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Settings under which frames stored by some of the keys of a join stay where they are.  A frame stored with
#: inferred constraints may name columns in them that it lacks, and a union with it then fails.
FIXED_PARTITIONS = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


#: Settings under which small rows are dealt over all cores too.  Writing thousands of small files takes long in one task.
SPREAD_WRITES = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


#: Settings under which Spark splits generated methods that Java would not compile.  Java only interprets methods of
#: more than 8,000 bytes, so wide expressions over parsed text take several times as long in one method.
COMPILED_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
#: Settings under which a task reads some hundred small files, not about thirty.  Stored results keep the tasks of the
#: scan, and each task writes a file, so thousands of them slow down every later step.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "512k"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Give the session other settings for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fixed_partitions(spark: SparkSession):
    """Keep the partitions of stored frames as they are asked for, and join such frames in place.

    Adaptive execution may merge partitions while it stores a frame, and the
    stored frame then has no known partitioning.  It also hides that a union of
    frames partitioned alike is partitioned like them.
    """
    return settings(spark, FIXED_PARTITIONS)


def materialize_partitioned(df: DataFrame, *keys: str) -> DataFrame:
    """Store ``df`` partitioned by ``keys`` such that later joins on them do not shuffle it again."""
    with fixed_partitions(df.sparkSession):
        return materialize(df.repartition(*keys))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
