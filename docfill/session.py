"""Session settings and lineage cutting.

Jobs read the checkpoint folder from the session (``spark.checkpoint.dir``);
on a cluster it must be a shared file system path, and a job that needs one
stops with an error when it is unset. Only a local-mode session falls back to
a new folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def tuned_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings the jobs are designed for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time, and splits a skewed join partition into several tasks.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(master: str | None = None, app_name: str = "docfill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :func:`tuned_conf` applied, plus any ``conf`` given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**tuned_conf(), **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's reliable checkpoint folder, if one is set.

    Only a ``local[...]`` session, whose one machine is the whole cluster,
    gets a fresh folder of its own when none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docfill-checkpoints-"))
        return sc.getCheckpointDir()
    return None


class CheckpointDirMissing(RuntimeError):
    """Raised when a job needs to cut lineage but no checkpoint folder is set."""


def work_folder(spark: SparkSession, prefix: str) -> str:
    """The name of a new folder under the session's checkpoint folder, for one run."""
    base = checkpoint_dir(spark)
    if base is None:
        raise CheckpointDirMissing("set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back.

    This cuts the lineage: a lost executor later costs a re-read of the
    checkpoint, not a recomputation from the sources, and every later reader
    sees the same rows in the same partitions.
    """
    if checkpoint_dir(df.sparkSession) is None:
        raise CheckpointDirMissing(
            "set spark.checkpoint.dir to a shared folder before running this job")
    return df.checkpoint(eager=True)


def stored_path(spark: SparkSession, name: str):
    """The file system that holds ``name``, and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_stored(spark: SparkSession, name: str) -> bool:
    """Whether a file or folder exists."""
    files, path = stored_path(spark, name)
    return files.exists(path)
