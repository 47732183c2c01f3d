"""An append-only change log as the sink of a streaming job.

Each micro-batch appends the changes it decided, tagged with its batch id:
``op`` is 'upsert' (the row carries the document), 'delete' (the key no
longer has a document) or 'reject' (the key's source row was set aside).
The state is, per key, the change of the highest batch id. A batch replayed
after a restart appends the same changes again, which leaves the state
unchanged, so the sink is idempotent and a restart neither loses nor repeats
a change.

:func:`compact` keeps reads cheap for long-running streams: it writes the
state through the latest batch as a base snapshot (deleted keys left out),
and later reads combine that base with the log entries of newer batches
only; Parquet statistics on the batch id skip the older log files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfill.session import is_stored, stored_path

UPSERT, DELETE, REJECT = "upsert", "delete", "reject"


def stream_source(spark: SparkSession, folder: str, schema: T.StructType,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` (optionally only those matching
    ``file_glob``) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class Compaction(NamedTuple):
    """When and how a stream compacts its own log between micro-batches."""
    every: int                  # micro-batches
    schema: T.StructType        # of the logged changes
    key: str
    columns: Sequence[str]


def appender(log_path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
             compaction: Compaction | None = None):
    """A foreachBatch function that appends a batch's changes to the log.

    A compaction comes before a batch is written and takes in only earlier
    batches. These are committed, so none of them is replayed after a restart.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if compaction is not None and batch_id and batch_id % compaction.every == 0:
            compact(spark, log_path, compaction.schema, compaction.key, compaction.columns, through=batch_id - 1)
        if transform is None:
            _append(batch, batch_id, log_path)
            return
        # a transform reads the batch several times; the stateful result is computed once
        staged = f"{log_path}_batch-{uuid.uuid4().hex}"
        batch.write.parquet(staged)
        _append(transform(spark.read.schema(batch.schema).parquet(staged)), batch_id, log_path)
        files, path = stored_path(spark, staged)
        files.delete(path, True)
    return write


def _append(changes: DataFrame, batch_id: int, log_path: str) -> None:
    changes.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(log_path)


def start(stream: DataFrame, log_path: str, checkpoint: str, output_mode: str,
          transform: Callable[[DataFrame], DataFrame] | None = None,
          every: str | None = None, compaction: Compaction | None = None) -> StreamingQuery:
    """Start appending the stream's changes to the log: a micro-batch
    ``every`` interval (e.g. "1 minute"), or, without one, everything
    available now and then stop."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(appender(log_path, transform, compaction)))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, log_path: str, checkpoint: str, output_mode: str,
               transform: Callable[[DataFrame], DataFrame] | None = None,
               compaction: Compaction | None = None) -> None:
    """Process everything available now, then stop."""
    query = start(stream, log_path, checkpoint, output_mode, transform, compaction=compaction)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def _read_log(spark: SparkSession, log_path: str, full: T.StructType) -> DataFrame:
    return spark.read.schema(full).parquet(log_path) if is_stored(spark, log_path) else spark.createDataFrame([], full)


def _base(spark: SparkSession, log_path: str, full: T.StructType) -> tuple[DataFrame | None, int]:
    from docfill.sinks.snapshots import current_snapshot
    folder = current_snapshot(spark, f"{log_path}_base")
    if folder is None:
        return None, -1
    through = int(re.search(r"through-(\d+)-", folder).group(1))
    return spark.read.schema(full).parquet(folder), through


def log_state(spark: SparkSession, log_path: str, schema: T.StructType, key: str,
              columns: Sequence[str], upto: int | None = None) -> DataFrame:
    """Per key, the latest change (``op`` plus ``columns``), of the batches up
    to ``upto`` if given."""
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    log = _read_log(spark, log_path, full)
    if upto is not None:
        log = log.where(F.col("_batch") <= upto)
    base, through = _base(spark, log_path, full)
    if base is not None:
        log = base.unionByName(log.where(F.col("_batch") > through))
    cols = [c for c in columns if c not in (key, "op")]
    latest = log.groupBy(key).agg(
        F.max_by(F.struct(F.col("op"), F.col("_batch"), *[F.col(c) for c in cols]),
                 F.col("_batch")).alias("_c"))
    return latest.select(key, F.col("_c.op").alias("op"), F.col("_c._batch").alias("_batch"),
                         *[F.col("_c")[c].alias(c) for c in cols])


def compact(spark: SparkSession, log_path: str, schema: T.StructType, key: str,
            columns: Sequence[str], through: int | None = None) -> int | None:
    """Write the state through batch ``through`` (by default the latest logged
    one) as the log's base, without superseded and deleted entries; returns that
    batch id (None for an empty log). Later reads take the base and the log of
    newer batches; the older log files stay, unread.

    Nothing that a later row can call for is lost: what a stream has seen of a
    key is in its state store, and it logs its decision on the key anew.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("_batch", T.LongType())])
    logged = _read_log(spark, log_path, full).agg(F.max("_batch")).first()[0]
    if logged is None:
        return None
    through = logged if through is None else min(logged, through)
    if _base(spark, log_path, full)[1] >= through:
        return through
    from docfill.sinks.snapshots import write_snapshot
    state = log_state(spark, log_path, schema, key, columns, through).where(
        F.col("op") != DELETE).select(*[f.name for f in full.fields])
    write_snapshot(state, f"{log_path}_base", label=f"through-{through:012d}")
    return through
