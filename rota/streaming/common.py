"""Shared pieces of the streaming jobs: file sources, per-epoch sinks, run folders.

Sinks write each micro-batch to ``{out}/epoch={id}`` with overwrite, so a
batch replayed after a failure replaces its own output and nothing is
doubled. Progress lives in the query's checkpoint; restarting a query with the
same checkpoint and output folder continues where it stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rota.session import checkpoint_dir
from rota.sources.schemas import SCHEMAS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def feed_glob(root: str, name: str) -> str:
    """A file-stream path for the one Parquet file of table ``name`` under ``root``.

    File streams watch folders or globs; a single file is addressed as a
    one-file glob.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``source`` (a folder or glob) with the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def pinned(df: DataFrame, key: str) -> DataFrame:
    """The static side of a stream join, hash-partitioned on its join key and persisted.

    Every micro-batch then shuffles only its own rows to match that
    partitioning; the table is neither rescanned nor reshuffled per trigger.
    The caller unpersists it when the stream stops.
    """
    return df.repartition(key).persist(StorageLevel.MEMORY_AND_DISK)


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to disk instead of executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def epoch_writer(out: str, work: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """foreachBatch function writing ``work`` of each batch to the batch's own epoch folder."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        work(batch).write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")
    return write


def evaluated_once(write):
    """``write`` for foreachBatch with the batch persisted, as it uses the batch more than once."""
    def held(batch: DataFrame, epoch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(batch, epoch_id)
        finally:
            batch.unpersist()
    return held


def read_epochs(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """All epochs written under ``out`` (column ``epoch``), or an empty frame before the first."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(out)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        if schema is None:
            raise FileNotFoundError(out)
        return spark.createDataFrame([], f"{schema}, epoch int")
    reader = spark.read if schema is None else spark.read.schema(f"{schema}, epoch int")
    return reader.parquet(out)


def record_last_id(spark: SparkSession, out: str, epoch_id: int, last_id: int) -> None:
    """Note the highest id used once batch ``epoch_id`` is written (one row per batch)."""
    spark.createDataFrame([(int(last_id),)], "last_id bigint").coalesce(1).write.mode(
        "overwrite").parquet(f"{out}/_last_id/epoch={epoch_id}")


def last_id_before(spark: SparkSession, out: str, epoch_id: int):
    """Highest id used by batches before ``epoch_id``, or None before the first.

    Each mark includes the ones before it, so only the previous batch's is read.
    A replayed batch reads the same value it read the first time, so it
    reassigns the same ids.
    """
    marks = read_epochs(spark, f"{out}/_last_id", "last_id bigint")
    return marks.filter(F.col("epoch") == epoch_id - 1).agg(F.max("last_id")).first()[0]


def start(df: DataFrame, mode: str, sink, checkpoint: str, available_now: bool = True,
          pinned_tables: tuple[DataFrame, ...] = ()):
    """Start the query; ``query.pinned_tables`` lists the persisted static tables to release."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet").option("path", sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    query.pinned_tables = list(pinned_tables)
    return query


def release(query) -> None:
    """Unpersist the static tables a stopped query pinned."""
    for table in getattr(query, "pinned_tables", []):
        table.unpersist()
