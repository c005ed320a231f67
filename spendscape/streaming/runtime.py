"""Shared streaming utilities: file sources, deduplication and query startup."""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spendscape.session import WIDE_ROW_OPTIONS, default_options
from spendscape.sources.documents import hadoop_path
from spendscape.sources.exports import read_nonblank_lines, load_typed
from spendscape.sources.workspace import Workspace

# Input limit per micro-batch, so a backlog is processed in separately committed batches.
MAX_BATCH_BYTES = 256 * 2**30

# A running stream deletes superseded data it wrote once this many newer table versions exist.
RETAINED_VERSIONS = 100

# By default Spark skips a file that is over a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

# Arbitrarily late rows are accepted, so state never expires and must be stored off-heap.
_STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A running ``query`` and a ``read`` callable that returns its committed output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream existing and new Parquet data from ``path``, a directory or a single file."""
    fs, fs_path = hadoop_path(spark, path)
    if fs.isFile(fs_path):
        # File stream sources reject a single-file path but accept a glob matching only that file.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return _stream_reader(spark, max_batch_bytes).schema(schema).parquet(path)


def watch_exports(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream typed rows, with ``file_name``, from existing and new CSV exports in ``input_dir``."""
    return load_typed(_stream_reader(spark, max_batch_bytes), input_dir)


def watch_export_lines(
    spark: SparkSession, input_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from existing and new CSV exports in ``input_dir``, flagging headers."""
    return read_nonblank_lines(_stream_reader(spark, max_batch_bytes), input_dir)


def deduplicate_stream(stream_df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate the stream on ``id_col``, regardless of how late duplicates arrive.

    Streaming deduplication shuffles every row to the state partition for its ID. Duplicates within
    each Arrow batch are dropped first, so a hot key does not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[id_col].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_col]
    )


def start(
    writer: DataStreamWriter, workspace: Workspace, name: str, every: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint in the workspace.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. If it
    is ``None``, the query processes all available data and terminates, which suits scheduled runs.
    """
    writer = writer.option("checkpointLocation", workspace.path("checkpoints", name))
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with default_options(workspace.spark, _STATE_OPTIONS | WIDE_ROW_OPTIONS):
        return writer.start()


def _stream_reader(spark: SparkSession, max_batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
