"""Store intermediate results in the shared scratch directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from spendscape.sources.documents import hadoop_path
from spendscape.sources.tables import read_parquet, write_parquet

# Row limit for in-memory, broadcast lookup tables. Assumes only a few numeric columns.
MAX_LOCAL_ROWS = 100_000

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendscape-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet and return a DataFrame backed by that copy.

    This truncates the lineage and prevents random values from being recomputed. Each copy has its
    own directory, deleted when an enclosing ``discarding_intermediates`` or the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "intermediate")
    write_parquet(df, scratch_dir, partition_by)
    fs, path = hadoop_path(spark, scratch_dir)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(fs.delete, path, True)
    else:
        fs.deleteOnExit(path)
    return read_parquet(spark, scratch_dir, df.schema)


@contextmanager
def discarding_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate data that ``materialize`` wrote within the block.

    Use only for jobs whose result is fully computed on return and no longer reads that data.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Eagerly compute a lookup table, in memory if it is small or with ``materialize`` if not."""
    head = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOCAL_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(head, df.schema)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to an in-memory ``materialize_lookup`` result; larger ones shuffle."""
    return broadcast(lookup_df) if lookup_df.isLocal() else lookup_df
