"""Streaming jobs that score incoming rows and append them to a table.

Scored and quarantined rows go to the ``status=scored`` and ``status=set_aside`` partitions of one
Parquet sink. A single commit covers both, and the input is read only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, struct, when

from spendscape.functions.frames import create_local_df
from spendscape.models import ModelPair, Segmenter
from spendscape.operators.cleaning import is_usable
from spendscape.schema import FEATURES, KEY, NO_SEGMENT
from spendscape.sources.exports import parse_by_header
from spendscape.sources.scratch import discarding_intermediates
from spendscape.sources.workspace import Workspace
from spendscape.streaming.runtime import (
    RETAINED_VERSIONS,
    StreamJob,
    deduplicate_stream,
    start,
)

SCORED, SET_ASIDE = "scored", "set_aside"


def ingest_exports(
    exports: DataFrame, model: Segmenter, workspace: Workspace, every: str | None = None
) -> StreamJob:
    """Append each ``watch_exports`` row with its ``segment``, or ``NO_SEGMENT`` if quarantined."""
    return _append_by_status(
        _with_segment(exports, model), workspace, "ingested_holders", every
    )


def ingest_exports_by_name(
    lines: DataFrame, model: Segmenter, workspace: Workspace, every: str | None = None
) -> StreamJob:
    """Ingest ``watch_export_lines`` like ``ingest_exports``, resolving columns by header name.

    A micro-batch contains whole files, so every split of a large file can be joined to its header.
    Rows are appended to the workspace table ``ingested_by_name`` rather than to a Parquet sink.
    """
    table = workspace.table("ingested_by_name")
    empty_lines_df = create_local_df(workspace.spark, [], lines.schema.toDDL())
    table.create(_with_segment(parse_by_header(empty_lines_df), model).schema)

    @discarding_intermediates()
    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(_with_segment(parse_by_header(batch_df), model), batch_id)
        table.discard_superseded(RETAINED_VERSIONS)

    query = start(
        lines.writeStream.foreachBatch(append_batch),
        workspace,
        "ingested_by_name",
        every,
    )
    return StreamJob(query, table.read)


def totals_by_export(ingested_df: DataFrame) -> DataFrame:
    """Summarize ``ingest_exports`` output: row count and scored purchases by export and segment."""
    scored_purchases = when(col("status") == SCORED, col("purchases"))
    return ingested_df.groupBy("file_name", "segment").agg(
        count("*").alias("row_count"), F.sum(scored_purchases).alias("total_purchases")
    )


def score_snapshots(
    snapshots_df: DataFrame,
    models: ModelPair,
    workspace: Workspace,
    every: str | None = None,
) -> StreamJob:
    """Append deduplicated snapshots with both models' segments and the highest GMM probability.

    Quarantined snapshots have null scores and retain their ``features`` for inspection.
    """
    is_scored = col("status") == SCORED
    scored_df = models.score(_with_status(snapshots_df)).select(
        "snapshot_id",
        KEY,
        "period_end",
        when(is_scored, col("kmeans_segment")).alias("kmeans_segment"),
        when(is_scored, col("gmm_segment")).alias("gmm_segment"),
        when(is_scored, array_max("gmm_probabilities")).alias("gmm_probability"),
        when(~is_scored, struct(*FEATURES)).alias("features"),
        "status",
    )
    return _append_by_status(
        deduplicate_stream(scored_df, "snapshot_id"), workspace, "scored_feed", every
    )


def _with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", when(is_usable(df), SCORED).otherwise(SET_ASIDE))


def _with_segment(exports: DataFrame, model: Segmenter) -> DataFrame:
    segment = when(col("status") == SCORED, col("segment")).otherwise(NO_SEGMENT)
    scored_df = model.score(_with_status(exports))
    return scored_df.select(*exports.columns, segment.alias("segment"), "status")


def _append_by_status(
    stream_df: DataFrame, workspace: Workspace, name: str, every: str | None
) -> StreamJob:
    output_dir = workspace.path("appended", name)
    writer = (
        stream_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", output_dir)
    )
    query = start(writer, workspace, name, every)
    return StreamJob(
        query, lambda: workspace.spark.read.schema(stream_df.schema).parquet(output_dir)
    )
