"""Streaming queries that run until all available source data has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendscape.schema import KEY, LEDGER_SCHEMA, SNAPSHOT_SCHEMA
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace
from spendscape.streaming import learning, live_tables, scoring
from spendscape.streaming.runtime import read_parquet_stream


def stream_score_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming snapshot exactly once with both stored models."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "scored-feed")
    df = scoring.score_snapshots(
        _read_snapshot_stream(catalog), catalog.both_models(), workspace
    ).result()
    return df.filter(col("status") == scoring.SCORED).drop("features", "status")


def stream_current_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each holder's current segment from the snapshot stream."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "current-segments")
    job = live_tables.track_current_segments(
        _read_snapshot_stream(catalog), catalog.kmeans_model(), workspace
    )
    return job.result().select(
        KEY, "snapshot_id", "period_end", "program_id", "segment"
    )


def stream_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly holder counts and purchase totals per segment, net of corrections."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "segment-totals")
    job = live_tables.track_segment_totals(
        _read_snapshot_stream(catalog), catalog.kmeans_model(), workspace
    )
    return job.result()


def stream_projection_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the scaler and first two principal components as snapshots arrive."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "live-projection")
    return learning.refresh_projection(
        _read_snapshot_stream(catalog), workspace
    ).result()


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming k-means from the stored centres, processing each incoming snapshot once."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "live-centers")
    return learning.update_centers(
        _read_snapshot_stream(catalog), catalog.kmeans_model(), workspace
    ).result()


def stream_ledger_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly purchases, cash advances and payments per holder from the ledger stream."""
    entries = read_parquet_stream(
        spark, Catalog(spark, data_dir).path("card_ledger"), LEDGER_SCHEMA
    )
    return live_tables.track_monthly_activity(
        entries, Workspace.fresh(spark, "activity")
    ).result()


def _read_snapshot_stream(catalog: Catalog) -> DataFrame:
    return read_parquet_stream(
        catalog.spark, catalog.path("card_snapshots"), SNAPSHOT_SCHEMA
    )
