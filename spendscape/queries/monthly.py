"""Queries that track holders, segments and features across monthly snapshots."""

from pyspark.sql import DataFrame, SparkSession

from spendscape.operators import timeline
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.drift import measure_drift
from spendscape.plans import upkeep
from spendscape.queries.inputs import kmeans_snapshots, usable_holders
from spendscape.schema import FEATURES
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace


def holder_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into the holder table, keeping the latest record per holder."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "holder-upkeep")
    upkeep.init_current_holders(catalog.table("card_holders"), workspace)
    return upkeep.upsert_current_holders(
        catalog.table("card_snapshots"), workspace
    ).drop("issued_at")


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each holder's segment history with validity intervals (SCD Type 2)."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "history")
    return upkeep.merge_history(
        catalog.table("card_snapshots"), catalog.kmeans_model(), workspace
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count segment transitions between each holder's successive periods."""
    scored = kmeans_snapshots(Catalog(spark, data_dir))
    return timeline.count_segment_transitions(
        timeline.get_latest_versions(scored, ["segment"])
    )


def segment_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the monthly segment mix by card program, by tier and overall."""
    catalog = Catalog(spark, data_dir)
    scored = kmeans_snapshots(catalog)
    deduped = timeline.get_latest_versions(
        scored, ["program_id", "segment", "purchases"]
    )
    return timeline.segment_mix(deduped, catalog.table("card_programs"))


def approx_segment_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's all-time distinct holder count, per program and overall."""
    return timeline.estimate_distinct_holders(
        kmeans_snapshots(Catalog(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's monthly drift, using the holder table as the baseline."""
    catalog = Catalog(spark, data_dir)
    deduped = timeline.get_latest_versions(
        filter_usable_rows(catalog.table("card_snapshots")), FEATURES
    )
    return measure_drift(usable_holders(catalog), deduped, FEATURES, by="period_end")


def persistent_underspenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holders with a high limit and low purchases for three or more consecutive periods."""
    snapshots = filter_usable_rows(Catalog(spark, data_dir).table("card_snapshots"))
    deduped = timeline.get_latest_versions(snapshots, ["credit_limit", "purchases"])
    return timeline.find_persistent_underspenders(deduped)
