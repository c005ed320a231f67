"""Queries that build summaries and segments from raw card transactions."""

from pyspark.sql import DataFrame, SparkSession

from spendscape.operators.ledger import purchases_by_segment, rolling_activity
from spendscape.plans.from_ledger import segment_ledger, store_summaries
from spendscape.queries.inputs import kmeans_holders
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace


def ledger_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger entries into holder features per account and half-year."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "ledger-summaries")
    return store_summaries(
        catalog.table("card_ledger"), catalog.table("card_accounts"), workspace
    )


def ledger_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the half-year summaries and assign each summary to a segment."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "ledger-segments")
    return segment_ledger(
        catalog.table("card_ledger"), catalog.table("card_accounts"), workspace
    )


def ledger_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling six-month purchases and cash advances per holder and month."""
    return rolling_activity(Catalog(spark, data_dir).table("card_ledger"))


def segment_later_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate actual purchases per segment in the months after segmentation."""
    catalog = Catalog(spark, data_dir)
    return purchases_by_segment(catalog.table("card_ledger"), kmeans_holders(catalog))
