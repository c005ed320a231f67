"""Data quality checks for the segmentation inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from spendscape.operators import cleaning, quality
from spendscape.operators.export_checks import infer_column_types
from spendscape.plans.full_run import PREVIEW_ROWS
from spendscape.plans.ingest import quarantine_export
from spendscape.schema import FEATURES, KEY
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types and flag features inferred as non-numeric."""
    return infer_column_types(Catalog(spark, data_dir).table("card_csv_lines"))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines and return them with their location and rejection reason."""
    lines = Catalog(spark, data_dir).table("card_csv_lines")
    return quarantine_export(lines, Workspace.fresh(spark, "quarantine")).rejected


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first few holders, ordered by ID."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return holders.orderBy(*map(asc_nulls_last, holders.columns)).limit(PREVIEW_ROWS)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holder rows before and after dropping those with missing values."""
    return cleaning.row_counts(Catalog(spark, data_dir).table("card_holders"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the holder table."""
    return quality.profile_columns(Catalog(spark, data_dir).table("card_holders"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop holder rows with missing values and write a row count report."""
    holders = Catalog(spark, data_dir).table("card_holders")
    counts = cleaning.row_counts(holders).first()
    Workspace.fresh(spark, "cleaning").report("row_counts", counts.asDict())
    return cleaning.drop_incomplete(holders)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and holder spending across missing-value patterns."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return quality.profile_missing_patterns(holders, ["purchases", "credit_limit"])


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate holder IDs, ignoring surrounding whitespace and case."""
    return quality.find_duplicate_keys(
        Catalog(spark, data_dir).table("card_holders"), KEY, FEATURES
    )


def range_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every feature value outside its documented range."""
    catalog = Catalog(spark, data_dir)
    return quality.find_range_violations(
        catalog.table("card_holders"), KEY, catalog.feature_ranges()
    )
