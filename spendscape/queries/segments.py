"""Queries that profile segments and identify underspending holders."""

from pyspark.sql import DataFrame, SparkSession

from spendscape.models import ModelPair
from spendscape.operators import profiles, spending
from spendscape.operators.sampling import sample_per_group
from spendscape.plans.questions import (
    fit_and_summarize_segments,
    answer_spending_questions,
)
from spendscape.plans.rules import explain_segments
from spendscape.plans.segmentation import fit_model_pair
from spendscape.queries.inputs import holders_by_model, kmeans_holders, usable_holders
from spendscape.schema import FEATURES, KEY
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace

PLOTTED_ROWS_PER_SEGMENT = 1_000


def spending_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit new segments, rank them by spend and count the underspenders in each."""
    return answer_spending_questions(Catalog(spark, data_dir).table("card_holders"))


def fitted_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models and report each segment's spending rank, bands and underspenders."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return fit_and_summarize_segments(holders, Workspace.fresh(spark, "fitted-answers"))


def segment_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate k-means segments with threshold rules and count correct predictions per rule."""
    scored = kmeans_holders(Catalog(spark, data_dir))
    return explain_segments(scored, Workspace.fresh(spark, "segment-rules")).drop(
        "rule"
    )


def top_spending_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stored model's segments by their holders' purchases."""
    return spending.rank_segments(holders_by_model(Catalog(spark, data_dir)))


def high_limit_low_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders in the top quartile by credit limit and the bottom quartile by purchases."""
    return _underspenders(Catalog(spark, data_dir), "credit_limit")


def high_balance_low_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders in the top quartile by balance and the bottom quartile by purchases."""
    return _underspenders(Catalog(spark, data_dir), "balance")


def segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-segment 2D histograms of credit limit and balance against purchases."""
    catalog = Catalog(spark, data_dir)
    return _scatter_grid(usable_holders(catalog), catalog.both_models())


def fitted_segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ``segment_grid`` histograms with newly fitted models instead of stored ones."""
    holders = usable_holders(Catalog(spark, data_dir))
    return _scatter_grid(holders, fit_model_pair(holders))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's centre and range for every feature, in original units."""
    catalog = Catalog(spark, data_dir)
    return profiles.profile_segments(
        catalog.both_models().score(usable_holders(catalog)), FEATURES
    )


def segment_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's purchase, credit limit and balance ranges, banded from low to high."""
    scored = holders_by_model(Catalog(spark, data_dir))
    return profiles.assign_segment_bands(
        scored, ["purchases", "credit_limit", "balance"]
    )


def segment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by how well they separate each model's segments."""
    return profiles.rank_features(holders_by_model(Catalog(spark, data_dir)), FEATURES)


def approx_segment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate feature percentiles per k-means segment and overall (segment -1)."""
    return profiles.approx_percentiles(
        kmeans_holders(Catalog(spark, data_dir)), FEATURES
    )


def top_spenders_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 spenders in each k-means segment and their share of its purchases."""
    return spending.top_spenders(kmeans_holders(Catalog(spark, data_dir)))


def segment_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten holders nearest to each k-means centre."""
    scored = kmeans_holders(Catalog(spark, data_dir))
    return spending.find_representative_holders(
        scored, ["balance", "purchases", "credit_limit"]
    )


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an equal-sized random sample from each k-means segment for plotting."""
    scored = kmeans_holders(Catalog(spark, data_dir))
    plot_data = scored.select("segment", KEY, "credit_limit", "balance", "purchases")
    return sample_per_group(plot_data, ["segment"], PLOTTED_ROWS_PER_SEGMENT)


def _scatter_grid(holders: DataFrame, models: ModelPair) -> DataFrame:
    ranges = profiles.column_ranges(holders, ["credit_limit", "balance", "purchases"])
    return profiles.bin_scatter(models.score_by_model(holders), ranges, "purchases")


def _underspenders(catalog: Catalog, capacity_col: str) -> DataFrame:
    holders = usable_holders(catalog)
    underspenders = holders.filter(
        spending.underspending_conditions(holders, [capacity_col])[capacity_col]
    )
    scored = catalog.both_models().score(underspenders)
    return scored.select(
        KEY, capacity_col, "purchases", "kmeans_segment", "gmm_segment"
    )
