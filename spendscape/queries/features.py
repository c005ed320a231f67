"""Queries for feature statistics, scaling and PCA."""

from pyspark.sql import DataFrame, SparkSession

from spendscape.operators import features, statistics
from spendscape.operators.outliers import find_largest_residuals
from spendscape.operators.sampling import assign_split_by_key
from spendscape.plans.segmentation import prepare_features
from spendscape.queries.inputs import usable_holders
from spendscape.schema import FEATURES, KEY
from spendscape.settings import DEFAULTS
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature, including spread and skewness."""
    return statistics.describe_features(
        usable_holders(Catalog(spark, data_dir)), FEATURES
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations for each pair of features."""
    return statistics.correlate_features(
        usable_holders(Catalog(spark, data_dir)), FEATURES
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable holder's raw, scaled and projected feature vectors as arrays."""
    holders = Catalog(spark, data_dir).table("card_holders")
    return prepare_features(holders, Workspace.fresh(spark, "features"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the usable holders' features to unit standard deviation, without centring."""
    holders = usable_holders(Catalog(spark, data_dir))
    return features.fit_projection(holders, FEATURES).scale(holders)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each usable holder onto the first two principal components."""
    holders = usable_holders(Catalog(spark, data_dir))
    projection = features.fit_projection(holders, FEATURES)
    return projection.project(holders).select(KEY, *projection.columns)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's loadings on the first two principal components."""
    moments = features.feature_moments(
        usable_holders(Catalog(spark, data_dir)), FEATURES
    )
    return features.loadings_table(spark, moments).drop("row_count", "mean")


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance per component, showing how much is lost by keeping only two."""
    moments = features.feature_moments(
        usable_holders(Catalog(spark, data_dir)), FEATURES
    )
    return features.explained_variance(spark, moments)


def pca_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 holders with the largest reconstruction error under two-component PCA."""
    holders = usable_holders(Catalog(spark, data_dir))
    return find_largest_residuals(
        holders, KEY, features.feature_moments(holders, FEATURES)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 70/30 train/test split, keeping each holder's rows together."""
    split = assign_split_by_key(KEY, DEFAULTS.train_share, DEFAULTS.split_seed)
    return usable_holders(Catalog(spark, data_dir)).select(
        KEY, "purchases", split.alias("side")
    )
