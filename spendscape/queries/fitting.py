"""Queries that fit new models and refresh stored ones."""

from pyspark.sql import DataFrame, SparkSession

from spendscape.operators.features import expand_array_column
from spendscape.plans import exploration, refresh, segmentation
from spendscape.schema import KEY
from spendscape.settings import Settings
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace

EMBEDDING_SIZE = 64

_KMEANS_OUTPUTS = ("pc1", "pc2", "segment", "center_1", "center_2")


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=3 and return each cluster's centre, size and cost."""
    return exploration.describe_centers(Catalog(spark, data_dir).table("card_holders"))


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a k-means model and assign each usable holder to a segment."""
    holders = Catalog(spark, data_dir).table("card_holders")
    model = segmentation.fit_segmenter(holders, "kmeans")
    return segmentation.label_rows(holders, model).select(KEY, *_KMEANS_OUTPUTS)


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means cost and silhouette for k from 2 to 9, and the best k by each metric."""
    return segmentation.choose_k(Catalog(spark, data_dir).table("card_holders"))


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with ten random seeds and compare each fit with the lowest-cost one."""
    return exploration.compare_seeds(Catalog(spark, data_dir).table("card_holders"))


def kmeans_unreduced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the scaled features without PCA and return the centres in original units."""
    return exploration.fit_without_pca(Catalog(spark, data_dir).table("card_holders"))


def sampled_kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on a random sample and evaluate the centres on all holders."""
    return exploration.fit_on_sample(Catalog(spark, data_dir).table("card_holders"))


def gmm_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-component GMM and return each component's weight, mean and covariance."""
    return exploration.describe_mixture(Catalog(spark, data_dir).table("card_holders"))


def gmm_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GMMs with 2 to 9 components and select the best k by penalised likelihood."""
    return segmentation.choose_mixture_k(Catalog(spark, data_dir).table("card_holders"))


def embedding_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scaling, PCA and k-means pipeline on 64-dimensional embeddings."""
    embeddings = Catalog(spark, data_dir).table("embeddings")
    df, features = expand_array_column(embeddings, "embedding", EMBEDDING_SIZE)
    settings = Settings(key="vec_id", features=features, axes=2, k=3)
    model = segmentation.fit_segmenter(df, "kmeans", settings)
    labels = segmentation.label_rows(df, model, settings.key).select(
        "vec_id", *_KMEANS_OUTPUTS
    )
    return Workspace.fresh(spark, "embeddings").publish("embedding_segments", labels)


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means on the current holders for every k, warm-starting from the stored centres."""
    catalog = Catalog(spark, data_dir)
    return refresh.refresh_stored_centers(
        catalog.table("card_holders"),
        catalog.projection(),
        list(catalog.centers_by_k().values()),
        Workspace.fresh(spark, "kmeans-refresh"),
    )


def gmm_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the stored GMM on the current holders and report each of ten EM iterations."""
    catalog = Catalog(spark, data_dir)
    iterations = refresh.refresh_stored_mixture(
        catalog.table("card_holders"),
        catalog.gmm_model(),
        Workspace.fresh(spark, "gmm-refresh"),
    )
    return iterations.withColumnRenamed("iteration", "round_no")


def kmeans_per_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the three k-means centres separately for each card program."""
    catalog = Catalog(spark, data_dir)
    return refresh.refit_per_program(
        catalog.table("card_snapshots"), catalog.kmeans_model()
    )


def kmeans_monthly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the three k-means centres for each month, warm-starting from the previous month."""
    catalog = Catalog(spark, data_dir)
    return refresh.refit_month_by_month(
        catalog.table("card_snapshots"),
        catalog.kmeans_model(),
        Workspace.fresh(spark, "monthly"),
    )
