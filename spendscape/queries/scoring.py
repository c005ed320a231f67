"""Queries that score rows with a stored or newly saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get

from spendscape.functions.scores import zero_if_negligible
from spendscape.operators import outliers
from spendscape.plans import scoring
from spendscape.queries.inputs import gmm_holders, usable_holders
from spendscape.schema import KEY
from spendscape.sources.catalog import Catalog
from spendscape.sources.workspace import Workspace

_NEGLIGIBLE_PROBABILITY = 1e-12


def kmeans_assign_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usable holders to the nearest stored centre and export them partitioned by segment."""
    catalog = Catalog(spark, data_dir)
    exported = scoring.export_by_segment(
        catalog.table("card_holders"),
        catalog.kmeans_model(),
        Workspace.fresh(spark, "export"),
    )
    return exported.select(KEY, "pc1", "pc2", "segment", "squared_distance")


def gmm_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable holder's segment probabilities under the stored GMM."""
    catalog = Catalog(spark, data_dir)
    model = catalog.gmm_model()
    probabilities = [
        zero_if_negligible(
            get("probabilities", segment), _NEGLIGIBLE_PROBABILITY
        ).alias(f"p{segment}")
        for segment in range(model.clustering.k)
    ]
    return model.score(usable_holders(catalog)).select(KEY, *probabilities, "segment")


def impute_and_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holders that cleaning would drop, imputing missing values with medians."""
    catalog = Catalog(spark, data_dir)
    scored = scoring.impute_and_score(
        catalog.table("card_holders"), catalog.kmeans_model()
    )
    return scored.select(KEY, "filled_count", "pc1", "pc2", "segment")


def train_save_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a k-means model on the holders, then use it to score the monthly snapshots."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.fresh(spark, "train-and-score")
    model_dir = scoring.train_and_save(
        catalog.table("card_holders"), "kmeans", workspace
    )
    scored = scoring.score_feed(catalog.table("card_snapshots"), model_dir, workspace)
    return scored.select(
        "snapshot_id", KEY, "pc1", "pc2", "segment", "center_1", "center_2"
    )


def gmm_unusual_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of holders with the lowest density under the stored GMM."""
    scored = gmm_holders(Catalog(spark, data_dir))
    return outliers.find_low_density_rows(
        scored.select(KEY, "pc1", "pc2", "log_density", "segment")
    )


def gmm_borderline_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holders with a low-confidence GMM assignment and their two most likely segments."""
    scored = gmm_holders(Catalog(spark, data_dir))
    return outliers.find_low_confidence_rows(
        scored.select(KEY, "segment", "probabilities")
    )
