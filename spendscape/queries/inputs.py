"""Input DataFrames shared across queries."""

from pyspark.sql import DataFrame

from spendscape.operators.cleaning import filter_usable_rows
from spendscape.sources.catalog import Catalog


def usable_holders(catalog: Catalog) -> DataFrame:
    """Return the holders that have an ID and finite values for all features."""
    return filter_usable_rows(catalog.table("card_holders"))


def kmeans_holders(catalog: Catalog) -> DataFrame:
    """Score the usable holders with the stored k-means model."""
    return catalog.kmeans_model().score(usable_holders(catalog))


def gmm_holders(catalog: Catalog) -> DataFrame:
    """Score the usable holders with the stored GMM."""
    return catalog.gmm_model().score(usable_holders(catalog))


def holders_by_model(catalog: Catalog) -> DataFrame:
    """Return one row per usable holder and stored ``model``, with the assigned ``segment``."""
    return catalog.both_models().score_by_model(usable_holders(catalog))


def kmeans_snapshots(catalog: Catalog) -> DataFrame:
    """Score all usable monthly snapshots with the stored k-means model."""
    return catalog.kmeans_model().score(
        filter_usable_rows(catalog.table("card_snapshots"))
    )
