"""Catalog of the card issuer's tables, each stored as ``<name>.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendscape.models import Centers, Mixture, ModelPair, Projection, Segmenter
from spendscape.settings import DEFAULTS
from spendscape.sources import presets

# Explicit schemas avoid a schema inference job for each of these small tables.
_SETTINGS_SCHEMAS = {
    "feature_specs": (
        "feature string, slot bigint, min_value double, max_value double, "
        "divisor double, load_1 double, load_2 double"
    ),
    "preset_centers": "k bigint, segment bigint, center_1 double, center_2 double",
    "preset_gaussians": (
        "segment bigint, weight double, mean_1 double, mean_2 double, "
        "var_1 double, cov_12 double, var_2 double"
    ),
}


@dataclass(frozen=True)
class Catalog:
    """Reader for the tables and stored models under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        reader = self.spark.read
        if name in _SETTINGS_SCHEMAS:
            reader = reader.schema(_SETTINGS_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def feature_ranges(self) -> dict[str, tuple[float, float | None]]:
        """Return the documented (min, max) bounds of each feature."""
        return presets.feature_ranges(self.table("feature_specs"))

    def projection(self) -> Projection:
        """Load the PCA projection used by the stored models."""
        return presets.load_projection(self.table("feature_specs"))

    def centers_by_k(self) -> dict[int, Centers]:
        """Load the stored k-means centres, keyed by k."""
        return presets.load_centers(self.table("preset_centers"))

    def mixture(self) -> Mixture:
        """Load the stored Gaussian mixture."""
        return presets.load_mixture(self.table("preset_gaussians"))

    def kmeans_model(self, k: int = DEFAULTS.k) -> Segmenter:
        """Load the stored k-means model with its projection, for scoring raw features."""
        return Segmenter(self.projection(), self.centers_by_k()[k])

    def gmm_model(self) -> Segmenter:
        """Load the stored GMM with its projection, for scoring raw features."""
        return Segmenter(self.projection(), self.mixture())

    def both_models(self, k: int = DEFAULTS.k) -> ModelPair:
        """Load the stored k-means model and GMM with their shared projection."""
        return ModelPair(self.projection(), self.centers_by_k()[k], self.mixture())
