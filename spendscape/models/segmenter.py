"""End-to-end models that map raw features to segments."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendscape.errors import ModelMismatchError
from spendscape.functions.sql import quote
from spendscape.models.centers import Centers
from spendscape.models.mixture import Mixture
from spendscape.models.projection import Projection

Clustering = Centers | Mixture


@dataclass(frozen=True)
class Segmenter:
    """A projection and the clustering model fitted to the projected points."""

    projection: Projection
    clustering: Clustering

    def score(self, df: DataFrame) -> DataFrame:
        """Append each row's coordinates, its ``segment`` and the clustering's other outputs."""
        return self.clustering.assign(
            self.projection.project(df), self.projection.columns
        )

    def to_dict(self) -> dict:
        """Return the parameters as a JSON-serializable dict."""
        return {**self.projection.to_dict(), **self.clustering.to_dict()}

    @classmethod
    def from_dict(cls, data: dict) -> "Segmenter":
        """Deserialize a segmenter from the output of ``to_dict``."""
        clustering_cls = Centers if "centers" in data else Mixture
        return cls(Projection.from_dict(data), clustering_cls.from_dict(data))


@dataclass(frozen=True)
class ModelPair:
    """K-means centres and a Gaussian mixture that share a projection, for comparison reports."""

    projection: Projection
    centers: Centers
    mixture: Mixture

    @classmethod
    def of(cls, kmeans: Segmenter, gmm: Segmenter) -> "ModelPair":
        """Pair two models that were fitted to the same projected points."""
        if kmeans.projection.to_dict() != gmm.projection.to_dict():
            raise ModelMismatchError(
                "the two models do not share a projection; fit them together"
            )
        return cls(kmeans.projection, kmeans.clustering, gmm.clustering)

    def score(self, df: DataFrame) -> DataFrame:
        """Append both models' outputs, prefixed ``kmeans_`` and ``gmm_``."""
        columns = self.projection.columns
        kmeans_df = self.centers.assign(self.projection.project(df), columns, "kmeans_")
        return self.mixture.assign(kmeans_df, columns, "gmm_")

    def score_by_model(self, df: DataFrame) -> DataFrame:
        """Return each row once per ``model`` (``kmeans`` or ``gmm``), with its ``segment``."""
        return self.by_model(self.score(df), df.columns)

    @staticmethod
    def by_model(scored_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Unpivot ``score`` output to the ``score_by_model`` format, retaining ``keep_cols``."""
        stack_expr = (
            "stack(2, 'kmeans', kmeans_segment, 'gmm', gmm_segment) AS (model, segment)"
        )
        return scored_df.selectExpr(*map(quote, keep_cols), stack_expr)
