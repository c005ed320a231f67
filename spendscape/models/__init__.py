"""Fitted models. Each holds a small set of parameters and scores rows with native Spark expressions."""

from spendscape.models.centers import Centers
from spendscape.models.mixture import Mixture
from spendscape.models.moments import Moments
from spendscape.models.projection import Projection
from spendscape.models.segmenter import Clustering, ModelPair, Segmenter

__all__ = [
    "Centers",
    "Clustering",
    "Mixture",
    "ModelPair",
    "Moments",
    "Projection",
    "Segmenter",
]
