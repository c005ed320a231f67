"""Customer segmentation on Spark: clean, scale, project, cluster, validate and report."""

from spendscape.errors import (
    InputError,
    MissingColumnsError,
    NotConvergedError,
    NotEnoughDataError,
)
from spendscape.models import Centers, Mixture, Projection, Segmenter
from spendscape.plans.full_run import run_segmentation
from spendscape.plans.segmentation import (
    choose_k,
    fit_segmenter,
    label_rows,
    segment_table,
)
from spendscape.settings import Settings
from spendscape.sources.workspace import Workspace

__all__ = [
    "Centers",
    "InputError",
    "MissingColumnsError",
    "Mixture",
    "NotConvergedError",
    "NotEnoughDataError",
    "Projection",
    "Segmenter",
    "Settings",
    "Workspace",
    "choose_k",
    "fit_segmenter",
    "label_rows",
    "run_segmentation",
    "segment_table",
]
