"""Jobs that validate segments on held-out data.

There are no ground-truth labels, so holdout validation measures stability. Labels from a fit on
all rows are the reference, and labels from a refit on the training rows are the predictions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, expr, rank

from spendscape.functions.scores import to_binary_class
from spendscape.models import Centers, Clustering
from spendscape.operators.agreement import (
    find_best_matching,
    count_overlaps,
    align_overlaps,
    binary_scores_table,
)
from spendscape.operators.passes import Points, cached_points
from spendscape.operators.sampling import TRAIN, assign_split_by_row
from spendscape.operators.shared_passes import map_with_shared_passes
from spendscape.operators.solvers import METHODS, fit_clustering, fit_side_by_side
from spendscape.operators.spending import segments_by_mean
from spendscape.plans.segmentation import training_rows
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.scratch import discarding_intermediates, materialize
from spendscape.sources.workspace import Workspace

_METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "precision": "precision_score",
    "recall": "recall_score",
    "f1": "f1_score",
}


@dataclass(frozen=True)
class Split:
    """Projected ``rows`` with a materialized train/test ``side``, and their coordinate columns."""

    rows: DataFrame
    columns: list[str]

    @classmethod
    def draw(
        cls, projected_df: DataFrame, columns: list[str], settings: Settings
    ) -> "Split":
        """Assign rows to train or test, materializing the split so it is stable across reads."""
        side = assign_split_by_row(settings.train_share, settings.split_seed)
        return cls(materialize(projected_df.withColumn("side", side)), columns)


@dataclass(frozen=True, eq=False)
class Holdout:
    """A full fit, a refit on the training rows, and their train and test contingency matrices."""

    full: Clustering
    refit: Clustering
    train_overlaps: np.ndarray
    test_overlaps: np.ndarray

    @property
    def matching(self) -> tuple[int, ...]:
        """The mapping from refit to full-fit segment IDs, computed on training rows only."""
        return find_best_matching(self.train_overlaps)

    @property
    def matched_test_overlaps(self) -> np.ndarray:
        """``test_overlaps`` with the refit's segment IDs aligned to those of the full fit."""
        return align_overlaps(self.test_overlaps, self.matching)

    def label(self, split: Split) -> DataFrame:
        """Add ``label``, ``prediction`` and their binary classes (segment 0 vs. the rest).

        Also adds the predicted centre for k-means, or both fits' probabilities for a mixture.
        """
        df = self.full.assign(split.rows, split.columns, "label_")
        df = self.refit.assign(df, split.columns, "prediction_")
        if isinstance(self.refit, Centers):
            df = self.refit.attach(df, "prediction_segment")
            extras = self.refit.columns
        else:
            extras = [
                expr(f"{f}_probabilities AS {f}_probs") for f in ("label", "prediction")
            ]
        label = col("label_segment")
        prediction = col("prediction_segment")
        return df.select(
            *split.rows.columns,
            label.alias("label"),
            prediction.alias("prediction"),
            *extras,
            to_binary_class(label).alias("label_class"),
            to_binary_class(prediction).alias("predicted_class"),
        )


def refit_on_training_rows(
    models: Mapping[str, Clustering],
    all_points: Points,
    split: Split,
    settings: Settings,
) -> dict[str, Holdout]:
    """Compare each model fitted on ``all_points`` with a refit on the training rows."""

    def train(train_points: Points, method: str) -> tuple[Clustering, np.ndarray]:
        refit = fit_clustering(train_points, method, settings).model
        return refit, count_overlaps(train_points, models[method], [refit])[0]

    with cached_points(
        split.rows.filter(col("side") == TRAIN), split.columns
    ) as points:
        refits = map_with_shared_passes(points, train, models)

    def evaluate(full_points: Points, method: str) -> Holdout:
        refit, train_overlaps = refits[method]
        (total_overlaps,) = count_overlaps(full_points, models[method], [refit])
        return Holdout(
            models[method], refit, train_overlaps, total_overlaps - train_overlaps
        )

    return map_with_shared_passes(all_points, evaluate, models)


def run_holdout(
    df: DataFrame, method: str, workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label every usable row with both fits of ``method`` and report the test set scores.

    Segment IDs are not aligned between the two fits.
    """
    split, holdouts = _fit_twice(df, [method], [settings.key], settings)
    cases = {(method,): (holdouts[method].test_overlaps, 0)}
    scores_df = binary_scores_table(workspace.spark, cases, "model string")
    workspace.report(f"{method}_holdout_scores", scores_df.first().asDict())
    return holdouts[method].label(split)


@discarding_intermediates()
def score_with_and_without_matching(
    df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both methods' one-vs-rest holdout scores for segment 0, before and after alignment.

    A low score that recovers after alignment indicates only label switching: the two fits
    numbered their segments differently.
    """
    _, holdouts = _fit_twice(df, METHODS, [], settings)
    cases = {}
    for method, holdout in holdouts.items():
        cases[method, False] = holdout.test_overlaps, 0
        cases[method, True] = holdout.matched_test_overlaps, 0
    return binary_scores_table(df.sparkSession, cases, "model string, aligned boolean")


@discarding_intermediates()
def compare_models(
    df: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    spend_col: str = "purchases",
) -> DataFrame:
    """Rank k-means and the mixture on each metric, using the same holdout set.

    Segment IDs are aligned first, and the mappings are reported. The segment with the lowest
    mean of ``spend_col`` is the negative class.
    """
    split, holdouts = _fit_twice(df, METHODS, [spend_col], settings)
    workspace.report(
        "segment_matching", {m: holdout.matching for m, holdout in holdouts.items()}
    )
    cases = {}
    for method, holdout in holdouts.items():
        rows_used = holdout.train_overlaps.sum() + holdout.test_overlaps.sum()
        neg_label = segments_by_mean(
            holdout.full.assign(split.rows, split.columns), spend_col
        )[0]
        cases[method, rows_used] = holdout.matched_test_overlaps, neg_label
    count_cols = ["rows_used", "tp", "tn", "fp", "fn"]
    metric_cols = [
        col(column).alias(metric) for metric, column in _METRIC_COLUMNS.items()
    ]
    window = Window.partitionBy("metric").orderBy(desc_nulls_last("score"))
    return (
        binary_scores_table(workspace.spark, cases, "model string, rows_used bigint")
        .unpivot(["model", *count_cols], metric_cols, "metric", "score")
        .select(
            "model",
            "metric",
            *count_cols,
            "score",
            rank().over(window).alias("score_rank"),
        )
    )


def _fit_twice(
    df: DataFrame,
    methods: Sequence[str],
    passthrough_cols: Sequence[str],
    settings: Settings,
) -> tuple[Split, dict[str, Holdout]]:
    usable_df, projection = training_rows(df, settings)
    projected_df = projection.project(usable_df).select(
        *passthrough_cols, *projection.columns
    )
    split = Split.draw(projected_df, projection.columns, settings)
    with cached_points(split.rows, split.columns) as points:
        models = fit_side_by_side(points, methods, settings)
        return split, refit_on_training_rows(models, points, split, settings)
