"""Out-of-fold segment assignment using k-fold cross-validation.

Unlike a plain hold-out test, the scaler and the projection are refitted too, so nothing about a
held-out row leaks into the model that scores it.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit

from spendscape.functions import kernels, sql
from spendscape.functions.frames import with_sql_columns
from spendscape.models import Centers, Moments, Projection
from spendscape.models.centers import assign_nearest
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.features import moments_by_label
from spendscape.operators.passes import cached_points
from spendscape.operators.sampling import assign_fold_by_key
from spendscape.operators.shared_passes import fit_subsets
from spendscape.operators.solvers import fit_clustering
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.scratch import materialize
from spendscape.sources.workspace import Workspace


def cross_validate(
    df: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    n_folds: int = 5,
    spend_col: str = "purchases",
) -> DataFrame:
    """Label each usable row with a k-means model trained on the other folds.

    Rows with the same key share a fold. Every model numbers its segments by ascending mean of
    ``spend_col``, which makes them comparable across folds. The ``fold_distances`` report gives
    each model's mean squared distance on its training and held-out rows.

    The wide table is scanned only twice: to compute per-fold moments, and to materialize each
    row's coordinates under every fold's projection. All models are then fitted in shared passes.
    """
    usable_df = filter_usable_rows(df, settings.key, settings.features)
    usable_df = usable_df.withColumn(
        "fold", assign_fold_by_key(settings.key, n_folds, settings.split_seed)
    )
    fold_moments = moments_by_label(usable_df, settings.features, "fold", n_folds)
    for fold in range(n_folds):
        train_moments = sum(
            fold_moments[:fold] + fold_moments[fold + 1 :],
            Moments.empty(settings.features),
        )
        projection = Projection.from_moments(train_moments, settings.axes)
        usable_df = projection.project(usable_df, prefix=f"fold{fold}_")
    base_cols = [settings.key, "fold", spend_col]
    columns = projection.columns
    cols_by_fold = [
        [f"fold{fold}_{name}" for name in columns] for fold in range(n_folds)
    ]
    coordinate_cols = [name for fold_cols in cols_by_fold for name in fold_cols]
    projected_df = materialize(usable_df.select(*base_cols, *coordinate_cols))

    train_subsets = [
        (
            projected_df.filter(col("fold") != fold).select(*fold_cols),
            partial(kernels.outside_fold, fold=fold, axes=len(fold_cols)),
        )
        for fold, fold_cols in enumerate(cols_by_fold)
    ]
    with cached_points(projected_df, [*coordinate_cols, "fold"]) as points:
        models = fit_subsets(
            points, train_subsets, lambda p: fit_clustering(p, "kmeans", settings).model
        )

    models, distances = _evaluate_fold_models(
        projected_df, models, cols_by_fold, columns, spend_col
    )
    workspace.report("fold_distances", distances)
    scored_df = _assign_segments(
        projected_df.withColumn("model", col("fold")), models, cols_by_fold, columns
    )
    center_exprs = {
        name: sql.item_at(
            "model",
            (_pick_number_sql("segment", m.coordinates[:, axis]) for m in models),
        )
        for axis, name in enumerate(models[0].columns)
    }
    return with_sql_columns(scored_df, center_exprs).select(
        *base_cols, *columns, "segment", *center_exprs
    )


def _evaluate_fold_models(
    projected_df: DataFrame,
    models: list[Centers],
    cols_by_fold: list[list[str]],
    columns: list[str],
    spend_col: str,
) -> tuple[list[Centers], list[dict]]:
    """Return the renumbered models and their training and held-out mean squared distances.

    Segments are renumbered by ascending mean of ``spend_col`` on the training rows.
    """
    exploded_df = projected_df.withColumn(
        "model", explode(lit(list(range(len(models)))))
    )
    segment_stats = (
        _assign_segments(exploded_df, models, cols_by_fold, columns)
        .groupBy("model", "segment", expr("fold != model AS trains"))
        .agg(
            count("*").alias("rows"),
            F.sum("squared_distance").alias("cost"),
            avg(spend_col).alias("spend"),
        )
        .collect()
    )

    def mean_squared_distance(stats: list) -> float | None:
        return (
            sum(row.cost for row in stats) / sum(row.rows for row in stats)
            if stats
            else None
        )

    renumbered_models, distances = [], []
    for fold, model in enumerate(models):
        train_stats = [row for row in segment_stats if row.model == fold and row.trains]
        held_out_stats = [
            row for row in segment_stats if row.model == fold and not row.trains
        ]
        sorted_stats = sorted(train_stats, key=lambda row: (row.spend, row.segment))
        renumbered_models.append(
            model.renumbered([row.segment for row in sorted_stats])
        )
        distances.append(
            {
                "fold": fold,
                "training": mean_squared_distance(train_stats),
                "held_out": mean_squared_distance(held_out_stats),
            }
        )
    return renumbered_models, distances


def _assign_segments(
    df: DataFrame,
    models: list[Centers],
    cols_by_fold: list[list[str]],
    columns: list[str],
) -> DataFrame:
    """Add each row's coordinates and nearest centre, selecting the model by column ``model``."""
    point_exprs = {
        name: sql.item_at("model", source_cols)
        for name, *source_cols in zip(columns, *cols_by_fold)
    }
    centers_by_segment = zip(*(model.coordinates for model in models))
    center_exprs = [
        [_pick_number_sql("model", values) for values in zip(*centers)]
        for centers in centers_by_segment
    ]
    return assign_nearest(with_sql_columns(df, point_exprs), columns, center_exprs)


def _pick_number_sql(index: str, values: Iterable[float]) -> str:
    return sql.item_at(index, map(sql.number, values))
