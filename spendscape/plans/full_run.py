"""End-to-end pipeline for a CSV path: clean, project, sweep k, fit both models and validate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spendscape.models import Centers, Clustering, Segmenter
from spendscape.operators.agreement import binary_scores_table
from spendscape.operators.passes import Points, cached_points
from spendscape.operators.sampling import TEST
from spendscape.operators.selection import kmeans_curves
from spendscape.operators.solvers import METHODS, fit_clustering, fit_each_k
from spendscape.plans.ingest import read_holders, store_complete_rows
from spendscape.plans.segmentation import publish_segments, training_rows
from spendscape.plans.validation import Split, refit_on_training_rows
from spendscape.session import run_concurrently
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.scratch import discarding_intermediates
from spendscape.sources.workspace import Workspace

PREVIEW_ROWS = 3


@discarding_intermediates()
def run_segmentation(
    csv_path: str,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    infer_schema: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Segment the customers in ``csv_path`` with k-means and with a Gaussian mixture.

    Saves both models and their labelled tables. Reports the schema and first rows after each
    stage, the row counts, the cost and silhouette per ``k``, and both models' parameters.

    Returns:
        One row per model with the row counts and the one-vs-rest holdout scores for segment 0.
        Segment IDs are not aligned between the two fits; use ``compare_models`` for that.

    Raises:
        NotEnoughDataError: Too few rows remain after cleaning.
    """
    raw_df = read_holders(csv_path, workspace, infer_schema, by_name)
    _report_stage("loaded", raw_df, workspace)
    complete_df = store_complete_rows(raw_df, workspace)
    _report_stage("cleaned", complete_df, workspace)

    usable_df, projection = training_rows(complete_df, settings)
    vectors_df = projection.vectorize(usable_df)
    _report_stage("vectorized", vectors_df.drop(*settings.features), workspace)

    columns = projection.columns
    split = Split.draw(vectors_df.select(settings.key, *columns), columns, settings)
    with cached_points(split.rows, columns) as points:

        def fit_model(method: str) -> Clustering:
            if method == "kmeans":
                return _sweep_kmeans(points, workspace, settings)
            return fit_clustering(points, method, settings).model

        models = run_concurrently(workspace.spark, fit_model, METHODS)
        holdouts = refit_on_training_rows(models, points, split, settings)

    def publish_results(method: str) -> None:
        model = Segmenter(projection, models[method])
        labelled_df = publish_segments(
            complete_df, model, method, workspace, settings.key
        )
        _report_stage(f"{method}_labelled", labelled_df, workspace)
        test_df = holdouts[method].label(split).filter(col("side") == TEST)
        _report_stage(f"{method}_tested", test_df, workspace)

    run_concurrently(workspace.spark, publish_results, METHODS)
    counts = workspace.reported("row_counts")
    cases = {
        (method, counts["rows_read"], counts["rows_kept"]): (holdout.test_overlaps, 0)
        for method, holdout in holdouts.items()
    }
    key_schema = "model string, rows_read bigint, rows_kept bigint"
    return binary_scores_table(workspace.spark, cases, key_schema)


def _sweep_kmeans(points: Points, workspace: Workspace, settings: Settings) -> Centers:
    """Fit every k in one sweep, report ``kmeans_curves`` and return the ``settings.k`` model."""
    k_values = sorted({settings.k, *settings.k_values})
    fits_by_k = dict(zip(k_values, fit_each_k(points, "kmeans", k_values, settings)))
    curves_df = kmeans_curves(points, [fits_by_k[k] for k in settings.k_values])
    workspace.report("kmeans_curves", [row.asDict() for row in curves_df.collect()])
    return fits_by_k[settings.k].model


def _report_stage(stage: str, df: DataFrame, workspace: Workspace) -> None:
    rows = [row.asDict() for row in df.take(PREVIEW_ROWS)]
    workspace.report(f"stage_{stage}", {"schema": dict(df.dtypes), "first_rows": rows})
