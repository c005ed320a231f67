"""Jobs that train a model once and score later batches without refitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendscape.models import Segmenter
from spendscape.operators.cleaning import impute_missing, is_usable, filter_usable_rows
from spendscape.operators.quantiles import column_quantiles
from spendscape.plans.segmentation import fit_segmenter, label_rows
from spendscape.schema import KEY
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.documents import DocumentLog
from spendscape.sources.workspace import Workspace


def train_and_save(
    df: DataFrame, method: str, workspace: Workspace, settings: Settings = DEFAULTS
) -> str:
    """Fit ``method``, save it as a new model version and return the model directory."""
    model_log = workspace.models(method)
    model_log.append(fit_segmenter(df, method, settings).to_dict())
    return model_log.folder


def load_model(spark: SparkSession, model_dir: str) -> Segmenter:
    """Load the latest model version from ``model_dir``."""
    model_dict = DocumentLog(spark, model_dir).latest()
    if model_dict is None:
        raise FileNotFoundError(f"no model has been saved in {model_dir}")
    return Segmenter.from_dict(model_dict)


def score_from_saved(
    df: DataFrame, model_dir: str, workspace: Workspace, key: str = KEY
) -> DataFrame:
    """Label the usable rows with the latest model in ``model_dir`` and write them to ``scored``.

    Raises:
        MissingColumnsError: ``df`` lacks a feature that the model was trained on.
    """
    model = load_model(workspace.spark, model_dir)
    return workspace.publish("scored", label_rows(df, model, key))


def score_feed(snapshots: DataFrame, model_dir: str, workspace: Workspace) -> DataFrame:
    """Score the monthly feed like ``score_from_saved``, deduplicate and write to ``scored_feed``.

    Feature columns are dropped before deduplication to reduce the shuffle size.
    """
    model = load_model(workspace.spark, model_dir)
    labelled_df = label_rows(snapshots, model).drop(*model.projection.features)
    return workspace.publish("scored_feed", labelled_df.distinct())


def export_by_segment(
    df: DataFrame, model: Segmenter, workspace: Workspace, key: str = KEY
) -> DataFrame:
    """Write the labelled usable rows to ``assignments``, partitioned by segment.

    Each task writes its own rows, so a large segment does not bottleneck on one writer. A rerun
    replaces the previous output atomically.
    """
    scored_df = model.score(filter_usable_rows(df, key, model.projection.features))
    return workspace.publish("assignments", scored_df, partition_by=["segment"])


def impute_and_score(df: DataFrame, model: Segmenter, key: str = KEY) -> DataFrame:
    """Score the rows that cleaning drops, imputing missing values with the usable rows' medians.

    Rows with a null key are excluded. If no medians are available, the model's outputs are null.
    """
    features = model.projection.features
    usable = is_usable(df, key, features)
    medians = column_quantiles(df.filter(usable), dict.fromkeys(features, 0.5))
    incomplete_df = df.filter(col(key).isNotNull() & ~usable.eqNullSafe(True))
    return model.score(impute_missing(incomplete_df, medians))
