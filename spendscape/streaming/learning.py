"""Streaming jobs that update a model incrementally without reprocessing historical data.

The model is saved with the batch ID after each micro-batch, so a batch that Spark replays
after a restart is not applied twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from spendscape.functions.frames import double_fields_ddl, create_local_df
from spendscape.functions.kernels import safe_divide
from spendscape.models import Centers, Moments, Projection, Segmenter
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.features import feature_moments, loadings_table
from spendscape.operators.kmeans import evaluate_centers
from spendscape.operators.passes import make_uncached_points
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.workspace import Workspace
from spendscape.streaming.runtime import StreamJob, deduplicate_stream, start


def refresh_projection(
    snapshots_df: DataFrame,
    workspace: Workspace,
    settings: Settings = DEFAULTS,
    every: str | None = None,
) -> StreamJob:
    """Incrementally update ``live_projection`` to match a full fit on all snapshots seen so far.

    The job's output contains each feature's mean, standard deviation and loadings.
    """
    usable_df = filter_usable_rows(snapshots_df, settings.key, settings.features)

    def build_state(moments: Moments) -> dict:
        return {
            **moments.to_dict(),
            **Projection.from_moments(moments, settings.axes).to_dict(),
        }

    def update_state(state: dict, batch_df: DataFrame) -> dict:
        return build_state(
            Moments.from_dict(state) + feature_moments(batch_df, settings.features)
        )

    def state_to_df(state: dict) -> DataFrame:
        return loadings_table(workspace.spark, Moments.from_dict(state), settings.axes)

    features_df = usable_df.select("snapshot_id", *settings.features)
    initial_state = build_state(Moments.empty(settings.features))
    return _start_incremental_fit(
        features_df,
        initial_state,
        update_state,
        state_to_df,
        workspace,
        "live_projection",
        every,
    )


def update_centers(
    snapshots_df: DataFrame,
    model: Segmenter,
    workspace: Workspace,
    every: str | None = None,
) -> StreamJob:
    """Update the ``live_centers`` model using sequential k-means (MacQueen, 1967).

    Each point is permanently assigned to the nearest center when its batch arrives, and each center
    is the running mean of its points. The job's output contains the centers and their point counts.
    """
    columns = model.projection.columns
    usable_df = filter_usable_rows(snapshots_df, features=model.projection.features)

    def update_state(state: dict, batch_df: DataFrame) -> dict:
        (fit,) = evaluate_centers(
            make_uncached_points(batch_df, columns), [Centers.from_dict(state)]
        )
        counts = state["absorbed"] + fit.sizes
        delta = fit.improved.coordinates - fit.model.coordinates
        updated_centers = Centers(
            fit.model.coordinates + safe_divide(fit.sizes, counts)[:, None] * delta
        )
        return {**state, **updated_centers.to_dict(), "absorbed": counts.tolist()}

    def state_to_df(state: dict) -> DataFrame:
        centers = state["centers"]
        counts = state["absorbed"]
        rows = [
            (j, *center, counts[j], sum(counts)) for j, center in enumerate(centers)
        ]
        center_ddl = double_fields_ddl(model.clustering.columns)
        schema = f"segment int, {center_ddl}, absorbed bigint, rows_used bigint"
        return create_local_df(workspace.spark, rows, schema)

    points_df = model.projection.project(usable_df).select("snapshot_id", *columns)
    initial_state = {**model.to_dict(), "absorbed": [0] * model.clustering.k}
    return _start_incremental_fit(
        points_df,
        initial_state,
        update_state,
        state_to_df,
        workspace,
        "live_centers",
        every,
    )


def _start_incremental_fit(
    stream_df: DataFrame,
    initial_state: dict,
    update_state: Callable[[dict, DataFrame], dict],
    state_to_df: Callable[[dict], DataFrame],
    workspace: Workspace,
    name: str,
    every: str | None,
) -> StreamJob:
    model_log = workspace.models(name)

    def load_state() -> dict:
        return model_log.latest() or {**initial_state, "batch": -1}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = load_state()
        # Fully consume even a replayed batch, so its IDs are recorded in the deduplication state.
        updated_state = update_state(state, batch_df)
        if batch_id > state["batch"]:
            model_log.append({**updated_state, "batch": batch_id})

    writer = deduplicate_stream(stream_df, "snapshot_id").writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(
        start(writer, workspace, name, every), lambda: state_to_df(load_state())
    )
