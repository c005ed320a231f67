"""Jobs that refresh stored models on new data while keeping segment IDs stable.

These jobs checkpoint the model after each step. A rerun with the same workspace and input resumes
from the last checkpoint and gives the same result. Checkpoints are tied to a fingerprint of their
input, so they are never reused for different data.
"""

import hashlib
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from spendscape.errors import InputError, ModelMismatchError
from spendscape.functions.frames import double_fields_ddl, create_local_df
from spendscape.functions.scores import zero_if_negligible
from spendscape.models import Centers, Mixture, Projection, Segmenter
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.gaussians import evaluate_mixtures
from spendscape.operators.grouped_kmeans import refit_per_group
from spendscape.operators.kmeans import (
    REFIT_ITERATIONS,
    run_lloyd_iteration,
    evaluate_centers,
    refit_centers,
)
from spendscape.operators.model_tables import centers_table
from spendscape.operators.passes import Points, cached_points
from spendscape.operators.timeline import get_latest_versions
from spendscape.sources.documents import DocumentLog
from spendscape.sources.scratch import discarding_intermediates, materialize
from spendscape.sources.workspace import Workspace

MIXTURE_REFRESH_ITERATIONS = 10
# Costs and distances below this are reported as 0.
_ZERO_TOLERANCE = 1e-9


def refresh_stored_centers(
    holders: DataFrame,
    projection: Projection,
    initial_centers: Sequence[Centers],
    workspace: Workspace,
    iterations: int = REFIT_ITERATIONS,
) -> DataFrame:
    """Run k-means from each initial model; return centre, size and cost per ``k`` and segment."""
    model_log = workspace.models("kmeans_refresh")
    with cached_points(_project(holders, projection), projection.columns) as points:
        initial_state = [model.to_dict() for model in initial_centers]
        states = _load_checkpoints(model_log, initial_state, _fingerprint(points))[
            : iterations + 1
        ]
        fits = evaluate_centers(
            points, [Centers.from_dict(model) for model in states[-1]]
        )
        for _ in range(len(states) - 1, iterations):
            if not any(fit.gain for fit in fits):
                break
            fits = run_lloyd_iteration(points, fits)
            model_log.append([fit.model.to_dict() for fit in fits])
    return _zero_small_values(centers_table(workspace.spark, fits), "cost")


def refresh_stored_mixture(
    holders: DataFrame,
    model: Segmenter,
    workspace: Workspace,
    iterations: int = MIXTURE_REFRESH_ITERATIONS,
) -> DataFrame:
    """Refit a mixture; return its parameters and log-likelihood per ``iteration`` and segment."""
    model_log = workspace.models("gmm_refresh")
    with cached_points(
        _project(holders, model.projection), model.projection.columns
    ) as points:
        initial_state = model.clustering.to_dict()
        states = _load_checkpoints(model_log, initial_state, _fingerprint(points))[
            : iterations + 1
        ]
        (fit,) = evaluate_mixtures(points, [Mixture.from_dict(states[-1])])
        while len(states) <= iterations:
            (fit,) = evaluate_mixtures(points, [fit.improved])
            states.append({**fit.model.to_dict(), "log_likelihood": fit.log_likelihood})
            model_log.append(states[-1])
    rows = [
        (iteration, segment, *component, state["log_likelihood"])
        for iteration, state in enumerate(states[1:], start=1)
        for segment, component in enumerate(Mixture.from_dict(state).components)
    ]
    component_ddl = double_fields_ddl(model.clustering.columns)
    schema = f"iteration int, segment int, {component_ddl}, log_likelihood double"
    return create_local_df(workspace.spark, rows, schema)


@discarding_intermediates()
def refit_month_by_month(
    snapshots: DataFrame,
    model: Segmenter,
    workspace: Workspace,
    iterations: int = REFIT_ITERATIONS,
) -> DataFrame:
    """Refit k-means on each period in order, warm-starting from the previous period's centres.

    ``snapshots`` is the full feed to date. Each period's centres are saved as a model version,
    and the next run refits only from the earliest new or changed period. ``moved`` is the distance
    between a centre's positions before and after the period's refit.
    """
    model_log = workspace.models("monthly_centers")
    columns = model.projection.columns
    initial_state, *checkpoints = _load_checkpoints(
        model_log, model.clustering.to_dict()
    )
    by_digest = {c["history"]: c for c in checkpoints}
    versions = [initial_state]
    digest = ""
    df = get_latest_versions(_project(snapshots, model.projection), columns)
    df = materialize(df.select("period_end", *columns), partition_by=["period_end"])
    fingerprints_df = df.groupBy("period_end").agg(
        F.sum(xxhash64(*columns).cast("decimal(38)"))
    )
    for period, fingerprint in sorted(fingerprints_df.collect()):
        hash_input = f"{digest} {period} {fingerprint} {iterations}"
        digest = hashlib.sha256(hash_input.encode()).hexdigest()
        if digest not in by_digest:
            with cached_points(
                df.filter(col("period_end") == period), columns
            ) as points:
                fit = refit_centers(points, Centers.from_dict(versions[-1]), iterations)
            metadata = {
                "period_end": str(period),
                "holders": fit.sizes.tolist(),
                "history": digest,
            }
            by_digest[digest] = {
                **Segmenter(model.projection, fit.model).to_dict(),
                **metadata,
            }
            model_log.append(by_digest[digest])
        versions.append(by_digest[digest])
    if digest and model_log.latest() != versions[-1]:
        # The feed reverted to an earlier state. Re-append its model, as scoring uses the latest.
        model_log.append(versions[-1])

    rows = []
    for previous, current in zip(versions, versions[1:]):
        period = date.fromisoformat(current["period_end"])
        distances = np.linalg.norm(
            np.subtract(current["centers"], previous["centers"]), axis=1
        )
        for segment, center in enumerate(current["centers"]):
            rows.append(
                (
                    period,
                    segment,
                    *center,
                    current["holders"][segment],
                    distances[segment],
                )
            )
    center = double_fields_ddl(model.clustering.columns)
    schema = f"period_end date, segment int, {center}, holders bigint, moved double"
    return _zero_small_values(create_local_df(workspace.spark, rows, schema), "moved")


def refit_per_program(
    snapshots: DataFrame, model: Segmenter, iterations: int = REFIT_ITERATIONS
) -> DataFrame:
    """Refit k-means per card program on the latest version of each summary across all periods."""
    columns = model.projection.columns
    latest_df = get_latest_versions(
        _project(snapshots, model.projection), ["program_id", *columns]
    )
    centers_df = refit_per_group(
        latest_df, columns, "program_id", model.clustering, iterations
    )
    return _zero_small_values(centers_df, "cost")


def _project(df: DataFrame, projection: Projection) -> DataFrame:
    return projection.project(filter_usable_rows(df, features=projection.features))


def _zero_small_values(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, zero_if_negligible(col(column), _ZERO_TOLERANCE))


def _fingerprint(points: Points) -> list[int]:
    """Return order-independent checksums of the coordinate bits, followed by the point count."""

    def compute_checksums(block: np.ndarray) -> np.ndarray:
        bits = block.view(np.uint64)
        return np.append((bits ^ bits >> 31).sum(axis=1), np.uint64(block.shape[1]))

    return points.summarise(compute_checksums).tolist()


def _load_checkpoints(
    log: DocumentLog, initial: dict | list, fingerprint: list | None = None
) -> list:
    """Return the initial state of a refresh, followed by its saved checkpoints."""
    if not log.newest_version():
        log.append({"start": initial, "input": fingerprint})
    header, *checkpoints = log.read_all()
    if header.get("start") != initial:
        raise ModelMismatchError(f"{log.folder} holds a refresh of another model")
    if header["input"] != fingerprint:
        raise InputError(
            f"{log.folder} holds a refresh on other rows; use a new workspace"
        )
    return [initial, *checkpoints]
