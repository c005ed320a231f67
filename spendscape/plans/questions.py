"""Jobs that answer the business questions: who spends most, and who could spend more."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, count_if, inline, lit, struct

from spendscape.functions.frames import double_fields_ddl, create_local_df
from spendscape.models import ModelPair, Segmenter
from spendscape.operators import profiles
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.passes import cached_points
from spendscape.operators.solvers import fit_clustering
from spendscape.operators.spending import (
    CAPACITY_MEASURES,
    rank_segments,
    underspending_conditions,
)
from spendscape.plans.segmentation import fit_model_pair, training_rows
from spendscape.schema import KEY
from spendscape.session import run_concurrently
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.scratch import discarding_intermediates, materialize
from spendscape.sources.workspace import Workspace


@discarding_intermediates()
def answer_spending_questions(
    holders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per k-means segment, numbered in ascending order of mean purchases.

    Each row has the segment's centre, size and means, plus separate counts of holders with low
    purchases despite a high credit limit and despite a high balance.
    """
    usable_df, projection = training_rows(holders, settings)
    capacity_cols = list(CAPACITY_MEASURES.values())
    columns = projection.columns
    df = materialize(
        projection.project(usable_df).select(*columns, "purchases", *capacity_cols)
    )
    with cached_points(df, columns) as points:
        centers = fit_clustering(points, "kmeans", settings).model
    conditions = underspending_conditions(df, capacity_cols)
    aggregates = {
        "holders": count("*"),
        **{f"avg_{name}": avg(name) for name in ("purchases", *conditions)},
        **{
            flag: count_if(conditions[measure])
            for flag, measure in CAPACITY_MEASURES.items()
        },
    }
    segments_df = (
        centers.assign(df, columns)
        .groupBy("segment")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    summary_df = centers.attach(segments_df).select(*centers.columns, *aggregates)
    sorted_rows = sorted(summary_df.collect(), key=lambda row: (row.avg_purchases, row))
    rows = [(segment, *row) for segment, row in enumerate(sorted_rows)]
    return create_local_df(
        holders.sparkSession, rows, f"segment int, {summary_df.schema.toDDL()}"
    )


def fit_and_summarize_segments(
    holders: DataFrame, workspace: Workspace, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save both models, write the ``describe_segments`` tables and return a summary.

    The summary has one row per model, segment and measure. It contains the segment's fitted
    parameters, size, mean, spending rank and band range, and the number of holders with low
    purchases despite a high value for that measure.
    """
    models = fit_model_pair(holders, settings)
    for method, clustering in (("kmeans", models.centers), ("gmm", models.mixture)):
        workspace.models(method).append(
            Segmenter(models.projection, clustering).to_dict()
        )
    tables = describe_segments(holders, models, workspace, settings.key)

    counts = {measure: count_if(flag) for flag, measure in CAPACITY_MEASURES.items()}
    counts = {"purchases": lit(None).cast("bigint"), **counts}
    measure_structs = [
        struct(
            lit(name).alias("measure"),
            avg(name).alias("mean"),
            n.alias("underspenders"),
        )
        for name, n in counts.items()
    ]
    labelled_df = ModelPair.by_model(
        tables["holder_segments"], [*counts, *CAPACITY_MEASURES]
    )
    segment_keys = ["model", "segment"]
    parameters_df = _model_parameters(workspace, models)
    summary_df = (
        labelled_df.groupBy(segment_keys)
        .agg(array(measure_structs).alias("measures"))
        .select(*segment_keys, inline("measures"))
        .join(tables["segment_spend"], segment_keys)
        .join(tables["segment_bands"], [*segment_keys, "measure"])
        .join(parameters_df, segment_keys)
    )
    metric_cols = (
        "holders",
        "mean",
        "spend_rank",
        "band_from",
        "band_to",
        "underspenders",
    )
    return summary_df.select(
        *segment_keys, "measure", *parameters_df.columns[2:], *metric_cols
    )


@discarding_intermediates()
def describe_segments(
    holders: DataFrame, models: ModelPair, workspace: Workspace, key: str = KEY
) -> dict[str, DataFrame]:
    """Write the segment profile tables for two fitted models.

    Returns the published tables by name:

    - ``holder_segments``: every usable row with both segment labels and its underspending flags.
    - ``segment_spend``: the segments ranked by purchases.
    - ``scatter_grid``: credit limit and balance against purchases, binned for plotting.
    - ``segment_bands``: each segment's band range on these measures, from low to high.
    - ``underspenders``: holders with unused spending capacity, with their segments and flags.
    """
    capacity_cols = list(CAPACITY_MEASURES.values())
    measures = ["purchases", *capacity_cols]
    usable_df = filter_usable_rows(holders, key, models.projection.features)
    conditions = underspending_conditions(usable_df, capacity_cols)
    flags = [
        conditions[measure].alias(flag) for flag, measure in CAPACITY_MEASURES.items()
    ]
    df = models.score(usable_df).select(
        key, *measures, "kmeans_segment", "gmm_segment", *flags
    )
    segments_df = workspace.publish("holder_segments", df)
    labelled_df = ModelPair.by_model(segments_df, measures)
    ranges = profiles.column_ranges(segments_df, measures)
    tables = {
        "segment_spend": rank_segments(labelled_df),
        "scatter_grid": profiles.bin_scatter(labelled_df, ranges, "purchases"),
        "segment_bands": profiles.assign_segment_bands(labelled_df, measures),
        "underspenders": segments_df.filter(" OR ".join(CAPACITY_MEASURES)),
    }
    published = run_concurrently(
        workspace.spark, lambda n: workspace.publish(n, tables[n]), tables
    )
    return {"holder_segments": segments_df, **published}


def _model_parameters(workspace: Workspace, models: ModelPair) -> DataFrame:
    """Return the centre per model and segment, plus the weight and covariance for the mixture."""
    dim = len(models.centers.columns)
    gmm_cols = ["weight", *models.mixture.columns[1 + dim :]]
    centers = enumerate(models.centers.coordinates)
    components = models.mixture.components
    rows = [("kmeans", j, *center, *[None] * len(gmm_cols)) for j, center in centers]
    rows += [
        ("gmm", j, *c[1 : 1 + dim], c[0], *c[1 + dim :])
        for j, c in enumerate(components)
    ]
    schema = f"model string, segment int, {double_fields_ddl([*models.centers.columns, *gmm_cols])}"
    return create_local_df(workspace.spark, rows, schema)
