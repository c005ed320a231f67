"""Convert fitted models to DataFrames with one row per segment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendscape.functions.frames import double_fields_ddl, create_local_df
from spendscape.operators.gaussians import MixtureFit
from spendscape.operators.kmeans import KMeansFit


def centers_table(spark: SparkSession, fits: Sequence[KMeansFit]) -> DataFrame:
    """Return the centre, ``holders`` count and ``cost`` for each ``k`` and ``segment``."""
    rows = [
        (fit.model.k, segment, *center, fit.sizes[segment], fit.costs[segment])
        for fit in fits
        for segment, center in enumerate(fit.model.coordinates)
    ]
    center_ddl = double_fields_ddl(fits[0].model.columns)
    return create_local_df(
        spark, rows, f"k int, segment int, {center_ddl}, holders bigint, cost double"
    )


def components_table(spark: SparkSession, fit: MixtureFit) -> DataFrame:
    """Return each segment's weight, mean, covariance and size, and the fit's ``log_likelihood``."""
    rows = [
        (segment, *component, fit.sizes[segment], fit.log_likelihood)
        for segment, component in enumerate(fit.model.components)
    ]
    component_ddl = double_fields_ddl(fit.model.columns)
    return create_local_df(
        spark,
        rows,
        f"segment int, {component_ddl}, holders bigint, log_likelihood double",
    )
