"""Jobs that start from raw card transactions instead of pre-aggregated summaries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, percentile_approx, when

from spendscape.operators.cleaning import is_usable, row_count_aggregates
from spendscape.operators.ledger import half_year_summaries
from spendscape.plans.segmentation import fit_segmenter, publish_segments
from spendscape.schema import KEY
from spendscape.session import cached
from spendscape.settings import DEFAULTS, Settings
from spendscape.sources.workspace import Workspace

# Accounts above this multiple of the median transaction count are treated as pooled (shared).
POOLED_ACTIVITY_FACTOR = 25

_COUNT_COLUMNS = ("purchases_trx", "cash_advance_trx")


def store_summaries(
    ledger: DataFrame, accounts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write the half-year ``summaries`` with the holder table's column types, plus ``period_end``.

    Counts that overflow a 32-bit integer are written as null. The affected summaries are listed
    with their true counts in ``count_overflows``, whose row count is reported under the same name.
    """
    int_casts = {name: col(name).try_cast("int") for name in _COUNT_COLUMNS}
    has_overflow = greatest(*_COUNT_COLUMNS).try_cast("int").isNull()
    with cached(half_year_summaries(ledger, accounts)) as summaries:
        overflow_df = summaries.filter(has_overflow).select(
            KEY, "period_end", *_COUNT_COLUMNS
        )
        published_df = workspace.publish("count_overflows", overflow_df)
        workspace.report("count_overflows", {"summaries": published_df.count()})
        return workspace.publish("summaries", summaries.withColumns(int_casts))


def segment_ledger(
    ledger: DataFrame,
    accounts: DataFrame,
    workspace: Workspace,
    method: str = "kmeans",
    settings: Settings = DEFAULTS,
    pooled_factor: float = POOLED_ACTIVITY_FACTOR,
) -> DataFrame:
    """Aggregate the ledger, fit one model across all half-years and write the labelled summaries.

    The model is trained on every usable summary. Pooled company accounts tend to form their own
    segment; ``is_pooled`` distinguishes them from individual accounts.
    """
    summaries = workspace.publish(
        "wide_summaries", half_year_summaries(ledger, accounts)
    )
    usable = is_usable(summaries, settings.key, settings.features)
    trx_count = col("purchases_trx") + col("cash_advance_trx")
    median = percentile_approx(when(usable & (trx_count > 0), trx_count), 0.5)
    counts = summaries.agg(
        *row_count_aggregates(usable), median.alias("median_transactions")
    ).first()
    workspace.report("row_counts", counts.asDict())

    pooled_threshold = pooled_factor * (counts.median_transactions or 0)
    flagged_df = summaries.withColumn("is_pooled", trx_count > pooled_threshold)
    model = fit_segmenter(summaries, method, settings)
    return publish_segments(flagged_df, model, method, workspace, settings.key)
