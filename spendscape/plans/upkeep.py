"""Jobs that incrementally merge batches of the monthly feed into stored tables.

Batches may be late, out of order or duplicated. An interrupted merge leaves the existing table
intact and is safe to rerun. A merge writes only the rows of holders in the batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from spendscape.functions.frames import get_latest_rows
from spendscape.models import Segmenter
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.timeline import PERIOD_KEY, build_segment_intervals
from spendscape.schema import (
    FEATURES,
    HOLDER_COLUMNS,
    KEY,
    RECENCY_ORDER,
    VERSION_ORDER,
)
from spendscape.sources.scratch import discarding_intermediates, materialize
from spendscape.sources.workspace import Workspace

CURRENT_HOLDERS = "current_holders"


def init_current_holders(holders: DataFrame, workspace: Workspace) -> DataFrame:
    """Create the table ``current_holders`` with one row per ID, if it does not exist.

    Deduplication keeps the row that sorts highest by its feature values, so the result does not
    depend on input order.
    """
    table = workspace.table(CURRENT_HOLDERS)
    if not table.exists():
        deduplicated_df = get_latest_rows(
            holders.filter(col(KEY).isNotNull()), [KEY], FEATURES
        )
        table.replace(
            deduplicated_df.selectExpr(
                KEY,
                "'kept' AS outcome",
                "bigint(NULL) AS snapshot_id",
                "date(NULL) AS period_end",
                "CAST(NULL AS timestamp_ltz) AS issued_at",
                *FEATURES,
            )
        )
    return table.read()


def upsert_current_holders(snapshots: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert each holder's latest summary into ``current_holders``, replacing the entire row.

    ``outcome`` is relative to the table's initial state: ``kept``, ``updated`` or ``inserted``.
    """
    table = workspace.table(CURRENT_HOLDERS)
    batch_df = snapshots.filter(col(KEY).isNotNull()).select(
        *RECENCY_ORDER, *HOLDER_COLUMNS
    )
    batch_df = batch_df.withColumn("issued_at", col("issued_at").cast("timestamp_ltz"))
    # Structs compare field by field with nulls first, so a more recent summary compares greater.
    recency = struct(*RECENCY_ORDER)
    with discarding_intermediates():
        latest_df = materialize(get_latest_rows(batch_df, [KEY], RECENCY_ORDER))
        target_df = table.read(latest_df.select(KEY))
        df = latest_df.join(
            target_df.select(KEY, "outcome", recency.alias("stored")), KEY, "left"
        )
        changed_df = df.filter(col("stored").isNull() | (recency > col("stored")))
        outcome = when(col("outcome") != "inserted", "updated").otherwise("inserted")
        upserts_df = changed_df.withColumn("outcome", outcome).select(target_df.columns)
        table.upsert(upserts_df, [KEY], RECENCY_ORDER)
    return table.read()


def merge_history(
    snapshots: DataFrame, model: Segmenter, workspace: Workspace
) -> DataFrame:
    """Merge a batch into ``segment_history``, which holds each holder's segment intervals.

    A late or corrected period can split or merge intervals. The table ``segment_periods``
    therefore stores every holder's segment per period, and the intervals of holders in the batch
    are rebuilt from it.
    """
    periods = workspace.table("segment_periods")
    history = workspace.table("segment_history")
    scored_df = model.score(filter_usable_rows(snapshots)).select(
        *PERIOD_KEY, *VERSION_ORDER, "segment"
    )
    periods.upsert(scored_df, PERIOD_KEY, VERSION_ORDER)
    batch_keys_df = snapshots.select(KEY).distinct() if history.exists() else None
    history.replace_keys(build_segment_intervals(periods.read(batch_keys_df)), [KEY])
    return history.read()
