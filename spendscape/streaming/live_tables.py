"""Streaming jobs that incrementally maintain keyed tables.

After a restart, Spark replays the in-flight micro-batch. Every merge here is idempotent or
guarded by the batch ID, so replays are safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from spendscape.functions.frames import (
    get_latest_rows,
    create_local_df,
    unpivot_columns,
)
from spendscape.models import Segmenter
from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.ledger import get_valid_entries, monthly_activity
from spendscape.operators.timeline import PERIOD_KEY
from spendscape.schema import KEY, RECENCY_ORDER, VERSION_ORDER
from spendscape.sources.scratch import discarding_intermediates, materialize
from spendscape.sources.workspace import Workspace
from spendscape.streaming.runtime import (
    RETAINED_VERSIONS,
    StreamJob,
    deduplicate_stream,
    start,
)

_MEASURES = ("purchases", "balance", "credit_limit")
_SUM_KEY = ("period_end", "segment", "slot", "exponent")
_SUMS_SCHEMA = (
    "period_end date, segment int, slot int, exponent bigint, "
    "holders bigint, units decimal(38), batch bigint"
)


def track_current_segments(
    snapshots_df: DataFrame,
    model: Segmenter,
    workspace: Workspace,
    every: str | None = None,
) -> StreamJob:
    """Maintain ``current_segments`` with the segment of each holder's latest usable snapshot."""
    scored_df = model.score(filter_usable_rows(snapshots_df)).select(
        KEY, *RECENCY_ORDER, "program_id", "segment"
    )
    return _upsert_batches(
        scored_df, [KEY], RECENCY_ORDER, workspace, "current_segments", every
    )


def track_monthly_activity(
    ledger_df: DataFrame, workspace: Workspace, every: str | None = None
) -> StreamJob:
    """Maintain ``monthly_activity`` with running ledger totals per holder and month."""
    updates_df = monthly_activity(
        deduplicate_stream(get_valid_entries(ledger_df), "entry_id")
    )
    # A month's entry count only increases, so the row with the highest count is the latest.
    key_cols = [KEY, "month_start"]
    order_cols = ["entries"]
    return _upsert_batches(
        updates_df, key_cols, order_cols, workspace, "monthly_activity", every
    )


def track_segment_totals(
    snapshots_df: DataFrame,
    model: Segmenter,
    workspace: Workspace,
    every: str | None = None,
) -> StreamJob:
    """Maintain ``segment_totals`` with holder counts, purchases and means per period and segment.

    A correction must retract the contribution of the snapshot it replaces, which may belong to
    another segment. Valid snapshots are therefore stored too, and each batch applies a delta for
    the keys it contains. The running sums are exact, so rounding errors do not accumulate.
    """
    summaries_table, sums_table, totals_table = map(
        workspace.table, ("valid_summaries", "segment_sums", "segment_totals")
    )
    scored_df = model.score(filter_usable_rows(snapshots_df))
    scored_df = scored_df.select(*PERIOD_KEY, *VERSION_ORDER, "segment", *_MEASURES)
    empty_sums_df = create_local_df(workspace.spark, [], _SUMS_SCHEMA)
    for table, df in (
        (summaries_table, scored_df),
        (sums_table, empty_sums_df),
        (totals_table, _compute_segment_totals(empty_sums_df)),
    ):
        table.create(df.schema)

    @discarding_intermediates()
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = materialize(get_latest_rows(batch_df, PERIOD_KEY, VERSION_ORDER))
        # Update the sums first: the delta needs the summaries table as it was before this batch.
        if sums_table.read().filter(col("batch") >= batch_id).isEmpty():
            before_df = materialize(summaries_table.read(latest_df.select(*PERIOD_KEY)))
            after_df = get_latest_rows(
                latest_df.unionByName(before_df), PERIOD_KEY, VERSION_ORDER
            )
            terms = (
                _to_exact_terms(after_df, 1)
                .union(_to_exact_terms(before_df, -1))
                .union(sums_table.read().drop("batch"))
            )
            sums_table.replace(
                _sum_terms(terms).withColumn("batch", lit(batch_id).cast("bigint"))
            )
        summaries_table.upsert(latest_df, PERIOD_KEY, VERSION_ORDER)
        totals_table.replace(_compute_segment_totals(sums_table.read().coalesce(1)))
        for table in (summaries_table, sums_table, totals_table):
            table.discard_superseded(RETAINED_VERSIONS)

    query = start(
        scored_df.writeStream.foreachBatch(merge_batch),
        workspace,
        "segment_totals",
        every,
    )
    return StreamJob(query, totals_table.read)


def _to_exact_terms(summaries_df: DataFrame, sign: int) -> DataFrame:
    """Losslessly encode each measure as ``units * 2 ** exponent``, with integer ``units``.

    A double has a 53-bit significand, so with exponents in steps of eight ``units`` fits a bigint.
    """
    exponent_expr = "greatest(floor(log2(abs(value)) / 8) * 8 - 54, -1074)"
    units_expr = f"{sign} * bigint(value / pow(2, exponent))"
    unpivoted_df = unpivot_columns(summaries_df, _MEASURES, ["period_end", "segment"])
    return unpivoted_df.withColumn("exponent", expr(exponent_expr)).selectExpr(
        *_SUM_KEY, f"{sign}L AS holders", f"CAST({units_expr} AS decimal(38)) AS units"
    )


def _sum_terms(terms: DataFrame) -> DataFrame:
    sums_df = terms.groupBy(*_SUM_KEY).agg(
        *(F.sum(c).alias(c) for c in ("holders", "units"))
    )
    return sums_df.filter("holders > 0").coalesce(1)


def _compute_segment_totals(sums_df: DataFrame) -> DataFrame:
    purchases, balance, credit_limit = (
        expr(f"sum(if(slot = {slot}, double(units) * pow(2, exponent), 0))")
        for slot in range(3)
    )
    holder_count = expr("sum(if(slot = 0, holders, 0))")
    return sums_df.groupBy("period_end", "segment").agg(
        holder_count.alias("holders"),
        purchases.alias("total_purchases"),
        (balance / holder_count).alias("avg_balance"),
        (credit_limit / holder_count).alias("avg_credit_limit"),
    )


def _upsert_batches(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    workspace: Workspace,
    name: str,
    every: str | None,
) -> StreamJob:
    table = workspace.table(name)
    table.create(stream_df.schema)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(batch_df, key_cols, order_cols)
        table.discard_superseded(RETAINED_VERSIONS)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(start(writer, workspace, name, every), table.read)
