"""Aggregate card ledger entries into per-holder activity.

The ledger can be heavily skewed towards one pooled account. Every operator here therefore reduces
the entries to one row per holder and month or half-year, with map-side aggregation, before any
join or window function.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    greatest,
    last_day,
    lit,
    unix_micros,
)

from spendscape.functions.dates import half_year_end, calendar_months_between, utc_month
from spendscape.operators.quantiles import exact_quantiles
from spendscape.schema import FEATURES, KEY, NO_SEGMENT
from spendscape.sources.scratch import materialize

MONTHS_PER_SUMMARY = 6
# An entry is late if it was booked more than this many hours after it occurred.
LATE_AFTER_HOURS = 168

# Kinds are matched exactly; any other spelling is treated as an unknown kind.
_IS_ONEOFF = "kind = 'oneoff'"
_IS_INSTALLMENT = "kind = 'installment'"
_IS_PURCHASE = "kind IN ('oneoff', 'installment')"
_IS_CASH = "kind = 'cash'"
_IS_FULL_PAYMENT = "kind = 'full_payment'"
_IS_PAYMENT = "kind IN ('payment', 'full_payment')"


def get_valid_entries(ledger_df: DataFrame) -> DataFrame:
    """Return entries with a non-null holder and amount, adding ``month_start`` and ``is_late``.

    Entries are assigned to a UTC month by event time, regardless of booking time. Duplicates are
    not removed.
    """
    delay_micros = unix_micros("booked_at") - unix_micros("occurred_at")
    return ledger_df.filter(f"{KEY} IS NOT NULL AND amount_cents IS NOT NULL").select(
        "entry_id",
        KEY,
        "kind",
        "amount_cents",
        utc_month("occurred_at").alias("month_start"),
        (delay_micros > LATE_AFTER_HOURS * 3_600 * 10**6).alias("is_late"),
    )


def monthly_activity(entries_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated ``get_valid_entries`` rows by holder and month, batch or streaming."""
    return entries_df.groupBy(KEY, "month_start").agg(
        count("*").alias("entries"),
        _aggregate_cents(_IS_PURCHASE).alias("purchases_cents"),
        _aggregate_cents(_IS_CASH).alias("cash_cents"),
        _aggregate_cents(_IS_PAYMENT).alias("payments_cents"),
        count_if("is_late").alias("late_entries"),
    )


def half_year_summaries(ledger_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Compute the holder features for each account and calendar half-year that has entries.

    ``balance`` is a running total starting from the opening balance. The two transaction counts
    are 64-bit because a pooled account can overflow the holder table's 32-bit columns.
    """
    half_year_df = (
        _deduplicate_entries(ledger_df, _IS_PURCHASE, _IS_CASH, _IS_PAYMENT)
        .groupBy(KEY, half_year_end("month_start").alias("period_end"))
        .agg(
            (
                _aggregate_cents(_IS_PAYMENT)
                - _aggregate_cents(_IS_PURCHASE)
                - _aggregate_cents(_IS_CASH)
            ).alias("net_cents"),
            _monthly_frequency("true").alias("balance_frequency"),
            (_aggregate_cents(_IS_PURCHASE) / 100).alias("purchases"),
            (_aggregate_cents(_IS_ONEOFF, "max") / 100).alias("oneoff_purchases"),
            (_aggregate_cents(_IS_INSTALLMENT) / 100).alias("installments_purchases"),
            (_aggregate_cents(_IS_CASH) / 100).alias("cash_advance"),
            _monthly_frequency(_IS_PURCHASE).alias("purchases_frequency"),
            _monthly_frequency(_IS_ONEOFF).alias("oneoff_purchases_frequency"),
            _monthly_frequency(_IS_INSTALLMENT).alias(
                "purchases_installments_frequency"
            ),
            _monthly_frequency(_IS_CASH).alias("cash_advance_frequency"),
            _count_entries(_IS_CASH).alias("cash_advance_trx"),
            _count_entries(_IS_PURCHASE).alias("purchases_trx"),
            (_aggregate_cents(_IS_PAYMENT) / 100).alias("payments"),
            F.expr(f"min(if({_IS_PAYMENT}, amount_cents, NULL)) / 100").alias(
                "minimum_payments"
            ),
            (
                _count_entries(_IS_FULL_PAYMENT)
                / greatest(_count_entries(_IS_PAYMENT), lit(1))
            ).alias("prc_full_payment"),
        )
    )
    running_net_cents = F.sum("net_cents").over(
        Window.partitionBy(KEY).orderBy("period_end")
    )
    return (
        half_year_df.join(accounts_df, KEY)
        .withColumns(
            {
                "balance": F.round(col("opening_balance") + running_net_cents / 100, 2),
                "tenure": calendar_months_between("opened_on", "period_end"),
            }
        )
        .select(KEY, "period_end", *FEATURES)
    )


def rolling_activity(
    ledger_df: DataFrame, months: int = MONTHS_PER_SUMMARY
) -> DataFrame:
    """Aggregate purchases and cash advances over a rolling window of ``months`` calendar months.

    Returns one row per holder and window in which the holder has an entry, up to the ledger's
    latest month.
    """
    latest_month = (
        _filter_entries_by_kind(ledger_df, _IS_PURCHASE, _IS_CASH)
        .agg(F.max("month_start"))
        .scalar()
    )
    agg_exprs = {
        "purchases_cents": _aggregate_cents(_IS_PURCHASE),
        "cash_cents": _aggregate_cents(_IS_CASH),
        "purchases_trx": _count_entries(_IS_PURCHASE),
        "cash_advance_trx": _count_entries(_IS_CASH),
    }
    window_end_month = add_months("month_start", col("months_later"))
    return (
        _deduplicate_entries(ledger_df, _IS_PURCHASE, _IS_CASH)
        .groupBy(KEY, "month_start")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        # Repartition by holder before the explode to avoid shuffling each month once per window.
        .repartition(KEY)
        .selectExpr("*", f"explode(sequence(0, {months - 1})) AS months_later")
        .filter(window_end_month <= latest_month)
        .groupBy(KEY, last_day(window_end_month).alias("period_end"))
        .agg(
            *(F.sum(name).alias(name) for name in agg_exprs),
            (count_if(col("purchases_trx") > 0) / months).alias("purchases_frequency"),
        )
    )


def purchases_by_segment(ledger_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Aggregate purchases by segment and month, with the median and maximum spend per buyer.

    A holder with several rows in ``labelled_df`` is assigned the lowest segment, and an unmatched
    buyer is assigned ``NO_SEGMENT``, so that every purchase is counted exactly once.
    """
    group_cols = ["segment", "month_start"]
    segments_df = labelled_df.groupBy(KEY).agg(F.min("segment").alias("segment"))
    buyers_df = materialize(
        _deduplicate_entries(ledger_df, _IS_PURCHASE)
        .groupBy(KEY, "month_start")
        .agg(count("*").alias("entries"), F.sum("amount_cents").alias("cents"))
        .join(segments_df, KEY, "left")
        .fillna({"segment": NO_SEGMENT})
        .drop(KEY)
    )
    totals_df = buyers_df.groupBy(*group_cols).agg(
        F.sum("entries").alias("entries"),
        F.sum("cents").alias("purchases_cents"),
        count("*").alias("buyers"),
        F.max("cents").alias("max_cents"),
    )
    medians_df = exact_quantiles(
        buyers_df, ["cents"], {"median_cents": 0.5}, group_cols
    )
    return totals_df.join(medians_df, group_cols).select(
        *group_cols, "entries", "purchases_cents", "buyers", "median_cents", "max_cents"
    )


def _filter_entries_by_kind(ledger_df: DataFrame, *predicates: str) -> DataFrame:
    return get_valid_entries(ledger_df).filter(" OR ".join(predicates)).drop("is_late")


def _deduplicate_entries(ledger_df: DataFrame, *predicates: str) -> DataFrame:
    """Deduplicate matching entries. Duplicates are identical, so a hash aggregation suffices."""
    return _filter_entries_by_kind(ledger_df, *predicates).distinct()


def _aggregate_cents(predicate: str, agg_func: str = "sum") -> Column:
    return F.expr(f"nvl({agg_func}(if({predicate}, amount_cents, NULL)), 0)")


def _count_entries(predicate: str) -> Column:
    return F.expr(f"count_if({predicate})")


def _monthly_frequency(predicate: str) -> Column:
    """Return the fraction of a half-year's months that have an entry matching ``predicate``.

    Months are aggregated into a bitmask, which avoids the extra shuffle of a distinct count.
    """
    month_bitmask = f"bit_or(if({predicate}, shiftleft(1, month(month_start)), 0))"
    return F.expr(f"bit_count({month_bitmask}) / {MONTHS_PER_SUMMARY}")
