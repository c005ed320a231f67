"""Tests for ledger jobs when an account's transaction count overflows int32."""

import pytest
from pyspark.sql.functions import col, when

from spendscape.operators.cleaning import filter_usable_rows
from spendscape.operators.ledger import half_year_summaries
from spendscape.plans import from_ledger
from spendscape.sources.scratch import materialize

INT32_OVERFLOW_COUNT = 2**31 + 5


@pytest.fixture
def busiest(awkward, monkeypatch):
    """Patch one summary with an overflowing count and return a predicate that selects it.

    Generating enough ledger entries to reach this count would be impractical.
    """
    summaries = half_year_summaries(
        awkward.table("card_ledger"), awkward.table("card_accounts")
    )
    assert dict(summaries.dtypes)["purchases_trx"] == "bigint"
    summaries = materialize(summaries)
    target = filter_usable_rows(summaries).first()
    is_target = (col("cust_id") == target.cust_id) & (
        col("period_end") == target.period_end
    )
    count_expr = when(is_target, INT32_OVERFLOW_COUNT).otherwise(col("purchases_trx"))
    patched_df = summaries.withColumn("purchases_trx", count_expr)
    monkeypatch.setattr(
        from_ledger, "half_year_summaries", lambda ledger, accounts: patched_df
    )
    return is_target


def test_account_with_count_overflow_is_assigned_a_segment(workspace, busiest):
    (row,) = from_ledger.segment_ledger(None, None, workspace).filter(busiest).collect()
    assert (
        row.purchases_trx == INT32_OVERFLOW_COUNT
        and row.is_pooled
        and row.segment in (0, 1, 2)
    )


def test_overflowing_count_is_nulled_and_stored_in_overflow_table(workspace, busiest):
    (row,) = (
        from_ledger.store_summaries(None, None, workspace).filter(busiest).collect()
    )
    (overflow_row,) = workspace.table("count_overflows").read().collect()
    assert row.purchases_trx is None
    assert overflow_row == (
        row.cust_id,
        row.period_end,
        INT32_OVERFLOW_COUNT,
        row.cash_advance_trx,
    )
    assert workspace.reported("count_overflows") == {"summaries": 1}
