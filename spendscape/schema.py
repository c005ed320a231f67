"""Column names and schemas for the card issuer's tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "cust_id"

# Feature columns of a six-month usage summary, in CSV export order.
FEATURES = (
    "balance",
    "balance_frequency",
    "purchases",
    "oneoff_purchases",
    "installments_purchases",
    "cash_advance",
    "purchases_frequency",
    "oneoff_purchases_frequency",
    "purchases_installments_frequency",
    "cash_advance_frequency",
    "cash_advance_trx",
    "purchases_trx",
    "credit_limit",
    "payments",
    "minimum_payments",
    "prc_full_payment",
    "tenure",
)
COUNT_FEATURES = ("cash_advance_trx", "purchases_trx", "tenure")
HOLDER_COLUMNS = (KEY, *FEATURES)

# Sentinel value for "all segments" or "no segment" rows in reports.
NO_SEGMENT = -1

# Sort key for deduplicating snapshots per holder and period; the highest value is kept.
VERSION_ORDER = ("issued_at", "snapshot_id")
# Sort key across all of a holder's snapshots; the highest value marks the current record.
RECENCY_ORDER = ("period_end", *VERSION_ORDER)

HOLDER_SCHEMA = StructType(
    [StructField(KEY, StringType())]
    + [
        StructField(name, IntegerType() if name in COUNT_FEATURES else DoubleType())
        for name in FEATURES
    ]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("snapshot_id", LongType()),
        StructField("program_id", LongType()),
        StructField("period_end", DateType()),
        StructField("issued_at", TimestampType()),
        *HOLDER_SCHEMA.fields,
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("entry_id", LongType()),
        StructField(KEY, StringType()),
        StructField("occurred_at", TimestampType()),
        StructField("booked_at", TimestampType()),
        StructField("kind", StringType()),
        StructField("amount_cents", LongType()),
        StructField("memo", StringType()),
    ]
)
