"""The stored transactions table and the raw extract layout."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten business columns of a transaction, in table order.
TRANSACTION_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "account_id",
    "transaction_type",
    "amount",
    "merchant",
    "category",
    "region",
    "channel",
    "is_anomaly",
]

# Columns every extract file must carry (the same ten names).
REQUIRED_COLUMNS = list(TRANSACTION_COLUMNS)

# A row is invalid when any of these is missing after coercion.
KEY_COLUMNS = ["transaction_id", "transaction_date", "account_id", "amount"]

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("merchant", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("is_anomaly", T.IntegerType()),
])

# The stored table adds the load-order column after the ten business columns.
STORED_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("row_seq", T.LongType())])
STORED_COLUMNS = [f.name for f in STORED_SCHEMA.fields]

# Direction of money: revenue is credit, expense is debit, compared exactly.
CREDIT = "credit"
DEBIT = "debit"

# Amounts are summed exactly: up to 32 digits before the point and 6 after it.
MONEY = "decimal(38,6)"
