"""Event schema and the names of the columns that drive change resolution."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "transaction_id"
SEQ = "op_seq"
OP = "op"
EVENT_ID = "event_id"
EVENT_TS = "event_ts"
STORE = "store_id"
QUANTITY = "quantity"
PRICE = "unit_price"
ARRIVAL_TS = "arrival_ts"

# The operation value that voids a sale; any other non-null value is an upsert.
DELETE = "DELETE"
# The three operation values of the declared schema.
KNOWN_OPS = ("INSERT", "UPDATE", "DELETE")

# The ten fields of one change event, in their declared order.
EVENT_COLUMNS = [
    "event_id",
    "transaction_id",
    "op",
    "op_seq",
    "event_ts",
    "store_id",
    "product_id",
    "quantity",
    "unit_price",
    "payment_type",
]

# Column order of a stored current-state table (the key first).
STATE_COLUMNS = [KEY] + [c for c in EVENT_COLUMNS if c != KEY]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("op_seq", T.IntegerType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
    ]
)

# Schema used to decode one JSON event text.  ``event_ts`` stays text here and
# is parsed afterwards, so that an ISO-8601 offset is honoured and text
# without one is read as UTC whatever the session time zone is.
JSON_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("op_seq", T.IntegerType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("store_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("payment_type", T.StringType()),
    ]
)

# Columns of the windowed store metrics table.
METRICS_COLUMNS = [
    "window_start",
    "window_end",
    "store_id",
    "total_revenue",
    "total_units",
    "transaction_count",
]
