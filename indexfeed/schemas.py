"""Explicit schemas for the stored tables, and key columns shared across the library.

Tables are always read with these schemas. Schema inference would turn the ticker ``0012`` into the
number 12 when it is a partition value, and fails on a table that has no data yet.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A series is one ticker in one index, a snapshot is one index on one day, and a position is one ticker in a snapshot.
SERIES_KEYS = ["index_code", "symbol"]
SNAPSHOT_KEYS = ["index_code", "snapshot_date"]
TICKER_DAY_KEYS = ["symbol", "snapshot_date"]
POSITION_KEYS = ["index_code", "symbol", "snapshot_date"]

# Sort order within a series. The columns after the date are tie-breakers that keep lagged values
# deterministic for duplicate dates, regardless of input order.
SERIES_ORDER = [
    "snapshot_date",
    "loaded_at",
    "weight_pct",
    "quantity",
    "name",
    "share_class",
]

# The fields of a data line, in file order.
LINE_FIELDS = ["code", "name", "share_class", "quantity", "weight"]


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LANDING_SCHEMA = build_schema(
    file_id=LongType(),
    folder=StringType(),
    file_name=StringType(),
    landed_at=TimestampType(),
    content=BinaryType(),
)

ARCHIVE_SCHEMA = build_schema(
    file_name=StringType(),
    file_id=LongType(),
    landed_at=TimestampType(),
    length=LongType(),
    sha256=StringType(),
    content=BinaryType(),
    date_token=StringType(),
)

LEDGER_SCHEMA = build_schema(
    file_name=StringType(),
    file_id=LongType(),
    landed_at=TimestampType(),
    converted=BooleanType(),
    run_id=StringType(),
)

RAW_SCHEMA = build_schema(
    file_name=StringType(),
    index_code=StringType(),
    snapshot_date=StringType(),
    code=StringType(),
    name=StringType(),
    share_class=StringType(),
    quantity=StringType(),
    weight=StringType(),
    loaded_at=TimestampType(),
    file_id=LongType(),
)

MALFORMED_LINES_SCHEMA = build_schema(
    file_name=StringType(),
    line_no=IntegerType(),
    reason=StringType(),
    field_count=IntegerType(),
    line=StringType(),
    snapshot_date=StringType(),
)

REFINED_SCHEMA = build_schema(
    index_code=StringType(),
    symbol=StringType(),
    name=StringType(),
    share_class=StringType(),
    quantity=LongType(),
    weight_pct=DoubleType(),
    snapshot_date=DateType(),
    prev_weight_pct=DoubleType(),
    prev_date=DateType(),
    weight_change=DoubleType(),
    gap_days=IntegerType(),
    obs_count=LongType(),
    quantity_sum=LongType(),
    quantity_max=LongType(),
    quantity_min=LongType(),
)

INDEX_DEFINITIONS_SCHEMA = build_schema(
    index_code=StringType(),
    title=StringType(),
    parent_code=StringType(),
    cap_pct=IntegerType(),
    launched_on=DateType(),
    closed_on=DateType(),
)

LISTINGS_SCHEMA = build_schema(
    code=StringType(),
    issuer_id=LongType(),
    issuer_name=StringType(),
    sector=StringType(),
)

TICKER_CHANGES_SCHEMA = build_schema(
    change_id=LongType(),
    old_code=StringType(),
    new_code=StringType(),
    effective_on=DateType(),
)

CLOSING_PRICES_SCHEMA = build_schema(
    code=StringType(),
    trade_date=DateType(),
    close_cents=LongType(),
    published_at=TimestampType(),
)

SHARE_SPLITS_SCHEMA = build_schema(
    split_id=LongType(),
    code=StringType(),
    effective_on=DateType(),
    new_shares=IntegerType(),
    old_shares=IntegerType(),
)

TRADING_DAYS_SCHEMA = build_schema(trade_date=DateType(), is_open=BooleanType())
