"""Explicit schemas for inputs that have no embedded schema or have not arrived yet."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = LongType()
MONEY = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)
TEXT = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CUSTOMER = _build_schema(
    c_custkey=KEY,
    c_name=TEXT,
    c_address=TEXT,
    c_nationkey=KEY,
    c_phone=TEXT,
    c_acctbal=MONEY,
    c_mktsegment=TEXT,
    c_comment=TEXT,
)

ORDERS = _build_schema(
    o_orderkey=KEY,
    o_custkey=KEY,
    o_orderstatus=TEXT,
    o_totalprice=MONEY,
    o_orderdate=DateType(),
    o_orderpriority=TEXT,
    o_clerk=TEXT,
    o_shippriority=IntegerType(),
    o_comment=TEXT,
)

LINEITEM = _build_schema(
    l_orderkey=KEY,
    l_partkey=KEY,
    l_suppkey=KEY,
    l_linenumber=IntegerType(),
    l_quantity=MONEY,
    l_extendedprice=MONEY,
    l_discount=MONEY,
    l_tax=MONEY,
    l_returnflag=TEXT,
    l_linestatus=TEXT,
    l_shipdate=DateType(),
    l_commitdate=DateType(),
    l_receiptdate=DateType(),
    l_shipinstruct=TEXT,
    l_shipmode=TEXT,
    l_comment=TEXT,
)

# CDC metadata columns that precede the data columns in a change feed.
CHANGE_HEADER = _build_schema(
    feed_id=KEY,
    change_type=TEXT,
    changed_at=TimestampNTZType(),
    landed_at=TimestampNTZType(),
)

ORDER_FEED = StructType(CHANGE_HEADER.fields + ORDERS.fields)
CUSTOMER_FEED = StructType(CHANGE_HEADER.fields + CUSTOMER.fields)

LINE_EXPORT = _build_schema(
    record_id=KEY, file_name=TEXT, landed_at=TimestampNTZType(), raw_line=TEXT
)

RUN_HISTORY = _build_schema(run_id=TEXT, metadata=TEXT)
