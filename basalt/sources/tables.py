"""Declared schemas of the input tables and a loader that applies them.

Every table is one Parquet dataset ``<root>/<name>.parquet``.  Reading with a
declared schema means no inference pass and a stable result type even when a
file was written by another tool.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_NTZ = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RETAIL_ORDERS = _struct(
    ("row_index", _L), ("order_id", _S), ("order_date", _S), ("status", _S),
    ("fulfilment", _S), ("sales_channel", _S), ("ship_service_level", _S),
    ("style", _S), ("sku", _S), ("category", _S), ("size", _S), ("asin", _S),
    ("courier_status", _S), ("qty", _I), ("currency", _S), ("amount", _D),
    ("ship_city", _S), ("ship_state", _S), ("ship_postal_code", _S),
    ("ship_country", _S), ("promotion_ids", _S), ("b2b", _B))

BASKET_LINES = _struct(("txn", _S), ("item", _S))
CORPUS_LINES = _struct(("line_id", _L), ("source", _S), ("line", _S))
SHAPES = _struct(("shape_id", _S), ("vertices", T.ArrayType(T.ArrayType(_L))))
CARD_TXNS = _struct(("txn_time", _D), *[(f"v{i}", _D) for i in range(1, 29)],
                    ("amount", _D), ("class", _S))
TAXI_TRIPS = _struct(
    ("id", _S), ("vendor_id", _I), ("pickup_datetime", _NTZ), ("dropoff_datetime", _NTZ),
    ("passenger_count", _I), ("pickup_longitude", _D), ("pickup_latitude", _D),
    ("dropoff_longitude", _D), ("dropoff_latitude", _D), ("store_and_fwd_flag", _S),
    ("trip_duration", _I))
TRIP_REQUESTS = _struct(
    ("id", _S), ("vendor_id", _I), ("pickup_datetime", _NTZ), ("passenger_count", _I),
    ("pickup_longitude", _D), ("pickup_latitude", _D), ("dropoff_longitude", _D),
    ("dropoff_latitude", _D), ("store_and_fwd_flag", _S))
ZONES = _struct(("zone_id", _I), ("zone_name", _S), ("part_no", _I),
                ("rings", T.ArrayType(T.ArrayType(T.ArrayType(_D)))))
TICK_FEED = _struct(("msg_offset", _L), ("msg_partition", _I), ("msg_key", _S),
                    ("value", _S), ("publish_ts", _NTZ))
CALL_RECORDS = _struct(("caller", _S), ("callee", _S), ("start_time", _NTZ),
                       ("end_time", _NTZ), ("flag", _S))
TAGGED_RECORDS = _struct(("tag", _S), ("item_key", _S), ("value", _S))
READINGS = _struct(("name", _S), ("grp", _S), ("x", _I))

SCHEMAS = {
    "retail_orders": RETAIL_ORDERS, "basket_lines": BASKET_LINES,
    "corpus_lines": CORPUS_LINES, "shapes": SHAPES, "card_txns": CARD_TXNS,
    "taxi_trips": TAXI_TRIPS, "trip_requests": TRIP_REQUESTS, "zones": ZONES,
    "tick_feed": TICK_FEED, "call_records": CALL_RECORDS,
    "tagged_records": TAGGED_RECORDS, "readings": READINGS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema when known."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
