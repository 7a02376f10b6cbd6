"""Schemas of the event layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed fields as delivered, with their target types.  A feed may carry
# them in any order, may lack some (they become NULL) and may add others
# (they are dropped).
RAW_EVENT_FIELDS: dict[str, T.DataType] = {
    "event_time": T.StringType(),
    "event_type": T.StringType(),
    "product_id": T.LongType(),
    "category_id": T.LongType(),
    "category_code": T.StringType(),
    "brand": T.StringType(),
    "price": T.DoubleType(),
    "user_id": T.LongType(),
    "user_session": T.StringType(),
}

CLEAN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_month", T.StringType()),
        T.StructField("event_day", T.StringType()),
        T.StructField("event_hour", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CLEAN_COLUMNS = [f.name for f in CLEAN_EVENT_SCHEMA.fields]

CATEGORY_LEVEL_COLUMNS = ["category_l1", "category_l2", "category_l3", "category_l4"]

STAGED_COLUMNS = CLEAN_COLUMNS + CATEGORY_LEVEL_COLUMNS
