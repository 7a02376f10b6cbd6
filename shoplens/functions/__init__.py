"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation and never leaves the JVM.
"""

from shoplens.functions.numeric import (
    exact_money,
    money_to_double,
    pct,
    r2,
)
from shoplens.functions.segments import (
    PRICE_BAND_EDGES,
    PRICE_BAND_LABELS,
    category_level,
    price_band_label,
    price_band_order,
    subcategory_keys,
    unknown_bucket,
)
from shoplens.functions.text import blank_to_null, unicode_trim
from shoplens.functions.time import calendar_fields, parse_event_time

__all__ = [
    "PRICE_BAND_EDGES",
    "PRICE_BAND_LABELS",
    "blank_to_null",
    "calendar_fields",
    "category_level",
    "exact_money",
    "money_to_double",
    "parse_event_time",
    "pct",
    "price_band_label",
    "price_band_order",
    "r2",
    "subcategory_keys",
    "unicode_trim",
    "unknown_bucket",
]
