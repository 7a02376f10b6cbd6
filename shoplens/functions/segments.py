"""Segment keys: category levels, unknown buckets and price bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
UNSPECIFIED = "unspecified"

# Price-band upper edges (exclusive) and labels, in band order.  Band 0 holds
# NULL and non-positive prices; band 6 is open-ended.  The labels use an ASCII
# hyphen.
PRICE_BAND_EDGES = (100.0, 250.0, 500.0, 800.0, 1200.0)
PRICE_BAND_LABELS = (
    "Non-positive / Unknown",
    "Under $100",
    "$100-$249",
    "$250-$499",
    "$500-$799",
    "$800-$1199",
    "$1200+",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def category_level(code: Column | str, level: int) -> Column:
    """Part ``level`` (1-based) of a dot-separated category path.

    Level 1 is returned as is and may be ``''`` (a path such as ``.b``);
    deeper levels turn ``''`` and missing parts into NULL.
    """
    part = F.split_part(_col(code), F.lit("."), F.lit(level))
    return part if level == 1 else F.nullif(part, F.lit(""))


def unknown_bucket(c: Column | str) -> Column:
    """Label a missing value ``'unknown'`` (a literal ``'unknown'`` merges with it)."""
    return F.coalesce(_col(c), F.lit(UNKNOWN))


def subcategory_keys(l1: Column | str, l2: Column | str) -> tuple[Column, Column]:
    """Category and subcategory keys.

    With no level 1 both are ``'unknown'``; otherwise level 1 is kept (it may be
    ``''``) and a missing level 2 becomes ``'unspecified'``.
    """
    l1c, l2c = _col(l1), _col(l2)
    key1 = F.coalesce(l1c, F.lit(UNKNOWN))
    key2 = F.when(l1c.isNull(), F.lit(UNKNOWN)).otherwise(F.coalesce(l2c, F.lit(UNSPECIFIED)))
    return key1, key2


def price_band_order(price: Column | str, edges: tuple[float, ...] = PRICE_BAND_EDGES) -> Column:
    """Ordinal of a price's band: 0 for NULL or <= 0, then one per edge."""
    p = _col(price)
    expr = F.when(p.isNull() | (p <= 0), F.lit(0))
    for i, edge in enumerate(edges, start=1):
        expr = expr.when(p < edge, F.lit(i))
    return expr.otherwise(F.lit(len(edges) + 1)).cast("int")


def price_band_label(
    order: Column | str, labels: tuple[str, ...] = PRICE_BAND_LABELS
) -> Column:
    """Label of a band ordinal."""
    o = _col(order)
    expr = None
    for i, label in enumerate(labels):
        expr = (F.when(o == i, F.lit(label)) if expr is None else expr.when(o == i, F.lit(label)))
    return expr
