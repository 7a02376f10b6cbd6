"""Staging (category levels) and segment scopes and dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.segments import (
    category_level,
    price_band_label,
    price_band_order,
    subcategory_keys,
    unknown_bucket,
)
from shoplens.schema import CATEGORY_LEVEL_COLUMNS


def stage_events(clean: DataFrame) -> DataFrame:
    """Clean events plus ``category_l1`` .. ``category_l4`` split from the path."""
    levels = [category_level("category_code", i + 1).alias(name) for i, name in enumerate(CATEGORY_LEVEL_COLUMNS)]
    return clean.select("*", *levels)


# Scope of the smartphone tables: level 1 'electronics' and level 2
# 'smartphone', compared exactly (case matters).
SMARTPHONE_L1 = "electronics"
SMARTPHONE_L2 = "smartphone"


def smartphone_scope(code: Column | str = "category_code") -> Column:
    """Rows whose category path starts with the levels electronics, smartphone.

    Written as a prefix test plus the exact level test: the prefix test is
    what a Parquet scan can push down, the level test keeps the exact meaning
    (``electronics.smartphones`` is outside).
    """
    c = F.col(code) if isinstance(code, str) else code
    return (
        c.startswith(f"{SMARTPHONE_L1}.{SMARTPHONE_L2}")
        & (category_level(c, 1) == SMARTPHONE_L1)
        & (category_level(c, 2) == SMARTPHONE_L2)
    )


def electronics_scope(l1: Column | str = "category_l1") -> Column:
    """Rows of the electronics top-level category (exact, case kept)."""
    c = F.col(l1) if isinstance(l1, str) else l1
    return c == SMARTPHONE_L1


def category_dims() -> dict[str, Column]:
    """Top-level category, NULL made 'unknown'."""
    return {"category_l1": unknown_bucket(category_level("category_code", 1))}


def subcategory_dims() -> dict[str, Column]:
    """Category and subcategory keys ('unknown' / 'unspecified' buckets)."""
    k1, k2 = subcategory_keys(category_level("category_code", 1), category_level("category_code", 2))
    return {"category_l1": k1, "category_l2": k2}


def brand_dims() -> dict[str, Column]:
    """Clean brand, NULL made 'unknown'."""
    return {"brand": unknown_bucket("brand")}


def price_band_dims() -> dict[str, Column]:
    """Band ordinal and label of each event's own price."""
    order = price_band_order("price")
    return {"price_band_order": order, "price_band": price_band_label(order)}


def brand_price_band_dims() -> dict[str, Column]:
    """Brand and price band."""
    return {**brand_dims(), **price_band_dims()}


def slice_events(
    events: DataFrame,
    category_l1: str | None = None,
    category_l2: str | None = None,
    brand: str | None = None,
    price_band: str | None = None,
) -> DataFrame:
    """Events of one dashboard slicer selection; ``None`` leaves a slicer open.

    Values compare with the segment keys of the marts, so ``'unknown'``
    selects missing categories or brands and ``'unspecified'`` a missing
    subcategory.
    """
    cond = F.lit(True)
    keys = {**subcategory_dims(), **brand_dims(), **price_band_dims()}
    for name, value in (("category_l1", category_l1), ("category_l2", category_l2), ("brand", brand),
                        ("price_band", price_band)):
        if value is not None:
            cond = cond & (keys[name] == value)
    return events.filter(cond)
