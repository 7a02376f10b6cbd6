"""Rankings of a comparison table: revenue leaders, growth contributors and
conversion declines.

Each ranking orders the segments, breaks ties by the segment keys (ascending,
NULLs last) so that results are repeatable, keeps the first ``k`` rows and
numbers them from 1.  The top-k is a ``TakeOrderedAndProject``: every task
keeps its own best ``k`` rows, so only ``k`` rows per task reach the final
merge.  Numbering happens after the limit, over at most ``k`` rows, so no
step ever sorts a whole table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str],
    columns: Sequence[str],
    k: int | None,
) -> DataFrame:
    """Rows of ``df`` in ``order`` (ties by ``keys``), the first ``k`` or all, with a ``rank``."""
    sort = [*order, *[F.col(c).asc_nulls_last() for c in keys]]
    top = df if k is None else df.orderBy(*sort).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*sort)).cast("int").alias("rank"), *columns)


def revenue_leaders(diag: DataFrame, keys: Sequence[str], columns: Sequence[str], k: int | None,
                    current_prefix: str = "nov_") -> DataFrame:
    """Segments by current-period revenue, highest first."""
    return ranked(diag, [F.col(current_prefix + "purchase_revenue").desc_nulls_last()], keys, columns, k)


def growth_contributors(diag: DataFrame, keys: Sequence[str], columns: Sequence[str], k: int | None) -> DataFrame:
    """Segments by revenue change, largest gain first; losses stay in the order."""
    return ranked(diag, [F.col("revenue_delta").desc_nulls_last()], keys, columns, k)


def well_supported(diag: DataFrame, min_carts: int, base_prefix: str = "oct_", current_prefix: str = "nov_") -> DataFrame:
    """Segments with a known conversion change and at least ``min_carts`` cart events in both periods."""
    return diag.filter(
        F.col("cart_to_purchase_rate_change_pp").isNotNull()
        & (F.col(base_prefix + "cart_events") >= min_carts)
        & (F.col(current_prefix + "cart_events") >= min_carts)
    )


def conversion_declines(diag: DataFrame, keys: Sequence[str], columns: Sequence[str], k: int | None,
                        min_carts: int = 1000, base_prefix: str = "oct_", current_prefix: str = "nov_") -> DataFrame:
    """Well-supported segments by cart-to-purchase rate change, largest decline first."""
    return ranked(well_supported(diag, min_carts, base_prefix, current_prefix), [F.col("cart_to_purchase_rate_change_pp").asc_nulls_last()],
                  keys, columns, k)
