"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoplens.llm.staging import Staging


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link with the smallest node that its ``node`` touches, itself included.

    A hub may touch a third of all nodes: the minimum is aggregated before the
    shuffle and joined back, so no task gathers the hub's links.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, staging: Staging) -> DataFrame:
    """Name each linked node by the smallest node of its component.

    ``links`` has the columns ``node`` and ``other`` in either direction;
    repeated links, self links and links with a null end are allowed and the
    last two are ignored.  Returns one row (``node``, ``component``) for each
    node that isn't the smallest of its component; no links give no rows.

    Every pass points the neighbours of each node at its smallest neighbour,
    first the larger ones, then the smaller ones, which ends after about the
    logarithm of the longest path.  Nothing but two totals reaches the driver.
    """
    edges = links.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    ).distinct()
    edges, before = staging.save(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _to_smallest(large.distinct())
        passed = (
            small.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(small.select("node", F.col("least").alias("other")))
            .where("node <> other")
            .distinct()
        )
        old, edges = edges, staging.save(passed, "links")
        staging.drop(old)
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if total == before:
            return edges.withColumnRenamed("other", "component")
        before = total
