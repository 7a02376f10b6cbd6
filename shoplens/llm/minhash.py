"""Near-duplicate documents: circulant MinHash finds candidates, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.components import connected_components
from shoplens.llm.prefilter import mostly_listed
from shoplens.llm.staging import Staging
from shoplens.llm.words import jaccard, mix, shingle_sets

#: Most documents that one block of a dense group holds.
BLOCK = 500


class CirculantMinHash:
    """MinHash signatures from two permutations.

    The first permutation places a shingle on a ring of ``2 ** ring_bits``
    slots.  The second holds a rank for each slot, and coordinate k of the
    signature is the smallest rank over the set after turning the ring by k
    slots.  A shingle's ranks under all turns are neighbours in memory, so one
    read serves the whole signature.
    """

    def __init__(self, bands: int, rows: int, ring_bits: int = 20, seed: int = 7) -> None:
        ranks = np.random.default_rng(seed).permutation(1 << ring_bits).astype(np.uint32)
        size = bands * rows
        self.turns = sliding_window_view(np.concatenate([ranks, ranks[:size]]), size)
        self.shift = np.uint64(64 - ring_bits)
        self.bands, self.rows = bands, rows

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        slots = (mix(shingles) >> self.shift).astype(np.int64)
        parts = [self.turns[slots[i : i + 1024]].min(axis=0) for i in range(0, len(slots), 1024)]
        return np.min(parts, axis=0)

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band; sets that agree on a band's coordinates share its key."""
        rows = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        keys = np.arange(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            keys = mix(keys + rows[:, k] + np.uint64(1))
        return keys.view(np.int64)


def _describe(words: int, bands: int, rows: int):
    """Per document its set size, a key that equal sets share, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(bands, rows)
        for batch in batches:
            sizes, sets, keys = [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(hasher.band_keys(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "set_key", "bands"],
            )

    return run


def _similar(both: int, union: int, percent: int) -> bool:
    return 100 * both >= percent * union


def _confirm(words: int, percent: int):
    """Of pairs with both texts, those whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a = shingle_sets(batch.column(2).to_pylist(), words)
            b = shingle_sets(batch.column(3).to_pylist(), words)
            good = pa.array([_similar(*jaccard(x, y), percent) for x, y in zip(a, b)], pa.bool_())
            yield batch.select([0, 1]).filter(good)

    return run


def _links_in_block(words: int, percent: int):
    """Links from the open documents of a block to its members, one for each other component."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = block.assign(shingles=list(shingle_sets(block["text"].tolist(), words)))
        members = block[~block["open"]].reset_index(drop=True)
        if len(members):
            sizes = members["shingles"].map(len).to_numpy()
            held = np.concatenate(members["shingles"].tolist())
            order = np.argsort(held, kind="stable")
            held, holder = held[order], np.repeat(np.arange(len(members)), sizes)[order]
            for row in block[block["open"]].itertuples():
                low, high = (np.searchsorted(held, row.shingles, side) for side in ("left", "right"))
                hits = np.concatenate([holder[i:j] for i, j in zip(low, high)])
                both = np.bincount(hits, minlength=len(members))
                near = 100 * both >= percent * (sizes + len(row.shingles) - both)
                others = members[near & (members["component"] != row.component).to_numpy()]
                found += [(row.node, other) for other in others.drop_duplicates("component")["node"]]
        return pd.DataFrame(found, columns=["node", "other"], dtype="int64")

    return run


class _Groups:
    """The links confirmed so far, as the component of each linked document."""

    def __init__(self, staging: Staging) -> None:
        self.staging = staging
        self.members: DataFrame | None = None

    def add(self, links: DataFrame) -> None:
        if self.members is not None:
            links = links.union(self.members.select("node", F.col("component").alias("other")))
        self.members = connected_components(links, self.staging)

    def label(self, df: DataFrame, column: str, label: str) -> DataFrame:
        """``df`` with the component of the document in ``column``, by default itself."""
        members = self.members.select(F.col("node").alias(column), F.col("component").alias("_found"))
        return df.join(members, column, "left").withColumn(label, F.coalesce("_found", column)).drop("_found")


def _candidates(described: DataFrame) -> DataFrame:
    """Each document with the smallest document of every band bucket it lies in.

    Equal sets are one document here.  ``crowded`` tells that a bucket holds
    more than these two, so that pairs of it remain which this list lacks.
    """
    distinct = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    buckets = distinct.where("node IS NOT NULL").select("node", F.explode("bands").alias("bucket"))
    bucket = Window.partitionBy("bucket")
    return (
        buckets.withColumns({"leader": F.min("node").over(bucket), "size": F.count("*").over(bucket)})
        .where("node <> leader")
        .groupBy("node", "leader")
        .agg(F.max(F.col("size") > 2).alias("crowded"))
    )


def _open_blocks(candidates: DataFrame, groups: _Groups) -> DataFrame:
    """Blocks in which documents meet the rest of a crowded bucket.

    A document is open towards the component of a bucket's leader while it
    isn't in it.  It has to meet all members of that component and the other
    open documents.  Both sides are cut into blocks of bounded size, so a
    group of copies of any size is spread over many tasks, and only the few
    open documents are repeated, not the pairs.
    """
    apart = groups.label(groups.label(candidates.where("crowded"), "node", "component"), "leader", "cluster")
    open_ = apart.where("component <> cluster").select("cluster", "node", "component").distinct()
    open_ = groups.staging.save(open_, "open")
    clusters = open_.select("cluster").distinct()
    inside = groups.members.select(F.col("component").alias("cluster"), "node", "component").union(
        clusters.select("cluster", F.col("cluster").alias("node"), F.col("cluster").alias("component"))
    )
    members = inside.join(clusters, "cluster", "left_semi").union(open_).distinct()
    members = groups.staging.save(members, "members")
    blocks = lambda df, name: df.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    counts = blocks(members, "rows").join(blocks(open_, "columns"), "cluster")

    def dealt(df: DataFrame, own: str, other: str, is_open: bool) -> DataFrame:
        return df.join(counts, "cluster").select(
            "cluster", "node", "component", F.lit(is_open).alias("open"),
            F.pmod(F.xxhash64("node"), own).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        )

    return dealt(members, "rows", "columns", False).unionByName(dealt(open_, "columns", "rows", True))


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, bands: int = 40, rows: int = 6
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are similar.

    Two documents are linked if the intersection of their sets has at least
    ``percent`` % of the size of their union.  With 40 bands of 6 coordinates
    a link at exactly 80 % is missed once in about 200,000 times, and better
    ones far more rarely.  Linked documents form groups with all they reach.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    for each row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    doc_id of the group) and ``kept`` (whether it is that one).  A text without
    words, or null, is linked with nothing.  A row without a doc_id has its
    set size, takes the group of an equal text if there is one, and is kept
    only if it has none.  Rows that share a doc_id are each judged by their own
    text.  An empty table gives an empty result.
    """
    return _grouped(documents, words, percent, bands, rows).drop("text_hash")


def without_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group that ``near_duplicates`` finds, with all columns.

    Rows that share a doc_id stay or go by their own text; equal rows and rows without a doc_id all stay.
    """
    copies = _grouped(documents, words, percent).where("NOT kept").select("doc_id", "text_hash").distinct().toDF("copy_id", "copy_hash")
    same_row = (documents["doc_id"] == copies["copy_id"]) & (F.xxhash64(documents["text"].cast("string")) == copies["copy_hash"])
    return documents.join(copies, same_row, "left_anti")


def _grouped(documents: DataFrame, words: int, percent: int, bands: int = 40, rows: int = 6) -> DataFrame:
    """The rows of ``near_duplicates``, each with a hash of its text."""
    staging = Staging(documents, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = documents.withColumn("text_hash", F.xxhash64("text"))
    described = staging.save(
        hashed.mapInArrow(
            _describe(words, bands, rows), "doc_id long, text_hash long, n_shingles long, set_key binary, bands array<long>"
        ),
        "described",
    )
    candidates = staging.save(_candidates(described), "candidates")
    groups = _Groups(staging)

    texts = documents.select(F.col("doc_id").alias("node"), "text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        pairs = staging.save(pairs, "pairs")
        leaders = pairs.select(F.col("leader").alias("node"))
        leaders = mostly_listed(texts, "node", leaders).toDF("leader", "leader_text")
        both = pairs.join(mostly_listed(texts, "node", pairs), "node").join(leaders, "leader")
        both = both.select("node", "leader", "text", "leader_text")
        return both.mapInArrow(_confirm(words, percent), "node long, other long")

    # Most copies reach their group through one leader; only then are the other pairs worth their texts.
    groups.add(confirmed(candidates.groupBy("node").agg(F.min("leader").alias("leader"))))
    apart = groups.label(groups.label(candidates, "node", "a"), "leader", "b").where("a <> b")
    groups.add(confirmed(apart.select("node", "leader")))
    blocks = staging.save(_open_blocks(candidates, groups), "blocks")
    blocks = blocks.join(mostly_listed(texts, "node", blocks), "node")
    links = blocks.groupBy("cluster", "rows", "columns").applyInPandas(_links_in_block(words, percent), "node long, other long")
    groups.add(links)

    same = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    named = groups.label(described.drop("bands").join(same, "set_key", "left").withColumn("first", F.coalesce("first", "doc_id")), "first", "component_id")
    return named.select(
        "doc_id", "text_hash", "n_shingles", "component_id",
        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"),
    )
