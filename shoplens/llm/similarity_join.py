"""Documents whose shingle sets are similar, by an exact join over index lists of blocks.

All shingles have one global order, which is cut into blocks.  Two sets of the
wanted similarity differ in fewer shingles than there are blocks, so at least
one block holds the same shingles in both.  An index list names the sets that
agree in a block; the blocks at the end of the order, without which a common
one still remains, are skipped and never indexed.

Sets of one list are mostly copies of its first one.  Their differences to it
are computed once.  What two of them have in common then follows from these
differences alone, and most pairs are decided by the sizes of the differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.prefilter import mostly_listed
from shoplens.llm.staging import Staging
from shoplens.llm.words import mix, shingle_sets

#: Shingles that the sets of one group hold together, before it is split; each set counts for some more.
GROUP_SHINGLES = 500_000
_SET_COST = 100
#: Sets fall into size classes; each class reaches to 1.5 times the size of the one before.
_CLASS_ENDS = np.unique((4 * 1.5 ** np.arange(60)).astype(np.int64))
#: A block with fewer shingles than this says little, and is indexed only where a set has many such blocks.
_FULL = 2


class BlockIndex:
    """Keys of the index lists in which a set stands, for links at ``percent`` % or more."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self._cuts: dict[int, tuple[int, int, np.ndarray, np.ndarray]] = {}

    def most_apart(self, sizes: int) -> int:
        """In how many shingles two linked sets can differ whose sizes add up to ``sizes``."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys for an ascending set; linked sets that aren't equal share at least one."""
        size = len(shingles)
        largest = 100 * size // self.percent  # of a linked set
        apart = self.most_apart(size + largest)
        first, last = np.searchsorted(_CLASS_ENDS, [size, largest])
        if apart == 0:
            return np.zeros(0, np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        return np.concatenate([self._class_keys(shingles, sums, c, apart) for c in range(first, last + 1)]).view(np.int64)

    def _class_keys(self, shingles: np.ndarray, sums: np.ndarray, size_class: int, apart: int) -> np.ndarray:
        """Keys towards linked sets of which the larger one is in ``size_class``.

        Of the first ``apart + 1 + spare`` blocks, linked sets agree in more
        than ``spare``.  Up to ``spare`` blocks that are hardly filled are
        therefore left out of each set.
        """
        most, spare, edges, salts = self._cut(size_class)
        indexed = min(apart, most) + 1 + spare
        at = np.searchsorted(shingles, edges[: indexed + 1])
        if indexed + 1 == len(edges):
            at[-1] = len(shingles)
        hollow = np.flatnonzero(np.diff(at) < _FULL)
        keys = mix(sums[at[1:]] - sums[at[:-1]] + salts[:indexed])
        return np.delete(keys, hollow[-spare:])

    def _cut(self, size_class: int) -> tuple[int, int, np.ndarray, np.ndarray]:
        """How the order is cut into blocks for a size class: their edges, and a number that tells them apart."""
        if size_class not in self._cuts:
            most = self.most_apart(2 * int(_CLASS_ENDS[size_class]))
            spare = 1 + most // 20
            blocks = most + 1 + spare
            edges = np.array([min(k * 2**64 // blocks, 2**64 - 1) for k in range(blocks + 1)], np.uint64)
            salts = mix(np.arange(blocks, dtype=np.uint64) + np.uint64(size_class << 32))
            self._cuts[size_class] = most, spare, edges, salts
        return self._cuts[size_class]


def _describe(words: int, percent: int):
    """Per document the size of its set, a key that equal sets share, and its index lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = BlockIndex(percent)
        for batch in batches:
            sizes, sets, keys = [], [], []
            for shingles in shingle_sets(batch.column(1).to_pylist(), words):
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                keys.append(index.keys(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "lists"],
            )

    return run


def _leaders(described: DataFrame, staging: Staging) -> DataFrame:
    """Each set with the first set of every index list it stands in.

    Linked sets that aren't equal share a leader, or one is the other's.
    Lists of one set, by far the most, are dropped before the join.
    """
    distinct = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("lists").alias("lists")
    )
    entries = distinct.where("node IS NOT NULL").select("node", "size", F.explode("lists").alias("list"))
    shared = staging.save(entries.groupBy("list").agg(F.min("node").alias("leader"), F.count("*").alias("sets")).where("sets > 1").drop("sets"), "lists")
    return mostly_listed(entries, "list", shared).join(shared, "list").select("leader", "node", "size").distinct()


def _links_in_group(words: int, percent: int):
    """Links within a group that join sets which no earlier link joins.

    ``open`` sets meet all others.  With D for the number of shingles in which
    two sets differ, D(a, b) follows from the differences of both to the first
    set of the group; sets that are joined already aren't compared.
    """
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        nodes, joined, found = group["node"].to_numpy(), group["component"].to_numpy().copy(), []
        first, sizes, changes = None, [], []
        for shingles in shingle_sets(group["text"].tolist(), words):
            first = shingles if first is None else first
            sizes.append(len(shingles))
            changes.append(np.setxor1d(first, shingles, assume_unique=True))
        sizes, changed = np.array(sizes), np.array([len(c) for c in changes])
        held = np.concatenate(changes)
        order = np.argsort(held, kind="stable")
        held, holder = held[order], np.repeat(np.arange(len(group)), changed)[order]
        for i in np.flatnonzero(group["open"].to_numpy()):
            limit = (100 - percent) * (sizes + sizes[i]) // (100 + percent)
            others = (joined != joined[i]) & (np.abs(changed - changed[i]) <= limit)
            if not others.any():
                continue
            near = others & (changed + changed[i] <= limit)
            if (others & ~near).any():
                low, high = np.searchsorted(held, changes[i]), np.searchsorted(held, changes[i], "right")
                hits = np.concatenate([holder[a:b] for a, b in zip(low, high)] or [holder[:0]])
                both = np.bincount(hits, minlength=len(group))
                near = others & (changed + changed[i] - 2 * both <= limit)
            reached, at = np.unique(joined[near], return_index=True)
            found += [(nodes[i], nodes[j]) for j in np.flatnonzero(near)[at]]
            joined[np.isin(joined, reached)] = joined[i]
        return pd.DataFrame(found, columns=["node", "other"], dtype="int64")

    return run


def _parts(counted: Column) -> Column:
    """Into how many parts the counted sets of a group are split."""
    return F.ceil(F.sum(F.when(counted, F.col("size") + _SET_COST)) / GROUP_SHINGLES).cast("int")


def _named(df: DataFrame, components: DataFrame, column: str, label: str) -> DataFrame:
    """``df`` with the component of the document in ``column``, by default itself."""
    found = components.select(F.col("node").alias(column), F.col("component").alias(label))
    return df.join(found, column, "left").withColumn(label, F.coalesce(label, column))


def _dealt(members: DataFrame) -> DataFrame:
    """Members of each leader's group, dealt to parts of bounded size.

    Open members meet every part, so they are repeated once for each.
    """
    counts = members.groupBy("leader").agg(_parts(F.lit(True)).alias("rows"), _parts(F.col("open")).alias("columns"))
    both = members.join(counts, "leader").withColumn("at", F.xxhash64("node"))
    column = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    as_row = both.select("leader", "node", "component", F.pmod("at", "rows").alias("row"), column("columns").alias("column"), F.lit(False).alias("open"))
    as_column = both.where("open").select("leader", "node", "component", column("rows").alias("row"), F.pmod("at", "columns").alias("column"), F.lit(True).alias("open"))
    return as_row.union(as_column).groupBy("leader", "row", "column", "node").agg(F.min("component").alias("component"), F.max("open").alias("open"))


def join_similar(documents: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles are similar, and name what each reaches.

    Two documents are linked if the intersection of their sets has at least
    ``percent`` % of the size of their union.  No link is missed: candidates
    come from an exact rule, not from samples of the sets.

    Reads ``doc_id`` and ``text``.  Returns for each row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that can be
    reached by links.  A text of fewer words is one shingle; a text without
    words, or null, is linked with nothing.  A row without a doc_id takes the
    component of an equal text, if there is one, and links no others.  Rows
    that share a doc_id are one document, linked by each of its texts.  An
    empty table gives an empty result.
    """
    staging = Staging(documents, "similarity-join")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = staging.save(
        documents.mapInArrow(_describe(words, percent), "doc_id long, n_shingles long, set_key binary, lists array<long>"), "described"
    )
    members = staging.save(_leaders(described, staging), "members")
    texts = documents.select(F.col("doc_id").alias("node"), "text")

    def links(groups: DataFrame) -> DataFrame:
        groups = staging.save(groups, "groups")
        with_text = groups.join(mostly_listed(texts, "node", groups), "node")
        return with_text.groupBy("leader", "row", "column").applyInPandas(_links_in_group(words, percent), "node long, other long")

    # Nearly all members are copies of their leader, which therefore stands in every part of its group.
    part = members.groupBy("leader").agg(_parts(F.lit(True)).alias("parts"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    row = F.when(F.col("node") == F.col("leader"), every).otherwise(F.array(F.pmod(F.xxhash64("node"), "parts").cast("int")))
    first = members.join(part, "leader").select(
        "leader", F.explode(row).alias("row"), F.lit(0).alias("column"), "node", F.col("node").alias("component"), F.lit(True).alias("open")
    )
    joined = connected_components(links(first), staging)

    # Members of split groups that aren't joined to their leader meet the other parts.
    split = members.join(part.where("parts > 1").select("leader"), "leader")
    split = _named(_named(split, joined, "node", "component"), joined, "leader", "home")
    split = staging.save(split.withColumn("open", F.col("component") != F.col("home")).drop("home"), "split")
    rest = _dealt(split.join(split.where("open").select("leader").distinct(), "leader", "left_semi"))
    reached = connected_components(links(rest).union(joined.select("node", F.col("component").alias("other"))), staging)

    same = described.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    same = same.join(reached, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return described.join(same, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
