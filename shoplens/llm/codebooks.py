"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined in rounds.  The distance of every part to a few fixed
pivots is computed once and stored.  In each round, only the distances between
pivots and the moved entries are new; their difference to the stored ones is a
lower bound of the distance between part and entry.  Entries are tried in the
order of this bound, and all whose bound exceeds the best distance found so far
are skipped.  All arithmetic is on whole numbers, so results do not depend on
how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shoplens.llm.staging import Staging

#: A component x is used as the whole number floor(SCALE * x).
SCALE = 4096
#: Largest size of such a number: squared distances of parts of any usual length then fit 64 bits.
LARGEST = 1 << 28
PIVOTS = 4


@dataclass
class VectorCodes:
    """Coded vectors (``vec_id``, ``label``, ``code``, ``error``) and the codebooks behind them.

    ``codebooks`` has the axes part, entry and position within the part.
    ``code`` holds one byte for each part, and ``error`` is the squared
    distance between a vector and the entries that stand for it.
    """

    rows: DataFrame
    codebooks: np.ndarray


def _is_whole(vector: str) -> Column:
    """Whether a vector is present and all of its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & finite


def _parts(vectors: pa.ListArray, parts: int, width: int) -> np.ndarray:
    """Vectors as whole numbers with the axes vector, part and position, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST // SCALE}")
    rows = np.zeros((len(vectors), parts * width), np.int64)
    rows[np.arange(parts * width) < sizes[:, None]] = values
    return rows.reshape(-1, parts, width)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances along the last axis, rounded down."""
    return np.sqrt(((a - b) ** 2).sum(axis=-1)).astype(np.int64)


def nearest(points: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the entry nearest to each point; ties go to the lower number.

    ``to_pivots`` holds the distance of each point to each pivot, rounded down.
    """
    apart = np.abs(to_pivots[:, None, :] - _distance(entries[:, None, :], pivots)).max(axis=2)
    bounds = np.maximum(apart - 2, 0) ** 2  # both distances are rounded
    order = np.argsort(bounds, axis=1, kind="stable")
    best, index = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    open_ = np.arange(len(points))
    for turn in range(len(entries)):
        open_ = open_[bounds[open_, order[open_, turn]] <= best[open_]]
        entry = order[open_, turn]
        distance = ((points[open_] - entries[entry]) ** 2).sum(axis=1)
        closer = (distance < best[open_]) | ((distance == best[open_]) & (entry < index[open_]))
        best[open_[closer]], index[open_[closer]] = distance[closer], entry[closer]
    return index, best


def _with_pivot_distances(pivots: np.ndarray):
    """Vectors as whole numbers, with the distance of each part to that part's pivots."""
    parts, _, width = pivots.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _parts(batch.column(2), parts, width)
            distances = _distance(points[:, :, None, :], pivots)
            lists = [
                pa.FixedSizeListArray.from_arrays(pa.array(a.reshape(-1), pa.int32()), a[0].size).cast(pa.list_(pa.int32()))
                for a in (points, distances)
            ] if len(points) else [pa.array([], pa.list_(pa.int32()))] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["vec_id", "label", "points", "distances"])

    return run


def _assigned(batch: pa.RecordBatch, codebooks: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The points of a batch with the entry and the squared distance of each part."""
    parts, count, width = pivots.shape
    points = batch.column("points").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
    distances = batch.column("distances").flatten().to_numpy().astype(np.int64).reshape(-1, parts, count)
    found = [nearest(points[:, p], distances[:, p], codebooks[p], pivots[p]) for p in range(parts)]
    return points, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _totals(codebooks: np.ndarray, pivots: np.ndarray):
    """For each entry the number of its parts and, per position, their sum: one set of rows for a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = codebooks.shape
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            points, index, _ = _assigned(batch, codebooks, pivots)
            for p in range(parts):
                np.add.at(totals[p, :, :width], index[:, p], points[:, p])
                totals[p, :, width] += np.bincount(index[:, p], minlength=entries)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.reshape(-1))], ["place", "total"])

    return run


def _codes(codebooks: np.ndarray, pivots: np.ndarray):
    """The code and error of each vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, index, distance = _assigned(batch, codebooks, pivots)
            codes = pa.array([row.tobytes() for row in index.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes, pa.array(distance.sum(axis=1))], ["vec_id", "label", "code", "error"])

    return run


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> VectorCodes:
    """Learn a codebook for each part of the vectors and code every vector by it.

    Reads ``vec_id``, ``embedding`` and ``label``.  Rows whose vector is null
    or holds a null, NaN or infinite component are left out.  Vectors are cut
    into ``parts`` equal parts; shorter ones count as filled up with zeros.
    Each codebook starts from the parts of the vectors with the smallest
    ``vec_id`` (at most 256 ``entries``; fewer if there are fewer vectors).
    A round gives every part to its nearest entry and moves the entry to the
    mean of its parts, rounded down; an entry without parts stays.  Repeated
    rows count as often as they occur, and an empty table has no codes.

    Only the codebooks pass through the driver, whatever the number of rows.
    """
    staging = Staging(vectors, "vector-codes")
    whole = vectors.where(_is_whole("embedding")).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    longest = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = [row.embedding for row in whole.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).collect()]
    codebooks = _parts(pa.array(first, pa.list_(pa.float64())), parts, width).swapaxes(0, 1)
    pivots = codebooks[:, :PIVOTS]

    label = vectors.schema["label"].dataType.simpleString()
    points = staging.save(
        whole.mapInArrow(_with_pivot_distances(pivots), f"vec_id long, label {label}, points array<int>, distances array<int>"), "points"
    )
    for _ in range(rounds if first else 0):
        summed = points.mapInArrow(_totals(codebooks, pivots), "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
        totals = np.zeros(codebooks.size + parts * len(first), object)
        for place, total in summed.collect():
            totals[place] = int(total)
        totals = totals.reshape(parts, len(first), width + 1)
        used = totals[:, :, width] > 0
        codebooks = codebooks.copy()
        codebooks[used] = (totals[used][:, :width] // totals[used][:, width:]).astype(np.int64)
    coded = points.mapInArrow(_codes(codebooks, pivots), f"vec_id long, label {label}, code binary, error long")
    return VectorCodes(staging.save(coded, "codes"), codebooks)
