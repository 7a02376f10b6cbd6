"""Pack pieces of documents into as few full sequences as possible.

Only the histogram of lengths is planned with: a sequence is a pattern of a few
lengths, and a plan says how often each pattern occurs.  The plan has the same
size for a thousand documents and for a trillion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.staging import Staging

#: Pieces of one length are numbered in so many independent shares.
SHARES = 64
#: Rounds of the fit of pattern counts, and three-document patterns that join it.
FIT_ROUNDS = 300
TRIPLES = 20_000


@dataclass
class Pattern:
    """``count`` sequences that all hold these lengths, longest first, with ``room`` left."""

    lengths: list[tuple[int, int]]  # (length, how many of it)
    count: int
    room: int


def full_patterns(histogram: np.ndarray, size: int) -> np.ndarray:
    """Patterns of one, two and three documents that fill a sequence, as rows of lengths padded with 0.

    Of the three-document patterns, those whose scarcest length is most
    frequent are taken.
    """
    a = np.arange(1, size // 2 + 1)
    pairs = np.stack([size - a, a, np.zeros_like(a)], axis=1)
    b, c = np.meshgrid(np.arange(1, size), np.arange(1, size), indexing="ij")
    first = size - b - c
    triples = np.stack([first, b, c], axis=-1)[(first >= b) & (b >= c)]
    scarcest = histogram[triples].min(axis=1)
    triples = triples[np.argsort(-scarcest, kind="stable")[:TRIPLES]]
    rows = np.concatenate([[[size, 0, 0]], pairs, triples])
    return rows[np.where(rows > 0, histogram[rows], 1).min(axis=1) > 0]


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often each pattern occurs so that together they match the histogram.

    Multiplicative updates keep every count positive and never raise the error.
    """
    used = patterns > 0
    target = np.where(used, histogram[patterns], 0).sum(axis=1).astype(float)
    counts = target / np.maximum(1, np.bincount(patterns.ravel(), minlength=len(histogram)))[patterns].max(axis=1)
    for _ in range(FIT_ROUNDS):
        made = np.bincount(patterns.ravel(), np.repeat(counts, patterns.shape[1]), minlength=len(histogram))
        counts *= target / np.maximum(np.where(used, made[patterns], 0).sum(axis=1), 1e-9)
    return counts


def _best_fit(left: np.ndarray, size: int) -> list[Pattern]:
    """Best-fit decreasing over a histogram: equal sequences are handled together."""
    by_room: dict[int, list[Pattern]] = {}

    def put(pattern: Pattern) -> None:
        by_room.setdefault(pattern.room, []).append(pattern)

    for length in range(size, 0, -1):
        n = int(left[length])
        room = length
        while n and room < size:
            if not by_room.get(room):
                room += 1
                continue
            old = by_room[room].pop()
            each = min(room // length, n)
            count = min(old.count, n // each)
            if count < old.count:
                put(Pattern(old.lengths, old.count - count, room))
            put(Pattern([*old.lengths, (length, each)], count, room - each * length))
            n -= count * each
        each = size // length
        for count, held in ((n // each, each), (1, n % each)):
            if count and held:
                put(Pattern([(length, held)], count, size - held * length))
    return [pattern for patterns in by_room.values() for pattern in patterns]


def plan_sequences(histogram: np.ndarray, size: int) -> list[Pattern]:
    """Patterns that use up the histogram exactly; ``histogram[n]`` is the number of pieces of n ids.

    Counts of full patterns come from a least-squares fit, rounded down and
    held to what is there.  The rest is packed best-fit.
    """
    left = histogram.astype(np.int64).copy()
    patterns = full_patterns(left, size)
    counts = fit_counts(patterns, left)
    plan = []
    for k in np.argsort(-counts, kind="stable"):
        lengths, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        count = min(int(counts[k]), int((left[lengths] // each).min()))
        if count:
            left[lengths] -= count * each
            plan.append(Pattern([(int(n), int(e)) for n, e in zip(lengths, each)][::-1], count, 0))
    return plan + _best_fit(left, size)


def _slots(plan: list[Pattern], size: int) -> list[np.ndarray]:
    """For each length, rows (first piece, first sequence, offset) in the order of its pieces."""
    slots: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]
    given = [0] * (size + 1)
    sequence = 0
    for pattern in plan:
        offset = 0
        for length, each in pattern.lengths:
            for _ in range(each):
                slots[length].append((given[length], sequence, offset))
                given[length] += pattern.count
                offset += length
        sequence += pattern.count
    return [np.array(rows, np.int64).reshape(-1, 3) for rows in slots]


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Give every piece a place in a sequence of at most ``size`` ids.

    Reads ``doc_id``, ``piece`` and ``length`` (1 to ``size``) and returns all
    columns with ``sequence_id`` and ``offset`` added (columns of these names
    are replaced).  Sequences are filled from offset 0 without gaps.  Rows
    with a null key or repeated rows each get a place of their own.  An empty
    table gives an empty result.  A length out of range is an error.

    The driver sees one count for each length and share; places are then
    worked out from the plan where the rows are.  A full piece is a sequence
    by itself, with a negative number, and isn't shuffled.
    """
    staging = Staging(pieces, "packing")
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SHARES)).cast("int")
    pieces = staging.save(pieces.drop("sequence_id", "offset").withColumn("_share", share), "pieces")
    counts = np.zeros((size + 1, SHARES), np.int64)
    shorter = pieces.where(~F.col("length").eqNullSafe(size))
    for length, part, n in shorter.groupBy("length", "_share").count().collect():
        if length is None or not 1 <= length <= size:
            raise ValueError(f"a piece has {length} ids; 1 to {size} are allowed")
        counts[length, part] = n
    before = np.cumsum(counts, axis=1) - counts
    plan = _slots(plan_sequences(counts.sum(axis=1), size), size)
    shared = pieces.sparkSession.sparkContext.broadcast((before, plan))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, plan = shared.value
        for batch in batches:
            length, part, place = (batch.column(name).to_numpy() for name in ("length", "_share", "_place"))
            number = before[length, part] + place - 1
            sequence, offset = np.empty((2, len(length)), np.int64)
            for n in np.unique(length):
                rows = length == n
                slot = plan[n][np.searchsorted(plan[n][:, 0], number[rows], "right") - 1]
                sequence[rows] = slot[:, 1] + number[rows] - slot[:, 0]
                offset[rows] = slot[:, 2]
            kept = batch.drop_columns(["_share", "_place"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"]
            )

    numbered = shorter.withColumn("_place", F.row_number().over(Window.partitionBy("length", "_share").orderBy("doc_id", "piece")))
    schema = pieces.drop("_share").schema.add("sequence_id", "long").add("offset", "long")
    full = pieces.where(F.col("length") == size).drop("_share")
    full = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return numbered.mapInArrow(run, schema).union(full)
