"""Document fingerprints by winnowing, and how they hold up when a text is edited."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoplens.llm.words import mix

#: Characters of a gram, and grams of a window: a shared run of GRAM + WINDOW - 1 characters always shares a hash.
GRAM, WINDOW = 12, 20
#: Documents that are ordered and compared together, as long as this makes no more than so many ranges.
BLOCK_ROWS, MOST_RANGES = 4000, 10_000
_PLACE = np.uint64(0xFFFFFFFF)


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Rows (place, hash) of the grams that are smallest in some window, in order.

    Of equal hashes in a window the rightmost is taken.  A text shorter than a
    gram is one gram; one shorter than a window is one window; an empty text
    has no fingerprint.
    """
    if not text:
        return np.empty((0, 2), np.uint32)
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    gram = min(gram, len(points))
    n = len(points) - gram + 1
    # A rolling hash by doubling: runs of 1, 2, 4 ... characters are joined until they span a gram.
    hashes, span = mix(points + np.uint64(1)), 1
    while span < gram:
        step = min(span, gram - span)
        hashes, span = mix(hashes[:-step] * np.uint64(3) + hashes[step:]), span + step
    least = (hashes & ~_PLACE) | (_PLACE - np.arange(n, dtype=np.uint64))
    span, window = 1, min(window, n)
    while span < window:
        step = min(span, window - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    chosen = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return np.stack([_PLACE - (chosen & _PLACE), chosen >> np.uint64(32)], axis=1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints; two empty ones are equal."""
    x, y = np.unique(a[:, 1]), np.unique(b[:, 1])
    if not len(x) and not len(y):
        return 1.0
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def _text_of(fingerprint: np.ndarray) -> str:
    """Place and hash of each chosen gram, eight hexadecimal digits each."""
    return fingerprint.astype(">u4").tobytes().hex()


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with the one after it; rows come block by block, in order, guards last."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last = None
    for batch in batches:
        rows = []
        for block, guard, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
            own = winnow(text)
            if last is not None and last[:2] == (block, False):
                _, _, before, changed, print_ = last
                cut = len(changed) // 3
                edited = changed[: len(changed) - cut] + text[:cut]
                edited_print = winnow(edited)
                rows.append((
                    before, len(changed), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), _text_of(print_),
                    _text_of(edited_print), likeness(print_, edited_print), likeness(print_, own),
                ))
            last = block, guard, doc_id, text, own
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)


def _blocks(edges: np.ndarray):
    """The block of each doc_id, and whether it is the block's largest."""

    @F.arrow_udf("block int, edge boolean")
    def block_of(ids: pa.Array) -> pa.Array:
        values = ids.fill_null(edges[0]).to_numpy(zero_copy_only=False)
        block = np.searchsorted(edges, values)
        edge = (edges[block] == values) & ids.is_valid().to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([pa.array(block, pa.int32()), pa.array(edge)], ["block", "edge"])

    return block_of


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text, an edited copy of it, and compare them.

    The copy's last third (rounded down) is replaced by as many characters
    from the start of the next document in descending order of doc_id; the
    first document follows the last.  Returns for each row ``doc_id``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness to the edited copy and to the
    next document, 0 to 1).

    A null text counts as empty.  Rows without a doc_id come after the
    smallest one, and rows with the same doc_id follow each other by text.  An
    empty table gives an empty result.

    The table is cut into ranges of doc_id.  The largest document of each
    range is also sent to the range above it, where it is the next of the
    smallest one, so every range is worked on alone.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = min(MOST_RANGES, max(1, documents.count() // BLOCK_ROWS))
    shares = [(k + 1) / parts for k in range(parts)]
    edges, top = documents.agg(F.percentile_approx("doc_id", shares, 10 * parts + 1000), F.max("doc_id")).first()
    edges = np.unique(np.array([*(edges or []), 0 if top is None else top], np.int64))
    dealt = documents.withColumn("at", _blocks(edges)(F.col("doc_id")))
    here = F.struct(F.col("at.block").alias("block"), F.lit(False).alias("guard"))
    above = F.struct(((F.col("at.block") + 1) % len(edges)).alias("block"), F.lit(True).alias("guard"))
    places = F.when(F.col("at.edge"), F.array(here, above)).otherwise(F.array(here))
    if top is None:  # no doc_id at all: the rows follow each other by text, and the first follows the last
        first = documents.agg(F.min("text").alias("text")).where("text IS NOT NULL")
        rows = documents.select(F.lit(0).alias("block"), F.lit(False).alias("guard"), "doc_id", "text").union(
            first.select(F.lit(0), F.lit(True), F.lit(None).cast("long"), "text")
        )
    else:
        rows = dealt.select("doc_id", "text", F.explode(places).alias("place")).select("place.block", "place.guard", "doc_id", "text")
    ordered = rows.repartition("block").sortWithinPartitions("block", "guard", F.desc_nulls_last("doc_id"), "text")
    return ordered.mapInArrow(
        _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
