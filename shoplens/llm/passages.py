"""Passages that repeat across documents, wherever in a text they stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.components import connected_components
from shoplens.llm.prefilter import mostly_listed
from shoplens.llm.staging import Staging
from shoplens.llm.words import mix, shingles, word_hashes

#: Words of a paragraph, and words within which one has to begin: a shared run of PARAGRAPH + REACH - 1 words shares one.
#: Passages go on for up to REACH words beyond a paragraph; a shared run that goes on for longer holds another one.
PARAGRAPH, REACH = 24, 24
#: Words of a shingle, and shingles of a paragraph.
SHINGLE = 5
SIZE = PARAGRAPH - SHINGLE + 1
_NONE = np.uint64(2**64 - 1)
_PLACE = np.uint64(2**32 - 1)
#: Words of all texts that are worked on at a time.
_CHUNK = 1 << 18


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values, span = np.minimum(values[:-step], values[step:]), span + step
    return values


def paragraph_starts(hashes: np.ndarray, ends: np.ndarray | None = None) -> np.ndarray:
    """Places where a paragraph begins, chosen by the text itself.

    The place of the smallest shingle within ``REACH`` words begins one, so
    the same passage is cut the same way wherever it stands.  For several
    texts in a row, ``ends`` has the place where each one ends.
    """
    size = len(hashes) + SHINGLE - 1
    ends = np.array([size]) if ends is None else ends
    begins = np.append(0, ends[:-1])
    left = np.repeat(ends, ends - begins) - np.arange(size)
    places = np.flatnonzero(left >= PARAGRAPH)
    marked = np.full(size + REACH - 1, _NONE)
    marked[places] = (mix(hashes[places] + np.uint64(9)) & ~_PLACE) | places.astype(np.uint64)
    # Between the last place of a text and the first of the next lie PARAGRAPH - 1 others, so no window sees both from a text's beginning.
    whole = left >= PARAGRAPH + REACH - 1
    whole[begins[ends - begins >= PARAGRAPH]] = True
    return np.unique(_smallest(marked, REACH)[whole] & _PLACE).astype(np.int64)


def _most_apart(percent: int) -> int:
    """Shingles of a paragraph that a similar one may lack."""
    return SIZE * (100 - percent) // (100 + percent)


def band_keys(hashes: np.ndarray, starts: np.ndarray, apart: int = _most_apart(80)) -> np.ndarray:
    """For the paragraphs that begin at ``starts``, one key for each run of all but ``apart`` of their words.

    A changed word takes ``SHINGLE`` shingles from a paragraph, unless it is
    one of the first or last.  So paragraphs that differ in fewer shingles
    share a run of words, and those that share such a run are similar.
    """
    last = PARAGRAPH - apart - SHINGLE
    begins = starts[:, None] + np.arange(apart + 1)
    keys = np.zeros(begins.shape, np.uint64)
    for step in (*range(0, last, SHINGLE), last):
        keys = mix(keys + hashes[begins + step])
    return keys


def _paragraphs(texts: list[str], apart: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For some texts at a time: all their words, and for each paragraph its text, the limits of that text, its start and its keys."""

    def found(rows: list[int], parts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        words, ends = np.concatenate(parts), np.cumsum([len(part) for part in parts])
        hashes = shingles(words, SHINGLE)
        starts = paragraph_starts(hashes, ends)
        text = np.searchsorted(ends, starts, "right")
        return words, np.array(rows)[text], np.append(0, ends)[text], ends[text], starts, band_keys(hashes, starts, apart)

    rows, parts, size = [], [], 0
    for row, words in enumerate(word_hashes(texts)):
        if len(words) >= PARAGRAPH:
            rows.append(row)
            parts.append(words)
            size += len(words)
        if size >= _CHUNK:
            yield found(rows, parts)
            rows, parts, size = [], [], 0
    if rows:
        yield found(rows, parts)


def _keyed(apart: int):
    """Each paragraph under the keys of its runs, with the place in it where the run begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, begins, _, starts, keys in _paragraphs(batch.column(1).to_pylist(), apart):
                each = lambda values: np.repeat(values, apart + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(each(rows))),
                        pa.array(each(starts - begins).astype(np.int32)), pa.array(np.tile(np.arange(apart + 1, dtype=np.int32), len(starts))),
                    ],
                    ["key", "doc_id", "start", "skipped"],
                )

    return run


def _surroundings(apart: int, skips: tuple[int, ...], skips_after: tuple[int, ...]):
    """The words before runs of paragraphs, nearest first, and the words after them.

    ``skips`` and ``skips_after`` choose the runs by their places in a
    paragraph.  ``start`` is where a run begins.  ``near`` tells runs apart by
    their own words and the nearest of those around them.
    """
    length = PARAGRAPH - apart
    steps = np.arange(REACH)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, rows, begins, ends, starts, keys in _paragraphs(batch.column(1).to_pylist(), apart):
                short = np.pad(np.maximum(words >> np.uint64(32), np.uint64(1)).astype(np.uint32), REACH)
                for after, skip in (*((False, skip) for skip in skips), *((True, skip) for skip in skips_after)):
                    place = starts + skip
                    there = ends - place - length if after else place - begins
                    some = there > 0
                    key, place, n = keys[some, skip], place[some], np.minimum(there[some], REACH)
                    around = short[REACH + place[:, None] + (length + steps if after else -1 - steps)]
                    around[steps >= n[:, None]] = 0
                    near = mix(key + around[:, 0] + np.uint64(after))
                    limits = pa.py_buffer(np.arange(len(n) + 1, dtype=np.int32) * (4 * REACH))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(key.view(np.int64)), pa.array(near.view(np.int64)), batch.column(0).take(pa.array(rows[some])),
                            pa.array((place - begins[some]).astype(np.int32)), pa.array(np.full(len(n), after)), pa.array(n.astype(np.int32)),
                            pa.Array.from_buffers(pa.binary(), len(n), [None, limits, pa.py_buffer(around)]),
                        ],
                        ["key", "near", "doc_id", "start", "after", "n", "words"],
                    )

    return run


def _shared_words(near: np.ndarray, doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows in order of ``near`` and ``words``: how many words an earlier document shares at most, and which one."""
    agree = np.pad((words[1:] == words[:-1]) & (words[1:] != 0), ((0, 0), (0, 1)))
    common = np.where(near[1:] == near[:-1], np.argmin(agree, axis=1), 0)
    n, other = np.zeros(len(doc), np.int32), doc.copy()
    for length in range(REACH, 0, -1):
        borders = np.flatnonzero(np.append(True, common < length))
        first = np.repeat(np.minimum.reduceat(doc, borders), np.diff(borders, append=len(doc)))
        new = (n == 0) & (first < doc)
        n[new], other[new] = length, first[new]
    return n, other


def _longest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings with the number of words that an earlier document shares; those that share none are left out.

    Where ``other`` is an earlier document, it has the same surroundings.
    """
    names = ["doc_id", "start", "after", "n", "other"]

    def compared(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        near, doc = (rows.column(k).to_numpy() for k in ("near", "doc_id"))
        words = np.frombuffer(b"".join(rows.column("words").to_pylist()), np.uint32).reshape(-1, REACH)
        n, other = _shared_words(near, doc, words)
        found = [*(rows.column(k) for k in names[:3]), pa.array(n), pa.array(other)]
        return pa.RecordBatch.from_arrays(found, names).filter(pa.array(n > 0))

    held: list[pa.RecordBatch] = []
    for batch in batches:
        copied = batch.column("words").is_null()
        yield batch.filter(copied).select(names)
        batch = batch.filter(copied.to_numpy(zero_copy_only=False) == 0)
        if batch.num_rows:
            near = batch.column("near").to_numpy()
            # The rows of the last run may go on in the next batch.
            last = int(np.searchsorted(near, near[-1]))
            if last or (held and held[-1].column("near")[-1].as_py() != near[0]):
                yield compared([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield compared(held)


def _reaches(texts: DataFrame, apart: int, met: DataFrame) -> DataFrame:
    """How many words before and after a shared run are those of an earlier document too, and of which."""
    columns = "key long, near long, doc_id long, start int, after boolean, n int, words binary"
    around = mostly_listed(texts.mapInArrow(_surroundings(apart, (0,), (apart,)), columns), "key", met)
    # Few runs lie at different places of their paragraphs; only these need the other runs too.
    shifted, every = met.where("shifted"), tuple(range(apart + 1))
    some = mostly_listed(texts, "doc_id", shifted.select("node.doc_id").union(shifted.select("first.doc_id")))
    around = around.union(mostly_listed(some.mapInArrow(_surroundings(apart, every[1:], every[:-1]), columns), "key", shifted)).drop("key").repartition("near")
    # Copies of the same surroundings are settled by the first one, which alone is compared with different ones.
    around = around.withColumn("other", F.min("doc_id").over(Window.partitionBy("near", "words"))).sortWithinPartitions("near", "words")
    around = around.withColumn("words", F.when(F.col("doc_id") == F.col("other"), F.col("words")))
    return around.mapInArrow(_longest, "doc_id long, start int, after boolean, n int, other long")


def repeated_passages(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Passages that also stand in an earlier document, to be removed.

    Paragraphs of 24 words are compared by their 5-word shingles and belong
    together if these are similar to ``percent`` % or more, or if both are
    similar to others of the same group.  The first paragraph of a group, by
    doc_id and place, stays; from the others on, the passage reaches as far as
    its words are those of an earlier document.  A run of 47 or more words that
    two documents share is always found, and found whole.

    Returns one row for each passage to remove: ``doc_id``, ``start`` and
    ``end`` (words from 0, end exclusive; overlapping passages are joined),
    and ``kept_doc_ids``, the documents in which the kept copies stand.
    Documents without such a passage have no row.  Rows without a doc_id or a
    text take no part; rows that share a doc_id count as one document.

    Similar paragraphs have all but a few of their words in a row in common (22
    at 80 %), so they meet under a key of these words, and whatever meets is
    similar.  A ``percent`` of 60 or less would let words inside a paragraph
    differ and is refused.
    """
    apart = _most_apart(percent)
    if apart >= SHINGLE:
        raise ValueError(f"percent has to be above 60, not {percent}")
    staging = Staging(documents, "passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    node = F.struct("doc_id", "start")
    keys = texts.mapInArrow(_keyed(apart), "key long, doc_id long, start int, skipped int")
    same_run = Window.partitionBy("key")
    shifted = F.min("skipped").over(same_run) < F.max("skipped").over(same_run)
    met = keys.withColumns({"first": F.min(node).over(same_run), "shifted": shifted}).where(F.col("doc_id") > F.col("first.doc_id"))
    met = staging.save(met.select("key", node.alias("node"), "skipped", "first", "shifted"), "met")
    staging.free_shuffles()

    begin = F.col("node.start") + F.col("skipped")
    copies = met.groupBy("node").agg(
        F.min("first").alias("first"), F.max("first").alias("last"), F.min(begin).alias("begin"), (F.max(begin) + PARAGRAPH - apart).alias("end")
    )
    copies = staging.save(copies, "copies")
    # Groups with different first paragraphs belong together if a paragraph is in both.
    several = copies.where("first <> last").select("node")
    links = mostly_listed(met, "node", several).join(several, "node", "left_semi").select("node", F.col("first").alias("other"))
    firsts = met.select(F.col("first").alias("node")).distinct()
    links = links.union(mostly_listed(copies, "node", firsts).join(firsts, "node", "left_semi").select("node", F.col("first").alias("other")))
    groups = connected_components(links, staging)
    staging.free_shuffles()

    named = copies.join(groups.toDF("first", "component"), "first", "left").select("node", "begin", "end", F.coalesce("component", "first")["doc_id"].alias("kept"))
    moved = groups.where("node.doc_id <> component.doc_id").join(mostly_listed(copies, "node", groups), "node", "left_anti")
    moved = moved.select("node", F.col("node.start").alias("begin"), (F.col("node.start") + PARAGRAPH).alias("end"), F.col("component.doc_id").alias("kept"))
    before, after = (F.when(F.col("after") == side, F.col("n")).otherwise(0) for side in (False, True))
    further = _reaches(texts, apart, met).select(
        F.struct("doc_id", "start").alias("node"), (F.col("start") - before).alias("begin"),
        (F.col("start") + PARAGRAPH - apart + after).alias("end"), F.col("other").alias("kept"),
    )
    removed = named.union(moved).union(further).select("node.doc_id", F.col("begin").alias("start"), "end", "kept")

    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    so_far = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    passages = removed.withColumn("apart", F.coalesce(F.col("start") > so_far, F.lit(True)).cast("int"))
    passages = passages.withColumn("passage", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return passages.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.array_sort(F.collect_set("kept")).alias("kept_doc_ids")
    ).drop("passage")
