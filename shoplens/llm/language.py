"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Of each language, at most about this many labelled texts are learned from; more do not change the outcome.
TEXTS_PER_LANGUAGE = 5_000
BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_CHUNK = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_runs(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of lower-case letters with one space between runs, where each text starts, and its letters.

    Every text begins with a space.
    """
    joined = ["\0" + (text or "").lower() for text in texts]
    points = np.frombuffer("".join(joined).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum([0, *map(len, joined)])
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts[:-1]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])[starts]
    letters = np.diff(np.concatenate([[0], np.cumsum(letter)])[starts])
    return np.where(letter, points, 32)[keep], kept, letters


def _buckets(points: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that ends at each place; before the start of a text, there are only spaces."""
    total = np.full(len(points), order, np.uint32)
    for back in range(order):
        shifted = points if not back else np.concatenate([np.full(back, 32, np.uint32), points[:-back]])[: len(points)]
        for place in range(back):
            first = starts[:-1] + place
            shifted[first[first < len(points)]] = 32
        total = (total ^ shifted.astype(np.uint32)) * np.uint32(0x9E3779B1)
        total ^= total >> np.uint32(15)
    return total & np.uint32(BUCKETS - 1)


def _batches(texts: Sequence[str | None]) -> Iterator[list[str | None]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text or "")
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs`` has a row for each bucket and a column for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probs: np.ndarray

    def scores(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text the place of the likeliest language (-1: no letter) and its posterior probability."""
        points, starts, letters = _letter_runs(texts)
        total = np.tile(self.log_priors.astype(np.float64), (len(texts), 1))
        for order in ORDERS:
            total += np.add.reduceat(self.log_probs[_buckets(points, starts, order)], starts[:-1], axis=0)
        best = total.argmax(axis=1)
        posterior = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        known = letters > 0
        return np.where(known, best, -1), np.where(known, posterior, 0.0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of a task's texts for each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for language, text in zip(*(c.to_pylist() for c in batch.columns)):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
            for chunk in _batches(texts):
                points, starts, _ = _letter_runs(chunk)
                for order in ORDERS:
                    total += np.bincount(_buckets(points, starts, order), minlength=BUCKETS)
    for language, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(total[used])],
            ["lang", "bucket", "n"],
        )


def learn_languages(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most about ``texts`` rows of each language, chosen by a hash of the text.

    A rare language is therefore learned from as many texts as in a small
    table.  How frequent each language is comes from all rows.  Rows without a
    text or a language are left out.  What reaches the driver is one number
    for each bucket and language.  Without any row the model knows no language.
    """
    labelled = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).dropna()
    rows_of = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(rows_of))
    priors = np.array([rows_of[language] for language in languages], float)
    shares = labelled.sparkSession.createDataFrame([(language, texts / n) for language, n in rows_of.items()], "lang string, share double")
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.xxhash64("text") / F.lit(2.0**64) + 0.5 < F.col("share")).select("lang", "text")
    counted = chosen.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    column = counted["lang"].map({language: k for k, language in enumerate(languages)}).to_numpy(int)
    counts[counted["bucket"].to_numpy(int), column] += counted["n"].to_numpy(float)
    return LanguageModel(
        languages, np.log(priors / max(1, priors.sum())), np.log(counts / counts.sum(axis=0, keepdims=True)).astype(np.float32)
    )


def language_of(model: LanguageModel, text: Column, spark) -> Column:
    """A struct of ``lang`` and ``score`` (its probability among the learned languages).

    Whole texts are scored.  A null text, one without a letter, and any text
    if the model knows no language, give ``und`` and 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for column in columns:
            langs, scores = [], []
            for texts in _batches(column.to_pylist()):
                best, score = known.scores(texts) if known.languages else (np.full(len(texts), -1), np.zeros(len(texts)))
                langs.append(names[best])
                scores.append(score)
            langs, scores = (np.concatenate(x) if x else np.array([]) for x in (langs, scores))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return scored(text.cast("string"))


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, and name the language of every document.

    Returns for each row ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    Only the text counts for a prediction.  A row without a doc_id isn't held out.
    """
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(model, F.col("text"), documents.sparkSession).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
