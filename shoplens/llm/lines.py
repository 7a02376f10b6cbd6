"""Remove lines that repeat an earlier line of the corpus: an exact set-similarity join in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from shoplens.llm.prefilter import mostly_listed
from shoplens.llm.staging import Staging

#: Words are counted in so many slots; the order by rarity needs no more than their counts.
SLOTS = 1 << 20
#: What separates words besides a space; lines have no line feeds.
_OTHER_SPACES = "\t\x0b\f\r"
#: Lines meet by a part of their words at a time, so that only this part's lists lie on the disks at once.
PASSES = 4
#: Numbers of 64 bits in which the words of a line leave a mark each; fewer can't tell lines of 100 words apart.
MARKS = 4


def text_key(text: Column) -> Column:
    """Tells the texts of rows apart that share a doc_id."""
    return F.hash(text, F.lit(1))


def _line_sets(texts: DataFrame, min_words: int) -> DataFrame:
    """Every line that has a word, with the set of its words as 32-bit hashes.

    Splitting at one fixed character is faster than at a pattern; the
    empty words that it leaves between neighbouring spaces are removed.
    Lines of fewer than ``min_words`` different words also have two hashes of
    their whole text, in which any space is as good as another.
    """
    lines = texts.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    spaced = F.when(F.col("content").rlike(f"[{_OTHER_SPACES}]"), F.translate("content", _OTHER_SPACES, "    ")).otherwise(F.col("content"))
    words = F.array_distinct(F.transform(F.split(spaced, " "), lambda word: F.hash(word)))
    sets = lines.select(F.struct("doc_id", "text_key", "line").alias("place"), F.array_remove(words, F.hash(F.lit(""))).alias("words"), spaced.alias("spaced"))
    whole = F.regexp_replace(F.trim("spaced"), " +", " ")
    short = F.size("words") < min_words
    keys = F.when(short, F.xxhash64(whole)).alias("key"), F.when(short, F.xxhash64(whole, F.lit(1))).alias("key2")
    return sets.where(F.size("words") > 0).select("place", "words", *keys)


def _rarity(counts: DataFrame) -> DataFrame:
    """One row with an array: how often the words of each slot occur."""
    slot = F.col("word").bitwiseAND(F.lit(SLOTS - 1))
    every = counts.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"), F.lit(0).cast("long").alias("n"))
    filled = counts.select(slot.alias("slot"), "n").union(every).groupBy("slot").agg(F.sum("n").alias("n"))
    ordered = F.sort_array(F.collect_list(F.struct("slot", F.least("n", F.lit(2**31 - 1)).cast("int").alias("n"))))
    return filled.agg(F.transform(ordered, lambda s: s["n"]).alias("rarity"))


def _rarest_first(lines: DataFrame, rarity: DataFrame) -> DataFrame:
    """``words`` in one order for all lines; the upper half of each number is the rarity of its slot."""
    ranked = lambda w: F.shiftleft(F.get("rarity", w.bitwiseAND(F.lit(SLOTS - 1))).cast("long"), 32).bitwiseOR(w.cast("long").bitwiseAND(F.lit(2**32 - 1)))
    return lines.withColumn("rarity", rarity.scalar()).select("place", F.sort_array(F.transform("words", ranked)).alias("words"))


def _parities(words: Column) -> Column:
    """``MARKS`` times 64 bits, each of which tells whether an odd number of the words falls on it."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
    part = lambda k: F.filter(words, lambda word: word.bitwiseAND(F.lit(64 * (MARKS - 1))) == 64 * k)
    return F.array(*(F.aggregate(part(k), F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word))) for k in range(MARKS)))


def _differing(bits: Column, other_bits: Column) -> Column:
    """In how many words two sets differ at least, as every such word turns one of their ``_parities``."""
    return reduce(Column.__add__, (F.bit_count(F.get(bits, F.lit(k)).bitwiseXOR(F.get(other_bits, F.lit(k)))) for k in range(MARKS)))


def _word(ranked: Column) -> Column:
    """The word's hash, the lower half of a number of ``_rarest_first``."""
    return F.shiftright(F.shiftleft(ranked, 32), 32).cast("int")


def _prefix_length(size: Column, percent: int) -> Column:
    """Two sets this similar share at least one of so many of their rarest words."""
    return size - F.ceil(size * percent / 100).cast("int") + 1


def _may_match(percent: int) -> Column:
    """Whether a line and an ``other`` one can be similar.

    Checks their lengths, how many words can be common if the first common one
    is at these places, and how many words differ at least.
    """
    size, other_size = F.col("size"), F.col("other_size")
    still = 1 + F.least(size - F.col("at"), other_size - F.col("other_at"))
    differing = _differing(F.col("bits"), F.col("other_bits"))
    return (
        (100 * F.least(size, other_size) >= percent * F.greatest(size, other_size))
        & ((100 + percent) * still >= percent * (size + other_size))
        & ((100 + percent) * differing <= (100 - percent) * (size + other_size))
    )


def repeated_lines(documents: DataFrame, percent: int = 80, min_words: int = 4) -> DataFrame:
    """Lines that are similar to an earlier line, and which.

    Lines are sets of words, and similar if their intersection has at least
    ``percent`` % of the size of their union.  Earlier means a smaller doc_id,
    or the same one and a smaller line number.  Lines of fewer than
    ``min_words`` different words match only lines of the same words in the
    same order; one without words matches nothing.

    Returns ``doc_id``, ``line`` (from 0), ``match_doc_id`` and ``match_line``
    (one earlier line that it is similar to), and ``text_key``, which tells
    rows apart that share a doc_id.  Rows without a doc_id or a text take no
    part.  Repeated rows count as one document.

    Two similar sets share one of their rarest words, so lines meet by these.
    Words that occur once in the corpus are left out before anything is
    shuffled.  Equal sets count once.  Each line meets the first line of its
    words before all others; only lines that are not similar to that one meet
    the rest, so a group of near copies isn't compared pair by pair.
    """
    staging = Staging(documents, "repeated-lines")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).dropna()
    every = staging.save(_line_sets(texts, min_words), "lines")
    lines, short = every.where("key IS NULL").select("place", "words"), every.where("key IS NOT NULL")
    words = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = staging.save(words.where("n > 1"), "words")
    staging.free_shuffles()
    ranked = _rarest_first(lines, staging.save(_rarity(words), "rarity"))
    keyed = staging.save(
        ranked.select(
            "place", F.size("words").alias("size"), F.xxhash64("words").alias("key"), F.xxhash64("words", F.lit(1)).alias("key2"),
            _parities(F.col("words")).alias("bits"),
            F.transform(F.slice("words", 1, _prefix_length(F.size("words"), percent)), _word).alias("prefix"),
        ).union(short.select("place", F.size("words"), "key", "key2", F.array().cast("array<long>"), F.array().cast("array<int>"))),
        "keyed",
    )
    staging.drop(every)
    staging.free_shuffles()
    firsts = keyed.where(F.size("prefix") > 0).groupBy("key", "key2").agg(F.min_by(F.struct("place", "size", "bits", "prefix"), "place").alias("line")).select("line.*")
    firsts = staging.save(firsts, "firsts")
    staging.free_shuffles()

    def similar(meet: Callable[[DataFrame], DataFrame], met: DataFrame) -> DataFrame:
        """Of the pairs (place, other) that ``meet`` makes of the words of ``met``, those whose full sets are similar."""
        parts = []
        for part in range(PASSES):
            postings = met.select(*(c for c in met.columns if c != "prefix"), F.posexplode("prefix").alias("at", "word"))
            postings = mostly_listed(postings.where(F.pmod("word", F.lit(PASSES)) == part), "word", words)
            parts.append(staging.save(meet(postings).where(_may_match(percent)).select("place", "other").distinct(), "pairs"))
            staging.free_shuffles()
        pairs = staging.save(reduce(DataFrame.union, parts).distinct(), "pairs")
        ends = pairs.select("place").union(pairs.select("other")).distinct()
        sets = _line_sets(mostly_listed(texts, "doc_id", ends.select("place.doc_id")), min_words).select("place", "words")
        sets = staging.save(mostly_listed(sets, "place", ends), "sets")
        both = pairs.join(sets, "place").join(sets.toDF("other", "other_words"), "other")
        shared = F.size(F.array_intersect("words", "other_words"))
        enough = 100 * shared >= percent * (F.size("words") + F.size("other_words") - shared)
        return staging.save(both.where(enough).select("place", "other"), "found")

    def with_first(postings: DataFrame) -> DataFrame:
        first = F.min(F.struct("place", "size", "at", "bits")).over(Window.partitionBy("word"))
        met = postings.withColumn("first", first).where(F.col("first.place") < F.col("place"))
        return met.select("*", F.col("first.place").alias("other"), *(F.col(f"first.{c}").alias(f"other_{c}") for c in ("size", "at", "bits")))

    def with_earlier(postings: DataFrame) -> DataFrame:
        earlier = postings.select("word", F.col("place").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("size", "at", "bits")))
        return postings.where("open").join(earlier, "word").where(F.col("other") < F.col("place"))

    found = similar(with_first, firsts)
    settled = found.select("place", F.lit(False).alias("open")).distinct()
    marked = staging.save(firsts.join(settled, "place", "left").withColumn("open", F.coalesce("open", F.lit(True))), "marked")
    staging.drop(firsts)
    staging.free_shuffles()
    found = found.union(similar(with_earlier, marked))
    for table in (words, marked):
        staging.drop(table)
    staging.free_shuffles()

    matches = found.groupBy(F.col("place").alias("first")).agg(F.min("other").alias("match"))
    groups = keyed.groupBy("key", "key2").agg(F.min("place").alias("first")).join(matches, "first", "left")
    repeated = keyed.select("place", "key", "key2").join(groups, ["key", "key2"]).where("match IS NOT NULL OR place <> first")
    match = F.coalesce("match", "first")
    repeated = repeated.select("place.*", match["doc_id"].alias("match_doc_id"), match["line"].alias("match_line"))
    repeated = staging.save(repeated, "repeated")
    staging.drop(keyed)
    staging.free_shuffles()
    return repeated


def without_repeated_lines(documents: DataFrame, percent: int = 80, min_words: int = 4) -> DataFrame:
    """Every document without the lines that repeat an earlier one.

    Returns all columns, with ``text`` reduced to the other lines, and adds
    ``n_lines`` (before the removal) and ``repeated``, the removed lines with
    their matches as ``repeated_lines`` returns them; columns of these names
    are replaced.  A null text stays null and has no lines.
    """
    removed = repeated_lines(documents, percent, min_words).groupBy("doc_id", F.col("text_key").alias("_text_key")).agg(
        F.sort_array(F.collect_set(F.struct("line", "match_doc_id", "match_line"))).alias("repeated")
    )
    documents = documents.drop("n_lines", "repeated").withColumn("text", F.col("text").cast("string"))
    keyed = documents.withColumn("_text_key", text_key(F.col("text")))
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    kept = F.transform(F.array_except(every, F.col("repeated.line")), lambda line: F.get("_lines", line))
    found = keyed.join(removed, ["doc_id", "_text_key"], "left").withColumn("_lines", F.split("text", "\n"))
    return found.select(
        *(F.col(c) for c in documents.columns if c != "text"),
        F.when(F.col("repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.greatest(F.size("_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("repeated", F.array().cast("array<struct<line int, match_doc_id long, match_line int>>")).alias("repeated"),
    )
