"""Quality rules as a ledger: measure each text once, keep one failure bit for each rule, decide later.

The ledger is a table of measurements and a bitmask.  A policy is a named,
versioned set of rules; applying one, or asking what would change without one
of its rules, reads the bitmask only and never the texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Rules in the order of their bits, each as the SQL condition under which a text fails.
#: New rules go to the end, so that stored ledgers keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "mostly_repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "shouting": "100 * n_upper > 30 * word_chars",
    "often_repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
}

#: Versioned policies: a text is dropped if it fails any of these rules.
POLICIES = {
    "base": ("few_words", "mostly_repeated_words"),
    "v1": tuple(RULES),
}


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _length_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs again in the text.

    Windows are sorted by hash, so equal ones are neighbours; the places of
    repeated windows, in order, then cover at most three new words each.
    """
    places = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(places, lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("place")))
    return F.sort_array(windows)


def _covered(windows: Column) -> Column:
    same = lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(w, F.get(windows, i - 1)) | same(w, F.get(windows, i + 1)))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
    step = lambda seen, place: F.struct(
        place.alias("last"), (seen["words"] + F.least(F.lit(3), place - seen["last"])).alias("words")
    )
    return F.aggregate(F.sort_array(F.transform(repeated, lambda w: w["place"])), start, step, lambda seen: seen["words"])


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Measure every whole text and record which rules it fails.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns for each
    row ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_upper`` (capitals), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words`` (words
    in three-word windows that occur twice or more) and ``failures``, with one
    bit for each of ``RULES``.  Words are runs of anything but ASCII white
    space.  A null text counts as empty: all its measurements are 0, and it
    fails ``few_words``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    split = documents.select(
        "doc_id",
        text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    measured = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _length_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (F.char_length("text") - _length_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("windows"),
    ).withColumn("n_repeat_words", _covered(F.col("windows"))).drop("windows")
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, how many texts fail it, and how many would be kept without it.

    Ledger rows are first counted by their failure bits, of which there are
    few, so the cost doesn't depend on the number of rules.
    """
    mask = rule_mask(POLICIES[policy])
    masks = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failures")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]))
    failed = F.col("failures").bitwiseAND(F.col("rule.bit")) != 0
    return masks.select("failures", "count", F.explode(rules).alias("rule")).groupBy(F.col("rule.rule").alias("rule")).agg(
        F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failures") == F.col("rule.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone"),
    )
