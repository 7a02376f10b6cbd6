import random
import re
from collections import Counter

import pytest

from shoplens.llm.quality import POLICIES, ablations, passes, quality_ledger, rule_mask

SCHEMA = "doc_id long, text string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x", "a\x0bb c\x85d", "é\n é\né\n\n", "𝒳 𝒳 𝒳 𝒳 #*$%&|<>", "\x1f \x00 b"]
    for _ in range(60):
        words = [rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(1, 120))]
        made.append("".join(w + rng.choice([" ", " ", "\n", "  ", "\t"]) for w in words))
    made.append("long " + "word%d " * 3 % (1, 2, 3) + " ".join(str(i % 7000) for i in range(9000)))
    return made


def test_measures_match_a_plain_count(spark, texts):
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA + ", n_words int").repartition(3)
    rows = quality_ledger(table).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert {k: row[k] for k in measures("")} == measures(texts[row.doc_id]), repr(texts[row.doc_id])[:200]


def test_policies_read_only_the_bits(spark):
    plain = " ".join(f"word{i}" for i in range(80))
    rows = [(1, plain), (2, plain.upper()), (3, plain.replace(" ", "*** ")), (4, "too short"), (5, plain + " again and again and again"), (None, None)]
    ledger = quality_ledger(spark.createDataFrame(rows, SCHEMA)).withColumn("kept", passes("v1")).withColumn("base", passes("base"))
    got = {r.doc_id: (r.kept, r.base) for r in ledger.collect()}
    assert got == {1: (True, True), 2: (False, True), 3: (False, True), 4: (False, False), 5: (True, True), None: (False, False)}


def test_ablations_count_what_a_rule_alone_drops(spark):
    symbols, shouting, few = (rule_mask((r,)) for r in ("many_symbols", "shouting", "few_words"))
    ledger = spark.createDataFrame([(symbols,), (symbols | shouting,), (symbols,), (few,), (0,)], "failures long")
    got = {r.rule: (r.n_failed, r.n_failed_alone) for r in ablations(ledger, "v1").collect()}
    assert set(got) == set(POLICIES["v1"])
    assert (got["many_symbols"], got["shouting"], got["few_words"], got["long_words"]) == ((3, 2), (1, 0), (1, 1), (0, 0))
    assert {r.n_failed for r in ablations(ledger.limit(0), "base").collect()} <= {0}
