import random
import re

from pyspark.sql import functions as F

from shoplens.llm.lines import _differing, _parities, repeated_lines, without_repeated_lines

SCHEMA = "doc_id long, text string"


def words_of(line):
    return frozenset(re.findall(r"[^\x20\x09-\x0D]+", line))


def later_matches(rows, min_words=4):
    """For each line all earlier similar lines, by comparing all pairs."""
    lines = sorted((i, k, words_of(line), line.split()) for i, text in rows for k, line in enumerate((text or "").split("\n")))
    long = lambda words: len(words) >= min_words
    found = {}
    for n, (i, k, a, whole) in enumerate(lines):
        near = {(j, m) for j, m, b, other in lines[:n] if a and (100 * len(a & b) >= 80 * len(a | b) if long(a) and long(b) else whole == other)}
        if near:
            found[i, k] = near
    return found


def invented_corpus(seed=1):
    """Documents of random words that share exact and slightly changed lines."""
    rng = random.Random(seed)
    word = lambda: f"w{min(rng.randrange(900), rng.randrange(900))}"
    bases = [[word() for _ in range(rng.choice([3, 5, 12, 40]))] for _ in range(25)]
    rows = []
    for i in range(140):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = list(rng.choice(bases)) if rng.random() < 0.6 else [word() for _ in range(rng.randrange(1, 30))]
            for _ in range(rng.randrange(0, 4)):
                line[rng.randrange(len(line))] = word()
            lines.append(rng.choice([" ", "  "]).join(line))
        rows.append((i, "\n".join(lines)))
    return rows


def test_finds_every_line_with_an_earlier_match(spark):
    rows = invented_corpus()
    wanted = later_matches(rows)
    got = repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {(r.doc_id, r.line) for r in got} == set(wanted) and len(got) == len(wanted) > 100
    # A copy names the first line with its words; that one may stand for a line it is near to.
    near = [r for r in got if (r.match_doc_id, r.match_line) in wanted[r.doc_id, r.line]]
    assert len(near) > 0.8 * len(got)


def test_texts_lose_only_these_lines(spark):
    rows = invented_corpus(2) + [(500, None), (501, ""), (502, "a b c d\n\n a\ta b c d \nx"), (503, "d c b a")]
    wanted = later_matches(rows)
    table = spark.createDataFrame([(*r, 0) for r in rows] + [(None, "a b c d", 0)], SCHEMA + ", line int")
    got = {r.doc_id: r for r in without_repeated_lines(table).collect()}
    assert len(got) == len(rows) + 1 and got[None].text == "a b c d"
    for i, text in rows:
        lines = None if text is None else [x for k, x in enumerate(text.split("\n")) if (i, k) not in wanted]
        assert got[i].text == (None if text is None else "\n".join(lines))
        assert got[i].n_lines == (0 if text is None else text.count("\n") + 1)
    assert got[502].text == "a b c d\n\nx" and got[503].text == ""


def test_exact_repeats_of_short_lines_go(spark):
    rows = [(1, "All rights reserved.\n今日は天気がいいです。\n\nyes no"), (2, "no yes\n今日は天気がいいです。\n\n All  rights\treserved. \nnew")]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: rows[0][1], 2: "no yes\n\nnew"}


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    assert without_repeated_lines(spark.createDataFrame([(1, None)], SCHEMA)).count() == 1


def test_rows_that_share_a_doc_id_keep_their_own_lines(spark):
    rows = [(1, "a first line of words"), (2, "the only line here, seen once"), (2, "a first line of words\nanother one that is new"), (2, "a first line of words\nanother one that is new")]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [
        (1, "a first line of words"), (2, "another one that is new"), (2, "another one that is new"), (2, "the only line here, seen once")]


def test_long_lines_are_told_apart_by_their_marks(spark):
    rng = random.Random(4)
    sets = [[rng.randrange(2**32) for _ in range(180)] for _ in range(40)]
    rows = [(a, b, True) for a, b in zip(sets, sets[1:])] + [(a, a[:165] + b[:15], False) for a, b in zip(sets, sets[1:])]
    differing = _differing(_parities(F.col("a")), _parities(F.col("b")))
    found = spark.createDataFrame(rows, "a array<long>, b array<long>, unrelated boolean").select("a", "b", "unrelated", differing.alias("n")).collect()
    for r in found:
        assert r.n <= len(set(r.a) ^ set(r.b))
        # Sets of 180 words that are 80 % similar differ in 40 at most.
        assert (r.n > 40) == r.unrelated
