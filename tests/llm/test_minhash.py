import random
import re

import numpy as np
import pytest

from shoplens.llm import minhash
from shoplens.llm.minhash import CirculantMinHash, near_duplicates, without_near_duplicates
from shoplens.llm.words import shingle_sets, word_hashes

SCHEMA = "doc_id long, text string"


def shingles_of(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    """Sizes and groups from all pairs."""
    sets = [shingles_of(text, size) for _, text in rows]
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {(i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group)}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def invented_corpus(seed=1):
    """Random words with groups of copies that differ by a few replaced words."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 30, 120, 300]))]
        texts += [edited(rng, base, rng.randrange(0, 2 + len(base) // 12)) for _ in range(14)]
    texts += ["", "  \n\t", None, "One", "one", "one two", "ONE TWO", "one two", texts[0], texts[0].upper(), "\x1f"]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


def test_words_split_at_ascii_space_only():
    texts = ["", None, " a\tB\x0bc ", "é É x", "A" * 3000 + " b"]
    counts = [len(w) for w in word_hashes(texts)]
    assert counts == [0, 0, 3, 2, 2]
    (upper,), (lower,) = word_hashes(["WORD", "word"])
    assert upper == lower
    assert [len(s) for s in shingle_sets(["a b a b", "a", ""], 2)] == [2, 1, 0]


def test_signature_agreement_estimates_similarity():
    rng = np.random.default_rng(3)
    hasher = CirculantMinHash(200, 5)
    common = rng.integers(0, 2**63, 800, dtype=np.uint64)
    a, b = (np.concatenate([common, rng.integers(0, 2**63, 100, dtype=np.uint64)]) for _ in range(2))
    assert np.mean(hasher.signature(a) == hasher.signature(b)) == pytest.approx(0.8, abs=0.06)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(spark, size):
    rows = invented_corpus()
    result = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=size)
    assert {tuple(r) for r in result.collect()} == brute_force(rows, size)


def test_dense_group_is_complete_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 7)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    rows = [(i, edited(rng, base, rng.randrange(0, 14))) for i in range(150)]
    result = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=2)
    assert {tuple(r) for r in result.collect()} == brute_force(rows, 2)


def test_odd_rows(spark):
    rows = [(None, "a b c"), (3, "a b c"), (3, "a b c"), (4, None), (None, None), (None, "only here")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", component_id string, node int")
    got = sorted(near_duplicates(table, words=2).collect(), key=str)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True), (None, 0, None, True), (None, 1, None, True)], key=str
    )
    assert near_duplicates(table.limit(0)).count() == 0


def test_rows_that_share_a_doc_id_go_by_their_own_text(spark):
    copied, other = (" ".join(f"{name}{i}" for i in range(40)) for name in "ab")
    rows = [(1, copied, "x"), (2, copied, "y"), (2, other, "z"), (3, None, "x"), (None, copied, None)]
    table = spark.createDataFrame(rows, SCHEMA + ", copy_hash string")
    assert {tuple(r) for r in without_near_duplicates(table).collect()} == {row for row in rows if row[2] != "y"}
    assert without_near_duplicates(table.limit(0)).count() == 0
