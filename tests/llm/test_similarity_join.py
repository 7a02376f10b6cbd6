import random
import re

import numpy as np
import pytest

from shoplens.llm import similarity_join
from shoplens.llm.similarity_join import BlockIndex, join_similar

SCHEMA = "doc_id long, text string"


def shingles_of(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size=3, percent=90):
    """Sizes and components from all pairs."""
    sets = [shingles_of(text, size) for _, text in rows]
    component = [i for i, _ in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and component[i] != component[j] and 100 * len(a & b) >= percent * len(a | b):
                both = {component[i], component[j]}
                component = [min(both) if c in both else c for c in component]
    return {(i, len(s), c) for (i, _), s, c in zip(rows, sets, component)}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def copies(rng, lengths, each, most):
    """Groups of texts that differ from a common one in up to ``most`` words per hundred, in any order."""
    texts = []
    for length in lengths:
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        texts += [edited(rng, base[: length - rng.randrange(1 + length // 15)], rng.randrange(1 + length * most // 100)) for _ in range(each)]
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize("percent", [70, 80, 90, 97])
def test_linked_sets_share_an_index_list(percent):
    rng = np.random.default_rng(percent)
    index = BlockIndex(percent)
    for _ in range(3000):
        size = int(rng.integers(1, 400))
        pool = rng.integers(0, 2**64, 2 * size + 2, dtype=np.uint64)
        a = np.sort(pool[:size])
        drop = int(rng.integers(0, size // 4 + 1))
        b = np.sort(np.concatenate([pool[drop:size], pool[size : size + int(rng.integers(0, size // 4 + 2))]]))
        both, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if 100 * both >= percent * union and both < union:
            assert np.intersect1d(index.keys(a), index.keys(b)).size


@pytest.mark.parametrize("group", [500_000, 3_000])
def test_components_match_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", group)
    rng = random.Random(group)
    rows = copies(rng, [4, 9, 12, 20, 35, 60, 90, 150, 300], 25, 4)
    texts = ["", " \n", None, "One", "one", "one two", "ONE TWO", rows[0][1], rows[0][1].upper(), "same " * 40, "same " * 41]
    rows += list(enumerate(texts, 1000))
    result = join_similar(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {tuple(r) for r in result.collect()} == brute_force(rows)


def test_very_long_texts(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(60_000)]
    rows = [(1, " ".join(words)), (2, edited(rng, words, 900)), (3, edited(rng, words, 3000))]
    assert sorted(r.component_id for r in join_similar(spark.createDataFrame(rows, SCHEMA)).collect()) == [1, 1, 3]


def test_odd_rows(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (4, None), (None, None), (None, "only here"), (3, "x y z"), (9, "x y z")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", component string, node int")
    got = sorted((tuple(r) for r in join_similar(table).collect()), key=str)
    expected = [(None, 2, 3), (3, 2, 3), (3, 2, 3), (4, 0, 4), (None, 0, None), (None, 1, None), (3, 1, 3), (9, 1, 3)]
    assert got == sorted(expected, key=str)
    assert join_similar(table.limit(0)).count() == 0
