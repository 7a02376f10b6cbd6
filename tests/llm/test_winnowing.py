import hashlib
import random

import numpy as np
import pytest

from shoplens.llm import winnowing
from shoplens.llm.winnowing import GRAM, WINDOW, edited_fingerprints, likeness, winnow

SCHEMA = "doc_id long, text string"


def invented_text(rng, n):
    return "".join(rng.choice("abcdefgh éß𝒳\n ") for _ in range(n))


def test_rightmost_smallest_gram_of_every_window():
    rng = random.Random(3)
    for n in (1, 3, 4, 9, 30, 200):
        text = "".join(rng.choice("ab") for _ in range(n))
        chosen = winnow(text, gram=4, window=5)
        gram = min(4, n)
        hashes = [int(winnow(text[i : i + gram], gram=4, window=5)[0, 1]) for i in range(n - gram + 1)]
        wanted = set()
        for i in range(max(1, len(hashes) - 4)):
            part = hashes[i : i + 5]
            wanted.add(i + max(k for k, h in enumerate(part) if h == min(part)))
        assert chosen[:, 0].tolist() == sorted(wanted)
        assert chosen[:, 1].tolist() == [hashes[i] for i in sorted(wanted)]


def test_shared_runs_always_share_a_hash():
    rng = random.Random(4)
    for _ in range(60):
        run = invented_text(rng, GRAM + WINDOW - 1)
        a, b = (invented_text(rng, rng.randrange(300)) + run + invented_text(rng, rng.randrange(300)) for _ in range(2))
        assert np.intersect1d(winnow(a)[:, 1], winnow(b)[:, 1]).size


@pytest.mark.parametrize("block", [7, 4000])
def test_edits_follow_the_descending_order(spark, monkeypatch, block):
    monkeypatch.setattr(winnowing, "BLOCK_ROWS", block)
    rng = random.Random(5)
    rows = [(i * i, invented_text(rng, rng.choice([0, 2, 40, 900]))) for i in range(1, 90)] + [(4, "same id"), (-5, None), (None, "no id")]
    rng.shuffle(rows)
    got = edited_fingerprints(spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", block int").repartition(5)).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    wanted = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        wanted.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), likeness(winnow(text), winnow(edited)), likeness(winnow(text), winnow(after))))
    assert sorted(map(str, wanted)) == sorted(str((r.doc_id, r.n_chars, r.edited_sha256, r.near_edited, r.near_next)) for r in got)


def test_small_tables(spark):
    (one,) = edited_fingerprints(spark.createDataFrame([(7, "abcdef")], SCHEMA)).collect()
    assert one.edited_sha256 == hashlib.sha256(b"abcdab").hexdigest() and one.near_next == 1.0
    assert edited_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0
    assert edited_fingerprints(spark.createDataFrame([(None, "a"), (None, "b")], SCHEMA)).count() == 2
    a, b = edited_fingerprints(spark.createDataFrame([(1, "equal texts"), (2, "equal texts")], SCHEMA)).collect()
    assert a.fingerprint == b.fingerprint != "" and a.near_next == 1.0
