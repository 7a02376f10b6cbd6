import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoplens.llm import packing
from shoplens.llm.packing import pack, plan_sequences
from shoplens.llm.tokens import TextEncoder, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(data):
    return np.frombuffer(data, "<u4").tolist()


def check_places(rows, size):
    """Every sequence is filled from 0 without gaps or overlaps."""
    sequences = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_encoder_gives_the_tokenizers_own_ids():
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = TextEncoder(f.read())
    plain = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(8)
    parts = [" ", " a", "it's", " we'll", "  ", "\n\n", "\t", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "　", "​", "é", "ß", "١٢", "½", "漢字", "👩‍🔬", "á", "<|endoftext|>", "1234", "...", "'S", " '", " ", "﻿", "\0"]
    texts = ["", " ", "<|endoftext|>", "ab" * 40_000, *parts]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(3000)]
    texts += ["".join(chr(c) for c in range(a, a + 64) if not 0xD800 <= c < 0xE000) for a in range(0, 0x20000, 64)]
    assert encoder.fast
    for text in texts:
        assert ids_of(encoder.encode(text)) == plain.encode(text, add_special_tokens=False).ids, ascii(text)


def test_pieces_restore_the_ids(spark):
    texts = ["", None, "word " * 40, "a b c d e f g h " * 8, "x"]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = sorted(token_pieces(table, TOKENIZER, end_id=2, size=16).collect())
    plain = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = [x for r in own for x in ids_of(r.ids)]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.length == 16 for r in own[1:]) and all(1 <= r.length <= 16 for r in own)


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_length_and_wastes_little(seed):
    rng = np.random.default_rng(seed)
    size = 128
    lengths = [rng.integers(1, size + 1, 6000), rng.integers(70, 100, 900), rng.geometric(0.05, 5000).clip(1, size), np.full(700, 43), rng.integers(1, 4, 50), np.array([], int)][seed]
    histogram = np.bincount(lengths, minlength=size + 1)
    plan = plan_sequences(histogram, size)
    used = np.zeros(size + 1, int)
    for pattern in plan:
        assert pattern.count > 0 and sum(n * k for n, k in pattern.lengths) + pattern.room == size
        for n, k in pattern.lengths:
            used[n] += k * pattern.count
    assert (used == histogram).all()
    least = max(-(-lengths.sum() // size), (lengths > size // 2).sum(), -(-(lengths == 43).sum() // 2))
    assert sum(p.count for p in plan) <= least * 1.01 + 1


def test_pack_places_every_row(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARES", 3)
    rng = random.Random(9)
    rows = [(i, p, rng.randrange(1, 65), "x") for i in range(300) for p in range(2)] + [(None, None, 64, None), (5, 0, 3, "x"), (5, 0, 3, "x")]
    table = spark.createDataFrame(rows, "doc_id long, piece int, length long, offset string").repartition(3)
    got = pack(table, 64).collect()
    assert sorted(map(str, ((r.doc_id, r.piece, r.length) for r in got))) == sorted(map(str, (r[:3] for r in rows)))
    assert check_places(got, 64) <= sum(r[2] for r in rows) / 64 * 1.03 + 1
    assert pack(table.limit(0), 64).count() == 0
    with pytest.raises(ValueError):
        pack(table, 32)


def test_millions_of_spaces_are_encoded():
    encoder = TextEncoder(open(TOKENIZER, encoding="utf-8").read())
    text = "a" + " " * 2_000_000 + "b"
    assert encoder.tokenizer.decode(ids_of(encoder.encode(text))) == text


def test_full_pieces_fill_their_own_sequences(spark):
    rows = [(i, 0, 1024) for i in range(500)] + [(i, 1, 512) for i in range(500)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, piece int, length long").repartition(5)).collect()
    full = {r.sequence_id for r in packed if r.length == 1024}
    halves = {r.sequence_id for r in packed if r.length == 512}
    assert len(packed) == 1000 and len(full) == 500 and len(halves) == 250 and not full & halves
