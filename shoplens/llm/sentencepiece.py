"""SentencePiece models on the tokenizers library: read the model file, rebuild it, encode and decode in batches."""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

#: Memory for the ids of words that a worker has met, in bytes.
REMEMBERED_BYTES = 200 << 20
#: The visible mark that stands for a space.
SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        kind = key & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


@dataclass
class PieceModel:
    """What a model file says: pieces with scores and kinds, and how texts are normalised."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    space_first: bool = True
    trim_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                model.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.character_map = rules.get(2, b"")
                model.space_first, model.trim_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """All ways to join two pieces to a third, best score of the third first."""
    found = [
        (-score, whole, k)
        for whole, score in scores.items()
        for k in range(1, len(whole))
        if whole[:k] in scores and whole[k:] in scores
    ]
    rank = {piece: k for k, piece in enumerate(scores)}
    found.sort(key=lambda m: (m[0], rank[m[1][: m[2]]], rank[m[1][m[2] :]]))
    return [(whole[:k], whole[k:]) for _, whole, k in found]


def _has_crossing_pieces(model: PieceModel) -> bool:
    """Whether a piece reaches from one word into the next; if none does, words can be encoded apart."""
    return any(SPACE in piece.lstrip(SPACE) for piece, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same tokenizer in the tokenizers library."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == BPE:
        scores = {piece: score for piece, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        core = models.BPE(ids, _merges(scores), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    elif model.kind == UNIGRAM:
        core = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if model.space_first else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not _has_crossing_pieces(model):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    ending = [decoders.Strip(" ", 1, 0)] if model.space_first else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *ending])
    return tokenizer


class PieceEncoder:
    """Encode batches of texts with the rebuilt tokenizer, checking its ids against the original library.

    If words can be encoded apart, each distinct word is encoded and checked
    once and then remembered.  Texts with other spacing than single spaces
    between words, or with the space mark itself, are encoded and checked whole.
    """

    def __init__(self, data: bytes, threads: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = PieceModel.parse(data)
        self.tokenizer, self.threads = build_tokenizer(model), threads
        self.original = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.by_word = model.space_first and not (model.trim_spaces or model.character_map or _has_crossing_pieces(model))
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()
        self.held = 0

    def _whole(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        """Ids as 32-bit numbers, and whether both libraries give them."""
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [e.ids if text else [] for e, text in zip(encoded, texts)]
        return [(np.array(x, np.int32).tobytes(), x == y) for x, y in zip(ids, self.original.encode(texts, num_threads=self.threads))]

    def encode(self, texts: list[str]) -> list[tuple[bytes, bool]]:
        split = [text.split(" ") if self.by_word else [""] for text in texts]
        odd = [k for k, words in enumerate(split) if "" in words or SPACE in texts[k]]
        found = dict(zip(odd, self._whole([texts[k] for k in odd]))) if odd else {}
        if self.held > REMEMBERED_BYTES:
            self.known.clear()
            self.differing.clear()
            self.held = 0
        new = list({word for k, words in enumerate(split) if k not in found for word in words}.difference(self.known))
        if new:
            for word, (ids, same) in zip(new, self._whole(new)):
                self.known[word] = ids
                self.held += 200 + 4 * len(word) + len(ids)
                if not same:
                    self.differing.add(word)
        ids_of = self.known.__getitem__
        return [found.get(k) or (b"".join(map(ids_of, words)), self.differing.isdisjoint(words)) for k, words in enumerate(split)]


@functools.cache
def _encoder(data: bytes, threads: int) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(data, threads)


def encode_documents(documents: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Encode every whole text, decode it again, and compare both with the original library and text.

    Returns for each row ``doc_id``, ``ids``, ``same_ids`` (whether
    sentencepiece gives these ids) and ``same_text`` (whether decoding gives
    the text back; models that trim spaces or replace characters change some).
    A null text counts as empty and has no ids.  Texts are encoded in batches
    of about a megabyte on ``threads`` threads.  The model file is read on the
    driver and sent to the executors.
    """
    data = documents.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(data.value, threads)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            cuts = (np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) >> 20)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, len(texts)]):
                part = texts[a:b]
                encoded = encoder.encode(part)
                ids = [np.frombuffer(x, np.int32) for x, _ in encoded]
                decoded = encoder.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]))
                same_text = [x == y for x, y in zip(decoded, part)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(ends, values), pa.array([same for _, same in encoded], pa.bool_()), pa.array(same_text, pa.bool_())],
                    ["doc_id", "ids", "same_ids", "same_text"],
                )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, ids array<int>, same_ids boolean, same_text boolean")
