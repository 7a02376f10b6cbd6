"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this family split a text before they merge bytes.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes with their merge ranks, or None for a tokenizer of another kind.

    Byte-level files write bytes as visible characters: printable Latin-1
    stands for itself, and the other bytes follow from code point 256 on.
    """
    model, split = definition["model"], definition.get("pre_tokenizer") or {}
    byte_level = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
    if model["type"] != "BPE" or model.get("dropout") or definition.get("normalizer") or not byte_level:
        return None
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    added = {token["content"] for token in definition.get("added_tokens", [])}
    if merged != sorted(merged) or merged[0] < 256 or len(model["vocab"].keys() - added) != 256 + len(merged):
        return None
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class TextEncoder:
    """The ids that a tokenizer file gives to a text, without special tokens around it.

    Byte-level BPE files whose merges are in the order of their ids run on
    tiktoken's engine, which gives the same ids in a third of the time.  Texts
    that hold an added token, and all other files, are encoded by tokenizers.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        parts = json.loads(definition)
        self.added = [token["content"] for token in parts.get("added_tokens", [])]
        ranks = _byte_ranks(parts)
        self.fast = ranks and tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if self.fast and not any(token in text for token in self.added):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
            except ValueError:  # its splitter gives up on millions of spaces in a row
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.cache
def _encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker."""
    return TextEncoder(definition)


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, size: int = 1024) -> DataFrame:
    """Encode every whole text, end it with ``end_id``, and cut what is longer than ``size`` ids.

    Returns one row for each piece: ``doc_id``, ``piece`` (from 0), ``start``
    (ids of the document before it), ``length`` and ``ids`` (little-endian
    unsigned 32-bit numbers).  All pieces of a long document but the first are
    full.  A null text counts as empty and gives the one id ``end_id``.  The
    tokenizer file is read on the driver and sent to the executors.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                data = encoder.encode(text or "") + end
                n = len(data) // 4
                cuts = [0, *range(n % size or size, n, size), n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    ids.append(data[4 * a : 4 * b])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows, pa.int64())),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")
