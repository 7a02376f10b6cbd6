"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm.codebooks import encode_vectors
from shoplens.llm.language import identify_languages
from shoplens.llm.lines import without_repeated_lines
from shoplens.llm.minhash import near_duplicates
from shoplens.llm.packing import pack
from shoplens.llm.pages import extract_text
from shoplens.llm.passages import repeated_passages
from shoplens.llm.personal_data import KINDS, find_personal_data
from shoplens.llm.quality import passes, quality_ledger
from shoplens.llm.ranked_search import search
from shoplens.llm.sentencepiece import encode_documents
from shoplens.llm.similarity_join import join_similar
from shoplens.llm.tokens import token_pieces
from shoplens.llm.winnowing import edited_fingerprints

#: Byte-level BPE vocabulary in the folder of public tokenizers, and the id that ends a document.
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by sets of two-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, the rules it fails, and whether it is kept."""
    ledger = quality_ledger(_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that aren't held out."""
    return identify_languages(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 token ids."""
    pieces = token_pieces(_table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy, with their likeness."""
    return edited_fingerprints(_table(spark, folder, "documents"))


def _listed(spans: str) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the rules find, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *map(_count, KINDS), F.sha2(_listed("rule_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, and which lines these were."""
    return without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "repeated")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, folder, "pages"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document: their number, a digest, and whether both directions are exact."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = encode_documents(_table(spark, folder, "documents"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), "same_ids", "same_text")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that also stand in an earlier document."""
    return repeated_passages(_table(spark, folder, "documents"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, and the error of all embeddings of its label."""
    codes = encode_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.rows.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document reaches by links of at least 90 % common three-word shingles."""
    return join_similar(_table(spark, folder, "documents"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
