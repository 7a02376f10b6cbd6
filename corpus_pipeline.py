"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents of the same columns; the last returns their token ids, packed.
Rows without a doc_id pass all stages, and a row that is repeated is repeated
in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplens.llm.language import UNKNOWN, held_out, language_of, learn_languages
from shoplens.llm.lines import without_repeated_lines
from shoplens.llm.minhash import without_near_duplicates
from shoplens.llm.packing import pack
from shoplens.llm.personal_data import without_personal_data
from shoplens.llm.queries import END_ID, tokenizer_file
from shoplens.llm.staging import Staging
from shoplens.llm.tokens import token_pieces


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without letters, or torn between languages, go."""
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language_of(model, F.col("text"), spark)
    return docs.withColumn("_found", found).where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= 0.5)).drop("_found")


def with_new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; those of which no word is left go."""
    left = without_repeated_lines(docs).where((F.size("repeated") == 0) | F.col("text").rlike(r"[^ \t\n\x0B\f\r]"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return without_near_duplicates(docs, words=5)


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    masked = docs.withColumn("text", without_personal_data(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their place in sequences of 1024."""
    return pack(token_pieces(docs, tokenizer_file(), END_ID))


STAGES = [
    ("language", in_a_known_language),
    ("lines", with_new_lines),
    ("near copies", one_of_each_group),
    ("personal data", with_masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, writing what each one keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    staging = Staging(docs, "corpus-pipeline")
    *stages, (_, last) = STAGES
    read = None
    for name, stage in stages:
        docs = staging.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if read is not None:
            staging.drop(read)
        read = docs
    return last(spark, docs, sf_dir)
