import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up words, addresses and numbers.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_text(rng, lines=3):
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "re", "tu", "sa"]) for _ in range(rng.randrange(1, 5)))
    return "\n".join(" ".join(word() for _ in range(25)) for _ in range(lines))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    texts = {i: invented_text(rng) for i in range(60)}
    texts[60] = texts[3]
    texts[61] = texts[4] + "\nwrite to someone@mail.example for more of the new news"
    texts[62] = "12 34 !!"
    texts[63] = None
    rows = [(i, t, "aa" if i % 5 else None, None, 1) for i, t in texts.items()] + [(None, "kalomi retusa", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_columns_and_clean_documents(spark, documents):
    docs, seen = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.schema.names == documents.schema.names
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    before = {r.doc_id: r.text for r in documents.collect()}
    assert set(before) - set(seen["language"]) == {62, 63}
    assert set(seen["language"]) - set(seen["lines"]) == {60}
    assert seen["lines"][61] == "write to someone@mail.example for more of the new news"
    assert seen["personal data"][61] == "write to <email> for more of the new news"
    assert all(seen["personal data"][i] == before[i] for i in range(60))
    assert docs.where(F.char_length("text") != F.col("n_chars")).where("doc_id IS NOT NULL").count() == 0


def test_near_copies_leave_one(spark, documents):
    left = corpus_pipeline.one_of_each_group(spark, documents, "").collect()
    assert {r.doc_id for r in documents.collect()} - {r.doc_id for r in left} == {60, 61}


def test_run_packs_what_is_left(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in rows} == {None, 61, *range(60)}
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_empty_table(spark, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), "").count() == 0
