import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm.language import BUCKETS, LanguageModel, identify_languages, learn_languages

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": ["ka", "lo", "mi", "re"], "bb": ["sch", "ung", "ein", "ach"], "cc": ["ção", "lh", "inh", "eu"]}


def invented_text(rng, lang, words):
    """Made-up words from a language's syllables."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    rows = [(i, invented_text(rng, lang := rng.choice("abc") * 2, rng.randrange(2, 60)), lang) for i in range(400)]
    rows += [(1000, None, "aa"), (1001, "", None), (1002, "12 !! 34", "bb"), (1003, "KALOMI, kalo!", None), (None, "schung", "bb")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_held_out_accuracy_and_odd_rows(documents):
    truth = {r.doc_id: r.lang for r in documents.collect()}
    got = identify_languages(documents.withColumn("score", F.lit("x"))).collect()
    assert len(got) == len(truth)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    fresh = [r for r in got if r.held_out and r.doc_id < 1000]
    assert len(fresh) > 60 and np.mean([r.lang_pred == truth[r.doc_id] for r in fresh]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in got}
    assert odd[1000] == odd[1001] == odd[1002] == ("und", 0.0)
    assert odd[1003][0] == "aa" and odd[None][0] == "bb"


def test_labels_of_held_out_rows_have_no_effect(documents):
    hidden = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    changed = documents.withColumn("lang", F.when(hidden, F.lit("zz")).otherwise(F.col("lang")))
    assert sorted(map(str, identify_languages(changed).collect())) == sorted(map(str, identify_languages(documents).collect()))


def test_nothing_to_learn_from(spark):
    table = spark.createDataFrame([(1, "abc", None)], SCHEMA)
    assert [tuple(r)[2:] for r in identify_languages(table).collect()] == [("und", 0.0)]
    assert identify_languages(table.limit(0)).count() == 0


def test_batch_scores_equal_single_scores(documents):
    model = learn_languages(documents)
    assert isinstance(model, LanguageModel) and model.log_probs.shape == (BUCKETS, 3)
    texts = [r.text for r in documents.limit(40).collect()] + ["", None, "a", "lo " * 5000]
    best, score = model.scores(texts)
    for text, b, s in zip(texts, best, score):
        (one,), (alone,) = model.scores([text])
        assert (one, pytest.approx(alone, abs=1e-3)) == (b, s)


def test_score_does_not_depend_on_the_neighbours():
    rng = np.random.default_rng(6)
    model = LanguageModel(("a", "b"), np.log([0.5, 0.5]), rng.normal(-9, 1, (BUCKETS, 2)).astype(np.float32))
    texts = ["x", "", "no", None, "Zwei Wörter", "a1b", "ends"]
    alone = [model.scores([text]) for text in texts]
    together = model.scores(texts)
    assert [int(best[0]) for best, _ in alone] == together[0].tolist()
    assert np.allclose([score[0] for _, score in alone], together[1])


def test_rare_language_is_learned_from_a_large_table(spark):
    rows = [("common", f"the usual words {i}") for i in range(3000)] + [("rare", "żółć gęślą jaźń")]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"), texts=10)
    best, _ = model.scores(["gęślą", "usual words"])
    assert [model.languages[k] for k in best] == ["rare", "common"]
