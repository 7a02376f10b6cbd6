import os
import random

import sentencepiece

from shoplens.llm.sentencepiece import BPE, SPACE, NORMAL, UNIGRAM, UNKNOWN, PieceEncoder, PieceModel, build_tokenizer, encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", " ", "  ", "\n", "\t", "é", "ß", "漢字", "👩‍🔬", "́", "<s>", "</s>", "<unk>", "<0x0A>", SPACE, "a", "ing", "123", "...", "\0", "​", "ﬁ"]


def test_ids_and_texts_match_the_original_library():
    with open(MODEL, "rb") as f:
        data = f.read()
    model = PieceModel.parse(data)
    original = sentencepiece.SentencePieceProcessor(model_proto=data)
    assert len(model.pieces) == original.get_piece_size() and model.kind == BPE
    tokenizer = build_tokenizer(model)
    rng = random.Random(4)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 14))) for _ in range(4000)] + ["a" * 5000, "plain words of a text " * 300]
    for text in texts:
        assert tokenizer.encode(text, add_special_tokens=False).ids == original.encode(text), ascii(text)
        if SPACE not in text:
            assert tokenizer.decode(original.encode(text), skip_special_tokens=False) == text, ascii(text)


def test_remembered_words_give_the_same_ids():
    with open(MODEL, "rb") as f:
        encoder = PieceEncoder(f.read(), threads=2)
    assert encoder.by_word
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(0, 20))) for _ in range(2000)]
    for _ in range(2):
        for text, (ids, same) in zip(texts, encoder.encode(texts)):
            assert memoryview(ids).cast("i").tolist() == encoder.original.encode(text) and same, ascii(text)


def test_unigram_takes_the_likeliest_split():
    pieces = [("<unk>", 0.0, UNKNOWN), (SPACE, -3.0, NORMAL), ("a", -4.0, NORMAL), ("b", -4.0, NORMAL), ("ab", -5.0, NORMAL), (SPACE + "a", -5.0, NORMAL)]
    tokenizer = build_tokenizer(PieceModel(pieces, UNIGRAM))
    assert tokenizer.encode("ab  a ").tokens == [SPACE, "ab", SPACE + "a"]


def test_documents(spark):
    rows = [(1, "two words", 0), (2, None, 0), (3, "", 0), (None, "x " * 3000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = {r.doc_id: r for r in encode_documents(table, MODEL).collect()}
    assert len(got) == 4 and all(r.same_ids and r.same_text for r in got.values())
    assert got[2].ids == got[3].ids == [] and len(got[1].ids) == 2
    assert encode_documents(table.limit(0), MODEL).count() == 0
