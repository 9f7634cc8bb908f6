import os

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from shopscope.llm.pieces import MODEL, Encoder, Vocabulary, decode_texts, decoder, encode_texts


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


def test_ids_equal_the_librarys(library, encoder, vocabulary):
    texts = [
        "", "a", " ", "   leading and  double   spaces  ", "x\ny\tz", "ünï çødé 字漢字 😀😀", "▁ low line", "ａ ﬁ", "a\0b \0",
        "a" * 1000, "ab" * 700 + " " + "=" * 999, " " * 300 + "end", "漢字かな" * 200, "the theatre therefore", "unbelievable internationalization" * 20,
    ]
    assert encoder.encode(texts).to_pylist() == [library.encode(t) for t in texts]
    decode = decoder(vocabulary)
    assert decode(encoder.encode(texts)) == [t.replace("▁", " ") for t in texts]
    assert decode(pa.array([None, [], [None, -1, 10**6, 1], [0xE9]], pa.list_(pa.int32())))[:3] == ["", "", ""]
    assert encoder.encode([None]).to_pylist() == [[]] and encoder.encode([]).to_pylist() == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from("aeinst th.\n0"), st.characters(exclude_categories=["Cs"])), max_size=60), max_size=6))
def test_any_text(library, encoder, texts):
    assert encoder.encode(texts).to_pylist() == [library.encode(t) for t in texts]


def test_corpus_round_trip(spark, library, vocabulary, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = decode_texts(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row["token_ids"] == library.encode(row["text"]) and row["decoded"] == row["text"]


def test_odd_rows(odd_docs, vocabulary):
    encoded = encode_texts(odd_docs, vocabulary)
    assert encoded.columns == [*odd_docs.columns, "token_ids"] and encoded.count() == odd_docs.count()
    assert all(r["decoded"] == (r["text"] or "") for r in decode_texts(encoded, vocabulary).collect())
    assert encode_texts(odd_docs.limit(0), vocabulary).count() == 0
