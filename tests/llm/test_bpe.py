"""Byte-pair encoding against the tokenizers library, and exact round trips."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bizframes.llm.bpe import VOCABULARY, decode_ids, document_encodings, encode_texts, load_encoder, vocabulary_path
from bizframes.sources.tables import load_table

PATH = vocabulary_path(VOCABULARY, os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(PATH)
# Texts made up for the test: merges that compete, white space of all kinds, and a special token's text.
PARTS = st.sampled_from(["a", "aa", " the", "ing", "'s", "12", " ", "\n", "\t", "é", "ß", "日本", "😀", " ", "<|endoftext|>", "<|end", "==", "\x1f"])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.lists(PARTS, max_size=30).map("".join)))
def test_ids_equal_library(text):
    ids = load_encoder(PATH).encode(text)
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids
    assert load_encoder(PATH).decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_long_piece_without_breaks():
    text = "ab" * 50_000 + "z" * 50_000
    assert load_encoder(PATH).encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_round_trip_of_tables(spark, tiny_dir):
    docs = load_table(spark, tiny_dir, "documents")
    assert decode_ids(encode_texts(docs)).exceptAll(docs.select("doc_id", "text")).count() == 0
    assert document_encodings(spark, tiny_dir).count() == docs.count()


def test_null_and_empty_texts(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "y"), (None, "a b", "z")], "doc_id long, text string, token_ids string")
    assert sorted((r.doc_id or 0, len(r.token_ids)) for r in encode_texts(docs).collect()) == [(0, 2), (1, 0), (1, 0)]
