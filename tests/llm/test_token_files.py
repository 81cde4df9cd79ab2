"""Token files against the tokenizers library, and the perfect hash over many keys."""

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bizframes.llm.bpe import vocabulary_path
from bizframes.llm.token_files import VOCABULARY, PerfectHash, document_token_files, load_encoder, read_token_files, write_token_files
from bizframes.session import fresh_dir
from bizframes.sources.tables import load_table

PATH = vocabulary_path(VOCABULARY, os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(PATH)
# Texts made up for the test: case, accents, apostrophes, digits and a special token's text.
PARTS = st.sampled_from(["The", "ing", "'S", "'", "12", " ", "\n", "É", "ß", "µ", "İ", "Σ", "日本", "_", "--", "<|endoftext|>", "\x1f", " ", "é"])


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text(st.characters(max_codepoint=255)), st.lists(PARTS, max_size=30).map("".join)))
def test_ids_equal_library(text):
    assert load_encoder(PATH).encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 50_000))
    made = PerfectHash.of(keys)
    assert sorted(made.numbers(keys)) == list(range(len(keys)))
    assert len(PerfectHash.of(keys[:0]).numbers(keys[:3])) == 3


def test_documents_table(spark, tiny_dir):
    rows = sorted((r.doc_id, r.text) for r in load_table(spark, tiny_dir, "documents").collect())
    expected, start = {}, 0
    for d, text in rows:
        ids = [*LIBRARY.encode(text, add_special_tokens=False).ids, 2]
        expected[d] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in document_token_files(spark, tiny_dir).collect()} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(7, None, 1), (3, "a b", 1), (None, "c", 1), (3, "a b", 1), (-5, "", 1)], "doc_id long, text string, shard int")
    shards = write_token_files(docs, fresh_dir(spark, "token-files"), [3])
    keys = spark.createDataFrame([(7,), (3,), (-5,), (99,), (None,)], "k long")
    got = {r.key: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(keys, shards, [3]).collect()}
    pair = [*LIBRARY.encode("a b", add_special_tokens=False).ids, 2]
    assert got == {-5: (0, [2]), 3: (1, pair * 2), 7: (1 + 2 * len(pair), [2])}
    none = write_token_files(docs.limit(0), fresh_dir(spark, "token-files"), [])
    assert read_token_files(keys, none, []).count() == 0
