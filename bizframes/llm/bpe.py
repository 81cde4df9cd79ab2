"""Byte-pair encoding and decoding by dynamic programming over prefixes.

A byte-pair encoding has a useful property: for every prefix of a text, the last token of that
prefix's encoding is unique, and it is the one vocabulary token that ends the prefix and is
compatible with the last token of what remains before it. Two neighbouring tokens are compatible
when merging their joined bytes gives these two tokens back, which a walk over the merge table
decides. So one pass stores the last token of every prefix, taking candidates from an automaton that
reports all vocabulary tokens ending at a byte, and the ids follow from the back-pointers. The time
is linear in the length of a piece, whatever its content.

Texts are first cut into pieces as the vocabulary file prescribes (byte-level splitting), and the
ids of pieces met before are remembered up to a bound.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.sources.tables import load_table

VOCABULARY = "byte_bpe_50k.json"
# The split pattern of byte-level vocabularies: contractions, words, numbers, other marks, white space.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space between two white-space characters (or before the text's end), the only kind of space at
# which cutting a text changes how the pattern splits it.
INNER_SPACE = re.compile(r"\s \s|\s \Z")
REMEMBERED = 300_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and the byte it means."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results by text, computed when first asked for and forgotten all at once beyond a bound."""

    def __init__(self, compute):
        self._compute = compute

    def __missing__(self, text: str) -> tuple[int, ...]:
        result = self._compute(text)
        if len(text) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = result
        return result


class PrefixEncoder:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        ids = spec["model"]["vocab"]
        # Inside, a token is its rank: 256 bytes, then the merges in order.
        single = sorted(t for t in ids if len(t) == 1)
        self._id_of = [ids[t] for t in single]
        rank = {t: i for i, t in enumerate(single)}
        self._parts: list[tuple[int, int]] = [(i, i) for i in range(len(single))]
        self._merged: dict[tuple[int, int], int] = {}
        texts = [as_bytes(t) for t in single]
        for left, right in merges:
            pair, whole = (rank[left], rank[right]), left + right
            if whole not in rank:
                rank[whole] = len(self._parts)
                self._parts.append(pair)
                self._id_of.append(ids[whole])
                texts.append(as_bytes(whole))
            self._merged.setdefault(pair, rank[whole])
        self._singles = len(single)
        self._compatible: dict[int, bool] = {}
        self._sizes = list(map(len, texts))
        self._ends = ahocorasick.Automaton()
        for t, text in enumerate(texts):
            # A token that its own parts would not merge to can never be part of an encoding.
            if t < self._singles or self._stays_apart(*self._parts[t], t):
                self._ends.add_word(text.decode("latin-1"), t)
        self._ends.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max(*ids.values(), *self.special.values(), 0) + 1
        self.token_bytes = [b""] * size
        for token, i in ids.items():
            self.token_bytes[i] = as_bytes(token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self._pieces = Remembered(lambda piece: self._encode_piece(piece.encode("utf-8")))
        # A word with the marks around it, or any other part cut at a piece's border.
        self._parts_of_text = Remembered(lambda part: tuple(chain.from_iterable(map(self._pieces.__getitem__, PIECES.findall(part)))))

    def _stays_apart(self, left: int, right: int, limit: int = 1 << 60) -> bool:
        """Whether no merge below ``limit`` joins bytes across the border of two neighbours.

        The merges that built both tokens are undone from the latest to the earliest. At each step a
        merge of the two tokens at the border would have come first if its rank is lower than the
        merge undone last; merges of equal rank go from left to right.
        """
        while True:
            if self._merged.get((left, right), 1 << 60) < limit:
                return False
            if left > right:
                if left < self._singles:
                    return True
                limit, left = left, self._parts[left][1]
            else:
                if right < self._singles:
                    if left < self._singles:
                        return True
                    limit, left = left, self._parts[left][1]
                else:
                    limit, right = right + 1, self._parts[right][0]

    def _encode_piece(self, piece: bytes) -> tuple[int, ...]:
        last, done = [0] * len(piece), -1
        compatible, sizes = self._compatible, self._sizes
        for end, token in self._ends.iter(piece.decode("latin-1")):
            if end == done:
                continue
            start = end - sizes[token]
            if start >= 0:
                pair = last[start] << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= 2 * REMEMBERED:
                        compatible.clear()
                    fits = compatible[pair] = self._stays_apart(last[start], token)
                if not fits:
                    continue
            last[end], done = token, end
        out, end = [], len(piece) - 1
        while end >= 0:
            token = last[end]
            out.append(self._id_of[token])
            end -= sizes[token]
        return tuple(out[::-1])

    def _encode_plain(self, text: str) -> list[int]:
        if INNER_SPACE.search(text):
            return list(chain.from_iterable(map(self._pieces.__getitem__, PIECES.findall(text))))
        first, *others = text.split(" ")
        ids = list(self._parts_of_text[first])
        ids.extend(chain.from_iterable(map(self._parts_of_text.__getitem__, map(" ".__add__, others))))
        return ids

    def encode(self, text: str) -> list[int]:
        """The ids of a text; a special token's own text becomes that token."""
        if not any(s in text for s in self.special):
            return self._encode_plain(text)
        ids: list[int] = []
        for part in self._special.split(text):
            ids += [self.special[part]] if part in self.special else self._encode_plain(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> PrefixEncoder:
    """One encoder for each file and Python worker, so its memory of pieces outlives a task."""
    return PrefixEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names where this runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _per_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def encode_texts(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every row; a null text has no ids.

    ``vocabulary`` is the path of a byte-level vocabulary file that every executor can open.
    """
    def run(batches):
        encoder = load_encoder(vocabulary or vocabulary_path(VOCABULARY))
        for batch in batches:
            for rows in _slices(batch):
                ids = [encoder.encode(t) for t in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "token_ids"])
    id_type = docs.schema[id_col].dataType.simpleString()
    return _per_text(docs, id_col, text_col).mapInArrow(run, f"doc_id {id_type}, token_ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """``doc_id`` and ``text`` of every row of token ids; null ids give an empty text."""
    def run(batches):
        encoder = load_encoder(vocabulary or vocabulary_path(VOCABULARY))
        for batch in batches:
            texts = [encoder.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])
    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(F.col(id_col).alias("doc_id"), ids_col).mapInArrow(run, f"doc_id {id_type}, text string")


def _slices(batch: pa.RecordBatch, rows: int = 200):
    """A few rows at a time, so that only their ids are held as Python numbers."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each text encoded and decoded again, as its token count and digests of the ids and of the decoded text.

    One row for each row of ``docs``; a null text counts as empty. Ids and decoded texts are digested
    where they are made, so neither leaves its task.
    """
    def run(batches):
        encoder = load_encoder(vocabulary or vocabulary_path(VOCABULARY))
        decimal = list(map(str, range(len(encoder.token_bytes))))
        sha256 = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                of_ids.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()))
                of_text.append(sha256(encoder.decode(ids).encode()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _per_text(docs, "doc_id", "text").mapInArrow(run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded and decoded with the byte-level vocabulary."""
    return encoding_digests(load_table(spark, tables_dir, "documents"))
