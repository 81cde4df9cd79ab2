"""Token ids as binary files with constant-time access by document key.

A set of files holds documents in ascending key order. Each shard is two files: ``.ids``, the raw ids of
its documents one after another, and ``.idx``, a minimal perfect hash of their keys with, for every key,
a stored fingerprint (the key's other hash), the document's offset and its length. A look-up computes
one position, compares the fingerprint and reads one stretch of the payload; keys themselves aren't stored.

    .ids   little-endian unsigned integers of 2 or 4 bytes
    .idx   a JSON line (id_bytes, keys, levels: bits of each level), then the levels' bits,
           and for each key uint32 fingerprint, uint64 offset (in ids), uint32 length
"""

from __future__ import annotations

import io
import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizframes.llm.bpe import byte_letters, vocabulary_path
from bizframes.llm.storage import read_range, replacing_output, resolve
from bizframes.session import fresh_dir, stage
from bizframes.sources.tables import load_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
_ENTRY = np.dtype([("fingerprint", "<u4"), ("offset", "<u8"), ("length", "<u4")])
# Characters that the vocabulary's normaliser leaves alone or only lower-cases, one for one.
_PLAIN = re.compile("[^\t-\r -~À-ÖØ-öø-ÿ]")
# Parts of texts that a worker remembers with their ids, about 250 bytes each.
REMEMBERED = 700_000
_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\s\w]|_)+")


class WordMemory(dict):
    """Ids by text, computed when first asked for and forgotten all at once beyond a bound."""

    def __init__(self, compute):
        self._compute = compute

    def __missing__(self, text: str) -> tuple[int, ...]:
        ids = self._compute(text)
        if len(text) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[text] = ids
        return ids


class WordEncoder:
    """The tokenizers library's ids for a vocabulary of lower-cased words, with words remembered.

    Texts of plain characters are cut into words here and each new word goes to the library's model;
    all other texts go through the library whole.
    """

    def __init__(self, path: str):
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        letters = {b: c for c, b in byte_letters().items()}
        model = self._library.model
        as_letters = lambda word: word if word.isascii() else "".join(letters[b] for b in word.encode())
        # One number object for each id, shared by all that is remembered.
        numbers = list(range(self._library.get_vocab_size()))
        word = lambda text: tuple(numbers[t.id] for t in model.tokenize(as_letters(text)))
        words = WordMemory(word)
        # Between two spaces stands mostly a bare word, which needs no cutting and no second place in memory.
        self._chunks = WordMemory(lambda chunk: word(chunk) if chunk.isalpha() else tuple(chain.from_iterable(map(words.__getitem__, _WORDS.findall(chunk)))))

    def encode(self, text: str) -> list[int]:
        if "<|" in text or _PLAIN.search(text):
            return self._library.encode(text, add_special_tokens=False).ids
        return list(chain.from_iterable(map(self._chunks.__getitem__, text.lower().split())))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1`` in about three bits each.

    On every level the keys left are hashed into a bit array of twice their number. Keys alone on their bit stay, and
    the others go on to the next level; a key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self._before = [np.concatenate([[0], np.cumsum(bits)]) for bits in levels]
        self._start = np.concatenate([[0], np.cumsum([bits.sum() for bits in levels])]).astype(np.int64)

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = 2 * len(keys) + 1
            at = (_mixed(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for a key that isn't among them."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (_mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[at]
            out[left[here]] = self._start[level] + self._before[level][at[here]]
            left = left[~here]
        return out


def index_bytes(keys: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, id_bytes: int) -> bytes:
    made = PerfectHash.of(keys)
    entries = np.zeros(len(keys), _ENTRY)
    entries[made.numbers(keys)] = np.rec.fromarrays([(_mixed(keys, -1) >> np.uint64(32)).astype(np.uint32), offsets, lengths], dtype=_ENTRY)
    head = json.dumps({"id_bytes": id_bytes, "keys": len(keys), "levels": [len(b) for b in made.levels]})
    return head.encode() + b"\n" + b"".join(np.packbits(b).tobytes() for b in made.levels) + entries.tobytes()


class ShardReader:
    """Access by key to one shard of a set of token files."""

    def __init__(self, path: str):
        fs, place = resolve(path + ".idx")
        with fs.open_input_file(place) as f:
            data = io.BytesIO(f.read())
        head = json.loads(data.readline())
        self._hash = PerfectHash([np.unpackbits(np.frombuffer(data.read(-(-n // 8)), np.uint8), count=n).astype(bool) for n in head["levels"]])
        self._entries = np.frombuffer(data.read(), _ENTRY)
        self.path, self.id_bytes = path, head["id_bytes"]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key is stored, and its offset and length in ids."""
        at = self._hash.numbers(keys)
        found = at >= 0
        entries = self._entries[np.where(found, at, 0)] if len(self._entries) else np.zeros(len(keys), _ENTRY)
        return found & (entries["fingerprint"] == (_mixed(keys, -1) >> np.uint64(32))), entries["offset"].astype(np.int64), entries["length"].astype(np.int64)

    def ids(self, offset: int, length: int) -> np.ndarray:
        return np.frombuffer(read_range(self.path + ".ids", offset * self.id_bytes, length * self.id_bytes), f"<u{self.id_bytes}")


def shard_bounds(docs: DataFrame, id_col: str, shards: int) -> list[int]:
    """Keys that cut the documents into shards of about equal numbers, in key order."""
    parts = docs.select(F.col(id_col).cast("double").alias("k")).approxQuantile("k", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    return sorted({int(b) for b in parts})


def write_token_files(docs: DataFrame, folder: str, bounds: list[int], vocabulary: str | None = None, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, add ``end_id`` and write the ids in key order to ``folder``.

    Returns one row for each shard: ``shard``, ``path`` (without the ending), ``docs`` and ``tokens``. A
    null text has the end id only. Rows without a key are left out; rows with equal keys become one entry.
    """
    def encode(batches):
        encoder = load_encoder(vocabulary or vocabulary_path(VOCABULARY))
        edges = np.array(bounds, np.int64)
        for batch in batches:
            ids = [np.array([*encoder.encode(text.as_py()), end_id], np.uint32) for text in batch.column(1)]
            # Two bytes are enough for most vocabularies, and halve what is moved between tasks.
            wide = max((int(i.max()) for i in ids), default=0) > 0xFFFF
            packed = [b"\x04" + i.tobytes() if wide else b"\x02" + i.astype(np.uint16).tobytes() for i in ids]
            shard = np.searchsorted(edges, batch.column(0).to_numpy(), side="left")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pa.array(shard, pa.int32())], names=["key", "ids", "shard"])

    def write(batches):
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("shard", "key", "ids"))))
        row = next(rows, None)
        while row:
            shard = row[0].as_py()
            path, keys, offsets, at = f"{folder}/shard-{shard:06d}", [], [], 0
            with replacing_output(path + ".ids") as out:
                while row and row[0].as_py() == shard:
                    key, data = row[1].as_py(), row[2].as_py()
                    ids = np.frombuffer(data, f"<u{data[0]}", offset=1)
                    if not keys or keys[-1] != key:
                        keys.append(key)
                        offsets.append(at)
                    out.write(ids.astype(f"<u{id_bytes}").tobytes())
                    at, row = at + len(ids), next(rows, None)
            starts = np.array(offsets, np.int64)
            with replacing_output(path + ".idx") as out:
                out.write(index_bytes(np.array(keys, np.int64), starts, np.diff(np.append(starts, at)), id_bytes))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "path": [path], "docs": [len(keys)], "tokens": [at]})
    id_bytes = 2 if Tokenizer.from_file(vocabulary or vocabulary_path(VOCABULARY)).get_vocab_size() <= 0x10000 else 4
    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("key is not null")
    encoded = rows.mapInArrow(encode, "key long, ids binary, shard int").repartition(len(bounds) + 1, "shard").sortWithinPartitions("shard", "key", "ids")
    return stage(encoded.mapInArrow(write, "shard int, path string, docs long, tokens long"), "token-shards")


def read_token_files(keys: DataFrame, shards: DataFrame, bounds: list[int]) -> DataFrame:
    """``key``, ``start`` (ids in all documents before it) and ``ids`` (little-endian unsigned 32-bit) of the keys found."""
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    placed = shards.select("shard", "path", F.coalesce(before, F.lit(0)).alias("base"))

    def shard_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.searchsorted(np.array(bounds, np.int64), batch.column(0).to_numpy(), side="left"), pa.int32())], names=["key", "shard"])

    def look_up(batches):
        reader = None
        for batch in batches:
            paths, keys, bases = batch.column("path").to_pylist(), batch.column("key").to_numpy(), batch.column("base").to_numpy()
            cuts = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1]), len(paths)]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if reader is None or reader.path != paths[low]:
                    reader = ShardReader(paths[low])
                for some in range(low, high, 500):
                    part = slice(some, min(high, some + 500))
                    found, offsets, lengths = reader.find(keys[part])
                    ids = [reader.ids(o, n).astype("<u4").tobytes() for o, n in zip(offsets[found].tolist(), lengths[found].tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[part][found]), pa.array(bases[part][found] + offsets[found]), pa.array(ids, pa.binary())], names=["key", "start", "ids"])
    wanted = keys.toDF("key").select(F.col("key").cast("long")).where("key is not null").distinct().mapInArrow(shard_of, "key long, shard int")
    return wanted.repartition(len(bounds) + 1, "shard").join(placed, "shard").sortWithinPartitions("path", "key").mapInArrow(look_up, "key long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in token files written for the table and read back by key."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    bounds = shard_bounds(docs, "doc_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    shards = write_token_files(docs, fresh_dir(spark, "token-files"), bounds)
    return read_token_files(docs.select("doc_id"), shards, bounds).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
