"""Language-model scores of texts: a log-bilinear model of words in two levels on top of exact word counts.

Each word belongs to a class. The most frequent words are classes of their own; all others share classes by
their last letters, and in each of these the more frequent words have vectors of their own, whose number
grows with the vocabulary. The probability of a word is that of its class given the words before it, times
its own within the class; the remaining words of a class share one vector and divide its probability by
frequency. The model is log-bilinear: the vectors of the preceding words, each through a matrix for its
distance, add up to a prediction, and classes and words score by their products with that. It is trained
in numpy by noise-contrastive estimation, and scoring multiplies whole batches of predictions with all class
vectors and with all word vectors of the token's class, so every token's probability is normalised.

Word counts are exact and grow with the corpus, so they stay a table. Only a bounded number of frequent
words is sent to all tasks; every other word of a text meets its count in a join. Training reads every
training text once, in three rounds: tasks train from the same start on their own texts, and Spark
averages the parameters, weighted by tokens.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizframes.llm.quality import id_remainder
from bizframes.session import stage
from bizframes.sources.tables import load_table

END = b"\n"
FREQUENT = 100_000
# Words that are classes of their own, and classes shared by words of like endings.
SINGLE = 191
ENDINGS = 64
# Words with vectors of their own, for each square root of the distinct words; their ids must fit two bytes.
OWN_PER_ROOT = 4
MOST_OWN = 60_000
BEFORE = 4
SIZE = 16
BATCH = 2_048
# Numbers that one block of scores holds, so that it stays in a processor's cache.
BLOCK = 1 << 17
# Tokens scored together, so that a very long text needs no more memory than many short ones.
SCORED = 1 << 18
NOISE = 32
RATE = 0.04
# Sixteenths of the training texts that each round reads; a short first round gives all tasks one start.
ROUNDS = (1, 5, 10)
SMOOTHING = 0.1


def ending(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % ENDINGS


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``c`` over the column ``body``: words without ASCII white space, A-Z lower-cased, and one end a text."""
    def run(batches):
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(text.as_py().lower().split())
                held[END] += 1
                if len(held) > 400_000:
                    yield _counts_batch(held)
                    held.clear()
        yield _counts_batch(held)
    return texts.select("body").mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _counts_batch(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["word", "c"])


@dataclass(frozen=True)
class Vocabulary:
    """What every task needs to know about the counts.

    Units are what has a vector: 0 is the end, the next ``single`` are the most frequent words, then come
    the remaining words of each ending, then the other words with vectors of their own. ``mass`` is the
    smoothed count of each unit.
    """

    frequent: dict[bytes, int]
    tokens: int
    words: int
    single: int
    mass: np.ndarray

    @property
    def total(self) -> float:
        return self.tokens + SMOOTHING * (self.words + 1)

    def own_words(self) -> list[bytes]:
        own = min(MOST_OWN, self.single + int(OWN_PER_ROOT * self.words ** 0.5))
        return [w for w in self.frequent if w != END][:own]

    def rest(self, word: bytes) -> int:
        """The unit of a word without a vector of its own."""
        return 1 + self.single + ending(word)

    def units(self) -> dict[bytes, int]:
        """The unit of each frequent word, in the order of ``frequent``."""
        own = {w: 1 + i + (ENDINGS if i >= self.single else 0) for i, w in enumerate(self.own_words())}
        return {w: 0 if w == END else own[w] if w in own else self.rest(w) for w in self.frequent}

    def classes(self) -> np.ndarray:
        """The class of each unit."""
        return np.array([*range(1 + self.single + ENDINGS), *map(self.rest, self.own_words()[self.single:])], np.int64)


def least_frequent_count(counts: DataFrame) -> int:
    """The least count that at most ``FREQUENT`` words reach.

    Counts are grouped by their ten leading binary digits, so few groups come back, however large the corpus.
    """
    digits = "greatest(0, length(bin(c)) - 10)"
    groups = counts.groupBy(F.expr(f"shiftleft(shiftright(c, {digits}), {digits})").alias("least")).count().collect()
    least, words = 1 << 62, 0
    for group in sorted(groups, key=lambda g: -g.least):
        words += group["count"]
        if words > FREQUENT:
            break
        least = group.least
    return least


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    sums = counts.agg(F.sum("c"), F.count("*")).first()
    frequent = (F.col("c") >= least_frequent_count(counts)) | (F.col("word") == F.lit(END))
    top = sorted(counts.where(frequent).collect(), key=lambda r: (-r.c, r.word))
    known = Vocabulary({bytes(r.word): r.c for r in top}, sums[0] or 0, sums[1], SINGLE, np.zeros(0))
    units, size = known.units(), len(known.classes())

    def masses(batches):
        mass = np.zeros(size)
        for batch in batches:
            of = np.array([units[w] if w in units else known.rest(w) for w in batch.column("word").to_pylist()], np.int64)
            mass += np.bincount(of, batch.column("c").to_numpy() + SMOOTHING, size)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(mass)], names=["i", "mass"])
    rows = {r.i: r.mass for r in counts.mapInArrow(masses, "i int, mass double").groupBy("i").agg(F.sum("mass").alias("mass")).collect()}
    # A unit without any training word still needs some probability.
    return replace(known, mass=np.array([rows.get(i, 0.0) for i in range(size)]) + 1e-9)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of the values of each."""
    found = np.bincount(rows) > 0
    distinct, width = np.flatnonzero(found), values.shape[1]
    cells = ((np.cumsum(found) - 1) * width).take(rows)[:, None] + np.arange(width)
    sums = np.zeros(len(distinct) * width, np.float32)
    np.add.at(sums, cells.ravel(), values.ravel())
    return distinct, sums.reshape(-1, width)


def _log_gain(predicted: np.ndarray, outputs: np.ndarray, chances: np.ndarray, true: np.ndarray) -> np.ndarray:
    """How much likelier, in logarithms, each true row of ``outputs`` is by its prediction than by ``chances``."""
    gain, step = np.empty(len(true), np.float32), max(1, BLOCK // len(outputs))
    chances = (chances / chances.sum()).astype(np.float32)
    for start in range(0, len(true), step):
        some = true[start:start + step]
        scores = predicted[start:start + step] @ outputs.T
        chosen = scores[np.arange(len(some)), some]
        np.exp(scores, out=scores)
        gain[start:start + step] = chosen - np.log(scores @ chances)
    return gain


@dataclass(frozen=True)
class WordModel:
    """Parameters of the log-bilinear model.

    ``outer`` has the output vector of each class, ``inner`` that of each unit from the first ending on. Their
    last column is a bias, as predictions end in a one.
    """

    classes: np.ndarray
    mass: np.ndarray
    inputs: np.ndarray
    steps: np.ndarray
    outer: np.ndarray
    inner: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary) -> WordModel:
        classes, rng = vocabulary.classes(), np.random.default_rng(11)
        small = lambda rows, columns, scale: (rng.normal(size=(rows, columns)) * scale).astype(np.float32)
        outer = classes.max() + 1
        steps = np.tile(np.eye(SIZE, dtype=np.float32) / BEFORE, (BEFORE, 1))
        return cls(classes, vocabulary.mass, small(len(classes), SIZE, 0.3), steps, small(outer, SIZE + 1, 0.03), small(len(classes) - outer + ENDINGS, SIZE + 1, 0.03))

    @property
    def tables(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.steps, self.outer, self.inner

    @property
    def first_inner(self) -> int:
        return len(self.outer) - ENDINGS

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in self.tables])

    def with_flat(self, values: np.ndarray) -> WordModel:
        parts = np.split(values.astype(np.float32), np.cumsum([x.size for x in self.tables])[:-1])
        return WordModel(self.classes, self.mass, *(v.reshape(x.shape) for v, x in zip(parts, self.tables)))

    def trained(self, batches) -> tuple[WordModel, int]:
        """The model after one pass over (units, places) batches as from ``spaced``, by noise-contrastive estimation."""
        rng, seen, first = np.random.default_rng(13), 0, self.first_inner
        inputs, steps, outer, inner = now = [x.copy() for x in self.tables]
        squares = [np.full_like(x, 1e-8) for x in now]
        ratio = np.float32(np.log(NOISE))
        summed_mass = [np.cumsum(np.bincount(self.classes, self.mass)), np.cumsum(self.mass[first:])]

        def sigmoid(scores):
            # In place, as fresh memory for each step takes longer than the sums.
            np.exp(np.subtract(ratio, scores, out=scores), out=scores)
            scores += 1
            return np.reciprocal(scores, out=scores)

        def move(table, rows, slope):
            square = squares[table][rows] + slope * slope
            squares[table][rows] = square
            now[table][rows] -= np.float32(RATE) * slope / np.sqrt(square)

        def contrast(table, mass, predicted, true):
            """Tell true rows from noise; the slope of the predictions comes back."""
            outputs = now[table]
            noise = np.searchsorted(mass, rng.random(NOISE) * mass[-1]).clip(0, len(mass) - 1)
            # Both scores are relative to the noise frequency, which the full model adds back.
            right, wrong = outputs.take(true, axis=0), outputs.take(noise, axis=0)
            good = sigmoid(np.einsum("be,be->b", predicted, right))[:, None] - 1
            bad = sigmoid(predicted @ wrong.T)
            rows, slope = _summed(np.append(true, noise), np.concatenate([good * predicted, bad.T @ predicted]))
            slope /= np.float32(len(true))
            move(table, rows, slope)
            right *= good
            right += bad @ wrong
            return right[:, :SIZE]

        for units, places in batches:
            # Neighbours share their predecessors, so each unit's vector is read and moved once a place.
            vectors, true = inputs.take(units, axis=0), units[places].astype(np.int64)
            windows = np.concatenate([vectors[j:j - BEFORE] for j in range(BEFORE)], axis=1).take(places - BEFORE, axis=0)
            predicted = np.ones((len(true), SIZE + 1), np.float32)
            predicted[:, :SIZE] = windows @ steps
            back = contrast(2, summed_mass[0], predicted, self.classes[true])
            within = np.flatnonzero(true >= first)
            if len(within):
                back[within] += contrast(3, summed_mass[1], predicted.take(within, axis=0), true[within] - first)
            back /= np.float32(len(true))
            spread, slope = np.zeros((len(units) - BEFORE, SIZE), np.float32), np.zeros_like(vectors)
            spread[places - BEFORE] = back
            for j in range(BEFORE):
                slope[j:j - BEFORE] += spread @ steps[j * SIZE:(j + 1) * SIZE].T
            move(1, slice(None), windows.T @ back)
            move(0, *_summed(units, slope))
            seen += len(true)
        return WordModel(self.classes, self.mass, *now), seen

    def log10_gain(self, units: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How much likelier, in log10, the unit at each place is after its predecessors than by frequency alone."""
        true = units[places]
        predicted = np.ones((len(true), SIZE + 1), np.float32)
        predicted[:, :SIZE] = sum(stepped.take(units[places - BEFORE + j], axis=0) for j, stepped in enumerate(self._stepped))
        classes = self.classes[true]
        gain = _log_gain(predicted, self.outer, np.bincount(self.classes, self.mass), classes)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(self.first_inner, len(self.outer) + 1))
        for (members, order_of), start, end in zip(self._members, bounds, bounds[1:]):
            if len(members) > 1 and start < end:
                some = order[start:end]
                gain[some] += _log_gain(predicted.take(some, axis=0), self.inner[members - self.first_inner], self.mass[members], order_of[true[some]])
        return gain / np.float32(np.log(10))

    @cached_property
    def _stepped(self) -> np.ndarray:
        return self.inputs @ self.steps.reshape(BEFORE, SIZE, SIZE)

    @cached_property
    def _members(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each shared class its units, and the place of each unit among them."""
        found = [np.flatnonzero(self.classes == c) for c in range(self.first_inner, len(self.outer))]
        places = np.zeros(len(self.classes), np.int64)
        for units in found:
            places[units] = np.arange(len(units))
        return [(units, places) for units in found]


def spaced(units: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one row with ``BEFORE`` ends before each, and the places of their tokens in it."""
    places = np.arange(len(units)) + BEFORE * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    row = np.zeros(len(units) + BEFORE * len(lengths), units.dtype)
    row[places] = units
    return row, places


def _token_batches(batches):
    """Texts as unit arrays to batches of about ``BATCH`` tokens, each with its predecessors."""
    for units, lengths in _texts_together(batches):
        row, places = spaced(units, lengths)
        for start in range(0, len(places), BATCH):
            some = places[start:start + BATCH]
            first = some[0] - BEFORE
            yield row[first:some[-1] + 1], some - first


def _texts_together(batches, tokens: int = 1_000_000):
    for batch in batches:
        held, size = [], 0
        for text in batch.column("units"):
            held.append(np.frombuffer(text.as_py(), np.uint16))
            size += len(held[-1])
            if size >= tokens:
                yield np.concatenate(held), np.array(list(map(len, held)))
                held, size = [], 0
        if held:
            yield np.concatenate(held), np.array(list(map(len, held)))


def train_words(encoded: DataFrame, vocabulary: Vocabulary) -> WordModel:
    """Train on all rows of ``encoded`` (``row``, ``units``), each once."""
    model, read = WordModel.start(vocabulary), 0
    place = F.pmod(F.xxhash64("row"), F.lit(sum(ROUNDS)))
    for share in ROUNDS:
        def run(batches, model=model):
            own, seen = model.trained(_token_batches(batches))
            values = np.append(own.flat().astype(np.float64), 1) * seen
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values)], names=["i", "v"])
        part = encoded.where((place >= read) & (place < read + share)).select("units")
        sums = part.mapInArrow(run, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).toPandas().sort_values("i")["v"].to_numpy()
        if len(sums) and sums[-1] > 0:
            model = model.with_flat(sums[:-1] / sums[-1])
        read += share
    return model


def _encoded(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as units, with the sum over its frequent words and a list of all others and their places."""
    def run(batches):
        position = {w: i for i, w in enumerate(vocabulary.frequent)}.get
        units = np.array([*vocabulary.units().values()], np.uint16)
        logs = np.log10(np.array([*vocabulary.frequent.values()]) + SMOOTHING)
        for batch in batches:
            rows = {"units": [], "n": [], "common": [], "common_sum": [], "words": [], "times": [], "places": []}
            for text in batch.column("body"):
                words = text.as_py().lower().split()
                words.append(END)
                found = np.fromiter(map(position, words, repeat(-1)), np.int32, len(words))
                frequent = found >= 0
                known, at = found[frequent], np.flatnonzero(~frequent)
                ids = np.empty(len(words), np.uint16)
                ids[frequent] = units[known]
                others: dict[bytes, int] = {}
                slots = np.array([others.setdefault(words[i], len(others)) for i in at.tolist()], np.int64)
                ids[at] = np.array([vocabulary.rest(w) for w in others], np.uint16)[slots]
                rows["units"].append(ids.tobytes())
                rows["n"].append(len(words))
                rows["common"].append(len(known))
                rows["common_sum"].append(float(logs[known].sum()))
                rows["words"].append(list(others))
                rows["times"].append(np.bincount(slots, minlength=len(others)))
                rows["places"].append(at[np.argsort(slots, kind="stable")].astype(np.int32).tobytes())
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc"), batch.column("learn"), *(pa.array(v, k) for v, k in zip(rows.values(), kinds))],
                                             names=["row", "doc", "learn", *rows])
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.select("row", "doc", "learn", "body").mapInArrow(
        run, f"row long, doc {kind}, learn boolean, units binary, n long, common long, common_sum double, words array<binary>, times array<int>, places binary")


def language_model_scores(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores of every row, from a model of the rows where ``learn_from`` holds.

    ``base_score`` is the log10 probability of the text's words and end by smoothed frequency, ``score``
    that by the model; ``n_known`` tokens occur in the training texts, which have ``train_tokens``. A
    null text is empty and has only its end. With no training text all tokens are unknown.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc"), F.coalesce(learn_from, F.lit(False)).alias("learn"),
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("body"))
    counts = stage(word_counts(rows.where("learn")), "word-counts")
    vocabulary = read_vocabulary(counts)
    encoded = stage(_encoded(rows, vocabulary), "encoded-texts")
    model = train_words(encoded.where("learn"), vocabulary)

    def gains(batches):
        """The gain of each text, and of each of its words that isn't frequent."""
        for batch in batches:
            whole, single = [], []
            of_words = zip(batch.column("times"), batch.column("places"))
            for units, lengths in _texts_together([batch]):
                row, at = spaced(units, lengths)
                gain = np.concatenate([model.log10_gain(row, at[i:i + SCORED]) for i in range(0, len(at), SCORED)]).astype(np.float64)
                starts = np.cumsum(lengths) - lengths
                whole += np.add.reduceat(gain, starts).tolist()
                for start, (times, places) in zip(starts.tolist(), of_words):
                    times = times.values.to_numpy()
                    single.append(np.add.reduceat(gain[start + np.frombuffer(places.as_py(), np.int32)], np.cumsum(times) - times) if len(times) else times.astype(float))
            kept = ("row", "doc", "n", "common", "common_sum", "words", "times")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(whole, pa.float64()), pa.array(single, pa.list_(pa.float64()))], names=[*kept, "gain", "gains"])
    kind = docs.schema[id_col].dataType.simpleString()
    scored = stage(encoded.drop("learn").mapInArrow(gains, f"row long, doc {kind}, n long, common long, common_sum double, words array<binary>, times array<int>, gain double, gains array<double>"), "text-gains")

    # No word left here is frequent, so no key of this join is hot. Unseen words have a probability of
    # their own, whatever comes before them, so their part of the gain is taken back.
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times", "gains")).alias("w")).select("row", F.col("w.words").alias("word"), "w.times", "w.gains")
    own = (rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)).alias("rare_sum"),
        F.sum(F.when(F.col("c").isNull(), F.col("gains")).otherwise(0.0)).alias("unseen_gain"),
        F.sum(F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))
    base = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n") * float(np.log10(vocabulary.total))
    return scored.join(own, "row", "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_tokens"), (F.col("common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("gain") - F.coalesce("unseen_gain", F.lit(0.0))).alias("score"))


def document_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document by a model of nine tenths of them; the rest is held out."""
    held_out = id_remainder("doc_id", 10) == 0
    scores = language_model_scores(load_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
